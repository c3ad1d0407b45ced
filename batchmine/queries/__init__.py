"""Predefined queries over the standard tables.

Every query is a function ``(spark, folder) -> DataFrame``, where ``folder`` contains the Parquet
tables declared in ``batchmine.sources.tables``. Queries that run a file-based or streaming job use a
new scratch directory. Each module has a companion ``_sql`` module that defines the expected results in
DuckDB SQL; the tests compare the two.
"""
