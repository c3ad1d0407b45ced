"""Helpers for comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb

from batchmine.plans.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from batchmine.sources.tables import SCHEMAS

# Force the large-data code paths on small inputs by disabling broadcasts and lowering the hot-key threshold.
LARGE_DATA_CONF = {
    BROADCAST_BYTES: "0",
    HOT_KEY_ROWS: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


@contextmanager
def temporary_settings(spark, settings):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def get_final_plan_operators(df):
    """Run a query and return the operators in its final physical plan, including subqueries."""
    df.collect()
    operators, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is not None and depth >= initial_plan_depth:
            continue
        initial_plan_depth = depth if "== Initial Plan ==" in line else None
        operators.append(line.lstrip(" :+-"))
    return "\n".join(operators)


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written so far."""
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def fetch_sql_rows(folder, sql):
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and allowing for floating-point rounding."""
    actual = sorted(
        collect_rows(actual) if hasattr(actual, "collect") else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, folder, sql):
    """Assert that a DataFrame has the same column names, column types and rows as a DuckDB query result."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert df.dtypes == columns, f"{df.dtypes} != {columns}"
        assert_same_rows(df, expected.fetchall())


def read_output_lines(folder):
    """Return the sorted lines of all part files in a job's output folder."""
    parts = Path(folder).glob("part-*")
    return sorted(
        line for part in parts for line in part.read_bytes().decode().split("\n")[:-1]
    )


def write_file(path, *lines):
    """Write lines to a file and return its path as a string."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def _row_sort_key(row):
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    float_values = [value for value in row if isinstance(value, float)]
    return non_float_key, [
        (True, 0.0) if math.isnan(value) else (False, value) for value in float_values
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
