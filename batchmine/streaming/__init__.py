"""Structured Streaming jobs that incrementally update stored tables.

Every job takes a streaming DataFrame and a store, and returns the running query. Late-arriving rows
are never dropped, so there are no watermarks. Unbounded state is therefore kept in the stored
tables rather than in executor memory.
"""
