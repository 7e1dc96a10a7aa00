"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory of Parquet tables as described in ``tagtally.sources.tables``. Queries
that can be expressed in SQL have a matching ``*_SQL`` constant with a DuckDB reference query, and
the tests compare the two results.
"""
