"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)``.

The tables are described in :mod:`linkrank.sources.tables`. Queries that can be expressed in SQL
are paired with a DuckDB statement, which the tests use as an independent reference implementation.
"""
