"""Queries and jobs over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Those that write output also take
``output_dir``. Constants named ``*_SQL`` hold the equivalent DuckDB queries; the tests compare
the two results.
"""
