"""Predefined queries over a directory of standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Jobs write their output to a
scratch directory. Queries that can be expressed in SQL have a DuckDB reference implementation
alongside them, and the tests compare the two.
"""
