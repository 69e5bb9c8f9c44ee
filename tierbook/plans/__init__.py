"""Predefined queries over a directory of input tables.

Each is a function `(spark, data_dir) -> DataFrame`. Queries that write tables also take an `output_dir` for
their warehouse, defaulting to a scratch directory that lasts for the lifetime of the application.
`data_dir` may be a directory path or any `Inputs`.
"""
