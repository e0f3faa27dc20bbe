"""Predefined jobs that each read a data directory, run one task and return the result.

Jobs that write files accept an ``output_dir`` and default to scratch space. The ``*_sql``
modules hold equivalent DuckDB queries that the tests use as reference implementations.
"""
