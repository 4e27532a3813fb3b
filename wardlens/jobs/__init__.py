"""Predefined jobs that run on a directory of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a ``DataFrame``. Jobs that persist outputs also accept
``out_dir``. With the same ``out_dir``, jobs reuse each other's completed outputs and streams resume from their
checkpoints. Without it, a job uses a scratch directory on shared storage for the lifetime of the application.

Each module has a companion ``<module>_sql`` with DuckDB reference queries that the tests compare against.
"""
