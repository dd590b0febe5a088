"""Predefined jobs that run on a directory of the standard tables.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write files also
take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Modules ending in ``_sql`` hold equivalent DuckDB SQL for the corresponding module's jobs, for use in tests.
"""
