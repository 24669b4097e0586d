"""Batch jobs over the stored tables.

A job is a function that takes ``(spark, data_dir, **options)`` and returns a DataFrame. Jobs that also write files take
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds DuckDB reference queries for the corresponding job module. Only tests run these queries.
"""
