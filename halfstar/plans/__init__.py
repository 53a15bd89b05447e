"""Batch jobs, each of which reads its input tables from a data directory and returns a result.

Jobs are called as ``job(spark, data_dir)``. Jobs that write output also accept an ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Only valid ratings are used, and
duplicates are retained. Each group of jobs has a companion ``*_sql`` module with plain DuckDB
reference queries that the tests compare results against.
"""
