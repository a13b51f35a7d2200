"""Batch jobs.

Every job takes a SparkSession and an input directory and returns a DataFrame. Jobs that also write
output accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module provides DuckDB reference queries that independently verify the corresponding jobs.
"""
