"""Runnable jobs: each reads a directory of Parquet tables, applies operators and returns its result.

A job is called as ``job(spark, source_dir)``. Jobs that write output also accept ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
