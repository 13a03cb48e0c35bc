"""The shop's jobs and analyses, one package per subject area.

Functions that take ``(spark, data_dir)`` read the feeds stored in that directory and return the
result as a DataFrame. Any output is written to a new directory under ``spark.checkpoint.dir``.
Each package's ``sql`` module provides equivalent DuckDB SQL as a reference for the tests.
"""
