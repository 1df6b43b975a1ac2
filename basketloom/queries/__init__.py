"""Predefined reports and jobs that run against a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Itemsets are formatted as
space-separated items in UTF-8 byte order. Any output is written to a new directory under the
session's ``spark.checkpoint.dir``.
"""
