"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write output also take ``output_dir``. If it is omitted, they write to a new directory under the
session's ``spark.checkpoint.dir``.
"""
