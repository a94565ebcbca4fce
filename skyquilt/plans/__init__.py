"""Batch jobs. Each takes a SparkSession and the location of the input tables, and returns a DataFrame.

Jobs that write output also take ``out_dir`` and write to named subfolders of it. ``out_dir`` defaults to
a new folder under ``spark.checkpoint.dir``. The ``sql`` folder contains equivalent queries in DuckDB SQL.
"""
