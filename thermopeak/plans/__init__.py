"""Predefined queries over a data directory: ``plan(spark, data_dir) -> DataFrame``.

The data directory contains the input tables as ``<name>.parquet``. Plans that write output also
take a ``work_dir``. If it is set, a rerun resumes from it or overwrites its tables; otherwise, the
plan uses a new directory under ``spark.checkpoint.dir``.
"""
