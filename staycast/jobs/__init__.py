"""Batch jobs.

Every job is a function ``job(spark, data_dir)`` that reads its input tables from ``data_dir`` and returns its
result as a DataFrame. Jobs that write output also take ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
