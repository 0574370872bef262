"""Predefined queries over the site's tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any additional output is written
to a new directory under ``spark.checkpoint.dir``, and the directory name is logged.
"""
