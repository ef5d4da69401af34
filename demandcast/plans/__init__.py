"""Runnable jobs.

Each job takes a Spark session and a source location and returns a DataFrame. Jobs that write
output also take a ``target`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
"""
