"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that persist their output write to a new directory under ``spark.checkpoint.dir``. To choose the output
location, call the underlying function in ``tripgap.jobs`` or ``tripgap.streaming`` directly.
"""
