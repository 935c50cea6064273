"""Runnable jobs: each takes a ``SparkSession`` and the folder holding the lake's
tables, and returns a DataFrame (and, for jobs that write, writes it)."""
