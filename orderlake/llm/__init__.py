"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames; ``queries`` applies them to the
corpus tables. Functions that run in Python workers are imported there by name,
so a cluster needs the package on its executors (``--py-files``).
"""
