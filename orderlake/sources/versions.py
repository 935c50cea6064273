"""Versions of a lake: folders of tables that take effect together.

A job that changes several tables writes all of them to a new folder. An empty marker file,
written last, makes that folder the current version; until then readers see the one
before. A job that stops in between leaves a folder without a marker, which nobody reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_MARKER = "_COMPLETE"


def _store(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _numbers(spark: SparkSession, lake: str) -> list[tuple[int, str]]:
    store, root = _store(spark, f"{lake}/versions")
    if not store.exists(root):
        return []
    names = [status.getPath().getName() for status in store.listStatus(root)]
    return sorted((int(name.split("-")[0]), name) for name in names if name.split("-")[0].isdigit())


def current_version(spark: SparkSession, lake: str) -> str | None:
    """The folder of the newest complete version, or None."""
    for _, name in reversed(_numbers(spark, lake)):
        store, marker = _store(spark, f"{lake}/versions/{name}/{_MARKER}")
        if store.exists(marker):
            return f"{lake}/versions/{name}"
    return None


def new_version(spark: SparkSession, lake: str) -> str:
    """A folder for the next version, which no other run writes to."""
    last = max((number for number, _ in _numbers(spark, lake)), default=0)
    return f"{lake}/versions/{last + 1:08d}-{uuid.uuid4().hex[:8]}"


def complete(spark: SparkSession, version: str) -> None:
    """Make a version current. All of its tables must be written by now."""
    store, marker = _store(spark, f"{version}/{_MARKER}")
    store.create(marker, True).close()
