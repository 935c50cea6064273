"""File listings of the lake, as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "path string, layer string, length bigint, modified_at timestamp"


def _relative(path_col, layer: str):
    return F.regexp_extract(path_col, rf".*?/({layer}/.*)$", 1)


def has_data_file(spark: SparkSession, folder: str, suffix: str) -> bool:
    """Whether a folder, or one below it, holds a file with this suffix; looks no further than the first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(path):
        return False
    files = store.listFiles(path, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(suffix):
            return True
    return False


def _all_paths(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every file path of a file-source read, zero-byte files included.

    Spark's file index lists every file on the driver JVM when the read is
    planned; the list is turned into a Dataset there, without passing through
    Python, so it can be joined like any other table.
    """
    jvm = spark.sparkContext._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(files._jdf.inputFiles())
    dataset = spark._jsparkSession.createDataset(paths, jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(dataset.toDF(), spark).withColumnRenamed("value", "path")


def list_lake(spark: SparkSession, lake_root: str, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> DataFrame:
    """``(path, layer, length, modified_at)`` for every file under the given layers.

    Sizes and times come from the ``binaryFile`` source with only metadata
    columns selected, so file contents are never read. That source skips
    zero-byte files, so those are added from the file index's full listing
    with length 0 (and no time). Paths are relative to the lake root; hidden
    files such as ``_SUCCESS`` are not listed. A missing layer folder
    contributes no rows.
    """
    root = lake_root.rstrip("/")
    frames = []
    for layer in layers:
        try:
            reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root}/{layer}")
        except Exception as err:  # the layer folder is missing
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            continue
        sized = reader.select(
            _relative(F.col("path"), layer).alias("path"),
            F.lit(layer).alias("layer"),
            "length",
            F.col("modificationTime").alias("modified_at"),
        )
        every = _all_paths(spark, reader).select(_relative(F.col("path"), layer).alias("path"))
        empty = every.join(sized.select("path"), "path", "left_anti").select(
            "path",
            F.lit(layer).alias("layer"),
            F.lit(0).cast("bigint").alias("length"),
            F.lit(None).cast("timestamp").alias("modified_at"),
        )
        frames.append(sized.unionByName(empty))
    if not frames:
        return spark.createDataFrame([], LISTING_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
