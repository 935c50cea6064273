"""The latest-version order table, merged batch by batch.

The table is partitioned into hash buckets of the order id. A merge reads only
the buckets its batch touches (the bucket list is at most ``buckets`` long),
keeps the newest version per id with a map-side-combined ``max``, and rewrites
just those buckets with dynamic partition overwrite. ``max`` is associative,
commutative and idempotent, so any order or batching of the same documents
gives the same table, and replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.history import as_versions, latest_versions, order_versions

# Hash buckets of the order table; each merge rewrites only the touched ones.
DEFAULT_BUCKETS = 64

LATEST_ORDER = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("unit_count", T.IntegerType()),
        T.StructField("gross_amount", T.DecimalType(18, 2)),
        T.StructField("bucket_count", T.IntegerType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def merge_latest_orders(spark: SparkSession, table_path: str, docs: DataFrame,
                        buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge a batch of landed documents into the latest-version table.

    The newest version per id is kept by a ``max`` combined map-side, so an id
    with many versions is no hot spot. The merged rows (one per id) are then
    gathered by bucket in partitions of even size, so buckets consist of a few large
    files. Every row carries the table's bucket count; a merge with another count is
    refused, since it would look for an order in the wrong bucket. Size ``buckets`` so a
    bucket holds a few hundred megabytes.
    """
    versions = order_versions(docs)
    replacing = _exists(spark, table_path)
    if replacing:
        # Only the buckets this batch touches are read and rewritten (at most
        # ``buckets`` values come back to the driver).
        incoming = versions.withColumn("bucket", _bucket(buckets))
        written = spark.read.schema(LATEST_ORDER).parquet(table_path).select("bucket_count").first()
        if written and written[0] != buckets:
            raise ValueError(f"the table has {written[0]} buckets, not {buckets}")
        touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
        if not touched:
            return
        current = spark.read.schema(LATEST_ORDER).parquet(table_path).where(F.col("bucket").isin(touched))
        versions = versions.unionByName(as_versions(current.drop("bucket", "bucket_count")))
    merged = (latest_versions(versions)
              .withColumns({"bucket_count": F.lit(buckets), "bucket": _bucket(buckets)})
              .hint("rebalance", "bucket"))
    if replacing:
        # Cut lineage before overwriting: the merge reads the buckets it replaces.
        merged = merged.checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table_path)
    )


def read_latest_orders(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(LATEST_ORDER).parquet(table_path).drop("bucket", "bucket_count")


def run_latest_orders_stream(spark: SparkSession, bronze_root: str, table_path: str, checkpoint: str,
                             buckets: int = DEFAULT_BUCKETS, files_per_batch: int | None = None) -> None:
    """Merge every not-yet-read landed file into the latest-version table, then stop.

    Each micro-batch is merged with ``merge_latest_orders``; a batch replayed
    after a failure merges to the same table. A document's file path and file
    time stand for where and when it landed.
    """
    from orderlake.sources.bronze_lake import with_file_info
    from orderlake.streaming.silver_stream import FILES_PER_BATCH, bronze_stream

    docs = with_file_info(bronze_stream(spark, bronze_root, files_per_batch or FILES_PER_BATCH))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest_orders(spark, table_path, batch, buckets)

    query = (
        docs.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
