"""Silver kept current from the bronze lake as a file stream.

The file source remembers which files it has read in the checkpoint, and the
Parquet sink commits each batch's files in its own log, so a stop and restart,
between or inside batches, loses and repeats nothing. With an ``availableNow``
trigger the query processes every file present at start, in batches, and stops.

The stream needs an append-only landing folder (``bronze_lake.write_bronze``
with ``mode="append"``): landing that replaces a month rewrites its files, and
the stream would read the rewritten documents again as new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.silver import silver_orders
from orderlake.sources.bronze_lake import CORRUPT_COLUMN, LANDED_DOCUMENT

# Files one micro-batch reads, oldest first by modification time. Bounds the
# work and memory of a batch while keeping per-batch commit overhead small.
FILES_PER_BATCH = 512

# The file source ignores files older than this against the newest it has seen. Backfills and
# copies keep old modification times, so no landed file may ever count as too old.
KEEP_FILES = "36500d"


def bronze_stream(spark: SparkSession, bronze_root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Landed JSON documents as a stream, oldest files first."""
    return (
        spark.readStream.schema(LANDED_DOCUMENT)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", KEEP_FILES)
        .json(f"{bronze_root.rstrip('/')}/transactions/*/*/*.json")
    )


def run_silver_stream(spark: SparkSession, bronze_root: str, silver_root: str, checkpoint: str,
                      files_per_batch: int = FILES_PER_BATCH) -> None:
    """Append silver rows of every not-yet-read landed file, then stop."""
    rows = silver_orders(bronze_stream(spark, bronze_root, files_per_batch))
    query = (
        rows.writeStream.format("parquet")
        .partitionBy("order_status")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(silver_root)
    )
    query.awaitTermination()


STREAM_SILVER_COLUMNS = [
    "order_id",
    "order_status",
    "created_at",
    "product_category",
    "payment_method",
    "currency",
    "total_amount",
    "revenue",
    "is_refunded",
]


def read_stream_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """Silver written by the stream (only files committed in the sink's log)."""
    from orderlake.schemas import SILVER

    return spark.read.schema(SILVER).parquet(silver_root).select(*STREAM_SILVER_COLUMNS)
