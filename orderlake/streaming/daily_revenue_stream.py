"""Daily revenue kept current from the bronze lake as a stream.

A stateful streaming aggregation keeps exact running totals per order day in
the checkpoint's state store. There is deliberately no watermark: a document
landing months late still updates its own day. The state holds one row per
calendar day, so it stays small however much data flows through. In update
mode each batch emits only the days it changed; ``foreachBatch`` rewrites just
those days' partitions of the table, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import mean_half_up, to_double, utc_date
from orderlake.operators.silver import silver_orders
from orderlake.streaming.silver_stream import FILES_PER_BATCH, bronze_stream

DAILY_REVENUE = T.StructType(
    [
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("net_revenue", T.DoubleType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("total_refunds", T.LongType()),
        T.StructField("order_date", T.DateType()),
    ]
)


def running_totals(silver_rows: DataFrame) -> DataFrame:
    """Exact per-day totals: rows, gross, completed-only revenue, refunded rows."""
    return silver_rows.groupBy(utc_date(F.col("created_at")).alias("order_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("gross"),
        F.sum("revenue").alias("net"),
        F.count_if("is_refunded").alias("refunds"),
    )


def measures(totals: DataFrame) -> DataFrame:
    """Daily revenue measures from exact totals, rounded once."""
    return totals.select(
        F.col("n").alias("total_orders"),
        to_double(F.col("gross")).alias("total_revenue"),
        to_double(F.col("net")).alias("net_revenue"),
        to_double(mean_half_up(F.col("gross"), F.col("n"))).alias("avg_order_value"),
        F.col("refunds").alias("total_refunds"),
        "order_date",
    )


def _replace_days(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            measures(batch)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("order_date")
            .parquet(table_path)
        )

    return write


def run_daily_revenue_stream(spark: SparkSession, bronze_root: str, table_path: str, checkpoint: str,
                             files_per_batch: int = FILES_PER_BATCH) -> None:
    """Fold every not-yet-read landed file into the daily revenue table, then stop."""
    totals = running_totals(silver_orders(bronze_stream(spark, bronze_root, files_per_batch)))
    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_days(table_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_daily_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed daily revenue table, in the column order of the batch table."""
    df = spark.read.schema(DAILY_REVENUE).parquet(table_path)
    return df.select(
        "order_date", "total_orders", "total_revenue", "net_revenue", "avg_order_value", "total_refunds"
    )
