"""Batch jobs over the lake: bronze to silver, silver to gold, landing, the
quarantine of unparsable documents, samples and the daily run.

Every job overwrites its destination (or, for landing, the months it writes),
so a rerun after a failure leaves the same data as one clean run. Task retries
after a lost executor are safe for the same reason: Spark commits a write only
once all its tasks succeed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import TYPE_CHECKING

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cleaning, gold, history, quality, silver
from orderlake.schemas import GOLD_TABLES, SILVER, SILVER_COLUMNS
from orderlake.session import checkpoint_root, configure, scratch_dir
from orderlake.sources import bronze_lake, tables, versions
from orderlake.sources.listing import list_lake

if TYPE_CHECKING:
    from orderlake.sources.serving import ServingTarget


def _lake(spark: SparkSession, lake: str | None, label: str) -> str:
    return (lake or scratch_dir(spark, label)).rstrip("/")


def _observed(observation: Observation, rows: DataFrame) -> int:
    """Rows counted while they were written; Spark observes nothing where it knows a table to be empty."""
    try:
        return observation.get["rows"]
    except Py4JJavaError:
        return rows.count()


# --- silver ---------------------------------------------------------------------


@dataclass
class SilverWrite:
    """What a silver write did: where, rows read from bronze and rows written."""

    path: str
    bronze_read: int
    silver_written: int


def write_silver(docs: DataFrame, silver_root: str) -> SilverWrite:
    """Write silver partitioned by ``order_status``, replacing what was there.

    Row counts come from observations on the write itself, not extra scans. No
    repartition by status precedes the write: with a handful of statuses that
    would funnel all rows into a handful of tasks.
    """
    read_obs, written_obs = Observation("bronze_read"), Observation("silver_written")
    observed_docs = docs.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    rows = silver.silver_orders(observed_docs).observe(written_obs, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("overwrite").partitionBy("order_status").parquet(silver_root)
    return SilverWrite(silver_root, _observed(read_obs, docs), _observed(written_obs, silver.silver_orders(docs)))


def read_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """Silver read at its root, restoring ``order_status`` from the folder names."""
    return spark.read.schema(SILVER).parquet(silver_root).select(*SILVER_COLUMNS)


def bronze_to_silver(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Landed documents to silver, written under ``{lake}/silver/orders``; returns silver."""
    configure(spark)
    lake = _lake(spark, lake, "lake")
    result = write_silver(tables.order_docs(spark, root), f"{lake}/silver/orders")
    print(f"bronze_to_silver: read {result.bronze_read} documents, wrote {result.silver_written} rows")
    return read_silver(spark, result.path)


# --- gold -----------------------------------------------------------------------


@dataclass
class GoldWrite:
    """What a gold write did: the long table, rows read from silver, rows per table."""

    long: DataFrame
    gold_read: int
    table_rows: dict[str, int] = field(default_factory=dict)


def write_gold(silver_rows: DataFrame, gold_root: str) -> GoldWrite:
    """Compute the four roll-ups in one pass and write each as its own table.

    The stacked aggregate (one row per key of each table) is checkpointed to the
    shared checkpoint folder, so silver is scanned once and the four writes read
    the small checkpoint instead of recomputing from silver.
    """
    read_obs = Observation("gold_read")
    stacked = gold.stacked_rollup(silver_rows.observe(read_obs, F.count(F.lit(1)).alias("rows")))
    stacked = stacked.checkpoint(eager=True)
    counts = {r["gold_table"]: r["n"] for r in stacked.groupBy("gold_table").agg(F.count(F.lit(1)).alias("n")).collect()}
    for table, df in gold.split_gold(stacked).items():
        df.write.mode("overwrite").parquet(f"{gold_root}/{table}")
    return GoldWrite(gold.gold_long(stacked), _observed(read_obs, silver_rows), {t: counts.get(t, 0) for t in GOLD_TABLES})


def silver_to_gold(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Silver (written first from the landed documents) to the four gold tables.

    Returns the gold rows in the common long layout, read back from the tables.
    """
    configure(spark)
    lake = _lake(spark, lake, "lake")
    written = write_silver(tables.order_docs(spark, root), f"{lake}/silver/orders")
    write_gold(read_silver(spark, written.path), f"{lake}/gold")
    return read_gold_long(spark, f"{lake}/gold")


def read_gold_long(spark: SparkSession, gold_root: str) -> DataFrame:
    """The four written gold tables in the long layout of ``gold.gold_long``."""
    parts = []
    for table, key in GOLD_TABLES.items():
        df = spark.read.parquet(f"{gold_root}/{table}")
        cols = {c: F.col(c) for c in df.columns}
        parts.append(
            df.select(
                F.lit(table).alias("gold_table"),
                F.col(key).cast("string").alias("group_key"),
                cols["total_orders"].alias("total_orders"),
                cols["total_revenue"].alias("total_revenue"),
                cols.get("net_revenue", F.lit(None).cast("double")).alias("net_revenue"),
                cols["avg_order_value"].alias("avg_order_value"),
                cols.get("total_refunds", F.lit(None).cast("bigint")).alias("total_refunds"),
                cols.get("refund_rate_pct", F.lit(None).cast("double")).alias("refund_rate_pct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_row_counts(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Rows read from bronze, written to silver and read back for gold in one run.

    The three counts are observed on the passes that write silver and gold.
    """
    configure(spark)
    lake = _lake(spark, lake, "lake")
    written = write_silver(tables.order_docs(spark, root), f"{lake}/silver/orders")
    gold_write = write_gold(read_silver(spark, written.path), f"{lake}/gold")
    rows = [
        ("bronze_read", written.bronze_read),
        ("silver_written", written.silver_written),
        ("gold_read", gold_write.gold_read),
    ]
    return spark.createDataFrame(rows, "stage string, rows bigint")


# --- incremental gold -----------------------------------------------------------


def _instant(value: datetime | str) -> Column:
    """A moment given as a datetime or as ISO-8601 text; other text is an error."""
    return F.lit(datetime.fromisoformat(value) if isinstance(value, str) else value)


# Until when a first refresh builds the daily totals at once: documents landed in the
# last quarter of the table's landing year are then its "new" files.
DEFAULT_REFRESH_SINCE = "2025-10-01T00:00:00Z"


def incremental_gold_refresh(spark: SparkSession, root: str, since: datetime | str = DEFAULT_REFRESH_SINCE,
                             lake: str | None = None) -> DataFrame:
    """Add the documents landed since the last refresh to the daily revenue; returns the days they touch.

    The lake keeps exact totals per order day and until when documents are in them, so
    that older documents are not read again. A refresh writes both as a new version,
    which takes effect when it is whole: a failed run changes nothing, and a repeated
    one finds nothing new. A lake without totals gets those of ``since`` first.
    """
    configure(spark)
    lake = _lake(spark, lake, "daily")
    docs = tables.order_docs(spark, root)
    if versions.current_version(spark, _totals_folder(lake)) is None:
        before = docs.where(F.col("landed_at") <= _instant(since))
        _write_daily_totals(spark, lake, gold.daily_totals(silver.silver_units(before)), _instant(since))
    done = spark.read.parquet(f"{versions.current_version(spark, _totals_folder(lake))}/landed_until").first()[0]
    newest = docs.where(F.col("landed_at") > F.lit(done)).agg(F.max("landed_at")).first()[0]
    if newest is None:
        return read_daily_revenue(spark, lake).limit(0)
    landed = docs.where((F.col("landed_at") > F.lit(done)) & (F.col("landed_at") <= F.lit(newest)))
    checkpoint_root(spark)
    new = gold.daily_totals(silver.silver_units(landed)).checkpoint()
    _write_daily_totals(spark, lake, gold.add_daily_totals(_daily_totals(spark, lake), new), F.lit(newest))
    days, merged = new.select(F.col("order_date").alias("_day")), read_daily_revenue(spark, lake)
    return merged.join(days, merged["order_date"].eqNullSafe(days["_day"]), "left_semi")


def _totals_folder(lake: str) -> str:
    return f"{lake}/gold/daily_totals"


def _write_daily_totals(spark: SparkSession, lake: str, totals: DataFrame, landed_until: Column) -> None:
    version = versions.new_version(spark, _totals_folder(lake))
    totals.write.parquet(f"{version}/daily_totals")
    spark.range(1).select(landed_until.cast("timestamp").alias("landed_until")).write.parquet(f"{version}/landed_until")
    versions.complete(spark, version)


def _daily_totals(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.parquet(f"{versions.current_version(spark, _totals_folder(lake))}/daily_totals")


def read_daily_revenue(spark: SparkSession, lake: str) -> DataFrame:
    """The daily revenue table of all documents that refreshes have added."""
    return gold.daily_measures(_daily_totals(spark, lake))


# --- landing, quarantine, samples -------------------------------------------------


def land_bronze(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Land every parsed document under ``{lake}/bronze/transactions/year=/month=``."""
    configure(spark)
    lake = _lake(spark, lake, "lake")
    return bronze_lake.land_bronze(tables.order_docs(spark, root), f"{lake}/bronze")


def land_in_batches(spark: SparkSession, root: str, lake: str | None = None,
                    batch_size: int = bronze_lake.MAX_DOCUMENTS_PER_FILE) -> DataFrame:
    """Land parsed documents in files of at most ``batch_size`` documents."""
    configure(spark)
    lake = _lake(spark, lake, "lake")
    return bronze_lake.land_in_batches(tables.order_docs(spark, root), f"{lake}/bronze", batch_size)


def quarantine_parse_failures(docs: DataFrame, quarantine_root: str) -> None:
    """Write unparsable documents, with file and raw text, to the quarantine folder."""
    history.bronze_parse_failures(docs).write.mode("overwrite").parquet(quarantine_root)


def bronze_parse_failures(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Quarantine unparsable documents beside bronze; returns the quarantined rows."""
    configure(spark)
    lake = _lake(spark, lake, "lake")
    quarantine_parse_failures(tables.order_docs(spark, root), f"{lake}/quarantine/orders")
    return spark.read.parquet(f"{lake}/quarantine/orders")


def lost_orders(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Orders that never reached silver, written as a manifest of ids to fetch again."""
    configure(spark)
    lake = _lake(spark, lake, "lake")
    found = history.lost_orders(tables.order_docs(spark, root))
    found.write.mode("overwrite").parquet(f"{lake}/manifests/lost_orders")
    return spark.read.schema(found.schema).parquet(f"{lake}/manifests/lost_orders")


def clean_orders(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Trusted order rows under ``{lake}/clean``; what can't be trusted goes to the quarantine.

    Rows with a reject_reason and whole documents without an id are quarantined
    apart. Returns the rows of both tables of order rows.
    """
    configure(spark)
    lake = _lake(spark, lake, "lake")
    docs = tables.order_docs(spark, root)
    checkpoint_root(spark)
    rows = cleaning.clean_orders(docs, tables.product_catalog(spark, root)).checkpoint()
    clean, rejected = f"{lake}/clean/orders", f"{lake}/quarantine/order_rows"
    rows.where("reject_reason IS NULL").write.mode("overwrite").parquet(clean)
    rows.where("reject_reason IS NOT NULL").write.mode("overwrite").parquet(rejected)
    nameless = cleaning.with_trimmed_ids(docs).where("id IS NULL OR id = ''")
    nameless.write.mode("overwrite").parquet(f"{lake}/quarantine/orders_without_id")
    return spark.read.schema(rows.schema).parquet(clean, rejected)


SAMPLE_SIZE = 100

# Timestamps in JSON output keep all six fraction digits and the offset.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def sample_orders(docs: DataFrame, k: int = SAMPLE_SIZE) -> DataFrame:
    """The first k documents with an id, by id (binary order), landing time, file."""
    return (
        docs.where(F.col("id").isNotNull())
        .select("id", "status", "create_time", "source_file", "landed_at")
        .orderBy("id", "landed_at", "source_file")
        .limit(k)
    )


def export_sample(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Save the first hundred orders by id as one JSON file for people to read.

    The top-k runs as a per-task top-k and one merge (``TakeOrderedAndProject``),
    so only k rows per task move; the result is a single small file.
    """
    configure(spark)
    lake = _lake(spark, lake, "lake")
    sample = sample_orders(tables.order_docs(spark, root))
    path = f"{lake}/samples/orders"
    sample.coalesce(1).write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP).json(path)
    return spark.read.schema(sample.schema).option("timestampFormat", JSON_TIMESTAMP).json(path)


DEFAULT_SCAN_YEAR = 2025
DEFAULT_SCAN_MONTH = 6


def scan_bronze_month(spark: SparkSession, root: str, year: int = DEFAULT_SCAN_YEAR,
                      month: int = DEFAULT_SCAN_MONTH) -> DataFrame:
    """One ingest month of the landed-document table, by its files' month folder.

    For the JSON lake itself, ``sources.bronze_lake.scan_bronze_month`` prunes the
    other months' folders before reading.
    """
    configure(spark)
    docs = tables.order_docs(spark, root)
    month_docs = docs.where(history.in_month(F.col("source_file"), year, month))
    return history.scan_bronze_month_rows(month_docs)


# --- the daily run ----------------------------------------------------------------


class QualityGateError(RuntimeError):
    """Raised when the daily run's quality suite reports a failed check."""


def report_checks(results: DataFrame) -> tuple[int, list[str]]:
    """Print total, passed and failed counts and the failed names; return the failures."""
    rows = results.collect()
    failed = [f"{r['layer']}.{r['check_name']}" for r in rows if r["status"] == "FAIL"]
    passed = sum(1 for r in rows if r["status"] == "PASS")
    print(f"quality checks: {len(rows)} total, {passed} passed, {len(failed)} failed")
    for name in failed:
        print(f"  FAILED {name}")
    return len(failed), failed


def run_daily_batch(
    spark: SparkSession,
    root: str,
    run_date: date | str | None = None,
    lake: str | None = None,
    files: DataFrame | None = None,
    serving: "ServingTarget | None" = None,
    fail_on_check: bool = True,
) -> DataFrame:
    """Land, silver, gold, serving load and quality checks, in that order.

    Each stage reads only what the previous one wrote: silver is built from the
    landed JSON, gold from silver's table root, and the checks from the written
    layers, with the quarantined documents counted as landed. All stages run, also when
    a layer stays empty. ``files`` is the lake listing the file checks assess (the lake is
    listed when it is not given). Serving is loaded when a target is given and gold is not
    empty. The per-stage summary is written under ``{lake}/_runs``; only then does the run
    fail on an empty layer or a failed check.
    """
    configure(spark)
    lake = _lake(spark, lake, "lake")
    run_id = uuid.uuid4().hex
    run_day = date.fromisoformat(str(run_date)) if run_date else date.today()

    docs = tables.order_docs(spark, root)
    bronze_obs = Observation("bronze_read")
    observed = docs.observe(bronze_obs, F.count(F.lit(1)).alias("rows"))
    bronze_lake.write_bronze(
        bronze_lake.with_ingest_month(bronze_lake.landable(observed)), f"{lake}/bronze"
    )
    quarantine_parse_failures(docs, f"{lake}/quarantine/orders")

    landed = bronze_lake.scan_bronze(spark, f"{lake}/bronze")
    written = write_silver(landed, f"{lake}/silver/orders")
    silver_rows = read_silver(spark, written.path)
    gold_write = write_gold(silver_rows, f"{lake}/gold")
    empty = [layer for layer, rows in (("bronze", landed), ("silver", silver_rows), ("gold", gold_write.long)) if rows.isEmpty()]

    if serving is not None and not empty:
        from orderlake.sources.serving import load_gold_to_serving

        load_gold_to_serving(spark, f"{lake}/gold", serving)

    listing = files if files is not None else list_lake(spark, lake)
    daily = spark.read.parquet(f"{lake}/gold/daily_revenue")
    quarantined = spark.read.parquet(f"{lake}/quarantine/orders").select("corrupt_record")
    received = landed.unionByName(quarantined, allowMissingColumns=True)
    columns = SILVER_COLUMNS if empty else spark.read.parquet(written.path).columns
    results = quality.quality_suite(listing, received, silver_rows, daily, columns)
    failures, _ = report_checks(results)

    stages = [
        ("bronze_read", _observed(bronze_obs, docs)),
        ("silver_written", written.silver_written),
        *[(t, gold_write.table_rows[t]) for t in GOLD_TABLES],
        ("checks_failed", failures),
    ]
    summary = spark.createDataFrame(
        [(run_id, run_day, stage, int(rows)) for stage, rows in stages],
        "run_id string, run_date date, stage string, rows bigint",
    )
    summary.coalesce(1).write.mode("overwrite").parquet(f"{lake}/_runs/run_id={run_id}")
    if fail_on_check and empty:
        raise QualityGateError(f"no data in {', '.join(empty)} in run {run_id}")
    if fail_on_check and failures:
        raise QualityGateError(f"{failures} quality checks failed in run {run_id}")
    return summary


# --- synthetic orders -------------------------------------------------------------

# Default landing instant and seed of generated orders.
DEFAULT_GENERATE_AS_OF = "2026-01-06T06:00:00Z"
DEFAULT_GENERATE_SEED = 42


def land_generated_orders(orders: DataFrame, lake_root: str, as_of: datetime | str,
                          max_documents_per_file: int = bronze_lake.MAX_DOCUMENTS_PER_FILE) -> None:
    """Land generated orders as nested JSON under the ingest month of ``as_of``."""
    from orderlake.sources.generator import as_documents

    docs = as_documents(orders)
    docs = bronze_lake.with_ingest_month(docs.withColumn("_landed_at", _instant(as_of)), "_landed_at")
    bronze_lake.write_bronze(docs, f"{lake_root}/bronze", "replace_month", max_documents_per_file)


def generate_and_land_orders(
    spark: SparkSession,
    root: str,
    n: int | None = None,
    seed: int = DEFAULT_GENERATE_SEED,
    as_of: datetime | str = DEFAULT_GENERATE_AS_OF,
    lake: str | None = None,
) -> DataFrame:
    """Generate n orders from the product catalogue and land them as bronze JSON.

    By default n is the number of landed documents, so the synthetic lake has
    the size of the real one. Returns the generated orders, flat.
    """
    from orderlake.sources.generator import generate_orders

    configure(spark)
    lake = _lake(spark, lake, "lake")
    if n is None:
        n = tables.order_docs(spark, root).count()
    orders = generate_orders(spark, tables.product_catalog(spark, root), n, seed, as_of)
    land_generated_orders(orders, lake, as_of)
    return orders.drop("row", "country_code")


def run_daily_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily run over the lake's tables, returning its per-stage summary.

    File checks assess the lake's own file listing table. A failed check is
    reported in the ``checks_failed`` row instead of raising, which is how a
    monitoring job reads a run; ``run_daily_batch`` raises by default.
    """
    configure(spark)
    return run_daily_batch(
        spark, root, run_date=date.today(), files=tables.lake_files(spark, root), fail_on_check=False
    )


# --- latest order versions ----------------------------------------------------------


def upsert_latest_orders(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the landed documents into the latest-version order table; return the table.

    ``table`` defaults to a fresh folder under the shared checkpoint root; given
    an existing table, newer versions replace older ones and older ones change
    nothing.
    """
    from orderlake.streaming.latest_orders import merge_latest_orders, read_latest_orders

    configure(spark)
    path = table or f"{scratch_dir(spark, 'latest-orders')}/orders"
    merge_latest_orders(spark, path, tables.order_docs(spark, root))
    return read_latest_orders(spark, path)
