"""Landing history of order documents: versions, repeats, late arrivals, volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import parse_instant, parse_money, utc_date
from orderlake.operators.ranges import running_total
from orderlake.schemas import MONEY
from orderlake.session import checkpoint_root

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _has_id(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("id").isNotNull() & (F.col("id") != ""))


def duplicate_order_ids(silver: DataFrame) -> DataFrame:
    """Order ids with more than one silver row, with their rows and distinct statuses.

    Only rows with an amount count, so silver and ``silver.silver_units`` give
    the same result.
    """
    has_amount = F.col("total_amount").isNotNull()
    agg = silver.groupBy("order_id").agg(
        F.count("total_amount").alias("silver_rows"),
        F.count_distinct(F.when(has_amount, F.col("order_status"))).alias("statuses"),
    )
    return agg.where(F.col("silver_rows") > 1)


_VERSION_ORDER = ["updated_at", "landed_at", "status"]


def order_status_history(docs: DataFrame) -> DataFrame:
    """One row per status change between consecutive landed versions of an order.

    Versions are the distinct (status, update instant, landing instant) of an
    id, ordered by update instant, landing instant and status, nulls first.
    Exact repeats collapse in the map-side distinct. The versions of an id are
    sliced by the day of their update, so an id with a huge number of versions is
    split across tasks. A window per slice finds the changes inside it; the changes
    between slices come from each slice's first and last version, one row per day.
    """
    versions = (
        _has_id(docs)
        .where(F.col("status").isNotNull())
        .select(
            F.col("id").alias("order_id"),
            "status",
            parse_instant(F.col("update_time")).alias("updated_at"),
            "landed_at",
        )
        .distinct()
        .withColumn("day", utc_date(F.col("updated_at")))
    )
    in_day = Window.partitionBy("order_id", "day").orderBy(
        *[F.col(c).asc_nulls_first() for c in _VERSION_ORDER]
    )
    inside = versions.select(
        "order_id",
        F.lag("status").over(in_day).alias("from_status"),
        F.col("status").alias("to_status"),
        F.col("updated_at").alias("changed_at"),
    )
    # Structs order field by field with nulls smallest, as the version order does.
    version = F.struct(*_VERSION_ORDER)
    edges = versions.groupBy("order_id", "day").agg(F.min(version).alias("first"), F.max(version).alias("last"))
    previous = F.lag("last").over(Window.partitionBy("order_id").orderBy(F.col("day").asc_nulls_first()))
    between = edges.select(
        "order_id",
        previous["status"].alias("from_status"),
        F.col("first.status").alias("to_status"),
        F.col("first.updated_at").alias("changed_at"),
    )
    return inside.unionByName(between).where(F.col("from_status") != F.col("to_status"))


def late_arrivals_by_day(docs: DataFrame) -> DataFrame:
    """Per landing day: parsed documents, those landing over a day late, longest delay."""
    created = parse_instant(F.col("create_time"))
    delay = F.unix_micros("landed_at") - F.unix_micros("created_at")
    parsed = docs.select("landed_at", created.alias("created_at")).where(F.col("created_at").isNotNull())
    return parsed.groupBy(utc_date(F.col("landed_at")).alias("landing_date")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(delay > F.lit(_MICROS_PER_DAY)).alias("late_documents"),
        (F.max(delay) / F.lit(_MICROS_PER_HOUR)).cast("double").alias("max_delay_hours"),
    )


def landing_volume(docs: DataFrame, files: DataFrame) -> DataFrame:
    """Per landing day: files, documents, unparsable documents and bytes.

    Documents are first reduced to one row per landed file (all documents of a
    file share its landing time), so the join with the file listing pairs one
    row per file on each side and never touches document rows.
    """
    per_file = docs.groupBy(utc_date(F.col("landed_at")).alias("landing_date"), "source_file").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("corrupt_record").isNotNull()).alias("corrupt"),
    )
    sizes = files.select(F.col("path").alias("source_file"), "length")
    joined = per_file.join(sizes, "source_file", "left")
    return joined.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("documents").alias("documents"),
        F.sum("corrupt").alias("corrupt"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def bronze_parse_failures(docs: DataFrame) -> DataFrame:
    """Landed documents that did not parse, with their file and raw text."""
    return docs.where(F.col("corrupt_record").isNotNull()).select(
        "source_file", "landed_at", "corrupt_record"
    )


def quarantine_rate(docs: DataFrame, max_rate: float = 0.01) -> DataFrame:
    """Per landing day: documents, those quarantined as unparsable, their share, and FAIL above ``max_rate``."""
    counts = docs.groupBy(utc_date(F.col("landed_at")).alias("landing_date")).agg(
        F.count(F.lit(1)).alias("documents"), F.count("corrupt_record").alias("quarantined"))
    rate = F.col("quarantined") / F.col("documents")
    return counts.withColumn("quarantine_rate", rate).withColumn(
        "status", F.when(F.col("quarantine_rate") > max_rate, "FAIL").otherwise("PASS"))


def _unit_counts() -> tuple[Column, Column]:
    """A document's purchase units, and those of them that silver keeps; only amounts are read."""
    values = F.col("purchase_units.amount.value")
    usable = F.size(F.filter(values, lambda value: parse_money(value).isNotNull()))
    units = F.when(values.isNotNull(), F.size(values)).otherwise(0)
    return units, F.when(values.isNotNull() & F.col("id").isNotNull(), usable).otherwise(0)


def audit_bronze_files(docs: DataFrame, files: DataFrame) -> DataFrame:
    """Every bronze file that is listed or was read, with what became of its documents and purchase units.

    Documents are counted per file before the listing is joined. ``state`` is
    unlisted, read, empty or unread, in this order.
    """
    units, kept = _unit_counts()
    corrupt = F.col("corrupt_record").isNotNull()
    read = docs.groupBy(F.col("source_file").alias("path")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(corrupt).alias("corrupt"),
        F.count_if(~corrupt & (units == 0)).alias("without_units"),
        F.sum(kept).alias("silver_rows"), F.sum(units - kept).alias("dropped_rows"))
    listed = files.where((F.col("layer") == "bronze") & F.col("path").endswith(".json")).select(
        "path", "length", F.lit(True).alias("listed"))
    counts = ["documents", "corrupt", "without_units", "silver_rows", "dropped_rows"]
    state = (F.when(F.col("listed").isNull(), "unlisted").when(F.col("documents") > 0, "read")
             .when(F.col("length") == 0, "empty").otherwise("unread"))
    return listed.join(read, "path", "full").fillna(0, counts).select("path", "length", *counts, state.alias("state"))


def lost_orders(docs: DataFrame) -> DataFrame:
    """Orders of which no document reached silver, with the reason: bad_amount, no_units or unparsable.

    The id of an unparsable document is read from its text, if it is whole there.
    """
    after_key = F.regexp_extract("corrupt_record", r'(?s)"id"\s*:(.*)', 1)
    order_id = F.coalesce("id", F.regexp_extract(after_key, r'^\s*"([^"]*)"', 1))
    units, kept = _unit_counts()
    orders = (docs.select(order_id.alias("order_id"), "landed_at", "corrupt_record", units.alias("units"), kept.alias("kept"))
              .where("order_id <> ''").groupBy("order_id").agg(
                  F.count(F.lit(1)).alias("documents"), F.max("landed_at").alias("last_landed_at"),
                  F.sum("kept").alias("kept"), F.max("units").alias("units"),
                  F.count_if(F.col("corrupt_record").isNull()).alias("parsed")))
    reason = F.when(F.col("units") > 0, "bad_amount").when(F.col("parsed") > 0, "no_units").otherwise("unparsable")
    return orders.where("kept = 0").select("order_id", "documents", "last_landed_at", reason.alias("reason"))


def checkout_conversion(docs: DataFrame) -> DataFrame:
    """Per month of creation: orders, those ever completed, cancelled or refunded, and the median hours to completion.

    The median is exact. Orders are placed by ranges of their delay, so that no task
    holds all of a month.
    """
    status, updated = F.col("status"), parse_instant(F.col("update_time"))
    ever = lambda *values: F.max(F.coalesce(status.isin(*values), F.lit(False)).cast("int"))
    created = F.min(parse_instant(F.col("create_time")))
    completed_at = F.min(F.when(status == "COMPLETED", updated))
    orders = _has_id(docs).groupBy("id").agg(
        F.trunc(utc_date(created), "month").alias("order_month"), ever("COMPLETED", "REFUNDED").alias("completed"),
        ever("CANCELLED").alias("cancelled"), ever("REFUNDED").alias("refunded"),
        (F.unix_micros(completed_at) - F.unix_micros(created)).alias("micros"))
    checkpoint_root(docs.sparkSession)
    orders = orders.checkpoint()
    months = orders.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("completed").alias("completed_orders"),
        F.sum("cancelled").alias("cancelled_orders"), F.sum("refunded").alias("refunded_orders"),
        F.count("micros").alias("timed"))
    timed = orders.where(F.col("micros").isNotNull()).select("order_month", "micros")
    placed = running_total(timed, F.lit(1), "place", "micros", within=("order_month",))
    sizes = months.where("timed > 0").select("order_month", "timed")
    middle = F.col("place").between(F.floor((F.col("timed") - 1) / 2), F.floor(F.col("timed") / 2))
    medians = placed.join(sizes, "order_month").where(middle).groupBy("order_month").agg(
        (F.avg("micros") / _MICROS_PER_HOUR).alias("median_hours"))
    return months.join(medians, "order_month", "left").select(
        "order_month", "orders", "completed_orders", "cancelled_orders", "refunded_orders",
        (100 * F.col("completed_orders") / F.col("orders")).alias("conversion_pct"), "median_hours")


def scan_bronze_month_rows(docs: DataFrame) -> DataFrame:
    """Document-level view of one month's landed documents."""
    # One per-field array has the units' count and nullness, and is all Spark reads.
    units = F.col("purchase_units.category")
    return docs.select(
        "source_file",
        "id",
        "status",
        "create_time",
        F.when(units.isNotNull(), F.size(units)).cast("int").alias("unit_count"),
        F.col("corrupt_record").isNotNull().alias("corrupt"),
    )


def month_folder(year: int, month: int) -> str:
    """The ``year=YYYY/month=MM`` folder of an ingest month."""
    return f"year={year:04d}/month={month:02d}"


# Where landed files lie, from the lake's root.
LANDING_FOLDER = "bronze/transactions"


def in_month(source_file: Column, year: int, month: int) -> Column:
    return source_file.startswith(f"{LANDING_FOLDER}/{month_folder(year, month)}/")


# --- latest version of each order -------------------------------------------------

_VERSION = "_version"


def order_versions(docs: DataFrame, *further: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each landed document with an id, as one comparable version of its order.

    The version is a struct ordered by (update instant, landing instant): Spark
    orders structs field by field with nulls smallest, so ``max`` over versions
    picks the latest, and a null update instant is the oldest. ``further`` columns
    decide between versions that are otherwise the same; ``keep`` names document
    columns to carry beside the version.
    """
    # The per-field array of amount texts: Spark reads only that column of the units.
    units = F.col("purchase_units.amount.value")
    amounts = F.filter(F.transform(units, parse_money), lambda a: a.isNotNull())
    gross = F.when(
        F.size(amounts) > 0,
        F.aggregate(amounts, F.lit(0).cast("decimal(38,2)"), lambda acc, a: acc + a),
    )
    return _has_id(docs).select(
        F.col("id").alias("order_id"),
        F.struct(
            parse_instant(F.col("update_time")).alias("updated_at"),
            F.col("landed_at"),
            F.col("status").alias("order_status"),
            parse_instant(F.col("create_time")).alias("created_at"),
            F.col("source_file"),
            F.coalesce(F.size(units), F.lit(0)).cast("int").alias("unit_count"),
            gross.try_cast(MONEY).alias("gross_amount"),
            *further,
        ).alias(_VERSION),
        *keep,
    )


def latest_documents(docs: DataFrame, *keep: str) -> DataFrame:
    """order_id and the named columns of the documents that hold an order's latest version.

    Several documents remain for an order when they differ only in what the version
    does not compare. Documents are matched by order and version together, so the
    documents of an order that was sent very often are spread over tasks.
    """
    versions = order_versions(docs, keep=keep)
    newest = versions.groupBy("order_id").agg(F.max(_VERSION).alias(_VERSION))
    return versions.join(newest, ["order_id", _VERSION], "left_semi").drop(_VERSION)


def latest_versions(versions: DataFrame, *further: str) -> DataFrame:
    """Keep the newest version per order id (``max`` combines map-side), with the named further fields."""
    latest = versions.groupBy("order_id").agg(F.max(_VERSION).alias(_VERSION))
    return latest.select(
        "order_id",
        F.col(f"{_VERSION}.order_status").alias("order_status"),
        F.col(f"{_VERSION}.created_at").alias("created_at"),
        F.col(f"{_VERSION}.updated_at").alias("updated_at"),
        F.col(f"{_VERSION}.source_file").alias("source_file"),
        F.col(f"{_VERSION}.landed_at").alias("landed_at"),
        F.col(f"{_VERSION}.unit_count").alias("unit_count"),
        F.col(f"{_VERSION}.gross_amount").alias("gross_amount"),
        *[F.col(f"{_VERSION}.{name}").alias(name) for name in further],
    )


def as_versions(latest: DataFrame) -> DataFrame:
    """A latest-order table turned back into versions, for merging with new ones."""
    return latest.select(
        "order_id",
        F.struct(
            "updated_at",
            "landed_at",
            "order_status",
            "created_at",
            "source_file",
            "unit_count",
            "gross_amount",
        ).alias(_VERSION),
    )


def upsert_latest_orders(docs: DataFrame) -> DataFrame:
    """Each order id's latest landed version."""
    return latest_versions(order_versions(docs))


def latest_order_daily_revenue(latest: DataFrame) -> DataFrame:
    """Per UTC order day, revenue over each order's latest version only.

    Silver counts every landed document, so a re-sent order (created, then
    completed) and exact repeats add their units more than once. Here each
    order id counts once, with the amount and status of its newest version.
    Orders whose units all lack a usable amount have no gross and are left out.
    """
    dated = latest.where(F.col("gross_amount").isNotNull()).withColumn(
        "order_date", utc_date(F.col("created_at"))
    )
    completed = F.col("order_status").eqNullSafe(F.lit("COMPLETED"))
    refunded = F.col("order_status").eqNullSafe(F.lit("REFUNDED"))
    return dated.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gross_amount").try_cast(MONEY).alias("gross_amount"),
        F.sum(F.when(completed, F.col("gross_amount")).otherwise(F.lit(0).cast(MONEY))).try_cast(MONEY).alias("completed_amount"),
        F.count_if(refunded).alias("refunded_orders"),
    )


def revenue_restatements(docs: DataFrame, last_close: Column) -> DataFrame:
    """Completed revenue per order month, as known at each month's close up to ``last_close``.

    An order has at most one row per landing month, whose running maximum is the version
    known at that month's close. Only changes are summed: an order that changes is taken
    out of its old order month and added to its new one. The totals, one row per close
    and order month, are then carried on to the closes without a change.
    """
    landed = F.col(f"{_VERSION}.landed_at")
    close = F.add_months(F.trunc(utc_date(landed), "month"), 1)
    monthly = (order_versions(docs).where(landed.isNotNull())
               .groupBy("order_id", close.alias("close_date")).agg(F.max(_VERSION).alias(_VERSION)))

    by_close = Window.partitionBy("order_id").orderBy("close_date")
    known = monthly.withColumn(_VERSION, F.max(_VERSION).over(by_close))
    completed = F.when(F.col(f"{_VERSION}.order_status") == "COMPLETED", F.col(f"{_VERSION}.gross_amount"))
    state = F.struct(F.trunc(utc_date(F.col(f"{_VERSION}.created_at")), "month").alias("order_month"),
                     F.coalesce(completed, F.lit(0).cast(MONEY)).alias("amount"))
    states = known.select("order_id", "close_date", state.alias("new")).withColumn("old", F.lag("new").over(by_close))
    change = lambda side, sign: F.struct(F.col(f"{side}.order_month").alias("order_month"), F.lit(sign).alias("orders"),
                                         (F.col(f"{side}.amount") * sign).cast(MONEY).alias("amount"))
    changes = (states.where(~F.col("new").eqNullSafe(F.col("old")))
               .select("close_date", F.explode(F.when(F.col("old").isNull(), F.array(change("new", 1)))
                                               .otherwise(F.array(change("new", 1), change("old", -1)))).alias("each"))
               .groupBy("close_date", "each.order_month")
               .agg(F.sum("each.orders").alias("orders"), F.sum("each.amount").alias("restated_by")))

    by_month = Window.partitionBy("order_month").orderBy("close_date")
    until = F.coalesce(F.add_months(F.lead("close_date").over(by_month), -1), last_close)
    totals = changes.select("order_month", "restated_by", F.col("close_date").alias("changed"), until.alias("until"),
                            F.sum("orders").over(by_month).alias("orders"),
                            F.sum("restated_by").over(by_month).alias("completed_amount"))
    closes = F.explode(F.sequence("changed", "until", F.expr("interval 1 month")))
    restated = F.when(F.col("close_date") == F.col("changed"), F.col("restated_by")).otherwise(0)
    return totals.where("orders > 0").withColumn("close_date", closes).select(
        "close_date", "order_month", "orders", F.col("completed_amount").cast("decimal(28,2)").alias("completed_amount"),
        restated.cast("decimal(28,2)").alias("restated_by"))
