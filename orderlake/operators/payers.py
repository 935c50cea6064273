"""Payer analytics: distinct payers per day, first-time and top payers, scores, cohorts, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import utc_date
from orderlake.operators.history import latest_versions, order_versions
from orderlake.operators.ranges import running_total
from orderlake.session import checkpoint_root

# Relative standard deviation of the distinct-payer sketch (HyperLogLog++).
PAYER_SKETCH_RSD = 0.01


def _dated_payers(silver: DataFrame) -> DataFrame:
    """Payer and UTC order day of silver rows with both, and the row's amount.

    Works over silver or ``silver.silver_units``: callers count only rows with
    an amount. The null tests use document fields only, so Spark applies them
    before the explode.
    """
    dated = silver.select("payer_id", utc_date(F.col("created_at")).alias("order_date"), "total_amount")
    return dated.where(F.col("order_date").isNotNull() & F.col("payer_id").isNotNull())


def approx_distinct_payers_daily(silver: DataFrame, rsd: float = PAYER_SKETCH_RSD) -> DataFrame:
    """Per order day: rows and a HyperLogLog++ estimate of distinct payers.

    The sketch is mergeable, so each task keeps one small sketch per day and no
    per-payer state is shuffled; at 1 % relative standard deviation the estimate
    stays well within 5 % of the exact count.
    """
    has_amount = F.col("total_amount").isNotNull()
    agg = _dated_payers(silver).groupBy("order_date").agg(
        F.count("total_amount").alias("rows"),
        F.approx_count_distinct(F.when(has_amount, F.col("payer_id")), rsd)
        .cast("double")
        .alias("distinct_payers_estimate"),
    )
    return agg.where(F.col("rows") > 0)


def new_payers_by_day(silver: DataFrame) -> DataFrame:
    """Per order day: distinct payers, and those whose first order day it is.

    Silver is reduced to distinct (payer, day) pairs with a map-side combine;
    a window over each payer's pairs then marks its first day. A payer's window
    holds at most one row per calendar day, however many orders the payer has,
    so a payer with a huge share of rows is no hot spot. One pass over silver.
    """
    pairs = (
        _dated_payers(silver)
        .groupBy("payer_id", "order_date")
        .agg(F.count("total_amount").alias("_rows"))
        .where(F.col("_rows") > 0)
    )
    first = F.min("order_date").over(Window.partitionBy("payer_id"))
    marked = pairs.select("order_date", (F.col("order_date") == first).alias("is_first"))
    return marked.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("payers"),
        F.count_if("is_first").alias("new_payers"),
    )


def top_payers(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k payers with the most distinct orders, with rows and gross amount."""
    has_amount = F.col("total_amount").isNotNull()
    agg = (
        silver.where(F.col("payer_id").isNotNull())
        .groupBy("payer_id")
        .agg(
            F.count_distinct(F.when(has_amount, F.col("order_id"))).alias("orders"),
            F.count("total_amount").alias("silver_rows"),
            F.sum("total_amount").alias("_total"),
        )
        .where(F.col("silver_rows") > 0)
    )
    order = [F.col("orders").desc(), F.col("payer_id").asc()]
    head = agg.orderBy(*order).limit(k)
    return head.select(
        "payer_id",
        "orders",
        "silver_rows",
        F.col("_total").try_cast("decimal(18,2)").alias("total_amount"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
    )


def payer_rfm_scores(docs: DataFrame) -> DataFrame:
    """Per payer: orders, last order day and completed amount, each with a score from 1 to 5.

    Every order counts once, at its latest version. A score is the payer's place among all
    payers in fifths, equal values scoring alike. Places come from the number of payers per
    value, summed by ranges of values, so no task sees all payers.
    """
    versions = order_versions(docs, F.col("payer.payer_id").alias("payer_id"))
    orders = latest_versions(versions, "payer_id").where(F.col("payer_id").isNotNull())
    completed = F.when(F.col("order_status") == "COMPLETED", F.col("gross_amount"))
    checkpoint_root(docs.sparkSession)
    payers = orders.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max(utc_date(F.col("created_at"))).alias("last_order_date"),
        F.coalesce(F.sum(completed), F.lit(0)).cast("decimal(28,2)").alias("completed_amount"),
    ).checkpoint()
    everyone = payers.count()
    scored = payers
    for value, score in (("last_order_date", "recency_score"), ("orders", "frequency_score"), ("completed_amount", "amount_score")):
        counts = payers.groupBy(value).agg(F.count(F.lit(1)).alias("_payers")).checkpoint()
        places = running_total(counts, "_payers", "_smaller", value).select(F.col(value).alias("_value"), (
            1 + F.floor(5 * F.col("_smaller") / everyone)).cast("int").alias(score))
        scored = scored.join(places, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")
    return scored


def payer_retention_cohorts(silver: DataFrame) -> DataFrame:
    """Per month of first order and months since: the cohort's payers, and those who ordered in that month.

    Rows shrink to one small set of months per payer while they are read, so a payer
    with a large share of all rows is no hot spot.
    """
    rows = silver.where(F.col("payer_id").isNotNull() & F.col("created_at").isNotNull() & F.col("total_amount").isNotNull())
    day = utc_date(F.col("created_at"))
    months = rows.select("payer_id", (12 * F.year(day) + F.month(day) - 1).alias("month"))
    active = months.groupBy("payer_id").agg(F.collect_set("month").alias("months"))
    since = active.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = since.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_payers"))
    # Everybody is active in the first month. One row a month and cohort enters the window.
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_payers"))).over(Window.partitionBy("first"))
    return counts.withColumn("cohort_payers", cohort).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"), "cohort_payers", "active_payers",
        (100 * F.col("active_payers") / F.col("cohort_payers")).alias("retention_pct"))


def products_bought_together(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of catalogue products that the same payers bought, and how much more often than by chance.

    Each payer's completed rows shrink to one set of catalogue products, and equal sets
    are counted before their pairs are listed. No row meets another row of its payer.
    """
    names = catalog.select("product_name").distinct()
    bought = silver.where(F.col("is_completed") & F.col("payer_id").isNotNull() & F.col("total_amount").isNotNull())
    baskets = (bought.select("payer_id", "product_name").join(names, "product_name", "left_semi")
               .groupBy("payer_id").agg(F.sort_array(F.collect_set("product_name")).alias("products"))
               .groupBy("products").agg(F.count(F.lit(1)).alias("payers")))
    pair = lambda a: F.transform(F.filter("products", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = baskets.select("payers", F.inline(F.flatten(F.transform("products", pair))))
    # A product's pair with itself counts its payers; the sets' payers sum to all of them.
    counts = pairs.groupBy("a", "b").agg(F.sum("payers").alias("both"))
    alone = counts.where("a = b")
    total = baskets.agg(F.sum("payers").alias("everyone"))
    return (counts.where("a <> b")
            .join(alone.select("a", F.col("both").alias("payers_a")), "a")
            .join(alone.select("b", F.col("both").alias("payers_b")), "b")
            .join(total)
            .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("both").alias("payers_both"),
                    "payers_a", "payers_b",
                    (F.col("both").cast("double") * F.col("everyone") / (F.col("payers_a").cast("double") * F.col("payers_b")))
                    .alias("lift")))
