"""Gold roll-ups of silver: revenue by day, category, payment method and country.

All measures are computed from exact decimal sums and row counts, then rounded
half up to 2 dp once (``orderlake.functions.money``). The aggregations are plain
hash aggregates, so Spark combines rows map-side before the shuffle: a hot key
(one country, one day) costs one partial row per task, not a skewed partition.

Measure names keep the order source's conventions: ``total_revenue`` is gross in
the daily table but completed-only in the other three, and ``avg_order_value``
averages every row's amount whatever its status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import mean_half_up, percent_half_up, to_double, utc_date
from orderlake.schemas import GOLD_TABLES

_N = "_n"
_GROSS = "_gross"
_NET = "_net"
_REFUNDS = "_refunds"


def exact_measures(legacy_refund_count: bool = False) -> list[Column]:
    """Row count, gross and completed-only sums, and refunded rows, all exact.

    Only rows with an amount count, so the measures are the same over silver
    and over ``silver.silver_units`` (which keeps units whose amount did not
    parse; their revenue is null or zero and adds nothing).
    ``legacy_refund_count`` counts the refund flag instead of testing it, as the
    order source's original job did; every row then counts as a refund.
    """
    has_amount = F.col("total_amount").isNotNull()
    if legacy_refund_count:
        refunds = F.count_if(has_amount & F.col("is_refunded").isNotNull())
    else:
        refunds = F.count_if(has_amount & F.col("is_refunded"))
    return [
        F.count("total_amount").alias(_N),
        F.sum("total_amount").alias(_GROSS),
        F.sum(F.when(has_amount, F.col("revenue"))).alias(_NET),
        refunds.alias(_REFUNDS),
    ]


def rollup(silver: DataFrame, keys: list[Column | str], legacy_refund_count: bool = False) -> DataFrame:
    """Exact measures per key; keys with no row carrying an amount are dropped.

    A null key is a group of its own.
    """
    return silver.groupBy(*keys).agg(*exact_measures(legacy_refund_count)).where(F.col(_N) > 0)


def _order_date(silver: DataFrame) -> DataFrame:
    if "order_date" in silver.columns:
        return silver
    return silver.withColumn("order_date", utc_date(F.col("created_at")))


def _n() -> Column:
    return F.col(_N).alias("total_orders")


def _aov() -> Column:
    return to_double(mean_half_up(F.col(_GROSS), F.col(_N))).alias("avg_order_value")


def daily_revenue(silver: DataFrame, legacy_refund_count: bool = False) -> DataFrame:
    """Per UTC order day: rows, gross, completed-only revenue, mean amount, refunds."""
    return daily_measures(daily_totals(silver, legacy_refund_count))


def daily_totals(silver: DataFrame, legacy_refund_count: bool = False) -> DataFrame:
    """Exact measures per UTC order day, which can be added up later."""
    return rollup(_order_date(silver), ["order_date"], legacy_refund_count)


def add_daily_totals(totals: DataFrame, more: DataFrame) -> DataFrame:
    """The exact daily measures of two disjoint sets of rows taken together."""
    sums = [F.sum(name).cast(totals.schema[name].dataType).alias(name) for name in (_N, _GROSS, _NET, _REFUNDS)]
    return totals.unionByName(more).groupBy("order_date").agg(*sums)


def daily_measures(agg: DataFrame) -> DataFrame:
    """Daily revenue columns from exact per-day measures (``exact_measures``)."""
    return agg.select(
        "order_date",
        _n(),
        to_double(F.col(_GROSS)).alias("total_revenue"),
        to_double(F.col(_NET)).alias("net_revenue"),
        _aov(),
        F.col(_REFUNDS).alias("total_refunds"),
    )


def category_summary(silver: DataFrame, legacy_refund_count: bool = False) -> DataFrame:
    """Per product category: rows, completed-only revenue, mean amount, refund rate %."""
    agg = rollup(silver, ["product_category"], legacy_refund_count)
    return agg.select(
        "product_category",
        _n(),
        to_double(F.col(_NET)).alias("total_revenue"),
        _aov(),
        to_double(percent_half_up(F.col(_REFUNDS), F.col(_N))).alias("refund_rate_pct"),
    )


def _method_or_country(silver: DataFrame, key: str) -> DataFrame:
    agg = rollup(silver, [key])
    return agg.select(key, _n(), to_double(F.col(_NET)).alias("total_revenue"), _aov())


def payment_summary(silver: DataFrame) -> DataFrame:
    """Per payment method: rows, completed-only revenue, mean amount."""
    return _method_or_country(silver, "payment_method")


def country_summary(silver: DataFrame) -> DataFrame:
    """Per payer country as landed: rows, completed-only revenue, mean amount."""
    return _method_or_country(silver, "country_code")


GOLD_BUILDERS = {
    "daily_revenue": daily_revenue,
    "category_summary": category_summary,
    "payment_summary": payment_summary,
    "country_summary": country_summary,
}


def stacked_rollup(silver: DataFrame) -> DataFrame:
    """The four gold roll-ups from one pass over silver.

    Each silver row is emitted once per gold table as ``(gold_table, group_key)``
    and aggregated in one hash aggregate, so silver is scanned once instead of
    four times. The result holds exact measures; it has one row per distinct key
    of each table, which is small.
    """
    stacked = _order_date(silver).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("gold_table"),
                        F.col(key).cast("string").alias("group_key"),
                    )
                    for table, key in GOLD_TABLES.items()
                ]
            )
        ),
        "total_amount",
        "revenue",
        "is_refunded",
    )
    return rollup(stacked, ["gold_table", "group_key"])


def gold_long(stacked: DataFrame) -> DataFrame:
    """The stacked roll-up in the common long layout of all four gold tables.

    ``total_revenue`` is gross for daily_revenue and completed-only elsewhere;
    ``net_revenue`` and ``total_refunds`` are set for daily_revenue only and
    ``refund_rate_pct`` for category_summary only.
    """
    table = F.col("gold_table")
    daily = table == "daily_revenue"
    return stacked.select(
        "gold_table",
        "group_key",
        _n(),
        to_double(F.when(daily, F.col(_GROSS)).otherwise(F.col(_NET))).alias("total_revenue"),
        to_double(F.when(daily, F.col(_NET))).alias("net_revenue"),
        _aov(),
        F.when(daily, F.col(_REFUNDS)).alias("total_refunds"),
        to_double(
            F.when(table == "category_summary", percent_half_up(F.col(_REFUNDS), F.col(_N)))
        ).alias("refund_rate_pct"),
    )


def split_gold(stacked: DataFrame) -> dict[str, DataFrame]:
    """The four gold tables, each with its own columns and key type."""
    out = {}
    for table, key in GOLD_TABLES.items():
        part = stacked.where(F.col("gold_table") == table)
        if table == "daily_revenue":
            part = part.withColumn(key, F.col("group_key").cast("date"))
        else:
            part = part.withColumnRenamed("group_key", key)
        cols = [key, _n()]
        if table == "daily_revenue":
            cols += [
                to_double(F.col(_GROSS)).alias("total_revenue"),
                to_double(F.col(_NET)).alias("net_revenue"),
                _aov(),
                F.col(_REFUNDS).alias("total_refunds"),
            ]
        else:
            cols += [to_double(F.col(_NET)).alias("total_revenue"), _aov()]
            if table == "category_summary":
                cols.append(
                    to_double(percent_half_up(F.col(_REFUNDS), F.col(_N))).alias("refund_rate_pct")
                )
        out[table] = part.select(*cols)
    return out


def _presentation_order(table: Column) -> list[Column]:
    """Sort columns giving each gold table's presentation order."""
    date_first = F.when(table == "daily_revenue", F.col("group_key"))
    by_orders = F.when(table == "payment_summary", F.col("total_orders"))
    by_revenue = F.when(
        table.isin("category_summary", "country_summary"), F.col("total_revenue")
    )
    return [
        date_first.asc_nulls_first(),
        by_orders.desc(),
        by_revenue.desc(),
        F.col("group_key").asc_nulls_first(),
    ]


def ranked_gold(gold: DataFrame) -> DataFrame:
    """Position 1..n of every gold row inside its table, in presentation order.

    Days ascending (null first); categories and countries by revenue descending;
    payment methods by order count descending; ties to the smaller key, null first.
    The window is partitioned by table and runs over gold rows, which are few.
    """
    w = Window.partitionBy("gold_table").orderBy(*_presentation_order(F.col("gold_table")))
    return gold.select("gold_table", "group_key", F.row_number().over(w).cast("int").alias("position"))


def top_countries(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the most completed revenue, ranked 1..k."""
    agg = rollup(silver, ["country_code"])
    order = [F.col(_NET).desc(), F.col("country_code").asc_nulls_first()]
    head = agg.orderBy(*order).limit(k)
    return head.select(
        "country_code",
        _n(),
        to_double(F.col(_NET)).alias("total_revenue"),
        _aov(),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
    )


def headline_kpis(silver: DataFrame) -> DataFrame:
    """One row over all silver: completed revenue, rows and mean amount.

    Computed directly from global sums, never as a mean of group means.
    """
    agg = silver.agg(*exact_measures())
    return agg.select(
        to_double(F.col(_NET)).alias("total_revenue"),
        _n(),
        _aov(),
    )


def top_category_share(silver: DataFrame) -> DataFrame:
    """The category with the most completed revenue and its share of it in percent."""
    agg = rollup(silver, ["product_category"])
    total = F.sum(_NET).over(Window.partitionBy())
    ranked = agg.select("product_category", _NET, total.alias("_all"))
    best = ranked.orderBy(F.col(_NET).desc(), F.col("product_category").asc_nulls_first()).limit(1)
    return best.select(
        "product_category",
        to_double(F.col(_NET)).alias("total_revenue"),
        to_double(percent_half_up(F.col(_NET), F.col("_all"))).alias("share_pct"),
    )


def revenue_by_currency(silver: DataFrame) -> DataFrame:
    """Per currency as landed: rows, gross, completed-only revenue, mean amount."""
    agg = rollup(silver, ["currency"])
    return agg.select(
        "currency",
        _n(),
        to_double(F.col(_GROSS)).alias("total_revenue"),
        to_double(F.col(_NET)).alias("net_revenue"),
        _aov(),
    )


def daily_category_revenue(silver: DataFrame) -> DataFrame:
    """Per (UTC order day, category): rows, gross and completed-only revenue."""
    agg = rollup(_order_date(silver), ["order_date", "product_category"])
    return agg.select(
        "order_date",
        "product_category",
        _n(),
        to_double(F.col(_GROSS)).alias("total_revenue"),
        to_double(F.col(_NET)).alias("net_revenue"),
    )


def monthly_revenue(silver: DataFrame) -> DataFrame:
    """Per calendar month of creation (first day, UTC): rows, gross, net, refunds."""
    dated = _order_date(silver).withColumn("month", F.trunc("order_date", "month"))
    agg = rollup(dated, ["month"])
    return agg.select(
        "month",
        _n(),
        to_double(F.col(_GROSS)).alias("total_revenue"),
        to_double(F.col(_NET)).alias("net_revenue"),
        F.col(_REFUNDS).alias("total_refunds"),
    )


def running_daily_revenue(silver: DataFrame) -> DataFrame:
    """Per dated day: completed revenue, its running total and trailing 7-day mean.

    The trailing window spans the 7 calendar days ending on the row's date; days
    without orders count as 0. Windows run over one row per day.
    """
    agg = rollup(_order_date(silver), ["order_date"]).where(F.col("order_date").isNotNull())
    day = F.unix_date("order_date")
    running = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week = Window.orderBy(day).rangeBetween(-6, 0)
    return agg.select(
        "order_date",
        to_double(F.col(_NET)).alias("net_revenue"),
        to_double(F.sum(_NET).over(running)).alias("cumulative_net"),
        to_double(mean_half_up(F.sum(_NET).over(week), F.lit(7))).alias("avg_7d_net"),
    )


def gold_reconciliation(stacked: DataFrame) -> DataFrame:
    """Row totals and completed revenue per gold table, checked against daily_revenue."""
    per_table = stacked.groupBy("gold_table").agg(
        F.sum(_N).alias("total_orders"), F.sum(_NET).alias("_net")
    )
    daily = F.col("gold_table") == "daily_revenue"
    everything = Window.partitionBy()
    ref_n = F.max(F.when(daily, F.col("total_orders"))).over(everything)
    ref_net = F.max(F.when(daily, F.col("_net"))).over(everything)
    return per_table.select(
        "gold_table",
        "total_orders",
        to_double(F.col("_net")).alias("net_revenue"),
        (
            F.col("total_orders").eqNullSafe(ref_n) & F.col("_net").eqNullSafe(ref_net)
        ).alias("matches"),
    )
