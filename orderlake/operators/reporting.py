"""Per-order reporting tables behind the dashboard, and the dashboard's queries.

``transactions_gold`` collapses silver to one row per order id; the daily
report, the payment-method summary and the status breakdown aggregate it.
Amounts stay exact decimals throughout.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import percent_half_up, to_double, utc_date
from orderlake.schemas import MONEY

def _zero():
    return F.lit(0).cast(MONEY)


def _money(total: Column) -> Column:
    """An exact sum as ``DECIMAL(18,2)``; null if it no longer fits."""
    return total.try_cast(MONEY)


def transactions_gold(silver: DataFrame) -> DataFrame:
    """One row per distinct order id (the empty id included).

    The amount sums every silver row of the order, re-sent and repeated
    documents included; the date is the earliest UTC creation day; text
    attributes take their smallest non-null value in binary order. Works over
    silver or over ``silver.silver_units``: only rows with an amount count, and
    an id with none is dropped. The hash aggregate combines rows map-side, so a
    hot id is no skewed partition.
    """
    has_amount = F.col("total_amount").isNotNull()

    def counted(c: Column) -> Column:
        return F.when(has_amount, c)

    agg = silver.groupBy("order_id").agg(
        F.count("total_amount").alias("_rows"),
        F.min(counted(utc_date(F.col("created_at")))).alias("transaction_date"),
        F.sum("total_amount").alias("_amount"),
        F.min(counted(F.col("currency"))).alias("currency_code"),
        F.min(counted(F.col("order_status"))).alias("transaction_status"),
        F.min(counted(F.col("payment_method"))).alias("payment_method"),
        F.min(counted(F.col("payer_email"))).alias("payer_email"),
    )
    return agg.where(F.col("_rows") > 0).select(
        F.col("order_id").alias("transaction_id"),
        "transaction_date",
        _money(F.col("_amount")).alias("amount"),
        "currency_code",
        "transaction_status",
        "payment_method",
        "payer_email",
        F.lit(None).cast("string").alias("merchant_name"),
    )


def _sum_where(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("amount")).otherwise(_zero()))


def daily_revenue_report(transactions: DataFrame) -> DataFrame:
    """Per transaction day: orders, gross, refunded and completed amounts."""
    status = F.col("transaction_status")
    agg = transactions.groupBy(F.col("transaction_date").alias("report_date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("_gross"),
        _sum_where(status == "REFUNDED").alias("_refunds"),
        _sum_where(status == "COMPLETED").alias("_net"),
    )
    return agg.select(
        "report_date",
        "total_transactions",
        _money(F.coalesce(F.col("_gross"), _zero())).alias("total_revenue"),
        _money(F.col("_refunds")).alias("total_refunds"),
        _money(F.col("_net")).alias("net_revenue"),
    )


def payment_method_summary(transactions: DataFrame) -> DataFrame:
    """Per payment method: orders and their total amount."""
    agg = transactions.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("_total")
    )
    return agg.select("payment_method", "transaction_count", _money(F.col("_total")).alias("total_amount"))


def status_breakdown(transactions: DataFrame) -> DataFrame:
    """Per stored transaction status: orders and their total amount."""
    agg = transactions.groupBy("transaction_status").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("_total")
    )
    return agg.select("transaction_status", "count", _money(F.col("_total")).alias("total"))


def payment_method_share(method_summary: DataFrame) -> DataFrame:
    """Each method's percentage of the total amount (the dashboard pie chart).

    The window spans the method summary, one row per method.
    """
    total = F.sum("total_amount").over(Window.partitionBy())
    return method_summary.select(
        "payment_method",
        "total_amount",
        to_double(percent_half_up(F.col("total_amount"), total)).alias("share_pct"),
    )


def top_payment_methods(method_summary: DataFrame) -> DataFrame:
    """All methods ranked by total amount, highest first; ties to the smaller name."""
    w = Window.orderBy(F.col("total_amount").desc(), F.col("payment_method").asc_nulls_first())
    return method_summary.select(
        "payment_method",
        "transaction_count",
        "total_amount",
        F.row_number().over(w).cast("int").alias("position"),
    )


DEFAULT_TREND_AS_OF = "2026-01-06T06:00:00Z"


def _instant(value: datetime | str) -> Column:
    """A moment given as a datetime or as ISO-8601 text; other text is an error."""
    return F.lit(datetime.fromisoformat(value) if isinstance(value, str) else value)


def revenue_trend_30d(report: DataFrame, as_of: datetime | str = DEFAULT_TREND_AS_OF) -> DataFrame:
    """Report days whose midnight UTC is at or after ``as_of`` minus 30 days.

    The cutoff keeps ``as_of``'s time of day, so the boundary day counts only
    when ``as_of`` is at midnight. There is no upper bound; null days are out.
    """
    midnight = F.timestamp_micros(F.unix_date("report_date").cast("long") * F.lit(86_400_000_000))
    cutoff = _instant(as_of) - F.make_dt_interval(days=F.lit(30))
    return (
        report.where(midnight >= cutoff)
        .select("report_date", "total_revenue", "net_revenue")
        .orderBy("report_date")
    )
