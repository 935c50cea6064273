"""Read-only reports over the lake's tables.

Each function takes a session and the folder holding the Parquet tables, and
returns a lazy DataFrame. Silver is derived from the landed documents inside
the same plan (a narrow scan-explode-project), so every report reads only the
columns it needs and Catalyst prunes the rest at the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import utc_date
from orderlake.operators import catalog, forecast, gold, history, payers, quality, reporting, silver, stats
from orderlake.session import checkpoint_root, configure
from orderlake.sources import tables


def _docs(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return tables.order_docs(spark, root)


def _silver(spark: SparkSession, root: str, *unit_fields: str) -> DataFrame:
    """Silver; with ``unit_fields``, only those purchase-unit fields are read."""
    docs = _docs(spark, root)
    if unit_fields:
        docs = silver.narrow_units(docs, unit_fields)
    return silver.silver_orders(docs)


def _units(spark: SparkSession, root: str, *unit_fields: str) -> DataFrame:
    """Silver's columns before units without an amount are dropped; for roll-ups.

    Only the amount and the named purchase-unit fields are read.
    """
    docs = _docs(spark, root)
    if unit_fields:
        docs = silver.narrow_units(docs, unit_fields)
    return silver.silver_units(docs)


def _transactions(spark: SparkSession, root: str) -> DataFrame:
    return reporting.transactions_gold(_units(spark, root, "currency_code", "payment_method"))


# --- silver building blocks -----------------------------------------------------


def explode_purchase_units(spark: SparkSession, root: str) -> DataFrame:
    fields = ("description", "category", "quantity", "payment_method", "currency_code")
    return silver.explode_purchase_units(silver.narrow_units(_docs(spark, root), fields))


def flatten_orders(spark: SparkSession, root: str) -> DataFrame:
    return silver.flatten_orders(_docs(spark, root))


def parse_order_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return silver.parse_order_timestamps(_docs(spark, root))


def cast_order_amounts(spark: SparkSession, root: str) -> DataFrame:
    return silver.cast_order_amounts(silver.narrow_units(_docs(spark, root), ("item_value",)))


def payer_full_name(spark: SparkSession, root: str) -> DataFrame:
    return silver.payer_full_name(_docs(spark, root))


def order_status_flags(spark: SparkSession, root: str) -> DataFrame:
    return silver.order_status_flags(_docs(spark, root))


def recognized_revenue(spark: SparkSession, root: str) -> DataFrame:
    return silver.recognized_revenue(_silver(spark, root, "value"))


def dropped_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    return silver.dropped_incomplete_rows(silver.narrow_units(_docs(spark, root), ()))


def order_dates(spark: SparkSession, root: str) -> DataFrame:
    return silver.order_dates(_silver(spark, root, "value"))


def silver_table(spark: SparkSession, root: str) -> DataFrame:
    """The silver table as a DataFrame, without writing it."""
    return _silver(spark, root)


# --- gold roll-ups --------------------------------------------------------------


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_revenue(_units(spark, root))


def daily_revenue_legacy_refunds(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_revenue(_units(spark, root), legacy_refund_count=True)


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    return gold.category_summary(_units(spark, root, "category"))


def payment_summary(spark: SparkSession, root: str) -> DataFrame:
    return gold.payment_summary(_units(spark, root, "payment_method"))


def country_summary(spark: SparkSession, root: str) -> DataFrame:
    return gold.country_summary(_units(spark, root))


def gold_tables_long(spark: SparkSession, root: str) -> DataFrame:
    """All four gold roll-ups in one long table, from one pass over silver."""
    return gold.gold_long(gold.stacked_rollup(_units(spark, root, "category", "payment_method")))


def ranked_gold(spark: SparkSession, root: str) -> DataFrame:
    return gold.ranked_gold(gold_tables_long(spark, root))


def gold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return gold.gold_reconciliation(gold.stacked_rollup(_units(spark, root, "category", "payment_method")))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return gold.top_countries(_units(spark, root))


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    return gold.headline_kpis(_units(spark, root))


def top_category_share(spark: SparkSession, root: str) -> DataFrame:
    return gold.top_category_share(_units(spark, root, "category"))


def revenue_by_currency(spark: SparkSession, root: str) -> DataFrame:
    return gold.revenue_by_currency(_units(spark, root, "currency_code"))


def daily_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_category_revenue(_units(spark, root, "category"))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return gold.monthly_revenue(_units(spark, root))


def running_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return gold.running_daily_revenue(_units(spark, root))


# --- per-order reporting tables and dashboard queries ---------------------------


def transactions_gold(spark: SparkSession, root: str) -> DataFrame:
    return _transactions(spark, root)


def daily_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    return reporting.daily_revenue_report(_transactions(spark, root))


def payment_method_summary(spark: SparkSession, root: str) -> DataFrame:
    return reporting.payment_method_summary(_transactions(spark, root))


def status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reporting.status_breakdown(_transactions(spark, root))


def payment_method_share(spark: SparkSession, root: str) -> DataFrame:
    return reporting.payment_method_share(payment_method_summary(spark, root))


def top_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    return reporting.top_payment_methods(payment_method_summary(spark, root))


def revenue_trend_30d(
    spark: SparkSession, root: str, as_of: datetime | str = reporting.DEFAULT_TREND_AS_OF
) -> DataFrame:
    return reporting.revenue_trend_30d(daily_revenue_report(spark, root), as_of)


# --- payers, catalogue, sketches ------------------------------------------------


def approx_distinct_payers_daily(spark: SparkSession, root: str) -> DataFrame:
    return payers.approx_distinct_payers_daily(_units(spark, root))


def new_payers_by_day(spark: SparkSession, root: str) -> DataFrame:
    return payers.new_payers_by_day(_units(spark, root))


def top_payers(spark: SparkSession, root: str) -> DataFrame:
    return payers.top_payers(_units(spark, root))


def payer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """How recently, how often and for how much each payer orders, scored from 1 to 5."""
    return payers.payer_rfm_scores(_docs(spark, root))


def payer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """The share of each month's new payers that order again in later months."""
    return payers.payer_retention_cohorts(_units(spark, root, "value"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue products that the same payers buy, and how much more often than by chance."""
    return payers.products_bought_together(_units(spark, root, "description"), tables.product_catalog(spark, root))


def forecast_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each category's completed revenue for the next thirty days, with a backtest on the last thirty."""
    docs = _docs(spark, root)
    newest = docs.agg(F.date_sub(utc_date(F.max("landed_at")), 1)).first()[0]
    last_day = F.lit(newest).cast("date")
    checkpoint_root(spark)
    daily = forecast.daily_category_revenue(_units(spark, root, "category"), last_day).checkpoint()
    return forecast.forecast_category_revenue(daily, last_day)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_order_value_quantiles(_silver(spark, root, "category"))


def unit_price_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    return catalog.unit_price_out_of_range(
        _silver(spark, root, "description", "item_value"), tables.product_catalog(spark, root)
    )


# --- landing history -------------------------------------------------------------


def duplicate_order_ids(spark: SparkSession, root: str) -> DataFrame:
    return history.duplicate_order_ids(_units(spark, root))


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    return history.order_status_history(_docs(spark, root))


def late_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    return history.late_arrivals_by_day(_docs(spark, root))


def landing_volume(spark: SparkSession, root: str) -> DataFrame:
    return history.landing_volume(_docs(spark, root), tables.lake_files(spark, root))


def dq_quarantine_rate(spark: SparkSession, root: str, max_rate: float = 0.01) -> DataFrame:
    """The share of each landing day's documents that did not parse, and whether it is above ``max_rate``."""
    return history.quarantine_rate(_docs(spark, root), max_rate)


def audit_bronze_files(spark: SparkSession, root: str) -> DataFrame:
    """Whether each bronze file was read, and what became of its documents and purchase units."""
    return history.audit_bronze_files(_docs(spark, root), tables.lake_files(spark, root))


def checkout_conversion(spark: SparkSession, root: str) -> DataFrame:
    """How many of each month's orders were ever completed, cancelled or refunded, and how fast."""
    return history.checkout_conversion(_docs(spark, root))


def upsert_latest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each order's latest version over every landed document (one merge of all)."""
    return history.upsert_latest_orders(_docs(spark, root))


def latest_order_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue with every order counted once, at its latest version."""
    return history.latest_order_daily_revenue(upsert_latest_orders(spark, root))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each month's completed revenue changed, at every later month's close."""
    docs = _docs(spark, root)
    newest = docs.agg(F.add_months(F.trunc(utc_date(F.max("landed_at")), "month"), 1)).first()[0]
    return history.revenue_restatements(docs, F.lit(newest).cast("date"))


# --- quality ---------------------------------------------------------------------


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return quality.lake_inventory(tables.lake_files(spark, root))


def dq_layer_gate(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return quality.dq_layer_gate(tables.lake_files(spark, root))


def dq_bronze_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_bronze_checks(tables.lake_files(spark, root), _docs(spark, root))


def dq_silver_checks(spark: SparkSession, root: str, silver_root: str | None = None) -> DataFrame:
    """The seven silver checks, over the silver table at ``silver_root`` or over silver derived from the documents."""
    files = tables.lake_files(spark, root)
    if silver_root:
        written = spark.read.parquet(silver_root)
        return quality.dq_silver_checks(files, written, written.columns)
    sil = _silver(spark, root, "currency_code")
    return quality.dq_silver_checks(files, sil, sil.columns)


def dq_gold_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_gold_checks(tables.lake_files(spark, root), daily_revenue(spark, root))


def quality_suite_report(spark: SparkSession, root: str) -> DataFrame:
    """All twenty checks, run on the tables as they are (nothing written)."""
    docs = _docs(spark, root)
    sil = silver.silver_orders(silver.narrow_units(docs, ("currency_code",)))
    return quality.quality_suite(
        tables.lake_files(spark, root), docs, sil, gold.daily_revenue(sil), sil.columns
    )


def dq_table_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of the reporting tables; the per-order table is built once for all."""
    checkpoint_root(spark)
    tx = _transactions(spark, root).checkpoint()
    return quality.dq_table_constraints(
        tx, reporting.daily_revenue_report(tx), reporting.payment_method_summary(tx)
    )


def dq_api_response_checks(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return quality.dq_api_response_checks(tables.api_responses(spark, root))


# --- order API -------------------------------------------------------------------


def api_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field that the order API sends, and whether bronze has a place for it."""
    from orderlake.sources.api import field_inventory

    configure(spark)
    return field_inventory(tables.api_responses(spark, root))


def fetch_order_details(spark: SparkSession, root: str) -> DataFrame:
    """Normalised order records for every manifest id, from the stored API responses."""
    from orderlake.sources.api import normalize_orders

    configure(spark)
    if tables.exists(spark, tables.table_path(root, "order_manifest")):
        manifest = tables.order_manifest(spark, root)
    else:  # no manifest: nothing to fetch
        manifest = spark.createDataFrame([], tables.ORDER_MANIFEST)
    return normalize_orders(manifest, tables.api_responses(spark, root))
