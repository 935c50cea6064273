"""The order generator, the API fetch and the approximate reports."""

import datetime as dt
import math

from pyspark.sql import functions as F

from orderlake.operators import payers, silver
from orderlake.plans import batch, reports
from orderlake.sources import generator, tables

AS_OF = "2026-01-06T06:00:00Z"


def test_generator_is_deterministic_and_distributed(spark, tables_root):
    catalog = tables.product_catalog(spark, f"{tables_root}/sf0.001")
    n = 20000
    a = generator.generate_orders(spark, catalog, n, 7, AS_OF)
    b = generator.generate_orders(spark, catalog.repartition(3), n, 7, AS_OF).repartition(11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.select("id").distinct().count() == n
    shares = {r["status"]: r["count"] / n for r in a.groupBy("status").count().collect()}
    for status, p in generator.STATUS_WEIGHTS:
        assert abs(shares[status] - p) < 4 * math.sqrt(p * (1 - p) / n)
    cur = {r["currency"]: r["count"] / n for r in a.groupBy("currency").count().collect()}
    for c, p in generator.CURRENCY_WEIGHTS:
        assert abs(cur[c] - p) < 4 * math.sqrt(p * (1 - p) / n)
    joined = a.join(catalog, "product_name")
    assert joined.where("unit_price < min_price or unit_price > max_price").count() == 0
    assert a.where("amount != unit_price * quantity or quantity not between 1 and 3").count() == 0
    minutes = (F.unix_micros("updated_at") - F.unix_micros("created_at")) / 60_000_000
    assert a.where((minutes < 1) | (minutes > 60) | (minutes != F.floor(minutes))).count() == 0
    as_of = dt.datetime(2026, 1, 6, 6)
    bounds = a.agg(F.min("created_at"), F.max("created_at")).first()
    assert bounds[0] >= as_of - dt.timedelta(days=365) and bounds[1] <= as_of


def test_generated_orders_land_and_pass_silver(spark, tables_root, workdir):
    root = f"{tables_root}/sf0.001"
    orders = batch.generate_and_land_orders(spark, root, n=2500, lake=workdir)
    from orderlake.sources import bronze_lake

    landed = bronze_lake.scan_bronze(spark, f"{workdir}/bronze")
    assert landed.count() == 2500
    assert [(r["year"], r["month"]) for r in landed.select("year", "month").distinct().collect()] == [(2026, 1)]
    rows = silver.silver_orders(landed)
    assert rows.count() == 2500
    assert rows.select(F.sum("total_amount")).first()[0] == orders.select(F.sum("amount")).first()[0]


def test_stored_responses_take_latest_attempt(spark, tables_root):
    root = f"{tables_root}/odd"
    out = reports.fetch_order_details(spark, root)
    manifest_ids = tables.order_manifest(spark, root).select("order_id").distinct().count()
    assert out.count() == manifest_ids
    assert out.where("(error is null) = (order_id is null)").count() == 0


def test_distinct_payer_estimate_within_five_percent(spark, tables_root):
    root = f"{tables_root}/sf0.01"
    sil = reports.silver_table(spark, root)
    est = payers.approx_distinct_payers_daily(sil)
    exact = (sil.select("payer_id", F.to_date("created_at").alias("order_date"))
             .where("payer_id is not null and order_date is not null")
             .groupBy("order_date").agg(F.count_distinct("payer_id").alias("exact"), F.count(F.lit(1)).alias("n")))
    joined = est.join(exact, "order_date", "full").collect()
    assert all(r["rows"] == r["n"] for r in joined)
    assert all(abs(r["distinct_payers_estimate"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)


def test_missing_manifest_gives_empty_result(spark, tables_root, workdir):
    import os

    src = f"{tables_root}/odd"
    os.symlink(f"{src}/api_responses.parquet", f"{workdir}/api_responses.parquet")
    assert reports.fetch_order_details(spark, workdir).count() == 0
