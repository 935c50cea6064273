"""Silver rules and gold roll-ups on hand-built documents."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.functions import mean_half_up, parse_instant, parse_money, percent_half_up
from orderlake.operators import gold, silver
from tests.docs import edge_documents, frame


def _by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_silver_keeps_six_rows(spark):
    rows = silver.silver_orders(frame(spark, edge_documents())).collect()
    assert len(rows) == 6
    ids = sorted(r["order_id"] for r in rows)
    assert ids == ["", "E1", "E2", "E3", "E3", "E4"]
    e4 = [r for r in rows if r["order_id"] == "E4"][0]
    assert e4["payer_name"] == "" and e4["product_category"] is None
    empty = [r for r in rows if r["order_id"] == ""][0]
    assert empty["created_at"] is None and empty["total_amount"] == Decimal("-3.00")
    assert empty["revenue"] == Decimal("0.00")
    assert [r for r in rows if r["order_id"] == "E2"][0]["payer_name"] == "Bo"


def test_daily_revenue_edge_rollup(spark):
    daily = _by_key(gold.daily_revenue(silver.silver_orders(frame(spark, edge_documents()))), "order_date")
    assert daily[None] == {"order_date": None, "total_orders": 1, "total_revenue": -3.0,
                           "net_revenue": 0.0, "avg_order_value": -3.0, "total_refunds": 0}
    d1 = daily[dt.date(2024, 3, 1)]
    assert (d1["total_orders"], d1["total_revenue"], d1["net_revenue"], d1["avg_order_value"], d1["total_refunds"]) == (
        2, 30.01, 20.0, 15.01, 1)
    d2 = daily[dt.date(2024, 3, 2)]
    assert (d2["total_orders"], d2["total_revenue"], d2["net_revenue"], d2["avg_order_value"]) == (3, 17.0, 10.0, 5.67)


def test_category_and_legacy_refunds(spark):
    sil = silver.silver_orders(frame(spark, edge_documents()))
    cats = _by_key(gold.category_summary(sil), "product_category")
    assert cats["Books"] == {"product_category": "Books", "total_orders": 3, "total_revenue": 24.5,
                             "avg_order_value": 11.5, "refund_rate_pct": 33.33}
    assert cats["Food"]["avg_order_value"] == 1.25 and cats["Food"]["total_revenue"] == 5.5
    assert cats[None]["total_orders"] == 1
    legacy = gold.category_summary(sil, legacy_refund_count=True).collect()
    assert all(r["refund_rate_pct"] == 100.0 for r in legacy)
    legacy_daily = gold.daily_revenue(sil, legacy_refund_count=True).collect()
    assert all(r["total_refunds"] == r["total_orders"] for r in legacy_daily)


def test_methods_and_countries(spark):
    sil = silver.silver_orders(frame(spark, edge_documents()))
    methods = _by_key(gold.payment_summary(sil), "payment_method")
    assert methods["Credit Card"]["total_orders"] == 3 and methods["Credit Card"]["avg_order_value"] == 10.0
    assert methods["Debit Card"]["total_revenue"] == 0.0
    countries = _by_key(gold.country_summary(sil), "country_code")
    assert countries["DE"]["avg_order_value"] == 5.0 and countries[None]["total_orders"] == 1


def test_parse_instant_shapes(spark):
    texts = [
        ("2024-03-01T23:30:00-05:00", dt.datetime(2024, 3, 2, 4, 30)),
        ("2024-03-01T10:00:00.123456Z", dt.datetime(2024, 3, 1, 10, 0, 0, 123456)),
        ("2024-03-01T10:00:00+05:30", dt.datetime(2024, 3, 1, 4, 30)),
        ("2024-03-01", dt.datetime(2024, 3, 1)),
        ("2025-13-45T99:00:00Z", None),
        ("2024-03-01 10:00:00", None),
        ("2024-03-01T10:00:00", None),
        ("2024-03-01T10:00:00.1234567Z", None),
        ("nope", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(texts, "t string, want timestamp")
    got = df.select(parse_instant(F.col("t")).alias("got"), "want").collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_parse_money_shapes(spark):
    texts = [("20.00", "20.00"), ("5.5", "5.50"), (" 7 ", "7.00"), ("1.005", "1.01"), ("-2.345", "-2.35"),
             ("+3.1", "3.10"), ("abc", None), ("", None), ("NaN", None), ("Infinity", None), ("1e5", None),
             ("9999999999999999.99", "9999999999999999.99"), ("12345678901234567.00", None), (None, None)]
    df = spark.createDataFrame(texts, "t string, want string")
    got = df.select(parse_money(F.col("t")).cast("string").alias("got"), "want").collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_half_up_rounding_is_exact(spark):
    cases = [  # (total, count, mean) with exact halves and near-halves
        ("0.05", 2, "0.03"), ("-0.05", 2, "-0.03"), ("0.01", 3, "0.00"), ("0.02", 3, "0.01"),
        ("10.01", 2, "5.01"), ("1000000000000.01", 2, "500000000000.01"), ("0.00", 5, "0.00"),
    ]
    df = spark.createDataFrame([(Decimal(t), n, m) for t, n, m in cases], "t decimal(28,2), n bigint, m string")
    got = df.select(mean_half_up(F.col("t"), F.col("n")).cast("string").alias("got"), "m").collect()
    assert [r["got"] for r in got] == [r["m"] for r in got]
    pct = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 0)], "p bigint, w bigint")
    got = [r[0] for r in pct.select(percent_half_up(F.col("p"), F.col("w")).cast("string")).collect()]
    assert got == ["33.33", "66.67", "12.50", None]


def test_silver_plan_is_narrow(spark, tables_root):
    from orderlake.sources import tables

    plan = silver.silver_orders(tables.read_table(spark, f"{tables_root}/sf0.001", "order_docs"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_reports_prune_columns(spark, tables_root):
    from orderlake.plans import reports

    plan = reports.daily_revenue(spark, f"{tables_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("source_file", "landed_at", "corrupt_record", "intent", "email_address"):
        assert unused not in read_schema, read_schema


def test_keyed_rollups_read_only_their_unit_fields(spark, tables_root):
    from orderlake.plans import reports

    root = f"{tables_root}/sf0.001"
    for report, absent in (
        (reports.category_summary, ("description", "payment_method", "quantity", "item_total")),
        (reports.transactions_gold, ("description", "category", "quantity", "item_total")),
        (reports.daily_revenue, ("description", "category", "payment_method", "currency_code")),
    ):
        plan = report(spark, root)._jdf.queryExecution().executedPlan().toString()
        read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
        for field in absent:
            assert field not in read_schema, (report.__name__, read_schema)


def test_empty_silver_edge_results(spark):
    empty = silver.silver_orders(frame(spark, []))
    kpis = gold.headline_kpis(empty).collect()
    assert [tuple(r) for r in kpis] == [(None, 0, None)]
    assert gold.top_category_share(empty).count() == 0
    assert gold.daily_revenue(empty).count() == 0


def test_share_is_null_when_all_revenue_is_zero(spark):
    from tests.docs import doc, payer, unit

    # Made-up orders, none completed, so completed revenue is zero everywhere.
    rows = [doc("Z1", "CREATED", "2024-03-01T10:00:00Z", [unit("Books", "Credit Card", "USD", "5.00")], payer("A", "B", "US")),
            doc("Z2", "CANCELLED", "2024-03-01T10:00:00Z", [unit("Food", "Credit Card", "USD", "7.00")], payer("A", "B", "US"))]
    share = gold.top_category_share(silver.silver_orders(frame(spark, rows))).collect()
    assert len(share) == 1 and share[0]["share_pct"] is None and share[0]["total_revenue"] == 0.0
    assert share[0]["product_category"] == "Books"
