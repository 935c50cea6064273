"""Each quality check passes on clean input and fails on input made to break it."""

import datetime as dt

from pyspark.sql import functions as F

from orderlake.operators import gold, silver
from tests.docs import doc, frame, payer, unit

NOW = dt.datetime(2024, 3, 5)


def _files(spark, rows):
    return spark.createDataFrame([(p, l, n, NOW) for p, l, n in rows], "path string, layer string, length bigint, modified_at timestamp")


CLEAN_FILES = [
    ("bronze/transactions/year=2024/month=03/a.json", "bronze", 10),
    ("silver/orders/order_status=COMPLETED/part-0.parquet", "silver", 10),
    *[(f"gold/{t}/part-0.parquet", "gold", 10) for t in ("daily_revenue", "category_summary", "payment_summary", "country_summary")],
]


def _clean_docs(spark):
    ada = payer("Ada", "Lee", "US")
    return frame(spark, [doc("C1", "COMPLETED", "2024-03-01T10:00:00Z", [unit("Books", "Credit Card", "USD", "20.00")], ada),
                         doc("C2", "CREATED", "2024-03-02T10:00:00Z", [unit("Food", "Debit Card", "EUR", "5.00")], ada)])


def _status(df):
    return {(r["layer"], r["check_name"]): (r["status"], r["observed"]) for r in df.collect()}


def test_status_history_splits_a_hot_order(spark):
    import random

    from orderlake.operators import history

    rng = random.Random(5)
    rows = []
    statuses = ["CREATED", "COMPLETED", "REFUNDED", "CANCELLED"]
    base = dt.datetime(2025, 1, 1)
    # One made-up order re-sent 300 times, plus a few ordinary orders.
    for i in range(300):
        t = (base + dt.timedelta(minutes=i // 2)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append(doc("HOT", rng.choice(statuses), t, None, None, update_time=t,
                        landed_at=base + dt.timedelta(hours=i % 7)))
    for k in range(20):
        for j in range(3):
            t = (base + dt.timedelta(days=k, minutes=j)).strftime("%Y-%m-%dT%H:%M:%SZ")
            rows.append(doc(f"O{k}", statuses[(k + j) % 2], t, None, None, update_time=t, landed_at=base))
    docs = frame(spark, rows).cache()
    got = history.order_status_history(docs).collect()
    reuse = "spark.sql.exchange.reuse"
    spark.conf.set(reuse, "false")
    try:
        assert sorted(history.order_status_history(docs.repartition(7)).collect(), key=str) == sorted(got, key=str)
    finally:
        spark.conf.unset(reuse)

    versions = sorted({(r["id"], r["update_time"], r["landed_at"], r["status"]) for r in rows})
    want = []
    for (a, b) in zip(versions, versions[1:]):
        if a[0] == b[0] and a[3] != b[3]:
            want.append((b[0], a[3], b[3], dt.datetime.strptime(b[1], "%Y-%m-%dT%H:%M:%SZ")))
    assert sorted((r["order_id"], r["from_status"], r["to_status"], r["changed_at"]) for r in got) == sorted(want)


def test_instants_end_with_the_text(spark):
    from orderlake.functions import parse_instant

    texts = ["2025-01-01T00:00:00Z", "2025-01-01T00:00:00Z\n", "2025-01-01", "2025-01-01\n"]
    got = spark.createDataFrame([(text,) for text in texts], "t string").select(parse_instant(F.col("t"))).collect()
    assert [row[0] is None for row in got] == [False, True, False, True]


def test_kpis_without_a_usable_amount_are_null(spark):
    from orderlake.operators import gold, silver

    rows = [doc("A", "COMPLETED", "2025-01-01T00:00:00Z", [unit("Books", "Credit Card", "USD", "abc")], payer("A", "B", "US"))]
    got = gold.headline_kpis(silver.silver_units(frame(spark, rows))).first()
    assert (got["total_revenue"], got["total_orders"], got["avg_order_value"]) == (None, 0, None)
