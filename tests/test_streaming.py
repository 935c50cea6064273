"""Streams and merges end equal to the batch result, across restarts and replays."""

import datetime as dt
import os
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake.operators import history, silver
from orderlake.plans import reports
from orderlake.sources import bronze_lake, tables
from orderlake.streaming import daily_revenue_stream, latest_orders, silver_stream

CUTOFFS = ["2025-04-01T00:00:00Z", "2025-09-01T00:00:00Z"]


def _waves(spark, root):
    docs = bronze_lake.with_ingest_month(bronze_lake.landable(tables.order_docs(spark, root)))
    bounds = [None, *[F.lit(c).try_cast("timestamp") for c in CUTOFFS], None]
    waves = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("landed_at") >= lo)
        if hi is not None:
            cond = cond & (F.col("landed_at") < hi)
        waves.append(docs.where(cond))
    return waves


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_silver_stream_equals_batch_across_restarts(spark, tables_root, workdir):
    root = f"{tables_root}/odd"
    for wave in _waves(spark, root):
        bronze_lake.write_bronze(wave, f"{workdir}/bronze", mode="append")
        silver_stream.run_silver_stream(spark, f"{workdir}/bronze", f"{workdir}/silver", f"{workdir}/ck", files_per_batch=2)
    # A restart with nothing new adds nothing.
    silver_stream.run_silver_stream(spark, f"{workdir}/bronze", f"{workdir}/silver", f"{workdir}/ck")
    got = silver_stream.read_stream_silver(spark, f"{workdir}/silver")
    want = reports.silver_table(spark, root).select(*silver_stream.STREAM_SILVER_COLUMNS)
    assert _same(got, want)


def test_daily_revenue_stream_equals_batch(spark, tables_root, workdir):
    root = f"{tables_root}/odd"
    for wave in _waves(spark, root):
        bronze_lake.write_bronze(wave, f"{workdir}/bronze", mode="append")
        daily_revenue_stream.run_daily_revenue_stream(spark, f"{workdir}/bronze", f"{workdir}/daily", f"{workdir}/ck")
    got = daily_revenue_stream.read_daily_revenue(spark, f"{workdir}/daily")
    assert _same(got, reports.daily_revenue(spark, root))


def test_latest_order_merge_any_batching(spark, tables_root, workdir):
    root = f"{tables_root}/odd"
    docs = tables.order_docs(spark, root)
    late = F.col("landed_at") >= F.lit(CUTOFFS[0]).try_cast("timestamp")
    # Newer documents first, then older ones, then a replay of the newer batch.
    for part in (docs.where(late), docs.where(~late), docs.where(late)):
        latest_orders.merge_latest_orders(spark, f"{workdir}/latest", part, buckets=8)
    got = latest_orders.read_latest_orders(spark, f"{workdir}/latest")
    assert _same(got, history.upsert_latest_orders(docs))


def test_latest_orders_stream_equals_batch_merge(spark, tables_root, workdir):
    root = f"{tables_root}/odd"
    for wave in _waves(spark, root):
        bronze_lake.write_bronze(wave, f"{workdir}/bronze", mode="append")
        latest_orders.run_latest_orders_stream(spark, f"{workdir}/bronze", f"{workdir}/latest", f"{workdir}/ck",
                                               buckets=8, files_per_batch=5)
    got = latest_orders.read_latest_orders(spark, f"{workdir}/latest")
    landed = bronze_lake.with_file_info(bronze_lake.scan_bronze(spark, f"{workdir}/bronze"))
    want = history.upsert_latest_orders(landed)
    assert got.count() > 0
    assert _same(got, want)


def test_daily_revenue_stream_survives_a_crash_inside_a_batch(spark, tables_root, workdir, monkeypatch):
    root = f"{tables_root}/odd"
    real = daily_revenue_stream._replace_days
    crashed = []

    def crash_once(table_path):
        write = real(table_path)

        def write_then_crash(batch, batch_id):
            write(batch, batch_id)
            if batch_id == 1 and not crashed:
                crashed.append(batch_id)
                raise RuntimeError("made-up crash after the batch wrote, before it committed")

        return write_then_crash

    monkeypatch.setattr(daily_revenue_stream, "_replace_days", crash_once)
    for wave in _waves(spark, root):
        bronze_lake.write_bronze(wave, f"{workdir}/bronze", mode="append")
    args = (spark, f"{workdir}/bronze", f"{workdir}/daily", f"{workdir}/ck")
    try:
        daily_revenue_stream.run_daily_revenue_stream(*args, files_per_batch=8)
    except Exception:
        pass
    assert crashed == [1]
    daily_revenue_stream.run_daily_revenue_stream(*args, files_per_batch=8)
    got = daily_revenue_stream.read_daily_revenue(spark, f"{workdir}/daily")
    assert _same(got, reports.daily_revenue(spark, root))


def test_streams_read_files_with_old_times(spark, tables_root, workdir):
    docs = bronze_lake.with_ingest_month(bronze_lake.landable(tables.order_docs(spark, f"{tables_root}/odd")))
    first = docs.where("landed_at < '2025-06-01'")
    bronze_lake.write_bronze(first, f"{workdir}/bronze", mode="append")
    run = lambda: silver_stream.run_silver_stream(spark, f"{workdir}/bronze", f"{workdir}/silver", f"{workdir}/ck")
    run()
    known = set(Path(f"{workdir}/bronze").rglob("*.json"))
    bronze_lake.write_bronze(docs.where("landed_at >= '2025-06-01'"), f"{workdir}/bronze", mode="append")
    old = time.time() - 400 * 86_400
    for path in set(Path(f"{workdir}/bronze").rglob("*.json")) - known:
        os.utime(path, (old, old))
    run()
    assert silver_stream.read_stream_silver(spark, f"{workdir}/silver").count() == silver.silver_orders(docs).count()


def test_merge_refuses_another_bucket_count(spark, tables_root, workdir):
    docs = tables.order_docs(spark, f"{tables_root}/sf0.001")
    latest_orders.merge_latest_orders(spark, f"{workdir}/latest", docs, buckets=4)
    with pytest.raises(ValueError, match="4 buckets"):
        latest_orders.merge_latest_orders(spark, f"{workdir}/latest", docs.limit(5), buckets=8)
