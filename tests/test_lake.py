"""Landing, scanning and writing layers round-trip and can be rerun safely."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators import gold, silver
from orderlake.plans import batch, reports
from orderlake.schemas import ORDER_FIELDS
from orderlake.sources import bronze_lake, tables, versions
from tests.docs import doc, edge_documents, frame, unit


def test_land_bronze_round_trip_keeps_nulls(spark, workdir):
    docs = frame(spark, edge_documents())
    counts = bronze_lake.land_bronze(docs, f"{workdir}/bronze").collect()
    assert [(r["year"], r["month"], r["documents"]) for r in counts] == [(2024, 3, 9)]
    raw = spark.read.text(f"{workdir}/bronze/transactions").collect()
    assert any('"payer":null' in r["value"] for r in raw)
    back = bronze_lake.scan_bronze(spark, f"{workdir}/bronze").select(*ORDER_FIELDS)
    assert back.exceptAll(docs.select(*ORDER_FIELDS)).count() == 0
    assert docs.select(*ORDER_FIELDS).exceptAll(back).count() == 0


def test_land_replaces_only_written_months(spark, workdir):
    march = frame(spark, edge_documents())
    april = frame(spark, [doc("A1", "CREATED", "2024-04-01T00:00:00Z", None, None, landed_at=dt.datetime(2024, 4, 2))])
    bronze_lake.land_bronze(march, f"{workdir}/bronze")
    bronze_lake.land_bronze(april, f"{workdir}/bronze")
    bronze_lake.land_bronze(march, f"{workdir}/bronze")
    back = bronze_lake.scan_bronze(spark, f"{workdir}/bronze")
    assert back.count() == 10
    month = bronze_lake.scan_bronze_month(spark, f"{workdir}/bronze", 2024, 4)
    assert [r["id"] for r in month.collect()] == ["A1"]
    assert [r["month"] for r in month.select("month").collect()] == [4]
    assert all("/year=2024/month=04/" in path for path in month.inputFiles())


def test_land_in_batches_caps_files(spark, workdir):
    docs = frame(spark, edge_documents() * 5)
    stats = bronze_lake.land_in_batches(docs, f"{workdir}/bronze", batch_size=4).collect()
    assert len(stats) == 1
    s = stats[0]
    assert s["documents"] == 45 and s["max_file_documents"] <= 4 and s["files"] >= 12
    april = frame(spark, [doc("A1", "CREATED", "2024-04-01T00:00:00Z", None, None, landed_at=dt.datetime(2024, 4, 2))])
    stats = bronze_lake.land_in_batches(april, f"{workdir}/bronze", batch_size=4)
    assert [(s["year"], s["month"], s["documents"]) for s in stats.collect()] == [(2024, 4, 1)]


def test_unparsable_array_files_are_reported(spark, workdir):
    # Made-up array-layout files: one valid, one cut short.
    (tmp := f"{workdir}/arr/transactions/year=2024/month=03")
    import os

    os.makedirs(tmp)
    with open(f"{tmp}/good.json", "w") as f:
        f.write('[{"id": "G1", "status": "COMPLETED", "purchase_units": []}, {"id": "G2", "status": "CREATED"}]')
    with open(f"{tmp}/cut.json", "w") as f:
        f.write('[{"id": "B1", "status": "COMP')
    rows = bronze_lake.scan_bronze(spark, f"{workdir}/arr", layout="array").collect()
    good = sorted(r["id"] for r in rows if r["corrupt_record"] is None)
    assert good == ["G1", "G2"]
    assert sum(1 for r in rows if r["corrupt_record"] is not None) == 1


def test_silver_write_is_idempotent(spark, tables_root, workdir):
    root = f"{tables_root}/sf0.001"
    first = batch.bronze_to_silver(spark, root, lake=workdir).count()
    again = batch.bronze_to_silver(spark, root, lake=workdir)
    assert again.count() == first
    expected = reports.silver_table(spark, root)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_gold_tables_written_and_reconciled(spark, tables_root, workdir):
    root = f"{tables_root}/sf0.001"
    first = sorted(map(tuple, batch.silver_to_gold(spark, root, lake=workdir).collect()), key=str)
    long = batch.silver_to_gold(spark, root, lake=workdir)
    assert sorted(map(tuple, long.collect()), key=str) == first
    direct = reports.gold_tables_long(spark, root)
    assert long.exceptAll(direct).count() == 0 and direct.exceptAll(long).count() == 0
    recon = reports.gold_reconciliation(spark, root).collect()
    assert len(recon) == 4 and all(r["matches"] for r in recon)
    counts = {r["stage"]: r["rows"] for r in batch.layer_row_counts(spark, root, lake=workdir).collect()}
    assert counts["silver_written"] == counts["gold_read"] == direct.where("gold_table = 'daily_revenue'").agg(F.sum("total_orders")).first()[0]


def same_rows(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_refresh_reads_new_documents_only(spark, workdir):
    sold = lambda order, created, value, landed: doc(order, "COMPLETED", created, [unit("Books", "Credit Card", "USD", value)], None,
                                                     landed_at=dt.datetime(2025, 1, landed))
    # Made-up landings: days 2 and 3, then two later ones that also touch an old day and no day.
    landings = [[sold("A", "2025-01-01", "1.05", 2), sold("B", "2025-01-02", "2", 3)],
                [sold("C", "2025-01-01", "4", 4), sold("D", None, "8", 5), sold("E", "2025-01-04", "x", 5)], [sold("F", "2025-01-04", "16", 6)]]
    everything = []
    for i, landing in enumerate(landings):
        # Older documents are gone from the folder, so their totals can only come from the lake.
        frame(spark, landing).write.parquet(f"{workdir}/{i}/order_docs.parquet")
        everything += landing
        changed = batch.incremental_gold_refresh(spark, f"{workdir}/{i}", "2025-01-02T00:00:00Z", f"{workdir}/lake")
        full = gold.daily_revenue(silver.silver_orders(frame(spark, everything)))
        assert same_rows(batch.read_daily_revenue(spark, f"{workdir}/lake"), full)
        days = {row["order_date"] and row["order_date"].day for row in changed.collect()}
        assert days == [{2}, {1, None}, {4}][i]
        # A run that was stopped before its version was complete, then a repeated one.
        stopped = versions.new_version(spark, f"{workdir}/lake/gold/daily_totals")
        gold.daily_totals(silver.silver_orders(frame(spark, everything))).write.parquet(f"{stopped}/daily_totals")
        assert batch.incremental_gold_refresh(spark, f"{workdir}/{i}", lake=f"{workdir}/lake").isEmpty()
        assert same_rows(batch.read_daily_revenue(spark, f"{workdir}/lake"), full)


def test_daily_run_summary(spark, tables_root, workdir):
    root = f"{tables_root}/sf0.001"
    summary = {r["stage"]: r["rows"] for r in batch.run_daily_batch_report(spark, root).collect()}
    docs = tables.order_docs(spark, root)
    assert summary["bronze_read"] == docs.count()
    assert summary["silver_written"] == silver.silver_orders(docs).count()
    assert summary["checks_failed"] > 0
    try:
        batch.run_daily_batch(spark, root, lake=workdir, files=tables.lake_files(spark, root))
        raised = False
    except batch.QualityGateError:
        raised = True
    assert raised
    assert spark.read.parquet(f"{workdir}/_runs").count() == 7


def test_export_sample_and_quarantine(spark, tables_root, workdir):
    root = f"{tables_root}/odd"
    sample = batch.export_sample(spark, root, lake=workdir).collect()
    assert len(sample) == 100
    ids = [r["id"] for r in sample]
    assert ids == sorted(ids)
    import glob

    assert len(glob.glob(f"{workdir}/samples/orders/*.json")) == 1
    quarantined = batch.bronze_parse_failures(spark, root, lake=workdir).count()
    assert quarantined == tables.order_docs(spark, root).where("corrupt_record is not null").count()


@pytest.mark.parametrize("since", ["2000-01-01T00:00:00Z", "2025-09-15T00:00:00Z"])
def test_incremental_refresh_merged_equals_full_recompute(spark, tables_root, workdir, since):
    root = f"{tables_root}/odd"
    changed = batch.incremental_gold_refresh(spark, root, since=since, lake=workdir)
    full = reports.daily_revenue(spark, root)
    assert same_rows(batch.read_daily_revenue(spark, workdir), full)
    assert not changed.isEmpty() and changed.exceptAll(full).isEmpty()


@pytest.mark.parametrize("unparsable", [0, 3])
def test_daily_run_without_usable_documents_leaves_a_summary(spark, workdir, unparsable):
    # Made-up documents that all fail to parse, or none at all.
    root = f"{workdir}/tables"
    frame(spark, [doc(None, None, None, None, None, corrupt='{"id": "X')] * unparsable).write.parquet(f"{root}/order_docs.parquet")
    summary = batch.run_daily_batch(spark, root, lake=f"{workdir}/a", fail_on_check=False)
    rows = {r["stage"]: r["rows"] for r in summary.collect()}
    assert len(rows) == 7 and rows["bronze_read"] == unparsable and rows["checks_failed"] > 0
    assert [rows[stage] for stage in ("silver_written", "daily_revenue", "category_summary", "payment_summary", "country_summary")] == [0] * 5
    with pytest.raises(batch.QualityGateError, match="bronze"):
        batch.run_daily_batch(spark, root, lake=f"{workdir}/b")
    assert spark.read.parquet(f"{workdir}/b/_runs").count() == 7
