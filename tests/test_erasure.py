"""Erasing payers changes all layers at once or none, and no revenue figure."""

import pytest

from orderlake.plans import batch, erasure, reports
from orderlake.sources import tables, versions


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def root(tables_root):
    return f"{tables_root}/odd"


def expected_files(docs, ids):
    found = {}
    for row in docs.collect():
        hit = (row["payer"] and row["payer"]["payer_id"] in ids) or any(i in (row["corrupt_record"] or "") for i in ids)
        total, n = found.get(row["source_file"], (0, 0))
        found[row["source_file"]] = total + 1, n + bool(hit)
    return {path: counts for path, counts in found.items() if counts[1]}


def test_erased_lake_keeps_all_figures(spark, root, workdir):
    docs = tables.order_docs(spark, root)
    broken = docs.where("corrupt_record is not null").first()["corrupt_record"]
    ids = (erasure.GUEST, broken[5:25])
    found = {row[0]: tuple(row)[1:] for row in erasure.erase_payers(spark, root, ids, workdir).collect()}
    assert found == expected_files(docs, ids)
    version = versions.current_version(spark, workdir)
    new = tables.order_docs(spark, version)
    assert new.count() == docs.count() and new.where(erasure.is_affected(ids)).isEmpty()
    assert rows(reports.gold_tables_long(spark, version)) == rows(reports.gold_tables_long(spark, root))
    assert rows(batch.read_silver(spark, f"{version}/silver/orders")) == rows(reports.silver_table(spark, version))
    assert rows(spark.read.parquet(f"{version}/transactions_gold")) == rows(reports.transactions_gold(spark, version))
    others = docs.where(~erasure.is_affected(ids))
    assert others.exceptAll(new).isEmpty()
    changed = new.exceptAll(others).selectExpr("payer.name.*", "payer.*", "corrupt_record").collect()
    assert all(row[0] is row[1] is row["email_address"] is row["payer_id"] is None for row in changed)
    assert any(row["address"] and row["address"]["country_code"] == "US" for row in changed)
    assert {row["corrupt_record"] for row in changed} == {None, ""}
    # Nothing is left for a second run, which writes no further version.
    assert erasure.erase_payers(spark, root, ids, workdir).count() == 0
    assert versions.current_version(spark, workdir) == version


@pytest.mark.parametrize("step", ["write_silver", "read_silver"])
def test_a_run_that_stops_changes_nothing(spark, tables_root, workdir, monkeypatch, step):
    root = f"{tables_root}/sf0.001"
    assert erasure.erase_payers(spark, root, lake=workdir).count() > 0
    before = versions.current_version(spark, workdir)
    docs = tables.order_docs(spark, before)
    other = docs.where("payer.payer_id is not null").first()["payer"]["payer_id"]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(erasure, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            erasure.erase_payers(spark, root, [other], workdir)
    assert versions.current_version(spark, workdir) == before
    assert erasure.erase_payers(spark, root, [other], workdir).count() > 0
    after = versions.current_version(spark, workdir)
    assert after != before and tables.order_docs(spark, after).count() == docs.count()


def test_ids_must_not_be_empty(spark, root):
    for ids in ([], [""]):
        with pytest.raises(ValueError, match="payer ids"):
            erasure.erase_payers(spark, root, ids)
