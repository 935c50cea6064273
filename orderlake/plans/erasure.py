"""Erase payers' personal data from all layers of a lake at once."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import reporting
from orderlake.plans.batch import read_silver, write_silver
from orderlake.session import checkpoint_root, configure, scratch_dir
from orderlake.sources import tables, versions

#: The guest checkout's shared payer id.
GUEST = "7C4E19A2-B05D"

_PERSONAL = ("name.given_name", "name.surname", "email_address", "payer_id")


def is_affected(payer_ids: Iterable[str]) -> Column:
    """Whether a document is of one of the payers, or did not parse and mentions one."""
    ids = sorted(set(payer_ids))
    if not ids or not all(ids):
        raise ValueError("payer ids must be given and not empty")
    mentions = reduce(Column.__or__, [F.contains(F.col("corrupt_record"), F.lit(each)) for each in ids])
    return F.coalesce(F.col("payer.payer_id").isin(ids), F.lit(False)) | F.coalesce(mentions, F.lit(False))


def erased(docs: DataFrame, payer_ids: Iterable[str]) -> DataFrame:
    """The documents without the payers' names, addresses and ids, and without texts that mention them."""
    affected = is_affected(payer_ids)
    payer = reduce(lambda payer, path: payer.withField(path, F.lit(None).cast("string")), _PERSONAL, F.col("payer"))
    return docs.withColumns({
        "payer": F.when(affected, payer).otherwise(F.col("payer")),
        "corrupt_record": F.when(affected & F.col("corrupt_record").isNotNull(), "").otherwise(F.col("corrupt_record")),
    })


def erase_payers(spark: SparkSession, root: str, payer_ids: Iterable[str] = (GUEST,), lake: str | None = None) -> DataFrame:
    """Write a lake version without the payers' personal data; return the files that held some.

    Reads the documents of the lake's current version, or at first those under ``root``,
    which stay untouched. The new version holds order_docs.parquet (so reports run on its
    folder), silver/orders and transactions_gold, and takes effect when all are
    written: a run that fails in between changes nothing and can be repeated. Amounts,
    countries and statuses stay, and so do all revenue figures. Older versions still
    hold the data; delete their folders once no job reads them.
    """
    configure(spark)
    payer_ids = tuple(payer_ids)
    lake = (lake or scratch_dir(spark, "erased")).rstrip("/")
    docs = tables.order_docs(spark, versions.current_version(spark, lake) or root)
    checkpoint_root(spark)
    found = docs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(is_affected(payer_ids)).alias("erased"),
    ).where("erased > 0").checkpoint()
    if found.isEmpty():
        return found
    version = versions.new_version(spark, lake)
    erased(docs, payer_ids).write.parquet(tables.table_path(version, "order_docs"))
    silver = write_silver(tables.order_docs(spark, version), f"{version}/silver/orders")
    reporting.transactions_gold(read_silver(spark, silver.path)).write.parquet(f"{version}/transactions_gold")
    versions.complete(spark, version)
    return found
