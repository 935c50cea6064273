"""Running totals over tables of any size, by ranges of their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import checkpoint_root


def running_total(rows: DataFrame, value: Column | str, out: str, order: str,
                  within: tuple[str, ...] = (), ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows of the same group.

    Rows are dealt to tasks by ranges of group, ``order`` and ``ties``. Ranges come from
    a sample of the rows themselves, so tasks are even whatever the values and however
    large a group is; only one sum per task and group is added up across tasks. Nulls
    come first. ``rows`` is read twice, to sample and to deal: pass a stored table.
    """
    value = F.col(value) if isinstance(value, str) else value
    keys = [*within, order, *ties]
    checkpoint_root(rows.sparkSession)
    dealt = (rows.withColumn("_v", value.cast("long")).repartitionByRange(*keys)
             .withColumn("_range", F.spark_partition_id()).checkpoint())
    earlier = lambda column, groups, by: F.coalesce(F.sum(column).over(
        Window.partitionBy(*groups).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = dealt.groupBy(*within, "_range").agg(F.sum("_v").alias("_s"))
    starts = sums.select(*[F.col(name).alias(f"_in_{name}") for name in within], F.col("_range").alias("_at"),
                         earlier("_s", within, ["_range"]).alias("_start"))
    same = F.col("_range") == F.col("_at")
    for name in within:
        same = same & F.col(name).eqNullSafe(F.col(f"_in_{name}"))
    inner = earlier("_v", [*within, "_range"], [order, *ties])
    return (dealt.withColumn("_inner", inner).join(starts, same)
            .withColumn(out, F.col("_start") + F.col("_inner"))
            .select(*[name for name in rows.columns if name != out], out))
