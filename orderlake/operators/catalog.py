"""Checks of sold units against the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unit_price_out_of_range(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalogue product: units sold, and those priced below or above its range.

    Product names match exactly. Spark broadcasts the catalogue when it is small;
    the per-product counts are combined map-side.
    """
    ranges = catalog.select("product_name", "min_price", "max_price")
    sold = silver.where(F.col("unit_price").isNotNull()).select("product_name", "unit_price")
    matched = sold.join(ranges, "product_name")
    price = F.col("unit_price").cast("double")
    counts = matched.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(price < F.col("min_price")).alias("below_min"),
        F.count_if(price > F.col("max_price")).alias("above_max"),
    )
    return catalog.select("product_name").join(counts, "product_name", "left").select(
        "product_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("units", "below_min", "above_max")],
    )
