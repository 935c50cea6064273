"""Synthetic nested orders with the order source's distributions, built on Spark.

Every random draw is a hash of ``(seed, field, row number)``, so the same
``(n, seed, as_of)`` gives the same orders however the rows are partitioned,
and any task can be retried without changing its output. Products come from
the product catalogue, joined by position after a size check.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.schemas import MONEY, PAYMENT_METHODS

# Status probabilities of the order source, in order.
STATUS_WEIGHTS = [("CREATED", 0.50), ("COMPLETED", 0.35), ("CANCELLED", 0.10), ("REFUNDED", 0.05)]

# Currency probabilities of the order source, in order.
CURRENCY_WEIGHTS = [("USD", 0.70), ("EUR", 0.15), ("GBP", 0.08), ("CAD", 0.04), ("AUD", 0.03)]

# Countries payers are drawn from (uniformly).
PAYER_COUNTRIES = ["US", "GB", "DE", "FR", "CA", "AU", "NL", "IT", "ES", "JP"]

_UNIT = float(2**53)
_MICROS_PER_YEAR = 365 * 86_400_000_000
_MICROS_PER_MINUTE = 60_000_000


def _draw(seed: int, name: str) -> Column:
    """A uniform draw in [0, 1) from (seed, field name, row number)."""
    h = F.xxhash64(F.lit(seed), F.lit(name), F.col("row"))
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_UNIT)


def _weighted(u: Column, weights: list[tuple[str, float]]) -> Column:
    expr = None
    acc = 0.0
    for value, w in weights[:-1]:
        acc += w
        expr = F.when(u < acc, value) if expr is None else expr.when(u < acc, value)
    return expr.otherwise(weights[-1][0])


def _pick(u: Column, values: list[str]) -> Column:
    idx = F.floor(u * len(values)).cast("int")
    return F.element_at(F.array(*map(F.lit, values)), idx + 1)


def _iso(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def generate_orders(spark: SparkSession, catalog: DataFrame, n: int, seed: int,
                    as_of: datetime | str) -> DataFrame:
    """n orders with one purchase unit each, flat, with typed columns."""
    as_of_ts = F.lit(as_of.isoformat() if isinstance(as_of, datetime) else as_of).try_cast("timestamp")
    products = catalog.select(
        (F.row_number().over(Window.orderBy("product_name")) - 1).alias("product_index"),
        "product_name",
        "category",
        F.ceil(F.col("min_price") * 100).cast("long").alias("lo"),
        F.floor(F.col("max_price") * 100).cast("long").alias("hi"),
    )
    k = products.count()
    rows = spark.range(n).withColumnRenamed("id", "row")
    created_micros = F.unix_micros(as_of_ts) - F.floor(_draw(seed, "created") * _MICROS_PER_YEAR).cast("long")
    drawn = rows.select(
        "row",
        F.format_string("ORD%015d", F.col("row") + 1).alias("id"),
        _weighted(_draw(seed, "status"), STATUS_WEIGHTS).alias("status"),
        F.floor(_draw(seed, "product") * k).cast("long").alias("product_index"),
        _draw(seed, "price").alias("_price_draw"),
        (F.floor(_draw(seed, "quantity") * 3) + 1).cast("long").alias("quantity"),
        _pick(_draw(seed, "method"), PAYMENT_METHODS).alias("payment_method"),
        _weighted(_draw(seed, "currency"), CURRENCY_WEIGHTS).alias("currency"),
        F.timestamp_micros(created_micros).alias("created_at"),
        (F.floor(_draw(seed, "update") * 60) + 1).cast("long").alias("_minutes"),
        _pick(_draw(seed, "country"), PAYER_COUNTRIES).alias("country_code"),
    )
    joined = drawn.join(products, "product_index")
    cents = F.col("lo") + F.floor(F.col("_price_draw") * (F.col("hi") - F.col("lo") + 1)).cast("long")
    unit_price = (cents.cast("decimal(18,0)") / F.lit(100)).cast(MONEY)
    return joined.select(
        "id",
        "status",
        F.lit("CAPTURE").alias("intent"),
        "created_at",
        F.timestamp_micros(F.unix_micros("created_at") + F.col("_minutes") * _MICROS_PER_MINUTE).alias(
            "updated_at"
        ),
        "product_name",
        "category",
        "quantity",
        "payment_method",
        "currency",
        unit_price.alias("unit_price"),
        (unit_price * F.col("quantity")).cast(MONEY).alias("amount"),
        "country_code",
        "row",
    )


def _money(value: Column) -> Column:
    return F.struct(F.col("currency").alias("currency_code"), value.cast("string").alias("value"))


def as_documents(orders: DataFrame) -> DataFrame:
    """Generated orders as nested order documents, money and times as text."""
    unit = F.struct(
        F.col("product_name").alias("description"),
        F.col("category").alias("category"),
        F.col("quantity").alias("quantity"),
        F.col("payment_method").alias("payment_method"),
        F.struct(
            F.col("currency").alias("currency_code"),
            F.col("amount").cast("string").alias("value"),
            F.struct(_money(F.col("unit_price")).alias("item_total")).alias("breakdown"),
        ).alias("amount"),
    )
    payer_key = F.upper(F.substring(F.sha2(F.concat_ws(":", F.lit("payer"), F.col("row").cast("string")), 256), 1, 12))
    payer = F.struct(
        F.struct(
            F.concat(F.lit("Payer"), F.col("row").cast("string")).alias("given_name"),
            F.lit("Generated").alias("surname"),
        ).alias("name"),
        F.concat(F.lit("payer"), F.col("row").cast("string"), F.lit("@example.com")).alias("email_address"),
        F.concat(F.substring(payer_key, 1, 8), F.lit("-"), F.substring(payer_key, 9, 4)).alias("payer_id"),
        F.struct(F.col("country_code").alias("country_code")).alias("address"),
    )
    return orders.select(
        "id",
        "status",
        "intent",
        _iso(F.col("created_at")).alias("create_time"),
        _iso(F.col("updated_at")).alias("update_time"),
        F.array(unit).alias("purchase_units"),
        payer.alias("payer"),
    )
