"""Trusted order rows: known values in their usual spelling, and a reason where a row can't be used."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import parse_money
from orderlake.operators.history import latest_documents
from orderlake.schemas import CURRENCIES, ORDER_STATUSES, PAYMENT_METHODS


def usual_spelling(value: Column, known: list[str]) -> Column:
    """The value without surrounding spaces, spelt as the known value that differs only in the case of A-Z."""
    trimmed = F.trim(value)
    folded = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    spelling = F.create_map(*[F.lit(text) for each in known for text in (each.lower(), each)])
    return F.coalesce(F.try_element_at(spelling, folded), trimmed)


def reject_reason() -> Column:
    """The first of status, amount and currency that makes a clean row unusable, else null."""
    unknown = lambda name, known: F.col(name).isNull() | ~F.col(name).isin(known)
    return (F.when(unknown("order_status", ORDER_STATUSES), "status")
            .when(F.col("total_amount").isNull() | (F.col("total_amount") < 0), "amount")
            .when(unknown("currency", CURRENCIES), "currency"))


def with_trimmed_ids(docs: DataFrame) -> DataFrame:
    return docs.withColumn("id", F.trim("id"))


def clean_orders(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per purchase unit of every order's latest version, mended, with its reject_reason.

    Ids count without surrounding spaces. The catalogue decides a known product's
    category. Where documents of the same version differ, each column takes its largest
    mended value, so repeated documents change nothing.
    """
    latest = latest_documents(with_trimmed_ids(docs), "status", "purchase_units")
    units = latest.select("order_id", "status", F.posexplode("purchase_units").alias("unit_index", "unit")).select(
        "order_id", "unit_index",
        usual_spelling(F.col("status"), ORDER_STATUSES).alias("order_status"),
        F.col("unit.description").alias("product_name"),
        F.col("unit.category").alias("landed_category"),
        usual_spelling(F.col("unit.payment_method"), PAYMENT_METHODS).alias("payment_method"),
        usual_spelling(F.col("unit.amount.currency_code"), CURRENCIES).alias("currency"),
        parse_money(F.col("unit.amount.value")).alias("total_amount"))
    categories = catalog.groupBy("product_name").agg(F.max("category").alias("catalog_category"))
    mended = units.join(categories, "product_name", "left").withColumn(
        "product_category", F.coalesce("catalog_category", "landed_category"))
    columns = ["order_status", "product_name", "product_category", "payment_method", "currency", "total_amount"]
    return mended.groupBy("order_id", "unit_index").agg(*[F.max(name).alias(name) for name in columns]).select(
        "order_id", "unit_index", *columns, reject_reason().alias("reject_reason"))
