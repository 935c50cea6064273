"""Bronze documents to the flat, typed silver table.

Every step here is narrow: a generator (explode) and projections, with no
shuffle, so silver scales with the number of input files and is written by the
same tasks that read bronze.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import parse_instant, parse_money, payer_display_name, utc_date
from orderlake.schemas import MONEY, SILVER_COLUMNS


# Purchase-unit fields by short name, with their path inside a unit.
UNIT_FIELDS = {
    "description": "description",
    "category": "category",
    "quantity": "quantity",
    "payment_method": "payment_method",
    "currency_code": "amount.currency_code",
    "value": "amount.value",
    "item_currency": "amount.breakdown.item_total.currency_code",
    "item_value": "amount.breakdown.item_total.value",
}


# Types of the purchase-unit fields, for fields a narrowed unit does not carry.
UNIT_TYPES = {name: ("bigint" if name == "quantity" else "string") for name in UNIT_FIELDS}


def narrow_units(docs: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Documents whose purchase units carry only the named fields (and the amount).

    The unit array is rebuilt from one array per field (``arrays_zip``), flat,
    with the short field names of ``UNIT_FIELDS``. Spark prunes such per-field
    arrays at the Parquet scan, which it cannot do for several fields read
    through ``explode``: a roll-up by category then reads each unit's category
    and amount, not its description or prices. The operators here read units
    through ``unit_field``, which accepts either layout.
    """
    names = sorted(set(fields) | {"value"})
    unknown = set(names) - set(UNIT_FIELDS)
    if unknown:
        raise ValueError(f"unknown purchase-unit fields {sorted(unknown)}")
    zipped = F.arrays_zip(*[F.col(f"purchase_units.{UNIT_FIELDS[n]}").alias(n) for n in names])
    return docs.withColumn("purchase_units", zipped)


def unit_field(docs: DataFrame):
    """Accessor ``name -> Column`` for a field of the exploded unit ``u``.

    Works for units as landed (nested) and as narrowed by ``narrow_units``
    (flat); a field a narrowed unit lacks reads as null.
    """
    element = docs.schema["purchase_units"].dataType.elementType
    present = set(element.fieldNames())
    if "amount" in present:
        return lambda name: F.col(f"u.{UNIT_FIELDS[name]}")
    return lambda name: F.col(f"u.{name}") if name in present else F.lit(None).cast(UNIT_TYPES[name])


def explode_units(docs: DataFrame, *keep: str, with_index: bool = False) -> DataFrame:
    """One row per purchase unit, the unit as ``u``.

    Documents whose ``purchase_units`` is null or empty give no row (not the
    outer variant). ``keep`` names document columns carried along.
    ``with_index`` adds ``unit_index``, the 0-based position in the array; it is
    off by default because Spark prunes unused nested unit fields at the Parquet
    scan through ``explode`` but not through ``posexplode``, and unit
    descriptions are long.
    """
    if with_index:
        return docs.select(*keep, F.posexplode("purchase_units").alias("unit_index", "u"))
    return docs.select(*keep, F.explode("purchase_units").alias("u"))


def explode_purchase_units(docs: DataFrame) -> DataFrame:
    """Purchase units with their position and raw unit fields."""
    u = unit_field(docs)
    units = explode_units(docs, "id", with_index=True)
    return units.select(
        F.col("id").alias("order_id"),
        F.col("unit_index").cast("int").alias("unit_index"),
        u("description").alias("description"),
        u("category").alias("category"),
        u("quantity").alias("quantity"),
        u("payment_method").alias("payment_method"),
        u("currency_code").alias("currency_code"),
        u("value").alias("amount_value"),
    )


def _flat_columns(u) -> list[Column]:
    """The sixteen renamed order, unit and payer fields, values as landed."""
    return [
        F.col("id").alias("order_id"),
        F.col("status").alias("order_status"),
        F.col("intent"),
        F.col("create_time"),
        F.col("update_time"),
        u("description").alias("product_name"),
        u("category").alias("product_category"),
        u("quantity").alias("quantity"),
        u("payment_method").alias("payment_method"),
        u("currency_code").alias("currency"),
        u("value").alias("amount_text"),
        u("item_value").alias("unit_price_text"),
        F.col("payer.name.given_name").alias("given_name"),
        F.col("payer.name.surname").alias("surname"),
        F.col("payer.email_address").alias("payer_email"),
        F.col("payer.payer_id").alias("payer_id"),
        F.col("payer.address.country_code").alias("country_code"),
    ]


def flatten_orders(docs: DataFrame) -> DataFrame:
    """One row per purchase unit with order and payer fields, nothing parsed yet."""
    u = unit_field(docs)
    return explode_units(docs, "id", "status", "intent", "create_time", "update_time", "payer").select(
        *_flat_columns(u)
    )


def parse_order_timestamps(docs: DataFrame) -> DataFrame:
    """Each document's creation and update text beside the instants they denote."""
    return docs.select(
        "id",
        "create_time",
        parse_instant(F.col("create_time")).alias("created_at"),
        "update_time",
        parse_instant(F.col("update_time")).alias("updated_at"),
    )


def cast_order_amounts(docs: DataFrame) -> DataFrame:
    """Each purchase unit's amount and unit-price text beside their exact values."""
    u = unit_field(docs)
    units = explode_units(docs, "id", with_index=True)
    amount = u("value")
    price = u("item_value")
    return units.select(
        F.col("id").alias("order_id"),
        F.col("unit_index").cast("int").alias("unit_index"),
        amount.alias("amount_text"),
        parse_money(amount).alias("total_amount"),
        price.alias("unit_price_text"),
        parse_money(price).alias("unit_price"),
    )


def status_flag(status: Column, value: str) -> Column:
    """True exactly when status equals value (case and spaces matter); never null."""
    return status.eqNullSafe(F.lit(value))


def order_status_flags(docs: DataFrame) -> DataFrame:
    """Completed and refunded flags for each document."""
    return docs.select(
        "id",
        "status",
        status_flag(F.col("status"), "COMPLETED").alias("is_completed"),
        status_flag(F.col("status"), "REFUNDED").alias("is_refunded"),
    )


def payer_full_name(docs: DataFrame) -> DataFrame:
    """Each document's payer display name."""
    return docs.select(
        "id",
        payer_display_name(F.col("payer.name.given_name"), F.col("payer.name.surname")).alias(
            "payer_name"
        ),
    )


def recognized_revenue_column(is_completed: Column, amount: Column) -> Column:
    """The amount when the order is completed, otherwise 0.00."""
    return F.when(is_completed, amount).otherwise(F.lit(0).cast(MONEY)).cast(MONEY)


def purchase_unit_rows(docs: DataFrame, *extra: str, with_index: bool = False) -> DataFrame:
    """Every purchase unit typed as in silver, before incomplete rows are dropped.

    ``extra`` names document columns (``source_file``, ``landed_at``) kept after
    the silver columns, for jobs that need to know where a row came from.
    ``with_index`` adds ``unit_index`` (see ``explode_units``).
    """
    u = unit_field(docs)
    units = explode_units(
        docs, "id", "status", "intent", "create_time", "update_time", "payer", *extra,
        with_index=with_index,
    )
    status = F.col("status")
    amount = parse_money(u("value"))
    completed = status_flag(status, "COMPLETED")
    return units.select(
        F.col("id").alias("order_id"),
        status.alias("order_status"),
        F.col("intent"),
        parse_instant(F.col("create_time")).alias("created_at"),
        parse_instant(F.col("update_time")).alias("updated_at"),
        u("description").alias("product_name"),
        u("category").alias("product_category"),
        u("quantity").alias("quantity"),
        u("payment_method").alias("payment_method"),
        u("currency_code").alias("currency"),
        amount.alias("total_amount"),
        parse_money(u("item_value")).alias("unit_price"),
        payer_display_name(F.col("payer.name.given_name"), F.col("payer.name.surname")).alias(
            "payer_name"
        ),
        F.col("payer.email_address").alias("payer_email"),
        F.col("payer.payer_id").alias("payer_id"),
        F.col("payer.address.country_code").alias("country_code"),
        completed.alias("is_completed"),
        status_flag(status, "REFUNDED").alias("is_refunded"),
        recognized_revenue_column(completed, amount).alias("revenue"),
        u("value").alias("amount_text"),
        *([F.col("unit_index").cast("int").alias("unit_index")] if with_index else []),
        *extra,
    )


def silver_orders(docs: DataFrame, *extra: str) -> DataFrame:
    """The silver table: one typed row per purchase unit with an id and an amount.

    Nothing is deduplicated; repeated and re-sent documents each give rows. Rows
    whose order id or amount is null are dropped; empty ids and negative amounts
    stay.
    """
    rows = purchase_unit_rows(docs, *extra)
    return rows.where(F.col("order_id").isNotNull() & F.col("total_amount").isNotNull()).select(
        *SILVER_COLUMNS, *extra
    )


def silver_units(docs: DataFrame, *extra: str) -> DataFrame:
    """Silver's columns for every purchase unit of a document with an id.

    Unlike ``silver_orders``, units whose amount did not parse are kept (with a
    null ``total_amount``). Aggregations that count only rows with an amount
    give the same results over either input, and this one lets Spark prune
    unused nested unit fields at the Parquet scan: a filter on exploded units
    would block that pruning, while the id filter here applies to whole
    documents before the explode.
    """
    with_id = docs.where(F.col("id").isNotNull())
    return purchase_unit_rows(with_id, *extra).select(*SILVER_COLUMNS, *extra)


def recognized_revenue(silver: DataFrame) -> DataFrame:
    return silver.select("order_id", "order_status", "total_amount", "revenue")


def dropped_incomplete_rows(docs: DataFrame) -> DataFrame:
    """Purchase-unit rows silver drops, with why: ``missing_id`` or ``bad_amount``."""
    rows = purchase_unit_rows(docs, "source_file", with_index=True)
    dropped = rows.where(F.col("order_id").isNull() | F.col("total_amount").isNull())
    return dropped.select(
        "source_file",
        "order_id",
        "unit_index",
        "amount_text",
        F.when(F.col("order_id").isNull(), "missing_id").otherwise("bad_amount").alias("reason"),
    )


def with_order_date(silver: DataFrame) -> DataFrame:
    """Adds ``order_date``, the UTC calendar day of ``created_at``."""
    return silver.withColumn("order_date", utc_date(F.col("created_at")))


def order_dates(silver: DataFrame) -> DataFrame:
    return with_order_date(silver).select("order_id", "created_at", "order_date")
