"""Schemas and value domains of the order lake.

Bronze documents are read with these explicit schemas instead of inferring one:
inference costs an extra pass over the data and breaks when a field happens to
be absent from every document.
"""

from __future__ import annotations

from pyspark.sql import types as T

_MONEY = T.StructType(
    [
        T.StructField("currency_code", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

PURCHASE_UNIT = T.StructType(
    [
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField(
            "amount",
            T.StructType(
                [
                    T.StructField("currency_code", T.StringType()),
                    T.StructField("value", T.StringType()),
                    T.StructField(
                        "breakdown",
                        T.StructType([T.StructField("item_total", _MONEY)]),
                    ),
                ]
            ),
        ),
    ]
)

PAYER = T.StructType(
    [
        T.StructField(
            "name",
            T.StructType(
                [
                    T.StructField("given_name", T.StringType()),
                    T.StructField("surname", T.StringType()),
                ]
            ),
        ),
        T.StructField("email_address", T.StringType()),
        T.StructField("payer_id", T.StringType()),
        T.StructField("address", T.StructType([T.StructField("country_code", T.StringType())])),
    ]
)

# One order document as the order source emits it.
ORDER_DOCUMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("intent", T.StringType()),
        T.StructField("create_time", T.StringType()),
        T.StructField("update_time", T.StringType()),
        T.StructField("purchase_units", T.ArrayType(PURCHASE_UNIT)),
        T.StructField("payer", PAYER),
    ]
)

ORDER_FIELDS = [f.name for f in ORDER_DOCUMENT.fields]

# The landed-document table: the document plus where and when it landed, and the
# raw text of documents that did not parse (their order fields are then null).
ORDER_DOCS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        *ORDER_DOCUMENT.fields,
        T.StructField("corrupt_record", T.StringType()),
    ]
)

MONEY = T.DecimalType(18, 2)

SILVER = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("intent", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("total_amount", MONEY),
        T.StructField("unit_price", MONEY),
        T.StructField("payer_name", T.StringType()),
        T.StructField("payer_email", T.StringType()),
        T.StructField("payer_id", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("is_completed", T.BooleanType(), nullable=False),
        T.StructField("is_refunded", T.BooleanType(), nullable=False),
        T.StructField("revenue", MONEY),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER.fields]

# Order statuses the order source emits.
ORDER_STATUSES = ["CREATED", "COMPLETED", "CANCELLED", "REFUNDED"]

# Currencies the order source settles in.
CURRENCIES = ["USD", "EUR", "GBP", "CAD", "AUD"]

# Payment methods the order source offers.
PAYMENT_METHODS = ["Wallet Balance", "Credit Card", "Debit Card", "Bank Transfer"]

# Gold roll-ups and the silver column each one groups by.
GOLD_TABLES = {
    "daily_revenue": "order_date",
    "category_summary": "product_category",
    "payment_summary": "payment_method",
    "country_summary": "country_code",
}

# Columns a silver table must carry for the downstream jobs.
SILVER_REQUIRED_COLUMNS = [
    "order_id",
    "order_status",
    "product_name",
    "total_amount",
    "currency",
    "payer_email",
]

# Top-level keys every bronze document must carry.
BRONZE_REQUIRED_KEYS = ["id", "status", "purchase_units", "payer"]
