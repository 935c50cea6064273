"""Small order documents built for tests. All names and values are made up."""

from __future__ import annotations

import datetime as dt

from orderlake.schemas import ORDER_DOCS

T0 = "2024-03-01T10:00:00+00:00"
LANDED = dt.datetime(2024, 3, 5, 8, 0, 0)


def unit(category, method, currency, value, description="Notebook", quantity=1, price="10.0"):
    return {
        "description": description,
        "category": category,
        "quantity": quantity,
        "payment_method": method,
        "amount": {
            "currency_code": currency,
            "value": value,
            "breakdown": {"item_total": {"currency_code": currency, "value": price}},
        },
    }


def payer(given, surname, country, email="ada@example.com", payer_id="0A1B2C3D-4E5F"):
    return {
        "name": {"given_name": given, "surname": surname},
        "email_address": email,
        "payer_id": payer_id,
        "address": {"country_code": country},
    }


def doc(id, status, create_time, units, who, update_time=None, landed_at=LANDED,
        source_file="bronze/transactions/year=2024/month=03/orders_batch_00000001.json", corrupt=None):
    return {
        "source_file": source_file,
        "landed_at": landed_at,
        "id": id,
        "status": status,
        "intent": "CAPTURE",
        "create_time": create_time,
        "update_time": update_time,
        "purchase_units": units,
        "payer": who,
        "corrupt_record": corrupt,
    }


def edge_documents():
    """Nine documents covering the silver rules' corner cases."""
    ada = payer("Ada", "Lee", "US")
    return [
        doc("E1", "COMPLETED", T0, [unit("Books", "Credit Card", "USD", "20.00")], ada),
        doc("E2", "REFUNDED", "2024-03-01T11:00:00.123456+00:00",
            [unit("Books", "Debit Card", "USD", "10.01")], payer("Bo", None, "US")),
        doc("E3", "COMPLETED", "2024-03-01T23:30:00-05:00",
            [unit("Food", "Credit Card", "EUR", "5.5"), unit("Books", "Credit Card", "EUR", "4.50")],
            payer("Cy", "Roe", "DE")),
        doc("E4", "CREATED", "2024-03-02T08:00:00Z", [unit(None, None, "USD", "7.00")], None),
        doc("E5", "COMPLETED", T0, [], ada),
        doc(None, "COMPLETED", T0, [unit("Books", "Credit Card", "USD", "9.00")], ada),
        doc("E7", "COMPLETED", T0, [unit("Books", "Credit Card", "USD", "abc")], ada),
        doc("", "APPROVED", "nope", [unit("Food", "Bank Transfer", "JPY", "-3.00")], payer("Di", "Fox", "JP")),
        doc("E9", None, None, None, None),
    ]


def frame(spark, rows):
    return spark.createDataFrame(rows, ORDER_DOCS)
