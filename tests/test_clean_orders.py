"""Clean order rows, restated revenue and API fields against plain Python over whole tables."""

import collections
import datetime as dt
from decimal import Decimal

import pytest

from orderlake.operators import cleaning, history
from orderlake.plans import batch, reports
from orderlake.schemas import CURRENCIES, ORDER_STATUSES, PAYMENT_METHODS
from orderlake.sources import tables
from tests import plain
from tests.docs import doc, frame, unit


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(tables_root, request):
    return f"{tables_root}/{request.param}"


@pytest.fixture(scope="module")
def docs(spark, root):
    return plain.documents(tables.order_docs(spark, root))


def rows(df):
    return [tuple(row) for row in df.collect()]


def low(value):
    return (value is not None, value) if value is not None else (False,)


def version(each):
    units = each["purchase_units"] or []
    amounts = [a for u in units if (a := plain.money(((u or {}).get("amount") or {}).get("value"))) is not None]
    return tuple(map(low, (plain.instant(each["update_time"]), each["landed_at"], each["status"], plain.instant(each["create_time"]),
                           each["source_file"], len(units), sum(amounts) if amounts else None)))


def mend(value, known):
    value = value and value.strip(" ")
    return next((each for each in known if value and value.isascii() and each.lower() == value.lower()), value)


def brute_clean(docs, catalog):
    orders = collections.defaultdict(list)
    for each in docs:
        if each["id"] and each["id"].strip(" "):
            orders[each["id"].strip(" ")].append(each)
    expected = {}
    for order, some in orders.items():
        newest = max(map(version, some))
        units = collections.defaultdict(list)
        for each in some:
            if version(each) == newest:
                for i, u in enumerate(each["purchase_units"] or []):
                    u = u or {}
                    amount = u.get("amount") or {}
                    name = u.get("description")
                    units[i].append((mend(each["status"], ORDER_STATUSES), name, catalog.get(name, u.get("category")),
                                     mend(u.get("payment_method"), PAYMENT_METHODS), mend(amount.get("currency_code"), CURRENCIES),
                                     plain.money(amount.get("value"))))
        for i, found in units.items():
            row = tuple(max(column, key=low) for column in zip(*found, strict=True))
            reason = ("status" if row[0] not in ORDER_STATUSES else "amount" if row[5] is None or row[5] < 0
                      else "currency" if row[4] not in CURRENCIES else None)
            expected[order, i] = (*row, reason)
    return expected


def test_clean_orders(spark, root, docs, workdir):
    catalog = {row["product_name"]: row["category"] for row in tables.product_catalog(spark, root).collect()}
    found = rows(batch.clean_orders(spark, root, lake=workdir))
    assert {row[:2]: row[2:] for row in found} == brute_clean(docs, catalog) and found
    assert spark.read.parquet(f"{workdir}/clean/orders").where("reject_reason is not null").isEmpty()
    assert spark.read.parquet(f"{workdir}/quarantine/order_rows").count() == sum(row[-1] is not None for row in found)
    nameless = sum(not (each["id"] or "").strip(" ") for each in docs)
    assert spark.read.parquet(f"{workdir}/quarantine/orders_without_id").count() == nameless


def test_clean_orders_mends_and_merges(spark):
    at = "2025-01-02T00:00:00Z"
    # Made-up orders: a padded id, values in other cases, and two documents of one version that differ.
    sent = [doc(" A", "completed ", at, [unit("Toys", "CREDIT card", "usd", "5.00", "Pen"), None], None, update_time=at),
            doc("A", "CREATED", at, [unit("Toys", "Cash", "USD", "1.00", "Pen")], None, update_time="2025-01-01"),
            doc("B", "COMPLETED", at, [unit("Toys", "Cash", "XYZ", "5.00", "Cup")], None, update_time=at),
            doc("B ", "COMPLETED", at, [unit("Books", "credit card", "eur", "5.00", "Ink")], None, update_time=at),
            doc("C", "K", at, [unit(None, None, None, "-1")], None), doc("  ", "CREATED", at, [unit(None, None, None, "1")], None)]
    catalog = spark.createDataFrame([("Pen", "Office", 1.0, 2.0)], tables.PRODUCT_CATALOG)
    table = frame(spark, sent)
    found = {row[:2]: row[2:] for row in rows(cleaning.clean_orders(table.union(table), catalog))}
    five = Decimal("5.00")
    assert found == brute_clean(sent, {"Pen": "Office"}) == {
        ("A", 0): ("COMPLETED", "Pen", "Office", "Credit Card", "USD", five, None),
        ("A", 1): ("COMPLETED", None, None, None, None, None, "amount"),
        ("B", 0): ("COMPLETED", "Ink", "Toys", "Credit Card", "XYZ", five, "currency"),
        ("C", 0): ("K", "Notebook", None, None, None, Decimal("-1.00"), "status")}


def brute_restatements(docs):
    month = lambda day: 12 * day.year + day.month - 1
    date = lambda number: dt.date(number // 12, number % 12 + 1, 1)
    landed = [month(each["landed_at"]) for each in docs]
    expected, before = {}, {}
    for close in range(min(landed) + 1, max(landed) + 2):
        known = collections.defaultdict(list)
        for each, total in plain.latest([each for each in docs if month(each["landed_at"]) < close]).values():
            created = plain.instant(each["create_time"])
            known[created and created.date().replace(day=1)].append(total or 0 if each["status"] == "COMPLETED" else 0)
        sums = {key: Decimal(sum(some)) for key, some in known.items()}
        expected |= {(date(close), key): (len(some), sums[key], sums[key] - before.get(key, 0)) for key, some in known.items()}
        before = sums
    return expected


def test_revenue_restatements(spark, root, docs):
    found = rows(reports.revenue_restatements(spark, root))
    assert {row[:2]: row[2:] for row in found} == brute_restatements(docs) and len(found) > 12


def test_restatements_when_an_order_changes_its_month_or_lands_late(spark):
    day = lambda month: dt.datetime(2025, month, 31 if month == 1 else 1)
    sold = lambda value: [unit("Books", "Credit Card", "USD", value)]
    # Made-up orders: A moves to another month, B is refunded two months later, C's older version lands last.
    sent = [doc("A", "COMPLETED", "2025-01-05", sold("5"), None, "2025-01-05", day(1)),
            doc("A", "COMPLETED", "2025-02-05", sold("6"), None, "2025-02-05", day(4)),
            doc("B", "COMPLETED", "2025-01-05", sold("7"), None, "2025-01-05", day(2)),
            doc("B", "REFUNDED", "2025-01-05", sold("7"), None, "2025-03-05", day(4)),
            doc("C", "COMPLETED", None, sold("x"), None, "2025-03-05", day(2)),
            doc("C", "CREATED", "2025-01-05", sold("9"), None, None, day(5)), doc(None, None, None, None, None, landed_at=day(7))]
    table = frame(spark, sent)
    last = reports.F.lit(dt.date(2025, 8, 1))
    found = {row[:2]: row[2:] for row in rows(history.revenue_restatements(table.union(table), last))}
    assert found == brute_restatements(sent)
    assert history.revenue_restatements(table.limit(0), last).isEmpty()


def test_api_fields_of_the_whole_table(spark, root):
    found = rows(reports.api_field_inventory(spark, root))
    usable = tables.api_responses(spark, root).where("http_status = 200 and try_parse_json(body) is not null").count()
    assert found and max(row[2] for row in found) <= usable and {"string", "object", "array"} <= {row[1] for row in found}
