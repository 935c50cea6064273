"""Payer, landing and forecast reports against plain Python over whole tables."""

import collections
import datetime as dt
import itertools
import re
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.operators import forecast, history, payers, silver
from orderlake.plans import batch, reports
from orderlake.sources import tables
from tests import plain
from tests.docs import doc, frame, payer, unit


@pytest.fixture(scope="module")
def root(tables_root):
    return f"{tables_root}/odd"


@pytest.fixture(scope="module")
def docs(spark, root):
    return plain.documents(tables.order_docs(spark, root))


def rows(df):
    return [tuple(row) for row in df.collect()]


def test_products_bought_together(spark, root, docs):
    names = {row["product_name"] for row in tables.product_catalog(spark, root).collect()}
    baskets = collections.defaultdict(set)
    for each, bought, _, _ in plain.silver(docs):
        if each["status"] == "COMPLETED" and plain.payer_id(each) is not None and bought["description"] in names:
            baskets[plain.payer_id(each)].add(bought["description"])
    alone = collections.Counter(name for basket in baskets.values() for name in basket)
    both = collections.Counter(pair for basket in baskets.values() for pair in itertools.combinations(sorted(basket), 2))
    found = {row[:2]: row[2:] for row in rows(reports.products_bought_together(spark, root))}
    assert found.keys() == both.keys() and len(both) > 50
    for (a, b), n in both.items():
        assert found[a, b][:3] == (n, alone[a], alone[b])
        assert found[a, b][3] == pytest.approx(n * len(baskets) / (alone[a] * alone[b]))


def test_repeated_documents_change_no_pair(spark, root):
    catalog = tables.product_catalog(spark, root)
    once = tables.order_docs(spark, root)
    pairs = lambda docs: sorted(rows(payers.products_bought_together(silver.silver_units(docs), catalog)))
    assert pairs(once.union(once)) == pairs(once)


def brute_scores(docs):
    found = collections.defaultdict(list)
    for each, total in plain.latest(docs).values():
        if plain.payer_id(each) is not None:
            found[plain.payer_id(each)].append((plain.instant(each["create_time"]), total if each["status"] == "COMPLETED" else None))
    values = {}
    for who, orders in found.items():
        days = [created.date() for created, _ in orders if created]
        values[who] = (len(orders), max(days, default=None), sum((a for _, a in orders if a is not None), Decimal("0.00")))
    low = lambda value: value or dt.date.min if not isinstance(value, (int, Decimal)) else value
    score = lambda value, k: 1 + 5 * sum(low(other[k]) < low(value) for other in values.values()) // len(values)
    by_value = {(k, value[k]): score(value[k], k) for k in range(3) for value in {v[k]: v for v in values.values()}.values()}
    return {who: (*value, by_value[1, value[1]], by_value[0, value[0]], by_value[2, value[2]]) for who, value in values.items()}


def test_payer_scores(spark, root, docs):
    assert {row[0]: row[1:] for row in rows(reports.payer_rfm_scores(spark, root))} == brute_scores(docs)


def test_payer_scores_with_ties(spark):
    # Seven made-up payers, five of them alike; one order is sent twice, at last under another payer.
    sent = [doc(f"O{i}", "COMPLETED", "2025-01-01T00:00:00Z", [unit("Books", "Credit Card", "USD", "5.00")],
                payer("A", "B", "US", payer_id=f"P{i % 7 if i % 7 < 5 else 5}"), update_time="2025-01-02T00:00:00Z") for i in range(12)]
    sent += [sent[3], {**sent[4], "payer": payer("A", "B", "US", payer_id="Z")}]
    table = frame(spark, sent)
    found = {row[0]: row[1:] for row in rows(payers.payer_rfm_scores(table))}
    assert found == brute_scores(plain.documents(table)) and "Z" in found


def test_retention_cohorts(spark, root, docs):
    months = collections.defaultdict(set)
    for each, _, _, created in plain.silver(docs):
        if created and plain.payer_id(each) is not None:
            months[plain.payer_id(each)].add(12 * created.year + created.month - 1)
    sizes = collections.Counter(min(some) for some in months.values())
    active = collections.Counter((min(some), month - min(some)) for some in months.values() for month in some)
    found = rows(reports.payer_retention_cohorts(spark, root))
    assert len(found) == len(active)
    for first, since, size, n, pct in found:
        month = 12 * first.year + first.month - 1
        assert (size, n, first.day) == (sizes[month], active[month, since], 1) and pct == pytest.approx(100 * n / size)


def test_audit_of_bronze_files(spark, root, docs):
    found = {row[0]: row[1:] for row in rows(reports.audit_bronze_files(spark, root))}
    kept = sum(1 for _ in plain.silver(docs))
    assert sum(row[1] for row in found.values()) == len(docs) and sum(row[4] for row in found.values()) == kept
    units = sum(len(each["purchase_units"] or []) for each in docs)
    assert sum(row[5] for row in found.values()) == units - kept


def test_audit_states(spark):
    amount = lambda value: unit("Books", "Credit Card", "USD", value)
    # Made-up files: one read, one read but not listed, one empty, one never read, and notes.
    sent = [doc("A", "CREATED", None, [amount("1.00"), amount("x")], None, source_file="bronze/a.json"),
            doc(None, None, None, None, None, source_file="bronze/a.json", corrupt=""),
            doc("B", "CREATED", None, [], None, source_file="bronze/b.json"),
            doc(None, "CREATED", None, [amount("1.00")], None, source_file="bronze/b.json")]
    listed = [("bronze/a.json", "bronze", 9), ("bronze/empty.json", "bronze", 0), ("bronze/new.json", "bronze", 5),
              ("bronze/notes.txt", "bronze", 5), ("silver/x.json", "silver", 5)]
    files = spark.createDataFrame(listed, "path string, layer string, length bigint")
    assert sorted(rows(history.audit_bronze_files(frame(spark, sent), files)), key=str) == [
        ("bronze/a.json", 9, 2, 1, 0, 1, 1, "read"), ("bronze/b.json", None, 2, 0, 1, 0, 1, "unlisted"),
        ("bronze/empty.json", 0, 0, 0, 0, 0, 0, "empty"), ("bronze/new.json", 5, 0, 0, 0, 0, 0, "unread")]


def test_quarantine_rate(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    sent = [doc("A", None, None, None, None, landed_at=day(1 + (i > 0)), corrupt="" if i == 1 else None) for i in range(101)]
    found = {row[0].day: row[1:] for row in rows(history.quarantine_rate(frame(spark, sent)))}
    assert found == {1: (1, 0, 0.0, "PASS"), 2: (100, 1, 0.01, "PASS")}
    assert rows(history.quarantine_rate(frame(spark, sent), 0.005).where("status = 'FAIL'"))[0][0] == day(2).date()


def test_lost_orders(spark, root, docs, workdir):
    kept = {each["id"] for each, *_ in plain.silver(docs)}
    found = collections.defaultdict(list)
    for each in docs:
        order = each["id"]
        if order is None and each["corrupt_record"] is not None:
            after = re.split(r'"id"\s*:', each["corrupt_record"], maxsplit=1)[1:]
            quoted = re.match(r'\s*"([^"]*)"', after[0]) if after else None
            order = quoted and quoted[1]
        if order and order not in kept:
            found[order].append(each)
    reason = lambda some: ("bad_amount" if any(each["purchase_units"] for each in some) else
                           "no_units" if any(each["corrupt_record"] is None for each in some) else "unparsable")
    expected = {order: (len(some), max(each["landed_at"] for each in some), reason(some)) for order, some in found.items()}
    assert {row[0]: row[1:] for row in rows(batch.lost_orders(spark, root, lake=workdir))} == expected
    assert {row[2] for row in expected.values()} == {"bad_amount", "no_units", "unparsable"}


def test_checkout_conversion(spark, root, docs):
    orders = collections.defaultdict(list)
    for each in docs:
        if each["id"]:
            orders[each["id"]].append(each)
    months = collections.defaultdict(list)
    for some in orders.values():
        created = min((t for each in some if (t := plain.instant(each["create_time"]))), default=None)
        done = min((t for each in some if each["status"] == "COMPLETED" and (t := plain.instant(each["update_time"]))), default=None)
        hours = (done - created).total_seconds() / 3600 if created and done else None
        months[created and created.date().replace(day=1)].append(({each["status"] for each in some}, hours))
    found = {row[0]: row[1:] for row in rows(reports.checkout_conversion(spark, root))}
    assert found.keys() == months.keys()
    for month, some in months.items():
        counts = [sum(bool(seen & wanted) for seen, _ in some) for wanted in ({"COMPLETED", "REFUNDED"}, {"CANCELLED"}, {"REFUNDED"})]
        hours = [each for _, each in some if each is not None]
        assert found[month][:4] == (len(some), *counts)
        assert found[month][4:] == pytest.approx((100 * counts[0] / len(some), statistics.median(hours) if hours else None))


def test_forecast_beats_its_limit_and_learns_from_earlier_days_only(spark, tables_root):
    root = f"{tables_root}/sf0.1"
    found = reports.forecast_category_revenue(spark, root).collect()
    last = max(row["day"] for row in found if row["actual_revenue"] is not None)
    first = last - dt.timedelta(days=29)
    daily = collections.defaultdict(float)
    for row in reports.daily_category_revenue(spark, root).where("order_date is not null and product_category is not null").collect():
        daily[row["product_category"], row["order_date"]] += row["net_revenue"]
    error = plain_error = 0
    for row in found:
        if row["day"] <= last:
            actual = daily[row["product_category"], row["day"]]
            assert row["actual_revenue"] == pytest.approx(actual)
            mean = sum(daily[row["product_category"], first - dt.timedelta(days=k)] for k in range(1, 91)) / 90
            error += abs(actual - row["forecast_revenue"])
            plain_error += abs(actual - mean)
    assert len(found) == 60 * len({row["product_category"] for row in found}) and error <= 1.05 * plain_error

    # Other revenue on the tested days changes no forecast for them.
    days = spark.createDataFrame([("Books", first - dt.timedelta(days=k), float(k % 9)) for k in range(-29, 100)],
                                 "product_category string, day date, revenue double")
    changed = days.withColumn("revenue", F.when(F.col("day") >= first, 1000.0).otherwise(F.col("revenue")))
    tested = lambda daily: sorted(rows(forecast.forecast_category_revenue(daily, F.lit(last)).where(F.col("day") <= last)
                                       .select("day", "forecast_revenue")))
    assert tested(days) == tested(changed) and len(tested(days)) == 30
