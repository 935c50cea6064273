"""Properties: exact money against Python's decimal arithmetic, and results that
do not depend on how the input is partitioned."""

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions import mean_half_up, parse_money, percent_half_up
from orderlake.operators import gold, silver
from orderlake.sources import tables

_money_text = st.one_of(
    st.from_regex(r"\A\s{0,2}[+-]?\d{1,18}(\.\d{1,8})?\s{0,2}\Z", fullmatch=True),
    st.sampled_from(["", "abc", "NaN", "-", "1.", ".5", "1e3", "0x10", " ", "--1", "1.2.3"]),
)


def _expected_money(text):
    stripped = text.strip(" \t\n\r\f\v")
    import re

    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", stripped):
        return None
    try:
        value = Decimal(stripped).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(value) >= Decimal(10) ** 16:
        return None
    return value


@settings(max_examples=1, deadline=None)
@given(st.lists(_money_text, min_size=200, max_size=200))
def test_parse_money_matches_decimal(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_money(F.col("t"))).collect()]
    assert got == [_expected_money(t) for t in texts]


def _half_up(fr: Fraction) -> Decimal:
    sign = -1 if fr < 0 else 1
    q = abs(fr) * 100
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    return Decimal(sign * whole) / 100


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**6)), min_size=200, max_size=200))
def test_mean_and_percent_half_up_are_exact(spark, pairs):
    rows = [(Decimal(c) / 100, n, c % (n + 1), n) for c, n in pairs]
    df = spark.createDataFrame(rows, "total decimal(28,2), n bigint, part bigint, whole bigint")
    got = df.select(
        mean_half_up(F.col("total"), F.col("n")).alias("m"), percent_half_up(F.col("part"), F.col("whole")).alias("p")
    ).collect()
    for (c, n), (total, _, part, whole), r in zip(pairs, rows, got):
        assert r["m"] == _half_up(Fraction(c, 100) / n)
        assert r["p"] == _half_up(Fraction(100 * part, whole))


def test_rollups_ignore_partitioning(spark, tables_root):
    docs = tables.read_table(spark, f"{tables_root}/odd", "order_docs")
    one = gold.gold_long(gold.stacked_rollup(silver.silver_orders(docs.coalesce(1))))
    many = gold.gold_long(gold.stacked_rollup(silver.silver_orders(docs.repartition(13, "source_file"))))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
