"""Exact money: parsing text amounts and rounding sums, means and shares.

Amounts are kept as ``DECIMAL(18,2)`` so sums do not depend on the order rows
are added in. Means and percentages are rounded half away from zero in integer
arithmetic: averaging in decimal first and rounding twice can move a result by a
cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import MONEY

# Optional surrounding white space, optional sign, digits with an optional fraction.
_NUMBER = r"^\s*([+-]?\d+(\.\d+)?)\s*$"


def parse_money(text: Column) -> Column:
    """Money text to ``DECIMAL(18,2)``, rounded half up; null when unusable.

    Null, empty, non-numeric text, NaN and infinities do not match the number
    pattern. Values needing more than 16 integer digits overflow the decimal and
    give null through ``try_cast`` rather than failing the job.
    """
    digits = F.regexp_extract(text, _NUMBER, 1)
    return F.when(digits != "", digits).try_cast(MONEY)


def _cents(total: Column) -> Column:
    """A sum of 2-dp decimals as an exact whole number of cents."""
    return (total * F.lit(100)).cast("decimal(38,0)")


def mean_half_up(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to 2 dp, as a decimal.

    ``total`` is an exact decimal sum with scale 2 and ``count`` a row count.
    With c cents over n rows the rounded mean in cents is
    ``(2|c| + n) div 2n``, with the sign of c restored. Null when count is 0.
    """
    cents = _cents(total)
    num = F.abs(cents) * F.lit(2) + count
    den = count * F.lit(2)
    quotient = _int_div(num, den).cast("decimal(38,0)")
    sign = F.signum(cents).cast("decimal(1,0)")
    return F.when(count > 0, (sign * quotient / F.lit(100)).cast("decimal(38,2)"))


def _int_div(num: Column, den: Column) -> Column:
    """Exact truncating division of non-negative whole numbers (SQL ``div``)."""
    return F.call_function("div", num, den)


def percent_half_up(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 dp; null when whole is 0.

    Both arguments are exact: whole numbers (counts) or 2-dp decimal sums.
    Scaled to hundredths of a percent: ``(20000|p| + |w|) div 2|w|``.
    """
    p = (part * F.lit(100)).cast("decimal(38,0)")
    w = (whole * F.lit(100)).cast("decimal(38,0)")
    num = F.abs(p) * F.lit(20000) + F.abs(w)
    den = F.abs(w) * F.lit(2)
    sign = (F.signum(p) * F.signum(w)).cast("decimal(1,0)")
    quotient = _int_div(num, den).cast("decimal(38,0)")
    return F.when(w != 0, (sign * quotient / F.lit(100)).cast("decimal(38,2)"))


def to_double(amount: Column) -> Column:
    """A 2-dp decimal result as the double the gold tables store."""
    return amount.cast("double")
