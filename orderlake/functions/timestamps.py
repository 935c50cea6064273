"""ISO-8601 instants and UTC calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full instant: date, time with optional 1-6 fraction digits, then Z or +hh:mm / -hh:mm.
_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
# A bare calendar date, which denotes midnight UTC.
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"

_MICROS_PER_DAY = 86_400_000_000


def parse_instant(text: Column) -> Column:
    """Parse ISO-8601 text into a timestamp, or null when it is not one.

    Only the two shapes above are accepted; the shape is checked with a regular
    expression first, so that text Spark's cast would also take (a space instead
    of ``T``, a missing offset) does not slip through. Out-of-range fields such as
    month 13 or hour 99 fail the cast and give null instead of an error.
    """
    normalized = (
        F.when(text.rlike(_INSTANT), text)
        .when(text.rlike(_DATE_ONLY), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
