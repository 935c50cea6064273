"""Text expressions: payer display names and file suffixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payer_display_name(given: Column, surname: Column) -> Column:
    """Given name and surname joined by one space, skipping null parts.

    Both null gives the empty string, never null. Parts are used as landed.
    """
    return F.concat_ws(" ", given, surname)


def file_suffix(path: Column) -> Column:
    """Lower-cased text after the last dot of the file name, or '' without a dot."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
