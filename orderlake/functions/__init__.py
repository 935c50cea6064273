"""Column expressions shared by the operators. All run inside the JVM."""

from orderlake.functions.money import (
    mean_half_up,
    parse_money,
    percent_half_up,
    to_double,
)
from orderlake.functions.text import file_suffix, payer_display_name
from orderlake.functions.timestamps import parse_instant, utc_date

__all__ = [
    "file_suffix",
    "mean_half_up",
    "parse_instant",
    "parse_money",
    "payer_display_name",
    "percent_half_up",
    "to_double",
    "utc_date",
]
