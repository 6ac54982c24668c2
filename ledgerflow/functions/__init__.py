"""Column expressions: text cleaning, number parsing, file-name dates and header names."""

from ledgerflow.functions.text import (
    loan_key,
    parse_decile,
    parse_decimal,
    strip_space,
    strip_unicode,
)
from ledgerflow.functions.dates import base_name, day_month_date, iso_date, unix_day
from ledgerflow.functions.headers import normalize_header
from ledgerflow.functions.flags import flag_reached, flag_to_date

__all__ = [
    "base_name",
    "day_month_date",
    "flag_reached",
    "flag_to_date",
    "iso_date",
    "loan_key",
    "normalize_header",
    "parse_decile",
    "parse_decimal",
    "strip_space",
    "strip_unicode",
    "unix_day",
]
