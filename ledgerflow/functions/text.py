"""Text and number cleaning for cells that people type into spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as typed: optional sign, digits with an optional fraction,
# optional exponent. Anything else (NaN, thousands separators, Java's 'd'/'f'
# suffixes, spreadsheet error codes) is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The characters Python's str.strip() removes: ASCII controls TAB to CR, the file,
# group, record and unit separators, SPACE, NEXT LINE, NO-BREAK SPACE, OGHAM SPACE
# MARK, EN QUAD to HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (tabs, no-break spaces, ...); NULL stays NULL."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def strip_space(c: Column | str) -> Column:
    """Remove only surrounding U+0020 spaces: tabs, no-break spaces and case stay."""
    return F.trim(_col(c))


def parse_decimal(c: Column | str) -> Column:
    """Read typed text as a double; anything that is not a plain decimal number is 0.0."""
    s = strip_unicode(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double")).otherwise(F.lit(0.0))


def parse_decile(c: Column | str) -> Column:
    """Read typed text as a number (0 if it is not one) and truncate it toward zero."""
    return F.coalesce(parse_decimal(c).try_cast("int"), F.lit(0))


def loan_key(source: Column | str, customer_id: Column | str) -> Column:
    """Loan key: stripped channel, '_', stripped customer id; a missing part reads 'nan'.

    Case is kept, so ' web ' and 'WEB' give different keys, and '42.0' stays '42.0'.
    """
    return F.concat(
        F.coalesce(strip_unicode(source), F.lit("nan")),
        F.lit("_"),
        F.coalesce(strip_unicode(customer_id), F.lit("nan")),
    )
