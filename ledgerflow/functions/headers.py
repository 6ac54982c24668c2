"""Column names that sheet headers bind to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_unicode

# Header prefixes (white space removed, lower case) that take a canonical name,
# checked in this order.
HEADER_ALIASES = [
    ("customerid", "customer_id"),
    ("bookedamount", "booked_amount"),
    ("bookedstatus", "booked_status"),
    ("bookingtimestamp", "booking_timestamp"),
]

# Runs of characters other than Unicode letters, digits and '_'.
_NON_WORD = r"[^\p{L}\p{N}_]+"


def normalize_header(header: Column | str) -> Column:
    """Column name for a header as typed; NULL for a NULL header.

    Headers whose compacted, lower-cased text starts with a known alias prefix take
    the canonical name. Others are stripped, lower-cased and have each run of
    non-word characters replaced by '_' (edge underscores stay).
    """
    h = F.col(header) if isinstance(header, str) else header
    compact = F.lower(F.regexp_replace(h, r"(?U)\s+", ""))
    general = F.regexp_replace(F.lower(strip_unicode(h)), _NON_WORD, "_")
    out = None
    for prefix, name in HEADER_ALIASES:
        cond = compact.startswith(prefix)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(general)
