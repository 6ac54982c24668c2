"""Funnel step flags: which typed values mean a step was reached."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag texts (spaces trimmed, lower case) that mean the step was reached.
REACHED_FLAGS = ["1", "1.0", "true", "yes"]


def flag_reached(flag: Column | str) -> Column:
    """True when the flag text means reached; '1.00', '2', 'y', '0' and NULL are false."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(F.lower(F.trim(f.cast("string"))).isin(REACHED_FLAGS), F.lit(False))


def flag_to_date(flag: Column | str, date: Column) -> Column:
    """The file's date for a reached step, else NULL."""
    return F.when(flag_reached(flag), date)
