"""Business dates read from file names, and time-zone-free date arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first; matched case-insensitively.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

# Day then month in a spend file name, such as '5Jan' or '16MAR'; the leftmost match counts.
DAY_MONTH_PATTERN = r"([0-9]{1,2})([A-Za-z]{3,9})"

# An ISO date in a funnel file name, such as '2024-01-05'; the leftmost match counts.
ISO_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def base_name(path: Column | str) -> Column:
    """The text after the last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def day_month_date(name: Column, as_of: dt.date) -> Column:
    """Date of a spend workbook from its base name, in as_of's year; as_of when unreadable.

    Only the leftmost day-then-letters match is tried. The letters must be exactly a
    three-letter month abbreviation and the day must exist in that month, so full
    month names, month-first names and impossible days fall back to as_of. A year in
    the name is ignored.
    """
    stem = F.regexp_replace(name, r"\.xlsx$", "")
    day = F.regexp_extract(stem, DAY_MONTH_PATTERN, 1)
    letters = F.regexp_extract(stem, DAY_MONTH_PATTERN, 2)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(letters))
    text = F.format_string("%04d-%02d-%s", F.lit(as_of.year), month.cast("int"), F.lpad(day, 2, "0"))
    parsed = F.when((F.length(letters) == 3) & (month > 0), F.try_to_date(text, "yyyy-MM-dd"))
    return F.coalesce(parsed, F.lit(as_of))


def iso_date(name: Column) -> Column:
    """The leftmost YYYY-MM-DD in a name as a date; NULL if absent or impossible."""
    text = F.regexp_extract(name, ISO_DATE_PATTERN, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def unix_day(ts: Column) -> Column:
    """Whole UTC days since 1970-01-01 of a timestamp, independent of the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def serial_timestamp(serial: Column, from_1904: Column) -> Column:
    """Local time of a spreadsheet date serial, to the nearest second; NULL if it is no number.

    Serials count days from 1904-01-01, or from 1899-12-31 with a 29 February 1900
    that never was, so those from 60 on are one day ahead.
    """
    days = serial.try_cast("double")
    shifted = F.when(from_1904, days + 1462).when(days < 60, days + 1).otherwise(days)
    seconds = F.round(shifted * 86_400).cast("decimal(18,6)")
    return F.lit("1899-12-30 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
