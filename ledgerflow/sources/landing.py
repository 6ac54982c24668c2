"""Landing-folder manifests: which workbook drops a job may pick up, and their dates.

A manifest row describes one drop (``file_id``, ``path``, ``modification_time``,
``length``). Nothing here reads file contents, so listing stays cheap at any scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import base_name, day_month_date, iso_date

# Only this suffix, case-sensitive, marks a workbook; '.XLSX' and '.csv' copies are not loaded.
WORKBOOK_SUFFIX = ".xlsx"
# Office lock files start with this prefix and hold no rows.
LOCK_PREFIX = "~$"
# Largest workbook the spend job accepts: 20 MiB, a file of exactly this size passes.
MAX_WORKBOOK_BYTES = 20 * 1024 * 1024


def _folder(folder: str) -> str:
    return folder if folder.endswith("/") else folder + "/"


def manifest(files: DataFrame, folder: str) -> DataFrame:
    """Workbook drops directly in ``folder`` (no deeper '/'), lock files included.

    A re-upload under the same path is its own row.
    """
    folder = _folder(folder)
    rest = F.expr(f"substring(path, {len(folder) + 1})")
    return (
        files.filter(F.col("path").startswith(folder) & F.col("path").endswith(WORKBOOK_SUFFIX))
        .filter(~rest.contains("/"))
        .select(
            F.lit(folder).alias("folder"),
            "file_id",
            "path",
            base_name("path").alias("name"),
            "modification_time",
            "length",
        )
    )


def spend_files(files: DataFrame, folder: str, as_of: dt.date) -> DataFrame:
    """Spend workbooks under ``folder`` with their business date and size check."""
    folder = _folder(folder)
    return files.filter(
        F.col("path").startswith(folder) & F.col("path").endswith(WORKBOOK_SUFFIX)
    ).select(
        "file_id",
        "path",
        "modification_time",
        "length",
        day_month_date(base_name("path"), as_of).alias("file_date"),
        (F.col("length") > MAX_WORKBOOK_BYTES).alias("too_large"),
    )


def loan_files(files: DataFrame, folder: str) -> DataFrame:
    """Funnel workbooks under ``folder`` (lock files excepted) with the ISO date of their name.

    ``file_date`` is NULL for names without a valid date; such files are rejected.
    """
    folder = _folder(folder)
    name = base_name("path")
    return files.filter(
        F.col("path").startswith(folder)
        & F.col("path").endswith(WORKBOOK_SUFFIX)
        & ~name.startswith(LOCK_PREFIX)
    ).select("file_id", "path", "modification_time", "length", iso_date(name).alias("file_date"))


def with_load_key(files: DataFrame) -> DataFrame:
    """Add ``load_key``: the struct (file_date, path, modification_time, file_id).

    Its order is the order in which funnel files load; comparing keys replaces a
    global row number, so no single task has to rank all files.
    """
    return files.withColumn(
        "load_key",
        F.struct("file_date", "path", "modification_time", "file_id"),
    )


def latest_file(files: DataFrame) -> DataFrame:
    """The newest drop by upload time (ties: smallest path, then smallest file_id).

    Planned as a top-1 over the manifest; file contents are never read.
    """
    return files.orderBy(F.desc("modification_time"), "path", "file_id").limit(1)
