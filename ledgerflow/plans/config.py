"""Where the landing data lives and the fixed parameters of the three jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.tables import read_table


@dataclass(frozen=True)
class JobConfig:
    """Folders and parameters shared by the jobs; override any of them per deployment."""

    spend_folder: str = "/mnt/landing/spend/"
    loan_folder: str = "/mnt/landing/loans/"
    archive_folder: str = "/mnt/landing/processed/"
    spend_archive_folder: str = "/mnt/landing/spend_processed/"
    # Date used when a spend file name carries no readable day and month; its year
    # is the year given to every day-month name. By default the day of the run.
    as_of: dt.date = field(default_factory=dt.date.today)
    funnel_job: str = "loan_funnel_daily"
    spend_job: str = "spend_snapshot_daily"
    batch_size: int = 1000
    attempts: int = 3
    delay_s: float = 3.0
    # Batches that one task sends before their report is stored.
    range_batches: int = 200


# Settings for the sample tables, whose file names lie in 2024.
DEFAULT = JobConfig(as_of=dt.date(2024, 6, 30))


class Inputs:
    """The input tables under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


@dataclass
class WorkbookInputs:
    """The tables a job reads, as decoded from workbook files."""

    landing_files: DataFrame
    sheet_headers: DataFrame
    txn_rows: DataFrame | None = None
    account_map: DataFrame | None = None
    loan_rows: DataFrame | None = None
    funnel_rows: DataFrame | None = None


@dataclass
class TableStore:
    """Where a job keeps its tables: below one folder, or by name in a catalog database.

    ``table`` gives the path or name that readers and writers take. Working copies and
    checkpoints always lie below ``root``.
    """

    root: str
    database: str | None = None

    def table(self, name: str) -> str:
        return f"{self.root}/{name}" if self.database is None else f"{self.database}.{name}"
