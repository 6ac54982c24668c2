"""Reports on the landing folders: what each job would pick up, skip or refuse.

All but ``decode_workbooks`` read only the file manifest (and the saved checkpoint),
never file contents, so they stay cheap however large the drops are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import base_name, unix_day
from ledgerflow.operators.export import assign_positions
from ledgerflow.operators.funnel import header_collisions, sheet_route
from ledgerflow.functions.headers import normalize_header
from ledgerflow.operators.funnel import STEPS, CUSTOMER_LEVEL
from ledgerflow.plans.config import DEFAULT, Inputs
from ledgerflow.sources.checkpoint import read_watermark
from ledgerflow.sources.landing import (
    LOCK_PREFIX,
    MAX_WORKBOOK_BYTES,
    WORKBOOK_SUFFIX,
    latest_file,
    loan_files,
    manifest,
    spend_files,
)
from ledgerflow.sources.storage import new_run_dir
from ledgerflow.sources.workbooks import decode_values

# Days after its business date's start (UTC) past which a funnel upload counts as late.
LATE_AFTER_DAYS = 3


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Workbook drops each job would pick up from its landing folder."""
    files = Inputs(spark, root).landing_files
    return manifest(files, DEFAULT.spend_folder).unionByName(manifest(files, DEFAULT.loan_folder))


def loan_file_dates(spark: SparkSession, root: str) -> DataFrame:
    """Business date of each funnel workbook from the ISO date in its name."""
    files = loan_files(Inputs(spark, root).landing_files, DEFAULT.loan_folder)
    return files.select("file_id", "path", "file_date")


def spend_file_dates(spark: SparkSession, root: str) -> DataFrame:
    """Business date of each spend workbook from the day and month in its name."""
    files = spend_files(Inputs(spark, root).landing_files, DEFAULT.spend_folder, DEFAULT.as_of)
    return files.select("file_id", "path", "file_date")


def funnel_load_order(spark: SparkSession, root: str) -> DataFrame:
    """Load position of each dated funnel workbook: by date, path, upload time, id."""
    files = loan_files(Inputs(spark, root).landing_files, DEFAULT.loan_folder)
    dated = files.filter(F.col("file_date").isNotNull()).select("file_id", "path", "file_date", "modification_time")
    ranked = assign_positions(dated, ["file_date", "path", "modification_time", "file_id"])
    return ranked.select("file_id", "path", "file_date", F.col("position").alias("load_position"))


def latest_spend_file(spark: SparkSession, root: str) -> DataFrame:
    """The spend workbook the snapshot job would load, with its size check."""
    files = spend_files(Inputs(spark, root).landing_files, DEFAULT.spend_folder, DEFAULT.as_of)
    return latest_file(files).select("file_id", "path", "modification_time", "length", "too_large")


def oversize_files(spark: SparkSession, root: str) -> DataFrame:
    """Every spend workbook with its 20 MiB intake check."""
    files = spend_files(Inputs(spark, root).landing_files, DEFAULT.spend_folder, DEFAULT.as_of)
    return files.select("file_id", "path", "length", "too_large")


def rejected_files(files: DataFrame, spend_folder: str, loan_folder: str) -> DataFrame:
    """One row per drop and reason that no job may load it."""
    name = base_name("path")
    is_xlsx = F.col("path").endswith(WORKBOOK_SUFFIX)
    loan_dates = loan_files(files, loan_folder).select("file_id", F.col("file_date").alias("_loan_date"))
    tagged = files.join(loan_dates, "file_id", "left")
    is_loan = F.col("_loan_date").isNotNull() | (
        F.col("path").startswith(loan_folder) & is_xlsx & ~name.startswith(LOCK_PREFIX)
    )
    reasons = F.array(
        F.when(~is_xlsx, F.lit("not_xlsx")),
        F.when(name.startswith(LOCK_PREFIX), F.lit("lock_file")),
        F.when(is_loan & F.col("_loan_date").isNull(), F.lit("no_date")),
        F.when(F.col("path").startswith(spend_folder) & is_xlsx & (F.col("length") > MAX_WORKBOOK_BYTES),
               F.lit("too_large")),
    )
    return (
        tagged.select("file_id", "path", F.explode(reasons).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def rejected_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Validation report of drops that no job may load, with the reason."""
    return rejected_files(Inputs(spark, root).landing_files, DEFAULT.spend_folder, DEFAULT.loan_folder)


def reuploaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Paths dropped more than once, with first and last upload time."""
    files = Inputs(spark, root).landing_files
    return (
        files.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.min("modification_time").alias("first_upload"),
            F.max("modification_time").alias("last_upload"),
        )
        .filter(F.col("uploads") > 1)
    )


def late_files(spark: SparkSession, root: str) -> DataFrame:
    """Dated funnel workbooks uploaded more than three days after their date began (UTC)."""
    files = loan_files(Inputs(spark, root).landing_files, DEFAULT.loan_folder)
    start_micros = F.unix_date("file_date").cast("long") * F.lit(86_400_000_000)
    late = F.unix_micros("modification_time") > start_micros + F.lit(LATE_AFTER_DAYS * 86_400_000_000)
    return files.filter(F.col("file_date").isNotNull() & late).select(
        "file_id",
        "path",
        "file_date",
        "modification_time",
        (unix_day(F.col("modification_time")) - F.unix_date("file_date")).cast("int").alias("days_late"),
    )


def read_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """The funnel job's saved last date, NULL on a first run; a bad date is an error."""
    return read_watermark(Inputs(spark, root).ingest_checkpoint, DEFAULT.funnel_job)


def files_after_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Per dated funnel workbook, whether a checkpointed run loads or skips it."""
    inputs = Inputs(spark, root)
    # A single-row summary: the saved date, or None on a first run.
    watermark = read_watermark(inputs.ingest_checkpoint, DEFAULT.funnel_job).first().last_processed_date
    files = loan_files(inputs.landing_files, DEFAULT.loan_folder).filter(F.col("file_date").isNotNull())
    load = F.lit(True) if watermark is None else F.col("file_date") > F.lit(watermark)
    return files.select("file_id", "path", "file_date",
                        F.when(load, "load").otherwise("skip").alias("action"))


def sheet_routes(spark: SparkSession, root: str) -> DataFrame:
    """Route of each funnel workbook sheet: customer level, funnel, or ignored (NULL)."""
    inputs = Inputs(spark, root)
    loans = inputs.landing_files.filter(F.col("path").startswith(DEFAULT.loan_folder)).select("file_id")
    sheets = inputs.sheet_headers.select("file_id", "sheet_name").distinct().join(loans, "file_id", "left_semi")
    return sheets.select("file_id", "sheet_name", sheet_route("sheet_name").alias("route"))


def normalized_headers(spark: SparkSession, root: str) -> DataFrame:
    """Column name each header as typed binds to, aliases applied."""
    headers = Inputs(spark, root).sheet_headers
    return headers.select("file_id", "sheet_name", "col_pos", "header",
                          normalize_header("header").alias("column_name"))


def header_collision_report(spark: SparkSession, root: str) -> DataFrame:
    """Sheets where more than one header binds to the same column name."""
    return header_collisions(Inputs(spark, root).sheet_headers)


def missing_step_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per customer-level sheet, the step columns it lacks and the load adds as NULL."""
    inputs = Inputs(spark, root)
    loans = inputs.landing_files.filter(F.col("path").startswith(DEFAULT.loan_folder)).select("file_id")
    sheets = (
        inputs.sheet_headers.join(loans, "file_id", "left_semi")
        .filter(sheet_route("sheet_name") == CUSTOMER_LEVEL)
        .groupBy("file_id", "sheet_name")
        .agg(F.collect_set(normalize_header("header")).alias("_names"))
    )
    missing = F.array_except(F.array(*[F.lit(s) for s in STEPS]), F.coalesce("_names", F.array()))
    return sheets.select("file_id", "sheet_name", F.explode(missing).alias("step"))


def decode_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Header and line rows of every sheet of every readable workbook file, cells as text."""
    folder = new_run_dir(spark, "decoded-workbooks")
    decode_values(Inputs(spark, root).workbook_files).write.parquet(folder)
    decoded = spark.read.parquet(folder)
    # Rows read before the damage may come with a damaged file, which is left out whole.
    damaged = decoded.filter("not readable").select("file_id").distinct()
    kind = F.when(F.col("row_no") == 0, "header").otherwise("line").alias("kind")
    return decoded.join(damaged, "file_id", "left_anti").select("file_id", "sheet_name", "sheet_no", "row_no", kind, "values")
