"""Spend snapshot job: per-account metrics from the newest spend workbook over every
mapped account, written as the current snapshot and as one date of the history.

Order of work: pick the file from the manifest, refuse it before any write if it is
too large, compute, then write the snapshot once, replace its date in the history,
write the coverage and audit reports, and only then record the file in the ledger.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import base_name
from ledgerflow.functions.headers import normalize_header
from ledgerflow.functions.text import strip_unicode
from ledgerflow.operators import sinks
from ledgerflow.operators.funnel import colliding_files, header_collisions
from ledgerflow.operators.spend import (
    SNAPSHOT_COLUMNS,
    account_metrics,
    coverage_stats,
    history_rows,
    seed_defaults,
    snapshot_rows,
    typed_txn_rows,
)
from ledgerflow.plans.config import DEFAULT, Inputs, JobConfig, TableStore, WorkbookInputs
from ledgerflow.sources.landing import LOCK_PREFIX, latest_file, spend_files
from ledgerflow.sources.storage import new_run_dir
from ledgerflow.sources.workbooks import decode_values, header_cells, named_lines

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("account_num", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("total_spends", T.DoubleType()),
    T.StructField("number_of_transactions", T.LongType()),
    T.StructField("emi_prop_decile_count", T.IntegerType()),
    T.StructField("file_date", T.DateType()),
])

# Columns a spend sheet must bind by header name.
SPEND_COLUMNS = ["mt_acct", "txn_amount", "emi_prop_decile"]


class WorkbookTooLarge(RuntimeError):
    """The chosen workbook is above the intake limit; nothing was written."""


class UnboundColumns(RuntimeError):
    """A sheet of the chosen workbook lacks a column the job binds by name, or two headers share one."""


class SpendStore(TableStore):
    """Tables the spend job keeps."""

    @property
    def snapshot(self) -> str:
        return self.table("snapshot")

    @property
    def history(self) -> str:
        return self.table("snapshot_history")

    @property
    def coverage(self) -> str:
        return self.table("coverage")

    @property
    def audit(self) -> str:
        return self.table("run_audit")

    @property
    def ledger(self) -> str:
        return self.table("processed_files" if self.database is None else "spend_processed_files")

    @property
    def rejected(self) -> str:
        return self.table("rejected_files" if self.database is None else "spend_rejected_files")

    @property
    def quarantine(self) -> str:
        return self.table("unmapped_accounts")


def check_bound_columns(headers: DataFrame, file_id: int) -> None:
    """Fail when a sheet of the file lacks a spend column by header name, or has a column twice.

    Columns bind by name, never by position; extra columns are fine. Files without
    recorded headers are not checked.
    """
    own = headers.filter(F.col("file_id") == file_id)
    collided = header_collisions(own).filter("column_name != ''").first()
    if collided:
        raise UnboundColumns(f"file {file_id}: {collided.headers} headers of {collided.sheet_name!r} are {collided.column_name}")
    names = (
        own
        .groupBy("sheet_name")
        .agg(F.collect_set(normalize_header("header")).alias("names"))
    )
    missing = names.select(
        "sheet_name", F.array_except(F.array(*[F.lit(c) for c in SPEND_COLUMNS]), "names").alias("m")
    ).filter(F.size("m") > 0).collect()
    if missing:
        detail = "; ".join(f"{r.sheet_name!r} lacks {', '.join(r.m)}" for r in missing)
        raise UnboundColumns(f"file {file_id}: {detail}")


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SNAPSHOT_SCHEMA)


def run_spend_snapshot(spark: SparkSession, inputs: Inputs | WorkbookInputs, store: SpendStore,
                       cfg: JobConfig = DEFAULT) -> DataFrame:
    """One run of the spend snapshot job; returns the snapshot as written.

    No spend file means no rows and no writes. A chosen file above 20 MiB fails the
    run before anything is written.
    """
    files = spend_files(inputs.landing_files, cfg.spend_folder, cfg.as_of)
    chosen = latest_file(files.filter(~base_name("path").startswith(LOCK_PREFIX))).collect()
    if not chosen:
        return _empty(spark)
    c = chosen[0]
    if c.too_large:
        raise WorkbookTooLarge(f"{c.path} is {c.length} bytes, above the intake limit")
    check_bound_columns(inputs.sheet_headers, c.file_id)

    lines = typed_txn_rows(inputs.txn_rows.filter(F.col("file_id") == F.lit(c.file_id)))
    # Stored once, so the audit counts them without adding up the workbook again.
    staged = new_run_dir(spark, "account-metrics")
    account_metrics(lines).write.parquet(staged)
    metrics = spark.read.parquet(staged)
    # The intake limit bounds the packed workbook, not its lines, so adaptive execution
    # decides by the measured size whether the metrics are broadcast.
    snapshot = snapshot_rows(inputs.account_map, metrics.withColumn("file_date", F.lit(c.file_date)),
                             [c.file_date])

    sinks.replace_table(snapshot.select(*SNAPSHOT_COLUMNS), store.snapshot)
    written = sinks.read_stored(spark, store.snapshot, SNAPSHOT_SCHEMA)
    # One snapshot row per mapping row: the seeded rows are the rows to export.
    # Both counts come from Parquet footers.
    rows = written.count()
    audit = spark.createDataFrame(
        [(rows, metrics.count(), rows, math.ceil(rows / cfg.batch_size))],
        "seeded_rows long, accounts_aggregated long, export_rows long, export_batches long",
    )
    sinks.run_concurrently(
        lambda: sinks.append_history(written, store.history, replace_date=True, sizes={c.file_date: rows}),
        lambda: sinks.replace_table(coverage_stats(written), store.coverage),
        lambda: sinks.replace_table(audit, store.audit),
    )
    sinks.mark_processed(files.filter(F.col("file_id") == F.lit(c.file_id)), store.ledger,
                         cfg.spend_archive_folder, cfg.spend_job, cfg.spend_folder)
    return written


def accepted_winners(files: DataFrame) -> DataFrame:
    """Per business date, the spend file a replay in upload order leaves in the history.

    Files above the limit are skipped; among the rest the last upload of each date
    wins (ties: greater path, then greater file_id, as they load later).
    """
    accepted = files.filter(~F.col("too_large"))
    last = Window.partitionBy("file_date").orderBy(
        F.desc("modification_time"), F.desc("path"), F.desc("file_id")
    )
    return accepted.withColumn("_rn", F.row_number().over(last)).filter("_rn = 1").drop("_rn")


def history_for_files(spark: SparkSession, inputs: Inputs | WorkbookInputs, winners: DataFrame) -> DataFrame:
    """Snapshot rows of several dates at once, one winning file per date.

    The winners are bounded by the calendar (one file per day of one year), so their
    ids filter the line scan directly and their dates expand each mapping row.
    """
    chosen = winners.select("file_id", "file_date").collect()
    if not chosen:
        return _empty(spark)
    ids = [r.file_id for r in chosen]
    dates = spark.createDataFrame([(r.file_id, r.file_date) for r in chosen], "file_id long, file_date date")
    lines = typed_txn_rows(inputs.txn_rows.filter(F.col("file_id").isin(ids)))
    metrics = account_metrics(lines).join(F.broadcast(dates), "file_id")
    return history_rows(inputs.account_map, metrics, [r.file_date for r in chosen])


def history_sizes(accounts: DataFrame, winners: DataFrame) -> dict[dt.date, int]:
    """Rows that the history gets on the date of each winning file: one per mapping row."""
    return dict.fromkeys([row.file_date for row in winners.select("file_date").collect()], accounts.count())


def refuse_files(files: DataFrame, headers: DataFrame, refused: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split spend files into those to load and those refused, with ``file_id, path, reason``.

    Refused are files above the intake limit, files with colliding headers, and those in
    ``refused`` (``file_id, reason``).
    """
    reasons = colliding_files(headers, files).withColumn("reason", F.lit("header_collision")).union(
        files.filter("too_large").select("file_id", F.lit("too_large")))
    if refused is not None:
        reasons = reasons.union(refused.select("file_id", "reason"))
    reasons = reasons.groupBy("file_id").agg(F.max("reason").alias("reason"))
    return (files.join(reasons, "file_id", "left_anti"),
            files.join(reasons, "file_id").select("file_id", "path", "reason"))


def last_loaded(files: DataFrame) -> DataFrame:
    """The accepted file that a replay in upload order loads last."""
    return files.filter(~F.col("too_large")).orderBy(
        F.desc("modification_time"), F.desc("path"), F.desc("file_id")).limit(1)


def run_spend_backfill(spark: SparkSession, inputs: Inputs | WorkbookInputs, store: SpendStore,
                       cfg: JobConfig = DEFAULT, refused: DataFrame | None = None) -> DataFrame:
    """Rebuild the history as if every accepted spend file had been loaded in upload order.

    Each date keeps the snapshot of its last accepted upload, and the last file loaded is
    the current snapshot. Files that ``refuse_files`` refuses are reported in the
    rejection table and skipped. Accepted files are recorded in the ledger after the writes.
    """
    files = spend_files(inputs.landing_files, cfg.spend_folder, cfg.as_of)
    files, rejected = refuse_files(files, inputs.sheet_headers, refused)
    sinks.replace_table(rejected, store.rejected)
    winners = accepted_winners(files)
    history = history_for_files(spark, inputs, winners)
    sinks.append_history(history.select(*SNAPSHOT_COLUMNS), store.history, replace_date=True,
                         sizes=history_sizes(inputs.account_map, winners))
    newest = last_loaded(files).select("file_date").collect()
    if newest:
        current = read_history(spark, store).filter(F.col("file_date") == F.lit(newest[0].file_date))
        sinks.replace_table(current, store.snapshot)
        sinks.mark_processed(files.filter(~F.col("too_large")), store.ledger,
                             cfg.spend_archive_folder, cfg.spend_job, cfg.spend_folder)
    return read_history(spark, store)


def decoded_spend_inputs(spark: SparkSession, workbooks: DataFrame, account_map: DataFrame, folder: str,
                         cfg: JobConfig = DEFAULT) -> tuple[WorkbookInputs, DataFrame]:
    """Spend lines read from workbook bytes, and the files refused with the reason.

    ``workbooks`` is a file listing with ``content``. Decoded rows are staged below
    ``folder``, so each file is decoded once. Only files within the intake limit are
    opened. A file is refused when it is no readable workbook, or when one of its
    sheets lacks a spend column.
    """
    listing = workbooks.drop("content")
    small = spend_files(listing, cfg.spend_folder, cfg.as_of).filter(~F.col("too_large"))
    decode_values(workbooks.join(small.select("file_id"), "file_id", "left_semi")).write.parquet(f"{folder}/decoded")
    decoded = spark.read.parquet(f"{folder}/decoded")
    names = F.transform("values", lambda header: F.upper(strip_unicode(header)))
    wanted = F.array(*[F.lit(name.upper()) for name in SPEND_COLUMNS])
    unreadable = decoded.filter(~F.col("readable")).select("file_id", F.lit("unreadable").alias("reason"))
    unbound = decoded.filter((F.col("row_no") == 0) & (F.size(F.array_except(wanted, names)) > 0)).select(
        "file_id", F.lit("missing_column").alias("reason"))
    refused = unreadable.union(unbound).groupBy("file_id").agg(F.max("reason").alias("reason"))
    lines = named_lines(decoded, lambda header: F.lower(strip_unicode(header)), SPEND_COLUMNS)
    return WorkbookInputs(listing, header_cells(decoded), txn_rows=lines, account_map=account_map), refused


def read_history(spark: SparkSession, store: SpendStore) -> DataFrame:
    """The snapshot history; empty when no date was written yet."""
    if not sinks.table_exists(spark, store.history):
        return _empty(spark)
    return sinks.read_stored(spark, store.history, SNAPSHOT_SCHEMA).select(*SNAPSHOT_COLUMNS)


# Registered queries -------------------------------------------------------------


def spend_snapshot_run(spark: SparkSession, root: str) -> DataFrame:
    """Current snapshot from the newest spend workbook, written with its history date."""
    store = SpendStore(new_run_dir(spark, "spend-snapshot"))
    return run_spend_snapshot(spark, Inputs(spark, root), store)


def spend_snapshot_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Two runs over the same newest workbook leave the history as one run would."""
    inputs = Inputs(spark, root)
    store = SpendStore(new_run_dir(spark, "spend-rerun"))
    first = run_spend_snapshot(spark, inputs, store)
    dates = [r.file_date for r in first.select("file_date").distinct().collect()]
    run_spend_snapshot(spark, inputs, store)
    if not dates:
        return _empty(spark)
    return read_history(spark, store).filter(F.col("file_date").isin(dates))


def spend_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """History rebuilt by replaying every accepted spend workbook in upload order."""
    store = SpendStore(new_run_dir(spark, "spend-backfill"))
    return run_spend_backfill(spark, Inputs(spark, root), store)


def spend_workbook_backfill(spark: SparkSession, root: str) -> DataFrame:
    """History rebuilt from the bytes of every accepted spend workbook."""
    store = SpendStore(new_run_dir(spark, "spend-workbooks"))
    tables = Inputs(spark, root)
    inputs, refused = decoded_spend_inputs(spark, tables.workbook_files, tables.account_map, store.root)
    return run_spend_backfill(spark, inputs, store, refused=refused)


def spend_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger after every accepted spend workbook was loaded and the last one loaded again."""
    inputs = Inputs(spark, root)
    store = SpendStore(new_run_dir(spark, "spend-ledger"))
    run_spend_backfill(spark, inputs, store)
    if not sinks.table_exists(spark, store.ledger):
        return spark.createDataFrame(
            [], "file_id long, path string, modification_time timestamp, file_date date, archive_path string")
    last = last_loaded(spend_files(inputs.landing_files, DEFAULT.spend_folder, DEFAULT.as_of))
    again = WorkbookInputs(inputs.landing_files.join(last.select("file_id"), "file_id", "left_semi"),
                           inputs.sheet_headers, txn_rows=inputs.txn_rows, account_map=inputs.account_map)
    run_spend_snapshot(spark, again, store)
    return spark.read.parquet(store.ledger).select("file_id", "path", "modification_time", "file_date", "archive_path")


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """How many snapshot rows got workbook metrics and how many kept the defaults."""
    store = SpendStore(new_run_dir(spark, "spend-coverage"))
    snapshot = run_spend_snapshot(spark, Inputs(spark, root), store)
    if not sinks.table_exists(spark, store.coverage):
        return coverage_stats(snapshot)
    return spark.read.parquet(store.coverage)


def run_audit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Audit counts of one snapshot run; all zero when there is no spend file."""
    store = SpendStore(new_run_dir(spark, "spend-audit"))
    run_spend_snapshot(spark, Inputs(spark, root), store)
    if not sinks.table_exists(spark, store.audit):
        return spark.createDataFrame(
            [(0, 0, 0, 0)],
            "seeded_rows long, accounts_aggregated long, export_rows long, export_batches long",
        )
    return spark.read.parquet(store.audit)


def default_snapshot(spark: SparkSession, root: str, file_date: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Default row per mapping row for a business date, before workbook metrics."""
    return seed_defaults(Inputs(spark, root).account_map, file_date)
