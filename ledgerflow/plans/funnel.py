"""Daily loan funnel job: load dated funnel workbooks through the status gate, keep
insert-only loan and channel histories, and roll each loan up to the first date of
each step.

One run: read the checkpoint (absent means a first run), list the loan files,
report the rejected ones (no date in the name, colliding headers), take the files
dated after the checkpoint that the ledger does not hold, gate and merge all of them
in one pass, append the histories, quarantine the lines not stored, record the
files in the ledger, replace the rollup, and write the checkpoint last, only when a
file loaded. No pending file is a quiet no-op.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import serial_timestamp
from ledgerflow.functions.headers import normalize_header
from ledgerflow.operators import sinks
from ledgerflow.operators.conform import CUSTOMER_LINE_COLUMNS, FUNNEL_LINE_COLUMNS
from ledgerflow.operators.funnel import (
    HISTORY_COLUMNS,
    ROLLUP_COLUMNS,
    SOURCE_HISTORY_COLUMNS,
    colliding_files,
    conform_loan_rows,
    gate,
    latest_state,
    merge_insert,
    merge_rollups,
    merge_states,
    prior_from_state,
    rollup,
    sheet_route,
    source_candidates,
)
from ledgerflow.plans.config import DEFAULT, Inputs, JobConfig, TableStore, WorkbookInputs
from ledgerflow.sources.checkpoint import after_watermark, read_watermark
from ledgerflow.sources.landing import loan_files, with_load_key
from ledgerflow.sources.storage import new_run_dir
from ledgerflow.sources.workbooks import decode_values, header_cells, named_lines


# Cell texts that desks type for a missing value.
MISSING_TEXTS = ["NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan"]


# What a run keeps for itself; never catalog tables.
WORKING_COPIES = ("pending_files", "gate_staging", "checkpoint")


class FunnelStore(TableStore):
    """Tables the funnel job keeps, each an attribute such as ``loan_history``."""

    def __getattr__(self, name: str) -> str:
        if name.startswith("_") or name in ("root", "database"):
            raise AttributeError(name)
        return f"{self.root}/{name}" if name in WORKING_COPIES else self.table(name)


def classify_loan_files(manifest: DataFrame, headers: DataFrame, cfg: JobConfig) -> tuple[DataFrame, DataFrame]:
    """Split the loan files into loadable (dated, headers bind) and rejected with a reason."""
    files = loan_files(manifest, cfg.loan_folder)
    collided_ids = colliding_files(headers.filter(sheet_route("sheet_name").isNotNull()), files)
    dated = files.filter(F.col("file_date").isNotNull())
    loadable = dated.join(collided_ids, "file_id", "left_anti")
    rejected = files.filter(F.col("file_date").isNull()).select(
        "file_id", "path", F.lit("no_date").alias("reason")
    ).unionByName(
        dated.join(collided_ids, "file_id", "left_semi").select(
            "file_id", "path", F.lit("header_collision").alias("reason")
        )
    )
    return loadable, rejected


def _stored_with_keys(spark: SparkSession, store: FunnelStore) -> DataFrame | None:
    """Stored history lines of committed files, with the load key of their file."""
    if not (sinks.table_exists(spark, store.loan_history) and sinks.table_exists(spark, store.ledger)):
        return None
    ledger = with_load_key(sinks.read_stored(spark, store.ledger)).select("file_id", "load_key")
    return sinks.read_stored(spark, store.loan_history).join(ledger, "file_id")


def lines_between(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines from the least to the greatest of the pending file ids.

    Two numbers bound the scan whatever the number of files, so Parquet statistics skip
    older files' lines; the join with the file list drops the rest.
    """
    first, last = files.agg(F.min("file_id"), F.max("file_id")).first()
    return lines.filter(F.col("file_id").between(first, last))


def _current_state(spark: SparkSession, store: FunnelStore) -> DataFrame | None:
    """Latest stored line per loan, from the state table (or rebuilt once from history)."""
    if sinks.table_exists(spark, store.loan_state):
        return sinks.read_stored(spark, store.loan_state)
    stored = _stored_with_keys(spark, store)
    return latest_state(stored) if stored is not None else None


def _replace_from(df: DataFrame, path: str) -> None:
    """Replace a table of one row per loan with rows computed from its own old version.

    The new rows are first written as Parquet next to the table (the job's own
    staging copy, overwritten each run), which cuts the lineage, so the final
    overwrite no longer reads the files it replaces. A catalog table needs no such copy,
    and is bucketed by loan: the next run joins it without shuffling what is stored.
    """
    if sinks.is_named(path):
        sinks.replace_table(df, path, key="loan_id")
        return
    staging = f"{path}__next"
    df.write.mode("overwrite").parquet(staging)
    sinks.replace_table(df.sparkSession.read.parquet(staging), path)


def _note_run(spark: SparkSession, store: FunnelStore, run_id: str, committed: bool) -> None:
    """Record that a run is about to write its tables, or that its ledger is written."""
    sinks.append_rows(spark.createDataFrame([(run_id, committed)], "run_id string, committed boolean"), store.runs)


def _was_interrupted(spark: SparkSession, store: FunnelStore) -> bool:
    """Whether the latest run began to write its tables and never reached its ledger."""
    if not sinks.table_exists(spark, store.runs):
        return False
    last = sinks.read_stored(spark, store.runs).agg(F.max(F.struct("run_id", "committed")).alias("last")).first().last
    return not last.committed


def _sync_checkpoint(spark: SparkSession, store: FunnelStore, cfg: JobConfig, watermark,
                     now: dt.datetime | None) -> None:
    """Write the checkpoint as the greatest file_date the ledger holds, if it moved."""
    if not sinks.table_exists(spark, store.ledger):
        return
    latest = sinks.read_stored(spark, store.ledger).agg(F.max("file_date").alias("d")).first().d
    if latest is not None and (watermark is None or latest > watermark):
        sinks.write_checkpoint(spark, store.checkpoint, cfg.funnel_job, latest, now)


def run_loan_funnel(spark: SparkSession, inputs: Inputs | WorkbookInputs, manifest: DataFrame, store: FunnelStore,
                    cfg: JobConfig = DEFAULT, now: dt.datetime | None = None) -> DataFrame:
    """One run of the funnel job over ``manifest``; returns the loan rollup as stored.

    Writes go histories, quarantine, state and rollup, ledger, checkpoint. A crash
    anywhere replays to the same tables: state and rollup are first rebuilt from the
    history of the files in the ledger, files not in it are gated again against that
    state, and the insert-only merges drop keys already stored.
    """
    checkpoint = sinks.read_checkpoint_file(spark, store.checkpoint)
    watermark = read_watermark(checkpoint, cfg.funnel_job).first().last_processed_date

    loadable, rejected = classify_loan_files(manifest, inputs.sheet_headers, cfg)
    pending = sinks.pending_files(spark, after_watermark(loadable, watermark), store.ledger)
    # Freeze this run's file list in a staged table: later steps and the ledger see
    # exactly the files that were gated, even if the landing folder changes meanwhile.
    # The rejection report is written alongside.
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    sinks.run_concurrently(
        lambda: sinks.append_rows(rejected.withColumn("run_at", F.current_timestamp()), store.rejected_files),
        lambda: pending.write.parquet(f"{store.pending_files}/{run_id}"),
    )
    files = with_load_key(spark.read.parquet(f"{store.pending_files}/{run_id}"))
    if files.isEmpty():
        _sync_checkpoint(spark, store, cfg, watermark, now)
        return read_rollup(spark, store)
    dates = files.select("file_date").distinct()

    committed_rollup = sinks.table_exists(spark, store.loan_funnel)
    if _was_interrupted(spark, store):
        committed_rollup = rebuild_rollup(spark, store)
        state = _current_state(spark, store) if committed_rollup else None
    else:
        state = _current_state(spark, store)
    _note_run(spark, store, run_id, committed=False)
    lines = conform_loan_rows(lines_between(inputs.loan_rows, files), files)
    # Few of the stored loans have new lines; the rest stay out of the gate's shuffles.
    prior = None if state is None else prior_from_state(state.join(lines.select("loan_id").distinct(), "loan_id", "left_semi"))
    decided = gate(lines, prior)
    staged = f"{store.gate_staging}/{run_id}"
    decided.write.parquet(staged)
    decided = spark.read.parquet(staged)
    accepted = decided.filter("stored")

    history_exists = sinks.table_exists(spark, store.loan_history)
    channels_exist = sinks.table_exists(spark, store.source_history)
    rejections_exist = sinks.table_exists(spark, store.gate_rejections)

    def write_history() -> None:
        # Only the pending dates' partitions can hold a clashing key, so the merge
        # reads just those (dynamic partition pruning on file_date).
        stored_keys = None
        if history_exists:
            stored_keys = sinks.read_stored(spark, store.loan_history).join(
                F.broadcast(dates), "file_date", "left_semi").select("loan_id", "file_date")
        new_lines = merge_insert(accepted, stored_keys, ["loan_id", "file_date"]).select(*HISTORY_COLUMNS)
        sinks.ensure_table(spark, new_lines, store.loan_history, "file_date")
        sinks.append_rows(new_lines, store.loan_history, "file_date")

    def write_quarantine() -> None:
        dropped = decided.filter(~F.col("stored")).select(
            "file_id", "row_no", "loan_id", "file_date", "reason", "latest_status"
        )
        if rejections_exist:
            seen = sinks.read_stored(spark, store.gate_rejections).join(files.select("file_id"), "file_id", "left_semi")
            dropped = merge_insert(dropped, seen, ["file_id", "row_no"])
        sinks.append_rows(dropped, store.gate_rejections)

    def write_channels() -> None:
        channel = source_candidates(lines_between(inputs.funnel_rows, files), files)
        stored_channels = None
        if channels_exist:
            stored_channels = sinks.read_stored(spark, store.source_history).join(
                F.broadcast(dates), "file_date", "left_semi").select("source", "file_date")
        channel = merge_insert(channel, stored_channels, ["source", "file_date"]).select(*SOURCE_HISTORY_COLUMNS)
        sinks.ensure_table(spark, channel, store.source_history, "file_date")
        sinks.append_rows(channel, store.source_history, "file_date")

    # State and rollup are min/max merges of the old tables with this run's lines,
    # so a run reads one row per loan instead of the whole history.
    def write_state() -> None:
        new_state = latest_state(accepted)
        _replace_from(merge_states(state, new_state) if state is not None else new_state, store.loan_state)

    def write_rollup() -> None:
        new_rollup = rollup(accepted).select(*ROLLUP_COLUMNS)
        if committed_rollup:
            new_rollup = merge_rollups(sinks.read_stored(spark, store.loan_funnel), new_rollup)
        _replace_from(new_rollup, store.loan_funnel)

    sinks.run_concurrently(write_history, write_quarantine, write_channels, write_state, write_rollup)

    sinks.mark_processed(files, store.ledger, cfg.archive_folder, cfg.funnel_job)
    _note_run(spark, store, run_id, committed=True)
    _sync_checkpoint(spark, store, cfg, watermark, now)
    return read_rollup(spark, store)


def rebuild_rollup(spark: SparkSession, store: FunnelStore) -> bool:
    """Recompute state and rollup from the history of the files in the ledger.

    Returns False, and changes nothing, if no run has reached its ledger yet.
    """
    stored = _stored_with_keys(spark, store)
    if stored is None:
        return False
    _replace_from(latest_state(stored), store.loan_state)
    _replace_from(rollup(stored).select(*ROLLUP_COLUMNS), store.loan_funnel)
    return True


ROLLUP_SCHEMA = T.StructType(
    [T.StructField("loan_id", T.StringType()), T.StructField("file_date", T.DateType())]
    + [T.StructField(s, T.DateType()) for s in ROLLUP_COLUMNS[2:12]]
    + [
        T.StructField("booked_amount", T.DoubleType()),
        T.StructField("booked_status", T.StringType()),
        T.StructField("booking_timestamp", T.TimestampNTZType()),
    ]
)


def read_rollup(spark: SparkSession, store: FunnelStore) -> DataFrame:
    """The loan rollup table; empty when nothing was ever loaded."""
    if not sinks.table_exists(spark, store.loan_funnel):
        return spark.createDataFrame([], ROLLUP_SCHEMA)
    return sinks.read_stored(spark, store.loan_funnel).select(*ROLLUP_COLUMNS)


def first_run(spark: SparkSession, root: str, job: str = "loan-funnel") -> FunnelStore:
    """A first run of the funnel job over the whole manifest, in a new folder."""
    inputs = Inputs(spark, root)
    store = FunnelStore(new_run_dir(spark, job))
    run_loan_funnel(spark, inputs, inputs.landing_files, store)
    return store


def decoded_funnel_inputs(spark: SparkSession, workbooks: DataFrame, store: FunnelStore,
                          cfg: JobConfig = DEFAULT) -> WorkbookInputs:
    """Funnel sheets read from workbook bytes, as the tables the funnel job takes.

    ``workbooks`` is a file listing with ``content``. Decoded rows are staged in the
    store, so each file is decoded once. A file that is no readable workbook is reported
    as rejected and left out of the listing.
    """
    listing = workbooks.drop("content")
    files = loan_files(listing, cfg.loan_folder)
    folder = new_run_dir(spark, "loan-workbooks")
    decode_values(workbooks.join(files.select("file_id"), "file_id", "left_semi")).write.parquet(folder)
    decoded = spark.read.parquet(folder)
    unreadable = decoded.filter(~F.col("readable")).select("file_id").distinct()
    rejected = files.join(unreadable, "file_id", "left_semi").select(
        "file_id", "path", F.lit("unreadable").alias("reason"), F.current_timestamp().alias("run_at"))
    sinks.append_rows(rejected, store.rejected_files)

    def lines(columns: dict[str, str]) -> DataFrame:
        named = named_lines(decoded, normalize_header, list(columns))

        def typed(name: str, kind: str) -> Column:
            text = F.when(~F.col(name).isin(MISSING_TEXTS), F.col(name))
            if kind == "timestamp_ntz":
                return F.coalesce(serial_timestamp(text, F.col("from_1904")), text.try_cast(kind))
            return text.try_cast(kind)

        return named.select("file_id", "sheet_name", "row_no", *[
            typed(name, kind).alias(name) for name, kind in columns.items()])

    return WorkbookInputs(
        listing.join(unreadable, "file_id", "left_anti"), header_cells(decoded),
        loan_rows=lines(CUSTOMER_LINE_COLUMNS), funnel_rows=lines(FUNNEL_LINE_COLUMNS))
