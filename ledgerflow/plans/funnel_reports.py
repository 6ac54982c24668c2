"""Reports over the funnel job's tables and the raw customer-level lines."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.flags import flag_reached
from ledgerflow.functions.text import loan_key, strip_unicode
from ledgerflow.operators import sinks
from ledgerflow.operators.funnel import (
    HISTORY_COLUMNS,
    ROLLUP_COLUMNS,
    SOURCE_HISTORY_COLUMNS,
    STEPS,
    conform_loan_rows,
    latest_stored,
    loan_source,
    rollup,
)
from ledgerflow.plans.config import DEFAULT, Inputs
from ledgerflow.plans.funnel import FunnelStore, decoded_funnel_inputs, first_run, read_rollup, run_loan_funnel
from ledgerflow.sources.landing import loan_files, with_load_key
from ledgerflow.sources.storage import new_run_dir

# Upload time up to which the first of two runs sees the landing folder.
RESUME_CUTOFF = dt.datetime(2024, 2, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2024, 2, 15)


def loan_funnel_run(spark: SparkSession, root: str) -> DataFrame:
    """The loan rollup after a first run of the funnel job."""
    return read_rollup(spark, first_run(spark, root))


def loan_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Lines stored in the loan history by a first run."""
    store = first_run(spark, root)
    return sinks.read_stored(spark, store.loan_history).select(*HISTORY_COLUMNS)


def source_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Lines stored in the per-channel history by a first run."""
    store = first_run(spark, root)
    return sinks.read_stored(spark, store.source_history).select(*SOURCE_HISTORY_COLUMNS)


def gate_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Lines of loaded files that a first run did not store, with the reason."""
    store = first_run(spark, root)
    if not sinks.table_exists(spark, store.gate_rejections):
        return spark.createDataFrame(
            [], "file_id long, row_no int, loan_id string, file_date date, reason string, latest_status string"
        )
    return spark.read.parquet(store.gate_rejections)


def file_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per funnel file a first run loaded: customer-level lines, and how many were
    stored, frozen by the gate or dropped as duplicate keys."""
    store = first_run(spark, root)
    if not sinks.table_exists(spark, store.ledger):
        return spark.createDataFrame(
            [], "file_id long, path string, file_date date, lines long, stored long, frozen long, duplicate long")
    ledger = spark.read.parquet(store.ledger).select("file_id", "path", "file_date")
    stored = sinks.read_stored(spark, store.loan_history).groupBy("file_id").agg(F.count(F.lit(1)).alias("stored"))
    dropped = spark.read.parquet(store.gate_rejections).groupBy("file_id").agg(
        F.sum((F.col("reason") == "frozen").cast("long")).alias("frozen"),
        F.sum((F.col("reason") == "duplicate_key").cast("long")).alias("duplicate"),
    )
    counts = ledger.join(stored, "file_id", "left").join(dropped, "file_id", "left")
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["stored", "frozen", "duplicate"]]
    return counts.select(
        "file_id", "path", "file_date",
        (sum(F.coalesce(F.col(c), F.lit(0)) for c in ["stored", "frozen", "duplicate"])).cast("long").alias("lines"),
        *filled,
    )


def _history_with_keys(spark: SparkSession, store: FunnelStore) -> DataFrame:
    ledger = with_load_key(spark.read.parquet(store.ledger)).select("file_id", "load_key")
    return sinks.read_stored(spark, store.loan_history).join(ledger, "file_id")


def latest_loan_status(spark: SparkSession, root: str) -> DataFrame:
    """Each loan's latest stored status, which decides whether new lines are accepted."""
    store = first_run(spark, root)
    if not sinks.table_exists(spark, store.loan_history):
        return spark.createDataFrame(
            [], "loan_id string, latest_file_date date, latest_status string, open boolean, only_approval boolean"
        )
    return describe_status(latest_stored(_history_with_keys(spark, store)))


def describe_status(latest: DataFrame) -> DataFrame:
    """What the gate accepts next for each loan of ``latest_stored``: anything, an approval only, or nothing."""
    return latest.select(
        "loan_id",
        F.col("prior_date").alias("latest_file_date"),
        F.col("prior_status").alias("latest_status"),
        F.col("prior_status").isNull().alias("open"),
        F.coalesce(F.col("prior_status") == "BOOKED", F.lit(False)).alias("only_approval"),
    )


def checkpoint_record(spark: SparkSession, root: str) -> DataFrame:
    """The checkpoint record a first run writes; none when nothing loaded."""
    store = first_run(spark, root)
    return sinks.read_checkpoint_file(spark, store.checkpoint)


def processed_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger of the files a first run loaded, with their archive path."""
    store = first_run(spark, root)
    if not sinks.table_exists(spark, store.ledger):
        return spark.createDataFrame(
            [], "file_id long, path string, modification_time timestamp, file_date date, archive_path string"
        )
    return spark.read.parquet(store.ledger).select(
        "file_id", "path", "modification_time", "file_date", "archive_path"
    )


def loan_funnel_resume(spark: SparkSession, root: str) -> DataFrame:
    """Rollup after a second run that resumes from the first run's checkpoint.

    The first run sees the landing folder as it stood at the cut-off time; the
    second sees everything and loads only files dated after the saved date.
    """
    return read_rollup(spark, _resumed_store(spark, Inputs(spark, root), "loan-funnel-resume"))


def _resumed_store(spark: SparkSession, inputs: Inputs, job: str) -> FunnelStore:
    store = FunnelStore(new_run_dir(spark, job))
    seen_then = inputs.landing_files.filter(F.col("modification_time") <= F.lit(RESUME_CUTOFF))
    run_loan_funnel(spark, inputs, seen_then, store)
    run_loan_funnel(spark, inputs, inputs.landing_files, store)
    return store


def loan_state(spark: SparkSession, root: str) -> DataFrame:
    """Each loan's latest stored line, as carried from a first run to a resumed one."""
    inputs = Inputs(spark, root)
    store = _resumed_store(spark, inputs, "loan-state")
    if not sinks.table_exists(spark, store.loan_state):
        return spark.createDataFrame([], "loan_id string, file_date date, file_id long, row_no int, booked_status string")
    return spark.read.parquet(store.loan_state).select(
        "loan_id", "latest.load_key.file_date", "latest.load_key.file_id", "latest.row_no", "latest.booked_status")


def funnel_workbook_run(spark: SparkSession, root: str) -> DataFrame:
    """The loan rollup after a first run over workbook files, read from their bytes."""
    store = FunnelStore(new_run_dir(spark, "funnel-workbooks"))
    inputs = decoded_funnel_inputs(spark, Inputs(spark, root).workbook_files, store)
    return run_loan_funnel(spark, inputs, inputs.landing_files, store)


def stalled_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loans with neither a booking nor a status: the last step reached, and days without progress."""
    return find_stalled(loan_funnel_run(spark, root))


def find_stalled(funnel: DataFrame) -> DataFrame:
    """The loans of a rollup without booking and status; idle days count to its latest file date.

    A loan that reached no step has NULL for the step, its date and the idle days.
    """
    steps = STEPS[:-1]
    latest = funnel.agg(F.max("file_date").alias("latest"))
    last_step = F.coalesce(*[F.when(F.col(step).isNotNull(), F.lit(step)) for step in reversed(steps)])
    return (
        funnel.filter("bookings is null and booked_status is null").join(F.broadcast(latest))
        .select("loan_id", last_step.alias("last_step"), F.greatest(*steps).alias("last_progress"), "latest")
        .select("loan_id", "last_step", "last_progress", F.datediff("latest", "last_progress").alias("idle_days"))
    )


def booked_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Booked loans and their amount per channel, month of booking and current status."""
    store = first_run(spark, root)
    funnel = read_rollup(spark, store)
    if not sinks.table_exists(spark, store.loan_state):
        return booked_value(funnel, funnel.select("loan_id", F.col("booked_status").alias("status")))
    state = sinks.read_stored(spark, store.loan_state)
    return booked_value(funnel, state.select("loan_id", F.col("latest.s").alias("status")))


def booked_value(funnel: DataFrame, statuses: DataFrame) -> DataFrame:
    """Sum up the booked loans of a rollup by their latest status (``loan_id, status``).

    The rollup's own status is a text maximum that hides approvals. Every booked loan counts
    once; a missing amount adds 0.
    """
    booked = funnel.filter("bookings is not null").join(statuses, "loan_id", "left")
    return booked.groupBy(
        loan_source("loan_id").alias("source"), F.trunc("bookings", "month").alias("month"),
        strip_unicode("status").alias("status"),
    ).agg(F.count(F.lit(1)).alias("loans"),
          F.sum(F.coalesce(F.nanvl("booked_amount", F.lit(0.0)), F.lit(0.0))).alias("booked_amount"))


def _all_dated_lines(inputs: Inputs) -> DataFrame:
    files = loan_files(inputs.landing_files, DEFAULT.loan_folder).filter(F.col("file_date").isNotNull())
    return conform_loan_rows(inputs.loan_rows, with_load_key(files))


def funnel_rollup_ungated(spark: SparkSession, root: str) -> DataFrame:
    """Rollup of every dated customer-level line, without gate or merge."""
    return rollup(_all_dated_lines(Inputs(spark, root))).select(*ROLLUP_COLUMNS)


def loan_snapshot_as_of(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The loan rollup as it stood on a past date, from the stored history.

    The history is partitioned by file date, so the date filter prunes whole folders.
    """
    store = first_run(spark, root)
    if not sinks.table_exists(spark, store.loan_history):
        return read_rollup(spark, store)
    history = sinks.read_stored(spark, store.loan_history).filter(F.col("file_date") <= F.lit(as_of))
    return rollup(history).select(*ROLLUP_COLUMNS)


# Lines per ordered chunk of one (loan, file); bounds the rows any window sorts.
TRANSITION_CHUNK = 4096


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Loans per change of booking status across the daily workbooks, before any gate.

    Adjacent pairs are found in two levels so no task orders all lines of a busy
    loan: within fixed-size chunks of a (loan, file) by ``row_no``, then between the
    last status of each chunk and the first of the next, over one row per chunk.
    """
    lines = _all_dated_lines(Inputs(spark, root)).filter(F.col("booked_status").isNotNull()).select(
        "loan_id", "load_key", "row_no", F.upper("booked_status").alias("status"),
        F.floor(F.col("row_no") / F.lit(TRANSITION_CHUNK)).alias("chunk"),
    )
    in_chunk = Window.partitionBy("loan_id", "load_key", "chunk").orderBy("row_no")
    within = lines.select(
        "loan_id", F.lag("status").over(in_chunk).alias("from_status"), F.col("status").alias("to_status")
    )
    per_chunk = lines.groupBy("loan_id", "load_key", "chunk").agg(
        F.min(F.struct("row_no", "status"))["status"].alias("first"),
        F.max(F.struct("row_no", "status"))["status"].alias("last"),
    )
    across = Window.partitionBy("loan_id").orderBy("load_key", "chunk")
    between = per_chunk.select(
        "loan_id", F.lag("last").over(across).alias("from_status"), F.col("first").alias("to_status")
    )
    pairs = within.unionByName(between).filter(
        F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status"))
    )
    return pairs.groupBy("from_status", "to_status").agg(F.countDistinct("loan_id").alias("loans"))


def _funnel(spark: SparkSession, root: str) -> DataFrame:
    return loan_funnel_run(spark, root)


def step_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose rollup dates a step before an earlier-listed step."""
    return find_misordered(_funnel(spark, root))


def find_misordered(funnel: DataFrame) -> DataFrame:
    """The first step of each loan dated before an earlier one, and how many steps it skipped."""
    bad = []
    for i, step in enumerate(STEPS[1:], start=1):
        before = F.greatest(*[F.col(s) for s in STEPS[:i]]) if i > 1 else F.col(STEPS[0])
        bad.append(F.when(F.col(step) < before, F.lit(step)))
    first_bad = F.coalesce(*bad)
    last_reached = F.greatest(*[F.when(F.col(s).isNotNull(), F.lit(i)) for i, s in enumerate(STEPS)])
    skipped = sum(
        F.when(F.col(s).isNull() & (F.lit(i) < last_reached), 1).otherwise(0) for i, s in enumerate(STEPS)
    )
    return funnel.select("loan_id", first_bad.alias("first_bad_step"), skipped.cast("int").alias("skipped_steps")).filter(
        F.col("first_bad_step").isNotNull()
    )


def booking_latency(spark: SparkSession, root: str) -> DataFrame:
    """Days from first OTP request to booking, per channel."""
    return measure_latency(_funnel(spark, root))


def measure_latency(funnel: DataFrame) -> DataFrame:
    """Per channel, the loans with both an OTP request and a booking, and the days between."""
    booked = funnel.filter(F.col("get_otp").isNotNull() & F.col("bookings").isNotNull())
    days = F.datediff("bookings", "get_otp")
    return booked.groupBy(loan_source("loan_id").alias("source")).agg(
        F.count(F.lit(1)).alias("loans"), F.avg(days).alias("avg_days"), F.max(days).cast("int").alias("max_days")
    )


def step_conversion_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Loans per channel that reached each step."""
    return count_conversion(_funnel(spark, root))


def count_conversion(funnel: DataFrame) -> DataFrame:
    """Loans of a rollup per channel: all, and those with a date for each step."""
    return funnel.groupBy(loan_source("loan_id").alias("source")).agg(
        F.count(F.lit(1)).alias("loans"), *[F.count(s).alias(s) for s in STEPS]
    )


def daily_first_steps(spark: SparkSession, root: str) -> DataFrame:
    """Per day and step, loans that reached the step for the first time."""
    return count_first_steps(_funnel(spark, root))


def count_first_steps(funnel: DataFrame) -> DataFrame:
    """Loans of a rollup per step and the date it gives for that step."""
    long = funnel.unpivot("loan_id", STEPS, "step", "first_date")
    return (
        long.filter(F.col("first_date").isNotNull())
        .groupBy("first_date", "step")
        .agg(F.count(F.lit(1)).alias("loans"))
    )


def funnel_sheet_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Desk-report funnel counts against stored customer-level lines, per channel and date."""
    store = first_run(spark, root)
    if not sinks.table_exists(spark, store.loan_history):
        return spark.createDataFrame(
            [], "file_date date, source string, sheet_get_otp long, line_get_otp long, "
                "sheet_bookings long, line_bookings long")
    return reconcile_counts(sinks.read_stored(spark, store.source_history), sinks.read_stored(spark, store.loan_history))


def reconcile_counts(source_history: DataFrame, loan_history: DataFrame) -> DataFrame:
    """OTP requests and bookings per date and channel, as the desks report them and as the stored lines count them."""
    keys = ["file_date", "source"]
    sheet = source_history.groupBy(*keys).agg(
        F.sum("get_otp").alias("sheet_get_otp"), F.sum("bookings").alias("sheet_bookings")
    )
    lines = loan_history.groupBy(
        "file_date", F.coalesce(strip_unicode("source"), F.lit("nan")).alias("source")
    ).agg(F.count("get_otp").alias("line_get_otp"), F.count("bookings").alias("line_bookings"))
    joined = sheet.join(lines, keys, "full")
    return joined.select(
        *keys,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ["sheet_get_otp", "line_get_otp", "sheet_bookings", "line_bookings"]],
    )


def approx_loans_per_source_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct loans per channel and day in the loan history."""
    store = first_run(spark, root)
    if not sinks.table_exists(spark, store.loan_history):
        return spark.createDataFrame([], "file_date date, source string, loans_est double")
    history = sinks.read_stored(spark, store.loan_history)
    return history.groupBy("file_date", loan_source("loan_id").alias("source")).agg(
        F.approx_count_distinct("loan_id", 0.01).cast("double").alias("loans_est")
    )


def loan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Loan key of every distinct (channel, customer id) pair as typed."""
    pairs = Inputs(spark, root).loan_rows.select("source", "customer_id").distinct()
    return pairs.select("source", "customer_id", loan_key("source", "customer_id").alias("loan_id"))


def step_flag_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each typed step-flag text, whether it counts as reached, and how often it occurs."""
    cells = Inputs(spark, root).loan_rows.select(
        F.explode(F.array(*[F.col(s) for s in STEPS])).alias("flag")
    )
    return cells.groupBy("flag").agg(F.count(F.lit(1)).alias("cells")).select(
        "flag", flag_reached("flag").alias("reached"), "cells"
    )


def ensure_history_table(spark: SparkSession, root: str) -> DataFrame:
    """Create the loan history table from the incoming lines' schema, only if missing.

    Returns one row per attempt: the table, whether that attempt created it, and its
    column and row counts; the second attempt finds the table and leaves it alone.
    """
    inputs = Inputs(spark, root)
    files = with_load_key(loan_files(inputs.landing_files, DEFAULT.loan_folder))
    incoming = conform_loan_rows(inputs.loan_rows, files).select(*HISTORY_COLUMNS)
    path = f"{new_run_dir(spark, 'ensure-table')}/loan_history"
    created = [sinks.ensure_table(spark, incoming, path, "file_date") for _ in range(2)]
    stored = sinks.read_stored(spark, path)
    rows = [("loan_history", i + 1, c, len(stored.columns), stored.count()) for i, c in enumerate(created)]
    return spark.createDataFrame(rows, "table_name string, attempt int, created boolean, columns int, rows long")


def booking_features(funnel: DataFrame) -> DataFrame:
    """Per loan: channel, the nine pre-booking step flags, and the outcome if known.

    ``label`` is 1.0 for a booked loan (a bookings date, or a booked or approved
    status), 0.0 for one closed without booking (rejected or dropped), else NULL.
    """
    status = F.upper(strip_unicode("booked_status"))
    booked = F.col("bookings").isNotNull() | status.isin("BOOKED", "APPROVED")
    closed = status.isin("REJECTED", "DROPPED")
    return funnel.select(
        "loan_id",
        F.lower(loan_source("loan_id")).alias("channel"),
        *[F.col(s).isNotNull().cast("double").alias(s) for s in STEPS[:-1]],
        F.when(booked, 1.0).when(closed, 0.0).alias("label"),
    )


def fit_booking_model(known: DataFrame):
    """Logistic regression of booking on channel and steps reached, fitted by Spark ML."""
    steps = STEPS[:-1]
    return Pipeline(stages=[
        StringIndexer(inputCol="channel", outputCol="channel_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["channel_ix"], outputCols=["channel_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["channel_vec", *steps], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(known)


def score_loans(model, loans: DataFrame) -> DataFrame:
    """``loan_id, channel, steps_reached, booking_score`` for each loan given."""
    reached = sum(F.col(s).cast("int") for s in STEPS[:-1])
    return model.transform(loans).select(
        "loan_id",
        "channel",
        reached.alias("steps_reached"),
        vector_to_array("probability")[1].alias("booking_score"),
    )


def booking_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Score each open loan's chance of reaching a booking from its channel and steps.

    Trained on loans whose outcome is known, scored on the rest; the model is fitted
    on the executors, and scoring is a plain projection.
    """
    data = booking_features(_funnel(spark, root))
    model = fit_booking_model(data.filter(F.col("label").isNotNull()))
    return score_loans(model, data.filter(F.col("label").isNull()))
