"""Profile export job: every snapshot row as a JSON user profile, 1,000 per request.

One read of the snapshot feeds the row count, the positions and the bodies, which are
written once. They are then sent in consecutive ranges, one small task each, and the
report of a range is stored before the next one starts: a lost task sends only its own
range again. After a failed batch the rest is reported as skipped without reading its
bodies, and the run ends as failed. A later run sends only what is undelivered.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import sinks
from ledgerflow.operators.delivery import REPORT_SCHEMA, attempt_trail, deliver_batches, with_answers
from ledgerflow.operators.export import assign_positions, batch_payloads, user_profiles
from ledgerflow.plans.config import DEFAULT, Inputs, JobConfig
from ledgerflow.plans.spend import SpendStore, run_spend_snapshot
from ledgerflow.sources.storage import new_run_dir

# Export order: account then user, ascending with NULLs first.
EXPORT_ORDER = ["account_num", "user_id"]


# The delivery report as stored: one row per batch and run.
STORED_REPORT = T.StructType([*REPORT_SCHEMA.fields, T.StructField("run_no", T.IntegerType())])


class ExportFailed(RuntimeError):
    """A batch exhausted its attempts; the report says which."""


def positioned_profiles(snapshot: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Profiles of the snapshot with their global ``position`` and ``batch_no``."""
    ordered = assign_positions(snapshot, EXPORT_ORDER, cfg.batch_size)
    return user_profiles(ordered, keep=("position", "batch_no"))


def stage_bodies(snapshot: DataFrame, store_root: str, cfg: JobConfig = DEFAULT,
                 responses: DataFrame | None = None) -> None:
    """Write the request bodies of an export of snapshot rows; see ``stage_profiles``."""
    stage_profiles(positioned_profiles(snapshot, cfg), store_root, responses)


def stage_profiles(profiles: DataFrame, store_root: str, responses: DataFrame | None = None) -> None:
    """Write the request bodies of numbered profiles, sorted by batch; with recorded answers if given."""
    payloads = batch_payloads(profiles)
    if responses is not None:
        payloads = with_answers(payloads, responses)
    payloads.repartitionByRange("batch_no").sortWithinPartitions("batch_no").write.parquet(f"{store_root}/bodies")


def read_report(spark: SparkSession, store_root: str) -> DataFrame:
    """Every run's outcome per batch, with its ``run_no``; empty before the first run."""
    path = f"{store_root}/delivery_report"
    if not sinks.table_exists(spark, path):
        return spark.createDataFrame([], STORED_REPORT)
    return spark.read.schema(STORED_REPORT).parquet(path)


def send_undelivered(spark: SparkSession, store_root: str, send: Callable[[int, int, str], int] | None,
                     cfg: JobConfig = DEFAULT, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One run over the staged bodies that no earlier run delivered; returns its report.

    Batches go out in ``batch_no`` order. Raises ``ExportFailed`` once the report is
    stored if a batch failed; sent batches stay sent.
    """
    bodies = spark.read.parquet(f"{store_root}/bodies")
    earlier = read_report(spark, store_root)
    # Batches go out in order, so all before the first undelivered one are delivered, and
    # only that one can have been tried in vain.
    past = earlier.agg(
        F.max("run_no").alias("run_no"), F.max(F.when(F.col("outcome") == "delivered", F.col("batch_no"))).alias("delivered")
    ).first()
    run_no = (past.run_no or 0) + 1
    start = 0 if past.delivered is None else past.delivered + 1
    first = start
    made = earlier.filter(F.col("batch_no") == first).agg(F.sum("attempts")).first()[0] or 0
    last = bodies.agg(F.max("batch_no")).first()[0]
    path = f"{store_root}/delivery_report"
    failed = False
    while last is not None and start <= last and not failed:
        end = start + cfg.range_batches
        batches = bodies.filter((F.col("batch_no") >= start) & (F.col("batch_no") < end)).withColumn(
            "made", F.when(F.col("batch_no") == first, made).otherwise(0).cast("int"))
        part = f"{path}/run_no={run_no}"
        # Not an Observation: after one, models fitted in the same session can no longer be scored.
        failures = spark.sparkContext.accumulator(0)
        deliver_batches(batches, send, cfg.attempts, cfg.delay_s, sleep, failures=failures).write.mode(
            "append").parquet(part)
        failed = failures.value > 0
        start = end
    if failed:
        skipped = bodies.filter(F.col("batch_no") >= start).select(
            "batch_no", "profiles", F.lit(0).alias("attempts"), F.lit("skipped").alias("outcome"),
            F.array().cast(REPORT_SCHEMA["trail"].dataType).alias("trail"))
        skipped.write.mode("append").parquet(f"{path}/run_no={run_no}")
    report = read_report(spark, store_root).filter(F.col("run_no") == run_no)
    check_delivered(report)
    return report


def run_export(spark: SparkSession, snapshot: DataFrame, store_root: str,
               send: Callable[[int, int, str], int], cfg: JobConfig = DEFAULT,
               sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send the snapshot as profiles and return the stored delivery report.

    Raises ``ExportFailed`` when a batch failed; ``send_undelivered`` then resumes.
    """
    stage_bodies(snapshot, store_root, cfg)
    return send_undelivered(spark, store_root, send, cfg, sleep)


def check_delivered(report: DataFrame) -> None:
    """End the run as failed when any batch failed; sent batches stay sent."""
    failed = report.filter(F.col("outcome") == "failed").select("batch_no").limit(1).collect()
    if failed:
        raise ExportFailed(f"batch {failed[0].batch_no} failed after all attempts")


def _snapshot(spark: SparkSession, root: str, job: str) -> tuple[DataFrame, str]:
    store_root = new_run_dir(spark, job)
    return run_spend_snapshot(spark, Inputs(spark, root), SpendStore(store_root)), store_root


# Registered queries -------------------------------------------------------------


def user_profiles_report(spark: SparkSession, root: str) -> DataFrame:
    """Flat profile fields of every snapshot row."""
    snapshot, _ = _snapshot(spark, root, "export-profiles")
    return user_profiles(snapshot)


def export_batches(spark: SparkSession, root: str) -> DataFrame:
    """Global position and batch of every export row."""
    snapshot, _ = _snapshot(spark, root, "export-batches")
    ordered = assign_positions(snapshot, EXPORT_ORDER, DEFAULT.batch_size)
    return ordered.select("position", "batch_no", "account_num", "user_id")


def export_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Request body of every batch."""
    snapshot, _ = _snapshot(spark, root, "export-payloads")
    return batch_payloads(positioned_profiles(snapshot))


def _replayed_run(spark: SparkSession, root: str, job: str, until_delivered: bool = False) -> DataFrame:
    """Report of an export against the recorded answers: of one run, or of all it takes."""
    snapshot, store_root = _snapshot(spark, root, job)
    stage_bodies(snapshot, store_root, responses=Inputs(spark, root).upload_responses)
    while True:
        try:
            send_undelivered(spark, store_root, send=None)
        except ExportFailed:
            if until_delivered:
                continue
        return read_report(spark, store_root)


def profile_export_run(spark: SparkSession, root: str) -> DataFrame:
    """Outcome per batch of an export run against the recorded endpoint answers.

    A failed run still leaves its report, which is returned.
    """
    return _replayed_run(spark, root, "export-run").select("batch_no", "profiles", "attempts", "outcome")


def delivery_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Every request of an export run: batch, attempt, answer and wait before it."""
    return attempt_trail(_replayed_run(spark, root, "export-attempts"))


def export_resume(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, all requests made and the run that delivered it, with failed runs resumed until none is left."""
    report = _replayed_run(spark, root, "export-resume", until_delivered=True)
    return report.groupBy("batch_no").agg(
        F.max("profiles").alias("profiles"), F.sum("attempts").cast("int").alias("attempts"),
        F.min(F.when(F.col("outcome") == "delivered", F.col("run_no"))).alias("delivered_run"))


def export_identity_issues(spark: SparkSession, root: str) -> DataFrame:
    """Identities the export would send more than once or without a value."""
    snapshot, _ = _snapshot(spark, root, "export-identities")
    return (
        snapshot.groupBy(F.col("user_id").alias("identity"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("account_num").alias("accounts"))
        .filter(F.col("identity").isNull() | (F.col("rows") > 1))
    )
