"""One profile per app user, sent only when it changed since the previous snapshot date."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.export import assign_positions
from ledgerflow.plans.config import DEFAULT, Inputs, JobConfig
from ledgerflow.plans.export import ExportFailed, read_report, send_undelivered, stage_profiles
from ledgerflow.plans.spend import SpendStore, run_spend_backfill
from ledgerflow.sources.storage import new_run_dir

# Spends that differ by less are equal: sums of doubles depend on the order of their terms.
SAME_SPEND = 0.005
PROFILES = "identity string, spend double, count long, decile int, position long, batch_no long"


def user_totals(history: DataFrame) -> DataFrame:
    """Per ``file_date`` and user: spend, transactions and greatest decile over the user's accounts.

    An account counts once for each of its users, however often the mapping repeats it.
    Accounts without a user count for nobody.
    """
    once = history.filter("user_id is not null").groupBy("user_id", "account_num", "file_date").agg(
        F.first("total_spends").alias("spend"), F.first("number_of_transactions").alias("count"),
        F.first("emi_prop_decile_count").alias("decile"))
    return once.groupBy(F.col("user_id").alias("identity"), "file_date").agg(
        F.sum("spend").alias("spend"), F.sum("count").alias("count"), F.max("decile").alias("decile"))


def changed_users(history: DataFrame) -> DataFrame:
    """Profiles at the history's latest date that differ from the date before; all, if there is only one date."""
    dates = [row.file_date for row in history.select("file_date").distinct().orderBy(F.desc("file_date")).limit(2).collect()]
    totals = user_totals(history.filter(F.col("file_date").isin(dates)))

    def at(name: str, date: int) -> Column:
        return F.max(F.when(F.col("file_date") == F.lit(dates[date]), F.col(name)))

    values = ["spend", "count", "decile"]
    if len(dates) < 2:
        return totals.select("identity", *values)
    both = totals.groupBy("identity").agg(*[at(name, 0).alias(name) for name in values],
                                          *[at(name, 1).alias(f"old_{name}") for name in values])
    same = ((F.abs(F.col("spend") - F.col("old_spend")) <= SAME_SPEND) & (F.col("count") == F.col("old_count"))
            & (F.col("decile") == F.col("old_decile")))
    return both.filter(~F.coalesce(same, F.lit(False))).select("identity", *values)


def export_changed_users(spark: SparkSession, history: DataFrame, folder: str, cfg: JobConfig = DEFAULT,
                         send: Callable[[int, int, str], int] | None = None, responses: DataFrame | None = None,
                         sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send the changed profiles in order of ``identity``; returns each with its batch and outcome.

    The numbered profiles are written once, so bodies and result agree. A failed batch
    ends the run; the delivery report and the result are complete all the same.
    """
    assign_positions(changed_users(history), ["identity"], cfg.batch_size).write.parquet(f"{folder}/profiles")
    profiles = spark.read.schema(PROFILES).parquet(f"{folder}/profiles")
    stage_profiles(profiles.withColumn("type", F.lit("profile")), folder, responses)
    try:
        send_undelivered(spark, folder, send, cfg, sleep)
    except ExportFailed:
        pass  # The report says which batch, and so does the outcome of its profiles.
    outcomes = read_report(spark, folder).select("batch_no", "outcome")
    return profiles.join(outcomes, "batch_no").select("identity", "spend", "count", "decile", "batch_no", "outcome")


def changed_user_export(spark: SparkSession, root: str) -> DataFrame:
    """Changed user profiles after every spend workbook was loaded, sent against the recorded answers."""
    inputs, folder = Inputs(spark, root), new_run_dir(spark, "user-export")
    history = run_spend_backfill(spark, inputs, SpendStore(folder))
    return export_changed_users(spark, history, f"{folder}/export", responses=inputs.upload_responses)
