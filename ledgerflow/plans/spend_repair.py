"""Correct the stored snapshot history with spend whose account number was mistyped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_unicode
from ledgerflow.operators import sinks
from ledgerflow.operators.funnel import merge_update
from ledgerflow.operators.spend import SNAPSHOT_COLUMNS, account_metrics, typed_txn_rows
from ledgerflow.plans.config import DEFAULT, Inputs, JobConfig, WorkbookInputs
from ledgerflow.plans.spend import SpendStore, accepted_winners, read_history, refuse_files, run_spend_backfill
from ledgerflow.sources.landing import spend_files
from ledgerflow.sources.storage import new_run_dir

METRICS = ["total_spends", "number_of_transactions", "emi_prop_decile_count"]
REPAIRS_SCHEMA = ("account_num string, user_id string, file_date date, old_spends double, old_transactions long, "
                  "total_spends double, number_of_transactions long, emi_prop_decile_count int")


def repaired_key(account: str) -> Column:
    """An account number without white space around it and without leading zeros."""
    return F.ltrim(strip_unicode(F.col(account)), F.lit("0"))


def find_repairs(history: DataFrame, accounts: DataFrame, lines: DataFrame, dates: DataFrame) -> DataFrame:
    """History rows that gain lines when accounts are compared by ``repaired_key``.

    ``dates`` holds the ``file_id`` each ``file_date`` was built from. A key that could
    mean several accounts repairs nothing, and neither does an empty one.
    """
    key = repaired_key("account_num").alias("key")
    sure = (
        accounts.select(key, strip_unicode(F.col("account_num")).alias("account")).filter("key != ''")
        .groupBy("key").agg(F.min("account").alias("least"), F.max("account").alias("greatest"))
        .filter("least = greatest").select("key")
    )
    # Each file's lines are added up by repaired key before anything is joined.
    metrics = account_metrics(typed_txn_rows(lines.withColumn("mt_acct", repaired_key("mt_acct")))).join(
        dates, "file_id").select(F.col("account_num").alias("key"), "file_date", *[F.col(name).alias(f"new_{name}") for name in METRICS])
    gained = history.withColumn("key", key).join(metrics.join(sure, "key", "left_semi"), ["key", "file_date"]).filter(
        "new_number_of_transactions > number_of_transactions")
    return gained.select(
        "account_num", "user_id", "file_date", F.col("total_spends").alias("old_spends"),
        F.col("number_of_transactions").alias("old_transactions"), *[F.col(f"new_{name}").alias(name) for name in METRICS])


def repair_history(spark: SparkSession, inputs: Inputs | WorkbookInputs, store: SpendStore,
                   cfg: JobConfig = DEFAULT) -> DataFrame:
    """Write the corrections into the stored history and return them, one row per history row changed.

    The corrections are stored before they are applied. Only the dates with a correction
    are rewritten; the files of other dates stay as they are. A second run finds nothing.
    """
    files, _ = refuse_files(spend_files(inputs.landing_files, cfg.spend_folder, cfg.as_of), inputs.sheet_headers)
    # One file per day of a year at most.
    chosen = accepted_winners(files).select("file_id", "file_date").collect()
    if not chosen:
        return spark.createDataFrame([], REPAIRS_SCHEMA)
    dates = spark.createDataFrame(chosen, "file_id long, file_date date")
    lines = inputs.txn_rows.filter(F.col("file_id").isin([row.file_id for row in chosen]))
    path = new_run_dir(spark, "spend-repairs")
    find_repairs(read_history(spark, store), inputs.account_map, lines, dates).write.parquet(path)
    repairs = spark.read.schema(REPAIRS_SCHEMA).parquet(path)
    touched = [row.file_date for row in repairs.select("file_date").distinct().collect()]
    if touched:
        changes = repairs.select("account_num", "file_date", *METRICS).distinct()
        stale = read_history(spark, store).filter(F.col("file_date").isin(touched))
        merged = merge_update(stale, changes, ["account_num", "file_date"], METRICS)
        sinks.append_history(merged.select(*SNAPSHOT_COLUMNS), store.history, replace_date=True,
                             sizes=dict.fromkeys(touched, inputs.account_map.count()))
    return repairs


def spend_history_repair(spark: SparkSession, root: str) -> DataFrame:
    """History rows corrected after every spend workbook was loaded."""
    inputs = Inputs(spark, root)
    store = SpendStore(new_run_dir(spark, "spend-repair"))
    run_spend_backfill(spark, inputs, store)
    return repair_history(spark, inputs, store)
