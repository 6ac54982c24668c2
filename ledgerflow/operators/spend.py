"""Spend snapshot operators: typed sheet lines, per-account metrics, defaults and overlay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import parse_decile, parse_decimal, strip_space

# Values an account keeps when the workbook has no line for it.
DEFAULT_SPEND = 0.0
DEFAULT_TRANSACTIONS = 0
DEFAULT_DECILE = -1

SNAPSHOT_COLUMNS = [
    "account_num", "user_id", "total_spends", "number_of_transactions",
    "emi_prop_decile_count", "file_date",
]


def typed_txn_rows(txn: DataFrame) -> DataFrame:
    """Spend sheet lines with a space-trimmed account key, numeric amount and integer decile.

    Repeated lines are kept. Only ``account_num`` can be NULL.
    """
    return txn.select(
        "file_id",
        "sheet_name",
        "row_no",
        strip_space("mt_acct").alias("account_num"),
        parse_decimal("txn_amount").alias("amount"),
        parse_decile("emi_prop_decile").alias("decile"),
    )


def account_metrics(typed: DataFrame) -> DataFrame:
    """Per file and account key (NULL is a key): spend sum, line count and highest decile.

    ``emi_prop_decile_count`` is the maximum decile, as the downstream tables name it.
    The aggregate runs partially on every map task before the shuffle, so a pool
    account holding a large share of lines costs one row per task, not a hot reducer.
    """
    return typed.groupBy("file_id", "account_num").agg(
        F.sum("amount").alias("total_spends"),
        F.count(F.lit(1)).alias("number_of_transactions"),
        F.max("decile").cast("int").alias("emi_prop_decile_count"),
    )


def seed_defaults(accounts: DataFrame, file_date: dt.date) -> DataFrame:
    """One default row per mapping row (repeats and NULL users kept) for ``file_date``."""
    return accounts.select(
        "account_num",
        "user_id",
        F.lit(DEFAULT_SPEND).cast("double").alias("total_spends"),
        F.lit(DEFAULT_TRANSACTIONS).cast("long").alias("number_of_transactions"),
        F.lit(DEFAULT_DECILE).cast("int").alias("emi_prop_decile_count"),
        F.lit(file_date).alias("file_date"),
    )


def snapshot_rows(accounts: DataFrame, metrics: DataFrame, dates: list[dt.date],
                  broadcast_metrics: bool = False) -> DataFrame:
    """Lay workbook metrics over the defaults of every mapping row, for each date.

    ``metrics`` holds ``file_date, account_num`` and the three metrics. A mapping row
    takes the metrics whose cleaned key equals its stored ``account_num`` exactly;
    other rows keep the defaults, and metrics of unmapped or NULL keys are dropped.
    Seeding and updating are one left join, so the snapshot is written once.
    ``dates`` is bounded by the calendar (one year of day-month names), so expanding
    each mapping row over it stays a narrow, per-row operation. ``broadcast_metrics``
    ships the metrics to every task instead of shuffling the mapping table; pass it
    only when the metrics have a proven size bound.
    """
    if len(dates) == 1:
        date_col = F.lit(dates[0])
    else:
        date_col = F.explode(F.array(*[F.lit(d) for d in sorted(set(dates))]))
    base = accounts.select("account_num", "user_id", date_col.alias("file_date"))
    m = metrics.select(
        F.col("file_date").alias("_m_date"),
        F.col("account_num").alias("_m_key"),
        F.col("total_spends").alias("_m_spend"),
        F.col("number_of_transactions").alias("_m_count"),
        F.col("emi_prop_decile_count").alias("_m_decile"),
        F.lit(True).alias("_matched"),
    )
    if broadcast_metrics:
        m = F.broadcast(m)
    joined = base.join(
        m, (base["file_date"] == m["_m_date"]) & (base["account_num"] == m["_m_key"]), "left"
    )
    matched = F.col("_matched").isNotNull()
    return joined.select(
        "account_num",
        "user_id",
        F.when(matched, F.col("_m_spend")).otherwise(F.lit(DEFAULT_SPEND)).alias("total_spends"),
        F.when(matched, F.col("_m_count")).otherwise(F.lit(DEFAULT_TRANSACTIONS).cast("long"))
        .alias("number_of_transactions"),
        F.when(matched, F.col("_m_decile")).otherwise(F.lit(DEFAULT_DECILE))
        .cast("int").alias("emi_prop_decile_count"),
        "file_date",
    )


def history_rows(accounts: DataFrame, metrics: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The rows of ``snapshot_rows`` for many dates, with one join per account.

    The metrics of an account are gathered into one map by date (at most one entry per
    date), joined once, and only then is each mapping row expanded over the dates, so
    the shuffle carries the mapping as it is stored.
    """
    values = ["total_spends", "number_of_transactions", "emi_prop_decile_count"]
    by_date = (
        metrics.filter("account_num is not null").groupBy(F.col("account_num").alias("_key"))
        .agg(F.map_from_entries(F.collect_list(F.struct("file_date", F.struct(*values)))).alias("_by_date"))
    )
    joined = accounts.select("account_num", "user_id").join(by_date, F.col("account_num") == F.col("_key"), "left")
    dated = joined.withColumn("file_date", F.explode(F.array(*[F.lit(d) for d in sorted(set(dates))])))
    found = F.try_element_at("_by_date", F.col("file_date"))
    defaults = F.struct(
        F.lit(DEFAULT_SPEND).cast("double").alias(values[0]), F.lit(DEFAULT_TRANSACTIONS).cast("long").alias(values[1]),
        F.lit(DEFAULT_DECILE).cast("int").alias(values[2]))
    return dated.withColumn("_m", F.coalesce(found, defaults)).select(
        "account_num", "user_id", *[F.col("_m")[name].alias(name) for name in values], "file_date")


def coverage_stats(snapshot: DataFrame) -> DataFrame:
    """Rows, rows with workbook metrics (decile >= 0) and rows on defaults (decile = -1).

    A matched account whose highest decile is -1 counts as not in the workbook; one
    below -1 counts in neither. Empty input gives 0, NULL, NULL.
    """
    d = F.col("emi_prop_decile_count")
    return snapshot.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum(F.when(d >= 0, 1).otherwise(0)).cast("long").alias("users_in_excel"),
        F.sum(F.when(d == -1, 1).otherwise(0)).cast("long").alias("users_not_in_excel"),
    )
