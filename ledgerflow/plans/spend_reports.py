"""Reports over spend sheet lines, the account mapping and the snapshot history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import DECIMAL_PATTERN, parse_decimal, strip_space, strip_unicode
from ledgerflow.operators import sinks
from ledgerflow.operators.graph import account_components, component_sizes
from ledgerflow.operators.spend import account_metrics, typed_txn_rows
from ledgerflow.plans.config import DEFAULT, Inputs
from ledgerflow.plans.spend import SpendStore, run_spend_backfill, spend_history_backfill
from ledgerflow.sources.landing import spend_files
from ledgerflow.sources.storage import new_run_dir

# Relative standard deviation of the distinct-count sketches; 5 sigma stays within 5%.
SKETCH_RSD = 0.01
# Rank accuracy of the quantile sketch: ranks within 1/10,000 of n.
QUANTILE_ACCURACY = 10_000
# Accounts holding at least this share of all lines are reported as heavy.
HEAVY_SHARE = 0.005
TOP_K = 10


def typed_txn_report(spark: SparkSession, root: str) -> DataFrame:
    """Spend sheet lines conformed to typed rows."""
    return typed_txn_rows(Inputs(spark, root).txn_rows)


def account_metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """Per spend workbook and account: spend, line count and highest decile."""
    return account_metrics(typed_txn_rows(Inputs(spark, root).txn_rows))


def unmapped_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Workbook account keys that match no mapped account, written to a quarantine table."""
    inputs = Inputs(spark, root)
    files = spend_files(inputs.landing_files, DEFAULT.spend_folder, DEFAULT.as_of).select("file_id")
    lines = inputs.txn_rows.join(files, "file_id", "left_semi").select(
        "file_id", strip_space("mt_acct").alias("account_num"), parse_decimal("txn_amount").alias("amount")
    )
    per_key = lines.groupBy("file_id", "account_num").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("total_spends")
    )
    mapped = inputs.account_map.select("account_num").distinct()
    unmapped = per_key.join(mapped, "account_num", "left_anti").select(
        "file_id", "account_num", "rows", "total_spends"
    )
    store = SpendStore(new_run_dir(spark, "spend-quarantine"))
    sinks.replace_table(unmapped, store.quarantine)
    return spark.read.parquet(store.quarantine)


def duplicate_account_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Account numbers mapped more than once, with their user counts."""
    mapping = Inputs(spark, root).account_map
    return (
        mapping.groupBy("account_num")
        .agg(
            F.count(F.lit(1)).alias("map_rows"),
            F.countDistinct("user_id").alias("users"),
            F.sum(F.when(F.col("user_id").isNull(), 1).otherwise(0)).cast("long").alias("null_users"),
        )
        .filter(F.col("map_rows") > 1)
    )


def repeated_txn_rows(spark: SparkSession, root: str) -> DataFrame:
    """Spend lines repeated within a sheet, text compared exactly."""
    keys = ["file_id", "sheet_name", "mt_acct", "txn_amount", "emi_prop_decile"]
    return (
        Inputs(spark, root).txn_rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("row_no").alias("distinct_lines"))
        .filter(F.col("copies") > 1)
    )


def heavy_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts carrying at least half a percent of all spend lines, with their share.

    Counting is a partially aggregated group-by, so the heavy keys it looks for do
    not skew it; NULL keys count in the total only.
    """
    lines = Inputs(spark, root).txn_rows
    total = lines.count()
    if total == 0:
        return spark.createDataFrame([], "account_num string, share_est double")
    counts = lines.groupBy(strip_space("mt_acct").alias("account_num")).agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(
        F.col("account_num").isNotNull() & (F.col("n") >= F.lit(HEAVY_SHARE * total))
    ).select("account_num", (F.col("n") / F.lit(float(total))).alias("share_est"))


def approx_accounts_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per spend workbook, from a mergeable sketch."""
    inputs = Inputs(spark, root)
    files = spend_files(inputs.landing_files, DEFAULT.spend_folder, DEFAULT.as_of).select("file_id")
    lines = inputs.txn_rows.join(files, "file_id", "left_semi")
    return lines.groupBy("file_id").agg(
        F.approx_count_distinct(strip_space("mt_acct"), SKETCH_RSD).cast("double").alias("accounts_est")
    )


def _backfilled(spark: SparkSession, root: str) -> DataFrame:
    store = SpendStore(new_run_dir(spark, "spend-backfill"))
    return run_spend_backfill(spark, Inputs(spark, root), store)


def approx_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of active-account spend per snapshot date."""
    history = _backfilled(spark, root).filter(F.col("number_of_transactions") > 0)
    q = F.percentile_approx("total_spends", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return history.groupBy("file_date").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "file_date", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def decile_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows per highest-decile value and date; the default -1 included."""
    history = _backfilled(spark, root)
    return history.groupBy("file_date", F.col("emi_prop_decile_count").alias("decile")).agg(
        F.count(F.lit(1)).alias("map_rows")
    )


def spend_change_between_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per account and date, spend and its change since the account's previous date.

    An account that is mapped several times repeats its row on each date. The first of
    them follows the date before, and only that one is kept.
    """
    history = _backfilled(spark, root)
    rows = history.select("account_num", "file_date", "total_spends").repartition(
        sinks.task_count(history.count()), "account_num")
    prev = Window.partitionBy("account_num").orderBy("file_date")
    return rows.select(
        "account_num",
        "file_date",
        "total_spends",
        F.lag("file_date").over(prev).alias("prev_file_date"),
        F.lag("total_spends").over(prev).alias("prev_total_spends"),
    ).filter("prev_file_date is null or prev_file_date < file_date").withColumn(
        "spend_change", F.col("total_spends") - F.col("prev_total_spends"))


def top_spenders(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-spending mapped accounts per date (ties: smaller account_num).

    Planned as a grouped limit: every task keeps only its top ten per date before they
    are compared. The rows of an account mapped several times share one rank.
    """
    history = _backfilled(spark, root)
    rows = history.select("file_date", "account_num", "total_spends").repartition(
        sinks.task_count(history.count()), "account_num")
    rank = Window.partitionBy("file_date").orderBy(F.desc("total_spends"), "account_num")
    return (
        rows.withColumn("rank", F.dense_rank().over(rank))
        .filter(F.col("rank") <= TOP_K)
        .select("file_date", F.col("rank").cast("int"), "account_num", "total_spends")
        .distinct()
    )


def changed_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Mapped accounts whose metrics differ between the two latest snapshot dates."""
    history = _backfilled(spark, root).distinct()
    dates = [r.file_date for r in history.select("file_date").distinct().orderBy(F.desc("file_date")).limit(2).collect()]
    cols = ["account_num", "user_id", "total_spends", "number_of_transactions", "emi_prop_decile_count"]
    if not dates:
        return history.select(*cols)
    latest = history.filter(F.col("file_date") == F.lit(dates[0])).select(*cols)
    if len(dates) == 1:
        return latest
    before = history.filter(F.col("file_date") == F.lit(dates[1])).select(*cols)
    same = None
    for c in cols:
        cond = latest[c].eqNullSafe(before[c])
        same = cond if same is None else same & cond
    return latest.join(before, same, "left_anti")


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and users linked directly or through chains of shared mappings."""
    mapping = Inputs(spark, root).account_map
    return component_sizes(mapping, account_components(mapping))


def spend_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per spend workbook: lines, distinct accounts, junk cells and spend, with its date.

    A junk cell is one that does not read as a number and so counts as 0. Lines are
    aggregated per file before the (small) file list joins them; files without
    lines show zeros.
    """
    inputs = Inputs(spark, root)
    files = spend_files(inputs.landing_files, DEFAULT.spend_folder, DEFAULT.as_of)
    junk = lambda c: F.coalesce(~strip_unicode(c).rlike(DECIMAL_PATTERN), F.lit(True)).cast("long")
    per_file = inputs.txn_rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(strip_space("mt_acct")).alias("accounts"),
        F.sum(junk("txn_amount")).alias("junk_amounts"),
        F.sum(junk("emi_prop_decile")).alias("junk_deciles"),
        F.sum(parse_decimal("txn_amount")).alias("total_spends"),
    )
    joined = files.join(per_file, "file_id", "left")
    return joined.select(
        "file_id", "path", "file_date", "too_large",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["lines", "accounts", "junk_amounts", "junk_deciles"]],
        F.coalesce("total_spends", F.lit(0.0)).alias("total_spends"),
    )


def unchanged_periods(history: DataFrame) -> DataFrame:
    """Periods in which an account's metrics stayed the same, from a history with a row for every date.

    Repeated rows count once. The window of a pair of account and user is bounded by the
    calendar, and one shuffle and one sort serve all steps.
    """
    pair = ["account_num", "user_id"]
    count, latest = history.agg(F.count(F.lit(1)), F.max("file_date")).first()
    by_date = Window.partitionBy(*pair).orderBy("file_date")

    def before(name: str) -> Column:
        return F.lag(name).over(by_date)

    same = (
        (F.col("number_of_transactions") == before("number_of_transactions"))
        & F.col("emi_prop_decile_count").eqNullSafe(before("emi_prop_decile_count"))
        & (F.abs(F.col("total_spends") - before("total_spends")) <= 0.005)
    )
    whole = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = (
        history.repartition(sinks.task_count(count), *pair)
        .select("*", before("file_date").alias("date_before"), F.max("file_date").over(whole).alias("last_date"),
                F.coalesce(same, F.lit(False)).alias("same"))
        .filter("date_before is null or (date_before < file_date and not same)")
    )
    # A period lasts until the date before the next one starts.
    valid_to = F.coalesce(F.lead("date_before").over(by_date), "last_date")
    return starts.select(*pair, F.col("file_date").alias("valid_from"), valid_to.alias("valid_to"), "total_spends",
                         "number_of_transactions", "emi_prop_decile_count",
                         (valid_to == F.lit(latest)).alias("current"))


def profile_periods(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot history of every spend workbook as periods of unchanged metrics."""
    return unchanged_periods(spend_history_backfill(spark, root))
