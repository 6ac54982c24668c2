"""Stored loans in buckets: merged with new lines, and joined, without being shuffled."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import sinks
from ledgerflow.operators.funnel import ROLLUP_COLUMNS, latest_state, merge_rollups, merge_states, rollup
from ledgerflow.plans.config import Inputs
from ledgerflow.plans.funnel import ROLLUP_SCHEMA, FunnelStore, read_rollup, run_loan_funnel
from ledgerflow.plans.named_tables import create_database


@pytest.fixture
def database(spark, tmp_path):
    name = f"buckets_{uuid.uuid4().hex[:8]}"
    create_database(spark, name, str(tmp_path / "warehouse"))
    return name


def shuffled_scans(df, table: str) -> list[str]:
    """The shuffles above the scan of ``table``, as lines of the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if table in line and "FileScan" in line)
    depth, above = plan[scan].index("FileScan"), []
    for line in reversed(plan[:scan]):
        at = len(line) - len(line.lstrip(" :+-"))
        if at < depth:
            depth = at
            above.append(line)
    return [line for line in above if "Exchange" in line]


def test_joins_leave_stored_buckets_in_place(spark, database):
    table = f"{database}.loan_state"
    lines = spark.range(4000).select(
        F.concat(F.lit("web_"), F.col("id") % 900).alias("loan_id"), F.struct("id").alias("load_key"),
        F.lit(1).alias("row_no"), F.lit("Booked").alias("booked_status"))
    sinks.replace_table(latest_state(lines.filter("load_key.id < 3000")), table, key="loan_id")
    new = latest_state(lines.filter("load_key.id >= 3000"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge_states(spark.table(table), new)
        touched = spark.table(table).join(new.select("loan_id"), "loan_id", "left_semi")
        assert shuffled_scans(merged, table) == shuffled_scans(touched, table) == []
        assert shuffled_scans(spark.table(table).repartition(3), table) != []
        sinks.replace_table(merged, table, key="loan_id")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(map(str, spark.table(table).collect())) == sorted(map(str, latest_state(lines).collect()))
    assert sinks.bucket_count(spark, table) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_buckets_outlive_another_number_of_shuffle_partitions(spark, database):
    table, partitions = f"{database}.t", spark.conf.get("spark.sql.shuffle.partitions")
    sinks.replace_table(spark.range(100).withColumnRenamed("id", "loan_id"), table, key="loan_id")
    try:
        for other in ("3", "21"):
            spark.conf.set("spark.sql.shuffle.partitions", other)
            sinks.replace_table(spark.table(table).selectExpr("loan_id + 1 as loan_id"), table, key="loan_id")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert sinks.bucket_count(spark, table) == int(partitions)
    assert sorted(row.loan_id for row in spark.table(table).collect()) == list(range(2, 102))
    assert spark.table(table).filter("loan_id = 50").count() == 1
    assert [t.name for t in spark.catalog.listTables(database)] == ["t"]


def test_merged_rollups_equal_the_rollup_of_all_lines(spark):
    day = dt.date(2024, 1, 1)
    blank = {name: None for name in ROLLUP_COLUMNS}
    rows = [blank | row for row in (
        {"loan_id": "a", "file_date": day, "get_otp": day, "booked_status": "BOOKED", "booked_amount": float("nan")},
        {"loan_id": "a", "file_date": day + dt.timedelta(1), "get_otp": day + dt.timedelta(1), "bookings": day},
        {"loan_id": "b", "file_date": day}, {"loan_id": "c", "file_date": day, "booked_amount": 2.0},
        {"loan_id": "c", "file_date": day, "booked_amount": 1.0, "booked_status": "Booked"})]
    parts = [rollup(spark.createDataFrame(part, ROLLUP_SCHEMA)) for part in (rows[::2], rows[1::2])]
    merged = reduce(merge_rollups, parts).select(*ROLLUP_COLUMNS)
    whole = rollup(spark.createDataFrame(rows, ROLLUP_SCHEMA)).select(*ROLLUP_COLUMNS)
    assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))


def test_resumed_run_on_named_tables_equals_folders(spark, small, database, tmp_path):
    inputs = Inputs(spark, small)
    early = inputs.landing_files.filter("modification_time <= timestamp'2024-02-01'")
    stores = FunnelStore(str(tmp_path / "named"), database), FunnelStore(str(tmp_path / "folders"))
    for store in stores:
        run_loan_funnel(spark, inputs, early, store)
        run_loan_funnel(spark, inputs, inputs.landing_files, store)
    named, folders = [sorted(map(str, read_rollup(spark, store).collect())) for store in stores]
    assert named == folders != []
    states = [sorted(map(str, sinks.read_stored(spark, store.loan_state).collect())) for store in stores]
    assert states[0] == states[1]
    assert sinks.bucket_count(spark, f"{database}.loan_funnel")
