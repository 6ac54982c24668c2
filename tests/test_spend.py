"""Spend metrics and snapshot overlay on hand-made lines, and the shape of their plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators.funnel import conform_loan_rows, gate
from ledgerflow.operators.spend import account_metrics, coverage_stats, snapshot_rows, typed_txn_rows
from ledgerflow.plans.config import DEFAULT, Inputs
from ledgerflow.plans.funnel import classify_loan_files
from ledgerflow.sources.landing import with_load_key

DAY = dt.date(2024, 1, 5)


def lines(spark, rows):
    return spark.createDataFrame(
        [(1, "Sheet1", i + 1, a, t, d) for i, (a, t, d) in enumerate(rows)],
        "file_id long, sheet_name string, row_no int, mt_acct string, txn_amount string, emi_prop_decile string",
    )


def test_junk_lines_still_count(spark):
    # Made-up sheet lines for one account with junk amounts and deciles.
    df = lines(spark, [("007", "10.5", "3"), (" 007 ", "n/a", "7.9"), ("007", None, "-"), ("007", "-0.5", None)])
    got = account_metrics(typed_txn_rows(df)).collect()
    assert [(r.account_num, r.total_spends, r.number_of_transactions, r.emi_prop_decile_count) for r in got] == [
        ("007", 10.0, 4, 7)]


def test_overlay_matches_stored_keys_exactly(spark):
    df = lines(spark, [("7", "5", "2"), ("008", "1", "-1"), (None, "9", "9"), ("999", "4", "4")])
    metrics = account_metrics(typed_txn_rows(df)).withColumn("file_date", F.lit(DAY))
    accounts = spark.createDataFrame([("007", "u1"), ("008", "u2"), ("008", "u3"), ("009", None)],
                                     "account_num string, user_id string")
    snap = snapshot_rows(accounts, metrics, [DAY])
    got = sorted(tuple(r) for r in snap.collect())
    assert got == [("007", "u1", 0.0, 0, -1, DAY), ("008", "u2", 1.0, 1, -1, DAY),
                   ("008", "u3", 1.0, 1, -1, DAY), ("009", None, 0.0, 0, -1, DAY)]
    cov = coverage_stats(snap).first()
    assert tuple(cov) == (4, 0, 4)
    empty = coverage_stats(snap.limit(0)).first()
    assert tuple(empty) == (0, None, None)


def test_line_scan_is_pruned_and_filtered(spark, small):
    inputs = Inputs(spark, small)
    df = account_metrics(typed_txn_rows(inputs.txn_rows.filter("file_id = 7000000000004")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_id), EqualTo(file_id,7000000000004)]" in plan
    assert "ReadSchema: struct<file_id:bigint,mt_acct:string,txn_amount:string,emi_prop_decile:string>" in plan


def test_gate_plan_stays_in_the_jvm(spark, small):
    inputs = Inputs(spark, small)
    loadable, _ = classify_loan_files(inputs.landing_files, inputs.sheet_headers, DEFAULT)
    decided = gate(conform_loan_rows(inputs.loan_rows, with_load_key(loadable)))
    plan = decided._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEval" not in plan and "ArrowEval" not in plan


def test_job_plans_run_no_python(spark, small):
    from ledgerflow.plans import export, funnel_reports, spend_reports

    for df in [funnel_reports.funnel_rollup_ungated(spark, small), spend_reports.top_spenders(spark, small),
               export.export_payloads(spark, small), funnel_reports.status_transitions(spark, small)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_snapshot_never_shuffles_the_mapping(spark, small):
    from ledgerflow.plans.config import Inputs as In

    inputs = In(spark, small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        metrics = account_metrics(typed_txn_rows(inputs.txn_rows.filter("file_id = 7000000000004")))
        snap = snapshot_rows(inputs.account_map, metrics.withColumn("file_date", F.lit(DAY)), [DAY],
                             broadcast_metrics=True)
        plan = snap._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_many_dates_equal_one_snapshot_per_date(spark):
    from ledgerflow.operators.spend import history_rows

    days = [DAY, dt.date(2024, 1, 6), dt.date(2024, 1, 7)]
    metrics = spark.createDataFrame(
        [(days[0], "007", 5.0, 2, 3), (days[1], "007", 1.0, 1, -1), (days[1], None, 9.0, 9, 9), (days[2], "999", 1.0, 1, 1)],
        "file_date date, account_num string, total_spends double, number_of_transactions long, emi_prop_decile_count int")
    accounts = spark.createDataFrame([("007", "u1"), ("007", "u1"), ("008", None)], "account_num string, user_id string")
    key = repr
    expected = [tuple(r) for day in days for r in snapshot_rows(accounts, metrics, [day]).collect()]
    joined = history_rows(accounts, metrics, days)
    assert sorted(map(tuple, joined.collect()), key=key) == sorted(expected, key=key)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join")


def test_unmapped_keys_get_their_own_table(spark, tmp_path):
    from ledgerflow.plans.spend_reports import unmapped_accounts

    # Made-up files and lines: one key is mapped, one is not, one is missing.
    txn = lines(spark, [("007", "5", "2"), (" 999", "4", "4"), ("999", "1.5", "-"), (None, "n/a", "9")])
    txn.write.parquet(f"{tmp_path}/txn_rows.parquet")
    spark.createDataFrame(
        [(1, "/mnt/landing/spend/spend_5Jan_z001.xlsx", dt.datetime(2024, 1, 6), 10)],
        "file_id long, path string, modification_time timestamp, length long",
    ).write.parquet(f"{tmp_path}/landing_files.parquet")
    spark.createDataFrame([("007", "u1")], "account_num string, user_id string").write.parquet(
        f"{tmp_path}/account_map.parquet")
    unmapped = unmapped_accounts(spark, str(tmp_path))
    assert {tuple(row) for row in unmapped.collect()} == {(1, "999", 2, 5.5), (1, None, 1, 0.0)}
    assert all("/unmapped_accounts/" in name for name in unmapped.inputFiles())


def test_history_reports_spread_with_the_history(spark, small, monkeypatch):
    from ledgerflow.operators import sinks
    from ledgerflow.plans import spend_reports

    monkeypatch.setattr(sinks, "TASK_ROWS", 100)
    for report in (spend_reports.top_spenders, spend_reports.spend_change_between_dates):
        plan = report(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "REPARTITION_BY_NUM" in plan
