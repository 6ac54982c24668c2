"""The jobs on catalog tables: equal to those on folders, and found again by a second run."""

from __future__ import annotations

import uuid
from dataclasses import replace

import pytest

from ledgerflow.operators import sinks
from ledgerflow.plans.config import DEFAULT, Inputs, WorkbookInputs
from ledgerflow.plans.funnel import FunnelStore, read_rollup, run_loan_funnel
from ledgerflow.plans.named_tables import create_database, run_named_jobs, table_summary
from ledgerflow.plans.spend import SpendStore, run_spend_snapshot


@pytest.fixture
def database(spark, tmp_path):
    name = f"named_{uuid.uuid4().hex[:8]}"
    create_database(spark, name, str(tmp_path / "warehouse"))
    return name


def test_replaced_table_keeps_old_rows_for_its_readers(spark, database):
    table = f"{database}.t"
    sinks.replace_table(spark.range(3), table)
    reader = spark.table(table)
    sinks.replace_table(spark.table(table).selectExpr("id + 10 as id"), table)
    assert sorted(row.id for row in reader.collect()) == [0, 1, 2]
    assert sorted(row.id for row in spark.table(table).collect()) == [10, 11, 12]


def test_named_history_replaces_only_the_dates_given(spark, database):
    table = f"{database}.h"
    rows = spark.sql("select date'2024-01-01' + cast(id % 2 as int) as file_date, id from range(4)")
    sinks.append_history(rows, table, replace_date=True)
    sinks.append_history(rows.filter("id % 2 = 1").selectExpr("file_date", "id + 10 as id"), table, replace_date=True)
    assert sorted(row.id for row in spark.table(table).collect()) == [0, 2, 11, 13]
    assert sinks.ensure_table(spark, rows, table, "file_date") is False


def test_second_run_finds_the_tables_of_the_first(spark, small, database, tmp_path):
    tables = Inputs(spark, small)
    sinks.replace_table(tables.account_map, f"{database}.account_map")
    inputs = WorkbookInputs(tables.landing_files, tables.sheet_headers, txn_rows=tables.txn_rows, loan_rows=tables.loan_rows,
                            account_map=spark.table(f"{database}.account_map"), funnel_rows=tables.funnel_rows)
    cfg = replace(DEFAULT, delay_s=0.0)
    folder = str(tmp_path / "work")
    # An endpoint that always answers 200, and then one that fails the first batch for good.
    none = tables.upload_responses.limit(0)
    assert run_named_jobs(spark, inputs, none, database, folder, cfg) == {}
    first = sorted(map(tuple, table_summary(spark, database).collect()))
    ledger = spark.table(f"{database}.ledger").count()
    refusing = spark.sql("select 0L as batch_no, id as attempt, 500 as status_code from range(1, 4)")
    assert list(run_named_jobs(spark, inputs, refusing, database, folder, cfg)) == ["export"]
    assert sorted(map(tuple, table_summary(spark, database).collect())) == first
    assert spark.table(f"{database}.ledger").count() == ledger
    assert spark.table(f"{database}.delivery_report").filter("outcome = 'delivered'").count() == 0

    plain = SpendStore(str(tmp_path / "plain")), FunnelStore(str(tmp_path / "plain"))
    snapshot = run_spend_snapshot(spark, tables, plain[0])
    run_loan_funnel(spark, tables, tables.landing_files, plain[1])
    for named, folders in (("snapshot", snapshot), ("loan_funnel", read_rollup(spark, plain[1]))):
        own = spark.table(f"{database}.{named}").select(*folders.columns)
        assert sorted(map(str, own.collect())) == sorted(map(str, folders.collect()))


def test_summary_of_missing_tables(spark, database):
    assert {tuple(row)[1:] for row in table_summary(spark, database).collect()} == {(0, 0, None)}
