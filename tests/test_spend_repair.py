"""Corrections of the snapshot history on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerflow.plans.config import WorkbookInputs
from ledgerflow.plans.spend import SpendStore, UnboundColumns, read_history, run_spend_backfill, run_spend_snapshot
from ledgerflow.plans.spend_repair import repair_history

FOLDER = "/mnt/landing/spend/"


def inputs_of(spark, headers=()):
    def at(day: int) -> dt.datetime:
        return dt.datetime(2024, 1, day, 12)

    files = spark.createDataFrame([(1, f"{FOLDER}spend_5Jan_a.xlsx", at(6), 10), (2, f"{FOLDER}spend_6Jan_b.xlsx", at(7), 10),
                                   (3, f"{FOLDER}~$spend_7Jan_c.xlsx", at(9), 165)],
                                  "file_id long, path string, modification_time timestamp, length long")
    lines = spark.createDataFrame([
        (1, "a", 1, "007", "10", "3"), (1, "a", 2, "7", "5", "4"), (1, "a", 3, " 007 ", "1", "-"), (1, "a", 4, "21", "2", "1"),
        (1, "a", 5, "0", "9", "9"), (1, "a", 6, None, "9", "9"), (1, "a", 7, "44", "8", "2"),
        (2, "a", 1, "007", "10", "3"), (2, "a", 2, "nobody", "5", "4"),
    ], "file_id long, sheet_name string, row_no int, mt_acct string, txn_amount string, emi_prop_decile string")
    # "021" and "0021" share a key; "000" has none; "044 " only has white space to lose.
    accounts = spark.createDataFrame([("007", "u1"), ("007", "u1"), ("021", "u2"), ("0021", "u3"), ("000", "u4"), ("044 ", None)],
                                     "account_num string, user_id string")
    cells = spark.createDataFrame([*headers], "file_id long, sheet_name string, col_pos int, header string")
    return WorkbookInputs(files, cells, txn_rows=lines, account_map=accounts)


def test_repair_rewrites_only_dates_with_a_correction(spark, tmp_path):
    inputs, store = inputs_of(spark), SpendStore(str(tmp_path / "spend"))
    run_spend_backfill(spark, inputs, store)
    before = {tuple(row) for row in read_history(spark, store).collect()}
    untouched = sorted(os.listdir(f"{store.history}/file_date=2024-01-06"))
    day = dt.date(2024, 1, 5)
    found = sorted(map(tuple, repair_history(spark, inputs, store).collect()), key=str)
    assert found == sorted([("007", "u1", day, 10.0, 1, 16.0, 3, 4)] * 2 + [("044 ", None, day, 0.0, 0, 8.0, 1, 2)], key=str)
    after = {tuple(row) for row in read_history(spark, store).collect()}
    assert after - before == {("007", "u1", 16.0, 3, 4, day), ("044 ", None, 8.0, 1, 2, day)}
    assert read_history(spark, store).count() == 18 and sorted(os.listdir(f"{store.history}/file_date=2024-01-06")) == untouched
    assert repair_history(spark, inputs, store).count() == 0


def test_spend_files_with_colliding_headers_are_refused(spark, tmp_path):
    names = ["MT_ACCT", "TXN_AMOUNT", "txn amount", "EMI_PROP_DECILE"]
    inputs = inputs_of(spark, [(2, "a", at, name) for at, name in enumerate(names)])
    with pytest.raises(UnboundColumns, match="txn_amount"):
        run_spend_snapshot(spark, inputs, SpendStore(str(tmp_path / "one")))
    store = SpendStore(str(tmp_path / "all"))
    dates = {row.file_date.day for row in run_spend_backfill(spark, inputs, store).collect()}
    assert dates == {5, 7}
    assert [tuple(row)[::2] for row in spark.read.parquet(store.rejected).collect()] == [(2, "header_collision")]
