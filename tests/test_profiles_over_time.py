"""User exports, metric periods and booked values on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from ledgerflow.plans.config import DEFAULT
from ledgerflow.plans.funnel_reports import booked_value
from ledgerflow.plans.spend_reports import unchanged_periods
from ledgerflow.plans.user_profiles import export_changed_users

HISTORY = ("account_num string, user_id string, total_spends double, number_of_transactions long, "
           "emi_prop_decile_count int, file_date date")


def day(number: int) -> dt.date:
    return dt.date(2024, 1, number)


def test_only_changed_users_are_sent(spark, tmp_path):
    # u1 holds two accounts, one mapped twice and shared with u2; u3 differs by less than half a cent.
    metrics = {"a": [(9.0, 9, 9), (1.0, 1, 3), (1.0, 1, 3)], "b": [(9.0, 9, 9), (2.0, 2, 5), (4.0, 2, 5)],
               "c": [(9.0, 9, 9), (7.0, 1, 1), (7.004, 1, 1)], "d": [(9.0, 9, 9), (0.0, 0, -1), (0.0, 0, 2)]}
    users = [("a", "u1"), ("b", "u1"), ("b", "u1"), ("b", "u2"), ("c", "u3"), ("d", "U4"), ("b", None)]
    rows = [(account, user, *values, day(at)) for account, user in users for at, values in enumerate(metrics[account], 1)]
    history = spark.createDataFrame(rows, HISTORY)
    cfg = replace(DEFAULT, batch_size=2, delay_s=0.0)
    refuse = spark.sql("select 1L as batch_no, id as attempt, 500 as status_code from range(1, 4)")
    found = export_changed_users(spark, history, str(tmp_path / "a"), cfg, responses=refuse).collect()
    assert sorted(map(tuple, found)) == [("U4", 0.0, 0, 2, 0, "delivered"), ("u1", 5.0, 3, 5, 0, "delivered"),
                                         ("u2", 4.0, 2, 5, 1, "failed")]
    first = history.filter("file_date = '2024-01-01'")
    assert export_changed_users(spark, first, str(tmp_path / "b"), cfg, responses=refuse.limit(0)).count() == 4


def test_periods_give_back_the_history(spark):
    values = [(5.0, 1, 1), (5.001, 1, 1), (6.0, 1, 1), (5.0, 1, 1), (5.0, 1, 2)]
    rows = [("a", None, *value, day(at)) for at, value in enumerate(values, 1)]
    rows += [("b", "u", 0.0, 0, -1, day(at)) for at in range(1, 6)]
    found = unchanged_periods(spark.createDataFrame(rows + rows, HISTORY)).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("a", None, day(1), day(2), 5.0, 1, 1, False), ("a", None, day(3), day(3), 6.0, 1, 1, False),
        ("a", None, day(4), day(4), 5.0, 1, 1, False), ("a", None, day(5), day(5), 5.0, 1, 2, True),
        ("b", "u", day(1), day(5), 0.0, 0, -1, True)]
    assert unchanged_periods(spark.createDataFrame([], HISTORY)).count() == 0


def test_booked_value_counts_each_loan_by_its_latest_status(spark):
    funnel = spark.createDataFrame([
        ("web_1", day(3), 10.0), ("web_2", day(9), float("nan")), ("web_3", dt.date(2024, 2, 1), 5.0),
        ("WEB_4", day(1), None), ("web_5", None, 99.0), ("web_6_x", day(2), 2.0),
    ], "loan_id string, bookings date, booked_amount double")
    statuses = spark.createDataFrame([("web_1", "BOOKED"), ("web_2", "BOOKED "), ("web_3", "APPROVED"), ("web_6_x", None)],
                                     "loan_id string, status string")
    assert sorted(map(tuple, booked_value(funnel, statuses).collect()), key=str) == sorted([
        ("web", day(1), "BOOKED", 2, 10.0), ("web", dt.date(2024, 2, 1), "APPROVED", 1, 5.0),
        ("WEB", day(1), None, 1, 0.0), ("web", day(1), None, 1, 2.0)], key=str)


def test_periods_ignore_repeated_rows_and_spread_with_the_history(spark, monkeypatch):
    from ledgerflow.operators import sinks

    # A made-up account mapped three times, with one change of its metrics.
    rows = [("a", "u", *value, day(at)) for at, value in enumerate([(5.0, 1, 1), (5.0, 1, 1), (6.0, 2, 1)], 1)] * 3
    monkeypatch.setattr(sinks, "TASK_ROWS", 2)
    periods = unchanged_periods(spark.createDataFrame(rows, HISTORY))
    assert sorted(tuple(row)[2:] for row in periods.collect()) == [
        (day(1), day(2), 5.0, 1, 1, False), (day(3), day(3), 6.0, 2, 1, True)]
    assert periods.rdd.getNumPartitions() == 5
