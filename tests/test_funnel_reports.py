"""Values of the funnel reports, on hand-made rollups, histories and workbook lines."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.operators.funnel import STEPS
from ledgerflow.plans import funnel_reports as reports
from ledgerflow.plans.funnel import ROLLUP_SCHEMA

OTP, SENT, VALIDATED, BOOKING = STEPS[0], STEPS[1], STEPS[2], STEPS[-1]


def day(number: int) -> dt.date:
    return dt.date(2024, 1, number)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def funnel(spark):
    loans = {
        "web_1": {OTP: 3, SENT: 2, BOOKING: 9},
        "web_2": {OTP: 1, SENT: 1, VALIDATED: 4, BOOKING: 2},
        "web_3": {OTP: 5},
        "app_4": {SENT: 6, VALIDATED: 6},
        "app_5": {},
    }
    blank = {field.name: None for field in ROLLUP_SCHEMA}
    return spark.createDataFrame([
        blank | {"loan_id": loan, "file_date": day(9)} | {step: day(at) for step, at in steps.items()}
        for loan, steps in loans.items()], ROLLUP_SCHEMA)


def test_first_misordered_step_and_skipped_ones(funnel):
    # Equal dates are in order; steps after the last one reached are not skipped.
    assert rows(reports.find_misordered(funnel)) == [("web_1", SENT, 7), ("web_2", BOOKING, 6)]


def test_latency_counts_loans_with_both_dates(funnel):
    assert rows(reports.measure_latency(funnel)) == [("web", 2, 3.5, 6)]


def test_conversion_counts_every_loan_of_a_channel(funnel):
    got = {row.source: (row.loans, row[OTP], row[SENT], row[VALIDATED], row[BOOKING])
           for row in reports.count_conversion(funnel).collect()}
    assert got == {"web": (3, 3, 2, 1, 2), "app": (2, 0, 1, 1, 0)}


def test_first_steps_per_day(funnel):
    got = rows(reports.count_first_steps(funnel).filter(f"step in ('{SENT}', '{VALIDATED}')"))
    assert got == [(day(1), SENT, 1), (day(2), SENT, 1), (day(4), VALIDATED, 1), (day(6), SENT, 1), (day(6), VALIDATED, 1)]


def test_reconciled_counts_keep_both_sides(spark):
    sheets = spark.createDataFrame([(day(1), "web", 5, 1), (day(1), "web", 2, None), (day(1), "Total", 7, 1)],
                                   "file_date date, source string, get_otp long, bookings long")
    lines = spark.createDataFrame(
        [(day(1), " web ", day(1), None), (day(1), "web", day(1), day(1)), (day(2), None, None, day(2))],
        "file_date date, source string, get_otp date, bookings date")
    assert rows(reports.reconcile_counts(sheets, lines)) == [
        (day(1), "Total", 7, 0, 1, 0), (day(1), "web", 7, 2, 1, 1), (day(2), "nan", 0, 0, 0, 1)]


def test_stalled_loans_count_idle_days(funnel):
    assert rows(reports.find_stalled(funnel)) == [
        ("app_4", VALIDATED, day(6), 3), ("app_5", None, None, None), ("web_3", OTP, day(5), 4)]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Tables of three made-up loan workbooks: two dated ones and one without a date."""
    root = str(tmp_path_factory.mktemp("landed"))
    folder, noon = "/mnt/landing/loans/", dt.datetime(2024, 3, 1, 12)
    names = {1: "desk_2024-01-05.xlsx", 2: "desk_2024-02-20.xlsx", 3: "desk.xlsx"}
    flags = ", ".join(f"{step} string" for step in STEPS)
    lines = [(1, 1, "web", "1", "Booked"), (1, 2, "web", "2", None), (1, 3, "web", "3", "REJECTED"),
             (2, 1, "web", "1", "approved"), (2, 2, "web", "3", "BOOKED"), (3, 1, "web", "4", None)]
    tables = {
        "landing_files": ([(i, folder + name, noon, 10) for i, name in names.items()],
                          "file_id long, path string, modification_time timestamp, length long"),
        "sheet_headers": ([(i, "Customer Level", 0, "Source") for i in names],
                          "file_id long, sheet_name string, col_pos int, header string"),
        "loan_rows": ([(file_id, "Customer Level", row_no, source, customer, "1", *[None] * 9, None, status, None, None)
                       for file_id, row_no, source, customer, status in lines],
                      f"file_id long, sheet_name string, row_no int, source string, customer_id string, {flags}, "
                      "booked_amount double, booked_status string, booking_timestamp timestamp_ntz, remarks string"),
        "funnel_rows": ([(1, "Funnel", 1, "web", *[3] * 10, 1.0)],
                        "file_id long, sheet_name string, row_no int, source string, "
                        + ", ".join(f"{step} long" for step in STEPS) + ", conversion_pct double"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_latest_status_says_what_the_gate_accepts(spark, landed):
    assert rows(reports.latest_loan_status(spark, landed)) == [
        ("web_1", dt.date(2024, 2, 20), "APPROVED", False, False), ("web_2", day(5), None, True, False),
        ("web_3", day(5), "REJECTED", False, False)]


def test_past_rollup_leaves_out_later_files(spark, landed):
    past = {row.loan_id: (row.file_date, row.booked_status, row[OTP]) for row in reports.loan_snapshot_as_of(spark, landed).collect()}
    assert past == {"web_1": (day(5), "Booked", day(5)), "web_2": (day(5), None, day(5)), "web_3": (day(5), "REJECTED", day(5))}


def test_ledger_and_checkpoint_cover_the_dated_files(spark, landed):
    ledger = reports.processed_ledger(spark, landed).select("file_id", "file_date", "archive_path")
    assert rows(ledger) == [(1, day(5), "/mnt/landing/processed/desk_2024-01-05.xlsx"),
                            (2, dt.date(2024, 2, 20), "/mnt/landing/processed/desk_2024-02-20.xlsx")]
    record = reports.checkpoint_record(spark, landed).collect()
    assert [(row.job, row.last_processed_date) for row in record] == [("loan_funnel_daily", "2024-02-20")]
