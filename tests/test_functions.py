"""Column functions on hand-made values, including awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import (
    day_month_date,
    flag_reached,
    iso_date,
    loan_key,
    normalize_header,
    parse_decile,
    parse_decimal,
    strip_space,
)

AS_OF = dt.date(2024, 6, 30)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_spend_file_dates(spark):
    names = ["ppe_5Jan.xlsx", "ppe_05JAN.xlsx", "ppe_15Dec2023.xlsx", "ppe_2024Jan15.xlsx",
             "ppe_5January.xlsx", "ppe_Jan5.xlsx", "v2final_5Jan.xlsx", "ppe_31Feb.xlsx",
             "ppe_29feb.xlsx", "ppe_0Jan.xlsx", "no date.xlsx", "spend statement 15 Feb_z001.xlsx"]
    expected = [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 12, 15), dt.date(2024, 1, 24),
                AS_OF, AS_OF, AS_OF, AS_OF, dt.date(2024, 2, 29), AS_OF, AS_OF, AS_OF]
    assert one_column(spark, names, lambda c: day_month_date(c, AS_OF)) == expected


def test_loan_file_dates(spark):
    names = ["loans_desk017_2024-01-05.xlsx", "loans_desk017_2024-1-5.xlsx", "x_2024-02-30.xlsx",
             "x_2024-02-29_2024-03-01.xlsx", "x.xlsx", None]
    expected = [dt.date(2024, 1, 5), None, None, dt.date(2024, 2, 29), None, None]
    assert one_column(spark, names, iso_date) == expected


def test_header_names(spark):
    headers = ["Customer ID", "CustomerID (masked)", "Customer ID Type", "Booked Amount (INR)",
               "Booked_Amount (INR)", "Loan Summary Page-ProceedCTA", "Conversion %",
               "Δ vs last week", " SOURCE", "Consent OTP  Validated", "booking timestamp", None]
    expected = ["customer_id", "customer_id", "customer_id", "booked_amount", "booked_amount_inr_",
                "loan_summary_page_proceedcta", "conversion_", "δ_vs_last_week", "source",
                "consent_otp_validated", "booking_timestamp", None]
    assert one_column(spark, headers, normalize_header) == expected


def test_amounts_and_deciles(spark):
    # Made-up cell texts covering the junk a spreadsheet column collects.
    texts = ["10.5", " -0.5 ", "n/a", None, "", "NaN", "1,234.50", "12d", "1.234e+03", "#VALUE!",
             "7.9", "-1", "\t42 ", "+3", ".5", "5."]
    amounts = [10.5, -0.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1234.0, 0.0, 7.9, -1.0, 42.0, 3.0, 0.5, 5.0]
    deciles = [10, 0, 0, 0, 0, 0, 0, 0, 1234, 0, 7, -1, 42, 3, 0, 5]
    assert one_column(spark, texts, parse_decimal) == pytest.approx(amounts)
    assert one_column(spark, texts, parse_decile) == deciles


def test_account_key_trims_only_spaces(spark):
    keys = [" 007 ", "\t007", "007 ", "   ", None]
    assert one_column(spark, keys, strip_space) == ["007", "\t007", "007 ", "", None]


def test_loan_key(spark):
    df = spark.createDataFrame([(" web ", "42"), ("web", None), (None, " 7 "), ("WEB", "42.0")],
                               "s string, c string")
    got = [r[0] for r in df.select(loan_key("s", "c")).collect()]
    assert got == ["web_42", "web_nan", "nan_7", "WEB_42.0"]


def test_flags(spark):
    flags = ["1", "1.0", "TRUE", " Yes ", "yes", "0", "y", "2", "1.00", None, "No", "-", "true"]
    expected = [True, True, True, True, True, False, False, False, False, False, False, False, True]
    assert one_column(spark, flags, flag_reached) == expected
