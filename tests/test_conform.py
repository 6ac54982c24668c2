"""Generic merge operators on hand-made frames."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.funnel import merge_insert, merge_update

DAY = dt.date(2024, 1, 5)


def test_update_only_merge(spark):
    target = spark.createDataFrame(
        [("007", "u1", 0.0, DAY), ("007", "u2", 0.0, DAY), ("008", "u3", 0.0, DAY), ("007", "u4", 0.0, dt.date(2024, 1, 4))],
        "account_num string, user_id string, total_spends double, file_date date")
    source = spark.createDataFrame([("007", 5.0), ("999", 1.0), ("008", None)], "account_num string, total_spends double")
    got = merge_update(target, source, ["account_num"], ["total_spends"], where=F.col("file_date") == F.lit(DAY))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("007", "u1", 5.0, DAY), ("007", "u2", 5.0, DAY),
        ("007", "u4", 0.0, dt.date(2024, 1, 4)), ("008", "u3", None, DAY)]
    twice = source.unionByName(source.limit(1))
    with pytest.raises(ValueError):
        merge_update(target, twice, ["account_num"], ["total_spends"])


def test_insert_only_merge_keeps_new_duplicates(spark):
    new = spark.createDataFrame([("a", DAY, 1), ("a", DAY, 2), ("b", DAY, 3)], "loan_id string, file_date date, n int")
    first = merge_insert(new, None, ["loan_id", "file_date"])
    assert first.count() == 3
    assert merge_insert(new, first, ["loan_id", "file_date"]).count() == 0
