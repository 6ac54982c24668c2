"""Table writes read back, and the stream loaders restarted on their checkpoints."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import sinks
from ledgerflow.plans.config import Inputs
from ledgerflow.plans.funnel import FunnelStore, read_rollup, run_loan_funnel
from ledgerflow.plans.spend import SpendStore, read_history, run_spend_backfill, run_spend_snapshot
from ledgerflow.sources.checkpoint import read_watermark
from ledgerflow.sources.tables import stream_table
from ledgerflow.streaming.funnel_stream import run_funnel_stream
from ledgerflow.streaming.spend_stream import run_spend_stream


def test_ensure_table_creates_once(spark, tmp_path):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "x int, file_date date")
    path = str(tmp_path / "t")
    assert sinks.ensure_table(spark, df, path, "file_date") is True
    assert sinks.ensure_table(spark, df, path, "file_date") is False
    stored = sinks.read_stored(spark, path)
    assert stored.count() == 0 and set(stored.columns) == {"x", "file_date"}


def test_replacing_a_date_never_doubles_it(spark, tmp_path):
    path = str(tmp_path / "h")
    day1 = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "x int, file_date date")
    day2 = spark.createDataFrame([(2, dt.date(2024, 1, 2))], "x int, file_date date")
    for _ in range(2):
        sinks.replace_partitions(day1, path)
    sinks.replace_partitions(day2, path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))]


def test_a_large_date_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "TASK_ROWS", 25)
    rows = spark.sql("select id, date'2024-01-01' + cast(id % 2 as int) as file_date from range(200)")
    path = str(tmp_path / "h")
    sinks.replace_partitions(rows, path, sizes={dt.date(2024, 1, 1): 100, dt.date(2024, 1, 2): 100})
    stored = spark.read.parquet(path)
    assert sorted(row.id for row in stored.collect()) == list(range(200))
    assert len(stored.inputFiles()) == 8


def test_checkpoint_round_trip(spark, tmp_path):
    path = str(tmp_path / "cp")
    assert read_watermark(sinks.read_checkpoint_file(spark, path), "job").first().last_processed_date is None
    sinks.write_checkpoint(spark, path, "job", dt.date(2024, 3, 1))
    sinks.write_checkpoint(spark, path, "job", dt.date(2024, 3, 2))
    records = sinks.read_checkpoint_file(spark, path)
    assert records.count() == 1
    assert read_watermark(records, "job").first().last_processed_date == dt.date(2024, 3, 2)


def test_bad_checkpoint_date_is_an_error(spark):
    bad = spark.createDataFrame([("job", "2024-02-30", "x")], sinks.CHECKPOINT_SCHEMA)
    with pytest.raises(Exception, match="not an ISO date"):
        read_watermark(bad, "job").collect()


def test_snapshot_rerun_keeps_one_copy(spark, small, tmp_path):
    inputs = Inputs(spark, small)
    store = SpendStore(str(tmp_path / "spend"))
    first = run_spend_snapshot(spark, inputs, store).count()
    run_spend_snapshot(spark, inputs, store)
    assert read_history(spark, store).count() == first
    assert spark.read.parquet(store.snapshot).count() == first
    assert spark.read.parquet(store.ledger).count() == 1


def test_funnel_stream_restart_loads_nothing_twice(spark, small, tmp_path):
    inputs = Inputs(spark, small)
    stream_store = FunnelStore(str(tmp_path / "stream"))
    checkpoint = str(tmp_path / "stream_cp")
    run_funnel_stream(spark, inputs, stream_table(spark, small, "landing_files"), stream_store, checkpoint)
    ledger = spark.read.parquet(stream_store.ledger).count()
    history = spark.read.parquet(stream_store.loan_history).count()
    run_funnel_stream(spark, inputs, stream_table(spark, small, "landing_files"), stream_store, checkpoint)
    assert spark.read.parquet(stream_store.ledger).count() == ledger
    assert spark.read.parquet(stream_store.loan_history).count() == history
    batch_store = FunnelStore(str(tmp_path / "batch"))
    run_loan_funnel(spark, inputs, inputs.landing_files, batch_store)
    a = sorted(tuple(r) for r in read_rollup(spark, stream_store).collect())
    b = sorted(tuple(r) for r in read_rollup(spark, batch_store).collect())
    assert a == b


def test_spend_stream_equals_backfill(spark, small, tmp_path):
    inputs = Inputs(spark, small)
    stream_store = SpendStore(str(tmp_path / "s"))
    for _ in range(2):
        run_spend_stream(spark, inputs, stream_table(spark, small, "landing_files"), stream_store,
                         str(tmp_path / "s_cp"))
    backfill = run_spend_backfill(spark, inputs, SpendStore(str(tmp_path / "b")))
    cols = backfill.columns
    a = sorted(tuple(r) for r in read_history(spark, stream_store).select(*cols).collect())
    b = sorted(tuple(r) for r in backfill.collect())
    assert a == b
    newest = spark.read.parquet(stream_store.snapshot).select(F.max("file_date")).first()[0]
    assert newest is not None
