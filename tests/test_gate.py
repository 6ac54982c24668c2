"""The one-pass status gate against a file-by-file model of the same rule."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.operators.funnel import conform_loan_rows, gate, latest_stored
from ledgerflow.plans.config import DEFAULT, Inputs
from ledgerflow.plans.funnel import FunnelStore, classify_loan_files, run_loan_funnel
from ledgerflow.sources.landing import with_load_key
from sequential_gate import loan_id, sequential_load

STATUSES = [None, "BOOKED", "Booked", "BOOKED ", "APPROVED", "approved", "REJECTED", "PENDING"]
FILE_SCHEMA = "file_id long, path string, modification_time timestamp, file_date date"
LINE_SCHEMA = ("file_id long, sheet_name string, row_no int, source string, customer_id string, "
               "booked_status string")


def full_lines(spark, lines):
    steps = {s: None for s in ["get_otp", "login_otp_sent", "login_otp_validated",
                               "loan_account_details_filled", "kfs_agree_cta_clicked",
                               "loan_summary_page_view", "loan_summary_page_proceedcta",
                               "consent_otp_sent", "consent_otp_validated", "bookings"]}
    df = spark.createDataFrame([(l["file_id"], "Customer Level", l["row_no"], l["source"],
                                 l["customer_id"], l["booked_status"]) for l in lines], LINE_SCHEMA)
    return df.select(
        "*", *[F.lit(v).cast("string").alias(k) for k, v in steps.items()],
        F.lit(None).cast("double").alias("booked_amount"),
        F.lit(None).cast("timestamp_ntz").alias("booking_timestamp"),
        F.lit(None).cast("string").alias("remarks"),
    )


def one_pass(spark, files, lines):
    fdf = with_load_key(spark.createDataFrame(
        [(f["file_id"], f["path"], f["modification_time"], f["file_date"]) for f in files], FILE_SCHEMA))
    decided = gate(conform_loan_rows(full_lines(spark, lines), fdf))
    return {(r.file_id, r.row_no) for r in decided.filter("stored").select("file_id", "row_no").collect()}


def random_case(seed):
    rnd = random.Random(seed)
    files = []
    for i in range(rnd.randint(1, 6)):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 3))
        files.append({"file_id": i + 1, "path": f"/in/f{rnd.randint(0, 2)}.xlsx",
                      "modification_time": dt.datetime(2024, 2, 1) + dt.timedelta(hours=rnd.randint(0, 50)),
                      "file_date": day})
    lines = []
    for f in files:
        for row in range(rnd.randint(0, 6)):
            lines.append({"file_id": f["file_id"], "row_no": row + 1,
                          "source": rnd.choice(["web", " web ", "app"]),
                          "customer_id": rnd.choice(["1", "2", None]),
                          "booked_status": rnd.choice(STATUSES)})
    return files, lines


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_gate_equals_file_by_file_load(spark, seed):
    files, lines = random_case(seed)
    assert one_pass(spark, files, lines) == sequential_load(files, lines)


@pytest.mark.parametrize("sample", ["medium", "odd"])
def test_gate_on_sample_tables(spark, request, sample):
    inputs = Inputs(spark, request.getfixturevalue(sample))
    loadable, _ = classify_loan_files(inputs.landing_files, inputs.sheet_headers, DEFAULT)
    files = [r.asDict() for r in loadable.collect()]
    ids = [f["file_id"] for f in files]
    lines = [r.asDict() for r in inputs.loan_rows.filter(F.col("file_id").isin(ids))
             .select("file_id", "row_no", "source", "customer_id", "booked_status").collect()]
    decided = gate(conform_loan_rows(inputs.loan_rows, with_load_key(loadable)))
    got = {(r.file_id, r.row_no) for r in decided.filter("stored").select("file_id", "row_no").collect()}
    assert got == sequential_load(files, lines)


def test_gate_reasons_for_a_booked_loan(spark):
    day = dt.date(2024, 1, 1)
    files = [{"file_id": i, "path": f"/in/{i}.xlsx", "modification_time": dt.datetime(2024, 1, 5),
              "file_date": day + dt.timedelta(days=i)} for i in range(1, 5)]
    statuses = {1: "Booked", 2: "REJECTED", 3: "approved", 4: "APPROVED"}
    lines = [{"file_id": i, "row_no": 1, "source": "web", "customer_id": "1", "booked_status": s}
             for i, s in statuses.items()]
    fdf = with_load_key(spark.createDataFrame(
        [(f["file_id"], f["path"], f["modification_time"], f["file_date"]) for f in files], FILE_SCHEMA))
    decided = gate(conform_loan_rows(full_lines(spark, lines), fdf))
    got = {r.file_id: (r.stored, r.reason, r.latest_status) for r in decided.collect()}
    assert got == {1: (True, None, None), 2: (False, "frozen", "BOOKED"),
                   3: (True, None, None), 4: (False, "frozen", "APPROVED")}


def test_resume_gates_against_stored_history(spark, tmp_path):
    for seed in range(15):
        files, lines = random_case(seed)
        files = sorted(files, key=lambda f: f["file_date"])
        cut = files[0]["file_date"]
        first = [f for f in files if f["file_date"] <= cut]
        second = [f for f in files if f["file_date"] > cut]
        stored_first = sequential_load(first, lines)
        prior = {}
        for f in sorted(first, key=lambda f: (f["file_date"], f["path"], f["modification_time"], f["file_id"])):
            for l in sorted((l for l in lines if l["file_id"] == f["file_id"]), key=lambda l: l["row_no"]):
                if (l["file_id"], l["row_no"]) in stored_first:
                    s = l["booked_status"].upper() if l["booked_status"] is not None else None
                    prior[loan_id(l["source"], l["customer_id"])] = (((dt.date.min, 0), 0), s)
        expected = sequential_load(second, lines, prior)
        if not second:
            continue
        lines_df = full_lines(spark, lines)
        history = conform_loan_rows(lines_df, with_load_key(spark.createDataFrame(
            [(f["file_id"], f["path"], f["modification_time"], f["file_date"]) for f in first], FILE_SCHEMA)))
        kept = spark.createDataFrame(sorted(stored_first) or [(-1, -1)], "file_id long, row_no int")
        history = history.join(kept, ["file_id", "row_no"], "left_semi")
        fdf = with_load_key(spark.createDataFrame(
            [(f["file_id"], f["path"], f["modification_time"], f["file_date"]) for f in second], FILE_SCHEMA))
        decided = gate(conform_loan_rows(lines_df, fdf), latest_stored(history))
        got = {(r.file_id, r.row_no) for r in decided.filter("stored").collect()}
        assert got == expected, seed


def test_replayed_run_inserts_nothing_twice(spark, medium, tmp_path):
    inputs = Inputs(spark, medium)
    store = FunnelStore(str(tmp_path / "funnel"))
    run_loan_funnel(spark, inputs, inputs.landing_files, store)
    before = spark.read.parquet(store.loan_history).count()
    ledger = spark.read.parquet(store.ledger).count()
    # A second run over the same drops finds every file in the ledger and loads nothing.
    run_loan_funnel(spark, inputs, inputs.landing_files, store)
    assert spark.read.parquet(store.loan_history).count() == before
    assert spark.read.parquet(store.ledger).count() == ledger


def test_incremental_rollup_equals_full_rebuild(spark, medium, tmp_path):
    from ledgerflow.operators.funnel import ROLLUP_COLUMNS
    from ledgerflow.plans.funnel import _stored_with_keys, rebuild_rollup
    from ledgerflow.operators.funnel import latest_state, rollup

    inputs = Inputs(spark, medium)
    store = FunnelStore(str(tmp_path / "resume"))
    early = inputs.landing_files.filter(F.col("modification_time") <= F.lit(dt.datetime(2024, 2, 1)))
    run_loan_funnel(spark, inputs, early, store)
    incremental = run_loan_funnel(spark, inputs, inputs.landing_files, store)
    stored = _stored_with_keys(spark, store)
    full = rollup(stored).select(*ROLLUP_COLUMNS)
    assert sorted(map(tuple, incremental.collect())) == sorted(map(tuple, full.collect()))
    state = spark.read.parquet(store.loan_state)
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, latest_state(stored).collect()))
    rebuild_rollup(spark, store)
    assert sorted(map(tuple, spark.read.parquet(store.loan_funnel).collect())) == sorted(map(tuple, full.collect()))


def test_file_load_summary_counts(spark, small):
    from collections import Counter

    from ledgerflow.plans.funnel_reports import file_load_summary

    inputs = Inputs(spark, small)
    loadable, _ = classify_loan_files(inputs.landing_files, inputs.sheet_headers, DEFAULT)
    files = [r.asDict() for r in loadable.collect()]
    ids = [f["file_id"] for f in files]
    lines = [r.asDict() for r in inputs.loan_rows.filter(F.col("file_id").isin(ids))
             .select("file_id", "row_no", "source", "customer_id", "booked_status").collect()]
    stored = Counter(f for f, _ in sequential_load(files, lines))
    total = Counter(l["file_id"] for l in lines)
    got = {r.file_id: (r.lines, r.stored, r.frozen + r.duplicate) for r in file_load_summary(spark, small).collect()}
    assert got == {f: (total[f], stored[f], total[f] - stored[f]) for f in ids}


def test_resumed_run_equals_two_file_by_file_runs(spark, medium, tmp_path):
    cutoff = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    inputs = Inputs(spark, medium)
    loadable, _ = classify_loan_files(inputs.landing_files, inputs.sheet_headers, DEFAULT)
    files = [r.asDict() for r in loadable.collect()]
    ids = [f["file_id"] for f in files]
    lines = [r.asDict() for r in inputs.loan_rows.filter(F.col("file_id").isin(ids))
             .select("file_id", "row_no", "source", "customer_id", "booked_status").collect()]
    naive_cut = cutoff.replace(tzinfo=None)
    first = [f for f in files if f["modification_time"] <= naive_cut]
    stored_first = sequential_load(first, lines)
    watermark = max(f["file_date"] for f in first)
    second = [f for f in files if f["file_date"] > watermark]
    order = sorted(first, key=lambda f: (f["file_date"], f["path"], f["modification_time"], f["file_id"]))
    prior = {}
    for f in order:
        for l in sorted((l for l in lines if l["file_id"] == f["file_id"]), key=lambda l: l["row_no"]):
            if (l["file_id"], l["row_no"]) in stored_first:
                s = l["booked_status"].upper() if l["booked_status"] is not None else None
                prior[loan_id(l["source"], l["customer_id"])] = (((dt.date.min, 0), 0), s)
    expected = stored_first | sequential_load(second, lines, prior)

    store = FunnelStore(str(tmp_path / "resume"))
    run_loan_funnel(spark, inputs, inputs.landing_files.filter(F.col("modification_time") <= F.lit(cutoff)), store)
    run_loan_funnel(spark, inputs, inputs.landing_files, store)
    got = {(r.file_id, r.row_no) for r in spark.read.parquet(store.loan_history).select("file_id", "row_no").collect()}
    assert got == expected


def test_replay_after_a_crash_stores_nothing_twice(spark, small, tmp_path):
    import shutil

    from ledgerflow.operators.funnel import ROLLUP_COLUMNS

    inputs = Inputs(spark, small)
    store = FunnelStore(str(tmp_path / "crash"))
    rollup_once = sorted(map(tuple, run_loan_funnel(spark, inputs, inputs.landing_files, store).collect()))
    history = sorted(map(tuple, spark.read.parquet(store.loan_history).collect()))
    channels = spark.read.parquet(store.source_history).count()
    quarantined = spark.read.parquet(store.gate_rejections).count()
    # The run dies after appending the histories: later tables were never written.
    for table in ("loan_state", "loan_funnel", "ledger", "checkpoint"):
        shutil.rmtree(getattr(store, table))
    replayed = run_loan_funnel(spark, inputs, inputs.landing_files, store).select(*ROLLUP_COLUMNS)
    assert sorted(map(tuple, spark.read.parquet(store.loan_history).collect())) == history
    assert spark.read.parquet(store.source_history).count() == channels
    assert spark.read.parquet(store.gate_rejections).count() == quarantined
    assert sorted(map(tuple, replayed.collect())) == rollup_once


@pytest.mark.parametrize("first_files", [0, 3])
def test_a_run_that_dies_before_its_ledger_replays_to_the_same_tables(spark, small, tmp_path, monkeypatch, first_files):
    from ledgerflow.operators import sinks

    inputs = Inputs(spark, small)
    drops = inputs.landing_files
    early = drops.filter(drops.path.contains("/loans/")).orderBy("modification_time", "file_id").limit(first_files)
    stores = {name: FunnelStore(str(tmp_path / name)) for name in ("clean", "crashed")}
    for store in stores.values():
        run_loan_funnel(spark, inputs, early, store)

    def die(*args):
        raise OSError("the run dies here")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "mark_processed", die)
        with pytest.raises(OSError, match="dies here"):
            run_loan_funnel(spark, inputs, drops, stores["crashed"])
    for store in stores.values():
        run_loan_funnel(spark, inputs, drops, store)
    for table in ("loan_history", "loan_state", "loan_funnel", "source_history", "gate_rejections"):
        clean, replayed = (spark.read.parquet(getattr(store, table)) for store in stores.values())
        columns = [name for name in clean.columns if name != "run_at"]
        assert clean.count() > 0 or table == "gate_rejections"
        assert sorted(map(str, replayed.select(columns).collect())) == sorted(map(str, clean.select(columns).collect())), table
