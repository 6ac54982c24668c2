"""Positions, batches, request bodies and delivery with a fake endpoint."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.delivery import ReplaySender, attempt_trail, deliver_batches, send_with_retries
from ledgerflow.operators.export import assign_positions, batch_payloads, user_profiles
from ledgerflow.plans.export import positioned_profiles, profile_export_run, delivery_attempts


def snapshot(spark, n, partitions=7):
    rows = [(f"{i:06d}" if i % 11 else None, f"u{i % 5}" if i % 3 else None, float(i), i, i % 12 - 1)
            for i in range(n)]
    df = spark.createDataFrame(
        rows, "account_num string, user_id string, total_spends double, "
              "number_of_transactions long, emi_prop_decile_count int")
    return df.repartition(partitions)


@pytest.mark.parametrize("n,batches", [(0, 0), (1000, 1), (2001, 3)])
def test_batch_counts(spark, n, batches):
    got = assign_positions(snapshot(spark, n), ["account_num", "user_id"]).select("batch_no").distinct().count()
    assert got == batches


def test_positions_follow_the_order_whatever_the_partitioning(spark):
    for parts in (1, 3, 16):
        df = assign_positions(snapshot(spark, 2345, parts), ["account_num", "user_id"])
        rows = df.orderBy("position").collect()
        assert [r.position for r in rows] == list(range(1, 2346))
        keys = [((r.account_num is not None, r.account_num or ""), (r.user_id is not None, r.user_id or ""))
                for r in rows]
        assert keys == sorted(keys)
        sizes = df.groupBy("batch_no").count().orderBy("batch_no").collect()
        assert [r["count"] for r in sizes] == [1000, 1000, 345]


def test_profiles_turn_missing_metrics_into_zero(spark):
    df = spark.createDataFrame([("a", None, None, None, -1), ("b", "u", float("nan"), 3, None)],
                               "account_num string, user_id string, total_spends double, "
                               "number_of_transactions long, emi_prop_decile_count int")
    got = [tuple(r) for r in user_profiles(df).orderBy("account_num").collect()]
    assert got == [("a", None, "profile", 0.0, 0, -1), ("b", "u", "profile", 0.0, 3, 0)]


def test_bodies_parse_back_to_their_rows(spark):
    snap = snapshot(spark, 2001)
    positioned = positioned_profiles(snap)
    bodies = batch_payloads(positioned).orderBy("batch_no").collect()
    flat = [p for b in bodies for p in json.loads(b.body)["d"]]
    expected = positioned.orderBy("position").collect()
    assert len(flat) == len(expected) == 2001
    for doc, row in zip(flat, expected):
        assert doc == {"identity": row.identity, "type": "profile",
                       "profileData": {"spend": row.spend, "count": row["count"], "decile": row.decile}}
    assert [b.profiles for b in bodies] == [1000, 1000, 1]


def test_retry_rule():
    waits = []
    answers = iter([500, ConnectionError("down"), 200])

    def send(batch_no, attempt, body):
        a = next(answers)
        if isinstance(a, Exception):
            raise a
        return a

    ok, trail = send_with_retries(send, 0, "{}", sleep=waits.append)
    assert ok and [t["status_code"] for t in trail] == [500, None, 200]
    assert waits == [3.0, 3.0] and [t["waited_s"] for t in trail] == [0, 3, 3]


def test_first_failed_batch_stops_the_run(spark):
    payloads = spark.createDataFrame([(b, 1000, "{}") for b in range(5)], "batch_no long, profiles int, body string")
    # Made-up endpoint script: batch 1 answers 202 three times, which is not success.
    send = ReplaySender({(1, 1): 202, (1, 2): 202, (1, 3): 202, (0, 1): None})
    report = deliver_batches(payloads, send, sleep=lambda s: None).orderBy("batch_no").collect()
    assert [(r.batch_no, r.attempts, r.outcome) for r in report] == [
        (0, 2, "delivered"), (1, 3, "failed"), (2, 0, "skipped"), (3, 0, "skipped"), (4, 0, "skipped")]
    trail = attempt_trail(spark.createDataFrame(report)).orderBy("batch_no", "attempt").collect()
    assert [(t.batch_no, t.attempt, t.status_code, t.waited_s) for t in trail] == [
        (0, 1, None, 0), (0, 2, 200, 3), (1, 1, 202, 0), (1, 2, 202, 3), (1, 3, 202, 3)]


def test_export_run_on_sample(spark, small):
    report = profile_export_run(spark, small).orderBy("batch_no").collect()
    assert report and all(r.outcome in ("delivered", "failed", "skipped") for r in report)
    assert sum(r.profiles for r in report) == spark.read.parquet(f"{small}/account_map.parquet").count()
    attempts = delivery_attempts(spark, small)
    per_batch = attempts.groupBy("batch_no").agg(F.count(F.lit(1)).alias("n")).collect()
    made = {r.batch_no: r.n for r in per_batch}
    assert {r.batch_no: r.attempts for r in report if r.attempts} == made


def test_a_hot_key_spreads_over_partitions(spark):
    from pyspark.sql import functions as F
    # Made-up export rows where one key holds most rows.
    rows = [("000001", "u1")] * 3000 + [(f"{i:06d}", "u") for i in range(2, 500)]
    df = spark.createDataFrame(rows, "account_num string, user_id string").repartition(8)
    # Small data would otherwise be coalesced into one partition, hiding the split.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = assign_positions(df, ["account_num", "user_id"])
        assert sorted(r.position for r in numbered.collect()) == list(range(1, len(rows) + 1))
        per_part = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert max(r["count"] for r in per_part) < 3000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_failed_batch_fails_the_run(spark):
    from ledgerflow.plans.export import ExportFailed, check_delivered

    report = spark.createDataFrame([(0, 1000, 1, "delivered"), (1, 5, 3, "failed")],
                                   "batch_no long, profiles int, attempts int, outcome string")
    with pytest.raises(ExportFailed, match="batch 1"):
        check_delivered(report)
    check_delivered(report.filter("outcome = 'delivered'"))


def test_a_resumed_export_sends_only_undelivered_batches(spark, tmp_path):
    from ledgerflow.plans.config import JobConfig
    from ledgerflow.plans.export import ExportFailed, read_report, send_undelivered, stage_bodies

    # Made-up endpoint answers: batch 3 refuses four requests, batch 0 one.
    responses = spark.createDataFrame(
        [(3, a, 500) for a in range(1, 5)] + [(0, 1, None)], "batch_no long, attempt int, status_code int")
    cfg = JobConfig(batch_size=100, range_batches=2)
    stage_bodies(snapshot(spark, 650), str(tmp_path), cfg, responses)
    with pytest.raises(ExportFailed, match="batch 3"):
        send_undelivered(spark, str(tmp_path), None, cfg, sleep=lambda s: None)
    send_undelivered(spark, str(tmp_path), None, cfg, sleep=lambda s: None)
    got = [(r.run_no, r.batch_no, r.attempts, r.outcome)
           for r in read_report(spark, str(tmp_path)).orderBy("run_no", "batch_no").collect()]
    assert got == [
        (1, 0, 2, "delivered"), (1, 1, 1, "delivered"), (1, 2, 1, "delivered"), (1, 3, 3, "failed"),
        (1, 4, 0, "skipped"), (1, 5, 0, "skipped"), (1, 6, 0, "skipped"),
        (2, 3, 2, "delivered"), (2, 4, 1, "delivered"), (2, 5, 1, "delivered"), (2, 6, 1, "delivered")]
    last = attempt_trail(read_report(spark, str(tmp_path)).filter("run_no = 2 and batch_no = 3")).collect()
    assert [(t.attempt, t.status_code, t.waited_s) for t in last] == [(4, 500, 0), (5, 200, 3)]


def test_a_range_of_batches_takes_few_jobs(spark, tmp_path):
    from ledgerflow.plans.config import JobConfig
    from ledgerflow.plans.export import send_undelivered, stage_bodies

    answers = spark.createDataFrame([], "batch_no long, attempt int, status_code int")
    tracker, jobs = spark.sparkContext.statusTracker(), []
    stage_bodies(snapshot(spark, 600), str(tmp_path), JobConfig(batch_size=100), responses=answers)
    for ranges in (1, 6):
        root = tmp_path / str(ranges)
        root.mkdir()
        (root / "bodies").symlink_to(tmp_path / "bodies")
        spark.sparkContext.setJobGroup(root.name, "export")
        report = send_undelivered(spark, str(root), None, JobConfig(range_batches=6 // ranges))
        assert report.filter("outcome = 'delivered'").count() == 6
        jobs.append(len(tracker.getJobIdsForGroup(root.name)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] - jobs[0] <= 5 * 3, jobs


def test_a_model_can_be_scored_after_an_export(spark, tmp_path):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    from ledgerflow.plans.export import run_export

    run_export(spark, snapshot(spark, 20), str(tmp_path), lambda batch_no, attempt, body: 200)
    rows = spark.range(20).select("id", (F.col("id") % 2).cast("double").alias("label"))
    features = VectorAssembler(inputCols=["id"], outputCol="features").transform(rows)
    model = LogisticRegression(maxIter=2).fit(features)
    assert len(model.transform(features).select("prediction").collect()) == 20
