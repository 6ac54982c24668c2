"""Delivery of request bodies to the profile endpoint, with retries and a report.

The caller supplies ``send(batch_no, attempt, body) -> status code``; it owns the
HTTP client, credentials and request timeout. Only status 200 is success; other
codes and raised errors are retried after a fixed delay, up to three attempts in
total, with no wait after the last one. The first batch that fails stops the
stream it belongs to: later batches are reported as skipped.

Delivery is at least once: Spark may retry a task, so ``send`` gets a stable
``batch_no`` to deduplicate on.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import ship_package

ATTEMPTS = 3
DELAY_S = 3.0
SUCCESS = 200

REPORT_SCHEMA = T.StructType([
    T.StructField("batch_no", T.LongType()),
    T.StructField("profiles", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("trail", T.ArrayType(T.StructType([
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("waited_s", T.IntegerType()),
    ]))),
])

_ARROW_SCHEMA = pa.schema([
    ("batch_no", pa.int64()),
    ("profiles", pa.int32()),
    ("attempts", pa.int32()),
    ("outcome", pa.string()),
    ("trail", pa.list_(pa.struct([
        ("attempt", pa.int32()), ("status_code", pa.int32()), ("waited_s", pa.int32()),
    ]))),
])


def send_with_retries(send: Callable[[int, int, str], int], batch_no: int, body: str,
                      attempts: int = ATTEMPTS, delay_s: float = DELAY_S,
                      sleep: Callable[[float], None] = time.sleep, made: int = 0) -> tuple[bool, list[dict]]:
    """Send one body until status 200 or ``attempts`` tries; returns (delivered, trail).

    Attempts are numbered on from the ``made`` ones of earlier runs.
    """
    trail = []
    for attempt in range(made + 1, made + attempts + 1):
        waited = 0
        if trail:
            sleep(delay_s)
            waited = int(delay_s)
        try:
            status = send(batch_no, attempt, body)
        except Exception:
            status = None
        trail.append({"attempt": attempt, "status_code": status, "waited_s": waited})
        if status == SUCCESS:
            return True, trail
    return False, trail


class _Deliverer:
    """Runs inside a task: sends the partition's batches in ``batch_no`` order."""

    def __init__(self, send, attempts, delay_s, sleep, failures):
        self.send, self.attempts, self.delay_s, self.sleep = send, attempts, delay_s, sleep
        self.failures = failures

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stopped = False
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if stopped:
                    out.append({"batch_no": row["batch_no"], "profiles": row["profiles"],
                                "attempts": 0, "outcome": "skipped", "trail": []})
                    continue
                send = self.send or ReplaySender(
                    {(row["batch_no"], a["attempt"]): a["status_code"] for a in row["answers"] or []})
                ok, trail = send_with_retries(send, row["batch_no"], row["body"], self.attempts,
                                              self.delay_s, self.sleep, row.get("made") or 0)
                out.append({"batch_no": row["batch_no"], "profiles": row["profiles"],
                            "attempts": len(trail), "outcome": "delivered" if ok else "failed",
                            "trail": trail})
                stopped = not ok
                if stopped and self.failures is not None:
                    self.failures.add(1)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=_ARROW_SCHEMA)


def deliver_batches(payloads: DataFrame, send: Callable[[int, int, str], int] | None,
                    attempts: int = ATTEMPTS, delay_s: float = DELAY_S,
                    sleep: Callable[[float], None] = time.sleep, streams: int = 1,
                    failures: Accumulator[int] | None = None) -> DataFrame:
    """Send every ``(batch_no, profiles, body)`` and return the delivery report.

    With ``streams=1`` batches go out strictly in ``batch_no`` order and the first
    failed batch stops the whole run, as one connection would. With more streams,
    contiguous ranges of batches are sent concurrently and a failure stops only its
    own range. Building the bodies stays fully parallel either way; only sending is
    ordered. The report must be written once before it is read, since every action
    on it would send again.

    Optional columns: ``made`` counts a batch's attempts in earlier runs; ``answers``
    (see ``with_answers``) replies in place of an endpoint when ``send`` is None.
    ``failures`` counts the failed batches while the report is written.
    """
    ship_package(payloads.sparkSession)
    optional = [name for name in ("made", "answers") if name in payloads.columns]
    ranged = payloads.select("batch_no", "profiles", "body", *optional).repartitionByRange(streams, "batch_no")
    ordered = ranged.sortWithinPartitions("batch_no")
    return ordered.mapInArrow(_Deliverer(send, attempts, delay_s, sleep, failures), REPORT_SCHEMA)


class ReplaySender:
    """Answers requests from a recorded script of ``(batch_no, attempt) -> status``.

    A pair that is not scripted answers 200; a scripted NULL status raises, as a
    request that failed without an answer. Used for dry runs and replays of an
    endpoint's recorded behaviour.
    """

    def __init__(self, script: dict[tuple[int, int], int | None]):
        self.script = script

    def __call__(self, batch_no: int, attempt: int, body: str) -> int:
        key = (int(batch_no), int(attempt))
        if key not in self.script:
            return SUCCESS
        status = self.script[key]
        if status is None:
            raise ConnectionError(f"no answer for batch {batch_no}, attempt {attempt}")
        return int(status)


def with_answers(payloads: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each batch's recorded ``answers`` from rows ``(batch_no, attempt, status_code)``."""
    answers = responses.groupBy("batch_no").agg(F.collect_list(F.struct("attempt", "status_code")).alias("answers"))
    return payloads.join(answers, "batch_no", "left")


def attempt_trail(report: DataFrame) -> DataFrame:
    """One row per request made: batch, attempt, status (NULL when it raised) and wait."""
    return report.select("batch_no", F.explode("trail").alias("t")).select(
        "batch_no", "t.attempt", "t.status_code", "t.waited_s"
    )
