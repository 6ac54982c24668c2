"""Workbook contents streamed in any order against one run over all files."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from ledgerflow.plans.config import Inputs
from ledgerflow.plans.funnel import FunnelStore, decoded_funnel_inputs, read_rollup, run_loan_funnel
from ledgerflow.plans.named_tables import create_database
from ledgerflow.streaming.workbook_stream import run_workbook_stream


def test_late_workbooks_take_their_place(spark, medium, tmp_path):
    files = Inputs(spark, medium).workbook_files
    plain = FunnelStore(str(tmp_path / "plain"))
    inputs = decoded_funnel_inputs(spark, files, plain)
    run_loan_funnel(spark, inputs, inputs.landing_files, plain)

    database = f"stream_{uuid.uuid4().hex[:8]}"
    create_database(spark, database, str(tmp_path / "warehouse"))
    store, landing = FunnelStore(str(tmp_path / "stream"), database), str(tmp_path / "landing")
    # The latest-dated half arrives first; each half is a trigger, and the stream restarts between them.
    day = F.regexp_extract("path", r"(\d{4}-\d\d-\d\d)", 1)
    for part in (day >= "2024-02-01", day < "2024-02-01"):
        files.filter(part).coalesce(1).write.mode("append").parquet(landing)
        run_workbook_stream(spark, spark.readStream.schema(files.schema).parquet(landing), store)

    def rows(df):
        return sorted(map(str, df.collect()))

    assert rows(read_rollup(spark, store)) == rows(read_rollup(spark, plain)) != []
    for name in ("loan_history", "source_history"):
        want = spark.read.parquet(plain.table(name))
        assert rows(spark.table(store.table(name)).select(*want.columns)) == rows(want)
    before = spark.read.parquet(f"{store.root}/files").count()
    run_workbook_stream(spark, spark.readStream.schema(files.schema).parquet(landing), store)
    assert spark.read.parquet(f"{store.root}/files").count() == before
