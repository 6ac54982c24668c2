"""The snapshot, funnel and export jobs on catalog tables, found by name from run to run."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import sinks
from ledgerflow.plans.config import DEFAULT, Inputs, JobConfig, WorkbookInputs
from ledgerflow.plans.export import ExportFailed, read_report, send_undelivered, stage_bodies
from ledgerflow.plans.funnel import FunnelStore, run_loan_funnel
from ledgerflow.plans.spend import SpendStore, run_spend_snapshot
from ledgerflow.sources.storage import new_run_dir

log = logging.getLogger(__name__)

# The tables of the jobs and the key that counts in each.
TABLE_KEYS = {
    "account_map": "account_num", "snapshot": "account_num", "snapshot_history": "account_num",
    "loan_history": "loan_id", "source_history": "source", "loan_funnel": "loan_id", "delivery_report": "batch_no",
}


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a catalog database whose tables lie below ``folder``, unless it exists."""
    spark.sql(f"create database if not exists {name} location '{folder}'")


def export_snapshot(spark: SparkSession, database: str, folder: str, cfg: JobConfig = DEFAULT,
                    send: Callable[[int, int, str], int] | None = None, responses: DataFrame | None = None) -> None:
    """Send the snapshot table of ``database`` as profiles, and replace its delivery report.

    ``responses`` are recorded answers for a run without an endpoint. The report is written
    before a failed batch ends the run.
    """
    stage_bodies(spark.table(f"{database}.snapshot"), folder, cfg, responses)
    try:
        send_undelivered(spark, folder, send, cfg)
    finally:
        report = read_report(spark, folder).select("batch_no", "profiles", "attempts", "outcome")
        sinks.replace_table(report, f"{database}.delivery_report")


def run_named_jobs(spark: SparkSession, inputs: Inputs | WorkbookInputs, responses: DataFrame, database: str,
                   folder: str, cfg: JobConfig = DEFAULT) -> dict[str, Exception]:
    """Run the three jobs once each on the tables of ``database``; returns what failed, by job.

    A first run creates the tables, a later one goes on from them. A job that fails does
    not keep the next one from running. ``folder`` holds working copies and checkpoints
    and stays the same from run to run.
    """
    failed: dict[str, Exception] = {}
    jobs = {
        "snapshot": lambda: run_spend_snapshot(spark, inputs, SpendStore(folder, database), cfg),
        "funnel": lambda: run_loan_funnel(spark, inputs, inputs.landing_files, FunnelStore(folder, database), cfg),
        "export": lambda: export_snapshot(spark, database, new_run_dir(spark, "export"), cfg, responses=responses),
    }
    for name, job in jobs.items():
        try:
            job()
        except Exception as error:
            log.log(logging.WARNING if isinstance(error, ExportFailed) else logging.ERROR, "%s job failed: %s", name, error)
            failed[name] = error
    return failed


def table_summary(spark: SparkSession, database: str) -> DataFrame:
    """Rows, distinct keys and latest ``file_date`` of each of the jobs' tables; 0, 0 and null if missing."""
    found = None
    for name, key in TABLE_KEYS.items():
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            rows = spark.table(table)
            latest = F.max("file_date") if "file_date" in rows.columns else F.lit(None)
            own = rows.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("keys"),
                           latest.cast("date").alias("latest_date"))
        else:
            own = spark.sql("select 0L as rows, 0L as keys, cast(null as date) as latest_date")
        own = own.select(F.lit(name).alias("table_name"), "*")
        found = own if found is None else found.unionByName(own)
    return found


def named_table_run(spark: SparkSession, root: str) -> DataFrame:
    """What each named table holds after one run of every job in a new database."""
    folder = new_run_dir(spark, "named-tables")
    database = "ledgerflow_" + folder.rsplit("-", 1)[-1]
    create_database(spark, database, f"{folder}/tables")
    tables = Inputs(spark, root)
    sinks.replace_table(tables.account_map, f"{database}.account_map")
    inputs = WorkbookInputs(tables.landing_files, tables.sheet_headers, txn_rows=tables.txn_rows,
                            account_map=spark.table(f"{database}.account_map"), loan_rows=tables.loan_rows,
                            funnel_rows=tables.funnel_rows)
    run_named_jobs(spark, inputs, tables.upload_responses, database, folder)
    return table_summary(spark, database)
