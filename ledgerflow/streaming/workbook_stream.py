"""The funnel load as a stream of workbook contents, in which late workbooks still count in their place.

Each trigger decodes the workbooks it brings and adds their lines to those stored so far.
The status gate depends on the order of files, so it is worked out again for every loan
with new lines, over all lines of that loan; other loans keep their rows. However files
are split over triggers, the tables end up as one run over all files would leave them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import sinks
from ledgerflow.operators.funnel import (
    FUNNEL,
    HISTORY_COLUMNS,
    ROLLUP_COLUMNS,
    conform_loan_rows,
    gate,
    rollup,
    sheet_route,
    source_candidates,
)
from ledgerflow.plans.config import DEFAULT, JobConfig
from ledgerflow.plans.funnel import FunnelStore, classify_loan_files, decoded_funnel_inputs, read_rollup
from ledgerflow.plans.named_tables import create_database
from ledgerflow.sources.landing import with_load_key
from ledgerflow.sources.storage import new_run_dir
from ledgerflow.sources.tables import stream_table


def keep_others(spark: SparkSession, table: str, new: DataFrame, loans: DataFrame) -> None:
    """Replace the rows of ``loans`` in a table by ``new``; rows of other loans stay."""
    if sinks.table_exists(spark, table):
        new = spark.table(table).join(loans, "loan_id", "left_anti").unionByName(new)
    sinks.replace_table(new, table, key="loan_id")


def load_workbook_batch(spark: SparkSession, workbooks: DataFrame, trigger: int, store: FunnelStore,
                        cfg: JobConfig = DEFAULT) -> None:
    """Add the workbooks of one trigger (a file listing with ``content``) to the tables of ``store``.

    What a trigger decodes is kept under its number, so a trigger that is run again after
    a crash replaces its own lines and changes nothing else. Refused files are reported.
    """
    inputs = decoded_funnel_inputs(spark, workbooks, store, cfg)
    loadable, rejected = classify_loan_files(inputs.landing_files, inputs.sheet_headers, cfg)
    sinks.append_rows(rejected.withColumn("run_at", F.current_timestamp()), store.rejected_files)
    files, own = with_load_key(loadable), f"trigger={trigger}"
    parts = {
        "files": files,
        "loan_lines": conform_loan_rows(inputs.loan_rows, files),
        "funnel_lines": inputs.funnel_rows.filter(sheet_route("sheet_name") == FUNNEL).join(
            files.select("file_id"), "file_id", "left_semi"),
    }
    sinks.run_concurrently(*[lambda rows=rows, name=name: rows.write.mode("overwrite").parquet(f"{store.root}/{name}/{own}")
                             for name, rows in parts.items()])
    loans = spark.read.parquet(f"{store.root}/loan_lines/{own}").select("loan_id").distinct()
    lines = spark.read.parquet(f"{store.root}/loan_lines").drop("trigger").join(loans, "loan_id", "left_semi")
    staged = new_run_dir(spark, "workbook-gate")
    gate(lines).filter("stored").select(*HISTORY_COLUMNS).write.parquet(staged)
    accepted = spark.read.parquet(staged)
    channels = source_candidates(spark.read.parquet(f"{store.root}/funnel_lines").drop("trigger"),
                                 spark.read.parquet(f"{store.root}/files").drop("trigger"))
    sinks.run_concurrently(
        lambda: keep_others(spark, store.loan_history, accepted, loans),
        lambda: keep_others(spark, store.loan_funnel, rollup(accepted).select(*ROLLUP_COLUMNS), loans),
        lambda: sinks.replace_table(channels, store.source_history),
    )


def run_workbook_stream(spark: SparkSession, workbooks: DataFrame, store: FunnelStore, cfg: JobConfig = DEFAULT) -> None:
    """Load every workbook that a stream has available now, then stop.

    ``workbooks`` streams ``file_id, path, modification_time, length, content``. ``store``
    keeps its tables in the catalog, so readers find the old or the new rows at any time.
    Progress is kept below the store's folder: a restart decodes no loaded file again.
    """
    query = (
        workbooks.writeStream.foreachBatch(lambda batch, trigger: load_workbook_batch(spark, batch, trigger, store, cfg))
        .option("checkpointLocation", f"{store.root}/stream_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def funnel_workbook_stream(spark: SparkSession, root: str) -> DataFrame:
    """The loan rollup after streaming all workbook files, and restarting on the same progress."""
    folder = new_run_dir(spark, "workbook-stream")
    database = "ledgerflow_" + folder.rsplit("-", 1)[-1]
    create_database(spark, database, f"{folder}/tables")
    store = FunnelStore(folder, database)
    for _ in range(2):
        run_workbook_stream(spark, stream_table(spark, root, "workbook_files"), store)
    return read_rollup(spark, store)
