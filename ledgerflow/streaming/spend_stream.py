"""The spend snapshot job as a stream over the landing manifest.

Every micro-batch takes its new spend workbooks in upload order: refused files are reported and skipped, each business date's rows are replaced by
its last accepted upload, and the current snapshot becomes the newest accepted
file's rows. The stream checkpoint keeps a restart from reprocessing any file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import sinks
from ledgerflow.operators.spend import SNAPSHOT_COLUMNS
from ledgerflow.plans.config import DEFAULT, Inputs, JobConfig
from ledgerflow.plans.spend import (
    SNAPSHOT_SCHEMA,
    SpendStore,
    accepted_winners,
    history_for_files,
    history_sizes,
    last_loaded,
    read_history,
    refuse_files,
)
from ledgerflow.sources.landing import spend_files
from ledgerflow.sources.storage import new_run_dir
from ledgerflow.sources.tables import stream_table


def load_spend_batch(spark: SparkSession, inputs: Inputs, batch: DataFrame, store: SpendStore,
                     cfg: JobConfig = DEFAULT) -> None:
    """Apply one micro-batch of landed drops to the snapshot and its history."""
    files = spend_files(batch, cfg.spend_folder, cfg.as_of)
    files, rejected = refuse_files(files, inputs.sheet_headers)
    sinks.append_rows(rejected, store.rejected)
    winners = accepted_winners(files)
    newest = last_loaded(files).select("file_date").collect()
    if not newest:
        return
    history = history_for_files(spark, inputs, winners).select(*SNAPSHOT_COLUMNS)
    sinks.append_history(history, store.history, replace_date=True, sizes=history_sizes(inputs.account_map, winners))
    current = spark.read.schema(SNAPSHOT_SCHEMA).parquet(store.history).filter(
        F.col("file_date") == F.lit(newest[0].file_date)
    )
    sinks.replace_table(current.select(*SNAPSHOT_COLUMNS), store.snapshot)
    sinks.mark_processed(files, store.ledger,
                         cfg.spend_archive_folder, cfg.spend_job, cfg.spend_folder)


def run_spend_stream(spark: SparkSession, inputs: Inputs, landing: DataFrame, store: SpendStore,
                     stream_checkpoint: str, cfg: JobConfig = DEFAULT) -> None:
    """Process every manifest row available now, then stop."""

    def load(batch: DataFrame, epoch_id: int) -> None:
        load_spend_batch(spark, inputs, batch, store, cfg)

    query = (
        landing.writeStream.foreachBatch(load)
        .option("checkpointLocation", stream_checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def spend_files_stream(spark: SparkSession, root: str) -> DataFrame:
    """History after streaming the whole manifest, then restarting on the same checkpoint."""
    inputs = Inputs(spark, root)
    store = SpendStore(new_run_dir(spark, "spend-stream"))
    checkpoint = f"{store.root}/_stream_checkpoint"
    for _ in range(2):
        run_spend_stream(spark, inputs, stream_table(spark, root, "landing_files"), store, checkpoint)
    return read_history(spark, store)
