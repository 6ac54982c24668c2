"""The funnel load as a stream over the landing manifest.

Each micro-batch runs the funnel job over the drops it brings; the job's own
checkpoint skips files dated at or before the greatest date loaded by earlier
triggers, and its ledger keeps a re-delivered file from loading twice. The stream
checkpoint records which manifest files were read, so a restart reads no file again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.config import DEFAULT, Inputs, JobConfig
from ledgerflow.plans.funnel import FunnelStore, read_rollup, run_loan_funnel
from ledgerflow.sources.storage import new_run_dir
from ledgerflow.sources.tables import stream_table


def run_funnel_stream(spark: SparkSession, inputs: Inputs, landing: DataFrame, store: FunnelStore,
                      stream_checkpoint: str, cfg: JobConfig = DEFAULT) -> None:
    """Process every manifest row available now, then stop (``availableNow``)."""

    def load(batch: DataFrame, epoch_id: int) -> None:
        run_loan_funnel(spark, inputs, batch, store, cfg)

    query = (
        landing.writeStream.foreachBatch(load)
        .option("checkpointLocation", stream_checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def loan_funnel_stream(spark: SparkSession, root: str) -> DataFrame:
    """Rollup after streaming the whole manifest, then restarting on the same checkpoint."""
    inputs = Inputs(spark, root)
    store = FunnelStore(new_run_dir(spark, "loan-funnel-stream"))
    checkpoint = f"{store.root}/_stream_checkpoint"
    for _ in range(2):
        run_funnel_stream(spark, inputs, stream_table(spark, root, "landing_files"), store, checkpoint)
    return read_rollup(spark, store)
