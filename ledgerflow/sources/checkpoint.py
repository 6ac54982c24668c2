"""The funnel job's saved progress: its last processed business date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_watermark(checkpoints: DataFrame, job: str) -> DataFrame:
    """One row ``(job, last_processed_date)``; the date is NULL on a first run.

    No row for the job, or a NULL date, is a first run. A date text that is not a
    valid ISO date fails the read instead of silently restarting from scratch.
    """
    rows = checkpoints.filter(F.col("job") == job)
    text = F.max("last_processed_date")
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    checked = F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("checkpoint date is not an ISO date: "), text)),
    ).otherwise(parsed)
    return rows.agg(checked.cast("date").alias("last_processed_date")).select(
        F.lit(job).alias("job"), "last_processed_date"
    )


def after_watermark(files: DataFrame, watermark) -> DataFrame:
    """Files dated strictly after the watermark date, or all of them when it is None.

    Skipped files are not loaded, archived or ledgered, so a late upload dated at or
    before the watermark stays skipped in later runs too.
    """
    if watermark is None:
        return files
    return files.filter(F.col("file_date") > F.lit(watermark))
