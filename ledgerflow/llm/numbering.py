"""Number rows within their group by a distributed sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.export import assign_positions


def number_within(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """Add ``place`` (from 0, in ``order``, nulls first) and ``size`` of the row's ``group``.

    ``group`` is never null. Rows that are equal in ``group`` and ``order`` must be
    interchangeable. No task sees a whole group: rows are sorted by range, and a group's
    first position gives the places. Group sizes are written to ``folder`` first, so that
    the join can split a common group.
    """
    ordered = assign_positions(rows, [group, *order])
    ordered.groupBy(group).agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size")).write.parquet(folder)
    return ordered.join(rows.sparkSession.read.parquet(folder), group).withColumn(
        "place", F.col("position") - F.col("first")).drop("position", "batch_no", "first")
