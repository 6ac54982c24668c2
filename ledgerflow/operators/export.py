"""Profile export operators: profile fields, global positions, batches and JSON bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.sources.storage import shared_dir

# Profiles per request.
BATCH_SIZE = 1000


def _zero_if_missing(c, cast: str):
    c = F.col(c) if isinstance(c, str) else c
    if cast == "double":
        c = F.nanvl(c.cast("double"), F.lit(0.0))
    return F.coalesce(c, F.lit(0)).cast(cast)


def user_profiles(snapshot: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat profile fields per snapshot row; NULL or NaN metrics become 0, -1 stays -1.

    Repeated rows, repeated users and NULL users are all kept: the export sends what
    the snapshot holds. Columns named in ``keep`` are carried through first.
    """
    return snapshot.select(
        *keep,
        "account_num",
        F.col("user_id").alias("identity"),
        F.lit("profile").alias("type"),
        _zero_if_missing("total_spends", "double").alias("spend"),
        _zero_if_missing("number_of_transactions", "int").alias("count"),
        _zero_if_missing("emi_prop_decile_count", "int").alias("decile"),
    )


def assign_positions(df: DataFrame, order: list[str], batch_size: int = BATCH_SIZE) -> DataFrame:
    """Number rows 1..n in ``order`` (ascending, NULLs first) and cut batches of ``batch_size``.

    Rows equal in ``order`` must be interchangeable (equal in every column), since
    their relative order is arbitrary. The sort range-partitions the rows, and a
    reliable checkpoint fixes that layout so numbering is stable even if an executor
    is lost. Each partition then counts its
    rows; the counts (one per partition) give each partition's offset, which is
    broadcast back. No single task ever sees all rows.
    """
    shared_dir(df.sparkSession)
    # A seeded random last key lets the range partitioner split a run of equal keys
    # (a hot account or NULL) over several partitions; such rows are interchangeable.
    salt = F.rand(seed=17).alias("_salt")
    ordered = (
        df.select("*", salt)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order], "_salt")
        .drop("_salt")
        .checkpoint(eager=True)
    )
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    numbered = ordered.select("*", pid.alias("_part"), local.alias("_local"))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    position = (F.col("_offset") + F.col("_local") + 1).cast("long")
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn("position", position)
        .withColumn("batch_no", F.floor((F.col("position") - 1) / F.lit(batch_size)).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def profile_struct():
    """The profile document of a row of ``user_profiles``."""
    return F.struct(
        F.col("identity").alias("identity"),
        F.col("type").alias("type"),
        F.struct(
            F.col("spend").alias("spend"),
            F.col("count").alias("count"),
            F.col("decile").alias("decile"),
        ).alias("profileData"),
    )


def batch_payloads(positioned_profiles: DataFrame) -> DataFrame:
    """One request body per batch: ``{"d": [profile, ...]}`` in position order.

    A batch holds at most ``BATCH_SIZE`` profiles, so collecting one batch is bounded.
    NULL identities are written as JSON null.
    """
    grouped = positioned_profiles.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("profiles"),
        F.sort_array(F.collect_list(F.struct("position", profile_struct().alias("p")))).alias("_items"),
    )
    body = F.to_json(
        F.struct(F.transform("_items", lambda x: x["p"]).alias("d")),
        {"ignoreNullFields": "false"},
    )
    return grouped.select("batch_no", "profiles", body.alias("body"))
