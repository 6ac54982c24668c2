"""Mix sources to target weights by pivotal dependent rounding of copy numbers."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import word_count
from ledgerflow.operators.export import assign_positions
from ledgerflow.session import ship_package
from ledgerflow.sources.storage import new_run_dir
from ledgerflow.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
#: Documents that one task rounds together, and residuals joined at each step above.
BUCKET_DOCS = 2_000
FANOUT = 32
SEED = 20240101


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """Target words per source: shares by weight, none above ``most`` times its size.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, null
    last, take the weights in turn. The excess of a capped source goes to the others by
    weight, which ends at one level: each source gets level times weight or its cap.
    Only aggregates reach the driver.
    """
    keyed = sizes.select(F.col("source").isNull().alias("missing"), "source", "source_size")
    ranked = assign_positions(keyed, ["missing", "source"])
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    weighted = ranked.select("source", "source_size", turn.alias("weight"))
    cap = most * F.col("source_size")
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        above = cap <= level * F.col("weight")
        found = weighted.agg(F.count_if(above), F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight")))).first()
        if found[0] == capped or not found[2]:
            break
        capped, level = found[0], (total - (found[1] or 0)) / found[2]
    return weighted.select("source", "source_size",
                           F.least(cap.cast("double"), level * F.col("weight")).alias("target"))


def pivot(rows: pd.DataFrame) -> pd.DataFrame:
    """Round fractional copies of one source's documents, keeping their expected words.

    Two open documents trade words until one of them is at 0 or 1; which way is drawn
    so that each keeps its expected copies. At most one stays open.
    """
    rows = rows.sort_values(["draw", "doc_id"], kind="stable").reset_index(drop=True)
    part = rows["part"].to_numpy(copy=True)
    size, draw = rows["size"].to_numpy(float), rows["draw"].to_numpy()
    open_at = -1
    for at in range(len(part)):
        if not 0 < part[at] < 1:
            continue
        if open_at < 0:
            open_at = at
            continue
        p, q, ratio = part[open_at], part[at], size[at] / size[open_at]
        up, down = min(1 - p, q * ratio), min(p, (1 - q) * ratio)
        if draw[at] * (up + down) < down:
            part[open_at], part[at] = (1.0, max(0.0, q - up / ratio)) if 1 - p <= q * ratio else (p + up, 0.0)
        else:
            part[open_at], part[at] = (0.0, min(1.0, q + down / ratio)) if p <= (1 - q) * ratio else (p - down, 1.0)
        open_at = next((k for k in (open_at, at) if 0 < part[k] < 1), -1)
    return rows.assign(part=part)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES,
                seed: int = SEED) -> DataFrame:
    """How many copies of each document a mix takes so that sources meet target weights.

    Returns ``doc_id, source, size, source_size, target, copies, taken``. A document's
    expected copies are its source's target over its size. The whole part is taken; the
    fractions are rounded in buckets of documents chosen by hash, and what stays open
    there (one document per source) is joined through a reduction tree. Draws are keyed
    hashes, so reruns agree whatever the partitions. Each source ends within one document
    of its target. Rows that share doc_id and source, missing ones too, are one document
    of their joint size. Texts without words take no part (0 copies); an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "source-mix")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size")).write.parquet(f"{folder}/sizes")
    units = spark.read.parquet(f"{folder}/sizes")
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "of")
    rate = F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))
    buckets = max(1, math.ceil(units.count() / BUCKET_DOCS))
    rated = (
        units.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("rate", F.when(F.col("size") > 0, rate).otherwise(0.0))
        .withColumn("whole", F.floor("rate").cast("int")).withColumn("part", F.col("rate") - F.col("whole"))
        .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source"), F.lit(buckets))).drop("rate")
    )

    def draw(step: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(step), "doc_id", "source"), F.lit(1 << 52)) / float(1 << 52)

    settled, step = [], 0
    while True:
        drawn = rated.withColumn("draw", draw(step))
        rounded = drawn.groupBy("bucket", "source").applyInPandas(pivot, drawn.schema).drop("draw")
        rounded.write.parquet(f"{folder}/step-{step}")
        done = spark.read.parquet(f"{folder}/step-{step}")
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        if buckets == 1:
            last = F.when(is_open, (draw(-1) < F.col("part")).cast("double")).otherwise(F.col("part"))
            settled.append(done.withColumn("part", last))
            break
        settled.append(done.filter(~is_open))
        buckets, step = math.ceil(buckets / FANOUT), step + 1
        rated = done.filter(is_open).withColumn("bucket", F.floor(F.col("bucket") / FANOUT))
    mixed = settled[0]
    for more in settled[1:]:
        mixed = mixed.unionByName(more)
    copies = F.col("whole") + F.col("part").cast("int")
    return mixed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                        (copies * F.col("size")).alias("taken"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with source weights 1, 2 and 3 in turn takes of each document below ``root``."""
    return mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
