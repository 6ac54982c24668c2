"""Merkle manifests of datasets: one root digest per table, and a proof for every row."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.numbering import number_within
from ledgerflow.sources.storage import new_run_dir

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a node, and the levels that one grouping of the nodes covers.
FANOUT = 2
LEVELS = 4
PATH = "array<struct<before:string,after:string>>"


def sha256(*inputs: Column | str) -> Column:
    """Lower-case hex digest of the inputs put together; digests enter as hex text."""
    return F.sha2(F.concat(*inputs), 256)


def leaf_digest(columns: Sequence[Column | str] = LEAF_COLUMNS) -> Column:
    """Digest of a row: each value as ``bytes:value``, null as ``-``, so no two rows read alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return sha256(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(siblings: Column | str, leaf: Column | str) -> Column:
    """Root that a leaf leads to by its siblings, from the lowest level up."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, leaf, lambda node, level: sha256(level["before"], node, level["after"]))


def proof_digest(siblings: Column | str) -> Column:
    """Digest of all sibling digests from left to right, lowest level first."""
    return F.sha2(F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def spread(nodes: DataFrame, carry: Sequence[str], fanout: int, levels: int) -> DataFrame:
    """One row per group of ``fanout ** levels`` nodes: slot columns, and the node above them.

    ``nodes`` has ``tree, place, size, digest``: ``size`` counts the nodes of the tree on
    this level. Conditional aggregates put each node of a group into the column of its
    slot. A parent is the digest of its run of columns put together; the run without the
    own column gives the siblings, kept in ``slots`` beside every node. Levels above the
    top of a tree change nothing and have no siblings.
    """
    width = fanout ** levels
    groups = nodes.selectExpr(
        "tree", f"place div {width} as place", f"place % {width} as slot", "size",
        f"struct({', '.join(['digest', *carry])}) as own",
    ).groupBy("tree", "place").agg(F.max("size").alias("size"), *[
        F.expr(f"max(own) filter (where slot = {slot}) as slot{slot}") for slot in range(width)])
    row = [f"slot{slot}.digest" for slot in range(width)]
    siblings: list[list[str]] = [[] for _ in range(width)]
    for level in range(levels):
        below_top, above = f"size > {fanout ** level}", []
        for start in range(0, len(row), fanout):
            run = row[start: start + fanout]
            above.append(f"case when {below_top} and {run[0]} is not null then sha2({joined(run)}, 256) else {run[0]} end")
            for at in range(fanout):
                beside = (f"case when {below_top} then named_struct('before', {joined(run[:at])}, "
                          f"'after', {joined(run[at + 1:])}) end")
                for slot in range((start + at) * fanout ** level, (start + at + 1) * fanout ** level):
                    siblings[slot].append(beside)
        row = [f"node{level}_{at}" for at in range(len(above))]
        groups = groups.selectExpr("*", *[f"{node} as {name}" for node, name in zip(above, row, strict=True)])
    slots = [f"case when slot{slot} is not null then named_struct('slot', {slot}, 'node', slot{slot}, "
             f"'siblings', array_compact(array({', '.join(siblings[slot])}))) end" for slot in range(width)]
    return groups.selectExpr("tree", "place", f"(size + {width - 1}) div {width} as size", f"{row[0]} as digest",
                             f"array_compact(array({', '.join(slots)})) as slots")


def joined(digests: Sequence[str]) -> str:
    """SQL that puts digests together; missing ones leave no trace."""
    inputs = ", ".join(["''", *digests])
    return f"concat_ws({inputs})"


def prove(nodes: DataFrame, carry: Sequence[str], top: Callable[[DataFrame], DataFrame], folder: str,
          fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Give every node its siblings on the way to the root of its tree, lowest level first.

    Each step groups the nodes once and goes on with the smaller table of groups, until
    every tree is down to one node. ``top`` adds ``siblings`` and further columns to
    those. Groups then pass them down to their nodes, so the long lists are joined to
    groups and never to single nodes. Columns named in ``carry`` stay with their node.
    """
    spark, width = nodes.sparkSession, fanout ** levels
    largest = nodes.agg(F.max("size")).first()[0] or 0
    steps: list[DataFrame] = []
    while largest > 1:
        path = f"{folder}/{len(steps)}"
        spread(nodes, [] if steps else carry, fanout, levels).write.parquet(path)
        steps.append(spark.read.parquet(path))
        nodes, largest = steps[-1].drop("slots"), math.ceil(largest / width)
    found = top(nodes)
    for groups in reversed(steps):
        above = found.withColumnRenamed("siblings", "higher").drop("size", "digest")
        given = [name for name in above.columns if name not in ("tree", "place", "higher")]
        found = groups.select("tree", "place", "slots").join(above, ["tree", "place"]).select(
            "tree", "place", "higher", *given, F.explode("slots").alias("own")).select(
            "tree", (F.col("place") * width + F.col("own.slot")).alias("place"), "own.node.*",
            F.concat("own.siblings", "higher").alias("siblings"), *given)
    return found


def join_trees(subroots: DataFrame, folder: str) -> DataFrame:
    """Put the top nodes of all trees, in the order of their names, under one root."""
    nodes = number_within(subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("of_tree")),
                          "tree", ["of_tree"], f"{folder}/size")
    whole = prove(nodes, ["of_tree"], lambda roots: roots.withColumns(
        {"root": F.col("digest"), "siblings": F.array().cast(PATH)}), folder)
    return whole.select(F.col("of_tree").alias("tree"), F.col("digest").alias("subroot"), "root", "siblings")


def manifest(docs: DataFrame, received: dict[str, Column] | None = None,
             columns: Sequence[str] = LEAF_COLUMNS) -> DataFrame:
    """Merkle tree over a table of documents: one tree per ``lang``, ordered by ``doc_id``, under one root.

    Returns per row ``doc_id, leaf`` (digest of ``columns``), ``subroot`` (of its
    language), ``root``, ``siblings`` (what it takes to get from the leaf to the root),
    ``proof_sha256`` (their digest), ``folded_root`` and ``verified``. ``received`` gives
    columns as a copy of the table holds them; the copy's row is folded with the original
    siblings, so ``verified`` tells whether it is unchanged.

    Null is a language of its own and comes first, as does a null ``doc_id``. Rows that
    share a ``doc_id`` are ordered by their digest, and equal rows each have a leaf. An
    empty table gives an empty result. Long texts are hashed whole where they lie, and
    only digests are shuffled; other columns never clash. Rows are numbered by a
    distributed sort, so a language may hold most of the table.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "manifest")
    copy = F.lit(None).cast("string")
    if received:
        changed = ~F.struct(*received).eqNullSafe(F.struct(*[value.alias(name) for name, value in received.items()]))
        copy = F.when(changed, leaf_digest([received.get(name, name) for name in columns]))
    docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id",
                leaf_digest(columns).alias("digest"), copy.alias("copy")).write.parquet(f"{folder}/leaves")
    nodes = number_within(spark.read.parquet(f"{folder}/leaves"), "tree", ["doc_id", "digest"], f"{folder}/trees")
    proved = prove(nodes, ["doc_id", "copy"], lambda subroots: subroots.join(
        join_trees(subroots, f"{folder}/root"), "tree"), f"{folder}/levels")
    folded = fold("siblings", F.coalesce("copy", "digest"))
    return proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "siblings",
                         proof_digest("siblings").alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
