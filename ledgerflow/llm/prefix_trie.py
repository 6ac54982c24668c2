"""Prefix trie of conversations: which openings are shared, and what caching them would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import word_count
from ledgerflow.llm.numbering import number_within
from ledgerflow.llm.spill_queue import SpillQueue
from ledgerflow.session import ship_package
from ledgerflow.sources.storage import new_run_dir

#: Turns of one conversation that a window orders, and levels of the trie that one pass covers.
LEVELS = 4096
#: Nodes that a shard holds at most on each level.
SHARD_NODES = 1000
#: Conversation ids that are joined into one text before they are hashed.
CHUNK_IDS = 50_000

TOTALS = "a long, b long, parent_a long, parent_b long, outside boolean, n_children long, n_leaves long, saved_tokens long"
DIGESTS = "a long, b long, ends_sha256 string"
NO_ENDS = hashlib.sha256().hexdigest()


def read_turns(conversations: DataFrame, folder: str) -> DataFrame:
    """Turns as ``conv_id, place`` (from 1), ``digest`` of role and text, and ``words``.

    Turns are ordered by ``turn``, null first; of equal numbers the digest decides. Null
    roles and texts count as empty. Rows without a ``conv_id`` are left out. The turns are
    written below ``folder``; texts are not shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    conversations.filter("conv_id is not null").select(
        "conv_id", "turn", digest.alias("digest"), word_count("text").alias("words")).write.parquet(f"{folder}/read")
    spark = conversations.sparkSession
    number_within(spark.read.parquet(f"{folder}/read"), "conv_id", ["turn", "digest"], f"{folder}/sizes").select(
        "conv_id", (F.col("place") + 1).alias("place"), "digest", "words").write.parquet(f"{folder}/turns")
    return spark.read.parquet(f"{folder}/turns")


def with_prefix(turns: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add the key ``a, b`` of the turns up to and with each one, and that of its parent.

    A key combines the hashes of (place, turn) of the whole prefix by exclusive or, 128
    bits in all. It can thus be put together from parts, so a very long conversation is
    worked on in runs of ``levels`` turns.
    """
    coded = turns.select("conv_id", "place", "words", F.floor(F.col("place") / levels).alias("part"),
                         F.xxhash64("place", "digest").alias("own_a"), F.xxhash64("digest", "place").alias("own_b"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = coded.groupBy("conv_id", "part").agg(F.bit_xor("own_a").alias("part_a"), F.bit_xor("own_b").alias("part_b"))
    before = parts.select("conv_id", "part", F.bit_xor("part_a").over(earlier).alias("before_a"),
                          F.bit_xor("part_b").over(earlier).alias("before_b")).filter("part > 0")
    within = Window.partitionBy("conv_id", "part").orderBy("place")

    def key(side: str) -> Column:
        return F.bit_xor(f"own_{side}").over(within).bitwiseXOR(F.coalesce(f"before_{side}", F.lit(0)))

    keyed = coded.join(before, ["conv_id", "part"], "left").select("*", key("a").alias("a"), key("b").alias("b"))
    return keyed.select("conv_id", "place", "words", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"),
                        F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"))


def hash_ends(ends: DataFrame) -> DataFrame:
    """Per key, the SHA-256 of its ``conv_id`` values in ascending order, joined by commas.

    Sorted ranges of ids become texts first, so the task that hashes a common key reads
    few rows, one after the other.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
            for (a, b), run in groupby(rows, lambda row: row[:2]):
                ids = [row[2] for row in run]
                for start in range(0, len(ids), CHUNK_IDS):
                    part = ids[start: start + CHUNK_IDS]
                    yield pa.RecordBatch.from_pydict({"a": [a], "b": [b], "first": [part[0]],
                                                      "ids": [",".join(map(str, part))]})

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for (a, b), run in groupby(rows, lambda row: row[:2]):
            digest = hashlib.sha256(next(run)[3].encode())
            for row in run:
                digest.update(f",{row[3]}".encode())
            yield pa.RecordBatch.from_pydict({"a": [a], "b": [b], "ends_sha256": [digest.hexdigest()]})

    texts = ends.select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions(
        "a", "b", "conv_id").mapInArrow(join_ids, "a long, b long, first long, ids string")
    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(hash_texts, DIGESTS)


def pass_totals(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Add up subtrees of sorted shards, deepest nodes first.

    A node takes its children's totals from a priority queue, in which they wait under
    the parent's place in the same order, and sends its own on to its parent. Totals for
    parents outside the shard are marked and left to a later pass.
    """
    queue = SpillQueue()
    for batch in batches:
        made = []
        for (shard_a, shard_b, depth, a, b, parent_a, parent_b, saved, children, leaves) in zip(
                *(column.to_pylist() for column in batch.columns), strict=True):
            place = (shard_a, shard_b, -depth, a, b)
            while (waiting := queue.peek()) is not None and waiting[:5] == place:
                _, _, _, _, _, more_leaves, more_saved = queue.pop()
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves if children else 1
            outside = (a, b) == (shard_a, shard_b) or depth % levels == 0
            if not outside:
                queue.push((shard_a, shard_b, 1 - depth, parent_a, parent_b, leaves, saved))
            made.append((a, b, parent_a, parent_b, outside, children, leaves, saved))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*made, strict=True)],
                                         [field.split()[0] for field in TOTALS.split(", ")])


def subtree_totals(nodes: DataFrame, prefixes: DataFrame, folder: str, shard_nodes: int = SHARD_NODES,
                   levels: int = LEVELS) -> DataFrame:
    """Children, leaves and saved tokens of every node's subtree.

    Nodes fall into tiers by their number of conversations, a factor of ``shard_nodes``
    apart. A shard is a subtree cut off at the borders of its tier, so it holds at most
    ``shard_nodes`` nodes on each level, however common an opening is. Passes go from the
    rarest tier to the most common one, and in each from the deepest levels up; what a
    shard's root found is summed by parent for the next pass.
    """
    spark = nodes.sparkSession
    passed = spark.createDataFrame([], TOTALS)
    tier = sum((F.col("n_convs") > shard_nodes ** power).cast("int") for power in range(1, 7))
    tiered = nodes.withColumn("tier", tier)
    whole = tiered.filter("depth = 0").select("tier").first()
    if whole is None:
        return passed
    common = tiered.filter("tier > 0").select("a", "b", "tier")
    tops = (
        prefixes.join(common, ["a", "b"], "left").groupBy("conv_id", F.coalesce("tier", F.lit(0)).alias("tier"))
        .agg(F.min(F.struct("place", "a", "b")).alias("top"))
    )
    below_root = F.col("tier") < whole.tier
    tiered.join(tops, ["conv_id", "tier"], "left").select(
        "tier", F.floor(F.col("depth") / levels).alias("band"),
        *[F.when(below_root, F.col(f"top.{side}")).otherwise(F.lit(0)).alias(f"shard_{side}") for side in "ab"],
        "depth", "a", "b", "parent_a", "parent_b",
        ((F.col("n_convs") - 1) * F.col("words")).alias("own_tokens"),
    ).write.partitionBy("tier", "band").parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    passes = shards.select("tier", "band").distinct().collect()
    for at, (tier_no, band) in enumerate(sorted(passes, key=lambda row: (row.tier, -row.band))):
        found = passed.filter("outside").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
            F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        rows = shards.filter((F.col("tier") == tier_no) & (F.col("band") == band)).join(found, ["a", "b"], "left").select(
            "shard_a", "shard_b", "depth", "a", "b", "parent_a", "parent_b",
            (F.col("own_tokens") + F.coalesce("saved", F.lit(0))).alias("saved"),
            F.coalesce("children", F.lit(0)).alias("children"), F.coalesce("leaves", F.lit(0)).alias("leaves"))
        rows.repartition("shard_a", "shard_b").sortWithinPartitions(
            "shard_a", "shard_b", F.desc("depth"), "a", "b").mapInArrow(lambda batches: pass_totals(batches, levels), TOTALS).write.parquet(
            f"{folder}/totals/pass={at}")
        passed = spark.read.schema(TOTALS).parquet(f"{folder}/totals")
    return passed


def build_trie(turns: DataFrame, conversations: DataFrame, folder: str, shard_nodes: int = SHARD_NODES,
               levels: int = LEVELS) -> DataFrame:
    """Every distinct opening of ``turns`` (as ``read_turns`` gives them) as a node of a trie.

    ``conversations`` lists each ``conv_id`` once, those without turns included. Returns
    per node ``conv_id`` (the smallest that begins so), ``depth`` (its number of turns),
    ``parent_conv_id, n_convs, n_children, n_leaves``, ``saved_tokens`` (words that need
    not be read again below this node if every shared opening is kept) and
    ``ends_sha256`` of the conversations that end here. The textless root has depth 0.
    """
    spark = turns.sparkSession
    ship_package(spark)
    with_prefix(turns, levels).write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")
    zero = F.lit(0).cast("long")
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
    prefixes.groupBy("a", "b").agg(
        F.max("place").alias("depth"), F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"),
        F.max("words").alias("words"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
    ).unionByName(root.select("*", *[zero.alias(name) for name in (
        "a", "b", "depth", "parent_a", "parent_b", "words")])).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("place", "a", "b")).alias("last"))
    ends = hash_ends(conversations.join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(f"last.{side}", F.lit(0)).alias(side) for side in "ab"]))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    totals = subtree_totals(nodes, prefixes, folder, shard_nodes, levels).select("a", "b", "n_children", "n_leaves", "saved_tokens")
    return (
        nodes.join(totals, ["a", "b"]).join(ends, ["a", "b"], "left").join(parents, ["parent_a", "parent_b"], "left")
        .select("conv_id", F.col("depth").cast("long").alias("depth"),
                F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
                "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of a table of turns: ``conv_id, turn, role, text``; see ``build_trie``.

    Null roles and texts count as empty, a null ``turn`` comes first, repeated turns are
    turns of their own, and rows without a ``conv_id`` are left out. An empty table gives
    no nodes. Very long texts are hashed whole where they lie; other columns never clash.
    """
    folder = new_run_dir(conversations.sparkSession, "trie")
    turns = read_turns(conversations, folder)
    return build_trie(turns, turns.filter("place = 1").select("conv_id"), folder)
