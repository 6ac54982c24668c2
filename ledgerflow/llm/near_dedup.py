"""Near-duplicate groups from a MinHash LSH forest, confirmed on full shingle sets.

Each shingle set gets TREES sorted orders of MinHash values. Sets that agree on the
first DEPTH values of an order share a region of it. Sorting by the further values
puts those with the longest common prefix side by side, so the depth at which two sets
meet adapts to how crowded their region is. In FIRST_TREES orders a set is compared with
the CLOSE neighbours on either side, which joins most groups; then in every order with the
sets of other groups up to NEAR places away. Where a region is longer than that and still
holds several groups, its sets are joined on their rarest shingles, which misses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import BITMAP_BITS, ROLL, has_bit, hash_words, id_type, map_blocks, mix64, split_words, texts_of
from ledgerflow.session import ship_package
from ledgerflow.sources.storage import new_run_dir
from ledgerflow.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
TREES = 25
DEPTH = 5
FIRST_TREES = 6
CLOSE = 2
NEAR = 12
#: Counters that rank shingles by how rare they are; shingles that share one rank alike.
COUNTERS = 1 << 20
#: Pairs that one step of the join on rare shingles makes at once.
PAIR_ROWS = 1 << 20

_rng = np.random.default_rng(20240101)
MULTIPLIERS = _rng.integers(0, 1 << 32, TREES * DEPTH, np.uint32) | np.uint32(1)
FLIPS = _rng.integers(0, 1 << 32, TREES * DEPTH, np.uint32)


def shingle_sets(block: pa.RecordBatch, length: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's ``length``-word shingles, A-Z in lower case.

    A text with fewer words is one shingle; a text without words has none.
    """
    words, counts = split_words([text.lower() for text in texts_of(block)])
    values = mix64(hash_words(words))
    sets, start = [], 0
    for count in counts.tolist():
        own, start = values[start: start + count], start + count
        size = min(length, count)
        rolled = np.full(count - size + 1 if count else 0, size, np.uint64)
        for at in range(size):
            rolled = rolled * ROLL + own[at: count - size + 1 + at]
        sets.append(np.unique(mix64(rolled)))
    return sets


def tree_keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Region of a set in every tree, and its place in the tree's order within the region."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 512):
        np.minimum(least, ((short[start: start + 512, None] ^ FLIPS) * MULTIPLIERS).min(0), out=least)
    values = (least & np.uint32(0xFFFF)).astype(np.uint64)
    regions = np.arange(TREES, dtype=np.uint64)
    for at in range(DEPTH):
        regions = mix64(regions * ROLL + values[at::DEPTH])
    further = np.zeros(TREES, np.uint64)
    for at in range(DEPTH, DEPTH + 4):
        further = (further << np.uint64(16)) | np.roll(values, -at)[::DEPTH]
    return regions.view(np.int64), further.view(np.int64)


def signatures(docs: DataFrame, length: int) -> DataFrame:
    """Size and digest of every shingle set, with its keys in every tree."""
    def work(block: pa.RecordBatch) -> dict[str, Any]:
        sets = shingle_sets(block, length)
        keys = [tree_keys(shingles) if len(shingles) else ([], []) for shingles in sets]
        return {"doc_id": block["doc_id"], "n_shingles": [len(shingles) for shingles in sets],
                "set_key": [blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None
                            for shingles in sets],
                "regions": pa.array([region for region, _ in keys], pa.list_(pa.int64())),
                "orders": pa.array([order for _, order in keys], pa.list_(pa.int64()))}

    schema = f"doc_id {id_type(docs)}, n_shingles long, set_key binary, regions array<long>, orders array<long>"
    return map_blocks(docs, ["doc_id", "text"], schema, work)


def neighbours(rows: DataFrame, near: int, percent: int) -> DataFrame:
    """Distinct pairs ``(a, b)`` of nodes at most ``near`` places apart in one region.

    ``rows`` has ``region, place, node, part, size``. Nodes of the same part are not
    paired, nor are sets whose sizes alone rule out an overlap of ``percent``.
    Rows are sorted over range partitions, so a crowded region spreads over many
    tasks. The rows at both ends of each partition come back as well, and one small
    second pass pairs them across the boundaries.
    """
    kind = rows.schema["node"].dataType.simpleString()
    names = ["a", "b", "region", "place", "part", "size"]
    known_columns = ["region", "place", "part", "size"]

    def ends_of(table: pa.Table) -> pa.Table:
        return table.select(["node", *known_columns]).rename_columns(["a", *known_columns]).add_column(
            1, "b", pa.nulls(table.num_rows, table["node"].type))

    def pair(batches: Iterator[pa.RecordBatch], ends: bool) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if held is None and ends:
                yield from ends_of(table.slice(0, near)).to_batches()
            known = 0 if held is None else held.num_rows
            held = (table if held is None else pa.concat_tables([held, table])).combine_chunks()
            region, size = held["region"].to_numpy(), held["size"].to_numpy()
            later = np.arange(known, held.num_rows)
            for apart in range(1, near + 1):
                second = later[later >= apart]
                second = second[region[second] == region[second - apart]]
                small, large = np.sort([size[second], size[second - apart]], axis=0)
                second = second[100 * small >= percent * large]
                one, two = held.take(pa.array(second - apart)), held.take(pa.array(second))
                differ = pc.not_equal(one["part"], two["part"])
                a, b = one["node"].filter(differ), two["node"].filter(differ)
                place = pa.nulls(len(a), pa.int64())
                yield from pa.table([a, b, place, place, pa.nulls(len(a), a.type), place], names).combine_chunks().to_batches()
            held = held.slice(max(0, held.num_rows - near))
        if held is not None and ends:
            yield from ends_of(held).combine_chunks().to_batches()

    schema = f"a {kind}, b {kind}, region long, place long, part {kind}, size long"
    order = ["region", "place", "node"]
    folder = new_run_dir(rows.sparkSession, "forest")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda batches: pair(batches, True), schema).write.parquet(folder)
    found = rows.sparkSession.read.parquet(folder)
    # A short partition gives some rows as both of its ends; twice, they would take up places.
    ends = found.filter("b is null").select("region", "place", F.col("a").alias("node"), "part", "size").distinct()
    across = ends.coalesce(1).sortWithinPartitions(*order).mapInArrow(lambda batches: pair(batches, False), schema)
    met = found.filter("b is not null").unionByName(across)
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a != b").distinct()
    pairs.write.parquet(f"{folder}-pairs")
    return rows.sparkSession.read.parquet(f"{folder}-pairs")


def candidate_sets(nodes: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Full shingle sets ``(a, shingles)`` of the documents in ``nodes``, as a table in the shared folder.

    Documents are chosen at the scan by a bitmap of hashed ids, at most BITMAP_BITS long
    whatever the input, so no text is shuffled. Ids that share a bit add a few sets that
    no pair asks for.
    """
    kind = nodes.schema["node"].dataType.simpleString()

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(BITMAP_BITS)) + 1

    marked = nodes.groupBy(F.bitmap_bucket_number(place("node")).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place("node"))).alias("marks"))
    likely = (
        docs.select("doc_id", "text", F.bitmap_bucket_number(place("doc_id")).alias("bucket"))
        .join(F.broadcast(marked), "bucket")
        .filter(has_bit("marks", F.bitmap_bit_position(place("doc_id"))))
    )
    folder = new_run_dir(nodes.sparkSession, "near-sets")
    map_blocks(likely, ["doc_id", "text"], f"a {kind}, shingles binary", lambda block: {
        "a": block["doc_id"], "shingles": [shingles.tobytes() for shingles in shingle_sets(block, length)],
    }).write.parquet(folder)
    return nodes.sparkSession.read.parquet(folder)


def both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select("a", "b").union(pairs.select("b", "a")).toDF("node", "other")


def confirm(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets overlap by ``percent`` of their union or more.

    Pairs meet in groups around a hub, the smallest node near both of them. A group
    spans two steps from its hub, so its size is bounded by the number of neighbours,
    and a small cluster ships each of its sets once.
    """
    kind = pairs.schema["a"].dataType.simpleString()
    full_sets = candidate_sets(both_ways(pairs).select("node").distinct(), docs, length)
    around = both_ways(pairs).groupBy("node").agg(F.collect_list("other").alias("others")).withColumn(
        "hub", F.least("node", F.array_min("others")))
    later = F.explode(F.filter("others", lambda other: other > F.col("node")))
    folder = new_run_dir(pairs.sparkSession, "near-placed")
    around.select(F.col("node").alias("a"), F.col("hub").alias("hub_a"), later.alias("b")).join(
        around.select(F.col("node").alias("b"), F.col("hub").alias("hub_b")), "b",
    ).select(F.least("hub_a", "hub_b").alias("hub"), "a", "b").write.parquet(folder)
    placed = pairs.sparkSession.read.parquet(folder)
    members = placed.select("hub", "a").union(placed.select("hub", "b")).distinct()
    sets = members.join(full_sets, "a").select("hub", "a", F.lit(None).cast(kind).alias("b"), "shingles")
    rows = sets.union(placed.withColumn("shingles", F.lit(None).cast("binary")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, known = None, {}
        for batch in batches:
            linked = []
            for at, a, b, shingles in zip(*(batch[name].to_pylist() for name in ("hub", "a", "b", "shingles")), strict=True):
                if at != hub:
                    hub, known = at, {}
                if shingles is not None:
                    known[a] = np.frombuffer(shingles, np.uint64)
                    continue
                small, large = len(known[a]), len(known[b])
                common = len(np.intersect1d(known[a], known[b], assume_unique=True))
                if 100 * common >= percent * (small + large - common):
                    linked.append((a, b))
            kinds = [batch["a"].type] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array([link[side] for link in linked], kinds[side]) for side in (0, 1)], ["a", "b"])

    return (rows.repartition("hub").sortWithinPartitions("hub", F.col("shingles").isNull())
            .mapInArrow(compare, f"a {kind}, b {kind}"))


def rare_shingles(full_sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of every set, one of which any two sets that overlap by ``percent`` share.

    Returns ``node, shingle, size, rest``, where ``rest`` counts the shingles from this one
    on in the common order, rarest first. Only the COUNTERS totals reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for shingles in batch["shingles"].to_pylist():
                np.add.at(total, np.frombuffer(shingles, np.uint64) % np.uint64(COUNTERS), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    totals = full_sets.select("shingles").mapInArrow(count, "counter long, n long").groupBy("counter").agg(
        F.sum("n").alias("n")).toPandas()
    common = np.zeros(COUNTERS, np.int64)
    common[totals["counter"].to_numpy(np.int64)] = totals["n"].to_numpy(np.int64)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, shingles in enumerate(batch["shingles"].to_pylist()):
                own = np.frombuffer(shingles, np.uint64)
                first = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                chosen = own[np.lexsort((own, common[own % np.uint64(COUNTERS)]))[:first]]
                node = batch["a"].take(pa.array(np.full(len(chosen), at)))
                yield pa.RecordBatch.from_arrays(
                    [node, pa.array(chosen.view(np.int64)), pa.array(np.full(len(chosen), len(own))),
                     pa.array(len(own) - np.arange(len(chosen)))], ["node", "shingle", "size", "rest"])

    kind = full_sets.schema["a"].dataType.simpleString()
    return full_sets.mapInArrow(choose, f"node {kind}, shingle long, size long, rest long")


def sharing_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``(a, b)`` of nodes of different parts that share a rare shingle and can overlap by ``percent``.

    ``rare`` has ``node, shingle, size, rest, part``. The first shingle that two sets share
    in the common order bounds their overlap by the shorter rest. Nodes of one part never
    meet, so a large group costs no more than its pairs with others.
    """
    kind = rare.schema["node"].dataType.simpleString()

    def meet(table: pa.Table) -> Iterator[pa.RecordBatch]:
        shingle, size, rest = (table[name].to_numpy() for name in ("shingle", "size", "rest"))
        part, places = table["part"], np.arange(len(shingle))
        new_key = np.append(shingle[1:] != shingle[:-1], True)
        new_part = new_key | np.append(pc.not_equal(part.slice(1), part.slice(0, len(part) - 1)).to_numpy(), True)
        key_end, part_end = (np.flatnonzero(new)[np.cumsum(new) - new] + 1 for new in (new_key, new_part))
        partners = key_end - part_end
        ends = np.cumsum(partners)
        start = 0
        while start < len(places):
            end = max(start + 1, int(np.searchsorted(ends, ends[start] - partners[start] + PAIR_ROWS, "right")))
            own = partners[start:end]
            one = np.repeat(places[start:end], own)
            two = np.repeat(part_end[start:end] - np.cumsum(own) + own, own) + np.arange(len(one))
            able = (100 + percent) * np.minimum(rest[one], rest[two]) >= percent * (size[one] + size[two])
            a, b = (table["node"].take(pa.array(side[able])) for side in (one, two))
            yield from pa.table([a, b], ["a", "b"]).combine_chunks().to_batches()
            start = end

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            shingle = batch["shingle"].to_numpy()
            last = int(np.flatnonzero(shingle == shingle[-1])[0])
            if held and (last or held[-1]["shingle"][-1].as_py() != shingle[0]):
                yield from meet(pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks())
                held = []
            elif last:
                yield from meet(pa.Table.from_batches([batch.slice(0, last)]).combine_chunks())
            held.append(batch.slice(last))
        if held:
            yield from meet(pa.Table.from_batches(held).combine_chunks())

    met = rare.repartition("shingle").sortWithinPartitions("shingle", "part").mapInArrow(pair, f"a {kind}, b {kind}")
    folder = new_run_dir(rare.sparkSession, "near-sharing")
    met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a != b").distinct().write.parquet(folder)
    return rare.sparkSession.read.parquet(folder)


def components(links: DataFrame) -> DataFrame:
    """``node -> component`` (its smallest node), for every node with a link.

    Alternates two star steps: every node's larger neighbours, then its smaller ones,
    are tied to the smallest node around it. Links never multiply, long chains halve
    each round, and it ends when nothing changes. Each round is a table in the shared
    folder.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "near-groups")

    def tie(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        return edges.join(least, "u")

    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct()
    before, step = None, 0
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        large = tie(edges.union(edges.select("v", "u"))).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = tie(large.distinct())
        edges = small.select("u", F.col("least").alias("v")).union(
            small.filter("v != least").select("v", "least")).distinct()
        before, step = now, step + 1


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents linked by nearly equal shingle sets, directly or through others.

    Returns one row per row of ``docs``: ``n_shingles``, ``component_id`` (smallest
    doc_id reachable) and ``kept`` (whether it is that one). Texts without words are
    linked with nothing. Rows that share a doc_id count as linked; a row without a
    doc_id joins no group, has no component and is kept. An empty table gives an empty
    result. Equal sets are one node of the forest, however often they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "near-signatures")
    signatures(docs, words).write.parquet(folder)
    signed = spark.read.parquet(folder)
    usable = signed.filter("doc_id is not null and set_key is not null")
    nodes = usable.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"),
                                          F.first("regions").alias("regions"), F.first("orders").alias("orders"))
    nodes.write.parquet(f"{folder}-nodes")
    nodes = spark.read.parquet(f"{folder}-nodes")

    def keyed(parts: DataFrame, trees: int) -> DataFrame:
        keys = F.slice(F.arrays_zip("regions", "orders"), 1, trees)
        return parts.select("node", "part", "size", F.explode(keys).alias("key")).select(
            F.col("key.regions").alias("region"), F.col("key.orders").alias("place"), "node", "part", "size")

    # A few trees join most groups. Further links matter only between these groups, so a
    # crowded region of one group is not paired any further.
    close = neighbours(keyed(nodes.withColumn("part", F.col("node")), FIRST_TREES), CLOSE, percent)
    confirm(close, docs, words, percent).write.parquet(f"{folder}-links")
    links = spark.read.parquet(f"{folder}-links")

    def grouped(links: DataFrame) -> DataFrame:
        return nodes.join(components(links), "node", "left").withColumn("part", F.coalesce("component", "node"))

    confirm(neighbours(keyed(grouped(links), TREES), NEAR, percent), docs, words, percent).write.parquet(f"{folder}-near")
    near = links.union(spark.read.parquet(f"{folder}-near"))

    # Pairs further apart than NEAR places are left only in longer regions of several groups.
    parts = grouped(near)
    keyed(parts, TREES).groupBy("region").agg(F.count("*").alias("n"), F.min("part").alias("least"), F.max("part").alias("most")).filter(
        (F.col("n") > NEAR + 1) & (F.col("least") != F.col("most"))).select("region").write.parquet(f"{folder}-crowded")
    crowded = spark.read.parquet(f"{folder}-crowded")
    if not crowded.isEmpty():
        keyed(parts, TREES).join(crowded, "region").select("node", "part").distinct().write.parquet(f"{folder}-left")
        left = spark.read.parquet(f"{folder}-left")
        rare = rare_shingles(candidate_sets(left.select("node"), docs, words), percent).join(left, "node")
        near = near.union(confirm(sharing_pairs(rare, percent), docs, words, percent))
    copies = usable.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    placed = usable.select("doc_id", "set_key").join(copies, "set_key").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    found = components(near.union(placed.filter("a != b")))
    component = F.coalesce("component", "doc_id")
    return (
        signed.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"),
                F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents below ``root`` that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)
