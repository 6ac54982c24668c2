"""Exact deduplication by Grace hash partitioning and full content comparison."""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerflow.llm.blocks import id_type, text_blocks
from ledgerflow.session import ship_package
from ledgerflow.sources.tables import read_table

SPACE = " \t\n\v\f\r"
#: Content bytes that one hash table holds before further texts go to spill files.
TABLE_BYTES = 128 << 20
FANOUT = 16


class Copies(NamedTuple):
    """How many documents share a text, and the one that stays with its original length."""

    count: int
    chars: int
    doc_id: Any

    def rank(self) -> tuple:
        """Longest original text first, then the smallest doc_id, a missing one last."""
        return (-self.chars, self.doc_id is None, self.doc_id)


class ContentTable:
    """Open-addressing table from complete contents to their group numbers."""

    def __init__(self, limit: int):
        self.limit, self.used = limit, 0
        self.slots = [-1] * 1024
        self.digests: list[bytes] = []
        self.contents: list[bytes] = []

    def _slot(self, digest: bytes, content: bytes | None) -> int:
        """Slot of ``content``, or the free slot where it belongs (always free if None)."""
        at = int.from_bytes(digest[:8], "big") % len(self.slots)
        while (group := self.slots[at]) >= 0 and (content is None or self.contents[group] != content):
            at = (at + 1) % len(self.slots)
        return at

    def group(self, digest: bytes, content: bytes) -> int | None:
        """Group number of ``content``; None when it is new and the table is full."""
        at = self._slot(digest, content)
        if self.slots[at] >= 0:
            return self.slots[at]
        if self.contents and self.used + len(content) > self.limit:
            return None
        self.slots[at] = len(self.contents)
        self.digests.append(digest)
        self.contents.append(content)
        self.used += len(content) + 200
        if 2 * len(self.contents) > len(self.slots):
            self.slots = [-1] * (4 * len(self.slots))
            for number, kept in enumerate(self.digests):
                self.slots[self._slot(kept, None)] = number
        return len(self.contents) - 1


Record = tuple[bytes, bytes, Copies]


def _read(path: str) -> Iterator[Record]:
    with open(path, "rb") as file:
        while file.peek(1):
            yield pickle.load(file)
    os.unlink(path)


def grace_groups(records: Iterator[Record], limit: int = TABLE_BYTES, depth: int = 0) -> Iterator[Record]:
    """One ``(digest, content, copies)`` record for each complete content, in bounded memory.

    Records that equal a content in the table join it at once, so a text repeated any
    number of times never has to be split. Once the table is full, records with other
    contents go to spill files by a fresh hash of their digest, and each file is
    grouped the same way. Every pass settles at least one content, so it ends.
    """
    table = ContentTable(limit)
    found: list[Copies] = []
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        files: dict[int, Any] = {}
        for digest, content, copies in records:
            group = table.group(digest, content)
            if group is None:
                bucket = hashlib.blake2b(digest, digest_size=1, salt=depth.to_bytes(8, "big")).digest()[0] % FANOUT
                if bucket not in files:
                    files[bucket] = open(os.path.join(folder, str(bucket)), "wb")
                pickle.dump((digest, content, copies), files[bucket])
            elif group == len(found):
                found.append(copies)
            else:
                best = min(found[group], copies, key=Copies.rank)
                found[group] = best._replace(count=found[group].count + copies.count)
        yield from zip(table.digests, table.contents, found, strict=True)
        del table, found
        for file in files.values():
            file.close()
            yield from grace_groups(_read(file.name), limit, depth + 1)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    drop = dict.fromkeys(map(ord, SPACE))
    for block in text_blocks(batches):
        for doc_id, text in zip(block["doc_id"].to_pylist(), block["text"].to_pylist(), strict=True):
            content = (text or "").translate(drop).encode()
            yield hashlib.sha256(content).digest(), content, Copies(1, len(text or ""), doc_id)


def _partial(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for block in text_blocks(batches, "content"):
        for row in block.to_pylist():
            yield row["digest"], row["content"], Copies(row["count"], row["chars"], row["doc_id"])


def _batched(records: Iterator[Record], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of at most 10,000 rows or about 8 MB of content."""
    held: list[dict] = []
    size = 0
    for digest, content, copies in records:
        held.append({"digest": digest, "content": content, **copies._asdict()})
        size += len(content)
        if len(held) >= 10_000 or size > 8 << 20:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group documents whose texts are identical once white space is deleted.

    Returns one row per row of ``docs``: ``keep_id`` (the longest original text of the
    group, then the smallest doc_id), ``group_size``, ``kept`` and the digest of the
    text without white space. Null and empty texts are one group. Rows that repeat a
    doc_id with the same text count singly and are kept or dropped together; a missing
    doc_id stays only if no other row has the text. An empty table gives an empty result.

    Every input partition first groups its own rows, so a text copied a billion times
    reaches the shuffle once per partition. Only distinct contents are shuffled.
    """
    ship_package(docs.sparkSession)
    schema = f"digest binary, content binary, count long, chars long, doc_id {id_type(docs)}"
    columns = pa.schema([("digest", pa.binary()), ("content", pa.binary()), ("count", pa.int64()),
                         ("chars", pa.int64()), ("doc_id", to_arrow_type(docs.schema["doc_id"].dataType))])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(grace_groups(_documents(batches), table_bytes), columns)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settled = ((digest, b"", copies) for digest, _, copies in grace_groups(_partial(batches), table_bytes))
        return _batched(settled, columns)

    groups = (
        docs.select("doc_id", "text").mapInArrow(within, schema)
        .repartition("digest").mapInArrow(across, schema)
        .select(F.lower(F.hex("digest")).alias("text_sha256"), F.col("doc_id").alias("keep_id"),
                F.col("count").alias("group_size"))
    )
    text = F.translate(F.coalesce("text", F.lit("")), SPACE, "")
    return (
        docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"))
        .join(groups, "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                "text_sha256")
    )


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate groups of every document below ``root``."""
    return exact_duplicates(read_table(spark, root, "documents"))
