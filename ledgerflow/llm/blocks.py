"""Run numpy or plain Python work over documents in memory-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import ship_package

#: Text bytes that one block of documents holds; a longer document is a block of its own.
BLOCK_BYTES = 4 << 20

#: Longest bitmap of hashed ids that is sent to every task, whatever the input.
BITMAP_BITS = 1 << 27

#: Odd multiplier of the rolling hashes, and the constants of the 64-bit finaliser.
ROLL = np.uint64(0x9E3779B97F4A7C15)
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each block holds about ``block_bytes`` of ``column``."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        block_of = (np.cumsum(sizes) - sizes) // block_bytes
        edges = [*np.flatnonzero(np.diff(block_of, prepend=-1)).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            yield batch.slice(start, end - start)


def map_blocks(docs: DataFrame, columns: list[str], schema: str,
               work: Callable[[pa.RecordBatch], dict[str, Any]], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Apply ``work`` to blocks of ``columns``; it returns the columns of ``schema``.

    Only the named columns reach Python, so other columns of ``docs`` never clash.
    """
    ship_package(docs.sparkSession)
    names = docs.sparkSession.createDataFrame([], schema).columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=block_bytes):
            made = work(block)
            yield pa.RecordBatch.from_arrays([pa.array(made[name]) for name in names], names)

    return docs.select(*columns).mapInArrow(run, schema)


def keep_rows(docs: DataFrame, verdict: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """Rows of ``docs``, with all their columns, for which ``verdict`` on a block is true."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield block.filter(pa.array(verdict(block)))

    return docs.mapInArrow(run, docs.schema)


def id_type(docs: DataFrame) -> str:
    """SQL type of ``doc_id``, to declare it in result schemas."""
    return docs.schema["doc_id"].dataType.simpleString()


def texts_of(block: pa.RecordBatch) -> list[bytes]:
    """UTF-8 bytes of every text; null counts as empty."""
    return block["text"].cast(pa.binary()).fill_null(b"").to_pylist()


def split_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words of a block as one object array, and the number of words of each text.

    Splitting bytes breaks exactly at space and the control characters 9 to 13.
    """
    split = [text.split() for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    words = np.empty(int(counts.sum()), dtype=object)
    words[:] = [word for row in split for word in row]
    return words, counts


def hash_words(words: np.ndarray) -> np.ndarray:
    """64-bit hash of every word, the same on every executor."""
    if not len(words):
        return np.zeros(0, np.uint64)
    codes, distinct = pd.factorize(words)
    return pd.util.hash_array(distinct, categorize=False)[codes]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX[0]
    values = (values ^ (values >> np.uint64(27))) * MIX[1]
    return values ^ (values >> np.uint64(31))


def sums_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one per word) over the words of each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def word_count(text: str) -> Column:
    """Number of words of a text column, counted inside Spark; null counts as empty."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def has_bit(marks: str, bit: Column) -> Column:
    """Whether ``bit`` is set in a bitmap column made by ``bitmap_construct_agg``."""
    byte = F.conv(F.hex(F.substring(marks, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
