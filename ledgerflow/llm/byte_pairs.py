"""Byte-level BPE encoding with a segment tree over the bytes of each word, and decoding."""

from __future__ import annotations

import base64
import hashlib
import os
from functools import cache
from itertools import chain
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.blocks import id_type, map_blocks
from ledgerflow.llm.pieces import gather
from ledgerflow.sources.tables import read_table

#: Contractions, words, numbers and signs with a space in front, and white space.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words up to this many bytes are merged together, with one tree per row of a table.
SHORT_WORD = 64
#: Tree nodes that one table holds.
TABLE_NODES = 1 << 21
NEVER = 1 << 62


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: the pair of least rank is merged first, the leftmost of equals.

    Leaf ``at`` of the tree holds the rank of the pair that begins at byte ``at``, and
    every inner node the least below it, so the root names the next merge. A merge
    changes the pairs of its two neighbours and ends one pair: three updates, each as
    long as the tree is high.
    """
    length = len(word)
    size = 1 << (length - 1).bit_length()
    tree = [NEVER] * (2 * size)
    after, before = list(range(1, length + 1)), list(range(-1, length - 1))

    def pair(at: int) -> int:
        following = after[at]
        rank = ranks.get(word[at: after[following]]) if following < length else None
        return NEVER if rank is None else rank * size + at

    def update(at: int, value: int) -> None:
        node = at + size
        tree[node] = value
        while node > 1:
            node >>= 1
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

    tree[size: size + length] = map(pair, range(length))
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < NEVER:
        left = tree[1] % size
        right = after[left]
        following = after[left] = after[right]
        if following < length:
            before[following] = left
        update(right, NEVER)
        update(left, pair(left))
        if left:
            update(before[left], pair(before[left]))
    tokens, at = [], 0
    while at < length:
        tokens.append(ranks[word[at: after[at]]])
        at = after[at]
    return tokens


def flat(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``values`` in one array, and the length of each."""
    return np.frombuffer(b"".join(values), np.uint8), np.fromiter(map(len, values), np.int64, len(values))


class RankedVocabulary:
    """A vocabulary file of base64 tokens and their ranks, which are the token ids."""

    def __init__(self, path: str):
        import regex

        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.tokens = flat(tokens)
        self.numbers = flat([b"%d " % at for at in range(len(tokens))])
        self.split = regex.compile(WORD).findall
        self.byte_ids = np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int64)
        pairs = {self.ranks[token[:cut]] * len(tokens) + self.ranks[token[cut:]]: rank
                 for token, rank in self.ranks.items() for cut in range(1, len(token))
                 if token[:cut] in self.ranks and token[cut:] in self.ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[key] for key in self.pairs.tolist()], np.int64)

    def merge_table(self, words: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words of at most ``size`` bytes (a power of 2), and their number per word.

        The same merges as in ``merge_word``, one of every word at a time. The rank of a
        pair is the id of the token it makes.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        inside = np.arange(size) < lengths[:, None]
        tokens = np.full(inside.shape, -1, np.int64)
        tokens[inside] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.arange(1, size + 1), (len(words), 1))
        before = after - 2
        tree = np.full((len(words), 2 * size), NEVER, np.int64)

        def enter(rows: np.ndarray, at: np.ndarray) -> None:
            following = after[rows, at]
            open_end = following == lengths[rows]
            keys = tokens[rows, at] * len(self.numbers[1]) + tokens[rows, np.where(open_end, 0, following)]
            found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            known = (self.pairs[found] == keys) & ~open_end
            tree[rows, size + at] = np.where(known, self.merged[found] * size + at, NEVER)

        def climb(rows: np.ndarray, at: np.ndarray) -> None:
            node = at + size
            for _ in range(size.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        enter(*np.nonzero(inside))
        half = size
        while half > 1:
            half //= 2
            tree[:, half: 2 * half] = np.minimum(tree[:, 2 * half: 4 * half: 2], tree[:, 2 * half + 1: 4 * half: 2])
        rows = np.arange(len(words))
        while len(rows := rows[tree[rows, 1] < NEVER]):
            token, left = np.divmod(tree[rows, 1], size)
            right = after[rows, left]
            following = after[rows, left] = after[rows, right]
            tokens[rows, left], tokens[rows, right] = token, -1
            more = following < lengths[rows]
            before[rows[more], following[more]] = left[more]
            previous = before[rows, left]
            behind = previous >= 0
            tree[rows, size + right] = NEVER
            enter(rows, left)
            enter(rows[behind], previous[behind])
            for some, at in ((rows, right), (rows, left), (rows[behind], previous[behind])):
                climb(some, at)
        return tokens[tokens >= 0], (tokens >= 0).sum(1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of any words in order, and their number per word. A word that is a token stays whole."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        whole = np.fromiter((self.ranks.get(word, -1) for word in words), np.int64, len(words))
        kept = np.flatnonzero(whole >= 0)
        parts = [(kept, whole[kept], np.ones(len(kept), np.int64))]
        size = 2
        while size <= SHORT_WORD:
            group = np.flatnonzero((whole < 0) & (lengths > size // 2) & (lengths <= size))
            for start in range(0, len(group), TABLE_NODES // size):
                part = group[start: start + TABLE_NODES // size]
                parts.append((part, *self.merge_table([words[at] for at in part], size)))
            size *= 2
        for at in np.flatnonzero((whole < 0) & (lengths > SHORT_WORD)):
            ids = merge_word(words[at], self.ranks)
            parts.append((np.array([at]), np.array(ids), np.array([len(ids)])))
        order, made, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
        back = np.argsort(order)
        return gather(made.astype(np.int32), counts, back), counts[back]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of every text, and their number per text; each distinct word is merged once."""
        split = [self.split(text) for text in texts]
        words = np.empty(sum(map(len, split)), object)
        words[:] = list(chain.from_iterable(split))
        codes, distinct = pd.factorize(words)
        ids, sizes = self.merge([word.encode() for word in distinct])
        total = np.concatenate([[0], np.cumsum(sizes[codes])])
        ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
        return gather(ids, sizes, codes), np.diff(total[ends], prepend=0)


def digests(values: np.ndarray, sizes: np.ndarray, counts: np.ndarray, ids: np.ndarray, cut: int = 0) -> list[str]:
    """SHA-256 of each text's spelt-out ids: ``values`` holds one spelling per id, ``sizes`` long.

    The last ``cut`` bytes of a text are left out.
    """
    ends = np.concatenate([[0], np.cumsum(counts)])
    made = []
    for start, end in zip(ends, ends[1:], strict=False):
        spelt = gather(values, sizes, ids[start:end]) if end > start else values[:0]
        made.append(hashlib.sha256(spelt[: len(spelt) - cut] if len(spelt) else spelt).hexdigest())
    return made


@cache
def load_vocabulary(path: str) -> RankedVocabulary:
    """The vocabulary of ``path``, read once by each Python worker."""
    return RankedVocabulary(path)


def encode_bytes(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text as byte-level BPE tokens, and decode the ids again.

    Returns ``doc_id, n_tokens, ids`` (the token ids), ``ids_sha256`` of the decimal ids
    joined by one space, and ``decoded_sha256`` of the bytes that the ids stand for. No
    special tokens are added or recognised. Null and empty texts have no tokens;
    repeated rows are encoded row by row; an empty table gives an empty result; other
    columns never clash, as only ``doc_id`` and ``text`` are read. A very long text is a
    block of its own, and a very long word costs its length times the logarithm of it.
    The file must exist on every executor.
    """
    def work(block: pa.RecordBatch) -> dict[str, Any]:
        vocabulary = load_vocabulary(ranks_path)
        ids, counts = vocabulary.encode([text or "" for text in block["text"].to_pylist()])
        offsets = np.concatenate([[0], np.cumsum(counts)])
        return {"doc_id": block["doc_id"], "n_tokens": counts,
                "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                "ids_sha256": digests(*vocabulary.numbers, counts, ids, cut=1),
                "decoded_sha256": digests(*vocabulary.tokens, counts, ids)}

    schema = f"doc_id {id_type(docs)}, n_tokens long, ids array<int>, ids_sha256 string, decoded_sha256 string"
    return map_blocks(docs, ["doc_id", "text"], schema, work)


def byte_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document below ``root``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_bytes(read_table(spark, root, "documents"), path).drop("ids")
