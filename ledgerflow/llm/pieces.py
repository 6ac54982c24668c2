"""Subword encoding with seeded merge dropout, and lossless decoding."""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import ROLL, map_blocks, mix64
from ledgerflow.sources.tables import read_table

DROPOUT = 0.1
SEED = 20240101
#: Occurrences of words whose draws are looked up at once.
DRAWN_WORDS = 1 << 16
#: Text bytes encoded at once; merges need many times the memory of their text.
BLOCK_BYTES = 2 << 20
#: No piece crosses a new line, or a space that follows another character.
CHUNK = re.compile(r"\n| *[^ \n]+| +")
NEVER = np.int32(2**31 - 1)
#: Characters that one merge table holds; longer chunks have a table of their own.
TABLE_CELLS = 1 << 22


class PieceModel:
    """Merges and pieces of a BPE model file with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.size = model.get_piece_size()
        if size >= 1 << 15:
            raise ValueError(f"{path} has {size} pieces; pairs are keyed for fewer than {1 << 15}")
        names = [model.id_to_piece(at) for at in range(size)]
        plain = [at for at in range(size)
                 if not (model.is_control(at) or model.is_unknown(at) or model.is_byte(at) or model.is_unused(at))]
        ids = {names[at]: at for at in plain}
        self.bytes = [b""] * size
        for at in plain:
            self.bytes[at] = names[at].replace("▁", " ").encode()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32)
        for byte, at in enumerate(self.byte_ids):
            self.bytes[at] = bytes([byte])
        self.spelt = (np.frombuffer(b"".join(self.bytes), np.uint8), np.fromiter(map(len, self.bytes), np.int64, size))
        # A character that is no piece of its own is kept as size + code point until the end.
        self.chars = np.arange(0x110000, dtype=np.int32) + size
        for name, at in ids.items():
            if len(name) == 1:
                self.chars[ord(name)] = at
        self.chars[ord(" ")] = ids["▁"]
        self.chars[0x2581] = size + 0x2581
        by_score = sorted(plain, key=lambda at: -model.get_score(at))
        self.piece_of_rank = np.array(by_score, np.int32)
        pairs = {(ids[name[:cut]] << 15 | ids[name[cut:]]): rank
                 for rank, name in enumerate(names[at] for at in by_score)
                 for cut in range(1, len(name)) if name[:cut] in ids and name[cut:] in ids}
        self.pairs = np.array(sorted(pairs), np.int32)
        self.ranks = np.array([pairs[key] for key in self.pairs.tolist()], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Agenda rank of each candidate merge, NEVER if there is none, and the key of its draw."""
        keys = np.minimum(left, self.size) << 15 | np.minimum(right, self.size)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        ranks = np.where(self.pairs[at] == keys, self.ranks[at], NEVER)
        return ranks, (keys.astype(np.uint64) * ROLL + places.astype(np.uint64)) * ROLL

    def merge(self, chunks: list[str], draws: np.ndarray | None, dropout: float,
              met: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of chunks of like length, all in one array, and their number per chunk.

        Every round takes the best candidate off each chunk's agenda, leftmost first,
        joins its two pieces and enters the new candidates on either side. With ``draws``
        (one per chunk) candidates are skipped; without, ``met`` receives the chunk and
        the key of each.
        """
        def enter(rows: np.ndarray, places: np.ndarray, following: np.ndarray) -> None:
            ranks, keys = self.rank(pieces[rows, places], pieces[rows, following], places)
            if draws is None:
                met.append((rows[ranks < NEVER], keys[ranks < NEVER]))
            else:
                ranks[skipped(keys, draws[rows], dropout)] = NEVER
            agenda[rows, places] = ranks

        longest = max(map(len, chunks))
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        inside = np.arange(longest) < sizes[:, None]
        pieces = np.full(inside.shape, -1, np.int32)
        pieces[inside] = self.chars[np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)]
        after = np.tile(np.arange(1, longest + 1, dtype=np.int32), (len(chunks), 1))
        before = after - 2
        agenda = np.full(pieces.shape, NEVER, np.int32)
        rows, places = np.nonzero(inside[:, 1:])
        enter(rows, places, places + 1)
        rows = np.arange(len(chunks))
        while True:
            left = agenda[rows].argmin(1)
            best = agenda[rows, left]
            rows, left, best = (x[best < NEVER] for x in (rows, left, best))
            if not len(rows):
                break
            right = after[rows, left]
            pieces[rows, left], pieces[rows, right] = self.piece_of_rank[best], -1
            agenda[rows, left] = agenda[rows, right] = NEVER
            following, previous = after[rows, right], before[rows, left]
            after[rows, left] = following
            more = following < sizes[rows]
            before[rows[more], following[more]] = left[more]
            for at, first, second in ((more, left, following), (previous >= 0, previous, left)):
                enter(rows[at], first[at], second[at])
        kept = pieces >= 0
        return self.spell(pieces[kept], kept.sum(1))

    def spell(self, pieces: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their UTF-8 bytes."""
        if not (pieces >= self.size).any():
            return pieces, counts
        spelt = [self.byte_ids[list(chr(piece - self.size).encode())] if piece >= self.size else [piece]
                 for piece in pieces.tolist()]
        lengths = np.fromiter(map(len, spelt), np.int64, len(spelt))
        total = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(counts)
        return np.fromiter(chain.from_iterable(spelt), np.int32, int(total[-1])), total[ends] - total[ends - counts]

    def segment(self, chunks: np.ndarray, draws: np.ndarray | None, dropout: float,
                met: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of any chunks in order, and their number per chunk; merged in groups of like length."""
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        order = np.argsort(sizes, kind="stable")
        made, counts, start = [], [], 0
        while start < len(order):
            size = sizes[order[start]]
            end = min(start + max(1, TABLE_CELLS // int(2 * size)), int(np.searchsorted(sizes[order], size * 5 // 4, "right")))
            group = order[start:end]
            own: list[tuple[np.ndarray, np.ndarray]] = []
            pieces, number = self.merge(chunks[group].tolist(), None if draws is None else draws[group], dropout, own)
            met.extend((group[rows], keys) for rows, keys in own)
            made.append(pieces)
            counts.append(number)
            start = end
        pieces, number = np.concatenate(made), np.concatenate(counts)
        return gather(pieces, number, np.argsort(order)), number[np.argsort(order)]

    def encode(self, texts: list[str], keys: np.ndarray, dropout: float = DROPOUT) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of every text, and their number per text. ``keys`` (one per text) fix the draws.

        Each distinct word is cut once without dropout. That cut holds wherever the draws
        skip none of the merges it met; every other occurrence is cut by its own draws.
        """
        split = [CHUNK.findall(f" {text}") if text else [] for text in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        if not counts.sum():
            return np.zeros(0, np.int32), counts
        chunks = np.fromiter(chain.from_iterable(split), object, int(counts.sum()))
        del split
        codes, distinct = pd.factorize(chunks)
        # One object per distinct word is enough.
        chunks = distinct[codes]
        met: list[tuple[np.ndarray, np.ndarray]] = []
        pieces, number = self.segment(distinct, None, 0, met)
        again = codes
        if dropout:
            places = np.arange(len(chunks)) - np.repeat(np.cumsum(counts) - counts, counts)
            draws = mix64(np.repeat(keys.astype(np.uint64), counts) + places.astype(np.uint64) * ROLL)
            redo = np.flatnonzero(self.changed(codes, len(distinct), met, draws, dropout))
            if len(redo):
                more, more_number = self.segment(chunks[redo], draws[redo], dropout, [])
                again = codes.copy()
                again[redo] = len(distinct) + np.arange(len(redo))
                pieces, number = np.concatenate([pieces, more]), np.concatenate([number, more_number])
        total = np.concatenate([[0], np.cumsum(number[again])])
        ends = np.cumsum(counts)
        return gather(pieces, number, again), total[ends] - total[ends - counts]

    def changed(self, codes: np.ndarray, words: int, met: list[tuple[np.ndarray, np.ndarray]], draws: np.ndarray,
                dropout: float) -> np.ndarray:
        """Whether the draws of each occurrence skip a merge that its word met when cut without dropout."""
        owners, merges = (np.concatenate(side) for side in zip(*met, strict=True))
        merges, candidates = merges[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=words)
        found = np.zeros(len(codes), bool)
        for start in range(0, len(codes), DRAWN_WORDS):
            own = codes[start: start + DRAWN_WORDS]
            occurrence = np.repeat(np.arange(start, start + len(own)), candidates[own])
            found[occurrence[skipped(gather(merges, candidates, own), draws[occurrence], dropout)]] = True
        return found

    def decode(self, pieces: np.ndarray) -> str:
        """The text that was encoded, without the space that encoding puts in front."""
        return gather(*self.spelt, pieces)[1:].tobytes().decode() if len(pieces) else ""


def skipped(merges: np.ndarray, draws: np.ndarray, dropout: float) -> np.ndarray:
    """Whether each candidate merge is left out, by a hash of its key and its word's draw."""
    return mix64(merges + draws) >> np.uint64(11) < np.uint64(dropout * 2**53)


def gather(values: np.ndarray, counts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Concatenate the runs of ``values`` (``counts`` long each) in ``order``."""
    starts, chosen = (np.cumsum(counts) - counts)[order], counts[order]
    return values[np.repeat(starts - (np.cumsum(chosen) - chosen), chosen) + np.arange(int(chosen.sum()))]


@cache
def load_model(path: str) -> PieceModel:
    """The model of ``path``, read once by each Python worker."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """Piece ids of every whole text, with merges dropped at random but reproducibly.

    Each candidate merge is skipped with probability ``dropout`` by a hash of the seed,
    the document, the place of the word and the merge itself, so one word is cut in
    different ways while reruns agree. Returns ``doc_id, source, n_pieces, pieces`` and
    ``lossless`` (decoding gave back the text). Null and empty texts have no pieces;
    repeated rows get equal pieces; an empty table gives an empty result. Texts are
    encoded where they lie, without a shuffle. The model file must exist on every executor.
    """
    def work(block: pa.RecordBatch) -> dict[str, Any]:
        model = load_model(model_path)
        texts = [text or "" for text in block["text"].to_pylist()]
        pieces, counts = model.encode(texts, block["key"].to_numpy(), dropout)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        equal = [model.decode(pieces[start:end]) == text
                 for text, start, end in zip(texts, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        return {"doc_id": block["doc_id"], "source": block["source"], "n_pieces": counts,
                "pieces": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pieces, pa.int32())),
                "lossless": equal}

    kinds = dict(docs.select("doc_id", "source").dtypes)
    schema = (f"doc_id {kinds['doc_id']}, source {kinds['source']}, n_pieces long, pieces array<int>, lossless boolean")
    keyed = docs.select("doc_id", "source", "text", F.xxhash64(F.lit(seed), "doc_id").alias("key"))
    return map_blocks(keyed, ["doc_id", "source", "text", "key"], schema, work, BLOCK_BYTES)


def model_file(folder: str | None = None) -> str:
    """The 32,000-piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document below ``root``."""
    return encode_pieces(read_table(spark, root, "documents"), model_file())
