"""Quality rules: how much of a document is inside repeated lines and word n-grams."""

from __future__ import annotations

from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.blocks import ROLL, hash_words, id_type, map_blocks, mix64, split_words, sums_per_text, texts_of
from ledgerflow.sources.tables import read_table

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
BASE_WINDOW = 8
BASE_REPEAT_PERCENT = 30
#: Largest share of word characters that may lie in repeated n-grams, by n, and in repeated lines.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_LINE_SHARE = 0.20


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` values, from one running sum of powers."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(len(values), ROLL, np.uint64))
    inverse = np.uint64(pow(int(ROLL), -1, 1 << 64))
    back = np.cumprod(np.full(len(values), inverse, np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers, dtype=np.uint64)])
    return (total[length:] - total[:-length]) * back[: len(values) - length + 1]


def in_repeats(values: np.ndarray, text_of: np.ndarray, length: int) -> np.ndarray:
    """Whether each word lies in a ``length``-word window that its own text holds twice or more."""
    covered = np.zeros(len(values) + 1, np.int64)
    if len(values) < length:
        return covered[:-1] > 0
    whole = text_of[length - 1:] == text_of[: len(values) - length + 1]
    starts = np.flatnonzero(whole)
    keys = mix64(window_hashes(values, length)[starts]) + mix64(text_of[starts].astype(np.uint64) + ROLL)
    codes, distinct = pd.factorize(keys)
    again = starts[np.bincount(codes, minlength=len(distinct))[codes] > 1]
    covered[again] += 1
    covered[again + length] -= 1
    return np.cumsum(covered)[:-1] > 0


def line_repeats(text: str) -> tuple[int, int]:
    """Number of lines with a word that equal an earlier line, and their characters in words."""
    seen: set[str] = set()
    count = chars = 0
    for line in text.split("\n"):
        if line in seen:
            count += 1
            chars += word_chars(line)
        elif line.strip(SPACE):
            seen.add(line)
    return count, chars


def word_chars(text: str) -> int:
    return len(text) - sum(map(text.count, SPACE))


def measure(block: pa.RecordBatch) -> dict[str, Any]:
    raw = texts_of(block)
    texts = [text.decode() for text in raw]
    words, n_words = split_words(raw)
    lengths = np.fromiter((len(word.decode()) for word in words), np.int64, len(words))
    values, text_of = hash_words(words), np.repeat(np.arange(len(raw)), n_words)
    chars = sums_per_text(lengths, n_words)
    repeats = sums_per_text(in_repeats(values, text_of, BASE_WINDOW), n_words)
    lines = np.array([line_repeats(text) for text in texts], np.int64).reshape(-1, 2)
    shares = {n: sums_per_text(lengths * in_repeats(values, text_of, n), n_words) / np.maximum(chars, 1)
              for n in MAX_NGRAM_SHARE}
    line_share = lines[:, 1] / np.maximum(chars, 1)
    failed = (n_words < MIN_WORDS) | (100 * repeats > BASE_REPEAT_PERCENT * n_words)
    repetitive = line_share > MAX_LINE_SHARE
    for n, most in MAX_NGRAM_SHARE.items():
        repetitive |= shares[n] > most
    return {
        "doc_id": block["doc_id"], "n_words": n_words, "word_chars": chars,
        "n_symbols": np.array([sum(map(text.count, SYMBOLS)) for text in texts], np.int64),
        "n_dup_lines": lines[:, 0], "n_repeat_words": repeats, "base_failed": failed,
        "kept": ~failed & ~repetitive, "dup_line_share": line_share,
        **{f"dup_{n}gram_share": share for n, share in shares.items()},
    }


def repetition_quality(docs: DataFrame) -> DataFrame:
    """One row per document with its repetition measures and whether it is kept.

    Words are runs without space or the control characters 9 to 13. A document fails
    outright below 20 words, or when over 30 % of its words lie in 8-word windows that
    it repeats. It is also rejected when repeated lines or repeated n-grams of 5 to 10
    words hold more of its characters than the shares above. Null and empty texts have
    no words and fail; repeated rows are judged row by row; an empty table gives an
    empty result. Each document is read once, where it lies, without a shuffle.
    """
    shares = ", ".join(f"dup_{n}gram_share double" for n in MAX_NGRAM_SHARE)
    schema = (f"doc_id {id_type(docs)}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              f"n_repeat_words long, base_failed boolean, kept boolean, dup_line_share double, {shares}")
    return map_blocks(docs, ["doc_id", "text"], schema, measure)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict of every document below ``root``."""
    return repetition_quality(read_table(spark, root, "documents"))
