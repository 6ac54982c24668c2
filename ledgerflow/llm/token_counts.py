"""Token counts of documents without materialising token ids."""

from __future__ import annotations

import os
from functools import cache
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.blocks import id_type, map_blocks, split_words, sums_per_text, texts_of
from ledgerflow.sources.tables import read_table

CONTEXT_TOKENS = 2048
#: Distinct pre-tokens whose piece counts one Python worker remembers between blocks.
REMEMBERED = 1_000_000


@cache
def _counter(path: str):
    """Piece counts of pre-tokens, each counted once while it is remembered."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    known: dict[bytes, int] = {}

    def count(words: np.ndarray) -> np.ndarray:
        new = [word for word in words if word not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(words)
        pieces = tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
        known.update(zip(new, map(len, pieces), strict=True))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it exceeds ``limit`` tokens.

    The tokenizer must drop white space, so that no token crosses it. Each block of
    documents becomes a frequency table of its pre-tokens (runs without ASCII white
    space); pieces are counted once per distinct pre-token and joined back to the
    frequencies by code. Null and empty texts have no tokens; repeated rows are
    counted row by row. ``tokenizer_path`` must exist on every executor.
    """

    def work(block: pa.RecordBatch) -> dict[str, Any]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        raw = texts_of(block)
        words, counts = split_words(raw)
        codes, distinct = pd.factorize(words)
        tokens = sums_per_text(_counter(tokenizer_path)(distinct)[codes], counts)
        return {"doc_id": block["doc_id"], "n_bytes": np.fromiter(map(len, raw), np.int64, len(raw)),
                "n_tokens": tokens, "over_limit": tokens > limit}

    schema = f"doc_id {id_type(docs)}, n_bytes long, n_tokens long, over_limit boolean"
    return map_blocks(docs, ["doc_id", "text"], schema, work)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document below ``root`` under the lower-casing word vocabulary."""
    return count_tokens(read_table(spark, root, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
