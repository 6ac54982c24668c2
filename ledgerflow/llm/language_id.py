"""Language identification: logistic regression over TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import id_type, map_blocks, text_blocks
from ledgerflow.session import ship_package
from ledgerflow.sources.tables import read_table

LENGTHS = (1, 2, 3)
BITS = 15
#: Labelled documents per language that the classifier is fitted on, and passes over them.
SAMPLE_PER_LANGUAGE = 800
EPOCHS = 4
#: Relative frequencies are small; this brings features to the order of 1.
SCALE = 10.0
UNKNOWN = "und"


def gram_codes(text: str) -> np.ndarray:
    """Hashed n-grams of the lower-cased text, one code per position and length."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    made, rolled = [], np.zeros(len(chars), np.uint32)
    for length in range(1, max(LENGTHS) + 1):
        size = max(0, len(chars) - length + 1)
        rolled = rolled[:size] * np.uint32(0x01000193) + chars[length - 1:] + np.uint32(length)
        made.append((rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.concatenate(made)


class Model(NamedTuple):
    """Languages, a score table per n-gram code (weight times idf), biases and temperature."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, text: str) -> np.ndarray:
        codes = gram_codes(text)
        counts = np.bincount(codes, minlength=1 << BITS).astype(np.float32)
        return (counts @ self.table / len(codes) + self.bias) / self.temperature

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        chances = softmax(self.scores(text))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit(texts: list[str], languages: list[str], idf: np.ndarray, epochs: int = EPOCHS, rate: float = 0.5,
        lasso: float = 1e-3, ridge: float = 1e-3, seed: int = 1) -> Model:
    """Follow-the-regularised-leader with elastic net, then a temperature on held-out rows.

    Every fifth row is kept for the temperature, which is the one that gives the
    languages of those rows the highest likelihood.
    """
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0), 1.0)
    truth = np.array([names.index(name) for name in languages])
    rows = []
    for text in texts:
        codes, counts = np.unique(gram_codes(text), return_counts=True)
        rows.append((codes, counts / counts.sum() * idf[codes] * SCALE))
    order = np.random.default_rng(seed).permutation(len(rows))
    tuning = order[::5] if len(order) >= 10 else order
    training = np.setdiff1d(order, tuning) if len(order) >= 10 else order
    pull, squares = np.zeros((1 << BITS, len(names))), np.zeros((1 << BITS, len(names)))
    bias = np.zeros(len(names))

    def weights(codes: np.ndarray) -> np.ndarray:
        z, n = pull[codes], squares[codes]
        return np.where(np.abs(z) <= lasso, 0, -(z - np.sign(z) * lasso) / ((1 + np.sqrt(n)) / rate + ridge))

    for epoch in range(epochs):
        for row in np.random.default_rng(seed + epoch).permutation(training):
            codes, values = rows[row]
            had = weights(codes)
            error = softmax(values @ had + bias)
            error[truth[row]] -= 1
            slope = values[:, None] * error
            step = (np.sqrt(squares[codes] + slope**2) - np.sqrt(squares[codes])) / rate
            pull[codes] += slope - step * had
            squares[codes] += slope**2
            bias -= 0.01 * error
    table = weights(np.arange(1 << BITS))
    scores = np.array([values @ table[codes] + bias for codes, values in (rows[row] for row in tuning)])
    choices = np.geomspace(0.05, 20, 60)
    losses = [-np.log(softmax(scores / t)[np.arange(len(tuning)), truth[tuning]] + 1e-12).mean() for t in choices]
    return Model(names, (table * idf[:, None] * SCALE).astype(np.float32), bias, float(choices[int(np.argmin(losses))]))


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Number of texts that hold each n-gram code, over all of ``docs``; the last entry counts texts."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((1 << BITS) + 1, np.int64)
        for block in text_blocks(batches):
            for text in block["text"].to_pylist():
                held = np.zeros((1 << BITS) + 1, bool)
                held[gram_codes(text)] = held[-1] = True
                found += held
        codes = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(found[codes])], ["code", "texts"])

    rows = docs.select("text").mapInArrow(count, "code long, texts long").groupBy("code").agg(F.sum("texts").alias("texts"))
    total = np.zeros((1 << BITS) + 1)
    for code, texts in rows.collect():
        total[code] = texts
    return total


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Fit on the ``per_language`` documents of each language with the smallest hash.

    ``labelled`` has ``text`` and ``lang``; rows without either are ignored. N-gram
    document frequencies come from all of its rows, only the fit from the sample.
    """
    usable = labelled.select("text", "lang").filter("text is not null and lang is not null")
    found = document_frequencies(usable)
    idf = np.log((1 + found[-1]) / (1 + found[:-1])) + 1
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    hashed = usable.withColumn("hash", F.xxhash64("text"))
    chosen = hashed.select("lang", "hash").distinct().withColumn("place", place).filter(F.col("place") <= per_language)
    sample = (
        hashed.join(F.broadcast(chosen.drop("place")), ["lang", "hash"])
        .groupBy("lang", "hash").agg(F.first("text").alias("text")).orderBy("lang", "hash").collect()
    )
    return fit([row.text for row in sample], [row.lang for row in sample], idf)


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Language and calibrated probability of every whole text.

    Null texts and texts without a letter get ``und`` and 0, and so does every text if
    the model was fitted on no rows. Repeated rows are judged row by row; an empty
    table gives an empty result. The model is of fixed size and travels with the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(block: pa.RecordBatch) -> dict[str, Any]:
        found = [shared.value.predict(text) for text in block["text"].to_pylist()]
        return {"doc_id": block["doc_id"], "lang_pred": pa.array([name for name, _ in found], pa.string()),
                "score": pa.array([chance for _, chance in found], pa.float64())}

    return map_blocks(docs, ["doc_id", "text"], f"doc_id {id_type(docs)}, lang_pred string, score double", work)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document below ``root``, learnt from the two thirds not held out."""
    docs = read_table(spark, root, "documents")
    found = identify_languages(docs, train(docs.filter(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
