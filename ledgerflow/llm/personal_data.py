"""Personal data: fixed patterns, and a conditional random field over word shapes."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.blocks import id_type, map_blocks, texts_of
from ledgerflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: The first word of a number or address has its kind as label, further words "more" of it.
LABELS = ("other", *KINDS, *(f"more {kind}" for kind in KINDS))
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTER = re.compile(r"[^\W\d_]")

# Each pattern takes a whole run of characters, with the rest of the match if there is
# one, so that long runs without a match are passed once.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Labelled examples for the word-shape model. All names, numbers and addresses are made
#: up; marked words carry their kind after a slash pair. A word continues the one before it
#: if that has the same kind, unless an exclamation mark begins another.
EXAMPLES = """
write to jo.doe@mail.example//email before noon .
her address is ann_lee@post.example//email , not the old one
contact: <m.roe@uni.example>//email or the desk
reach sam[at]shop.example//email for orders
send it to kim(at)post.example//email today
the host 10.20.30.40//ip did not answer
from 192.0.2.17:8080//ip to 198.51.100.9//ip in 30 ms
login from [203.0.113.5]//ip at 10:42
card 4000//card 1234//card 5678//card 9010//card was charged
paid with 4000-1234-5678-9010//card on 2024-03-01 .
number 4000123456789010//card expired in 2023
call +1//phone (555)//phone 010-4477//phone after six
call (555)//phone 010-4477//phone after six
phone: 555-010-4477//phone , room 12
tel +44//phone 20//phone 7946//phone 0018//phone please
ring +49-30-5550123//phone or write
fax 030/5550123//phone is gone
555-010-4477//phone 555-010-4478//phone! 555-010-4479//phone!
numbers 555-010-4477//phone 030/5550123//phone! and (555)//phone 010-4477//phone (555)//phone! 010-4478//phone
hosts 192.0.2.17//ip 198.51.100.9//ip! 10.20.30.40//ip! are down
cc ann_lee@post.example//email kim@mail.example//email! <m.roe@uni.example>//email! please
cards 4000123456789010//card 4000-1234-5678-9010//card! 4000//card! 1234//card 5678//card 9010//card
The meeting of 12 March 2024 had 350 people and 17 votes .
It cost 1,299.00 or 4.50 each , up 12% from 2019 .
Version 2.10.3 came out on 2024-01-05 at 10:42:07 .
order #48213377 of 3 boxes , 12 x 40 cm , is late
see pages 112-118 and chapter 4.2 of the book
key 9f86d081884c7d659a2feaa0c55ad015 and id a1b2c3d4 are not numbers of people
name@ is no address and @name is a handle
about 15000000 people live there , 3.5 per house
in 10 100 1000 steps the sum was 123 456 and then 99
One plain line of prose with nothing to find in it , at all .
and then they said that it was so , over and over again
""".strip().split("\n")


def labelled_examples() -> list[tuple[list[str], list[str]]]:
    examples = []
    for line in EXAMPLES:
        words, kinds = zip(*((word.split("//") + ["other"])[:2] for word in line.split()), strict=True)
        labels = [f"more {kind}" if kind in KINDS and kind == before.rstrip("!") else kind.rstrip("!")
                  for before, kind in zip(("other", *kinds), kinds, strict=False)]
        examples.append((list(words), labels))
    return examples


def shape_features(word: str) -> tuple[str, ...]:
    """Shape of a word with runs of letters and digits cut to one, number of digits, and its ends."""
    if word.isalpha():
        return ("shape x", "digits 0", "ends xx")
    marks = re.sub(r"[^\W\d_]+", "x", word)
    digits = sum(map(str.isdigit, word))
    shape = re.sub(r"\d+", "d", marks)
    size = next(name for least, name in ((17, "17+"), (13, "13"), (9, "9"), (7, "7"), (5, "5"), (0, str(digits))) if digits >= least)
    return (f"shape {shape[:20]}", f"digits {size}", f"ends {shape[0]}{shape[-1]}",
            f"mail {bool(re.search(r'@.*\.|[\[(]at[\])]', word))}", f"dots {min(shape.count('d.d'), 3)}")


class Field(NamedTuple):
    """Weights of a linear-chain conditional random field."""

    features: dict[str, np.ndarray]
    moves: np.ndarray
    default: np.ndarray

    def scores(self, word: str) -> np.ndarray:
        return sum((self.features[name] for name in shape_features(word) if name in self.features), self.default)


def train_field(examples: list[tuple[list[str], list[str]]], rounds: int = 200, rate: float = 0.3,
                ridge: float = 0.02) -> Field:
    """Maximise the likelihood of the labels by gradient steps on forward-backward sums."""
    names = sorted({name for words, _ in examples for word in words for name in shape_features(word)})
    place = {name: at for at, name in enumerate(names)}
    rows = []
    for words, labels in examples:
        active = np.zeros((len(words), len(names)))
        for at, word in enumerate(words):
            active[at, [place[name] for name in shape_features(word)]] = 1
        rows.append((active, np.eye(len(LABELS))[[LABELS.index(label) for label in labels]]))
    weights, moves = np.zeros((len(names), len(LABELS))), np.zeros((len(LABELS), len(LABELS)))
    for _ in range(rounds):
        slope, move_slope = -ridge * weights, -ridge * moves
        step = np.exp(moves)
        for active, truth in rows:
            local = np.exp(active @ weights)
            ahead, back = np.empty_like(local), np.ones_like(local)
            ahead[0] = local[0] / local[0].sum()
            for at in range(1, len(local)):
                ahead[at] = (ahead[at - 1] @ step) * local[at]
                ahead[at] /= ahead[at].sum()
            for at in range(len(local) - 2, -1, -1):
                back[at] = step @ (local[at + 1] * back[at + 1])
                back[at] /= back[at].sum()
            chance = ahead * back
            slope += active.T @ (truth - chance / chance.sum(1, keepdims=True))
            move_slope += truth[:-1].T @ truth[1:]
            for at in range(1, len(local)):
                joint = ahead[at - 1][:, None] * step * (local[at] * back[at])
                move_slope -= joint / joint.sum()
        weights += rate * slope / 4
        moves += rate * move_slope / 4
    return Field({name: weights[at] for name, at in place.items()}, moves, np.zeros(len(LABELS)))


def viterbi(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best label of every word; chains of ``lengths`` words lie one after the other in ``scores``."""
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    labels = np.zeros(len(scores), np.int8)
    if not len(scores):
        return labels
    longest = int(sizes[0])
    open_at = np.searchsorted(-sizes, -np.arange(longest), side="left")  # chains longer than each step
    came = np.zeros(scores.shape, np.int8)
    best = scores[starts[: open_at[0]]].copy()
    for step in range(1, longest):
        n = open_at[step]
        paths = best[:n, :, None] + moves
        came[starts[:n] + step] = paths.argmax(1)
        best[:n] = paths.max(1) + scores[starts[:n] + step]
    last = best.argmax(1).astype(np.int8)
    for step in range(longest - 1, -1, -1):
        n = open_at[step]
        labels[starts[:n] + step] = last[:n]
        if step:
            last[:n] = came[starts[:n] + step, last[:n]]
    return labels


def luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return sum(values[::2] + [2 * value - 9 * (value > 4) for value in values[1::2]]) % 10 == 0


def is_valid(kind: str, match: str) -> bool:
    """Whether a match has the numbers its kind needs."""
    digits = re.sub(r"[^0-9]", "", match)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in re.findall("[0-9]+", match)[:4])
    return (kind == "email" or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits)
            or kind == "phone" and 9 <= len(digits) <= 15)


Span = tuple[int, int, int]


def base_spans(text: str) -> list[Span]:
    """Valid pattern matches as ``(kind, start, end)``, by kind, then start."""
    found = [(0, m.start(), m.end()) for m in EMAIL.finditer(text) if m[1]] if "@" in text else []
    found += [(1, m.start(), m.end()) for m in IP.finditer(text) if m[1] and is_valid("ip", m[0])]
    found += [(2, m.start(), m.end()) for m in CARD.finditer(text) if len(m[0]) >= 13 and is_valid("card", m[0])]
    if "+" in text:
        found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if is_valid("phone", m[0])]
    return found


def labelled_spans(text: str, labels: np.ndarray) -> Iterator[Span]:
    """Labelled numbers and addresses, each within its line and without punctuation around it, if valid."""
    words = list(WORD.finditer(text))
    runs: list[list[int]] = []
    for at in np.flatnonzero(labels).tolist():
        more, kind = divmod(int(labels[at]) - 1, len(KINDS))
        if more and runs and runs[-1][::2] == [kind, at] and "\n" not in text[words[at - 1].end(): words[at].start()]:
            runs[-1][2] = at + 1
        else:
            runs.append([kind, at, at + 1])
    for kind, first, end in runs:
        start, stop = words[first].start(), words[end - 1].end()
        inner = re.search(r"[+(]?\w(?:.*\w)?", text[start:stop], re.S)
        if inner and is_valid(KINDS[kind], inner[0]) and (KINDS[kind] == "email" or not LETTER.search(inner[0])):
            yield kind, start + inner.start(), start + inner.end()


def clear_of(spans: Iterator[Span], taken: list[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``taken``."""
    by_start = sorted(span[1:] for span in taken)
    starts, reach = [start for start, _ in by_start], [0, *accumulate((end for _, end in by_start), max)]
    return [span for span in spans if reach[bisect_left(starts, span[2])] <= span[1]]


def write_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """Personal data of every whole text, as counts and code-point offsets.

    Pattern matches always stay (``n_<kind>`` and ``base_sha256`` are theirs). The field
    labels the words of every line; its spans are added where they touch no match.
    Null and empty texts have none; repeated rows are searched row by row; an empty
    table gives an empty result. Each text is searched where it lies, without a shuffle.
    """
    field = field or train_field(labelled_examples())

    def work(block: pa.RecordBatch) -> dict[str, Any]:
        raw = texts_of(block)
        lines = [[line.split() for line in text.split(b"\n")] for text in raw]
        lengths = np.fromiter((len(line) for text in lines for line in text), np.int64)
        words = np.empty(int(lengths.sum()), object)
        words[:] = [word for text in lines for line in text for word in line]
        codes, distinct = pd.factorize(words)
        scores = np.array([field.scores(word.decode()) for word in distinct], np.float32).reshape(-1, len(LABELS))
        labels = viterbi(scores[codes], lengths[lengths > 0], field.moves.astype(np.float32))
        ends = np.cumsum([sum(map(len, text)) for text in lines])
        base, spans = [], []
        for text, start, end in zip(raw, np.concatenate([[0], ends[:-1]]), ends, strict=True):
            text = text.decode()
            found = base_spans(text)
            base.append(found)
            own = labels[start:end]
            more = clear_of(labelled_spans(text, own), found) if own.any() else []
            spans.append(sorted(found + more))
        counts = {f"n_{kind}": [sum(span[0] == at for span in found) for found in base] for at, kind in enumerate(KINDS)}
        return {"doc_id": block["doc_id"], **counts,
                "base_sha256": [hashlib.sha256(write_spans(found).encode()).hexdigest() for found in base],
                "spans": [write_spans(found) for found in spans]}

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_blocks(docs, ["doc_id", "text"], f"doc_id {id_type(docs)}, {counts}, base_sha256 string, spans string", work)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document below ``root``."""
    return find_personal_data(read_table(spark, root, "documents"))
