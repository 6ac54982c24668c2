"""Text operators on small rows made here, against brute force, round trips and held-out rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest

from ledgerflow.llm import exact_dedup, language_id, mixing, near_dedup, personal_data, pieces, repetition, secret_scan
from ledgerflow.llm.token_counts import count_tokens
from ledgerflow.llm.url_lists import filter_captures

SCHEMA = "doc_id long, text string, lang string, source string, digest string, part int, node long, region long"


def words(count: int, seed: int, syllables: str = "ba ce di fo gu ha je ki lo mu") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=3)) for _ in range(count))


# Made-up texts: empty, missing, repeated and very long ones, and near copies.
BASE = words(120, 1)
TEXTS = [None, "", " \t\n", "one", "Two words", BASE, BASE, f"  {BASE}\n", BASE.replace(" ", "  ", 3),
         " ".join(BASE.split()[:-3] + ["new", "last", "words"]), BASE.upper(), words(20_000, 2), words(120, 3),
         "x" * 50_000, "same line here\n" * 30, "naïve café ▁ 日本語 \U0001F600 <|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(at, text, "xx", None if at % 5 == 0 else f"s{at % 3}", "clash", 1, 2, 3) for at, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_every_operator_accepts_an_empty_table(no_docs, tmp_path):
    model = language_id.train(no_docs)
    for result in (repetition.repetition_quality(no_docs), exact_dedup.exact_duplicates(no_docs),
                   near_dedup.near_duplicates(no_docs), mixing.mix_sources(no_docs),
                   personal_data.find_personal_data(no_docs), language_id.identify_languages(no_docs, model),
                   secret_scan.find_secrets(no_docs, f"{tmp_path}/ledger"), pieces.encode_pieces(no_docs, pieces.model_file())):
        assert result.count() == 0


def test_repeated_words_match_a_window_by_window_count(docs):
    found = by_id(repetition.repetition_quality(docs))
    assert len(found) == len(TEXTS) + 1
    for at, text in enumerate(TEXTS):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows: dict[tuple, list[int]] = {}
        for start in range(len(own) - 7):
            windows.setdefault(tuple(own[start: start + 8]), []).append(start)
        repeated = {start + step for starts in windows.values() if len(starts) > 1 for start in starts for step in range(8)}
        row = found[at]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
        assert row.base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))
    assert found[14].n_dup_lines == 29 and found[5].kept and not found[14].kept


def test_exact_duplicates_match_a_dictionary(docs):
    rows = exact_dedup.exact_duplicates(docs, table_bytes=1_000).collect()
    groups: dict[str, list[tuple]] = {}
    for doc_id, text in [*enumerate(TEXTS), (6, TEXTS[6]), (None, "no id")]:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    want = {hashlib.sha256(text.encode()).hexdigest(): (min(group)[1], len(group)) for text, group in groups.items()}
    assert len(rows) == len(TEXTS) + 2
    assert all((row.keep_id, row.group_size) == want[row.text_sha256] for row in rows)
    assert all(row.kept == (row.keep_id == row.doc_id) for row in rows)


def test_a_full_table_spills_and_still_groups_everything():
    texts = [f"text {at % 700}".encode() * 5 for at in range(3_000)]
    records = ((hashlib.sha256(text).digest(), text, exact_dedup.Copies(1, 1, at)) for at, text in enumerate(texts))
    found = {text: copies for _, text, copies in exact_dedup.grace_groups(records, limit=4_000)}
    assert {text: copies.count for text, copies in found.items()} == {text: texts.count(text) for text in set(texts)}
    assert all(texts.index(text) == copies.doc_id for text, copies in found.items())


def shingles(text: str | None, length: int) -> set[tuple]:
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[at: at + length]) for at in range(max(1, len(own) - length + 1))} if own else set()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    texts = [*TEXTS, *(words(rng.choice((4, 30, 200)), seed) for seed in range(100, 130))]
    for _ in range(120):  # copies with a few changed words, also of copies
        own = (texts[rng.choice((5, 12, -1, -2))] or "").split()
        for at in rng.sample(range(len(own)), min(len(own), rng.randrange(1, 6))):
            own[at] = f"new{rng.randrange(50)}"
        texts.append(" ".join(own))
    sets = [shingles(text, 3) for text in texts]
    parent = list(range(len(texts)))

    def root(at: int) -> int:
        return at if parent[at] == at else root(parent[at])

    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            first, second = sorted((root(a), root(b)))
            parent[second] = first
    docs = spark.createDataFrame([*enumerate(texts), (None, BASE)], "doc_id long, text string")
    found = by_id(near_dedup.near_duplicates(docs, words=3, percent=85))
    assert [found[at].n_shingles for at in range(len(texts))] == list(map(len, sets))
    assert [found[at].component_id for at in range(len(texts))] == [root(at) for at in range(len(texts))]
    assert found[None].kept and found[None].component_id is None


def test_near_duplicates_find_partners_across_a_crowded_template(spark):
    count, form = 800, words(110, 50).split()
    texts = []
    for copy in range(2):  # made-up forms: 80 % alike, and each 89 % like its partner, ``count`` rows further on
        for at in range(count):
            own = list(form)
            for field in range(4):
                own[20 + 20 * field] = f"fill{at}x{field}" + f"copy{copy}" * (field < 2)
            texts.append(" ".join(own))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = by_id(near_dedup.near_duplicates(docs, words=3, percent=85))
    assert [found[at].component_id for at in range(2 * count)] == [*range(count), *range(count)]


def test_mix_meets_targets_and_repeats(spark):
    rows = [(at, words(1 + at * 7 % 50, at), None if at % 10 == 9 else f"s{at % 10 % 4}") for at in range(5_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    total = sum(row.size for row in found)
    sources = {row.source: (row.source_size, row.target) for row in found}
    assert sum(target for _, target in sources.values()) == pytest.approx(total)
    for source, (size, target) in sources.items():
        taken = sum(row.taken for row in found if row.source == source)
        assert target <= 3 * size + 1e-6 and abs(taken - target) <= 3 * 50
    assert all(0 <= row.taken <= 3 * row.size for row in found)


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = by_id(count_tokens(docs, path))
    for at, text in enumerate(TEXTS):
        assert found[at].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[at].n_bytes == len((text or "").encode())


def test_pieces_decode_to_the_text_and_equal_the_library_without_dropout(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_file())
    model = pieces.load_model(pieces.model_file())
    texts = [text or "" for text in TEXTS if "▁" not in (text or "")]
    plain, counts = model.encode(texts, np.arange(len(texts)), dropout=0)
    assert [part.tolist() for part in np.split(plain, np.cumsum(counts)[:-1])] == library.encode(texts)
    dropped = pieces.encode_pieces(docs, pieces.model_file()).collect()
    assert all(row.lossless for row in dropped)
    assert by_id(docs.sparkSession.createDataFrame(dropped))[5].pieces != library.encode(BASE)
    assert sorted(map(str, dropped)) == sorted(map(str, pieces.encode_pieces(docs, pieces.model_file()).collect()))


def test_every_occurrence_of_a_word_has_its_own_dropout():
    model = pieces.load_model(pieces.model_file())

    def cuts(text: str, size: int, key: int) -> list[tuple]:
        cut = model.encode([text], np.array([key]))[0].tolist()
        found, start, held = [], 0, b""
        for at, piece in enumerate(cut):
            held += model.bytes[piece]
            if len(held) == size:
                found.append(tuple(cut[start: at + 1]))
                start, held = at + 1, b""
        return found

    long = cuts("\n".join(["international"] * 3_000), 14, 1)
    assert len(set(long)) > 20 and long != cuts("\n".join(["international"] * 3_000), 14, 2)
    # "in" after a new line has one candidate merge, skipped one time in ten.
    short = model.encode(["\nin" * 5_000], np.array([3]))[1][0] - 10_001
    assert 400 < short < 600
    chunks = np.array([" international", "in", " the"] * 500, object)
    draws = np.arange(1_500, dtype=np.uint64) * pieces.ROLL
    met: list = []
    plain, number = model.segment(chunks[:3], None, 0, met)
    changed = model.changed(np.arange(1_500) % 3, 3, met, draws, 0.1)
    cut, counts = model.segment(chunks, draws, 0.1, [])
    same = [part.tolist() for part in np.split(plain, np.cumsum(number)[:-1])]
    own = [part.tolist() for part in np.split(cut, np.cumsum(counts)[:-1])]
    assert all(changed[at] or own[at] == same[at % 3] for at in range(1_500)) and 0 < changed.sum() < 1_500


def test_languages_of_held_out_texts(spark):
    sounds = {"aa": "the ing tion and", "bb": "der sch ung ein", "cc": "que ción ado los"}
    rows = [(at, words(30, at, sounds[lang]), lang) for at, lang in enumerate(list(sounds) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id % 3 != 1 or doc_id < 9"), per_language=20)
    tests = spark.createDataFrame([*rows, (900, None, None), (901, "123 %% ½ ² ①", None)], docs.schema)
    found = by_id(language_id.identify_languages(tests, model))
    assert sum(found[at].lang_pred == lang for at, _, lang in rows) > 0.95 * len(rows)
    assert all(0 <= row.score <= 1 for row in found.values())
    assert found[900].lang_pred == found[901].lang_pred == "und"


# Made-up numbers, addresses and keys.
PRIVATE = ("mail jo.doe@mail.example.com, a@b.c@d.e.f or x%a@b; host 192.0.2.17 not 1.2.3 or 999.1.1.1; card 4000 0012 3456 "
           "7898 or 4111-1111-1111-1111; call +1 (555) 010-4477 or +12; (555) 010-4477")


def test_patterns_match_plain_expressions_and_the_field_adds_spans(spark):
    want = [("email", m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", PRIVATE)]
    want += [("ip", m.span()) for m in re.finditer(r"192\.0\.2\.17", PRIVATE)]
    want += [("card", m.span()) for m in re.finditer("4111-1111-1111-1111", PRIVATE)]
    want += [("phone", m.span()) for m in re.finditer(r"\+1 \(555\) 010-4477", PRIVATE)]
    text = ",".join(f"{kind}:{start}:{end}" for kind, (start, end) in want)
    docs = spark.createDataFrame([(1, PRIVATE), (2, None), (3, "plain prose of no one")], "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(docs))
    assert found[1].base_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert set(text.split(",")) < set(found[1].spans.split(","))
    assert found[2].spans == found[3].spans == ""


def test_numbers_in_a_row_are_spans_of_their_own(spark):
    # Made-up numbers.
    texts = ["Desk\n555-010-4477\n555-010-4478\n", "call 555-010-4477 555-010-4478 today", "call (555) 010-4477 after six",
             "phone +1 555 010 4477\n555-010-4478"]
    want = [["555-010-4477", "555-010-4478"], ["555-010-4477", "555-010-4478"], ["(555) 010-4477"],
            ["+1 555 010 4477\n555-010-4478".split("\n")[0], "555-010-4478"]]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")))
    for at, text in enumerate(texts):
        spans = [span.split(":") for span in found[at].spans.split(",")]
        assert [(kind, text[int(start): int(end)]) for kind, start, end in spans] == [("phone", part) for part in want[at]]


def test_viterbi_equals_the_best_of_all_paths():
    rng = np.random.default_rng(5)
    lengths, moves = np.array([3, 1, 4]), rng.normal(size=(5, 5))
    scores = rng.normal(size=(8, 5))
    found, start = personal_data.viterbi(scores, lengths, moves), 0
    for length in lengths:
        own = scores[start: start + length]
        paths = np.array(np.meshgrid(*[range(5)] * length)).reshape(length, -1).T
        value = [sum(own[at, label] for at, label in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:], strict=False))
                 for path in paths]
        assert found[start: start + length].tolist() == paths[int(np.argmax(value))].tolist()
        start += length


def test_secrets_are_scanned_once_per_text_and_rule_version(spark, tmp_path):
    # Made-up credentials.
    text = f"é password = 'abcdefgh12' token: short AKIA{'Z' * 12} {'0a' * 16}"
    docs = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "clean")], "doc_id long, text string")
    ledger = f"{tmp_path}/ledger"
    found = by_id(secret_scan.find_secrets(docs, ledger))
    assert [(s.kind, text[s.start:s.end]) for s in found[1].spans] == [
        ("assign", "password = 'abcdefgh12"), ("access", f"AKIA{'Z' * 12}"), ("hex", "0a" * 16)]
    assert found[1].spans == found[2].spans and not found[3].spans and not found[4].spans
    assert spark.read.parquet(ledger).count() == 3
    more = docs.union(spark.createDataFrame([(5, "new text")], docs.schema))
    assert by_id(secret_scan.find_secrets(more, ledger))[1].spans == found[1].spans
    assert spark.read.parquet(ledger).count() == 4
    newer = (secret_scan.RULES[0], secret_scan.RULES[1], secret_scan.Rule("hex", 2, "[0-9a-f]{40,}"))
    assert [s.kind for s in by_id(secret_scan.find_secrets(more, ledger, newer))[1].spans] == ["assign", "access"]
    assert spark.read.parquet(ledger).count() == 8


def test_spans_of_crowded_texts_match_plain_expressions(spark, tmp_path):
    rng = random.Random(9)
    # Made-up credentials and checksums, many to a text.
    parts = ["token=abcdefgh{0:04d}", "secret: short", "AKIA{0:016d}", "{0:032x}", "{0:031x}", "é plain", "Api_Key = 'x{0:08d}'"]
    texts = ["".join(rng.choice(parts).format(at) + rng.choice(" \n,") for at in range(size)) for size in (5, 300, 4_000)]
    found = by_id(secret_scan.find_secrets(
        spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), f"{tmp_path}/ledger"))
    for at, text in enumerate(texts):
        want = [(m.start(), place, m.end(), rule.kind) for place, rule in enumerate(secret_scan.RULES, 1)
                for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least]
        assert [tuple(span) for span in found[at].spans] == sorted(want)


def test_spans_clear_of_others_match_a_pairwise_check():
    rng = random.Random(3)
    spans, taken = ([(0, start, start + rng.randrange(1, 9)) for start in rng.choices(range(300), k=60)] for _ in range(2))
    want = [span for span in spans if all(span[2] <= other[1] or other[2] <= span[1] for other in taken)]
    assert 0 < len(want) < 60 and personal_data.clear_of(iter(spans), taken) == want
    assert personal_data.clear_of(iter(spans), []) == spans


def test_captures_are_judged_by_the_list_of_their_time(spark):
    entries = spark.createDataFrame([
        ("bad.example", "2024-01-10", "block"), ("bad.example", "2024-02-10", "none"),
        ("ok.bad.example", "2024-01-15", "allow"), (None, "2024-01-01", "block"), ("x.example", None, "block"),
    ], "domain string, day string, verdict string").selectExpr("domain", "timestamp(day) listed_at", "verdict")
    captures = spark.createDataFrame([
        (1, "http://www.BAD.example:80/a", "2024-01-09"), (2, "http://u@bad.example./", "2024-01-10"),
        (3, "https://ok.bad.example/x", "2024-01-20"), (4, "https://ok.bad.example/x", "2024-01-12"),
        (5, "http://bad.example", "2024-02-10"), (6, None, "2024-01-20"), (7, "http://notbad.example", "2024-01-20"),
        (8, "http://bad.example", None), (2, "http://bad.example", "2024-01-11"),
    ], "page_id long, url string, day string").selectExpr("page_id", "url", "timestamp(day) fetched_at")
    rows = filter_captures(captures, entries).collect()
    assert sorted((row.page_id, row.kept) for row in rows) == [
        (1, True), (2, False), (2, False), (3, True), (4, False), (5, True), (6, True), (7, True), (8, True)]
