"""Byte-level BPE, Merkle manifests and prefix tries against plain Python and the tokenizer library."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import byte_pairs, merkle, prefix_trie
from ledgerflow.llm.spill_queue import SpillQueue

# Made-up texts: missing, empty, very long words and runs of white space, many scripts.
TEXTS = [None, "", " ", "one", "it's  we'll 12345 ½²\n\n\tx ", "a" * 30_000, " " * 5_000 + "end", "日本語のテキスト" * 300,
         "naïve café \U0001F600‍\U0001F680 <|endoftext|>", "same words " * 500, "supercalifragilistic" * 5]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(at, text, None if at % 4 == 0 else f"s{at % 2}", None if at % 5 == 0 else f"l{at % 3}",
             None if text is None else len(text), "x", 1) for at, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[9], rows[3], (None, "no id", None, "l1", 5, "x", 1)],
                                 "doc_id long, text string, source string, lang string, n_chars long, tree string, place int")


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_byte_encoding_equals_the_library(docs):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_pairs.WORD, special_tokens={},
                                mergeable_ranks=byte_pairs.load_vocabulary(path).ranks)
    found = byte_pairs.encode_bytes(docs, path).collect()
    assert len(found) == len(TEXTS) + 3 and byte_pairs.encode_bytes(docs.limit(0), path).count() == 0
    for row in found:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == sha(" ".join(map(str, ids))) and row.decoded_sha256 == sha(text)


def test_words_merge_alike_alone_and_in_a_table():
    words = [text.encode() for text in ("ab", "hello", "hellohello", "zzzzzzzzzzzzzzzzz", "ünïcödë", "1234567890" * 6)]
    vocabulary = byte_pairs.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids, counts = vocabulary.merge_table(words, 64)
    assert ids.tolist() == [token for word in words for token in byte_pairs.merge_word(word, vocabulary.ranks)]
    assert counts.tolist() == [len(byte_pairs.merge_word(word, vocabulary.ranks)) for word in words]


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root over ``nodes`` in pairs, and each one's siblings, level by level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    below = [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 2):
            run = nodes[start: start + 2]
            for at in range(len(run)):
                for leaf in below[start + at]:
                    paths[leaf].append(("".join(run[:at]), "".join(run[at + 1:])))
        nodes, below = ([sha(*nodes[at: at + 2]) for at in range(0, len(nodes), 2)],
                        [sum(below[at: at + 2], []) for at in range(0, len(nodes), 2)])
    return nodes[0], paths


@pytest.mark.parametrize("more", [0, 75])
def test_manifest_equals_a_tree_built_in_memory(docs, more):
    extra = docs.sparkSession.range(100, 100 + more).selectExpr(
        "id as doc_id", "string(id) as text", "'s' as source", "'l1' as lang", "id as n_chars", "'x' as tree", "1 as place")
    docs = docs.unionByName(extra)
    changed = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = merkle.manifest(docs, {"n_chars": changed}).collect()

    def leaf(row, n_chars) -> str:
        values = (row.doc_id, row.source, row.lang, n_chars, row.text)
        return sha(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in values])

    trees: dict = {}
    for row in docs.collect():
        trees.setdefault(row.lang or "", []).append((row.doc_id is not None, row.doc_id, leaf(row, row.n_chars), row))
    trees = {lang: sorted(rows, key=lambda row: row[:3]) for lang, rows in sorted(trees.items())}
    tops = {lang: climb([row[2] for row in rows]) for lang, rows in trees.items()}
    root, above = climb([subroot for subroot, _ in tops.values()])
    want = []
    for (lang, rows), higher in zip(trees.items(), above, strict=True):
        subroot, paths = tops[lang]
        for (_, doc_id, digest, row), path in zip(rows, paths, strict=True):
            altered = row.n_chars is not None and doc_id is not None and doc_id % 3 == 0
            folded = leaf(row, row.n_chars + 1) if altered else digest
            for before, after in path + higher:
                folded = sha(before, folded, after)
            proof = sha(*[before + after for before, after in path + higher])
            want.append((doc_id, digest, subroot, root, proof, folded, not altered))
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_manifest_of_no_rows_and_of_one(docs):
    assert merkle.manifest(docs.limit(0)).count() == 0
    one = merkle.manifest(docs.filter("doc_id = 3").limit(1)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.siblings == [] and one.verified


# Made-up chat turns: shared openings, a repeated turn, missing numbers, roles and texts, one long conversation.
TURNS = [
    *[(conv, at, "user" if at % 2 == 0 else "bot", text) for conv in range(30)
      for at, text in enumerate(["hello there", f"how are you {conv % 3}", "fine", f"bye {conv % 7}"][: 1 + conv % 4])],
    (31, None, "user", "hello there"), (31, 1, None, None), (32, 0, "user", "hello there"), (32, 0, "user", "hello there"),
    *[(33, at, "user", "again") for at in range(40)], (None, 0, "user", "lost"),
]


@pytest.mark.parametrize("shard_nodes, levels", [(1000, 4096), (2, 3)])
def test_trie_equals_one_built_in_memory(spark, tmp_path, shard_nodes, levels):
    turns = spark.createDataFrame([(*turn, 1, "x") for turn in TURNS],
                                  "conv_id long, turn long, role string, text string, a int, place string")
    convs: dict[int, list] = {34: []}
    for conv, at, role, text in TURNS:
        if conv is not None:
            convs.setdefault(conv, []).append((-1 if at is None else at, role or "", text or ""))
    convs = {conv: [turn[1:] for turn in sorted(own)] for conv, own in convs.items()}
    members: dict[tuple, list[int]] = {}
    for conv, own in convs.items():
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append(conv)
    want = []
    for node, own in members.items():
        under = [other for other in members if other[: len(node)] == node]
        children = [other for other in under if len(other) == len(node) + 1]
        saved = sum((len(members[other]) - 1) * len(re.findall(r"\S+", other[-1][1])) for other in under if other)
        leaves = sum(all(longer[: len(other)] != other or longer == other for longer in under) for other in under)
        ends = sha(",".join(str(conv) for conv in sorted(own) if len(convs[conv]) == len(node)))
        want.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), leaves, saved, ends))
    read = prefix_trie.read_turns(turns, f"{tmp_path}/in")
    listed = spark.createDataFrame([(conv,) for conv in convs], "conv_id long")
    found = prefix_trie.build_trie(read, listed, f"{tmp_path}/out", shard_nodes, levels).collect()
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_trie_of_no_conversations_is_empty(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.conversation_trie(none).count() == 0


def test_queue_keeps_its_order_across_spilled_runs():
    queue, numbers = SpillQueue(in_memory=10), [at * 7919 % 1000 for at in range(3000)]
    taken = []
    for at, number in enumerate(numbers):
        queue.push((number, at))
        if at % 5 == 4:
            taken.append(queue.pop())
    rest = []
    while queue.peek() is not None:
        rest.append(queue.pop())
    assert rest == sorted(rest) and sorted(taken + rest) == sorted((number, at) for at, number in enumerate(numbers))
