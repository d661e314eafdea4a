"""Tokens, periodic runs and conversation prefixes against plain computations, on small rows made here."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import byte_bpe, periodic_runs
from logtally.llm.conversation_trie import conversation_trie

DOCS = "doc_id long, text string, ids array<int>, decoded int"


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


ODD_TEXTS = [
    None, "", " ", "  a", " a  b ", "a\n b\n", "foo\n", "x　 y\n\n z", "\u0085 a  b", "é 日本 語 123abc don't 's 's",
    "😀😀 😀a", " <|endoftext|> x", "\x1c a\x00 b", "a" * 5000, "wörd " * 3000, "foo\n",
]


def test_tokens_equal_the_rank_files_own_library(spark, ranks):
    import tiktoken

    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    docs = spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(ODD_TEXTS)], DOCS).repartition(3)
    tokens = byte_bpe.encode_texts(docs, ranks)
    rows = byte_bpe.decode_ids(tokens.withColumn("Decoded", F.lit(1)), ranks).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        text = ODD_TEXTS[r.doc_id] or ""
        assert r.ids == own.encode_ordinary(text) and bytes(r.decoded) == text.encode()
        # The character that holds each token's first byte.
        holder = [i for i, c in enumerate(text) for _ in c.encode()]
        begins = np.cumsum([0, *(len(own.decode_single_token_bytes(i)) for i in r.ids)])[:-1]
        assert r.starts == [holder[b] for b in begins]
    assert byte_bpe.encode_texts(docs.limit(0), ranks).count() == 0


def test_parts_of_characters_decode_to_their_bytes(spark, ranks):
    tokens = byte_bpe.encode_texts(spark.createDataFrame([(1, "x𓀀", None, 0)], DOCS), ranks)
    cut = tokens.withColumn("ids", F.slice("ids", 1, 2)).unionByName(tokens.withColumn("ids", F.lit(None).cast("array<int>")))
    first, none = byte_bpe.decode_ids(cut, ranks).collect()
    assert "x𓀀".encode().startswith(bytes(first.decoded)) and 1 < len(first.decoded) < 5 and none.decoded is None


def runs_of(words):
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j - i + p >= max(6, 4 * p):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((a, n, p) for (a, n), p in found.items())


def test_runs_equal_those_found_by_trying_every_period():
    rng = np.random.default_rng(1)
    for k in range(400):
        n = int(rng.integers(0, 150))
        words = rng.integers(0, int(rng.integers(1, 5)), n)
        if k % 2 and n > 20:
            start, period = int(rng.integers(0, n - 10)), int(rng.integers(1, n // 3))
            words = rng.integers(0, 60, n)
            words[start:] = words[start + np.arange(n - start) % period]
        got = [tuple(r) for r in periodic_runs.find_runs(words.astype(np.int64)).tolist()]
        assert sorted(got) == runs_of(words.tolist()) and got == sorted(got, key=lambda r: (r[0], r[2]))


def test_transform_convolves_exactly():
    a, b = np.zeros((2, 1, 16), dtype=np.uint64)
    a[0, :4], b[0, :3] = [1, 2, 3, 4], [5, 6, 7]
    product = periodic_runs.transform(periodic_runs.transform(a) * periodic_runs.transform(b) % periodic_runs.PRIME, inverse=True)
    assert product[0, :6].tolist() == np.convolve([1, 2, 3, 4], [5, 6, 7]).tolist()


def test_runs_stay_within_their_text(spark):
    texts = ["a b " * 5, "a b a b", None, "", " \t\n", "x " + "y\x0b" * 9 + "z", "a b " * 5, "q " * 20_000]
    docs = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], DOCS).coalesce(1)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(docs).collect()}
    assert got == {
        0: ([(0, 10, 2)], "a b"), 1: ([], "a b a b"), 2: ([], ""), 3: ([], ""), 4: ([], ""),
        5: ([(1, 9, 1)], "x y z"), 6: ([(0, 10, 2)], "a b"), 7: ([(0, 20_000, 1)], "q"),
    }
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def trie_of(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals, out = {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        totals[node] = (sum(x for x, _ in below) or 1, saved + sum(y for _, y in below))
        ends = ",".join(map(str, sorted(i for i in members[node] if conversations[i] == node)))
        out.add((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
            len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("band", [2, 5, 32])
def test_prefixes_of_conversations(spark, band):
    """Made-up turns: shared openings, exact copies, one long conversation, and odd rows."""
    rng = np.random.default_rng(3)
    talks = {i: tuple(("user", f"t{rng.integers(0, 3)} x y") for _ in range(rng.integers(1, 9))) for i in range(80)}
    talks |= {i: talks[1] for i in range(100, 3200)} | {50: tuple(("a", f"long {k % 7}") for k in range(300))}
    talks |= {51: talks[50][:170] + (("b", "else"),), 3300: (("", ""), ("u", ""))}
    rows = [(i, k, r, t, None) for i, turns in talks.items() for k, (r, t) in enumerate(turns) if i != 3300]
    rows += [(3300, None, None, None, 1), (3300, -5, "u", None, 1), (None, 0, "u", "no conversation", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(6)
    silent = spark.createDataFrame([(9000,), (0,), (9000,)], "conv_id long")
    got = conversation_trie(turns, silent, band=band).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == trie_of(talks | {9000: ()})
    if band == 2:
        assert conversation_trie(turns.limit(0)).count() == 0
