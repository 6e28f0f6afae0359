"""Ranked search against scoring every document for every query.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from wattframe.llm import search

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(SMALL))


def expected(docs, queries, k) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    words = sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    asked: dict = {}
    for i, t in queries:
        asked.setdefault(i, set()).update(terms(t))
    out = []
    for query, own in asked.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in own if c[w])
            if score:
                scores.append((-score, i is None, i or 0))
        out += [(query, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def found(spark, docs, queries, k) -> list[tuple]:
    rows = search.best_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"),
                                 spark.createDataFrame(queries, "item_id long, text string"), k)
    return sorted(map(tuple, rows.collect()), key=str)


def test_ranks_and_scores_equal_those_of_full_scoring(spark, monkeypatch):
    monkeypatch.setattr(search, "FIRST_READ", 2)
    rng = random.Random(1)
    vocabulary = [f"w{i}é" if i % 9 == 0 else f"W{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 60])))) for i in range(600)]
    docs += [(1000 + i, docs[0][1]) for i in range(40)]  # copies: equal scores beyond the last rank
    queries = [(i, ", ".join(rng.choices(vocabulary, weights, k=8))) for i in range(25)] + [(99, docs[0][1])]
    assert found(spark, docs, queries, 10) == expected(docs, queries, 10)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, " .,- "), (None, "alpha beta"), (4, "alpha beta"), (4, "alpha beta"), (5, "ALPHA 7"),
            (6, "x " * 900_000 + "alpha"), (7, "Äther")]
    queries = [(1, "alpha"), (1, "7 beta"), (None, "Äther äther"), (2, None), (3, "unknown"), (4, "")]
    assert found(spark, docs, queries, 3) == expected(docs, queries, 3)
    assert found(spark, [], queries, 3) == []
    assert found(spark, docs, [], 3) == []


def test_queries_in_turns_give_the_same(spark, monkeypatch):
    docs = [(i, f"a{i % 5} b{i % 3}") for i in range(40)]
    queries = [(i, f"a{i} b1") for i in range(6)]
    monkeypatch.setattr(search, "QUERY_BYTES", 10)
    assert found(spark, docs, queries, 4) == expected(docs, queries, 4)


def test_lists_are_left_once_no_document_can_reach_the_bar():
    gains = np.arange(100_000, 0, -1)
    lists = search.Lists(np.zeros(100_000, np.int64), np.arange(100_000), gains, 1, 100_000)
    read = []
    lists.docs = type("Counted", (np.ndarray,), {"__getitem__": lambda s, i: read.append(np.size(i)) or np.ndarray.__getitem__(s, i)})(
        lists.docs.shape, lists.docs.dtype, lists.docs)
    found, scores = lists.best(np.array([0]), 5)
    assert sorted(zip(scores.tolist(), found.tolist()), reverse=True) == [(100_000 - i, i) for i in range(5)]
    assert sum(read) < 1000


def test_words_at_the_ends_of_stretches(monkeypatch):
    monkeypatch.setattr(search, "_STRETCH", 7)
    text = "one Two-three, fourfivesixseven! é8 " * 9
    assert {w.decode(): n for w, n in search.term_counts(text).items()} == Counter(terms(text))
