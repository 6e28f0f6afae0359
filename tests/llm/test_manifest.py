"""Proofs of single documents, against trees that the test builds itself.  All rows are made up."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from wattframe.llm import queries

DOC = "doc_id long, text string, lang string, source string, n_chars long, tree string, place string, row string"
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def joined(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([joined(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(tree: list[list[str]], i: int) -> list[tuple[list[str], list[str]]]:
    out = []
    for level in tree[:-1]:
        first = i - i % 16
        out.append((level[first:i], level[i + 1:first + 16]))
        i //= 16
    return out


def expected(rows) -> set[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[0], r[3], r[2], r[4], r[1])))
           for s in sources}
    trees = {s: levels([leaf(r[0], r[3], r[2], r[4], r[1]) for r in own[s]]) for s in sources}
    top = levels([trees[s][-1][0] for s in sources])
    out = set()
    for k, s in enumerate(sources):
        for i, (doc_id, text, lang, source, n_chars, *_) in enumerate(own[s]):
            way = siblings(trees[s], i) + siblings(top, k)
            changed = text is not None and doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0
            node = leaf(doc_id, source, lang, n_chars, text.translate(SMALL) if changed else text)
            for left, right in way:
                node = joined(*left, node, *right)
            out.add((doc_id, trees[s][0][i], trees[s][-1][0], top[-1][0], joined(*(x for left, right in way for x in left + right)),
                     node, node == top[-1][0]))
    return out


def proofs(spark, folder, rows) -> list[tuple]:
    spark.createDataFrame(rows, DOC).write.parquet(f"{folder}/documents.parquet")
    return [tuple(r) for r in queries.document_proofs(spark, str(folder)).collect()]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17}, {"a": 700, None: 257, "": 1, "é": 256, **{f"s{i}": 2 for i in range(20)}}])
def test_proofs_equal_those_of_whole_trees(spark, tmp_path, sizes):
    rows, doc_id = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            doc_id += 3
            text = [f"Some TEXT {doc_id} Ä", "", None, "plain"][doc_id % 4]
            rows.append((doc_id, text, None if doc_id % 7 == 0 else "en", source, doc_id % 5 or None, "x", "y", None))
    got = proofs(spark, tmp_path, rows)
    assert len(got) == len(rows)
    assert set(got) == expected(rows)
    assert {r[6] for r in got} == ({True, False} if len(rows) > 9 else {True})


def test_repeated_rows_and_rows_without_id_are_leaves_too(spark, tmp_path):
    rows = [(5, "Twice", None, "s", 1, None, None, None)] * 2 + [(None, None, None, None, None, None, None, None)] * 3 + [
        (5, "Another", None, "s", 1, None, None, None), (None, "A", "en", "s", 1, None, None, None)]
    got = proofs(spark, tmp_path, rows)
    assert len(got) == len(rows)
    assert set(got) == expected(rows)


def test_an_empty_table_has_no_proofs(spark, tmp_path):
    assert proofs(spark, tmp_path, []) == []
