"""The documents that match a set of queries best, by the rarity and number of shared words.

The method reads, for each word of a query, the list of documents that hold it,
largest contribution first, and only ever forwards.  What a document's score may
still become lies between the sum of what was read and that sum plus the next
contribution of every list it has not been met in.  Reading goes on until these
intervals tell which documents are among the best, in which order, and with which
exact scores.

Documents stay where they are.  Each task has the lists of some thousands of
documents at a time and keeps the best of all that it has seen, so that later lists
are often left after a few entries; Spark merges what the tasks have kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattframe.session import scratch_path, ship_package

#: Bytes of queries sent to the tasks at once; more are searched for in turns.
QUERY_BYTES = 16 << 20
#: Distinct words of documents in a task's lists at a time.
LISTED = 1 << 20
#: Entries read from each list at first; doubled every time.
FIRST_READ = 32

_STRETCH = 1 << 20
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_NO_ID = (1 << 63) - 1


def term_counts(text: str | bytes | None) -> Counter:
    """How often each word occurs: runs of letters, digits and anything beyond ASCII, with A-Z as a-z."""
    data = text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")
    counts: Counter = Counter()
    at, rest = 0, b""
    while at < len(data):
        part = rest + data[at:at + _STRETCH].translate(_FOLD)
        at += _STRETCH
        last = part.rfind(b" ") + 1 if at < len(data) else len(part)
        counts.update(part[:last].split())
        rest = part[last:]
    return counts


class Lists:
    """For each word, the documents that hold it and what it adds to their scores, largest first."""

    def __init__(self, words: np.ndarray, docs: np.ndarray, gains: np.ndarray, n_words: int, n_docs: int):
        order = np.lexsort((docs, -gains, words))
        self.docs, self.gains, self.n_docs = docs[order], gains[order], n_docs
        self.starts = np.searchsorted(words[order], np.arange(n_words + 1))

    def best(self, words: np.ndarray, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(documents, exact scores) of all that may be among the ``k`` best with a score of ``least`` or more.

        Documents tied with the last of the best are all in the result, which has no order.
        """
        at, ends = self.starts[words], self.starts[words + 1]
        at, ends = at[at < ends], ends[at < ends]
        low = np.zeros(self.n_docs)  # sums stay far below 2**53, so they are exact
        open_docs = np.ones(self.n_docs, bool)
        met_docs, met_lists = np.empty(0, np.int64), np.empty(0, np.int64)
        read = FIRST_READ
        while True:
            until = np.minimum(at + read, ends)
            n = until - at
            entry = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
            lists = np.repeat(np.arange(len(at)), n)
            kept = open_docs[self.docs[entry]]
            entry, lists = entry[kept], lists[kept]
            docs = self.docs[entry]
            low += np.bincount(docs, self.gains[entry], self.n_docs)
            met_docs, met_lists = np.concatenate([met_docs, docs]), np.concatenate([met_lists, lists])
            at, read = until, read * 2

            ahead = np.where(at < ends, self.gains[np.minimum(at, len(self.gains) - 1)], 0)
            unmet = ahead.sum() - np.bincount(met_docs, ahead[met_lists], self.n_docs)
            bar = max(least, 1)
            if self.n_docs > k:
                bar = max(bar, np.partition(low, self.n_docs - k)[self.n_docs - k])
            open_docs &= low + unmet >= bar
            if not (open_docs & (unmet > 0)).any():
                found = np.flatnonzero(open_docs)
                return found, low[found].astype(np.int64)
            still = open_docs[met_docs]
            met_docs, met_lists = met_docs[still], met_lists[still]


def _counted(docs: DataFrame, doc_id: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: its number of words, and which of the queries' words it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)
    schema = pa.schema([("doc", pa.int64()), ("n", pa.int64()), ("words", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            totals, words, counts = [], [], []
            for item in batch.column(1).cast(pa.binary()):
                found = term_counts(item.as_py())
                known = found.keys() & number.keys()
                totals.append(found.total())
                words.append([number[w] for w in known])
                counts.append([found[w] for w in known])
            yield pa.record_batch([batch.column(0), pa.array(totals, pa.int64()), pa.array(words, schema.field(2).type),
                                   pa.array(counts, schema.field(3).type)], schema=schema)

    return docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("doc"), F.col(text)).mapInArrow(
        count, "doc long, n long, words array<int>, counts array<long>")


def _ranked(found: DataFrame, k: int, *parts) -> DataFrame:
    best = Window.partitionBy("query", *parts).orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _search(docs: DataFrame, doc_id: str, text: str, queries: list[tuple], id_type: str, k: int) -> DataFrame:
    """The best documents for queries given as (id, words)."""
    spark = docs.sparkSession
    numbers = {w: i for i, w in enumerate(sorted(set().union(*(q[1] for q in queries))))}
    path = scratch_path(spark, "words")
    _counted(docs, doc_id, text, numbers).write.parquet(path)
    counted = spark.read.parquet(path)
    held, total = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(numbers))
    for word, n in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holding[word] = n
    weights = np.floor(1000 * np.log((2 * held + 2) / (2 * holding + 1))).astype(np.int64)
    shared = spark.sparkContext.broadcast((weights, [np.array(sorted(numbers[w] for w in q[1]), np.int64) for q in queries]))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, asked = shared.value
        top = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in asked]

        def read(group: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(group).combine_chunks()
            ids, n = table["doc"].to_numpy(), table["n"].to_numpy()
            words = table["words"].combine_chunks()
            each = np.repeat(np.arange(len(ids)), np.diff(words.offsets.to_numpy()))
            word, count = words.flatten().to_numpy(), table["counts"].combine_chunks().flatten().to_numpy()
            length = 50 + 50 * n * held // max(total, 1)
            gain = weight[word] * (1_000_000_000 * count // (1000 * count + 20 * length[each]))
            some = gain > 0
            lists = Lists(word[some], each[some], gain[some], len(weight), len(ids))
            for i, own in enumerate(asked):
                known, scores = top[i]
                found, new = lists.best(own, k, scores[-1] if len(scores) == k else 0)
                if len(found):
                    known, scores = np.concatenate([known, ids[found]]), np.concatenate([scores, new])
                    order = np.lexsort((known, -scores))[:k]
                    top[i] = known[order], scores[order]

        group, size = [], 0
        for batch in batches:
            group.append(batch)
            size += len(batch.column("words").flatten())
            if size >= LISTED:
                read(group)
                group, size = [], 0
        if group:
            read(group)
        rows = np.repeat(np.arange(len(top)), [len(t[0]) for t in top])
        if len(rows):
            yield pa.record_batch([pa.array(rows.astype(np.int32)), pa.array(np.concatenate([t[0] for t in top])),
                                   pa.array(np.concatenate([t[1] for t in top]))], ["query", "doc", "score"])

    found = counted.where("size(words) > 0").mapInArrow(best, "query int, doc long, score long")
    # What many tasks have kept for a query is thinned out in parts first.
    ranked = _ranked(_ranked(found, k, F.pmod(F.hash("doc"), F.lit(32))), k)
    names = spark.createDataFrame([(i, q[0]) for i, q in enumerate(queries)], f"query int, item_id {id_type}")
    return ranked.join(F.broadcast(names), "query").select(
        "item_id", "rank", F.when(F.col("doc") != _NO_ID, F.col("doc")).alias("doc_id"), "score")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 50, *, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` best documents for each query, fewer if fewer share a word.

    A word that ``df`` of ``N`` documents hold weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``; its
    occurrences add less and less, the sooner the shorter the document.  Equal scores go by document id,
    null last.  Rows that repeat a query's id add their words to that query; repeated documents each take a
    rank.  Null and empty texts hold no words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = queries.schema[query_id].dataType.simpleString()
    rows = queries.select(F.col(query_id).alias("item_id"), F.col(query_text).alias("text"))
    turns = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    result = None
    for turn in range(turns):
        words: dict = {}
        for row in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).collect():
            words.setdefault(row.item_id, set()).update(term_counts(row.text))
        asked = sorted(((i, w) for i, w in words.items() if w), key=lambda q: (q[0] is None, q[0]))
        if asked:
            found = _search(docs, doc_id, text, asked, id_type, k)
            result = found if result is None else result.unionByName(found)
    if result is None:
        result = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return result
