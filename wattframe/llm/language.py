"""Language-model scores from a probabilistic suffix tree, with a unigram baseline.

The tree predicts the next byte of a text from the bytes before it.  A context is
kept only if what follows it differs enough from what follows the next shorter
one, so frequent letter sequences get long contexts and others short ones.  Each
prediction is smoothed with that of the shorter context.  Texts are scored with
the longest kept context at every position.

The tree knows the frequent contexts.  What is rarer is learnt as whole words:
a word's probability is a weighted mean of what the tree gives its bytes and of
the word's share of the training text.  The counts of all words stay a distributed
table that grows with the text, while the tree, which every task needs, holds
only contexts above a given share of all positions, and so has a greatest size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.llm.words import word_hashes
from wattframe.session import reliable_checkpoint

DEPTH = 5
_END = 10  # a line feed cannot be part of a word
_SPACE = 32
_WORD, _GRAM = 0, 1
_FLUSH = 2_000_000


def symbols(text: str | None) -> np.ndarray:
    """The text's bytes with A-Z as a-z and one space after each word, then the end symbol."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.frombuffer(b" ".join([*words, b"\n"]), np.uint8)


def grams(text: str | None) -> np.ndarray:
    """Each symbol with the DEPTH symbols before it, as one number; end symbols stand before the text."""
    padded = np.concatenate([np.full(DEPTH, _END, np.uint8), symbols(text)]).astype(np.int64)
    n = len(padded) - DEPTH
    out = np.zeros(n, np.int64)
    for k in range(DEPTH + 1):
        out = (out << 8) | padded[k:k + n]
    return out


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the text's words and, last, the end token (zero)."""
    return np.append(word_hashes(text), np.uint64(0)).view(np.int64)


class _Counts:
    """Counts of keys; ``take`` hands them over before they outgrow the task's memory."""

    def __init__(self, kind: int):
        self.kind, self.parts, self.size = kind, [], 0

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        self.size += len(self.parts[-1][0])

    def merged(self) -> None:
        keys = np.concatenate([p[0] for p in self.parts])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], np.concatenate([p[1] for p in self.parts])[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.parts = [(keys[first], np.add.reduceat(counts, first))]
        self.size = len(first)

    def take(self, last: bool) -> Iterator[pd.DataFrame]:
        if self.parts and (last or self.size > 2 * _FLUSH):
            self.merged()
            if last or self.size > _FLUSH:
                keys, counts = self.parts[0]
                for at in range(0, len(keys), 100_000):
                    yield pd.DataFrame({"kind": self.kind, "key": keys[at:at + 100_000], "n": counts[at:at + 100_000]})
                self.parts, self.size = [], 0


def count_corpus(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts of all words and all contexts of the texts: columns ``kind, key, n``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, contexts = _Counts(_WORD), _Counts(_GRAM)
        for batch in batches:
            texts = list(batch["text"])
            words.add(np.concatenate([tokens(t) for t in texts] or [np.empty(0, np.int64)]))
            contexts.add(np.concatenate([grams(t) for t in texts] or [np.empty(0, np.int64)]))
            for counts in (words, contexts):
                yield from counts.take(last=False)
        for counts in (words, contexts):
            yield from counts.take(last=True)

    return (docs.select(F.col(text).alias("text")).mapInPandas(count, "kind int, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


class SuffixTree:
    """States for contexts; state 1 is the empty one and 0 stands for a context that isn't kept."""

    def __init__(self, classes: np.ndarray, children: np.ndarray, log10: np.ndarray):
        self.classes, self.children, self.log10 = classes, children, log10

    def token_scores(self, text: str | None) -> np.ndarray:
        """log10 probability of each of the text's words after what precedes it, and of the end."""
        width, data = self.log10.shape[1], symbols(text)
        own = self.classes[np.concatenate([np.full(DEPTH, _END, np.uint8), data])]
        logs = np.empty(len(data))
        for at in range(DEPTH, len(own), 1 << 16):
            now = own[at:at + (1 << 16)]
            state = np.ones(len(now), np.int32)
            longest = state
            for k in range(1, DEPTH + 1):
                state = self.children.ravel()[state * width + own[at - k:at - k + len(now)]]
                longest = np.maximum(longest, state)  # deeper states have larger numbers
            logs[at - DEPTH:at - DEPTH + len(now)] = self.log10.ravel()[longest * width + now]
        return np.add.reduceat(logs, np.append(0, np.flatnonzero(data == _SPACE) + 1))


def _levels(contexts: DataFrame, gain: float, least_share: float) -> pd.DataFrame:
    """The kept contexts of each length with the counts of what follows."""
    def follow(frame: DataFrame, depth: int) -> DataFrame:
        mask = (1 << 8 * (depth + 1)) - 1
        return (frame.groupBy(F.col("key").bitwiseAND(F.lit(mask).cast("long")).alias("key")).agg(F.sum("n").alias("n")))

    levels = {DEPTH: contexts}
    for depth in range(DEPTH - 1, -1, -1):
        levels[depth] = reliable_checkpoint(follow(levels[depth + 1], depth))

    def nodes(depth: int) -> DataFrame:
        return (levels[depth].groupBy(F.shiftright("key", 8).alias("context"))
                .agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct(
                    F.col("key").bitwiseAND(F.lit(255).cast("long")).cast("int"), F.col("n")))).alias("next")))

    kept = reliable_checkpoint(nodes(0))
    found = [kept.toPandas().assign(depth=0)]
    least = least_share * float(found[0]["total"].sum())
    for depth in range(1, DEPTH + 1):
        above = kept.select(F.col("context").alias("shorter"), F.col("total").alias("total_above"), F.col("next").alias("next_above"))
        mask = (1 << 8 * (depth - 1)) - 1
        joined = nodes(depth).join(above, F.col("context").bitwiseAND(F.lit(mask).cast("long")) == F.col("shorter"))
        # How many bits of surprise the longer context saves over all its uses.
        saved = F.aggregate(F.map_entries("next"), F.lit(0.0), lambda s, e: s + e["value"] * F.log2(
            e["value"] / F.col("total") * F.col("total_above") / F.element_at("next_above", e["key"])))
        kept = reliable_checkpoint(joined.where((F.col("total") >= least) & (saved > gain)).select("context", "total", "next"))
        found.append(kept.toPandas().assign(depth=depth))
    return pd.concat(found, ignore_index=True)


def grow_tree(counts: DataFrame, *, gain: float = 20.0, least_share: float = 1e-5, smoothing: float = 5.0) -> SuffixTree:
    """Build the tree from ``count_corpus``.

    A context is kept if it stands before at least the share ``least_share`` of all
    symbols, which at most ``1 / least_share`` contexts of a length can do, and saves
    more than ``gain`` bits over the training text.  ``smoothing`` is the weight of
    the shorter context's prediction, in symbols.
    """
    kept = _levels(counts.where(F.col("kind") == _GRAM).select("key", "n"), gain, least_share)
    seen = sorted({b for following in kept["next"] for b in following})
    # Bytes that never occurred share class 0.
    classes = np.zeros(256, np.int32)
    classes[seen] = np.arange(1, len(seen) + 1)
    width, unseen = len(seen) + 1, 256 - len(seen)
    states = {(0, 0): 1}
    children = np.zeros((len(kept) + 2, width), np.int32)
    chance = np.full((len(kept) + 2, width), 1 / 256)
    chance[1, 0] = chance[0, 0] = unseen / 256
    for row in kept.itertuples():
        state = states.get((0, 0)) if row.depth == 0 else len(states) + 1
        above = chance[1].copy()
        if row.depth:
            states[row.depth, row.context] = state
            parent = states[row.depth - 1, row.context & ((1 << 8 * (row.depth - 1)) - 1)]
            children[parent, classes[row.context >> 8 * (row.depth - 1)]] = state
            above = chance[parent]
        own = above * smoothing
        for byte, n in row.next.items():
            own[classes[byte]] += n
        chance[state] = own / own.sum()
    chance[:, 0] /= max(1, unseen)
    return SuffixTree(classes, children, np.log10(np.maximum(chance, 1e-300)).astype(np.float32))


def score_texts(docs: DataFrame, counts: DataFrame, tree: SuffixTree, keys: list[str], text: str = "text", *,
                frequent: float = 1e-5, word_weight: float = 0.2) -> DataFrame:
    """``keys``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of each text.

    ``score`` is the log10 probability of the text, each word's being its share of
    the training words, weighted ``word_weight``, and for the rest the tree's prediction.
    ``base_score`` is the log10 probability under add-one smoothed word counts.
    Words with at least the share ``frequent`` of all tokens, of which there are at
    most ``1 / frequent``, are looked up in place; the others are joined to their
    counts.  Null texts count as empty, and an empty text has its end token only.
    """
    spark = docs.sparkSession
    words = counts.where(F.col("kind") == _WORD).select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.where((F.col("n") >= total * frequent) & (F.col("n") > 0)).toPandas().sort_values("key")
    shared = spark.sparkContext.broadcast(
        (common["key"].to_numpy(np.int64), common["n"].to_numpy(np.int64), tree.classes, tree.children, tree.log10))

    tree_weight = float(np.log10(1 - word_weight))

    def split(found: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(known, found)
        at[at == len(known)] = 0
        return at, (known[at] == found if len(known) else np.zeros(len(found), bool))

    def direct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, n, *parts = shared.value
        own = SuffixTree(*parts)
        logs, shares = np.log10(n + 1.0), word_weight * n / max(total, 1)
        for batch in batches:
            rows = []
            for t in batch.pop("text"):
                found = tokens(t)
                at, hit = split(found, known)
                by_tree = own.token_scores(t) + tree_weight
                by_both = np.log10(shares[at[hit]] + 10 ** by_tree[hit])
                rows.append((len(found), int(hit.sum()), float(logs[at[hit]].sum()),
                             float(by_tree[~hit].sum() + by_both.sum())))
            yield batch.assign(**dict(zip(("n_tokens", "near_known", "near", "near_score"),
                                          zip(*rows) if rows else ([],) * 4)))

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, _, *parts = shared.value
        own = SuffixTree(*parts)
        for batch in batches:
            found, by_tree = [], []
            for t in batch["text"]:
                word = tokens(t)
                new = ~split(word, known)[1]
                found.append(word[new])
                by_tree.append((own.token_scores(t)[new] if new.any() else np.empty(0)).astype(np.float32))
            if found:
                yield pd.DataFrame({"row_key": np.repeat(batch["row_key"].to_numpy(), [len(f) for f in found]),
                                    "word": np.concatenate(found), "by_tree": np.concatenate(by_tree) + np.float32(tree_weight)})

    rows = docs.select(*keys, F.xxhash64(*keys, text).alias("row_key"), F.col(text).alias("text"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("text").schema)
    scored = rows.mapInPandas(direct, f"{types}, n_tokens long, near_known long, near double, near_score double")
    scored = reliable_checkpoint(scored)
    # What a word's share adds to the tree's prediction, without leaving the logarithms.
    ahead = F.log10(F.col("n") * word_weight / max(total, 1)) - F.col("by_tree")
    added = F.greatest(ahead, F.lit(0.0)) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(ahead)))
    far = (rows.select("row_key", "text").mapInPandas(rare, "row_key long, word long, by_tree float")
           .join(words, F.col("word") == F.col("key"))
           .groupBy(F.col("row_key").alias("far_key")).agg(
               F.count("*").alias("far_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("far"), F.sum(added).alias("far_score")))
    # Rows that are equal in keys and text share a row key and have been summed together.
    alike = scored.groupBy(F.col("row_key").alias("alike_key")).agg(F.count("*").alias("alike"))
    return (scored.join(alike, F.col("row_key") == F.col("alike_key"))
            .join(far, F.col("row_key") == F.col("far_key"), "left")
            .select(*keys, "n_tokens",
                    (F.col("near_known") + F.coalesce(F.col("far_known") / F.col("alike"), F.lit(0))).cast("long").alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("near") + F.coalesce(F.col("far") / F.col("alike"), F.lit(0.0))
                     - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
                    (F.col("near_score") + F.coalesce(F.col("far_score") / F.col("alike"), F.lit(0.0))).alias("score")))
