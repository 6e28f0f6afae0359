"""Text quality: logistic regression over hashed word n-grams.

A text is a sparse vector of hashed features: each word and pair of words, and
each word's *shape* (which kinds of characters it holds) alone and in pairs.
Shapes let shouting, stray symbols and tables count even where the words
themselves were never seen.  The weights are learnt by follow-the-regularised-
leader updates, which keep rare features at exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.llm.samples import draw_labels
from wattframe.llm.words import SPACED, pieces, word_hashes, word_starts
from wattframe.session import ship_package

_PAIR = np.uint64(0x9DDFEA08EB382D69)


def _kinds() -> np.ndarray:
    """A bit for each kind of byte: lower, upper, digit, beyond ASCII, and each punctuation mark."""
    bits = np.zeros(256, np.uint64)
    marks = 4
    for b in range(256):
        c = chr(b)
        if b > 127:
            bits[b] = 8
        elif c.islower():
            bits[b] = 1
        elif c.isupper():
            bits[b] = 2
        elif c.isdigit():
            bits[b] = 4
        elif c.isprintable() and c != " ":
            bits[b] = 1 << marks
            marks += 1
    return bits


_KINDS = _kinds()


def word_shapes(text: str | None) -> np.ndarray:
    """For each word, the kinds of characters in it as a bit set."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    out = []
    for part, own in pieces(data, SPACED):
        starts = word_starts(own)
        if len(starts):
            out.append(np.bitwise_or.reduceat(_KINDS[part], starts))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def features(text: str | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(indices, values) of a text's vector of length one; index 0 is the bias."""
    words = word_hashes(text)
    shapes = (word_shapes(text) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    parts = [words, words[1:] + words[:-1] * _PAIR, shapes, shapes[1:] + shapes[:-1] * _PAIR]
    index = np.concatenate(parts) * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(64 - bits)
    index, counts = np.unique(index.astype(np.int64), return_counts=True)
    values = np.log1p(counts)
    norm = np.sqrt((values ** 2).sum())
    return (np.concatenate([[0], index + 1]),
            np.concatenate([[1.0], values / norm if norm else values]))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features; ``1 + 2**bits`` of them, however much text there is."""

    weights: np.ndarray
    bits: int

    def score(self, text: str | None) -> float:
        """Probability of label 1."""
        index, values = features(text, self.bits)
        return float(1 / (1 + np.exp(-np.clip(self.weights[index] @ values, -35, 35))))


class FollowTheLeader:
    """Per-coordinate follow-the-regularised-leader for logistic loss."""

    def __init__(self, bits: int, alpha: float, beta: float, l1: float, l2: float):
        self.bits, self.alpha, self.beta, self.l1, self.l2 = bits, alpha, beta, l1, l2
        self.z = np.zeros((1 << bits) + 1)
        self.n = np.zeros((1 << bits) + 1)

    def weights(self, index: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[index], self.n[index]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(self, index: np.ndarray, values: np.ndarray, label: float) -> None:
        w = self.weights(index)
        p = 1 / (1 + np.exp(-np.clip(w @ values, -35, 35)))
        g = (p - label) * values
        n = self.n[index]
        self.z[index] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[index] = n + g * g


def fit(labelled: DataFrame, text: str = "text", label: str = "label", *, key: str | None = None,
        max_documents: int = 24_000, shards: int = 4, passes: int = 4, bits: int = 18,
        alpha: float = 1.0, beta: float = 1.0, l1: float = 0.1, l2: float = 0.0) -> QualityModel:
    """Learn from about ``max_documents`` labelled texts, or all if there are fewer.

    The sample is the rows whose ``key`` (the text, if not given) has a hash under a
    limit, so the same rows give the same model.  Equal texts with equal labels count
    once, however often they are repeated.  Each shard learns on its own and the weights
    are averaged.  Rows without a label are left out, null texts count as empty.
    Without any label the model gives every text 0.5.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col(label).isNotNull())
    sample = (draw_labels(rows, key or text, label, max_documents)
              .select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("double").alias("label")).distinct()
              .withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards))))

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        learner = FollowTheLeader(bits, alpha, beta, l1, l2)
        frame = frame.sort_values(["text", "label"])
        examples = [(*features(t, bits), y) for t, y in zip(frame["text"], frame["label"])]
        for step in range(passes):
            for k in np.random.default_rng(step).permutation(len(examples)):
                learner.update(*examples[k])
        weights = learner.weights(slice(None)).astype(np.float32)
        return pd.DataFrame({"n": [len(frame)], "weights": [weights.tobytes()]})

    parts = sample.groupBy("shard").applyInPandas(learn, "n long, weights binary").collect()
    total = sum(p.n for p in parts)
    weights = np.zeros((1 << bits) + 1)
    for p in sorted(parts, key=lambda p: (p.n, bytes(p.weights))):
        weights += np.frombuffer(p.weights, np.float32) * (p.n / total)
    return QualityModel(weights.astype(np.float32), bits)


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Probability that a text has label 1, over its whole length; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(t) for t in batch], dtype="float64")

    return probability(docs[text])
