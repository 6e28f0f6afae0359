"""Toxic text, found by how well it compresses.

One dictionary is trained by zstandard on ordinary text; the other holds the words
that mark toxic text, without the ordinary language around them.  Each window of a text is compressed twice, against the ordinary
dictionary alone and against both; the bytes that the toxic dictionary saves
are evidence.  Since both sides share the ordinary content, common language
cancels out.  A small logistic curve turns the savings of a text's windows into
a probability; it is calibrated on texts that trained neither dictionary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.llm.samples import class_sizes, draw_labels
from wattframe.session import ship_package

_GRAM = 5


def windows(data: bytes, width: int) -> Iterator[bytes]:
    """The text in stretches of at most ``width`` bytes, cut at spaces where there are any."""
    at = 0
    while at < len(data):
        end = at + width
        if end < len(data):
            space = data.rfind(b" ", at + 1, end)
            end = space if space > 0 else end
        yield data[at:end]
        at = end


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    options = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=17, chain_log=17, search_log=3, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_LAZY2, write_checksum=0, write_content_size=0, write_dict_id=0)
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(compression_params=options)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=options)


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the calibrated curve."""

    ordinary: bytes
    toxic: bytes
    width: int
    curve: tuple[float, ...] = ()

    @cached_property
    def _sides(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        filler = b"\0" * len(self.toxic)  # keeps the ordinary content at the same place
        return _compressor(filler + self.ordinary), _compressor(self.toxic + self.ordinary)

    def savings(self, text: str | None) -> np.ndarray:
        """Mean saving of all windows, mean of the best tenth, the best, and the share of three bytes or more."""
        plain, marked = self._sides
        known = self.ordinary[-64:]  # a window that doesn't shrink at all would be stored as it is
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        saved = np.array([len(plain.compress(known + w)) - len(marked.compress(known + w))
                          for w in windows(data, self.width)], dtype=float)
        if not len(saved):
            return np.zeros(4)
        saved.sort()
        top = saved[-max(1, len(saved) // 10):]
        return np.array([saved.mean(), top.mean(), saved[-1], (saved >= 3).mean()])

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        weights = np.array(self.curve)
        return float(1 / (1 + np.exp(-np.clip(weights[0] + _bent(self.savings(text)) @ weights[1:], -35, 35))))


def _bent(savings: np.ndarray) -> np.ndarray:
    """Savings with large values drawn in, so that single outliers don't decide."""
    return np.sign(savings) * np.log1p(np.abs(savings) * np.array([10, 1, 1, 20]))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Ridge logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[0, 0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return tuple(map(float, w))


def _ordinary_dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples, k=32, d=8).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:] or b" "


def _toxic_dictionary(size: int, words: list[bytes]) -> bytes:
    """The most frequent marked words, the most frequent last, where matches are cheapest."""
    chosen, length = [], 0
    for word, _ in sorted(Counter(words).items(), key=lambda x: (-x[1], x[0])):
        length += len(word)
        if length > size:
            break
        chosen.append(word)
    return b"".join(reversed(chosen)) or b" "


def _marked_words(toxic: list[bytes], ordinary: list[bytes], support: float, enough: int,
                  ratio: float) -> list[bytes]:
    """Words of the toxic texts with letters in a row that ordinary texts hardly ever have."""
    def grams(word: bytes) -> set[bytes]:
        return {word[i:i + _GRAM] for i in range(len(word) - _GRAM + 1)}

    def seen_in(texts: list[bytes]) -> Counter:
        counts: Counter = Counter()
        for t in texts:
            counts.update(set().union(*(grams(b" " + w + b" ") for w in set(t.split()))))
        return counts

    here, there = seen_in(toxic), seen_in(ordinary)
    scale = len(toxic) / max(1, len(ordinary))
    marks = {g for g, n in here.items()
             if n >= max(min(2, len(toxic)), min(enough, support * len(toxic))) and n >= ratio * scale * there[g]}
    words = [b" " + w + b" " for t in toxic for w in t.split()]
    return [w for w in words if not marks.isdisjoint(grams(w))]


def train(texts: list[str], labels: list[int], *, width: int = 200, ordinary_size: int = 100_000,
          toxic_size: int = 2_048, support: float = 0.03, enough: int = 6, ratio: float = 20.0,
          prior: float | None = None) -> ToxicityModel:
    """Train the dictionaries on two thirds of the texts and calibrate on the rest.

    ``prior`` is the share of toxic texts to expect; the curve's offset is
    moved to it if the given texts have another share.  ``support`` is the least
    share of toxic texts in which a marking sequence of letters must occur,
    ``enough`` a number of them that suffices however many there are, and ``ratio``
    how much more frequent it must be there than in ordinary texts.
    """
    data = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    fold = np.arange(len(data)) % 3 == 2
    toxic = [d for d, y, f in zip(data, labels, fold) if y and not f]
    ordinary = [d for d, y, f in zip(data, labels, fold) if not y and not f]
    model = ToxicityModel(
        _ordinary_dictionary(ordinary_size, [w for d in ordinary for w in windows(d, 48)]),
        _toxic_dictionary(toxic_size, _marked_words(toxic, ordinary, support, enough, ratio)),
        width)
    if len({bool(y) for y, f in zip(labels, fold) if f}) < 2:
        fold[:] = True  # too few texts to set some aside
    held = [(model.savings(t), y) for t, y, f in zip(texts, labels, fold) if f]
    x, y = _bent(np.array([h[0] for h in held]).reshape(-1, 4)), np.array([h[1] for h in held], float)
    curve = list(_logistic(x, y))
    if prior is not None and 0 < y.mean() < 1 and 0 < prior < 1:
        curve[0] += np.log(prior / (1 - prior)) - np.log(y.mean() / (1 - y.mean()))
    return ToxicityModel(model.ordinary, model.toxic, width, tuple(curve))


def fit(labelled: DataFrame, text: str = "text", label: str = "label", *, key: str | None = None,
        prior: float | None = None, max_per_class: int = 2_000, **options) -> ToxicityModel:
    """Learn from about ``max_per_class`` toxic and as many ordinary texts.

    The sample is the rows whose ``key`` (the text, if not given) has a hash under a
    limit, so the same rows give the same model.  Equal texts with equal labels count
    once, however often they are repeated.  ``prior`` is the share of toxic texts to
    expect, by default that of the given rows.  Rows without a label are left out; null
    texts count as empty.  If a class has no text, every text gets the other one's score.
    """
    ship_package(labelled.sparkSession)
    sizes = class_sizes(labelled, label)
    if len(sizes) < 2:
        return ToxicityModel(b" ", b" ", 200, (35.0 if True in sizes else -35.0, 0.0, 0.0, 0.0, 0.0))
    prior = sizes[True] / (sizes[True] + sizes[False]) if prior is None else prior
    sample = draw_labels(labelled.where(F.col(label).isNotNull()), key or text, label, max_per_class, each_class=True).select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), (F.col(label) == 1).alias("toxic")).distinct()

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["text", "toxic"]).sample(frac=1.0, random_state=0)
        model = train(list(frame["text"]), list(frame["toxic"].astype(int)), prior=prior, **options)
        return pd.DataFrame({"ordinary": [model.ordinary], "toxic": [model.toxic],
                             "width": [model.width], "curve": [list(model.curve)]})

    found = (sample.withColumn("all", F.lit(1)).groupBy("all").applyInPandas(
        learn, "ordinary binary, toxic binary, width int, curve array<double>").first())
    return ToxicityModel(bytes(found.ordinary), bytes(found.toxic), found.width, tuple(found.curve))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """Probability that a text is toxic, over its whole length; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.ordinary, model.toxic, model.width, model.curve))

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityModel(*shared.value)
        for batch in batches:
            yield pd.Series([own.score(t) for t in batch], dtype="float64")

    return probability(docs[text])
