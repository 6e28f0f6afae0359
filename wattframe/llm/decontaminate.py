"""Benchmark items that occur in documents, also with some words changed.

Words are hashed into terms.  A randomised singular value decomposition of the
collection's TF-IDF passages gives a small latent space.  Stretches of all
documents are projected into it and matched to items by cosine.  A match counts if
the item's words occur there in their order (longest common subsequence), the last
part of the item, which holds the answer, included.  Since most of an item's words
must occur, its rarest ones can't all be missing; stretches without any are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.llm.words import ALPHANUMERIC, word_hashes
from wattframe.session import reliable_checkpoint

TERMS = 1 << 16
#: Terms share places in the latent space, which keeps its tables small.
PLACES = 1 << 14
PASSAGE = 32
#: Words of the texts that are compared at a time.
BLOCK = 1 << 14
#: Terms share cells when the words of an item are looked for, in whatever order.
CELLS = 1 << 10


def terms(text: str | None) -> np.ndarray:
    """The text's words as numbers below TERMS."""
    return (word_hashes((text or "").lower(), ALPHANUMERIC) >> np.uint64(48)).astype(np.uint16)


def _gathered(arrays: DataFrame, shape: tuple[int, ...], fan_in: int = 16) -> np.ndarray:
    """Sum of the equally shaped arrays in column ``part``, added up in a tree of tasks."""
    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(int(np.prod(shape)))
        for part in frame["part"]:
            total += np.frombuffer(part, np.float32)
        return pd.DataFrame({"id": [int(frame["id"].min()) // fan_in], "part": [total.astype(np.float32).tobytes()]})

    arrays = reliable_checkpoint(arrays)
    n = (arrays.agg(F.max("id")).first()[0] or 0) + 1
    while n > 1:
        arrays = reliable_checkpoint(arrays.withColumn("group", F.floor(F.col("id") / fan_in)).groupBy("group").applyInPandas(
            add, "id long, part binary"))
        n = -(-n // fan_in)
    last = arrays.first()
    return np.frombuffer(last.part, np.float32).reshape(shape) if last else np.zeros(shape, np.float32)


def _per_task(batches: DataFrame, shape: tuple[int, ...], measure) -> np.ndarray:
    """Sum over all texts of what ``measure`` makes of a list of term arrays."""
    def total(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        out = np.zeros(shape)
        for frame in rows:
            out += measure([np.frombuffer(t, np.uint16) for t in frame["terms"]])
        yield pd.DataFrame({"id": [TaskContext.get().partitionId()], "part": [out.astype(np.float32).tobytes()]})

    return _gathered(batches.select("terms").mapInPandas(total, "id long, part binary"), shape)


def latent_space(docs: DataFrame, rank: int = 32, extra: int = 8, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(position of each place in the latent space, number of texts with each term), from all passages.

    ``docs`` has a column ``terms``.  The passages' matrix A is never built: random
    directions go through it and back, and the decomposition of the outcome, a
    table of PLACES rows, gives its leading directions.  They are scaled to have
    equal weight, since the strongest tell only languages apart.
    """
    def frequencies(texts: list[np.ndarray]) -> np.ndarray:
        out = np.zeros(TERMS + 1)
        for t in texts:
            out[np.unique(t)] += 1
        out[TERMS] = len(texts)
        return out

    found = _per_task(docs, (TERMS + 1,), frequencies)
    shared_by = np.minimum(found[:TERMS].reshape(-1, PLACES).sum(axis=0), found[TERMS])
    weight = np.sqrt(np.log((found[TERMS] + 2) / (shared_by + 1))).astype(np.float32)
    width = rank + extra
    start = np.random.default_rng(seed).standard_normal((PLACES, width)).astype(np.float32) * weight[:, None]
    start = np.concatenate([start, np.zeros((1, width), np.float32)])
    shared = docs.sparkSession.sparkContext.broadcast((weight, start))

    def there_and_back(texts: list[np.ndarray]) -> np.ndarray:
        weight, start = shared.value
        out = np.zeros((PLACES + 1, width))
        # The last passage of a text is filled up with a place of its own, which counts nothing.
        own = [np.pad(t % PLACES, (0, -len(t) % PASSAGE), constant_values=PLACES) for t in texts]
        every = np.concatenate(own or [np.empty(0, np.uint16)])
        for at in range(0, len(every), PASSAGE << 12):
            part = every[at:at + (PASSAGE << 12)]
            passages = start.take(part, axis=0).reshape(-1, PASSAGE, width).sum(axis=1)
            for k in range(width):
                out[:, k] += np.bincount(part, weights=np.repeat(passages[:, k], PASSAGE), minlength=PLACES + 1)
        return out[:PLACES] * weight[:, None]

    directions, strength, _ = np.linalg.svd(_per_task(docs, (PLACES, width), there_and_back), full_matrices=False)
    scale = np.sqrt(np.maximum(strength[:rank], 1e-6 * max(strength[0], 1e-30)))
    return (directions[:, :rank] / scale * weight[:, None]).astype(np.float32), found[:TERMS]


def in_order(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence of two term arrays."""
    places: dict[int, int] = {}
    for i, t in enumerate(item.tolist()):
        places[t] = places.get(t, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for t in text.tolist():
        hit = row & places.get(t, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


class Items:
    """Benchmark items grouped by length, ready to be compared with stretches of documents."""

    def __init__(self, ids: list[int], texts: list[np.ndarray], space: np.ndarray, common: np.ndarray,
                 cosine: float, overlap: float, answer: float):
        self.ids, self.texts = ids, texts
        self.axes = np.ascontiguousarray(space.T)
        self.words = [set(t.tolist()) for t in texts]
        self.cosine, self.overlap, self.answer = cosine, overlap, answer
        self.groups: dict[int, list[int]] = {}
        for k, t in enumerate(texts):
            if len(t):
                size = int(round(1.25 ** round(np.log(len(t)) / np.log(1.25))))
                self.groups.setdefault(max(1, size), []).append(k)
        self.places = {size: self._unit(np.array([space[texts[k] % PLACES].sum(axis=0) for k in own]))
                       for size, own in self.groups.items()}
        self.rare = {size: self._rare([self.words[k] for k in own], common) for size, own in self.groups.items()}
        self.cells = {size: self._cells([self.words[k] for k in own]) for size, own in self.groups.items()}

    def _rare(self, words: list[set[int]], common: np.ndarray) -> np.ndarray:
        """Marks terms of which every text with enough of an item's words holds at least one."""
        rare = np.zeros(TERMS, bool)
        for own in words:
            spared = len(own) - int(np.ceil(self.overlap * len(own) - 1e-9))
            rare[sorted(own, key=lambda w: (common[w], w))[:spared + 1]] = True
            if spared == len(own):
                rare[:] = True  # no word is needed
        return rare

    def _cells(self, words: list[set[int]]) -> tuple[np.ndarray, np.ndarray]:
        """The cells of each item's words, filled up with an empty one, and how many must occur."""
        cells = np.full((len(words), max(map(len, words))), CELLS)
        for row, own in zip(cells, words):
            row[:len(own)] = [w % CELLS for w in own]
        return cells, self.overlap * np.array([len(own) for own in words])

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / (np.linalg.norm(rows, axis=1, keepdims=True) + 1e-12)

    def find(self, texts: list[np.ndarray]) -> list[tuple]:
        """(text, item, cosine, overlap, answer, first word, words) for each text and item that match."""
        every = np.concatenate(texts or [np.empty(0, np.uint16)])
        lengths = np.array([len(t) for t in texts], np.int64)
        begins = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(len(every)) - np.repeat(begins[:-1], lengths)
        ends = np.repeat(begins[1:], lengths)
        best: dict[tuple[int, int], tuple] = {}
        reach = max(self.groups, default=0)
        for first in range(0, len(every), BLOCK):
            # Any stretch is the difference of two running sums.
            sums = np.zeros((len(self.axes), min(BLOCK + reach, len(every) - first) + 1))
            np.cumsum(self.axes.take(every[first:first + BLOCK + reach] % PLACES, axis=1), axis=1, out=sums[:, 1:])
            sums = np.ascontiguousarray(sums.T)
            for size, own in self.groups.items():
                start = first + np.flatnonzero(at[first:first + BLOCK] % max(1, size // 6) == 0)
                end = np.minimum(start + size, ends[start])
                spare = (end - start) // 4 + 1
                a, b = np.maximum(start - at[start], start - spare), np.minimum(ends[start], end + spare)
                if not len(start):
                    continue
                held = np.concatenate([[0], np.cumsum(self.rare[size].take(every[a[0]:b.max()]))])
                near = held[b - a[0]] > held[a - a[0]]
                start, end, a, b = start[near], end[near], a[near], b[near]
                rows = (sums[end - first] - sums[start - first]).astype(np.float32)
                likeness = self._unit(rows) @ self.places[size].T
                for i, j in self._sharing_words(every, a, b, size, *np.nonzero(likeness >= self.cosine)):
                    text = int(np.searchsorted(begins, start[i], side="right") - 1)
                    self._check(best, every[a[i]:b[i]], text, own[j], int(a[i] - begins[text]), float(likeness[i, j]))
        return [(*key, *value) for key, value in best.items()]

    def _sharing_words(self, every: np.ndarray, a: np.ndarray, b: np.ndarray, size: int,
                       stretch: np.ndarray, item: np.ndarray) -> Iterator[tuple[int, int]]:
        """The pairs of stretch and item in which enough of the item's words may occur.

        Words that share a cell count as equal, so no pair is lost that has enough of them.
        """
        cells, needed = self.cells[size]
        for k in range(0, len(stretch), 4096):
            i, j = stretch[k:k + 4096], item[k:k + 4096]
            # The stretches are in order, so equal ones stand side by side.
            row = np.concatenate([[0], np.cumsum(i[1:] != i[:-1])])
            rows = i[np.flatnonzero(np.diff(row, prepend=-1))]
            seen = np.zeros(len(rows) * (CELLS + 1), bool)
            lengths = b[rows] - a[rows]
            ends = np.cumsum(lengths)
            words = every[np.arange(ends[-1]) + np.repeat(a[rows] - ends + lengths, lengths)] % CELLS
            seen[words + np.repeat(np.arange(len(rows)) * (CELLS + 1), lengths)] = True
            enough = seen.take(cells[j] + (row * (CELLS + 1))[:, None]).sum(axis=1, dtype=np.int16) >= needed[j]
            yield from zip(i[enough].tolist(), j[enough].tolist())

    def _check(self, best: dict, around: np.ndarray, text: int, item: int, first: int, cosine: float) -> None:
        wanted = self.texts[item]
        if len(self.words[item].intersection(around.tolist())) < self.overlap * len(self.words[item]):
            return  # too few of the words occur, in whatever order
        share = in_order(wanted, around) / len(wanted)
        last = wanted[-max(1, len(wanted) // 4):]
        if share < self.overlap or in_order(last, around) < self.answer * len(last):
            return
        found = (cosine, share, in_order(last, around) / len(last), first, len(around))
        old = best.get((text, self.ids[item]))
        if old is None or (found[1], found[0], -found[3]) > (old[1], old[0], -old[3]):
            best[text, self.ids[item]] = found


def leaked_items(docs: DataFrame, benchmark: DataFrame, keys: list[str], text: str = "text", *,
                 item_id: str = "item_id", item_text: str = "text", cosine: float = 0.6, overlap: float = 0.6,
                 answer: float = 0.5, block: int = 20_000) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Columns: ``keys``, ``row_key`` (hash of keys and text), ``item_id``, ``cosine``,
    ``overlap`` (share of the item's words found in order), ``answer`` (the same for
    the item's last quarter), ``first_word`` and ``n_words`` of the stretch.  Null and
    empty texts and items match nothing.  The benchmark is compared in blocks of
    about ``block`` items, so it may be of any size.
    """
    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([terms(t).tobytes() for t in batch])

    rows = reliable_checkpoint(docs.select(*keys, F.xxhash64(*keys, text).alias("row_key"), packed(F.col(text)).alias("terms")))
    space, common = latent_space(rows)
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("item")).where("id is not null and item is not null")
    blocks = -(-items.count() // block) or 1
    kept = rows.drop("terms").schema
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    out = None
    for k in range(blocks):
        some = items.where(F.pmod(F.xxhash64("id", "item"), F.lit(blocks)) == k).orderBy("id", "item").toPandas()
        shared = docs.sparkSession.sparkContext.broadcast(
            Items([int(i) for i in some["id"]], [terms(t) for t in some["item"]], space, common, cosine, overlap, answer))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for frame in batches:
                found = shared.value.find([np.frombuffer(t, np.uint16) for t in frame["terms"]])
                hits = frame.drop(columns="terms").iloc[[f[0] for f in found]].reset_index(drop=True)
                for i, name in enumerate(("item_id", "cosine", "overlap", "answer", "first_word", "n_words"), 1):
                    hits[name] = [f[i] for f in found]
                yield hits

        part = rows.mapInPandas(search, f"{types}, item_id long, cosine double, overlap double, answer double, "
                                        "first_word long, n_words long")
        out = part if out is None else out.unionByName(part)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, order: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents in which no benchmark item was found."""
    leaks = leaked_items(docs, benchmark, [order], text, **options).select(F.col("row_key").alias("__leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs[order], docs[text]) == F.col("__leak"), "left_anti")
