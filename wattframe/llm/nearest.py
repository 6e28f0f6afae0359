"""Nearest vectors through several orderings along space-filling curves.

Vectors are projected to a few dimensions and put in order along a Hilbert curve,
several times with other projections and shifts.  Vectors close to each other are
near each other in at least one ordering with high probability.  Spark sorts each
ordering by range; a query is compared with all vectors in a window around its
place, by exact distance, and the windows' best are merged.

How wide the windows must be depends on the vectors.  It is measured: for a bounded
sample of queries the true neighbours are found by brute force, and the window is
chosen so that enough of them fall into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.session import reliable_checkpoint

DIMENSIONS, BITS = 8, 7


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each row of whole numbers below ``2**bits`` on the Hilbert curve."""
    x = cells.astype(np.int64).copy()
    n = x.shape[1]
    # Undo the curve's rotations and reflections from the coarsest level down.
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(n):
            inside = (x[:, i] & bit) > 0
            swap = np.where(inside, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(inside, low, swap)
            x[:, i] ^= swap
    for i in range(1, n):
        x[:, i] ^= x[:, i - 1]
    flip = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[:, n - 1] & (1 << level)) > 0, (1 << level) - 1, 0)
    x ^= flip[:, None]
    key = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[:, i] >> level) & 1)
    return key


def _best(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k nearest of the vectors by distance, then id."""
    distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    if len(ids) > k:
        near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
        ids, distance = ids[near], distance[near]
    order = np.lexsort((ids, distance))[:k]
    return ids[order], distance[order]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(v, np.float64) for v in column])


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _orderings(distinct: DataFrame, size: int, count: int, seed: int) -> DataFrame:
    """Each vector's rank in each ordering: columns ``id, vector, ordering, rank``."""
    rng = np.random.default_rng(seed)
    axes = [np.linalg.qr(rng.standard_normal((size, size)))[0][:, :min(DIMENSIONS, size)] for _ in range(count)]
    shifts = [rng.random(a.shape[1]) for a in axes]
    squared = distinct.agg(F.avg(F.aggregate("values", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    reach = 3 * np.sqrt(squared / size)  # three deviations of a projected vector

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            if not len(frame):
                continue
            x = _matrix(frame["vector"])
            for k, (axis, shift) in enumerate(zip(axes, shifts)):
                cells = np.clip((x @ axis / reach + 1) / 4 + shift / 2, 0, 1 - 1e-9) * (1 << BITS)
                yield frame.assign(ordering=k, key=hilbert_keys(cells))

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        seen: dict[int, int] = {}
        for frame in batches:
            at = frame.groupby("ordering").cumcount() + frame["ordering"].map(lambda o: seen.get(o, 0))
            for ordering, n in frame["ordering"].value_counts().items():
                seen[ordering] = seen.get(ordering, 0) + n
            yield frame.drop(columns="key").assign(part=TaskContext.get().partitionId(), at=at.astype("int64"))

    placed = distinct.select("id", "vector").mapInPandas(place, "id long, vector binary, ordering int, key long")
    numbered = reliable_checkpoint(
        placed.repartitionByRange("ordering", "key", "id").sortWithinPartitions("ordering", "key", "id")
        .mapInPandas(number, "id long, vector binary, ordering int, part int, at long"))
    before = Window.partitionBy("ordering").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("ordering", "part").agg(F.count("*").alias("n"))  # one row for each task
               .select("ordering", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    return numbered.join(offsets, ["ordering", "part"]).select("id", "vector", "ordering", (F.col("at") + F.col("offset")).alias("rank"))


def _window(ranked: DataFrame, distinct: DataFrame, asked: DataFrame, k: int, sample: int, recall: float) -> int:
    """Rank distance within which the share ``recall`` of the sample's true neighbours lies in some ordering."""
    some = asked.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    ids, queries = some["id"].to_numpy(), _matrix(some["vector"])

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            if len(frame):
                own, vectors = frame["id"].to_numpy(), _matrix(frame["vector"])
                for query, q in zip(ids, queries):
                    found, distance = _best(q, own, vectors, k + 1)
                    yield pd.DataFrame({"query": query, "id": found, "distance": distance})

    order = Window.partitionBy("query").orderBy("distance", "id")
    true = (distinct.select("id", "vector").mapInPandas(nearest, "query long, id long, distance double")
            .where("query != id").withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).select("query", "id"))
    place = ranked.select("id", "ordering", "rank")
    asked_at = place.select(F.col("id").alias("query"), "ordering", F.col("rank").alias("query_rank")).where(F.col("query").isin(ids.tolist()))
    apart = (true.join(place, "id").join(asked_at, ["query", "ordering"])
             .groupBy("query", "id").agg(F.min(F.abs(F.col("rank") - F.col("query_rank"))).alias("apart")))
    return int(apart.agg(F.percentile("apart", F.lit(recall))).first()[0] or 0) + 1


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, *, key: str = "vec_id", vector: str = "embedding",
                    orderings: int = 8, recall: float = 0.96, sample: int = 100, block: int = 2_048, seed: int = 0) -> DataFrame:
    """The ``k`` nearest other rows of each query: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller
    key.  Null and zero vectors and those with null or non-finite components take no
    part, nor do rows without a key.  Equal vectors are searched once, so any number of
    copies is fine.  All vectors must have the same length; the most frequent one counts.
    ``sample`` queries set the width of the windows so that about ``recall`` of the true
    neighbours are found.
    """
    values = F.transform(vector, lambda x: x.cast("double"))
    rows = vectors.select(F.col(key).cast("long").alias("key"), values.alias("values"), is_query.alias("asks")).where(
        F.col("key").isNotNull() & _usable(F.col("values")))
    common = rows.groupBy(F.size("values").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = reliable_checkpoint(rows.where(F.size("values") == common.size))

    @F.pandas_udf("binary")
    def packed(column: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(v, np.float64).tobytes() for v in column])

    # Of equal vectors the k + 1 smallest keys are enough for any answer.
    copies = Window.partitionBy("values").orderBy("key")
    distinct = reliable_checkpoint(
        rows.select("values", "key").withColumn("n", F.dense_rank().over(copies)).where(F.col("n") <= k + 1)
        .groupBy("values").agg(F.array_sort(F.collect_set("key")).alias("keys"))
        .select(F.element_at("keys", 1).alias("id"), "keys", "values", packed("values").alias("vector")))
    queries = reliable_checkpoint(rows.where("asks").select(F.col("key").alias("query_id"), "values").distinct()
                                  .join(distinct.select("values", "id"), "values").select("query_id", "id"))
    asked = distinct.select("id", "vector").join(queries.select("id").distinct(), "id", "left_semi")
    if asked.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ranked = reliable_checkpoint(_orderings(distinct, common.size, orderings, seed))
    width = _window(ranked, distinct, asked, k, sample, recall)

    data = ranked.withColumn("block", F.floor(F.col("rank") / block))
    visits = (ranked.join(asked.select("id"), "id", "left_semi").select(*(F.col(c).alias(c) for c in ranked.columns))
              .withColumn("block", F.explode(F.sequence(F.floor(F.greatest(F.col("rank") - width, F.lit(0)) / block),
                                                        F.floor((F.col("rank") + width) / block)))))

    def compare(asking: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(around):
            around = around.sort_values("rank")
            ids, ranks, held = around["id"].to_numpy(), around["rank"].to_numpy(), _matrix(around["vector"])
            for query, rank, v in zip(asking["id"], asking["rank"], asking["vector"]):
                a, b = np.searchsorted(ranks, [rank - width, rank + width + 1])
                if b > a:
                    found, distance = _best(np.frombuffer(v, np.float64), ids[a:b], held[a:b], k + 1)
                    out.append(pd.DataFrame({"asked": query, "found": found, "score": distance}))
        return pd.concat(out) if out else pd.DataFrame({"asked": [], "found": [], "score": []})

    met = (visits.groupBy("ordering", "block").cogroup(data.groupBy("ordering", "block"))
           .applyInPandas(compare, "asked long, found long, score double").distinct())
    near = Window.partitionBy("asked").orderBy("score", "found")
    best = met.withColumn("n", F.row_number().over(near)).where(F.col("n") <= k + 1)
    answers = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (queries.join(best, F.col("id") == F.col("asked"))
            .join(distinct.select(F.col("id").alias("found"), "keys"), "found")
            .select("query_id", "score", F.explode("keys").alias("vec_id")).where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(answers)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
