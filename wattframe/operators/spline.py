"""Filling gaps of many series at once with cubic splines or straight lines.

A not-a-knot cubic spline is global: every known point influences every
gap.  The influence of a knot decays by a factor of about 0.27 per knot, so
the series is cut into time chunks and each chunk is solved with at least
``context_points`` known points on either side of it; 32 points give agreement
with the global solve to rounding error.

Rows keep all their columns side by side and are dealt out once: to their own
chunk and, close to its edges, to the neighbouring one.  Where an outage leaves
too few known points there, the chunks that hold enough of them are added, so
long outages still see enough neighbours.  The solve of one chunk is a small
NumPy helper inside ``applyInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattframe.session import ship_package, stored

CHUNK_SECONDS = 28 * 86400
CONTEXT_POINTS = 32
# Points this close to a chunk's edge, as a share of its length, go to the next chunk too.
EDGE_SHARE = 1 / 14


# ---------------------------------------------------------------- numerics

def not_a_knot_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Second derivatives of the not-a-knot cubic spline through (x, y).

    Requires at least 4 strictly increasing knots.  The end conditions are
    folded into the first and last interior equations, leaving a
    tridiagonal system that is solved by forward elimination.
    """
    n = len(x)
    h = np.diff(x)
    d = np.diff(y) / h
    r = 6.0 * (d[1:] - d[:-1])            # equations for M_1 .. M_{n-2}
    m = n - 2
    sub = h[:-1].copy()                    # coefficient of M_{i-1}
    diag = 2.0 * (h[:-1] + h[1:])
    sup = h[1:].copy()                     # coefficient of M_{i+1}
    # M_0 = (1 + h0/h1) M_1 - (h0/h1) M_2
    diag[0] += h[0] * (1.0 + h[0] / h[1])
    sup[0] -= h[0] * h[0] / h[1]
    # M_{n-1} = (1 + hl/hp) M_{n-2} - (hl/hp) M_{n-3}
    hp, hl = h[-2], h[-1]
    diag[-1] += hl * (1.0 + hl / hp)
    sub[-1] -= hl * hl / hp
    # Thomas algorithm, on plain floats: indexing arrays one by one is slower.
    c, g = [0.0] * m, [0.0] * m
    lower, main, upper, right = sub.tolist(), diag.tolist(), sup.tolist(), r.tolist()
    c[0] = upper[0] / main[0] if m > 1 else 0.0
    g[0] = right[0] / main[0]
    for i in range(1, m):
        den = main[i] - lower[i] * c[i - 1]
        c[i] = upper[i] / den if i < m - 1 else 0.0
        g[i] = (right[i] - lower[i] * g[i - 1]) / den
    for i in range(m - 2, -1, -1):
        g[i] -= c[i] * g[i + 1]
    inner = np.array(g)
    moments = np.empty(n)
    moments[1:-1] = inner
    moments[0] = (1.0 + h[0] / h[1]) * inner[0] - (h[0] / h[1]) * inner[1]
    moments[-1] = (1.0 + hl / hp) * inner[-1] - (hl / hp) * inner[-2]
    return moments


def eval_cubic(x: np.ndarray, y: np.ndarray, moments: np.ndarray,
               at: np.ndarray) -> np.ndarray:
    i = np.clip(np.searchsorted(x, at, side="right") - 1, 0, len(x) - 2)
    x0, x1 = x[i], x[i + 1]
    h = x1 - x0
    a, b = x1 - at, at - x0
    m0, m1 = moments[i], moments[i + 1]
    return (m0 * a ** 3 / (6 * h) + m1 * b ** 3 / (6 * h)
            + (y[i] / h - m0 * h / 6) * a + (y[i + 1] / h - m1 * h / 6) * b)


def interpolate(x: np.ndarray, y: np.ndarray, at: np.ndarray,
                method: str = "cubic") -> np.ndarray:
    """Values at ``at`` from known (x, y); cubic with 4+ knots, else linear."""
    order = np.argsort(x, kind="stable")
    x, y = x[order], y[order]
    if len(x) >= 4 and method == "cubic":
        return eval_cubic(x, y, not_a_knot_moments(x, y), at)
    if len(x) >= 2:
        return np.interp(at, x, y)
    return np.full(len(at), np.nan)


# ------------------------------------------------------------- Spark plan

def _far_sources(rows: DataFrame, keys: list[str], columns: list[str], chunk: Column,
                 offset: Column, edge: float, length: float, context_points: int) -> DataFrame:
    """(keys, _chunk, _src): chunks that need known points from beyond their neighbours' edges.

    One row per series, column and chunk is compared, so this is small.
    """
    near_start, near_end = offset < edge, offset >= length - edge
    counted = rows.groupBy(*keys, chunk.alias("_chunk")).agg(F.array(*[
        F.struct(F.lit(i).alias("column"), F.count(c).alias("known"),
                 F.count(F.when(near_start, F.col(c))).alias("head"),
                 F.count(F.when(near_end, F.col(c))).alias("tail"))
        for i, c in enumerate(columns)]).alias("_c"))
    own = [*keys, "_column"]
    counted = counted.select(*keys, "_chunk", F.inline("_c").alias("_column", "_known", "_head", "_tail"))
    order = Window.partitionBy(*own).orderBy("_chunk")
    # Known points before a chunk and up to its end, and what its neighbours' edges hold of the rest.
    counted = counted.withColumn("_through", F.sum("_known").over(order)).withColumns({
        "_before": F.col("_through") - F.col("_known"),
        "_all": F.sum("_known").over(Window.partitionBy(*own)),
        "_left": F.when(F.lag("_chunk").over(order) == F.col("_chunk") - 1, F.lag("_tail").over(order)),
        "_right": F.when(F.lead("_chunk").over(order) == F.col("_chunk") + 1, F.lead("_head").over(order))})
    back = Window.partitionBy(*own).orderBy("_before").rangeBetween(Window.unboundedPreceding, -context_points)
    ahead = Window.partitionBy(*own).orderBy("_through").rangeBetween(context_points, Window.unboundedFollowing)
    whole = Window.partitionBy(*own)
    few_left = F.coalesce("_left", F.lit(0)) < F.least(F.col("_before"), F.lit(context_points))
    few_right = F.coalesce("_right", F.lit(0)) < F.least(F.col("_all") - F.col("_through"), F.lit(context_points))
    spans = counted.select(
        *keys, "_chunk",
        F.when(few_left, F.coalesce(F.max("_chunk").over(back), F.min("_chunk").over(whole))).alias("_lo"),
        F.when(few_right, F.coalesce(F.min("_chunk").over(ahead), F.max("_chunk").over(whole))).alias("_hi"))
    return (spans.groupBy(*keys, "_chunk").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
            .where("_lo is not null or _hi is not null")
            .select(*keys, "_chunk", F.explode(F.sequence(
                F.least("_lo", "_chunk"), F.greatest("_hi", "_chunk"))).alias("_src"))
            .where(F.col("_src") != F.col("_chunk")))


def fill_columns(df: DataFrame, keys: list[str], x: str, columns: list[str], **options) -> DataFrame:
    """Fill the gaps of many series, see :func:`dealt_points` for how and for the options.

    Returns keys, x, the columns, and ``filled``: whether a value was computed or, with
    ``every``, whether the row is new.
    """
    points, solve, schema = dealt_points(df, keys, x, columns, **options)
    return points.groupBy(*keys, "_chunk").applyInPandas(solve, schema)


def dealt_points(df: DataFrame, keys: list[str], x: str, columns: list[str], method: str = "cubic",
                 carry_last: bool = False, every: float | None = None,
                 chunk_seconds: float = CHUNK_SECONDS, context_points: int = CONTEXT_POINTS
                 ) -> tuple[DataFrame, Callable[[pd.DataFrame], pd.DataFrame], T.StructType]:
    """What fills nulls of each of ``columns`` in each series keyed by ``keys``, each column on its own.

    ``x`` is numeric and unique in a series.  Method 'cubic': gaps strictly
    between a series' first and last known point take the not-a-knot cubic
    spline through all its known points (straight lines with 2 or 3 known
    points, nothing with fewer).  Method 'linear': straight lines between
    neighbouring known points, and with ``carry_last`` nulls after the last
    known point repeat it.

    With ``every``, the result has a row at every such step from a series'
    first to its last row; rows between the steps are left out.

    Returns the rows, each with the chunks (``_chunk``) that need it, a function that
    fills one series in one chunk, and the schema of its result.
    """
    spark = df.sparkSession
    ship_package(spark)
    length, edge = float(chunk_seconds), float(chunk_seconds) * EDGE_SHARE
    # The rows are read twice: to count known points, and to deal them out.
    rows = stored(df.select(*keys, F.col(x).cast("double").alias(x), *[F.col(c).cast("double").alias(c) for c in columns]),
                  "series")
    chunk = F.floor(F.col(x) / length).cast("bigint")
    offset = F.col(x) - chunk * length
    none = [F.lit(None).cast("double").alias(c) for c in columns]
    empty = None
    if every:
        # Two rows for each chunk of a series hold its first and last step, also where it has no rows.
        ends = rows.groupBy(*keys).agg(F.min(x).alias("_first"), F.max(x).alias("_last"))
        step = lambda at: F.col("_first") + F.ceil((at - F.col("_first")) / every) * every
        spans = ends.select("*", F.explode(F.sequence(
            F.floor(F.col("_first") / length).cast("bigint"), F.floor(F.col("_last") / length).cast("bigint"))).alias("_chunk"))
        spans = spans.withColumns({"_from": F.greatest(F.col("_first"), step(F.col("_chunk") * length)),
                                   "_to": F.least(F.col("_last") + every / 1e6, (F.col("_chunk") + 1) * length)}).where("_from < _to")
        empty = spans.select(*keys, F.explode(F.array("_from", "_to")).alias(x), *none, "_chunk", F.lit(2).alias("_kind"))
        counted = rows.unionByName(spans.select(*keys, (F.col("_chunk") * length).alias(x), *none))
    else:
        counted = rows
    far = stored(_far_sources(counted, keys, columns, chunk, offset, edge, length, context_points), "sources")

    near = F.filter(F.array(
        F.struct(chunk.alias("_chunk"), F.lit(0).alias("_kind")),
        F.when(offset < edge, F.struct((chunk - 1).alias("_chunk"), F.lit(1).alias("_kind"))),
        F.when(offset >= length - edge, F.struct((chunk + 1).alias("_chunk"), F.lit(1).alias("_kind")))),
        lambda to: to.isNotNull())
    work = rows.select("*", F.inline(near))
    if not far.isEmpty():
        same = F.col("_src") == F.col("_at")
        for k in keys:
            same = same & F.col(f"_k_{k}").eqNullSafe(F.col(k))
        added = (rows.withColumn("_at", chunk).join(far.withColumnsRenamed({k: f"_k_{k}" for k in keys}), same)
                 .select(*keys, x, *columns, "_chunk", F.lit(1).alias("_kind")))
        work = work.unionByName(added)
    if empty is not None:
        work = work.unionByName(empty)
    schema = T.StructType([*rows.schema.fields, T.StructField("filled", T.BooleanType())])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        kind = pdf["_kind"].to_numpy()
        px = pdf[x].to_numpy(dtype="float64")
        new = np.zeros(0, dtype=bool)
        at = px[kind == 0]
        if every:
            ends_at = px[kind == 2]
            start, stop = (ends_at.min(), ends_at.max()) if len(ends_at) else (0.0, 0.0)
            at = start + every * np.arange(int(np.ceil((stop - start) / every)))
            # Points are put exactly on their step; the others take no part.
            steps = np.round((px - start) / every)
            on_step = (kind < 2) & (np.abs(px - start - steps * every) < every / 1e6)
            px = np.where(on_step, start + every * steps, np.nan)
            new = ~np.isin(at, px[kind == 0])
        elif len(at):
            new = np.zeros(len(at), dtype=bool)
        out = {k: pdf[k].iloc[np.zeros(len(at), dtype=int)].to_numpy() for k in keys} | {x: at}
        for c in columns:
            py = pdf[c].to_numpy(dtype="float64")
            known = ~np.isnan(py) & ~np.isnan(px) & (kind < 2)
            kx, first = np.unique(px[known], return_index=True)
            ky = py[known][first]
            if every:
                values = np.full(len(at), np.nan)
                _, to, of = np.intersect1d(at, kx, assume_unique=True, return_indices=True)
                values[to] = ky[of]
            else:
                values = py[kind == 0]
            if len(kx):
                gap = np.isnan(values) & (at > kx[0])
                inside, after = gap & (at < kx[-1]), gap & (at > kx[-1]) & carry_last
                if inside.any():
                    values[inside] = interpolate(kx - kx[0], ky, at[inside] - kx[0], method)
                values[after] = ky[-1]
                if not every:
                    new |= (inside | after) & ~np.isnan(values)
            out[c] = values
        return pd.DataFrame(out | {"filled": new})

    return work, solve, schema


def fill_long(long_df: DataFrame, keys: list[str], x: str = "x", value: str = "value", **options) -> DataFrame:
    """Fill one column of each series, see :func:`fill_columns`."""
    return fill_columns(long_df, keys, x, [value], **options)
