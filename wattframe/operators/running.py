"""Running results along series, computed piece by piece.

A window over a whole series puts it into one task.  Here each series is cut into
pieces of a month: every piece is worked through on its own, only its last state is
carried over, and the pieces' states, one row for each, are combined and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pieces(keys: list[str], time: str) -> tuple[Column, object, object]:
    """A row's piece, the rows of its piece so far, and the pieces before it."""
    piece = F.date_trunc("month", F.col(time)).cast("date")
    inside = Window.partitionBy(*keys, "_piece").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    return piece, inside, before


def _with_states(rows: DataFrame, states: DataFrame, keys: list[str]) -> DataFrame:
    """Rows next to what is carried into their piece; null keys match each other."""
    own = [*keys, "_piece"]
    states = states.withColumnsRenamed({c: f"_s_{c}" for c in own})
    match = None
    for c in own:
        same = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        match = same if match is None else match & same
    return rows.join(states, match, "left").drop("_piece", *[f"_s_{c}" for c in own])


def carried_forward(df: DataFrame, keys: list[str], time: str, columns: list[str]) -> DataFrame:
    """Fill nulls with the last value before them in their series; leading nulls stay.

    Columns of any type are filled, each on its own.  Times should be unique in a series.
    """
    piece, inside, before = _pieces(keys, time)
    rows = df.withColumn("_piece", piece)
    last = rows.groupBy(*keys, "_piece").agg(*[
        F.max_by(F.struct(c), F.when(F.col(c).isNotNull(), F.col(time))).alias(f"_{c}") for c in columns])
    states = last.select(*keys, "_piece", *[F.last(f"_{c}", ignorenulls=True).over(before).alias(f"_{c}") for c in columns])
    filled = rows.withColumns({c: F.last(c, ignorenulls=True).over(inside) for c in columns})
    return _with_states(filled, states, keys).withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_{c}")[c]) for c in columns}).drop(*[f"_{c}" for c in columns])


def running_totals(df: DataFrame, keys: list[str], time: str, **values: Column) -> DataFrame:
    """Add the sum of each given value from the start of its series up to the row; nulls add nothing."""
    piece, inside, before = _pieces(keys, time)
    rows = df.withColumn("_piece", piece).withColumns({n: F.coalesce(v, F.lit(0)) for n, v in values.items()})
    sums = rows.groupBy(*keys, "_piece").agg(*[F.sum(n).alias(f"_{n}") for n in values])
    states = sums.select(*keys, "_piece", *[F.sum(f"_{n}").over(before).alias(f"_{n}") for n in values])
    summed = rows.withColumns({n: F.sum(n).over(inside) for n in values})
    return _with_states(summed, states, keys).withColumns(
        {n: F.col(n) + F.coalesce(F.col(f"_{n}"), F.lit(0)) for n in values}).drop(*[f"_{n}" for n in values])
