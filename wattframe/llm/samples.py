"""Bounded samples of labelled rows, drawn from the labels before any text is read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drawn(key: Column, share: Column | float) -> Column:
    """Whether a row belongs to a sample of about ``share`` of all keys; the same keys always do."""
    return F.abs(F.xxhash64(key, F.lit(7)).cast("double")) < F.lit(share) * float(1 << 63)


def class_sizes(labels: DataFrame, label: str) -> dict[bool, int]:
    """Numbers of rows with label 1 and with another label."""
    rows = labels.where(F.col(label).isNotNull()).groupBy((F.col(label) == 1).alias("one")).count().collect()
    return {r.one: r["count"] for r in rows}


def draw_labels(labels: DataFrame, key: str, label: str, most: int, each_class: bool = False) -> DataFrame:
    """About ``most`` labelled keys, or as many of each class; all of them if there are fewer.

    Whether a key is drawn depends on the key alone, so repeated rows and equal texts don't matter.
    """
    sizes = class_sizes(labels, label)
    if not each_class:
        return labels.where(drawn(F.col(key), min(1.0, most / max(1, sum(sizes.values())))))
    share = F.when(F.col(label) == 1, most / sizes.get(True, most)).otherwise(most / sizes.get(False, most))
    return labels.where(drawn(F.col(key), share))
