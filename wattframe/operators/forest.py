"""Random forests of all series at once.

The trees of a forest do not depend on each other, so Spark deals out pairs of a zone
and a batch of trees.  A task grows its trees on the zone's training rows, which reach
it as binned values, one byte each; all zones take the same few jobs.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.operators.boosting import BINS, binned_blocks, split_edges
from wattframe.session import dealt_out, reliable_checkpoint, ship_package

#: Trees that a task grows one after the other.
BATCH = 10
#: ``decrease`` is what a split takes off the sum of squared errors.
NODES = ("zone_code STRING, tree_id INT, node_id INT, left INT, right INT, feature INT, threshold DOUBLE, "
         "categories ARRAY<DOUBLE>, value DOUBLE, cover DOUBLE, decrease DOUBLE")


def _best_splits(node: np.ndarray, nodes: int, bins: np.ndarray, weight: np.ndarray, label: np.ndarray,
                 categorical: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's best split among a random choice of features: feature, bins that go left, decrease (0: none).

    Bins of categorical features are put in the order of their means first.
    """
    tries = math.ceil(math.sqrt(bins.shape[1]))
    picked = np.argsort(rng.random((nodes, bins.shape[1])), axis=1)[:, :tries]
    cell = ((node[:, None] * tries + np.arange(tries)) * BINS + np.take_along_axis(bins, picked[node], 1)).ravel()
    n, s = (np.bincount(cell, np.repeat(v, tries), nodes * tries * BINS).reshape(nodes, tries, BINS)
            for v in (weight, weight * label))
    all_n, all_s = n[:, 0].sum(1), s[:, 0].sum(1)
    nominal = categorical[picked]
    order = np.argsort(np.where(n[nominal] > 0, s[nominal] / np.maximum(n[nominal], 1), np.inf), axis=1, kind="stable")
    n[nominal], s[nominal] = np.take_along_axis(n[nominal], order, 1), np.take_along_axis(s[nominal], order, 1)
    left_n, left_s = np.cumsum(n, 2)[..., :-1], np.cumsum(s, 2)[..., :-1]
    right_n, right_s = all_n[:, None, None] - left_n, all_s[:, None, None] - left_s
    gain = np.where((left_n > 0) & (right_n > 0),
                    left_s ** 2 / np.maximum(left_n, 1) + right_s ** 2 / np.maximum(right_n, 1), -np.inf).reshape(nodes, -1)
    best, each = gain.argmax(1), np.arange(nodes)
    j, cut = np.divmod(best, BINS - 1)
    most, before = gain[each, best], all_s ** 2 / all_n
    decrease = np.where(most > before + 1e-12 * np.abs(before), most - before, 0.0)
    left = np.arange(BINS) <= cut[:, None]
    own = nominal[each, j]
    place = (np.cumsum(nominal) - 1).reshape(nominal.shape)[each, j][own]
    reordered = np.zeros((len(place), BINS), bool)
    np.put_along_axis(reordered, order[place], left[own], 1)
    left[own] = reordered
    return picked[each, j], left, decrease


def grow_tree(bins: np.ndarray, label: np.ndarray, categorical: np.ndarray, edges: list[np.ndarray], depth: int,
              rng: np.random.Generator) -> pd.DataFrame:
    """The nodes of one regression tree, grown level by level on rows drawn with replacement."""
    drawn = rng.poisson(1.0, len(bins))
    if not drawn.any():
        drawn[:] = 1
    chosen = np.flatnonzero(drawn)
    bins, weight, mean = bins[chosen], drawn[chosen].astype(float), np.average(label, weights=drawn)
    label = label[chosen] - mean
    node, nodes, first, levels = np.zeros(len(bins), np.int64), 1, 0, []
    for level in range(depth + 1):
        cover = np.bincount(node, weight, nodes)
        table = pd.DataFrame({"node_id": first + np.arange(nodes), "left": -1, "right": -1, "feature": -1, "threshold": np.nan,
                              "categories": None, "value": mean + np.bincount(node, weight * label, nodes) / cover,
                              "cover": cover, "decrease": 0.0})
        levels.append(table)
        several = np.flatnonzero(np.bincount(node, minlength=nodes) > 1)
        if level == depth or not len(several):
            break
        place = np.full(nodes, -1)
        place[several] = np.arange(len(several))
        rows = place[node] >= 0
        node, bins, weight, label = place[node[rows]], bins[rows], weight[rows], label[rows]
        feature, left, decrease = _best_splits(node, len(several), bins, weight, label, categorical, rng)
        split = np.flatnonzero(decrease > 0)
        first += nodes
        nodes = 2 * len(split)
        if not nodes:
            break
        at, nominal = several[split], categorical[feature[split]]
        columns = {c: table[c].to_numpy(copy=True) for c in ("left", "right", "feature", "threshold", "categories", "decrease")}
        columns["left"][at] = first + np.arange(0, nodes, 2)
        columns["right"][at] = columns["left"][at] + 1
        columns["feature"][at], columns["decrease"][at] = feature[split], decrease[split]
        for i, k, by_category in zip(at, split, nominal):
            goes_left = np.flatnonzero(left[k])
            if by_category:
                columns["categories"][i] = goes_left.astype(float)
            else:
                columns["threshold"][i] = edges[feature[k]][goes_left[-1]]
        levels[-1] = table.assign(**columns)
        child = np.full(len(several), -1)
        child[split] = np.arange(0, nodes, 2)
        rows = child[node] >= 0
        node, bins, weight, label = node[rows], bins[rows], weight[rows], label[rows]
        node = child[node] + ~left[node, bins[np.arange(len(bins)), feature[node]]]
    return pd.concat(levels, ignore_index=True)


def fit(train: DataFrame, categorical: dict[str, list[int]], trees: int = 100, depth: int = 12, seed: int = 42) -> DataFrame:
    """The nodes of one forest per zone (see ``NODES``).

    ``train`` and ``categorical`` are as in :func:`wattframe.operators.boosting.fit`.  Each tree
    sees its own draw of a zone's rows, and each split the square root of the number of
    features.  The same rows give the same trees, in whatever order they are stored.
    """
    ship_package(train.sparkSession)
    train = train.where(F.col("label").isNotNull()).select("zone_code", "x", "label")
    edges = reliable_checkpoint(split_edges(train))
    # Trees start from nothing, so blocks carry no predictions.
    sizes = train.groupBy("zone_code").agg(F.count("*").alias("n")).withColumn("start", F.array().cast("array<double>"))
    blocks = binned_blocks(train, edges, sizes, categorical).select("zone_code", "block", "n", "bins", "label")
    by_zone = edges.groupBy("zone_code").agg(F.array_sort(F.collect_list(F.struct("i", "edges"))).alias("edges"))
    batches = F.explode(F.sequence(F.lit(0), F.lit((trees - 1) // BATCH))).alias("batch")

    def grow(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        zone, batch = key
        frame = frame.sort_values("block")
        bins = np.concatenate([np.frombuffer(b, np.uint8).reshape(n, -1) for b, n in zip(frame["bins"], frame["n"])])
        label = np.concatenate([np.frombuffer(b) for b in frame["label"]])
        cuts = [np.asarray(e["edges"]) for e in frame["edges"].iloc[0]]
        nominal = np.isin(np.arange(bins.shape[1]), categorical.get(zone, []))
        return pd.concat([
            grow_tree(bins, label, nominal, cuts, depth, np.random.default_rng([seed, zlib.crc32(zone.encode()), tree]))
            .assign(zone_code=zone, tree_id=tree) for tree in range(batch * BATCH, min(trees, (batch + 1) * BATCH))])

    return (dealt_out(reliable_checkpoint(blocks).join(by_zone, "zone_code").select("*", batches), "zone_code", "batch")
            .groupBy("zone_code", "batch").applyInPandas(grow, NODES))
