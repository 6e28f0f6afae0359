"""Boosted regression trees for all series at once.

Every zone has its own features and its own models, but all of them grow together.
Training rows are laid out once in blocks of binned values.  Gradients are added up per
node, feature and bin, and each node takes the best split that the sums offer.

Most zones are a single block.  Spark deals out pairs of such a zone and a loss, and a
task grows all trees of its pair, so that these models take one job together.  Larger
zones grow level by level: a job adds up the gradients of each block, and the sums are
shuffled and summed over the blocks.  The number of jobs then depends on rounds and depth
alone, and the driver only ever holds splits.  Tasks work out current predictions from
the trees grown since the blocks were last written, so there is no state that a lost
executor could take along.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.session import dealt_out, reliable_checkpoint, ship_package

#: Numeric features are split at up to BINS - 1 quantiles of their training values.
BINS = 64
#: Rows of a zone that are handled as one block: more than a year of quarter-hours.
BLOCK = 1 << 16
#: Rounds after which the predictions so far are written with the blocks.
WRITE_EVERY = 10
ACCURACY = 10_000


@dataclass(frozen=True)
class Loss:
    """What a model minimises: pinball loss at ``q``, or squared error if ``squared``."""

    kind: str
    q: float
    rate: float
    squared: bool = False

    def gradient(self, label: np.ndarray, predicted: np.ndarray) -> np.ndarray:
        return label - predicted if self.squared else np.where(label > predicted, self.q, self.q - 1.0)


@dataclass
class Tree:
    """A tree over binned values; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    depth: int
    feature: np.ndarray = field(init=False)
    left: np.ndarray = field(init=False)
    rows: np.ndarray = field(init=False)
    value: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        inner = (1 << self.depth) - 1
        self.feature = np.full(inner, -1)
        self.left = np.ones((inner, BINS), bool)  # without a split, all rows go left
        self.rows = np.zeros(2 * inner + 1)
        self.value = np.zeros(inner + 1)

    def nodes(self, bins: np.ndarray, level: int) -> np.ndarray:
        """Position within ``level`` of the node that each row reaches."""
        node = np.zeros(len(bins), np.int64)
        row = np.arange(len(bins))
        for _ in range(level):
            node = 2 * node + 2 - self.left[node, bins[row, np.maximum(self.feature[node], 0)]]
        return node - ((1 << level) - 1)

    def gradient_sums(self, bins: np.ndarray, gradient: np.ndarray, level: int) -> np.ndarray:
        """Numbers of rows and sums of gradients per node of ``level``, feature and bin."""
        width = bins.shape[1]
        cell = ((self.nodes(bins, level)[:, None] * width + np.arange(width)) * BINS + bins).ravel()
        size = (width << level) * BINS
        return np.stack([np.bincount(cell, minlength=size), np.bincount(cell, np.repeat(gradient, width), size)],
                        axis=1).reshape(1 << level, width, BINS, 2)

    def add_splits(self, level: int, splits: list[tuple]) -> None:
        """Split nodes of ``level`` as :func:`best_splits` found."""
        first = (1 << level) - 1
        for own, feature, left, n_left, n_right, *means in splits:
            node = first + own
            self.feature[node], self.left[node] = feature, left
            self.rows[node], self.rows[2 * node + 1], self.rows[2 * node + 2] = n_left + n_right, n_left, n_right
            # Mean gradients are the leaf values of squared loss; rows of a node without a split go left all the way.
            for child, mean in zip((2 * own, 2 * own + 1), means):
                self.value[child << (self.depth - level - 1)] = mean


Key = tuple[str, int]


def best_splits(sums: np.ndarray, categorical: list[int]) -> list[tuple]:
    """(node, feature, bins that go left, rows left, rows right, mean left, mean right) per node with a useful split.

    ``sums`` has the number of rows and the sum of gradients per node, feature and bin.
    The bins of categorical features are put in the order of their means first.
    """
    out = []
    for node, table in enumerate(sums):
        n, s = table[..., 0], table[..., 1]
        order = np.tile(np.arange(BINS), (len(n), 1))
        for j in categorical:
            order[j] = np.argsort(np.where(n[j] > 0, s[j] / np.maximum(n[j], 1), np.inf), kind="stable")
        n, s = np.take_along_axis(n, order, 1), np.take_along_axis(s, order, 1)
        left_n, left_s = np.cumsum(n, 1)[:, :-1], np.cumsum(s, 1)[:, :-1]
        all_n, all_s = n[0].sum(), s[0].sum()
        right_n, right_s = all_n - left_n, all_s - left_s
        inside = (left_n > 0) & (right_n > 0)
        gain = np.where(inside, left_s ** 2 / np.maximum(left_n, 1) + right_s ** 2 / np.maximum(right_n, 1), -np.inf)
        j, cut = np.unravel_index(np.argmax(gain), gain.shape)
        if all_n and gain[j, cut] > all_s ** 2 / all_n + 1e-12 * abs(gain[j, cut]):
            left = np.zeros(BINS, bool)
            left[order[j, :cut + 1]] = True
            out.append((node, int(j), left, left_n[j, cut], right_n[j, cut],
                        left_s[j, cut] / left_n[j, cut], right_s[j, cut] / right_n[j, cut]))
    return out


def split_edges(train: DataFrame) -> DataFrame:
    """(zone_code, i, edges): the values at which feature ``i`` of a zone may be split."""
    shares = F.array(*[F.lit(k / BINS) for k in range(1, BINS)])
    return (train.select("zone_code", F.posexplode("x").alias("i", "v")).groupBy("zone_code", "i")
            .agg(F.percentile_approx("v", shares, ACCURACY).alias("edges")))


def binned_blocks(train: DataFrame, edges: DataFrame, start: DataFrame, categorical: dict[str, list[int]]) -> DataFrame:
    """Training rows as blocks: binned values, labels, and the predictions of each loss.

    ``start`` has each zone's number of rows ``n`` and first predictions; ``alone`` marks zones of one block.
    """
    sizes = F.broadcast(start.select("zone_code", (1 + F.floor(F.col("n") / BLOCK)).alias("blocks")))
    rows = (train.join(sizes, "zone_code").withColumn("block", F.pmod(F.xxhash64("x", "label"), "blocks"))
            .groupBy("zone_code", "block").agg(F.sort_array(F.collect_list(F.struct("label", "x"))).alias("rows"),
                                               (F.first("blocks") == 1).alias("alone")))
    cuts = edges.groupBy("zone_code").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "edges"))), lambda e: e["edges"]).alias("edges"))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for zone, block, alone, given, edges, first in zip(*(frame[c] for c in ("zone_code", "block", "alone", "rows", "edges", "start"))):
                x = np.array([r["x"] for r in given], float)
                bins = np.empty(x.shape, np.uint8)
                for j in range(x.shape[1]):
                    known = j in categorical.get(zone, ())
                    bins[:, j] = np.clip(x[:, j], 0, BINS - 1) if known else np.searchsorted(edges[j], x[:, j])
                label = np.array([r["label"] for r in given], float)
                out.append((zone, block, alone, len(x), bins.tobytes(), label.tobytes(), np.repeat(np.array(first, float), len(x)).tobytes()))
            yield pd.DataFrame(out, columns=["zone_code", "block", "alone", "n", "bins", "label", "predicted"])

    return rows.join(cuts, "zone_code").join(start.drop("n"), "zone_code").mapInPandas(
        pack, "zone_code string, block long, alone boolean, n long, bins binary, label binary, predicted binary")


def _opened(frame: pd.DataFrame, losses: list[Loss], grown: dict[Key, list[Tree]]) -> Iterator[tuple]:
    """(zone, block, loss number, bins, labels, current predictions) of all blocks in a frame."""
    for row in frame.itertuples(index=False):
        bins = np.frombuffer(row.bins, np.uint8).reshape(row.n, -1)
        label, predicted = np.frombuffer(row.label), np.frombuffer(row.predicted).reshape(len(losses), row.n)
        for k in range(len(losses)):
            now = predicted[k].copy()
            for tree in grown.get((row.zone_code, k), ()):
                now += tree.value[tree.nodes(bins, tree.depth)]
            yield row.zone_code, row.block, k, bins, label, now


SPLITS = ("zone_code string, loss int, node int, feature int, left binary, n_left double, n_right double, "
          "mean_left double, mean_right double")


def _grow_level(blocks: DataFrame, losses: list[Loss], categorical: dict[str, list[int]], grown: dict[Key, list[Tree]],
                growing: dict[Key, Tree], level: int) -> None:
    """Add the splits of one level to the growing trees of all zones and losses."""
    shared = blocks.sparkSession.sparkContext.broadcast((grown, growing))

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grown, growing = shared.value
        for frame in frames:
            yield pd.DataFrame([(zone, k, block, growing[zone, k].gradient_sums(bins, losses[k].gradient(label, now), level).tobytes())
                                for zone, block, k, bins, label, now in _opened(frame, losses, grown)],
                               columns=["zone_code", "loss", "block", "sums"])

    def choose(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(s) for s in frame.sort_values("block")["sums"]).reshape(1 << level, -1, BINS, 2)
        return pd.DataFrame([(*key, node, j, left.tobytes(), *rest) for node, j, left, *rest in
                             best_splits(sums, categorical.get(key[0], []))], columns=[c.split()[0] for c in SPLITS.split(", ")])

    splits = (blocks.mapInPandas(parts, "zone_code string, loss int, block long, sums binary")
              .groupBy("zone_code", "loss").applyInPandas(choose, SPLITS).collect())
    for zone, k, node, feature, left, *rest in splits:
        growing[zone, k].add_splits(level, [(node, feature, np.frombuffer(left, bool), *rest)])
    shared.unpersist()


def _set_leaves(blocks: DataFrame, losses: list[Loss], grown: dict[Key, list[Tree]], growing: dict[Key, Tree]) -> None:
    """Make each leaf of the pinball losses the quantile of what is left in it to predict."""
    quantiles = sorted({loss.q for loss in losses if not loss.squared})
    if not quantiles:
        return
    shared = blocks.sparkSession.sparkContext.broadcast((grown, growing))

    def residuals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grown, growing = shared.value
        for frame in frames:
            for zone, _, k, bins, label, now in _opened(frame, losses, grown):
                if not losses[k].squared:
                    tree = growing[zone, k]
                    yield pd.DataFrame({"zone_code": zone, "loss": k, "leaf": tree.nodes(bins, tree.depth), "rest": label - now})

    found = (blocks.mapInPandas(residuals, "zone_code string, loss int, leaf int, rest double").groupBy("zone_code", "loss", "leaf")
             .agg(F.percentile_approx("rest", F.array(*map(F.lit, quantiles)), ACCURACY).alias("at")).collect())
    for r in found:
        growing[r.zone_code, r.loss].value[r.leaf] = r["at"][quantiles.index(losses[r.loss].q)]
    shared.unpersist()


def _written(blocks: DataFrame, losses: list[Loss], grown: dict[Key, list[Tree]]) -> DataFrame:
    """The blocks with the current predictions."""
    shared = blocks.sparkSession.sparkContext.broadcast(grown)

    def advance(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            now = [part[-1] for part in _opened(frame, losses, shared.value)]
            yield frame.assign(predicted=[np.concatenate(now[i:i + len(losses)]).tobytes() for i in range(0, len(now), len(losses))])

    return reliable_checkpoint(blocks.mapInPandas(advance, blocks.schema))


def _node_rows(zone: str, loss: Loss, number: int, tree: Tree, categorical: list[int]) -> list[tuple]:
    """A tree's nodes from the root down; nodes without a split become leaves."""
    out: list[list] = []
    inner = len(tree.feature)

    def add(node: int, rows: float) -> int:
        own = len(out)
        leaf = node
        while leaf < inner and tree.feature[leaf] < 0:
            leaf = 2 * leaf + 1
        row = [zone, loss.kind, loss.q, number, own, -1, -1, -1, None, None, 0.0, float(rows), 1.0]
        out.append(row)
        if node >= inner or tree.feature[node] < 0:
            row[10] = float(tree.value[leaf - inner])
            return own
        row[7] = int(tree.feature[node])
        goes_left = np.flatnonzero(tree.left[node])
        if row[7] in categorical:
            row[9] = goes_left.astype(float).tolist()
        else:
            row[8] = int(goes_left[-1])  # for now the bin; its upper edge is the threshold
        row[5], row[6] = add(2 * node + 1, tree.rows[2 * node + 1]), add(2 * node + 2, tree.rows[2 * node + 2])
        return own

    add(0, tree.rows[0])
    return [tuple(r) for r in out]


NODES = ("zone_code STRING, kind STRING, q DOUBLE, tree_id INT, node_id INT, left INT, right INT, "
         "feature INT, bin INT, categories ARRAY<DOUBLE>, value DOUBLE, cover DOUBLE, weight DOUBLE")


def grow_trees(bins: np.ndarray, label: np.ndarray, start: np.ndarray, loss: Loss, categorical: list[int], rounds: int,
               depth: int) -> Iterator[Tree]:
    """The trees of one model, grown one after the other from the predictions ``start``."""
    now = start.copy()
    for _ in range(rounds):
        tree = Tree(depth)
        gradient = loss.gradient(label, now)
        for level in range(depth):
            tree.add_splits(level, best_splits(tree.gradient_sums(bins, gradient, level), categorical))
        leaf = tree.nodes(bins, depth)
        if not loss.squared:
            order = np.lexsort((label - now, leaf))
            rest, size = (label - now)[order], np.bincount(leaf, minlength=len(tree.value))
            used = np.flatnonzero(size)
            tree.value[used] = rest[(np.cumsum(size) - size)[used] + np.maximum(np.ceil(loss.q * size[used]).astype(int), 1) - 1]
        tree.value *= loss.rate
        now += tree.value[leaf]
        yield tree


def _fit_alone(blocks: DataFrame, losses: list[Loss], categorical: dict[str, list[int]], rounds: int, depth: int) -> DataFrame:
    """The nodes of all trees of zones that are a single block, each model grown in one task."""
    def grow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                bins, label = np.frombuffer(row.bins, np.uint8).reshape(row.n, -1), np.frombuffer(row.label)
                start, nominal = np.frombuffer(row.predicted).reshape(len(losses), row.n)[row.loss], categorical.get(row.zone_code, [])
                trees = grow_trees(bins, label, start, losses[row.loss], nominal, rounds, depth)
                yield pd.DataFrame([node for number, tree in enumerate(trees) for node in
                                    _node_rows(row.zone_code, losses[row.loss], number, tree, nominal)],
                                   columns=[c.split()[0] for c in NODES.split(", ")]).astype({"bin": "Int32"})

    models = blocks.select("*", F.explode(F.array(*map(F.lit, range(len(losses))))).alias("loss"))
    return dealt_out(models, "zone_code", "loss").mapInPandas(grow, NODES)


def _fit_spread(blocks: DataFrame, zones: list[str], losses: list[Loss], categorical: dict[str, list[int]], rounds: int,
                depth: int) -> list[tuple]:
    """The nodes of all trees of zones with several blocks, grown level by level."""
    keys = [(zone, k) for zone in zones for k in range(len(losses))]
    rows: list[tuple] = []
    grown: dict[Key, list[Tree]] = {key: [] for key in keys}
    for number in range(rounds if keys else 0):
        growing = {key: Tree(depth) for key in keys}
        for level in range(depth):
            _grow_level(blocks, losses, categorical, grown, growing, level)
        _set_leaves(blocks, losses, grown, growing)
        for (zone, k), tree in growing.items():
            tree.value *= losses[k].rate
            grown[zone, k].append(tree)
            rows += _node_rows(zone, losses[k], number, tree, categorical.get(zone, []))
        if number % WRITE_EVERY == WRITE_EVERY - 1:
            blocks = _written(blocks, losses, grown)
            grown = {key: [] for key in keys}
    return rows


def fit(train: DataFrame, categorical: dict[str, list[int]], losses: list[Loss], rounds: int = 100, depth: int = 3) -> DataFrame:
    """Node tables of one model per zone and loss.

    ``train`` has ``zone_code``, ``x`` (as many values in every row of a zone, none
    missing) and ``label``; rows without a label are left out.  ``categorical`` lists the
    positions of each zone's categorical features, whose values are codes below ``BINS``.
    A model starts at the label's quantile (or mean), in a tree numbered -1, and each
    round adds ``rate`` times a tree fitted to the gradients.  The same rows give the same
    trees, in whatever order they are stored.
    """
    spark = train.sparkSession
    ship_package(spark)
    train = train.where(F.col("label").isNotNull()).select("zone_code", "x", "label")
    edges = reliable_checkpoint(split_edges(train))
    start = reliable_checkpoint(train.groupBy("zone_code").agg(F.array(*[
        F.avg("label") if loss.squared else F.percentile_approx("label", loss.q, ACCURACY) for loss in losses]).alias("start"), F.count("*").alias("n")))
    blocks = reliable_checkpoint(binned_blocks(train, edges, start, categorical))
    zones = start.collect()
    rows = [(r.zone_code, loss.kind, loss.q, -1, 0, -1, -1, -1, None, None, float(r.start[k]), float(r.n), 1.0)
            for r in zones for k, loss in enumerate(losses)]
    rows += _fit_spread(blocks.where("not alone"), [r.zone_code for r in zones if r.n >= BLOCK], losses, categorical, rounds, depth)
    nodes = spark.createDataFrame(rows, NODES).unionByName(_fit_alone(blocks.where("alone"), losses, categorical, rounds, depth))
    edge = F.get(F.col("edges"), F.col("bin")).alias("threshold")
    return nodes.join(edges.withColumnRenamed("i", "feature"), ["zone_code", "feature"], "left").select(
        "zone_code", "kind", "q", "tree_id", "node_id", "left", "right", "feature", edge, "categories", "value", "cover", "weight")
