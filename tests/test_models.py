"""Model laws on a small planted signal built for the test."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from wattframe.operators import boosting, forest, models
from wattframe.operators import trees as T


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    n = 400
    hour = rng.integers(0, 24, n).astype(float)
    temp = rng.normal(10, 5, n)
    y = 1000 + 40 * np.sin(hour / 24 * 2 * np.pi) - 12 * temp + rng.normal(0, 5, n)
    pdf = pd.DataFrame({"x": [[h, t] for h, t in zip(hour, temp)], "label": y})
    df = spark.createDataFrame(pdf, "x array<double>, label double")
    meta = models.vector_metadata(["hour", "temp_median"])
    return df.select(array_to_vector("x").alias("features", metadata=meta), "x", "label")


@pytest.fixture(scope="module")
def boosted(planted):
    """Models of three quantiles, grown together."""
    return boosting.fit(planted.withColumn("zone_code", F.lit("z")), {"z": [0]},
                        [boosting.Loss("quantile_boosting", q, 0.3) for q in (0.1, 0.5, 0.9)], rounds=40, depth=3).toPandas()


@pytest.mark.parametrize("q", [0.1, 0.5, 0.9])
def test_pinball_boosting_covers_q(planted, boosted, q):
    nodes = boosted[boosted.q == q]
    trees = T.ensemble(nodes[nodes.tree_id >= 0])
    start = nodes[nodes.tree_id < 0].value.item()
    pdf = planted.select("x", "label").toPandas()
    x = np.vstack(pdf["x"].to_numpy())
    pred = start + T.predict_trees(trees, x).sum(axis=1)
    share = float(np.mean(pdf["label"].to_numpy() <= pred))
    assert abs(share - q) <= 0.1
    loss = lambda p: np.mean(np.maximum(q * (pdf.label - p), (q - 1) * (pdf.label - p)))
    assert loss(pred) < loss(np.quantile(pdf.label, q))


def test_forest_node_table_matches_mllib(spark, planted):
    model = RandomForestRegressor(numTrees=10, maxDepth=6, seed=42,
                                  featureSubsetStrategy="sqrt").fit(planted)
    path = tempfile.mkdtemp(prefix="forest-") + "/m"
    model.write().save(path)
    nodes = models.mllib_node_table(spark, path, [0.1] * 10).toPandas()
    trees = T.ensemble(nodes)
    pdf = model.transform(planted).select("x", "prediction").toPandas()
    x = np.vstack(pdf["x"].to_numpy())
    mean = T.predict_trees(trees, x).mean(axis=1)
    assert np.allclose(mean, pdf["prediction"], rtol=1e-9)
    base, phi = T.explain(trees, x[:20], 2)
    assert np.allclose(base + phi.sum(axis=1), mean[:20], rtol=1e-9)
    q = T.predict_trees(trees, x[:20])
    assert (T.interpolated_quantile(q, 0.1) <= T.interpolated_quantile(q, 0.9)).all()


def test_forests_of_all_zones_grow_in_the_same_jobs(spark):
    """The node tables hold what they promise, and more zones take no more jobs."""
    rng, jobs = np.random.default_rng(2), []
    hour, temp = rng.integers(0, 24, 300).astype(float), rng.normal(10, 5, 300)
    for zones in (2, 8):
        rows = [(f"z{z}", [h, t], 10 * (h % 3) - t + z) for z in range(zones) for h, t in zip(hour.tolist(), temp.tolist())]
        frame = spark.createDataFrame(rows, "zone_code string, x array<double>, label double")
        spark.sparkContext.setJobGroup(f"forests{zones}", "")
        nodes = forest.fit(frame, {f"z{z}": [0] for z in range(zones)}, trees=12, depth=6).toPandas()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"forests{zones}")))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert nodes.groupby("zone_code").tree_id.nunique().eq(12).all() and nodes.zone_code.nunique() == zones
    assert jobs[1] <= jobs[0] + 2
    own = nodes[nodes.zone_code == "z1"].assign(weight=1 / 12)
    x = np.column_stack([hour, temp])
    weight, trees = T.predict_nodes(own, x)
    label = 10 * (hour % 3) - temp + 1
    assert np.allclose(trees, T.predict_trees(T.ensemble(own), x))
    assert np.mean((trees @ weight - label) ** 2) < 0.1 * label.var()
    inner = own[own.left >= 0].merge(own, left_on=["tree_id", "left"], right_on=["tree_id", "node_id"], suffixes=("", "_l")).merge(
        own, left_on=["tree_id", "right"], right_on=["tree_id", "node_id"], suffixes=("", "_r"))
    assert np.allclose(inner.cover, inner.cover_l + inner.cover_r)
    assert np.allclose(inner.decrease, inner.cover_l * (inner.value_l - inner.value) ** 2 + inner.cover_r * (inner.value_r - inner.value) ** 2)


def test_zones_of_several_blocks_get_the_same_boosted_trees(planted, boosted, monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK", 100)
    spread = boosting.fit(planted.withColumn("zone_code", F.lit("z")), {"z": [0]},
                          [boosting.Loss("quantile_boosting", q, 0.3) for q in (0.1, 0.5, 0.9)], rounds=2, depth=3).toPandas()
    key = ["q", "tree_id", "node_id"]
    both = spread.merge(boosted, on=key, suffixes=("", "_whole"))
    assert len(both) == len(spread) and (both.feature == both.feature_whole).all()
    assert np.allclose(both.value, both.value_whole)


def test_more_rounds_of_boosting_take_no_more_jobs(spark, planted):
    jobs = []
    for rounds in (2, 12):
        spark.sparkContext.setJobGroup(f"rounds{rounds}", "")
        nodes = boosting.fit(planted.withColumn("zone_code", F.lit("z")), {"z": [0]},
                             [boosting.Loss("m", 0.5, 0.1), boosting.Loss("s", 0.5, 0.1, True)], rounds=rounds).toPandas()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"rounds{rounds}")))
        assert nodes[nodes.tree_id >= 0].groupby("kind").tree_id.nunique().to_dict() == {"m": rounds, "s": rounds}
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 2
