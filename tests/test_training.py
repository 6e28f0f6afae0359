"""Laws of the fitted models, the registry, the exchanged training sets and replays, on the smallest tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_root
from wattframe.operators import boosting, models
from wattframe.plans import registry
from wattframe.plans.training import TrainingRun, assemble_features


@pytest.fixture(scope="module")
def run(spark):
    return TrainingRun(spark, os.path.join(data_root(), "sf0.001"))


@pytest.fixture(scope="module")
def scored(run):
    """Training and validation rows with the predictions of all models, at their default settings."""
    rows = run.scored(registry.KINDS, ("train", "validation", "forecast"))
    return run.design.select("zone_code", "ts", "split", "label").join(rows, ["zone_code", "ts"]).toPandas()


def pinball(label, predicted, q):
    return np.mean(np.maximum(q * (label - predicted), (q - 1) * (label - predicted)))


@pytest.mark.parametrize("q", [0.1, 0.5, 0.9])
def test_pinball_models_cover_their_share_and_beat_a_constant(scored, q):
    own = scored[(scored.kind == "quantile_boosting") & (scored.q == q)].dropna(subset="label")
    train, later = own[own.split == "train"], own[own.split == "validation"]
    assert len(train) > 1000 and len(later) > 600
    assert abs((train.label <= train.prediction).mean() - q) <= 0.1
    assert pinball(later.label, later.prediction, q) < pinball(later.label, np.quantile(train.label, q), q)


@pytest.mark.parametrize("kind", ["squared_boosting", "forest"])
def test_squared_models_beat_the_mean(scored, kind):
    own = scored[scored.kind == kind]
    assert np.isfinite(own.prediction).all()
    train, later = own[own.split == "train"].dropna(subset="label"), own[own.split == "validation"].dropna(subset="label")
    assert ((later.label - later.prediction) ** 2).mean() < ((later.label - train.label.mean()) ** 2).mean()
    if kind == "forest":
        assert own.prediction.between(train.label.min(), train.label.max()).all()


def test_assembled_rows_suffice_to_fit_a_model(spark, run):
    rows = assemble_features(spark, run.root)
    names, domains = rows.select("names", "domains").first()
    assert dict(zip(names, domains))["hour"] == 24 and dict(zip(names, domains))["august"] == 2
    assert all(len(r.x) == len(names) and None not in r.x for r in rows.select("x").limit(50).collect())
    zone = rows.first().zone_code
    nodes = boosting.fit(rows.where("split = 'train'"), {zone: [i for i, d in enumerate(domains) if d]},
                         [boosting.Loss("m", 0.5, 0.3, True)], rounds=3)
    assert nodes.where("tree_id >= 0").count() > 3


def test_as_many_jobs_for_twenty_zones_as_for_two(spark):
    rng = np.random.default_rng(1)
    jobs = []
    for zones in (2, 20):
        rows = [(f"z{i % zones}", [float(rng.integers(0, 5)), float(rng.normal())], float(rng.normal())) for i in range(40 * zones)]
        frame = spark.createDataFrame(rows, "zone_code STRING, x ARRAY<DOUBLE>, label DOUBLE")
        spark.sparkContext.setJobGroup(f"zones-{zones}", "fit")
        nodes = boosting.fit(frame, {f"z{i}": [0] for i in range(zones)}, [boosting.Loss("m", 0.5, 0.1)], rounds=2).toPandas()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"zones-{zones}")))
        assert nodes.zone_code.nunique() == zones
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert abs(jobs[0] - jobs[1]) <= 2 and jobs[0] > 5
