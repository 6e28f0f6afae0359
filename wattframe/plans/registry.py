"""Saved models and the table that lists them, so that forecasts can be repeated without refitting.

A saved model is a folder with its tree nodes, the names of its features and what
stands in for missing ones: all that scoring needs.  Each training run adds a version
to the registry; entries and models of earlier runs stay as they are.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.operators import models, selection
from wattframe.plans.training import BAND_QUANTILES, KIND_NAMES, TrainingRun
from wattframe.session import scratch_path

KINDS = [*(("quantile_boosting", q) for q in BAND_QUANTILES), ("squared_boosting", 0.5), ("forest", 0.5)]
ENTRY = ("zone_code STRING, kind STRING, quantile DOUBLE, path STRING, train_start TIMESTAMP, train_end TIMESTAMP, "
         "n_train BIGINT, features ARRAY<STRING>")


def predict(spark: SparkSession, paths: list[str], rows: DataFrame) -> DataFrame:
    """Predictions of saved models for rows of the split feature table of their zones.

    ``paths`` come from one run's entries.  Nothing but the models and ``rows`` is read.
    Columns: zone_code, kind and q of the model, ts, its prediction, and summaries of
    its trees.  Missing predictors take the values saved with the model.
    """
    saved = spark.read.parquet(*paths)
    about = saved.groupBy("zone_code").agg(F.first("features").alias("features"), F.first("fills").alias("fills"))
    chosen = about.select("zone_code", F.explode("features").alias("feature"))
    design = models.impute(models.design_rows(rows, chosen), about.select("zone_code", "fills"))
    return models.score(design, saved.drop("features", "fills")).drop("base_value", "shap")
