"""Each zone's tree ensembles, stored and scored as node tables.

Each zone has its own selected features and its own models.  The models of all zones
grow together (see ``boosting`` and ``forest``).  Only feature names and the splits of
boosted trees ever reach the driver.  Scoring and
attribution run on the cluster: rows to score are co-grouped with their zone's node
table and evaluated in NumPy.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.operators import boosting, forest, selection
from wattframe.operators import trees as T
from wattframe.session import dealt_out, ship_package, stored

# Categorical features with fixed domains (codes 0 .. n-1 after encoding).
CATEGORICAL_DOMAINS = {"hour": 24, "weekday": 7, "month": 12, "august": 2, "holiday": 3}
BOOSTING = {"rounds": 100, "depth": 3, "rates": {"quantile_boosting": 0.05, "squared_boosting": 0.1}}
FOREST = {"numTrees": 100, "maxDepth": 12, "seed": 42}
SCORE_BATCH = 1024
#: Trees whose attributions are summed in one task.
EXPLAIN_BATCH = 10


# ------------------------------------------------------------ design rows

def design_rows(split_rows: DataFrame, selected: DataFrame) -> DataFrame:
    """(zone_code, ts, slot_local, split, label, features) of all rows to train on or to predict."""
    rows = selection.named_features(split_rows.where(F.col("split").isin("train", "validation", "forecast")), selected)
    return rows.select("zone_code", "ts", "slot_local", "split", F.col("actual_load").alias("label"), "features")


def _model_values() -> Column:
    """The values of ``features`` as models take them: months count from 0."""
    return F.transform("features", lambda f: F.when(f["feature"] == "month", f["value"] - 1).otherwise(f["value"]))


def training_means(design: DataFrame) -> DataFrame:
    """(zone_code, fills): what stands in for missing predictors, their means over training rows, else 0."""
    return (design.where(F.col("split") == "train").select("zone_code", F.posexplode(_model_values()).alias("i", "v"))
            .groupBy("zone_code", "i").agg(F.coalesce(F.avg("v"), F.lit(0.0)).alias("m"))
            .groupBy("zone_code").agg(F.array_sort(F.collect_list(F.struct("i", "m"))).alias("_m"))
            .select("zone_code", F.transform("_m", lambda e: e["m"]).alias("fills")))


def impute(design: DataFrame, fills: DataFrame) -> DataFrame:
    """Add ``x``, the values with missing ones filled, and ``missing``, the positions that were filled."""
    return (design.join(F.broadcast(fills), "zone_code", "left")
            .withColumn("raw", _model_values())
            .withColumn("x", F.transform("raw", lambda v, i: F.coalesce(v, F.get(F.col("fills"), i), F.lit(0.0))))
            .withColumn("missing", F.filter(F.transform("raw", lambda v, i: F.when(v.isNull(), i)), lambda i: i.isNotNull()))
            .drop("raw", "fills"))


def vector_metadata(names: list[str]) -> dict:
    nominal, numeric = [], []
    for i, n in enumerate(names):
        if n in CATEGORICAL_DOMAINS:
            nominal.append({"idx": i, "name": n, "num_vals": CATEGORICAL_DOMAINS[n]})
        else:
            numeric.append({"idx": i, "name": n})
    attrs = {}
    if nominal:
        attrs["nominal"] = nominal
    if numeric:
        attrs["numeric"] = numeric
    return {"ml_attr": {"attrs": attrs, "num_attrs": len(names)}}


# ------------------------------------------------------------ node tables

def mllib_node_table(spark, saved_path: str, weights: list[float]) -> DataFrame:
    """Node table read back from a saved MLlib tree-ensemble model."""
    data = spark.read.parquet(f"{saved_path}/data")
    n = F.col("nodeData")
    split = n["split"]
    weight_map = F.create_map(*[x for i, w in enumerate(weights)
                                for x in (F.lit(i), F.lit(float(w)))])
    return data.select(
        F.col("treeID").cast("int").alias("tree_id"), n["id"].cast("int").alias("node_id"),
        n["leftChild"].cast("int").alias("left"), n["rightChild"].cast("int").alias("right"),
        split["featureIndex"].cast("int").alias("feature"),
        F.when(split["numCategories"] < 0, F.try_element_at(
            split["leftCategoriesOrThreshold"], F.lit(1))).alias("threshold"),
        F.when(split["numCategories"] >= 0,
               split["leftCategoriesOrThreshold"]).alias("categories"),
        n["prediction"].alias("value"), n["impurityStats"][0].alias("cover"),
        weight_map[F.col("treeID").cast("int")].alias("weight"))


# ----------------------------------------------------------------- fitting

def _fit_forests(train: DataFrame, categorical: dict[str, list[int]], model_dir: str) -> DataFrame:
    """Fit every zone's forest and save it in a folder of its own; the node tables."""
    nodes = forest.fit(train, categorical, FOREST["numTrees"], FOREST["maxDepth"], FOREST["seed"])
    nodes.write.partitionBy("zone_code").parquet(f"{model_dir}/forest")
    return saved_forests(train.sparkSession, model_dir).select(
        "zone_code", F.lit("forest").alias("kind"), F.lit(0.5).alias("q"), "tree_id", "node_id", "left", "right", "feature",
        "threshold", "categories", "value", "cover", F.lit(1.0 / FOREST["numTrees"]).alias("weight"))


def saved_forests(spark, model_dir: str) -> DataFrame:
    return spark.read.schema(forest.NODES).parquet(f"{model_dir}/forest")


def fit_models(design: DataFrame, selected: dict[str, list[str]], kinds: list[tuple[str, float]], model_dir: str) -> DataFrame:
    """Fit every zone's model of each (kind, q); the stored union of their node tables."""
    losses = [boosting.Loss(kind, q, BOOSTING["rates"][kind], kind == "squared_boosting") for kind, q in kinds if kind != "forest"]
    categorical = {z: [i for i, n in enumerate(names) if n in CATEGORICAL_DOMAINS] for z, names in selected.items()}
    train = design.where(F.col("split") == "train")
    tables = []
    if losses:
        tables.append(stored(boosting.fit(train, categorical, losses, BOOSTING["rounds"], BOOSTING["depth"]), "boosted-trees"))
    if len(losses) < len(kinds):
        tables.append(_fit_forests(train, categorical, model_dir))
    return reduce(DataFrame.unionByName, tables)


# ----------------------------------------------------------------- scoring

SCORE_SCHEMA = ("zone_code STRING, kind STRING, q DOUBLE, ts TIMESTAMP, "
                "prediction DOUBLE, tree_mean DOUBLE, p10 DOUBLE, p50 DOUBLE, p90 DOUBLE, "
                "base_value DOUBLE, shap ARRAY<DOUBLE>")


def score(rows: DataFrame, nodes: DataFrame, explain: bool = False) -> DataFrame:
    """Score rows with their zone's models; optionally attribute them.

    Rows (zone_code, ts, x) are co-grouped with the node tables on
    zone_code, so each zone's trees meet only that zone's rows, and rows
    are processed in bounded batches.  prediction is the weighted tree sum;
    tree_mean and p10/p50/p90 summarise the unweighted per-tree predictions
    (used for forests).
    """
    want_shap = bool(explain)
    ship_package(rows.sparkSession)

    def run(key, xs: pd.DataFrame, ns: pd.DataFrame) -> pd.DataFrame:
        out = []
        if xs.empty or ns.empty:
            return pd.DataFrame(columns=[c.split()[0] for c in SCORE_SCHEMA.split(", ")])
        for (kind, q), model_nodes in ns.groupby(["kind", "q"], sort=False):
            grown = model_nodes[model_nodes["tree_id"] >= 0]
            offset = float(model_nodes.loc[model_nodes["tree_id"] < 0, "value"].sum())
            for start in range(0, len(xs), SCORE_BATCH):
                part = xs.iloc[start:start + SCORE_BATCH]
                weights, per_tree = T.predict_nodes(grown, np.vstack(part["x"].to_numpy()).astype(float))
                pred = offset + per_tree @ weights
                res = pd.DataFrame({
                    "zone_code": part["zone_code"].to_numpy(), "kind": kind, "q": q,
                    "ts": part["ts"].to_numpy(), "prediction": pred,
                    "tree_mean": per_tree.mean(axis=1),
                    "p10": T.interpolated_quantile(per_tree, 0.1),
                    "p50": T.interpolated_quantile(per_tree, 0.5),
                    "p90": T.interpolated_quantile(per_tree, 0.9)})
                res["base_value"] = np.nan
                res["shap"] = None
                out.append(res)
        return pd.concat(out, ignore_index=True)

    scored = (rows.select("zone_code", "ts", "x").groupBy("zone_code")
              .cogroup(nodes.groupBy("zone_code"))
              .applyInPandas(run, SCORE_SCHEMA))
    if not want_shap:
        return scored
    attributions = attribute(rows, nodes)
    return (scored.drop("base_value", "shap")
            .join(attributions, ["zone_code", "kind", "q", "ts"], "left"))


ATTR_SCHEMA = ("zone_code STRING, kind STRING, q DOUBLE, ts TIMESTAMP, "
               "base_value DOUBLE, shap ARRAY<DOUBLE>")


def attribute(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Weighted TreeSHAP of each row under its zone's ensembles.

    Trees are independent, so the work is keyed by (zone, model, batch of trees):
    each row is paired with each batch of its zone's model, a task sums the
    attributions of its trees, and a grouped aggregation sums those of the batches.
    """
    ship_package(rows.sparkSession)
    model_key = ["zone_code", "kind", "q"]
    batch = F.floor(F.col("tree_id") / EXPLAIN_BATCH)  # -1 for the constant start value
    batches = (nodes.groupBy(*model_key).agg(F.max(batch).alias("_last"))
                .select(*[F.col(c).alias(f"_{c}") for c in model_key], "_last"))
    keyed = (rows.select("zone_code", "ts", "x")
             .join(batches, F.col("zone_code") == F.col("_zone_code"))
             .select(*[F.col(f"_{c}").alias(c) for c in model_key], "ts", "x",
                     F.explode(F.sequence(F.lit(-1), F.col("_last"))).alias("batch")))

    def run(key, xs: pd.DataFrame, ns: pd.DataFrame) -> pd.DataFrame:
        cols = ["zone_code", "kind", "q", "ts", "base_value", "shap"]
        if xs.empty or ns.empty:
            return pd.DataFrame(columns=cols)
        x = np.vstack(xs["x"].to_numpy()).astype(float)
        if int(ns["tree_id"].iloc[0]) < 0:
            base, phi = float(ns["value"].sum()), np.zeros_like(x)
        else:
            base, phi = T.explain(T.ensemble(ns), x, x.shape[1])
        return pd.DataFrame({"zone_code": xs["zone_code"].to_numpy(),
                             "kind": xs["kind"].to_numpy(), "q": xs["q"].to_numpy(),
                             "ts": xs["ts"].to_numpy(), "base_value": base,
                             "shap": list(phi)})

    per_batch = (dealt_out(keyed, *model_key, "batch").groupBy(*model_key, "batch")
                 .cogroup(dealt_out(nodes.withColumn("batch", batch), *model_key, "batch").groupBy(*model_key, "batch"))
                 .applyInPandas(run, ATTR_SCHEMA))
    cells = per_batch.select(*model_key, "ts", "base_value",
                            F.posexplode("shap").alias("i", "v"))
    summed = cells.groupBy(*model_key, "ts", "i").agg(F.sum("v").alias("v"))
    base = per_batch.groupBy(*model_key, "ts").agg(F.sum("base_value").alias("base_value"))
    arrays = (summed.groupBy(*model_key, "ts")
              .agg(F.array_sort(F.collect_list(F.struct("i", "v"))).alias("_s"))
              .select(*model_key, "ts", F.transform("_s", lambda e: e["v"]).alias("shap")))
    return base.join(arrays, [*model_key, "ts"], "left")


def feature_importance(spark, model_dir: str, selected: dict[str, list[str]]) -> DataFrame:
    """Impurity importance of each zone forest's features, normalised to 1.

    Read from the saved forests: every split adds what it takes off the squared
    error to its feature; totals are averaged over trees (a constant factor) and
    normalised per zone.  Unused features get 0.
    """
    totals = (saved_forests(spark, model_dir).where("left >= 0").groupBy("zone_code", F.col("feature").alias("i"))
              .agg(F.sum("decrease").alias("d")))
    names = spark.createDataFrame([(z, i, n) for z, ns in selected.items()
                                   for i, n in enumerate(ns)],
                                  "zone_code STRING, i INT, feature STRING")
    per = names.join(totals, ["zone_code", "i"], "left").withColumn(
        "d", F.coalesce("d", F.lit(0.0)))
    zone_total = F.sum("d").over(Window.partitionBy("zone_code"))
    return per.select("zone_code", "feature",
                      F.coalesce(F.try_divide(F.col("d"), zone_total), F.lit(0.0))
                      .alias("importance"))


def selection_map(selected: DataFrame) -> dict[str, list[str]]:
    """Zone -> sorted feature names (feature names only reach the driver)."""
    rows = (selected.groupBy("zone_code")
            .agg(F.array_sort(F.collect_list("feature")).alias("f")).collect())
    return {r["zone_code"]: list(r["f"]) for r in rows}
