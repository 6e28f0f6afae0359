"""The training job: select features, fit and backtest models, forecast, explain.

A :class:`TrainingRun` prepares the split feature table and the per-zone
design rows once, fits the model kinds it is asked for (all zones together) and
keeps the node tables for scoring.
Query functions take ``(spark, root)``; fitted models are saved under the
shared folder, or under ``model_dir`` when one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.operators import calibration, evaluate, models, selection
from wattframe.plans import features as feature_plans
from wattframe.session import input_signature, memoised, reliable_checkpoint, scratch_path, stored
from wattframe.sources import text_tables
from wattframe.sources.tables import table_path

KIND_NAMES = {"quantile_boosting": "Xgb", "squared_boosting": "Cat", "forest": "RF"}
MODEL_ORDER = ["Xgb", "Cat", "RF"]
BACKTEST_METHODS = ["Xgb", "Cat", "RF", "mean", "mix", "Entsoe", "Lag_364"]
BAND_QUANTILES = (0.1, 0.5, 0.9)


class TrainingRun:
    """Shared state of one training run over the tables of ``root``."""

    def __init__(self, spark: SparkSession, root: str, model_dir: str | None = None,
                 model_input: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.model_input = model_input
        self.model_dir = model_dir or scratch_path(spark, "models")
        # A model input is told apart by the files it reads.
        given = tuple(sorted(model_input.inputFiles())) if model_input is not None else None
        self.key = ("training", root, model_dir, given, input_signature(
            spark, [table_path(root, n) for n in feature_plans.FEATURE_INPUTS]))
        (self.split, self.ranking, self.selected_df, self.selected,
         self.design, self.fills) = memoised(spark, self.key + ("prepared",), self._prepare)
        self._nodes: dict[tuple[str, float], DataFrame] = {}

    def _prepare(self):
        split = feature_plans._split(self.spark, self.root, self.model_input, keep=True)
        train = split.where(F.col("split") == "train")
        ranking = reliable_checkpoint(selection.spearman_ranking(train))
        selected_df = reliable_checkpoint(selection.select_features(ranking))
        selected = models.selection_map(selected_df)
        rows = stored(models.design_rows(split, selected_df), "design")
        fills = reliable_checkpoint(models.training_means(rows))
        return split, ranking, selected_df, selected, models.impute(rows, fills), fills

    def nodes(self, kinds: list[tuple[str, float]]) -> DataFrame:
        """Node tables of the given (kind, q) models, fitting those not yet fitted.

        Fitted node tables are kept per application and input files, so a
        later query over the same inputs reuses them instead of refitting.
        """
        shared = memoised(self.spark, self.key + ("nodes",), dict)
        todo = [k for k in kinds if k not in shared]
        if todo:
            fitted = models.fit_models(self.design, self.selected, todo, self.model_dir)
            for k in todo:
                shared[k] = (fitted.where((F.col("kind") == k[0]) & (F.col("q") == k[1])),
                             self.model_dir)
        self._nodes = {k: shared[k][0] for k in kinds}
        self.fitted_dirs = {k: shared[k][1] for k in kinds}
        out = None
        for k in kinds:
            out = self._nodes[k] if out is None else out.unionByName(self._nodes[k])
        return out

    def scored(self, kinds, splits=("validation", "forecast"), explain=False) -> DataFrame:
        rows = self.design.where(F.col("split").isin(*splits))
        return models.score(rows, self.nodes(kinds), explain=explain)

    def predictions(self, splits=("validation",)) -> DataFrame:
        """Per row: the three models' predictions next to truth and baselines."""
        s = self.scored([("quantile_boosting", 0.5), ("squared_boosting", 0.5),
                         ("forest", 0.5)], splits)
        wide = s.groupBy("zone_code", "ts").agg(
            F.max(F.when(F.col("kind") == "quantile_boosting", F.col("prediction"))).alias("Xgb"),
            F.max(F.when(F.col("kind") == "squared_boosting", F.col("prediction"))).alias("Cat"),
            F.max(F.when(F.col("kind") == "forest", F.col("p50"))).alias("RF"))
        rows = self.split.select("zone_code", "ts", "slot_local", "split", "actual_load",
                                 "load_forecast", "seasonal_lag")
        out = rows.join(wide, ["zone_code", "ts"])
        mean, mix = evaluate.blend(F.col("Xgb"), F.col("RF"), F.hour("slot_local"))
        return out.withColumns({"mean": mean, "mix": mix,
                                "Entsoe": F.col("load_forecast"),
                                "Lag_364": F.col("seasonal_lag")})

    def backtest(self) -> DataFrame:
        p = self.predictions()
        long = p.select("zone_code", "ts", "actual_load", F.explode(F.array(*[
            F.struct(F.lit(m).alias("method"), F.col(m).alias("forecast"))
            for m in BACKTEST_METHODS])).alias("m")).select(
            "zone_code", "ts", F.col("m.method").alias("method"),
            F.col("m.forecast").alias("forecast"), F.col("actual_load").alias("y_true"))
        scores = evaluate.score_methods(long, ["zone_code"], BACKTEST_METHODS)
        return evaluate.mark_best(scores, ["zone_code"], MODEL_ORDER, among=MODEL_ORDER).select(
            "zone_code", "method", "wape", "n_rows", "is_best")

    def winners(self) -> DataFrame:
        names = F.create_map(*[x for k, v in KIND_NAMES.items() for x in (F.lit(v), F.lit(k))])
        return (reliable_checkpoint(self.backtest()).where("is_best")
                .select("zone_code", F.col("method").alias("model"),
                        names[F.col("method")].alias("kind")))

    def winner_scores(self, explain: bool = False) -> DataFrame:
        """Forecast rows scored by their zone's winning model, with ``forecast`` and ``model_output``."""
        winners = self.winners()
        nodes = self.nodes([(k, 0.5) for k in KIND_NAMES]).join(winners.select("zone_code", "kind"),
                                                                ["zone_code", "kind"], "left_semi")
        rows = self.design.where(F.col("split") == "forecast")
        is_rf = F.col("kind") == "forest"
        return (models.score(rows, nodes, explain=explain).join(winners, ["zone_code", "kind"])
                .withColumns({"forecast": F.when(is_rf, F.col("p50")).otherwise(F.col("prediction")),
                              "model_output": F.when(is_rf, F.col("tree_mean")).otherwise(F.col("prediction"))}))

    def forecast_and_explain(self) -> DataFrame:
        rows = self.design.where(F.col("split") == "forecast").select(
            "zone_code", "ts", "slot_local", F.col("features.feature").alias("names"))
        return self.winner_scores(explain=True).join(rows, ["zone_code", "ts"]).select(
            "zone_code", "ts", "slot_local", "model", "forecast", "model_output", "base_value",
            F.arrays_zip(F.col("names").alias("feature"), F.col("shap").alias("shap"))
            .cast("array<struct<feature:string,shap:double>>").alias("attributions"))

    def timeline(self, explained: DataFrame | None = None) -> DataFrame:
        explained = explained if explained is not None else self.forecast_and_explain()
        winners = self.winners()
        val = (self.predictions().join(winners.select("zone_code", "model"), "zone_code")
               .select("zone_code", "ts", "slot_local",
                       F.expr("CASE model WHEN 'Xgb' THEN Xgb WHEN 'Cat' THEN Cat "
                              "ELSE RF END").alias("forecasted"),
                       F.lit("Val").alias("status")))
        train = (self.split.where(F.col("split") == "train")
                 .select("zone_code", "ts", "slot_local",
                         F.col("actual_load").alias("forecasted"), F.lit("Train").alias("status")))
        fc = explained.select("zone_code", "ts", "slot_local",
                              F.col("forecast").alias("forecasted"),
                              F.lit("Forecast").alias("status"))
        return train.unionByName(val).unionByName(fc)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Rows that a model can be fitted on as they are.

    ``x`` has one value for each of ``names``; where ``domains`` has a number, the feature is
    categorical and its values are codes below it.  ``missing`` lists the names of
    predictors that were missing and stand at their training mean.
    """
    design = TrainingRun(spark, root).design
    sizes = F.create_map(*[F.lit(x) for pair in models.CATEGORICAL_DOMAINS.items() for x in pair])
    return design.select("zone_code", "ts", "split", "label", F.col("features.feature").alias("names"),
                         F.transform("features", lambda f: F.try_element_at(sizes, f["feature"])).alias("domains"), "x",
                         F.transform("missing", lambda i: F.get(F.col("features"), i)["feature"]).alias("missing"))


def training_set_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's labelled rows with named features, handed over as CSV and read back."""
    folder = scratch_path(spark, "training-sets")
    text_tables.write_training_sets(TrainingRun(spark, root).design, folder)
    return text_tables.read_training_sets(spark, folder)


def _zone_predictions(run: TrainingRun, kind: str) -> DataFrame:
    s = run.scored([(kind, 0.5)])
    return (s.join(run.design.select("zone_code", "ts", "split"), ["zone_code", "ts"])
            .select("zone_code", "ts", "split", "prediction"))


def fit_quantile_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Median pinball-loss boosting per zone: validation and forecast predictions."""
    return _zone_predictions(TrainingRun(spark, root), "quantile_boosting")


def fit_squared_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Squared-loss boosting per zone: validation and forecast predictions."""
    return _zone_predictions(TrainingRun(spark, root), "squared_boosting")


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest per zone (mean of trees): validation and forecast predictions."""
    return _zone_predictions(TrainingRun(spark, root), "forest")


def forest_quantile(spark: SparkSession, root: str) -> DataFrame:
    """Interpolated 10/50/90 percent quantiles of the forest's tree predictions."""
    s = TrainingRun(spark, root).scored([("forest", 0.5)])
    return s.select("zone_code", "ts", "p10", "p50", "p90")


def quantile_forecast_bands(spark: SparkSession, root: str) -> DataFrame:
    """10-90 percent band and median from pinball boosting at three quantiles."""
    run = TrainingRun(spark, root)
    s = run.scored([("quantile_boosting", q) for q in BAND_QUANTILES])
    wide = s.groupBy("zone_code", "ts").agg(
        F.array_sort(F.collect_list("prediction")).alias("_p"))
    return (wide.join(run.design.select("zone_code", "ts", "split"), ["zone_code", "ts"])
            .select("zone_code", "ts", "split", F.col("_p")[0].alias("p10"),
                    F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p90")))


def forecast_interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of the validation week's loads inside each zone's forest and boosting bands."""
    run = TrainingRun(spark, root)
    bands = forest_quantile(spark, root).withColumn("band", F.lit("forest")).unionByName(
        quantile_forecast_bands(spark, root).withColumn("band", F.lit("boosting")), allowMissingColumns=True)
    return calibration.band_coverage(run.split.where(F.col("split") == "validation"), bands)


def forecast_feature_range(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows whose feature values training never saw, per zone and feature."""
    return calibration.unseen_values(TrainingRun(spark, root).design)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity-based importance of every feature of each zone's forest."""
    run = TrainingRun(spark, root)
    run.nodes([("forest", 0.5)])
    return models.feature_importance(spark, run.fitted_dirs[("forest", 0.5)], run.selected)


def backtest_models(spark: SparkSession, root: str) -> DataFrame:
    """WAPE of three models, two blends and two baselines per zone; the winner."""
    return TrainingRun(spark, root).backtest()


def forecast_and_explain(spark: SparkSession, root: str) -> DataFrame:
    """The winner's three-day forecast per zone with TreeSHAP attributions."""
    return TrainingRun(spark, root).forecast_and_explain()


def tree_shap(spark: SparkSession, root: str) -> DataFrame:
    """Path-dependent TreeSHAP of each zone forest on the forecast rows."""
    run = TrainingRun(spark, root)
    s = run.scored([("forest", 0.5)], splits=("forecast",), explain=True)
    names = spark.createDataFrame([(z, f) for z, f in run.selected.items()],
                                  "zone_code STRING, names ARRAY<STRING>")
    return (s.join(F.broadcast(names), "zone_code")
            .select("zone_code", "ts", "base_value",
                    F.explode(F.arrays_zip(F.col("names").alias("feature"),
                                           F.col("shap").alias("shap"))).alias("a"))
            .select("zone_code", "ts", F.col("a.feature").alias("feature"),
                    F.col("a.shap").alias("shap"), "base_value"))


def forecast_timeline_publish(spark: SparkSession, root: str) -> DataFrame:
    """Training actuals, the winner's validation fit and the forecast per zone."""
    return TrainingRun(spark, root).timeline()
