"""Scoring forecasts: WAPE, baselines, blends, monitors and error bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative rank accuracy of approximate percentiles is 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def wape(forecast: Column, truth: Column) -> Column:
    """Aggregate: sum(|forecast - truth|) / sum(truth); null for a zero sum."""
    return F.try_divide(F.sum(F.abs(forecast - truth)), F.sum(truth))


def local_actuals(assembled: DataFrame, slots: DataFrame) -> DataFrame:
    """Actual load per zone and wall-clock slot, earliest instant of a repeat."""
    return (assembled.join(slots.where(~F.col("repeated"))
                           .select("zone_code", "ts", "slot_local"),
                           ["zone_code", "ts"])
            .select("zone_code", "slot_local", "ts", "actual_load"))


def matched_forecasts(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Published rows with the actual that arrived for their slot (or null)."""
    a = actuals.select("zone_code", F.col("slot_local").alias("slot_ts"),
                       F.col("actual_load").alias("actual"))
    return (forecasts.join(a, ["zone_code", "slot_ts"], "left")
            .withColumn("matched", F.coalesce(finite(F.col("actual")), F.lit(False))))


def forecast_accuracy_monitor(matched: DataFrame) -> DataFrame:
    """WAPE and bias of published forecasts per zone, run and model."""
    m = F.col("matched")
    err = F.when(m, F.col("forecast_mw") - F.col("actual"))
    act = F.when(m, F.col("actual"))
    return matched.groupBy("zone_code", "issued_at", "model").agg(
        F.count(F.lit(1)).alias("n_slots"),
        F.count_if(m).alias("n_matched"),
        F.try_divide(F.sum(F.abs(err)), F.sum(act)).alias("wape"),
        F.try_divide(F.sum(err), F.sum(act)).alias("bias"))


def approx_error_quantiles(matched: DataFrame,
                           accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 50/90/99th percentiles of absolute errors per zone and model.

    ``percentile_approx`` keeps a bounded sketch per group, so a group
    holding a large share of the rows costs bounded memory.
    """
    e = (matched.where("matched")
         .withColumn("error", F.abs(F.col("forecast_mw") - F.col("actual"))))
    q = F.percentile_approx("error", [0.5, 0.9, 0.99], accuracy)
    return (e.groupBy("zone_code", "model")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("zone_code", "model", "n", F.col("_q")[0].alias("e50"),
                    F.col("_q")[1].alias("e90"), F.col("_q")[2].alias("e99")))


def approx_load_profile(assembled: DataFrame, slots: DataFrame,
                        accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate load percentiles per zone, weekday (Monday = 0) and hour."""
    rows = (assembled.where(finite(F.col("actual_load")))
            .join(slots.select("zone_code", "ts", "slot_local"), ["zone_code", "ts"]))
    q = F.percentile_approx("actual_load", [0.1, 0.5, 0.9], accuracy)
    return (rows.groupBy("zone_code",
                         F.weekday("slot_local").cast("int").alias("weekday"),
                         F.hour("slot_local").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("zone_code", "weekday", "hour", "n", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


# Baselines in priority order for ties: (method, source column).
BASELINES = [("entsoe", "load_forecast"), ("lag_364", "seasonal_lag"),
             ("lag_7", "lag_7"), ("lag_3", "lag_3")]


def baseline_forecast_table(validation: DataFrame) -> DataFrame:
    """Truth and each baseline per validation slot, long form, unfilled."""
    return validation.select("zone_code", "ts", F.explode(F.array(*[
        F.struct(F.lit(m).alias("method"), F.col(c).alias("forecast"))
        for m, c in BASELINES])).alias("b"), "actual_load").select(
        "zone_code", "ts", F.col("b.method").alias("method"),
        F.col("b.forecast").alias("forecast"), F.col("actual_load").alias("y_true"))


def score_methods(long_table: DataFrame, keys: list[str], methods: list[str],
                  truth: str = "y_true") -> DataFrame:
    """WAPE per key and method over slots where truth and every method are finite."""
    slot_key = [*keys, "ts"]
    complete = (long_table.groupBy(*slot_key)
                .agg(F.min(finite(F.col("forecast")) & finite(F.col(truth)))
                     .alias("_ok"), F.count(F.lit(1)).alias("_k"))
                .where(F.col("_ok") & (F.col("_k") == len(methods))))
    scored = long_table.join(complete.select(*slot_key), slot_key, "left_semi")
    grid = (long_table.select(*keys).distinct()
            .select(*keys, F.explode(F.array(*[F.lit(m) for m in methods]))
                    .alias("method")))
    agg = scored.groupBy(*keys, "method").agg(
        wape(F.col("forecast"), F.col(truth)).alias("wape"),
        F.count(F.lit(1)).alias("n_rows"))
    return (grid.join(agg, [*keys, "method"], "left")
            .withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("bigint")))


def mark_best(scores: DataFrame, keys: list[str], order: list[str],
              among: list[str] | None = None) -> DataFrame:
    """is_best for the lowest WAPE per key, ties to the earlier method."""
    among = among or order
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("method"))
    cand = F.col("method").isin(*among) & F.col("wape").isNotNull()
    best = (scores.where(cand)
            .groupBy(*keys).agg(F.min(F.struct(F.col("wape"), pos.alias("p"),
                                                F.col("method"))).alias("_b"))
            .select(*keys, F.col("_b.method").alias("_best")))
    return (scores.join(best, keys, "left")
            .withColumn("is_best", F.coalesce(F.col("method") == F.col("_best"),
                                              F.lit(False))).drop("_best"))


def baseline_wape(table: DataFrame) -> DataFrame:
    methods = [m for m, _ in BASELINES]
    scores = score_methods(table, ["zone_code"], methods)
    return mark_best(scores, ["zone_code"], methods).select(
        "zone_code", "method", "wape", "n_rows", "is_best")


def blend(first: Column, second: Column, hour: Column,
          weight: float = 2.0 / 3.0, hours=(10, 13)):
    """(mean, mix): weighted mean, and the second model in the given hours."""
    mean = F.lit(weight) * first + F.lit(1.0 - weight) * second
    mix = F.when(hour.isNull(), F.lit(None).cast("double")).when(
        hour.between(*hours), second).otherwise(first)
    return mean, mix


def blend_forecasts(validation: DataFrame) -> DataFrame:
    """Stand-in blends on validation rows: xgb = lag_7, rf = lag_3."""
    mean, mix = blend(F.col("lag_7"), F.col("lag_3"), F.hour("slot_local"))
    return validation.select("zone_code", "ts", F.col("lag_7").alias("xgb"),
                             F.col("lag_3").alias("rf"), mean.alias("mean"),
                             mix.alias("mix"))


def rolling_baseline_backtest(features: DataFrame, first: dt.date, last: dt.date,
                              horizon_days: int = 3) -> DataFrame:
    """Baseline WAPE from every daily origin over the next ``horizon_days``.

    Each row belongs to at most ``horizon_days`` origins, so the expansion
    is bounded by that factor; origins come from a fixed date range.
    """
    ok = F.lit(True)
    for c in ["actual_load", *[c for _, c in BASELINES]]:
        ok = ok & finite(F.col(c))
    lo = F.lit(dt.datetime.combine(first, dt.time())).cast("timestamp")
    hi = F.lit(dt.datetime.combine(last, dt.time())).cast("timestamp")
    day0 = F.date_trunc("day", F.col("ts"))
    origins = F.filter(F.transform(F.sequence(F.lit(0), F.lit(horizon_days - 1)),
                                   lambda k: day0 - F.make_dt_interval(k)),
                       lambda o: (o >= lo) & (o <= hi))
    rows = (features.where(ok)
            .select("zone_code", "ts", "actual_load",
                    *[F.col(c).alias(m) for m, c in BASELINES],
                    F.explode(origins).alias("origin")))
    agg = rows.groupBy("zone_code", "origin").agg(
        F.count(F.lit(1)).alias("_n"),
        *[wape(F.col(m), F.col("actual_load")).alias(m) for m, _ in BASELINES])
    grid = (features.select("zone_code").distinct()
            .select("zone_code", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY")))
                    .alias("origin")))
    long = (grid.join(agg, ["zone_code", "origin"], "left")
            .select("zone_code", "origin", F.coalesce("_n", F.lit(0)).cast("bigint")
                    .alias("n_rows"),
                    F.explode(F.array(*[F.struct(F.lit(m).alias("method"),
                                                 F.col(m).alias("wape"))
                                        for m, _ in BASELINES])).alias("s")))
    return long.select("zone_code", "origin", F.col("s.method").alias("method"),
                       F.col("s.wape").alias("wape"), "n_rows")
