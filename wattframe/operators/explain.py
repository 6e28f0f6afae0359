"""Published forecasts with their feature attributions: roll-ups, drivers, briefs.

Attributions travel as an array of (feature, shap_value) structs per
forecast slot, so ranking drivers and writing briefs are per-row array
expressions with no shuffle.  Roll-ups to hours and days are computed from
quarter-hour partial sums, so raw slots are aggregated only once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.functions.text import money_format, signed_entry
from wattframe.functions.weather import nan_to_null

ATTRIBUTION_TYPE = "array<struct<feature:string,shap_value:double>>"
LEVELS = ("quarter_hour", "hourly", "daily")
RUN_KEY = ["zone_code", "issued_at"]


def explained_forecast_table(forecasts: DataFrame, shap: DataFrame) -> DataFrame:
    """Each published forecast with its sorted attribution list.

    Repeated (forecast_id, feature) rows collapse to their greatest non-null
    value; forecasts without attributions get an empty list.  Attributions
    are clustered by forecast_id once, which serves both aggregations and
    the join.
    """
    s = (shap.withColumn("shap_value", nan_to_null(F.col("shap_value")))
         .repartition("forecast_id"))
    per_feature = s.groupBy("forecast_id", "feature").agg(
        F.max("shap_value").alias("shap_value"))
    lists = per_feature.groupBy("forecast_id").agg(F.array_sort(F.collect_list(
        F.struct("feature", "shap_value"))).alias("_attr"))
    return (forecasts.join(lists, "forecast_id", "left")
            .select("forecast_id", "zone_code", "issued_at", "slot_ts", "model",
                    "forecast_mw", "base_value",
                    F.when(F.col("_attr").isNull(),
                           F.array().cast(ATTRIBUTION_TYPE))
                    .otherwise(F.col("_attr")).alias("attributions")))


def period_start(slot: Column, level: str) -> Column:
    if level == "quarter_hour":
        return slot
    unit = {"hourly": "hour", "daily": "day"}[level]
    return F.date_trunc(unit, slot).cast("timestamp_ntz")


def _slot_partials(explained: DataFrame):
    """Quarter-hour partial sums of forecasts and of attribution values."""
    slots = (explained.groupBy(*RUN_KEY, "slot_ts")
             .agg(F.sum("forecast_mw").alias("_f"),
                  F.count(F.lit(1)).alias("_n")))
    attrs = (explained.select(*RUN_KEY, "slot_ts", F.explode("attributions").alias("a"))
             .groupBy(*RUN_KEY, "slot_ts", F.col("a.feature").alias("feature"))
             .agg(F.sum("a.shap_value").alias("_s"),
                  F.count("a.shap_value").alias("_c")))
    return slots, attrs


def explanation_rollup(explained: DataFrame, levels=LEVELS) -> DataFrame:
    """Per run, level and period: summed forecast, slot count, mean attributions."""
    slots, attrs = _slot_partials(explained)
    out = None
    for level in levels:
        p = period_start(F.col("slot_ts"), level)
        f = (slots.groupBy(*RUN_KEY, p.alias("period_start"))
             .agg(F.sum("_f").alias("forecast"),
                  F.sum("_n").cast("int").alias("n_slots")))
        a = (attrs.groupBy(*RUN_KEY, p.alias("period_start"), "feature")
             .agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
             .select(*RUN_KEY, "period_start", F.struct(
                 "feature", F.try_divide(F.col("_s"), F.col("_c")).alias("shap_value"))
                 .alias("e"))
             .groupBy(*RUN_KEY, "period_start")
             .agg(F.array_sort(F.collect_list("e")).alias("attributions")))
        lvl = (f.join(a, [*RUN_KEY, "period_start"], "left")
               .select(*RUN_KEY, F.lit(level).alias("level"), "period_start",
                       "forecast", "n_slots",
                       F.when(F.col("attributions").isNull(),
                              F.array().cast(ATTRIBUTION_TYPE))
                       .otherwise(F.col("attributions")).alias("attributions")))
        out = lvl if out is None else out.unionByName(lvl)
    return out


def _ranked(attributions: Column, descending: bool, n: int) -> Column:
    def cmp(a, b):
        va, vb = a["shap_value"], b["shap_value"]
        first = (va > vb) if descending else (va < vb)
        second = (va < vb) if descending else (va > vb)
        return (F.when(first, F.lit(-1)).when(second, F.lit(1))
                .when(a["feature"] < b["feature"], F.lit(-1))
                .when(a["feature"] > b["feature"], F.lit(1)).otherwise(F.lit(0)))
    known = F.filter(attributions, lambda e: e["shap_value"].isNotNull())
    return F.slice(F.array_sort(known, cmp), 1, n)


def with_drivers(rollup: DataFrame, n: int = 3) -> DataFrame:
    """Add ``top`` and ``bottom`` driver arrays (features with values)."""
    return rollup.withColumns({
        "_top": _ranked(F.col("attributions"), True, n),
        "_bottom": _ranked(F.col("attributions"), False, n)})


def top_drivers(rollup: DataFrame, n: int = 3) -> DataFrame:
    """Long list of the n most positive and n most negative drivers per period."""
    d = with_drivers(rollup, n)
    key = [*RUN_KEY, "level", "period_start"]
    sides = None
    for side, col in (("top", "_top"), ("bottom", "_bottom")):
        part = d.select(*key, F.lit(side).alias("side"),
                        F.posexplode(col).alias("_pos", "_e"))
        sides = part if sides is None else sides.unionByName(part)
    return sides.select(*key, "side", (F.col("_pos") + 1).cast("int").alias("rank"),
                        F.col("_e.feature").alias("feature"),
                        F.col("_e.shap_value").alias("shap_value"))


def _driver_text(entries: Column) -> Column:
    text = F.array_join(F.transform(
        entries, lambda e: signed_entry(e["feature"], e["shap_value"])), ", ")
    return F.when(F.size(entries) == 0, F.lit("none")).otherwise(text)


def brief_text(forecast: Column, top: Column, bottom: Column) -> Column:
    return F.concat(F.lit("Forecast "), money_format(forecast), F.lit(" MW. Up: "),
                    _driver_text(top), F.lit(". Down: "), _driver_text(bottom),
                    F.lit("."))


def explanation_brief(rollup: DataFrame, n: int = 3) -> DataFrame:
    """One plain-text brief per rolled-up period."""
    d = with_drivers(rollup, n)
    return d.select(*RUN_KEY, "level", "period_start",
                    brief_text(F.col("forecast"), F.col("_top"), F.col("_bottom"))
                    .alias("brief"))


def explanation_additivity_check(explained: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Does base value plus attributions give the forecast?"""
    a = F.col("attributions")
    known = F.filter(a, lambda e: e["shap_value"].isNotNull())
    total = F.aggregate(known, F.lit(0.0), lambda acc, e: acc + e["shap_value"])
    out = explained.select(
        "forecast_id", "zone_code", F.size(a).cast("int").alias("n_features"),
        F.size(F.filter(a, lambda e: e["shap_value"].isNull())).cast("int").alias("n_null"),
        total.alias("sum_shap"), "forecast_mw", "base_value")
    out = out.withColumn("residual", F.col("forecast_mw") - F.col("base_value")
                         - F.col("sum_shap"))
    return out.select("forecast_id", "zone_code", "n_features", "n_null", "sum_shap",
                      "residual",
                      ((F.col("n_features") > 0) & (F.col("n_null") == 0)
                       & (F.abs("residual") <= tolerance)).alias("ok"))


def feature_attribution_summary(explained: DataFrame) -> DataFrame:
    """Global importance: mean absolute attribution per zone and feature."""
    e = (explained.select("zone_code", F.explode("attributions").alias("a"))
         .where(F.col("a.shap_value").isNotNull()))
    per = e.groupBy("zone_code", F.col("a.feature").alias("feature")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("a.shap_value")).alias("mean_abs"),
        F.avg("a.shap_value").alias("mean_signed"))
    zone = Window.partitionBy("zone_code")
    order = Window.partitionBy("zone_code").orderBy(F.col("mean_abs").desc(),
                                                    F.col("feature").asc())
    return per.select("zone_code", "feature", "n", "mean_abs", "mean_signed",
                      F.try_divide(F.col("mean_abs"), F.sum("mean_abs").over(zone))
                      .alias("share"),
                      F.row_number().over(order).cast("int").alias("rank"))


def period_bounds(at: dt.datetime, level: str) -> tuple[dt.datetime, dt.datetime]:
    if level == "quarter_hour":
        return at, at + dt.timedelta(minutes=15)
    if level == "hourly":
        start = at.replace(minute=0, second=0, microsecond=0)
        return start, start + dt.timedelta(hours=1)
    if level == "daily":
        start = at.replace(hour=0, minute=0, second=0, microsecond=0)
        return start, start + dt.timedelta(days=1)
    raise ValueError(f"unknown level {level!r}")


def period_lookup(forecasts: DataFrame, at: dt.datetime, levels=LEVELS) -> DataFrame:
    """Published slots inside the quarter-hour, hour and day of ``at``."""
    out = None
    for level in levels:
        lo, hi = period_bounds(at, level)
        part = (forecasts.where((F.col("slot_ts") >= F.lit(lo).cast("timestamp_ntz"))
                                & (F.col("slot_ts") < F.lit(hi).cast("timestamp_ntz")))
                .select(F.lit(level).alias("level"), "forecast_id", "zone_code",
                        "issued_at", "slot_ts", "forecast_mw"))
        out = part if out is None else out.unionByName(part)
    return out


def dashboard_period_explain(explained: DataFrame, at: dt.datetime,
                             level: str = "daily", n: int = 3) -> DataFrame:
    """Per zone, the latest run's total, drivers and brief for one period."""
    lo, hi = period_bounds(at, level)
    latest = explained.groupBy("zone_code").agg(F.max("issued_at").alias("issued_at"))
    in_period = (explained.join(latest, RUN_KEY, "left_semi")
                 .where((F.col("slot_ts") >= F.lit(lo).cast("timestamp_ntz"))
                        & (F.col("slot_ts") < F.lit(hi).cast("timestamp_ntz"))))
    rolled = explanation_rollup(in_period, levels=(level,))
    d = with_drivers(rolled, n)
    return d.select("zone_code", "issued_at", "period_start", "forecast", "n_slots",
                    F.transform("_top", lambda e: e["feature"]).alias("top"),
                    F.transform("_bottom", lambda e: e["feature"]).alias("bottom"),
                    brief_text(F.col("forecast"), F.col("_top"), F.col("_bottom"))
                    .alias("brief"))
