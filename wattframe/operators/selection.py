"""Rank correlation of candidate predictors with load, and feature selection.

Spearman's rho is computed per zone and candidate.  The training rows are dealt out by
zone and site, each with the few candidates of that site, so no group holds a
rows-by-candidates matrix; ranking one group is a small NumPy helper.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.functions.weather import celsius, cooling_degrees, heating_degrees, with_derived_weather
from wattframe.operators.decode import CANONICAL
from wattframe.operators.features import WEATHER_FIELDS
from wattframe.session import ship_package

SCALAR_CANDIDATES = {
    "hour": "hour", "weekday": "weekday", "month": "month", "august": "august",
    "holiday": "holiday", "holiday_prev": "holiday_prev",
    "holiday_next": "holiday_next", "lag_3": "lag_3", "lag_7": "lag_7",
    "lag_364": "seasonal_lag", "temp_median": "temp_median",
    "hdd_median": "hdd_median", "cdd_median": "cdd_median",
}
FORCED = ["hour", "weekday", "month", "august", "holiday"]
THRESHOLD = 0.2


def _scalar_candidates() -> Column:
    """(feature, value) of the candidates that a row has once."""
    return F.array(*[F.struct(F.lit(name).alias("feature"), F.col(col).cast("double").alias("value"))
                     for name, col in SCALAR_CANDIDATES.items()])


def _site_candidates() -> Column:
    """(feature, value) of the candidates that a row has for each site of its zone."""
    per_site = F.flatten(F.transform("weather", lambda e: F.array(*[
        F.struct(F.concat(F.lit(f"{v}@"), e["site_id"].cast("string")).alias("feature"),
                 e[v].alias("value")) for v in WEATHER_FIELDS])))
    degree = F.flatten(F.transform("site_degree_days", lambda e: F.array(
        F.struct(F.concat(F.lit("hdd@"), e["site_id"].cast("string")).alias("feature"),
                 e["hdd"].alias("value")),
        F.struct(F.concat(F.lit("cdd@"), e["site_id"].cast("string")).alias("feature"),
                 e["cdd"].alias("value")))))
    return F.concat(per_site, degree)


def named_features(rows: DataFrame, selected: DataFrame) -> DataFrame:
    """Rows of zones with selected features, which are added as ``features``.

    It lists (feature, value) in binary order of the names, with a null value where one
    is missing, so all rows of a zone have the same features.
    """
    names = selected.groupBy("zone_code").agg(F.array_sort(F.collect_set("feature")).alias("_names"))
    given = F.map_from_entries(F.concat(_scalar_candidates(), F.coalesce(_site_candidates(), F.array())))
    # The one-element array makes Spark build a row's map once, not once for each name.
    picked = F.transform(F.array(given), lambda values: F.transform("_names", lambda name: F.struct(
        name.alias("feature"), F.nanvl(F.try_element_at(values, name), F.lit(None)).alias("value"))))[0]
    return rows.join(F.broadcast(names), "zone_code").withColumn("features", picked).drop("_names")


def rank_deviations(values: np.ndarray) -> np.ndarray:
    """Each value's rank less the mean rank; equal values share their average rank."""
    _, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    return (np.cumsum(counts) - (counts - 1) / 2 - (len(values) + 1) / 2)[place]


def _rank_correlations(rows: DataFrame, keys: list[str], candidates: list[str]) -> DataFrame:
    """(zone_code, feature, rho, n_rows) of each group's candidates with its label ``_y``."""
    given = rows.select("zone_code", *keys, "_y", *[
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in candidates])

    def correlate(group: pd.DataFrame) -> pd.DataFrame:
        y = rank_deviations(group["_y"].to_numpy())
        out = []
        for c in candidates:
            x = rank_deviations(group[c].to_numpy())
            spread = (x @ x) * (y @ y)
            out.append((x @ y) / np.sqrt(spread) if spread > 0 else None)
        first = group.iloc[0]
        site = f"@{first['site_id']}" if keys else ""
        return pd.DataFrame({"zone_code": first["zone_code"], "feature": [f"{c}{site}" for c in candidates],
                             "rho": pd.Series(out, dtype="float64"), "n_rows": len(group)})

    return given.groupBy("zone_code", *keys).applyInPandas(
        correlate, "zone_code STRING, feature STRING, rho DOUBLE, n_rows BIGINT")


def spearman_ranking(train: DataFrame) -> DataFrame:
    """(zone_code, feature, rho, n_rows) over training rows, nulls as 0.

    One group holds a zone's labels and the candidates of one of its sites, or those
    that a row has once: a few numbers for each slot of the training period.
    """
    ship_package(train.sparkSession)
    rows = train.withColumn("_y", F.coalesce("actual_load", F.lit(0.0)))
    once = rows.select("zone_code", "_y", *[F.col(c).alias(name) for name, c in SCALAR_CANDIDATES.items()])
    # One row per zone, sent to every task.
    sites = F.broadcast(rows.select("zone_code", F.explode("weather.site_id").alias("site_id")).distinct()
                        .groupBy("zone_code").agg(F.collect_list("site_id").alias("_sites")))
    present = F.transform("weather", lambda e: F.struct(*[e[c].alias(c) for c in ["site_id", *CANONICAL]]))
    # A site without weather in a row counts there as well, with 0 for each value.
    absent = F.transform(F.array_except("_sites", "weather.site_id"), lambda site: F.struct(
        site.alias("site_id"), *[F.lit(None).cast("double").alias(c) for c in CANONICAL]))
    by_site = rows.join(sites, "zone_code").select("zone_code", "_y", F.inline(F.concat(present, absent)))
    # Only the forecast variables are moved; the others are derived where a group is ranked.
    by_site = with_derived_weather(by_site.repartition("zone_code", "site_id")).withColumns({
        "hdd": heating_degrees(celsius(F.col("temp_k"))), "cdd": cooling_degrees(celsius(F.col("temp_k")))})
    return _rank_correlations(once, [], list(SCALAR_CANDIDATES)).unionByName(
        _rank_correlations(by_site, ["site_id"], [*WEATHER_FIELDS, "hdd", "cdd"]))


def select_features(ranking: DataFrame, threshold: float = THRESHOLD,
                    forced=FORCED) -> DataFrame:
    """Features with |rho| above the threshold, plus the forced ones."""
    is_forced = F.col("feature").isin(*forced)
    picked = ranking.where(is_forced | (F.abs(F.col("rho")) > threshold))
    forced_rows = (ranking.select("zone_code").distinct()
                   .select("zone_code", F.explode(F.array(
                       *[F.lit(f) for f in forced])).alias("feature"))
                   .join(ranking.select("zone_code", "feature"),
                         ["zone_code", "feature"], "left_anti")
                   .withColumn("rho", F.lit(None).cast("double")))
    return (picked.select("zone_code", "feature", "rho")
            .unionByName(forced_rows)
            .withColumn("forced", F.col("feature").isin(*forced)))
