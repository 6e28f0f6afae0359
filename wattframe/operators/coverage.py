"""Cross-table coverage audits between zones, sites and weather data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def site_zone_coverage(zones: DataFrame, sites: DataFrame, grid: DataFrame,
                       history: DataFrame) -> DataFrame:
    """Per zone: known or not, sites, and sites with grid or history rows.

    Data whose site is unknown is counted under a null zone_code.
    """
    with_grid = grid.select("site_id").distinct().withColumn("_g", F.lit(True))
    with_hist = history.select("site_id").distinct().withColumn("_h", F.lit(True))
    data_sites = with_grid.join(with_hist, "site_id", "full")
    known_sites = (sites.select("site_id", "zone_code")
                   .join(data_sites, "site_id", "left"))
    per_zone = known_sites.groupBy("zone_code").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.count_if(F.coalesce("_g", F.lit(False))).alias("n_with_grid"),
        F.count_if(F.coalesce("_h", F.lit(False))).alias("n_with_history"))
    orphans = (data_sites.join(sites.select("site_id"), "site_id", "left_anti")
               .agg(F.lit(None).cast("string").alias("zone_code"),
                    F.lit(0).cast("bigint").alias("n_sites"),
                    F.count_if(F.coalesce("_g", F.lit(False))).alias("n_with_grid"),
                    F.count_if(F.coalesce("_h", F.lit(False))).alias("n_with_history"),
                    F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > 0).drop("_n"))
    zone_codes = (zones.select("zone_code").distinct()
                  .withColumn("known", F.lit(True)))
    listed = (per_zone.join(zone_codes, "zone_code", "full")
              .select("zone_code", F.coalesce("known", F.lit(False)).alias("known"),
                      F.coalesce("n_sites", F.lit(0)).cast("bigint").alias("n_sites"),
                      F.coalesce("n_with_grid", F.lit(0)).cast("bigint").alias("n_with_grid"),
                      F.coalesce("n_with_history", F.lit(0)).cast("bigint")
                      .alias("n_with_history")))
    return listed.unionByName(orphans.select(
        "zone_code", F.lit(False).alias("known"), "n_sites", "n_with_grid",
        "n_with_history"))


def load_weather_alignment(model_input: DataFrame, assembled: DataFrame) -> DataFrame:
    """Per zone: spine slots, those with a load reading, and readings dropped."""
    actual = (assembled.where(F.col("actual_load").isNotNull())
              .select("zone_code", "ts").withColumn("_a", F.lit(True)))
    spine = model_input.select("zone_code", "ts")
    bounds = spine.groupBy("zone_code").agg(F.count(F.lit(1)).alias("n_spine"),
                                            F.min("ts").alias("first_spine"),
                                            F.max("ts").alias("last_spine"))
    with_actual = (spine.join(actual, ["zone_code", "ts"], "left_semi")
                   .groupBy("zone_code").agg(F.count(F.lit(1)).alias("n_with_actual")))
    dropped = (actual.join(bounds, "zone_code")
               .where(F.col("ts").between(F.col("first_spine"), F.col("last_spine")))
               .join(spine, ["zone_code", "ts"], "left_anti")
               .groupBy("zone_code").agg(F.count(F.lit(1)).alias("n_dropped")))
    return (bounds.join(with_actual, "zone_code", "left")
            .join(dropped, "zone_code", "left")
            .select("zone_code", "n_spine",
                    F.coalesce("n_with_actual", F.lit(0)).cast("bigint").alias("n_with_actual"),
                    F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
                    "first_spine", "last_spine"))
