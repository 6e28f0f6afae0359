"""Normalising decoded forecast rows and validating them per site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.functions.clock import add_hours
from wattframe.functions.weather import clean, with_derived_weather

# Canonical variable -> (short decoder name, long decoder name).
VARIABLE_NAMES = {
    "u10": ("u10", "u_component_of_wind_10m"),
    "v10": ("v10", "v_component_of_wind_10m"),
    "dewpoint_k": ("d2m", "dewpoint_temperature_2m"),
    "temp_k": ("t2m", "temperature_2m"),
    "surface_pressure_pa": ("sp", "surface_pressure"),
}
CANONICAL = list(VARIABLE_NAMES)
DERIVED = ["wind_speed", "wind_deg", "humidity_rh"]
KEYS = ["site_id", "source_file", "run_time", "step_hours", "valid_time",
        "latitude", "longitude"]


def canonical_variable(df: DataFrame, name: str):
    """The short-name column if it holds a value, else the long-name one."""
    short, long_ = VARIABLE_NAMES[name]
    cols = [F.col(c) for c in (short, long_) if c in df.columns]
    if not cols:
        return F.lit(None).cast("double")
    return cols[0] if len(cols) == 1 else F.coalesce(*cols)


def decode_weather_rows(grid: DataFrame) -> DataFrame:
    """One clean row per decoded grid row, in the canonical vocabulary.

    valid_time falls back to run_time + step_hours; NaN and the fill value
    become null; wind speed, direction and humidity are derived.
    """
    valid = F.coalesce(F.col("valid_time"),
                       add_hours(F.col("run_time"), F.col("step_hours")))
    out = grid.select(
        "site_id", "source_file", "run_time", "step_hours",
        valid.alias("valid_time"), "latitude", "longitude",
        *[clean(canonical_variable(grid, v)).alias(v) for v in CANONICAL])
    return with_derived_weather(out)


def weather_grid_quality(grid: DataFrame) -> DataFrame:
    """Per-site volume, repeat, missing, fill and plausibility counts.

    Counts are partial aggregates per site, so a site holding a large share
    of the rows is combined map-side before the shuffle.
    """
    is_fill = (F.coalesce(F.col("t2m") == 9999.0, F.lit(False))
               | F.coalesce(F.col("temperature_2m") == 9999.0, F.lit(False)))
    per_site = (grid.withColumn("_fill", is_fill)
                .select("site_id", "source_file", "run_time", "latitude",
                        "longitude", "_fill",
                        *[clean(canonical_variable(grid, v)).alias(v)
                          for v in CANONICAL])
                .groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source_file").alias("n_files"),
        F.count_distinct("run_time").alias("n_runs"),
        F.count_distinct("latitude", "longitude").alias("n_cells"),
        F.count_if(F.col("temp_k").isNull()).alias("n_missing_temp"),
        F.count_if(F.col("_fill")).alias("n_fill"),
        F.count_if(F.col("dewpoint_k") > F.col("temp_k")).alias("n_dew_above"),
        F.count_if((F.col("u10") == 0) & (F.col("v10") == 0)).alias("n_calm"),
    ))
    # Distinct whole input rows: grouping treats nulls, and NaNs, as equal.
    distinct_rows = (grid.distinct().groupBy("site_id")
                     .agg(F.count(F.lit(1)).alias("_n_distinct")))
    return (per_site.join(distinct_rows, "site_id")
            .select("site_id", "n_rows", "n_files", "n_runs", "n_cells",
                    (F.col("n_rows") - F.col("_n_distinct")).alias("n_repeats"),
                    "n_missing_temp", "n_fill", "n_dew_above", "n_calm"))
