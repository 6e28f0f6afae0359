"""Checks on readings, weather forecasts and attributions between runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.functions.clock import epoch_micros, wall_clock
from wattframe.operators.cells import nearest_cell_per_site
from wattframe.operators.decode import decode_weather_rows

DAY_MICROS = 86_400_000_000
DRIFT_VARIABLES = ["u10", "v10", "dewpoint_k", "temp_k", "surface_pressure_pa",
                   "wind_speed", "humidity_rh"]
# Readings this many times above or below the usual level are implausible.
SPIKE_FACTOR = 3.0
SPIKE_DAYS = 7


def finite(value: Column) -> Column:
    """The value, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < float("inf"), value)


def attribution_drift(forecasts: DataFrame, shap: DataFrame) -> DataFrame:
    """Mean absolute attribution per zone, run and feature beside the run before.

    Attributions are averaged once per run; each mean then serves as its own
    run's value and as the next run's previous value.
    """
    issued = forecasts.select("forecast_id", "zone_code", "issued_at").distinct()
    runs = Window.partitionBy("zone_code").orderBy("issued_at")
    runs = issued.select("zone_code", "issued_at").distinct().select(
        "zone_code", "issued_at", F.lag("issued_at").over(runs).alias("_before"),
        F.lead("issued_at").over(runs).alias("_after"))
    means = (shap.withColumn("shap_value", finite(F.col("shap_value")))
             .where("shap_value is not null")
             .groupBy("forecast_id", "feature").agg(F.max("shap_value").alias("shap_value"))
             .join(issued, "forecast_id")
             .groupBy("zone_code", "issued_at", "feature")
             .agg(F.avg(F.abs("shap_value")).alias("_mean")))
    nothing = F.lit(None).cast("double")
    uses = F.array(
        F.struct(F.col("issued_at").alias("run"), F.col("_before").alias("before"),
                 F.col("_mean").alias("now"), nothing.alias("then")),
        F.struct(F.col("_after").alias("run"), F.col("issued_at").alias("before"),
                 nothing.alias("now"), F.col("_mean").alias("then")))
    return (means.join(runs, ["zone_code", "issued_at"])
            .select("zone_code", "feature", F.inline(uses))
            .where("run is not null and before is not null")
            .groupBy("zone_code", F.col("run").alias("issued_at"),
                     F.col("before").alias("previous_issued_at"), "feature")
            .agg(F.max("now").alias("mean_abs"), F.max("then").alias("previous_mean_abs"))
            .withColumn("change", F.col("mean_abs") - F.col("previous_mean_abs")))


def weather_lead_drift(grid: DataFrame) -> DataFrame:
    """Difference of longer-lead forecasts from the day-ahead one for the same hour.

    One aggregation removes repeated deliveries; the forecasts for one hour are
    then compared within a window that holds that site's runs for it.
    """
    cell = nearest_cell_per_site(grid).drop("n_cells")
    values = (decode_weather_rows(grid).join(cell, ["site_id", "latitude", "longitude"])
              .groupBy("site_id", "valid_time", "run_time")
              .agg(*(F.max(finite(F.col(v))).alias(v) for v in DRIFT_VARIABLES))
              .withColumn("lead_day", F.floor((epoch_micros(F.col("valid_time")) - epoch_micros(F.col("run_time")))
                                              / DAY_MICROS).cast("int"))
              .where("lead_day >= 1"))
    hour = Window.partitionBy("site_id", "valid_time")

    def difference(v: str) -> Column:
        day_ahead = F.when((F.col("lead_day") == 1) & F.col(v).isNotNull(), F.struct("run_time", v))
        return F.struct(F.lit(v).alias("variable"), (F.col(v) - F.max(day_ahead).over(hour)[v]).alias("diff"))

    return (values.select("site_id", "lead_day", F.array(*map(difference, DRIFT_VARIABLES)).alias("_all"))
            .where("lead_day >= 2").select("site_id", "lead_day", F.inline("_all")).where("diff is not null")
            .groupBy("site_id", "variable", "lead_day")
            .agg(F.count("*").alias("n"), F.avg(F.abs("diff")).alias("mean_abs_diff"), F.avg("diff").alias("mean_diff")))


def _median(values: Column) -> Column:
    """Median of an array without nulls; null if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def load_spike_screen(assembled: DataFrame, zones: DataFrame) -> DataFrame:
    """Actual load readings that are not positive or far from the usual level.

    The usual level is the median of the same local hour on the seven dates before
    and after.  Readings are first gathered per zone, date and hour, so the window
    runs over one row a day.
    """
    local = wall_clock(F.col("ts"), F.col("time_zone"))
    hours = (assembled.select("zone_code", "ts", finite(F.col("actual_load")).alias("actual_load"))
             .where("actual_load is not null")
             .join(zones.select("zone_code", "time_zone").distinct(), "zone_code")
             .groupBy("zone_code", F.hour(local).alias("_hour"), F.unix_date(F.to_date(local)).alias("_day"))
             .agg(F.collect_list(F.struct("ts", "actual_load")).alias("_readings")))
    days = Window.partitionBy("zone_code", "_hour").orderBy("_day")
    around = F.flatten(F.concat(*(F.collect_list("_readings.actual_load").over(days.rangeBetween(*span))
                                  for span in ((-SPIKE_DAYS, -1), (1, SPIKE_DAYS)))))
    load, usual = F.col("actual_load"), F.col("usual")
    reason = (F.when(load <= 0, "non_positive").when(load > SPIKE_FACTOR * usual, "high")
              .when(load < usual / SPIKE_FACTOR, "low"))
    return (hours.withColumn("_around", around)
            .select("zone_code", _median(F.col("_around")).alias("usual"), F.inline("_readings"))
            .select("zone_code", "ts", "actual_load", "usual", reason.alias("reason"))
            .where("reason is not null"))
