"""What published forecasts leave for other power stations after wind and sun."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.functions.clock import epoch_micros, wall_clock
from wattframe.operators.monitors import finite

HOUR_MICROS = 3_600_000_000
SOURCES = {"wind": "B19", "solar": "B16"}


def _latest_slots(forecasts: DataFrame) -> DataFrame:
    """Each zone's newest published run, one forecast per slot."""
    newest = forecasts.groupBy("zone_code").agg(F.max("issued_at").alias("issued_at"))
    return (forecasts.join(newest, ["zone_code", "issued_at"])
            .groupBy("zone_code", "slot_ts").agg(F.max_by("forecast_mw", "forecast_id").alias("forecast_mw")))


def residual_load_outlook(forecasts: DataFrame, current: DataFrame, zones: DataFrame) -> DataFrame:
    """Daily peak, low and steepest hourly rise of load less expected wind and solar power.

    ``current`` holds the merged operator series.  A zone without any forecast of a
    source has none of it; where only some slots lack it, those have no residual load.
    Of a wall-clock slot that occurs twice in autumn, the first counts.
    """
    zones = zones.groupBy("zone_code").agg(F.min("time_zone").alias("time_zone"))
    expected = (current.where((F.col("kind") == "generation_forecast") & F.col("psr_type").isin(*SOURCES.values()))
                .join(zones, "zone_code")
                .select("zone_code", "ts", "psr_type", finite(F.col("value")).alias("value"),
                        wall_clock(F.col("ts"), F.col("time_zone")).alias("slot_ts")))
    by_slot = expected.groupBy("zone_code", "slot_ts").agg(*(
        F.min_by("value", F.when(F.col("psr_type") == code, F.col("ts"))).alias(name) for name, code in SOURCES.items()))
    present = expected.where("value is not null").groupBy("zone_code").agg(*(
        F.max(F.col("psr_type") == code).alias(f"has_{name}") for name, code in SOURCES.items()))

    def power(name: str) -> Column:
        return F.when(F.coalesce(F.col(f"has_{name}"), F.lit(False)), F.col(name)).otherwise(0.0)

    slots = (_latest_slots(forecasts).join(zones.select("zone_code"), "zone_code")
             .join(by_slot, ["zone_code", "slot_ts"], "left").join(present, "zone_code", "left")
             .select("zone_code", "slot_ts", (finite(F.col("forecast_mw")) - power("wind") - power("solar")).alias("residual")))
    hour_before = (Window.partitionBy("zone_code").orderBy(epoch_micros(F.col("slot_ts")))
                   .rangeBetween(-HOUR_MICROS, -HOUR_MICROS))
    known = F.col("residual").isNotNull()
    return (slots.withColumn("rise", F.col("residual") - F.max("residual").over(hour_before))
            .groupBy("zone_code", F.to_date("slot_ts").alias("day"))
            .agg(F.count("residual").alias("n_slots"),
                 F.min(F.when(known, F.struct((-F.col("residual")).alias("mw"), "slot_ts"))).alias("peak"),
                 F.min(F.when(known, F.struct(F.col("residual").alias("mw"), "slot_ts"))).alias("low"),
                 F.max("rise").alias("max_rise_mw"))
            .select("zone_code", "day", "n_slots", (-F.col("peak.mw")).alias("peak_mw"), F.col("peak.slot_ts").alias("peak_at"),
                    F.col("low.mw").alias("low_mw"), F.col("low.slot_ts").alias("low_at"), "max_rise_mw"))
