"""Operator load and generation series: merge deliveries and line them up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattframe.functions.clock import epoch_micros, minutes_interval, wall_clock
from wattframe.functions.weather import nan_to_null

SERIES_KEY = ["zone_code", "ts", "kind", "psr_type"]
SLOT_MINUTES = 15

# (output column, kind, production type) for the assembled energy table.
ENERGY_COLUMNS = [
    ("actual_load", "actual_load", None),
    ("wind_onshore", "generation", "B19"),
    ("solar", "generation", "B16"),
    ("load_forecast", "load_forecast", None),
    ("solar_forecast", "generation_forecast", "B16"),
    ("wind_onshore_forecast", "generation_forecast", "B19"),
]
ENERGY_NAMES = [c for c, _, _ in ENERGY_COLUMNS]
RESOLUTION_MINUTES = {"PT15M": 15, "PT30M": 30, "PT60M": 60}


def load_upsert_latest(deliveries: DataFrame) -> DataFrame:
    """One current value per (zone, ts, kind, psr_type): the last delivery.

    The winner has the greatest landed_at, even with a null (withdrawn)
    value; ties go to the greatest value, nulls last.  NaN is null.  The
    choice is a ``max`` over a struct, so it is order-free and combined
    map-side; n_deliveries counts every delivery of the key.
    """
    d = deliveries.withColumn("value", nan_to_null(F.col("value")))
    return (d.groupBy(*SERIES_KEY)
            .agg(F.max(F.struct("landed_at", "value", "resolution")).alias("_w"),
                 F.count(F.lit(1)).cast("int").alias("n_deliveries"))
            .select(*SERIES_KEY, F.col("_w.value").alias("value"),
                    F.col("_w.resolution").alias("resolution"),
                    F.col("_w.landed_at").alias("landed_at"), "n_deliveries"))


def energy_series_assembly(current: DataFrame) -> DataFrame:
    """Wide per-(zone, ts) energy table from the merged long series.

    A row exists where an actual-load or load-forecast row exists, even with
    a null value; generation values alone create no row.  Rows are merged
    by one grouped aggregation on (zone_code, ts).
    """
    aggs = []
    for name, kind, psr in ENERGY_COLUMNS:
        match = F.col("kind") == kind
        if psr is not None:
            match = match & (F.col("psr_type") == psr)
        aggs.append(F.max(F.when(match, F.col("value"))).alias(name))
    anchor = F.max(F.col("kind").isin("actual_load", "load_forecast"))
    return (current.groupBy("zone_code", "ts")
            .agg(anchor.alias("_anchor"), *aggs)
            .where(F.col("_anchor"))
            .select("zone_code", "ts", *ENERGY_NAMES))


def wall_clock_slots(series: DataFrame, zones: DataFrame) -> DataFrame:
    """Local wall-clock time of each (zone_code, ts) and the autumn repeats.

    ``repeated`` marks a slot whose wall time already occurred earlier in
    the same zone.  The window is partitioned by (zone, wall time), so each
    partition holds one or two rows.
    """
    tz = zones.select("zone_code", "time_zone")
    local = (series.select("zone_code", "ts").join(tz, "zone_code")
             .withColumn("slot_local", wall_clock(F.col("ts"), F.col("time_zone"))))
    first = F.min("ts").over(Window.partitionBy("zone_code", "slot_local"))
    return local.select(
        "zone_code", "ts", "slot_local",
        ((epoch_micros(F.col("slot_local")) - epoch_micros(F.col("ts")))
         / F.lit(60_000_000)).cast("int").alias("utc_offset_minutes"),
        (F.col("ts") > first).alias("repeated"))


def quarter_hour_grid(bounds: DataFrame, keys: list[str], start: str, end: str,
                      slot: str = "ts", minutes: int = SLOT_MINUTES) -> DataFrame:
    """Regular slots from ``start`` to ``end`` (both included) per key.

    Each key's span is first cut into days and spread over the cluster,
    then each day expands into its slots, so a long span never lands in a
    single task.
    """
    b = bounds.where(F.col(start).isNotNull() & (F.col(start) <= F.col(end)))
    days = b.select(*keys, start, end, F.explode(F.sequence(
        F.col(start), F.col(end), F.expr("INTERVAL 1 DAY"))).alias("_day"))
    days = days.repartition(*keys, "_day")
    day_end = F.least(F.col("_day") + F.expr("INTERVAL 1 DAY")
                      - minutes_interval(minutes), F.col(end))
    return days.select(*keys, F.explode(F.sequence(
        F.col("_day"), day_end, minutes_interval(minutes))).alias(slot))


def resample_load_grid(current: DataFrame) -> DataFrame:
    """Actual load on a 15-minute UTC grid from each zone's first to last row.

    Nothing is aggregated: a reading fills only its own slot; ``observed``
    marks slots with a row (even a null one).
    """
    actual = (current.where(F.col("kind") == "actual_load")
              .select("zone_code", "ts", F.col("value").alias("actual_load")))
    bounds = actual.groupBy("zone_code").agg(F.min("ts").alias("_lo"),
                                             F.max("ts").alias("_hi"))
    grid = quarter_hour_grid(bounds, ["zone_code"], "_lo", "_hi")
    joined = grid.join(actual.withColumn("_seen", F.lit(True)),
                       ["zone_code", "ts"], "left")
    return joined.select("zone_code", "ts", "actual_load",
                         F.coalesce("_seen", F.lit(False)).alias("observed"))


def forecast_cutoff(assembled: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Last observed and first missing actual load, and the cutoff, per zone."""
    have = F.col("actual_load").isNotNull()
    return (assembled.groupBy("zone_code")
            .agg(F.max(F.when(have, F.col("ts"))).alias("last_observed"),
                 F.min(F.when(~have, F.col("ts"))).alias("first_missing"))
            .withColumn("cutoff", F.col("last_observed")
                        + minutes_interval(slot_minutes)))


def _resolution_micros(res):
    expr = F.lit(None).cast("bigint")
    for code, minutes in RESOLUTION_MINUTES.items():
        expr = F.when(res == code, F.lit(minutes * 60_000_000)).otherwise(expr)
    return expr


def load_data_quality(deliveries: DataFrame) -> DataFrame:
    """Per-series volume, repeats, revisions, missing, negatives, gaps, lateness.

    One aggregation per series key computes the winning delivery together
    with the key's row, repeat, revision and lateness counts; a second one
    rolls keys up to series.  Gaps come from the next winning ts per series.
    """
    series = ["zone_code", "kind", "psr_type"]
    raw_value = F.col("value")
    d = deliveries.withColumn("_clean", nan_to_null(raw_value))
    per_key = d.groupBy(*SERIES_KEY).agg(
        F.max(F.struct(F.col("landed_at"), F.col("_clean").alias("value"),
                       F.col("resolution"))).alias("_w"),
        F.count(F.lit(1)).alias("_rows"),
        # whole-row identity within a key: grouping treats NaN and null alike
        F.count_distinct(F.struct(raw_value.alias("v"), "resolution",
                                  "landed_at")).alias("_distinct"),
        F.count_distinct("_clean").alias("_values"),
        F.count_if(F.col("landed_at") > F.col("ts") + F.expr("INTERVAL 1 DAY"))
        .alias("_late"))
    nxt = F.lead("ts").over(Window.partitionBy(*series).orderBy("ts"))
    step = _resolution_micros(F.col("_w.resolution"))
    gap = F.greatest(F.floor((epoch_micros(F.col("_next")) - epoch_micros(F.col("ts")))
                             / step) - F.lit(1), F.lit(0))
    return (per_key.withColumn("_next", nxt)
            .groupBy(*series).agg(
                F.sum("_rows").cast("bigint").alias("n_rows"),
                F.sum(F.col("_rows") - F.col("_distinct")).cast("bigint")
                .alias("n_repeats"),
                F.count_if(F.col("_values") > 1).alias("n_revised"),
                F.count_if(F.col("_w.value").isNull()).alias("n_missing"),
                F.count_if(F.col("_w.value") < 0).alias("n_negative"),
                F.coalesce(F.sum(gap), F.lit(0)).cast("bigint").alias("n_gaps"),
                F.sum("_late").cast("bigint").alias("n_late"),
                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def period_totals(assembled: DataFrame, slots: DataFrame) -> DataFrame:
    """Monthly actual-load totals per zone on the wall clock, with the zone total."""
    finite = (F.col("actual_load").isNotNull() & ~F.isnan("actual_load")
              & (F.abs(F.col("actual_load")) != F.lit(float("inf"))))
    rows = (assembled.where(finite).select("zone_code", "ts", "actual_load")
            .join(slots.select("zone_code", "ts", "slot_local"), ["zone_code", "ts"]))
    monthly = (rows.groupBy("zone_code",
                            F.year("slot_local").alias("year"),
                            F.month("slot_local").alias("month"))
               .agg(F.sum("actual_load").alias("month_total"),
                    F.count(F.lit(1)).alias("n_rows")))
    return monthly.withColumn(
        "zone_total", F.sum("month_total").over(Window.partitionBy("zone_code")))
