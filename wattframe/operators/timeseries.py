"""Regular grids and gap filling for load and weather series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.functions.clock import epoch_seconds
from wattframe.functions.weather import with_derived_weather
from wattframe.operators.decode import CANONICAL, DERIVED
from wattframe.operators.running import carried_forward, running_totals
from wattframe.operators.series import SLOT_MINUTES, quarter_hour_grid
from wattframe.operators.spline import fill_columns


def _fill(df: DataFrame, keys: list[str], ts: str, columns: list[str], **options) -> DataFrame:
    """Keys, ts and columns with gaps filled by time, and ``filled``."""
    given = df.select(*keys, epoch_seconds(F.col(ts)).alias("_x"), *columns)
    back = F.timestamp_micros(F.round(F.col("_x") * 1_000_000).cast("bigint")).cast(df.schema[ts].dataType)
    return fill_columns(given, keys, "_x", columns, **options).select(*keys, back.alias(ts), *columns, "filled")


def cubic_fill(df: DataFrame, keys: list[str], ts: str, columns: list[str],
               **options) -> DataFrame:
    """Fill each column of each series on its own by a not-a-knot cubic spline.

    Gaps strictly inside a series' known range are filled; 2 or 3 known
    points give straight lines.  Adds ``filled`` (true if any column was
    filled in the row).
    """
    return _fill(df, keys, ts, columns, method="cubic", **options)


def interpolate_load_cubic(grid: DataFrame) -> DataFrame:
    """Spline-fill the empty slots of each zone's 15-minute actual load."""
    return cubic_fill(grid, ["zone_code"], "ts", ["actual_load"])


def interpolate_label_linear(grid: DataFrame) -> DataFrame:
    """Straight-line fill by position; the last reading carries forward.

    On a regular grid the row position is proportional to time, so the
    chunked filler runs with time as x.
    """
    return _fill(grid, ["zone_code"], "ts", ["actual_load"], method="linear", carry_last=True,
                 context_points=1).drop("filled")


def weather_quarter_hour(merged: DataFrame) -> DataFrame:
    """Hourly merged forecasts per site as a 15-minute series.

    Slots run from each site's first to last valid hour; each canonical
    variable is spline-filled on its own, then wind and humidity are derived
    from the filled values.  ``filled`` marks slots without an input row.
    Only hourly rows are moved between tasks; the slots are added where a
    stretch of a series is filled.
    """
    hourly = merged.select("site_id", F.col("valid_time").alias("slot"), *CANONICAL).where("site_id is not null")
    out = with_derived_weather(cubic_fill(hourly, ["site_id"], "slot", CANONICAL, every=SLOT_MINUTES * 60))
    return out.select("site_id", "slot", *CANONICAL, *DERIVED, "filled")


def weather_slot_lineage(merged: DataFrame) -> DataFrame:
    """The forecast run and file behind every 15-minute weather slot.

    ``merged`` is the merged history with its source files.  A slot takes the source of the
    last hour at or before it, also across gaps; hours from the stored history have no file.
    """
    source = F.struct(F.col("valid_time").alias("source_time"), "run_time", "source_file", "from_history")
    hourly = merged.select("site_id", F.col("valid_time").alias("slot"), source.alias("source"))
    bounds = hourly.groupBy("site_id").agg(F.min("slot").alias("_lo"), F.max("slot").alias("_hi"))
    grid = quarter_hour_grid(bounds, ["site_id"], "_lo", "_hi", slot="slot")
    return carried_forward(grid.join(hourly, ["site_id", "slot"], "left"), ["site_id"], "slot", ["source"]).select(
        "site_id", "slot", "source.*")


def rolling_year_rescale(filled: DataFrame, cutoff: DataFrame,
                         span_days: int = 365) -> DataFrame:
    """Trailing-year load sum per slot and load rescaled to the cutoff's level.

    ``filled`` is a regular slot grid per zone (as the spline fill returns).
    The sum over (ts - span, ts] is the running sum at ts minus the running
    sum at exactly ts - span, found by an equi-join on the grid; running
    sums are linear in the series length, unlike a sliding range frame.
    The anchor is the sum at the greatest slot before the cutoff.
    """
    cum = running_totals(filled.select("zone_code", "ts", "actual_load"), ["zone_code"], "ts",
                         _c=F.col("actual_load"), _n=F.col("actual_load").isNotNull().cast("long"))
    back = cum.select("zone_code",
                      (F.col("ts") + F.expr(f"INTERVAL {int(span_days)} DAYS")).alias("ts"),
                      F.col("_c").alias("_c0"), F.col("_n").alias("_n0"))
    summed = (cum.join(back, ["zone_code", "ts"], "left")
              .withColumn("_nw", F.col("_n") - F.coalesce("_n0", F.lit(0)))
              .withColumn("yearly_sum", F.when(
                  F.col("_nw") > 0, F.col("_c") - F.coalesce("_c0", F.lit(0.0)))))
    anchor = (summed.join(cutoff.select("zone_code", "cutoff"), "zone_code")
              .where((F.col("ts") < F.col("cutoff")) & F.col("yearly_sum").isNotNull())
              .groupBy("zone_code")
              .agg(F.max_by("yearly_sum", "ts").alias("_anchor")))
    return (summed.join(anchor, "zone_code", "left")
            .select("zone_code", "ts", "actual_load", "yearly_sum",
                    F.when(F.col("_anchor") != 0,
                           F.col("actual_load") * F.col("yearly_sum") / F.col("_anchor"))
                    .alias("rescaled")))
