"""Model input and features per zone and 15-minute slot.

The model input uses the weather of a zone's sites as its spine, joins the
operator series at the same instant (in UTC), and fills past gaps.  Feature
columns are added to it: wall-clock calendar parts and holiday codes,
wall-clock load lags, and temperature statistics of the zone's sites.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattframe.functions.clock import days_interval, epoch_micros, epoch_seconds, wall_clock
from wattframe.functions.weather import (celsius, cooling_degrees, heating_degrees, relative_humidity, wind_direction,
                                         wind_speed)
from wattframe.operators.decode import CANONICAL, DERIVED
from wattframe.operators.series import ENERGY_NAMES, SLOT_MINUTES, quarter_hour_grid
from wattframe.operators.spline import CHUNK_SECONDS, dealt_points
from wattframe.operators.timeseries import cubic_fill
from wattframe.session import dealt_out, stored

WEATHER_FIELDS = [*CANONICAL, *DERIVED]
FILLED_SERIES = ["actual_load", "wind_onshore", "solar", "solar_forecast",
                 "wind_onshore_forecast"]
LAG_DAYS = (3, 7, 364, 365)
FEATURE_YEAR_FLOOR = dt.datetime(2023, 1, 1)
CALENDAR_COLUMNS = ["hour", "weekday", "month", "year", "august", "december",
                    "holiday", "holiday_prev", "holiday_next"]
LAG_COLUMNS = ["lag_3", "lag_7", "lag_364", "lag_365", "seasonal_lag"]
TEMPERATURE_COLUMNS = ["temp_median", "hdd_median", "cdd_median", "site_degree_days"]


def _site_zones(sites: DataFrame, zones: DataFrame) -> DataFrame:
    """(site_id, zone_code) of the sites in known zones, a small table."""
    return F.broadcast(sites.select("site_id", "zone_code").join(zones.select("zone_code"), "zone_code", "left_semi"))


def forecast_weather(model_input: DataFrame) -> DataFrame:
    """(zone_code, ts, weather) of a model input, without the derived variables."""
    return model_input.select("zone_code", "ts", F.transform("weather", lambda e: F.struct(
        *[e[c].alias(c) for c in ["site_id", *CANONICAL]])).alias("weather"))


def with_derived(rows: DataFrame) -> DataFrame:
    """Add wind speed, wind direction and humidity to each site's weather.

    They are cheap to compute and large to move, so tables are moved and stored without them.
    """
    return rows.withColumn("weather", F.transform("weather", lambda e: F.struct(
        *[e[c].alias(c) for c in ["site_id", *CANONICAL]],
        wind_speed(e["u10"], e["v10"]).alias("wind_speed"), wind_direction(e["u10"], e["v10"]).alias("wind_deg"),
        relative_humidity(e["temp_k"], e["dewpoint_k"]).alias("humidity_rh"))))


def zone_slots(spans: DataFrame, sites: DataFrame, zones: DataFrame) -> DataFrame:
    """(zone_code, ts) of every slot at which a site of the zone has weather.

    ``spans`` has each site's first and last slot; sites of a zone mostly share them.
    """
    own = spans.join(_site_zones(sites, zones), "site_id").select(
        "zone_code", F.col("first").cast("timestamp").alias("_lo"), F.col("last").cast("timestamp").alias("_hi"))
    return quarter_hour_grid(own.distinct(), ["zone_code"], "_lo", "_hi").distinct()


def zone_series(spans: DataFrame, sites: DataFrame, zones: DataFrame,
                assembled: DataFrame, cutoff: DataFrame) -> DataFrame:
    """The operator series at every slot with weather, past gaps of five series filled.

    Up to each zone's last observed actual load, actual load, wind, solar
    and the renewable forecasts are spline-filled on their own; the load
    forecast and later rows are left as delivered.
    """
    rows = stored(zone_slots(spans, sites, zones)
                  .join(assembled, ["zone_code", "ts"], "left")
                  .join(F.broadcast(zones.select("zone_code", "time_zone")), "zone_code")
                  .withColumn("slot_local", wall_clock(F.col("ts"), F.col("time_zone")))
                  .join(F.broadcast(cutoff.select("zone_code", "last_observed")), "zone_code", "left"), "zone-series")
    past = F.col("ts") <= F.col("last_observed")
    filled = cubic_fill(rows.where(past), ["zone_code"], "ts", FILLED_SERIES).drop("filled")
    return rows.where(past).drop(*FILLED_SERIES).join(filled, ["zone_code", "ts"]).unionByName(
        rows.where(~past | F.col("last_observed").isNull())).select("zone_code", "ts", "slot_local", *ENERGY_NAMES)


def with_weather(rows: DataFrame, weather: DataFrame) -> DataFrame:
    """Rows per zone and slot next to their weather, which is far larger and so joins last."""
    return weather.join(rows.hint("shuffle_hash"), ["zone_code", "ts"]).select(*rows.columns, "weather")


def _listed_weather(points: pd.DataFrame, solve, slots: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The positions of ``slots`` (microseconds) at which any site has weather, and the list of it at each."""
    filled = pd.concat([solve(own) for _, own in points.groupby("site_id")])
    at = np.round(filled["_x"].to_numpy() * 1e6).astype(np.int64)
    order = np.lexsort((filled["site_id"].to_numpy(), at))
    at, filled = at[order], filled.iloc[order]
    first, last = np.searchsorted(at, slots, "left"), np.searchsorted(at, slots, "right")
    kept = np.flatnonzero(last > first)
    sizes = (last - first)[kept]
    ends = np.cumsum(sizes)
    taken = filled.iloc[np.repeat(first[kept] - ends + sizes, sizes) + np.arange(sizes.sum())]
    values = pa.StructArray.from_arrays([pa.array(taken[c], from_pandas=True) for c in ["site_id", *CANONICAL]], ["site_id", *CANONICAL])
    return kept, pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)


def with_hourly_weather(rows: DataFrame, merged: DataFrame, sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows per zone and slot next to the 15-minute weather of the zone's sites; slots without any are left out.

    ``merged`` has the hourly forecasts.  ``weather`` lists one struct per site, sorted by
    site_id, with the forecast variables alone; :func:`with_derived` adds the ones that follow
    from them.  A stretch of a zone's rows meets the hourly rows of
    all its sites in one task, which fills them in, so that no 15-minute weather is moved.
    """
    hourly = merged.select("site_id", epoch_seconds(F.col("valid_time")).alias("_x"), *CANONICAL).where("site_id is not null")
    points, solve, _ = dealt_points(hourly, ["site_id"], "_x", CANONICAL, every=SLOT_MINUTES * 60)
    key = ["zone_code", "_chunk"]
    site = T.StructType([T.StructField("site_id", merged.schema["site_id"].dataType), *[T.StructField(c, T.DoubleType()) for c in CANONICAL]])
    schema = T.StructType([*rows.schema.fields, T.StructField("weather", T.ArrayType(site))])

    def fill(points: pa.Table, rows: pa.Table) -> pa.Table:
        if not points.num_rows or not rows.num_rows:
            return rows.slice(0, 0).select(schema.names[:-1]).append_column("weather", pa.array([], pa.list_(pa.struct(
                [("site_id", points.schema.field("site_id").type), *[(c, pa.float64()) for c in CANONICAL]]))))
        kept, weather = _listed_weather(points.to_pandas(), solve, rows["_at"].to_numpy())
        return rows.take(pa.array(kept)).select(schema.names[:-1]).append_column("weather", weather)

    at = epoch_micros(F.col("ts"))
    placed = rows.withColumns({"_at": at, "_chunk": F.floor(at / (CHUNK_SECONDS * 1_000_000)).cast("bigint")})
    return (dealt_out(points.join(_site_zones(sites, zones), "site_id"), *key).groupBy(*key)
            .cogroup(dealt_out(placed, *key).groupBy(*key)).applyInArrow(fill, schema))


def site_spans(merged: DataFrame) -> DataFrame:
    """Each site's first and last hour with weather."""
    return merged.groupBy("site_id").agg(F.min("valid_time").alias("first"), F.max("valid_time").alias("last"))


def model_input_build(merged: DataFrame, sites: DataFrame, zones: DataFrame,
                      assembled: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Model input per zone and slot: the completed operator series and the weather of the zone's sites.

    ``merged`` has the hourly forecasts per site.
    """
    rows = stored(zone_series(site_spans(merged), sites, zones, assembled, cutoff), "filled-series")
    return with_derived(with_hourly_weather(rows, merged, sites, zones))


def feature_rows(model_input: DataFrame) -> DataFrame:
    """One row per zone and wall-clock slot: the autumn repeat is dropped.

    Only a few slots a year repeat, so they are looked up and the rows stay in place.
    """
    repeats = (model_input.groupBy("zone_code", "slot_local").agg(F.min("ts").alias("_first"), F.max("ts").alias("_ts"))
               .where("_first < _ts").drop("_first"))
    return model_input.join(F.broadcast(repeats.withColumnRenamed("_ts", "ts")), ["zone_code", "slot_local", "ts"],
                            "left_anti")


def with_calendar(rows: DataFrame, zones: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar parts of slot_local and the holiday codes of its date."""
    local = F.col("slot_local")
    cal = calendar.select("country_code", F.col("day").alias("_day"), "holiday",
                          "holiday_prev", "holiday_next")
    out = (rows.join(zones.select("zone_code", "country_code"), "zone_code", "left")
           .withColumn("_day", F.to_date(local))
           .join(F.broadcast(cal), ["country_code", "_day"], "left")
           .withColumns({
               "hour": F.hour(local).cast("int"),
               "weekday": F.weekday(local).cast("int"),
               "month": F.month(local).cast("int"),
               "year": F.year(local).cast("int"),
               "august": F.month(local) == 8,
               "december": F.month(local) == 12,
               "holiday": F.coalesce("holiday", F.lit(0)).cast("int"),
               "holiday_prev": F.coalesce("holiday_prev", F.lit(0)).cast("int"),
               "holiday_next": F.coalesce("holiday_next", F.lit(0)).cast("int"),
           }))
    return out.drop("_day", "country_code")


def lag_source(filled_load: DataFrame, zones: DataFrame) -> DataFrame:
    """The filled load series on the wall clock, earliest instant per slot."""
    local = (filled_load.join(zones.select("zone_code", "time_zone"), "zone_code")
             .withColumn("slot_local", wall_clock(F.col("ts"), F.col("time_zone"))))
    first = Window.partitionBy("zone_code", "slot_local").orderBy("ts")
    return (local.withColumn("_rn", F.row_number().over(first))
            .where(F.col("_rn") == 1)
            .select("zone_code", "slot_local", F.col("actual_load").alias("_v")))


def with_lags(rows: DataFrame, source: DataFrame, lags=LAG_DAYS) -> DataFrame:
    """Load exactly N days earlier on the wall clock, by time, never by row.

    All lag requests go through one join: each row asks for its N offsets,
    the answers are pivoted back per row.
    """
    asks = F.array(*[F.struct(F.lit(n).alias("n"),
                              (F.col("slot_local") - days_interval(n)).alias("at"))
                     for n in lags])
    req = rows.select("zone_code", "ts", F.explode(asks).alias("_a")).select(
        "zone_code", "ts", F.col("_a.n").alias("_n"), F.col("_a.at").alias("at"))
    src = source.withColumnRenamed("slot_local", "at")
    answers = (req.join(src, ["zone_code", "at"], "left")
               .groupBy("zone_code", "ts")
               .agg(*[F.max(F.when(F.col("_n") == n, F.col("_v"))).alias(f"lag_{n}")
                      for n in lags]))
    out = rows.join(answers, ["zone_code", "ts"], "left")
    if not {364, 365} <= set(lags):
        return out
    return out.withColumn("seasonal_lag", F.when(F.col("holiday") == 1, F.col("lag_365"))
                          .otherwise(F.col("lag_364")))


def _median(values: Column) -> Column:
    known = F.array_sort(F.filter(values, lambda v: v.isNotNull()))
    n = F.size(known)
    mid_hi = F.element_at(known, (n / 2 + 1).cast("int"))
    mid_lo = F.element_at(known, (n / 2).cast("int"))
    odd = F.element_at(known, ((n + 1) / 2).cast("int"))
    return (F.when(n == 0, F.lit(None).cast("double"))
            .when(n % 2 == 1, odd).otherwise((mid_lo + mid_hi) / 2))


def with_temperature(rows: DataFrame) -> DataFrame:
    """Median site temperature (Celsius) and heating/cooling degrees."""
    temps = F.transform("weather", lambda e: celsius(e["temp_k"]))
    out = rows.withColumn("temp_median", _median(temps))
    return out.withColumns({
        "hdd_median": heating_degrees(F.col("temp_median")),
        "cdd_median": cooling_degrees(F.col("temp_median")),
        "site_degree_days": F.transform("weather", lambda e: F.struct(
            e["site_id"].alias("site_id"),
            heating_degrees(celsius(e["temp_k"])).alias("hdd"),
            cooling_degrees(celsius(e["temp_k"])).alias("cdd"))),
    })


def series_features(series: DataFrame, zones: DataFrame, calendar: DataFrame, filled_load: DataFrame,
                    floor: dt.datetime = FEATURE_YEAR_FLOOR) -> DataFrame:
    """The model input's series with calendar and lag features, 2023 onward.

    The year floor applies after the lags are looked up, so lags may reach back before it.
    """
    rows = with_lags(with_calendar(feature_rows(series), zones, calendar), lag_source(filled_load, zones))
    return rows.where(F.col("slot_local") >= F.lit(floor).cast("timestamp_ntz"))


def feature_table(series: DataFrame, weather: DataFrame, zones: DataFrame, calendar: DataFrame,
                  filled_load: DataFrame, floor: dt.datetime = FEATURE_YEAR_FLOOR
                  ) -> DataFrame:
    """The model input's series and weather with calendar, lag and temperature features, 2023 onward.

    The table is stored without what follows from a row's own weather.
    """
    rows = series_features(series, zones, calendar, filled_load, floor)
    return with_weather_features(stored(with_weather(rows, weather), "features"))


def with_weather_features(table: DataFrame) -> DataFrame:
    """The series features and weather of ``table`` with all that follows from a row's own weather."""
    return with_temperature(with_derived(table)).select(
        "zone_code", "ts", "slot_local", *ENERGY_NAMES, "weather",
        *CALENDAR_COLUMNS, *LAG_COLUMNS, *TEMPERATURE_COLUMNS)


def time_split(features: DataFrame, cutoff: DataFrame, holdout_days: int = 7,
               horizon_days: int = 3) -> DataFrame:
    """Tag rows train / validation / forecast / beyond relative to the cutoff.

    The cutoff slot starts the forecast; comparisons are between instants.
    """
    c = F.col("cutoff")
    split = (F.when(c.isNull(), F.lit(None).cast("string"))
             .when(F.col("ts") < c - days_interval(holdout_days), F.lit("train"))
             .when(F.col("ts") < c, F.lit("validation"))
             .when(F.col("ts") < c + days_interval(horizon_days), F.lit("forecast"))
             .otherwise(F.lit("beyond")))
    return (features.join(F.broadcast(cutoff.select("zone_code", "cutoff")), "zone_code", "left")
            .withColumn("split", split).drop("cutoff"))
