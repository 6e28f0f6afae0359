"""From landed tables to the feature table, its split and baseline scores.

Functions take ``(spark, root)`` and return DataFrames.  The expensive
shared stages (merged weather, model input, feature table) are stored in the
shared folder inside a call so that later stages read them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.operators import evaluate, features, holidays, selection, series
from wattframe.operators import timeseries, vintage, weather_views
from wattframe.operators.decode import CANONICAL
from wattframe.plans import ingest
from wattframe.session import input_signature, memoised, reliable_checkpoint, scratch_path, stored
from wattframe.sources.store import read_current, write_version
from wattframe.sources.tables import Tables, table_path

ZSCORE_TRAIN_END = dt.datetime(2024, 1, 14)
BACKTEST_FIRST_ORIGIN = dt.date(2024, 1, 8)
BACKTEST_LAST_ORIGIN = dt.date(2024, 1, 18)


def weather_quarter_hour(spark: SparkSession, root: str) -> DataFrame:
    """Each site's merged hourly forecasts as a spline-filled 15-minute series."""
    return timeseries.weather_quarter_hour(ingest.weather_vintage_ingest(spark, root))


def weather_slot_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The forecast run and file behind every weather slot, stored sorted by site and slot."""
    merged = reliable_checkpoint(vintage.merge_vintages(
        Tables(spark, root).weather_grid, ingest.parse_history_times(spark, root), with_file=True))
    table = scratch_path(spark, "slot-lineage")
    write_version(timeseries.weather_slot_lineage(merged), table, order=["site_id", "slot"])
    return read_current(spark, table)


def interpolate_load_cubic(spark: SparkSession, root: str) -> DataFrame:
    """Actual load on the 15-minute grid with gaps spline-filled."""
    return timeseries.interpolate_load_cubic(ingest.resample_load_grid(spark, root))


def interpolate_label_linear(spark: SparkSession, root: str) -> DataFrame:
    """Actual load on the 15-minute grid with gaps filled by straight lines."""
    return timeseries.interpolate_label_linear(ingest.resample_load_grid(spark, root))


def rolling_year_rescale(spark: SparkSession, root: str) -> DataFrame:
    """Trailing-year load sums and load rescaled to the cutoff's level."""
    return timeseries.rolling_year_rescale(interpolate_load_cubic(spark, root),
                                           ingest.forecast_cutoff(spark, root))


def holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Holiday, bridge and neighbour codes per country and date."""
    return holidays.holiday_calendar(Tables(spark, root).public_holidays)


def weather_zscore(spark: SparkSession, root: str,
                   train_end: dt.datetime = ZSCORE_TRAIN_END) -> DataFrame:
    """15-minute site weather standardised on its training period."""
    return weather_views.weather_zscore(weather_quarter_hour(spark, root), train_end)


def pivot_sites_wide(spark: SparkSession, root: str) -> DataFrame:
    """Wide 15-minute weather: one row per zone and slot, a column per site."""
    t = Tables(spark, root)
    return weather_views.pivot_sites_wide(weather_quarter_hour(spark, root),
                                          t.weather_sites)


def _energy_series(spark: SparkSession, root: str) -> DataFrame:
    """The assembled operator series, stored once per application for unchanged inputs."""
    key = ("energy_series", root, input_signature(spark, [table_path(root, "grid_load")]))
    return memoised(spark, key, lambda: stored(ingest.energy_series_assembly(spark, root), "energy-series"))


def _series_and_weather(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The two halves of the model input, both stored: operator series per slot, and hourly weather per site."""
    t = Tables(spark, root)
    merged = stored(ingest.weather_vintage_ingest(spark, root).select("site_id", "valid_time", *CANONICAL), "merged-weather")
    assembled = _energy_series(spark, root)
    rows = features.zone_series(features.site_spans(merged), t.weather_sites, t.load_zones, assembled, series.forecast_cutoff(assembled))
    return stored(rows, "filled-series"), merged


def model_input_build(spark: SparkSession, root: str) -> DataFrame:
    """Weather spine per zone and slot, operator series joined, past gaps filled."""
    t = Tables(spark, root)
    return features.with_derived(features.with_hourly_weather(*_series_and_weather(spark, root), t.weather_sites, t.load_zones))


def _stored_model_input(spark: SparkSession, root: str, *columns) -> DataFrame:
    """Those columns of the model input, to be read more than once."""
    return stored(model_input_build(spark, root).select("zone_code", "ts", "slot_local", *columns), "model-input")


FEATURE_INPUTS = ["weather_grid", "weather_history", "weather_sites", "grid_load",
                  "load_zones", "public_holidays"]


def _feature_table(spark: SparkSession, root: str, model_input: DataFrame | None = None, keep: bool = False) -> DataFrame:
    """The feature table, built once per application for unchanged inputs.

    With ``model_input`` (a stored model input table) the features are built
    on it instead of rebuilding the model input from the landed tables.
    What is stored is small: the 15-minute weather, most of the table, is filled in by
    whoever reads it.  ``keep`` stores the weather too, for those who read it several times.
    """
    t = Tables(spark, root)
    calendar = holidays.covering_calendar(t.public_holidays)
    if model_input is not None:
        return features.feature_table(model_input.drop("weather"), features.forecast_weather(model_input), t.load_zones,
                                      calendar, interpolate_load_cubic(spark, root))

    def build() -> DataFrame:
        rows, merged = _series_and_weather(spark, root)
        rows = features.series_features(rows, t.load_zones, calendar, interpolate_load_cubic(spark, root))
        return features.with_hourly_weather(stored(rows, "series-features"), merged, t.weather_sites, t.load_zones)

    key = ("feature_table", root, input_signature(
        spark, [table_path(root, n) for n in FEATURE_INPUTS]))
    table = memoised(spark, key, build)
    if keep:
        table = memoised(spark, (*key, "kept"), lambda: stored(table, "features"))
    return features.with_weather_features(table)


def feature_table_build(spark: SparkSession, root: str) -> DataFrame:
    """Model input with calendar, holiday, lag and temperature features."""
    return _feature_table(spark, root)


def calendar_holiday_features(spark: SparkSession, root: str) -> DataFrame:
    """Wall-clock calendar parts and holiday codes per feature row."""
    t = Tables(spark, root)
    rows = features.feature_rows(_stored_model_input(spark, root))
    return features.with_calendar(rows, t.load_zones, holidays.covering_calendar(t.public_holidays)).select(
        "zone_code", "ts", "slot_local", *features.CALENDAR_COLUMNS)


def load_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Load 3, 7, 364 and 365 days earlier on the wall clock per feature row."""
    t = Tables(spark, root)
    rows = features.with_calendar(features.feature_rows(_stored_model_input(spark, root)),
                                  t.load_zones, holidays.covering_calendar(t.public_holidays))
    source = features.lag_source(interpolate_load_cubic(spark, root), t.load_zones)
    return features.with_lags(rows, source).select("zone_code", "ts",
                                                   *features.LAG_COLUMNS)


def temperature_features(spark: SparkSession, root: str) -> DataFrame:
    """Median site temperature and degree days per feature row."""
    temperatures = F.transform("weather", lambda e: F.struct(e["site_id"].alias("site_id"), e["temp_k"].alias("temp_k")))
    rows = features.feature_rows(_stored_model_input(spark, root, temperatures.alias("weather")))
    return features.with_temperature(rows).select("zone_code", "ts",
                                                  *features.TEMPERATURE_COLUMNS)


def _split(spark: SparkSession, root: str, model_input: DataFrame | None = None, keep: bool = False) -> DataFrame:
    feats = _feature_table(spark, root, model_input, keep)
    return features.time_split(feats, reliable_checkpoint(series.forecast_cutoff(_energy_series(spark, root))))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Each feature row tagged train, validation, forecast or beyond."""
    return _split(spark, root).select("zone_code", "ts", "split")


def spearman_feature_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of each candidate predictor with load on training rows."""
    return selection.spearman_ranking(_split(spark, root, keep=True).where(F.col("split") == "train"))


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's predictors: correlated candidates plus the forced calendar ones."""
    return selection.select_features(spearman_feature_ranking(spark, root))


def _validation(spark: SparkSession, root: str) -> DataFrame:
    return _split(spark, root).where(F.col("split") == "validation")


def baseline_forecast_table(spark: SparkSession, root: str) -> DataFrame:
    """Truth and the baseline forecasts per validation slot, long form."""
    return evaluate.baseline_forecast_table(_validation(spark, root))


def baseline_wape(spark: SparkSession, root: str) -> DataFrame:
    """Baseline WAPE per zone on the validation week and the winner."""
    return evaluate.baseline_wape(stored(baseline_forecast_table(spark, root), "baselines"))


def blend_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Weighted and hour-based blends of two stand-in model forecasts."""
    return evaluate.blend_forecasts(_validation(spark, root))


def rolling_baseline_backtest(spark: SparkSession, root: str,
                              first: dt.date = BACKTEST_FIRST_ORIGIN,
                              last: dt.date = BACKTEST_LAST_ORIGIN) -> DataFrame:
    """Baseline WAPE over three days from each daily origin."""
    return evaluate.rolling_baseline_backtest(_feature_table(spark, root), first, last)


def load_weather_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the weather spine lines up with the load readings per zone."""
    from wattframe.operators.coverage import load_weather_alignment as align
    return align(_stored_model_input(spark, root), _energy_series(spark, root))
