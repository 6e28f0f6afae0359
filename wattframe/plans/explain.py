"""The dashboard job: published forecasts, their attributions and their accuracy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattframe.operators import evaluate, explain, monitors, outlook, series
from wattframe.plans import ingest
from wattframe.sources.tables import Tables

LOOKUP_AT = dt.datetime(2024, 1, 23, 10, 15)
DASHBOARD_AT = dt.datetime(2024, 1, 23, 0, 0)
DRIVERS = 3


def explained_forecast_table(spark: SparkSession, root: str) -> DataFrame:
    """Published forecasts, each with its sorted attribution list."""
    t = Tables(spark, root)
    return explain.explained_forecast_table(t.issued_forecasts, t.forecast_shap)


def explanation_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts summed and attributions averaged per quarter-hour, hour, day."""
    return explain.explanation_rollup(explained_forecast_table(spark, root))


def period_lookup(spark: SparkSession, root: str, at: dt.datetime = LOOKUP_AT) -> DataFrame:
    """Published slots in the requested quarter-hour, hour and day."""
    return explain.period_lookup(Tables(spark, root).issued_forecasts, at)


def top_drivers(spark: SparkSession, root: str, n: int = DRIVERS) -> DataFrame:
    """Strongest positive and negative drivers of every rolled-up period."""
    return explain.top_drivers(explanation_rollup(spark, root), n)


def explanation_brief(spark: SparkSession, root: str, n: int = DRIVERS) -> DataFrame:
    """A plain-text brief per rolled-up period."""
    return explain.explanation_brief(explanation_rollup(spark, root), n)


def explanation_additivity_check(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts whose base value plus attributions do not add up."""
    return explain.explanation_additivity_check(explained_forecast_table(spark, root))


def feature_attribution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked per zone by mean absolute attribution."""
    return explain.feature_attribution_summary(explained_forecast_table(spark, root))


def attribution_drift(spark: SparkSession, root: str) -> DataFrame:
    """Change of each feature's mean absolute attribution between runs."""
    t = Tables(spark, root)
    return monitors.attribution_drift(t.issued_forecasts, t.forecast_shap)


def residual_load_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Load left after expected wind and solar power, per zone and day of its latest forecast."""
    t = Tables(spark, root)
    return outlook.residual_load_outlook(t.issued_forecasts, ingest.load_upsert_latest(spark, root), t.load_zones)


def dashboard_period_explain(spark: SparkSession, root: str,
                             at: dt.datetime = DASHBOARD_AT, level: str = "daily",
                             n: int = DRIVERS) -> DataFrame:
    """Each zone's latest forecast for one period with drivers and a brief."""
    return explain.dashboard_period_explain(explained_forecast_table(spark, root),
                                            at, level, n)


def _matched(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    assembled = ingest.energy_series_assembly(spark, root)
    slots = series.wall_clock_slots(assembled, t.load_zones)
    return evaluate.matched_forecasts(t.issued_forecasts,
                                      evaluate.local_actuals(assembled, slots))


def forecast_accuracy_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Published forecasts scored against the actuals that arrived later."""
    return evaluate.forecast_accuracy_monitor(_matched(spark, root))


def approx_error_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate absolute-error percentiles per zone and model."""
    return evaluate.approx_error_quantiles(_matched(spark, root))


def approx_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate load percentiles per zone, weekday and local hour."""
    t = Tables(spark, root)
    assembled = ingest.energy_series_assembly(spark, root)
    return evaluate.approx_load_profile(
        assembled, series.wall_clock_slots(assembled, t.load_zones))
