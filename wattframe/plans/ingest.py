"""The ingest job: plan downloads, merge vintages, assemble operator series.

Each function takes the Spark session and the folder of landed tables and
returns the DataFrame it names; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattframe.operators import cells, decode, monitors, series, vintage
from wattframe.sources import history as hist
from wattframe.sources import landing
from wattframe.sources.tables import Tables

AS_OF = dt.date(2024, 1, 20)


def parse_history_times(spark: SparkSession, root: str) -> DataFrame:
    """Stored weather history with typed times (unreadable rows set aside)."""
    return hist.parse_history_times(Tables(spark, root).weather_history)


def history_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """History rows whose times cannot be read, with the reason."""
    return hist.history_quarantine(Tables(spark, root).weather_history)


def resume_range(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Date range of forecast runs still to fetch."""
    return landing.resume_range(hist.stored_run_times(Tables(spark, root).weather_history), as_of)


def ingest_windows(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Three-day request windows over the resume range."""
    return landing.date_windows(resume_range(spark, root, as_of))


def ingest_manifest(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One download item per site and request window."""
    t = Tables(spark, root)
    return landing.ingest_manifest(t.weather_sites, resume_range(spark, root, as_of))


def pending_downloads(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Manifest items not landed yet, with failure counts and last error."""
    t = Tables(spark, root)
    return landing.pending_downloads(ingest_manifest(spark, root, as_of), t.landed_files)


def decode_weather_rows(spark: SparkSession, root: str) -> DataFrame:
    """Decoded forecast rows in the canonical vocabulary with derived weather."""
    return decode.decode_weather_rows(Tables(spark, root).weather_grid)


def nearest_cell_per_site(spark: SparkSession, root: str) -> DataFrame:
    """The grid cell standing for each site."""
    return cells.nearest_cell_per_site(Tables(spark, root).weather_grid)


def site_cell_terrain(spark: SparkSession, root: str) -> DataFrame:
    """Land share and height of each site's cell, and its best cell by terrain."""
    t = Tables(spark, root)
    return cells.site_cell_terrain(t.weather_grid, t.weather_sites, t.cell_terrain)


def weather_lead_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far longer-lead forecasts lie from the day-ahead one, per site."""
    return monitors.weather_lead_drift(Tables(spark, root).weather_grid)


def load_spike_screen(spark: SparkSession, root: str) -> DataFrame:
    """Implausible actual load readings with the reason."""
    return monitors.load_spike_screen(energy_series_assembly(spark, root), Tables(spark, root).load_zones)


def weather_grid_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per-site checks of the decoded forecast files."""
    return decode.weather_grid_quality(Tables(spark, root).weather_grid)


def weather_vintage_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stored history merged with the landed batch, newest vintage winning."""
    t = Tables(spark, root)
    return vintage.merge_vintages(t.weather_grid, parse_history_times(spark, root))


def load_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current value per operator series key, latest delivery winning."""
    return series.load_upsert_latest(Tables(spark, root).grid_load)


def load_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per-series checks of the landed operator deliveries."""
    return series.load_data_quality(Tables(spark, root).grid_load)


def energy_series_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Actual load, load forecast, wind, solar and their forecasts per slot."""
    return series.energy_series_assembly(load_upsert_latest(spark, root))


def wall_clock_slots(spark: SparkSession, root: str) -> DataFrame:
    """Local wall-clock time per zone and slot, with autumn repeats marked."""
    t = Tables(spark, root)
    return series.wall_clock_slots(energy_series_assembly(spark, root), t.load_zones)


def resample_load_grid(spark: SparkSession, root: str) -> DataFrame:
    """Actual load on a regular 15-minute grid."""
    return series.resample_load_grid(load_upsert_latest(spark, root))


def forecast_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Last observed, first missing and cutoff time of actual load per zone."""
    return series.forecast_cutoff(energy_series_assembly(spark, root))


def period_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly wall-clock totals of actual load per zone."""
    assembled = energy_series_assembly(spark, root)
    t = Tables(spark, root)
    return series.period_totals(assembled,
                                series.wall_clock_slots(assembled, t.load_zones))


def site_zone_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Zones with their sites, and sites with data but no known zone."""
    from wattframe.operators.coverage import site_zone_coverage as cover
    t = Tables(spark, root)
    return cover(t.load_zones, t.weather_sites, t.weather_grid, t.weather_history)
