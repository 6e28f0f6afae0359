"""Declared schemas of the landed tables and readers that enforce them.

Every table is read with its schema declared rather than inferred, so a
file with a drifting column type fails loudly at the scan instead of
silently changing downstream types.  Readers take the folder holding the
tables as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattframe.session import require_utc

SCHEMAS = {
    "load_zones": (
        "zone_code STRING, zone_name STRING, country_code STRING, "
        "time_zone STRING"),
    "weather_sites": (
        "site_id BIGINT, site_name STRING, lat DOUBLE, lon DOUBLE, "
        "zone_code STRING, elevation_m INT"),
    "weather_grid": (
        "site_id BIGINT, source_file STRING, run_time TIMESTAMP_NTZ, "
        "step_hours INT, valid_time TIMESTAMP_NTZ, latitude DOUBLE, "
        "longitude DOUBLE, u10 DOUBLE, v10 DOUBLE, d2m DOUBLE, t2m DOUBLE, "
        "sp DOUBLE, u_component_of_wind_10m DOUBLE, "
        "v_component_of_wind_10m DOUBLE, dewpoint_temperature_2m DOUBLE, "
        "temperature_2m DOUBLE, surface_pressure DOUBLE"),
    "landed_files": (
        "file_name STRING, site_id BIGINT, window_start DATE, "
        "window_end DATE, status STRING, bytes BIGINT, landed_at TIMESTAMP, "
        "error STRING"),
    "weather_history": (
        "site_id BIGINT, valid_time STRING, run_time STRING, "
        "time_max STRING, u10 DOUBLE, v10 DOUBLE, dewpoint_k DOUBLE, "
        "temp_k DOUBLE, surface_pressure_pa DOUBLE, wind_speed DOUBLE, "
        "wind_deg DOUBLE, humidity_rh DOUBLE"),
    "grid_load": (
        "zone_code STRING, ts TIMESTAMP, kind STRING, psr_type STRING, "
        "value DOUBLE, resolution STRING, landed_at TIMESTAMP"),
    "public_holidays": (
        "country_code STRING, holiday_date DATE, name STRING, scope STRING"),
    "issued_forecasts": (
        "forecast_id BIGINT, zone_code STRING, issued_at TIMESTAMP, "
        "slot_ts TIMESTAMP_NTZ, model STRING, quantile DOUBLE, "
        "forecast_mw DOUBLE, base_value DOUBLE"),
    "forecast_shap": (
        "forecast_id BIGINT, feature STRING, shap_value DOUBLE"),
    "cell_terrain": (
        "latitude DOUBLE, longitude DOUBLE, elevation_m DOUBLE, "
        "land_share DOUBLE"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root`` with its declared schema."""
    require_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).grid_load``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
