"""What is written to the shared folder on the way, which has to stay small beside the tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from wattframe.operators import features, selection
from wattframe.operators.decode import CANONICAL
from wattframe.session import shared_dir, ship_package

DAY = dt.datetime(2024, 1, 1)
VARIABLES = ", ".join(f"{c} double" for c in CANONICAL)


def written(spark) -> dict[str, int]:
    """Size of each file in the shared folder."""
    files = glob.glob(f"{shared_dir(spark).removeprefix('file:')}/**/*", recursive=True)
    return {f: os.path.getsize(f) for f in files if os.path.isfile(f)}


def weather_rows(spark, n: int):
    """Made-up weather of two sites of one zone, and the zone's series."""
    weather = [("z", DAY + dt.timedelta(minutes=15 * i), [(s, 3.0 * s, float(i % 7), 270.0 + i, 280.0 + i, 1e5) for s in (1, 2)])
               for i in range(n)]
    series = [(zone, ts, ts, *[float(ts.hour)] * len(features.ENERGY_NAMES)) for zone, ts, _ in weather]
    return (spark.createDataFrame(weather, f"zone_code string, ts timestamp, weather array<struct<site_id bigint, {VARIABLES}>>"),
            spark.createDataFrame(series, "zone_code string, ts timestamp, slot_local timestamp, " + ", ".join(
                f"{c} double" for c in features.ENERGY_NAMES)).withColumn("slot_local", F.col("slot_local").cast("timestamp_ntz")))


def feature_rows(spark):
    weather, series = weather_rows(spark, 40)
    zones = spark.createDataFrame([("z", "XA", "UTC")], "zone_code string, country_code string, time_zone string")
    calendar = spark.createDataFrame([], "country_code string, day date, holiday int, holiday_prev int, holiday_next int")
    return features.feature_table(series, weather, zones, calendar, series.select("zone_code", "ts", "actual_load"))


def test_feature_table_is_stored_without_what_its_weather_gives(spark):
    before = written(spark)
    table = feature_rows(spark)
    folders = {os.path.dirname(f) for f in written(spark).keys() - before.keys() if "/features-" in f}
    stored = spark.read.parquet(*folders)
    assert stored.count() == table.count() == 40
    assert stored.select(F.explode("weather").alias("w")).select("w.*").columns == ["site_id", *CANONICAL]
    assert not {"site_degree_days", "temp_median"} & set(stored.columns)
    first = table.orderBy("ts").first()
    assert first["weather"][1]["wind_speed"] == 6.0 and first["site_degree_days"][0]["hdd"] == 18.0 - (280.0 - 273.15)


def test_ranking_stores_no_copy_of_the_candidates(spark):
    table = feature_rows(spark)
    ship_package(spark)
    before = written(spark)
    ranking = selection.spearman_ranking(table)
    assert ranking.count() == len(selection.SCALAR_CANDIDATES) + 2 * (len(features.WEATHER_FIELDS) + 2)
    assert written(spark) == before
