"""Hand-worked cases for the checks on readings, forecasts, attributions and cells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wattframe.operators.cells import site_cell_terrain
from wattframe.operators.monitors import attribution_drift, load_spike_screen, weather_lead_drift
from wattframe.sources.tables import SCHEMAS


def test_attribution_drift_compares_consecutive_runs(spark):
    runs = [dt.datetime(2024, 1, d) for d in (1, 8, 15)]
    forecasts = spark.createDataFrame(
        [(1, "Z", runs[0]), (2, "Z", runs[0]), (3, "Z", runs[1]), (4, "Z", runs[1]), (5, "Z", runs[2]), (5, "Z", runs[2])],
        "forecast_id long, zone_code string, issued_at timestamp")
    shap = spark.createDataFrame(
        [(1, "a", -2.0), (1, "a", -2.0), (2, "a", 4.0), (3, "a", 1.0), (4, "a", -1.0), (4, "a", None),
         (3, "b", float("nan")), (4, "b", 5.0), (9, "a", 100.0)], "forecast_id long, feature string, shap_value double")
    got = {(r.issued_at, r.feature): tuple(r)[2:3] + tuple(r)[4:] for r in attribution_drift(forecasts, shap).collect()}
    assert got == {(runs[1], "a"): (runs[0], 1.0, 3.0, -2.0), (runs[1], "b"): (runs[0], 5.0, None, None),
                   (runs[2], "a"): (runs[1], None, 1.0, None), (runs[2], "b"): (runs[1], None, 5.0, None)}


def test_lead_drift_is_measured_against_the_day_ahead_forecast(spark):
    def row(run_day, hour, temp):
        valid = dt.datetime(2024, 1, 10, hour)
        run = dt.datetime(2024, 1, run_day)
        return {"site_id": 1, "run_time": run, "valid_time": valid, "latitude": 45.0, "longitude": 9.0, "t2m": temp}

    rows = [row(9, 0, 281.0), row(9, 1, 281.0), row(8, 0, 280.0), row(8, 0, 280.0), row(8, 1, 284.0), row(8, 2, 300.0)]
    got = weather_lead_drift(spark.createDataFrame(rows, SCHEMAS["weather_grid"])).collect()
    assert [tuple(r) for r in got] == [(1, "temp_k", 2, 2, 2.0, 1.0)]


def test_spikes_are_told_from_the_same_hour_of_nearby_days(spark):
    loads = {1: 900.0, 2: 9000.0, 3: 250.0, 4: 400.0, 5: -1.0, 6: 900.0, 7: 900.0, 8: 900.0, 9: float("nan"), 30: 5.0, 60: 0.0}
    start = dt.datetime(2024, 1, 1, 12) - dt.timedelta(days=1)
    series = spark.createDataFrame([("Z", start + dt.timedelta(days=d), v) for d, v in loads.items()],
                                   "zone_code string, ts timestamp, actual_load double")
    zones = spark.createDataFrame([("Z", "Europe/Rome")] * 2, "zone_code string, time_zone string")
    got = {(r.ts - start).days: (r.usual, r.reason) for r in load_spike_screen(series, zones).collect()}
    assert got == {2: (900.0, "high"), 3: (900.0, "low"), 5: (900.0, "non_positive"), 60: (None, "non_positive")}


def test_the_best_cell_is_land_at_the_height_of_the_site(spark):
    places = [(45.0, 9.0), (45.1, 9.0), (45.2, 9.0)]
    grid = spark.createDataFrame([(s, *p) for s in (1, 2, 3) for p in places * 2], "site_id long, latitude double, longitude double")
    sites = spark.createDataFrame([(1, 100), (2, None), (4, 5)], "site_id long, elevation_m int")
    terrain = spark.createDataFrame([(45.0, 9.0, 130.0, 1.0), (45.1, 9.0, 100.0, 0.2), (45.1, 9.0, 100.0, 0.2), (45.2, 9.0, None, 0.9)],
                                    "latitude double, longitude double, elevation_m double, land_share double")
    got = {r.site_id: tuple(r)[1:] for r in site_cell_terrain(grid, sites, terrain).collect()}
    assert got == {1: (45.1, 9.0, 0.2, 0.0, 45.0, 9.0), 2: (45.1, 9.0, 0.2, None, 45.2, 9.0)}
    land = terrain.withColumn("land_share", F.lit(1.0))
    assert {r.site_id: r.best_latitude for r in site_cell_terrain(grid, sites, land).collect()} == {1: 45.1, 2: 45.1}
