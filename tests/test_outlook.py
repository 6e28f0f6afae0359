"""Hand-worked residual load of published forecasts."""

from __future__ import annotations

import datetime as dt

from wattframe.operators.outlook import residual_load_outlook
from wattframe.plans.explain import residual_load_outlook as outlook_of_folder


def at(hour: int, day: int = 10) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def test_residual_load_leaves_out_wind_and_sun(spark):
    old, new = at(0, 1), at(0, 8)
    forecasts = spark.createDataFrame(
        [(1, "A", old, at(12), 999.0), (2, "A", new, at(23), 100.0), (3, "A", new, at(0, 11), 150.0),
         (4, "A", new, at(1, 11), 1.0), (5, "A", new, at(1, 11), 130.0), (5, "A", new, at(1, 11), 130.0),
         (6, "A", new, at(5, 11), 500.0), (7, "A", new, at(5, 12), 500.0), (8, "B", new, at(3), 40.0), (9, "X", new, at(3), 40.0)],
        "forecast_id long, zone_code string, issued_at timestamp, slot_ts timestamp_ntz, forecast_mw double")
    # Rome is an hour ahead of UTC in winter; zone A has no sun at all.
    current = spark.createDataFrame(
        [("A", at(22), "generation_forecast", "B19", 10.0), ("A", at(23), "generation_forecast", "B19", 20.0),
         ("A", at(0, 11), "generation_forecast", "B19", 30.0), ("A", at(4, 11), "generation_forecast", "B19", float("nan")),
         ("A", at(22), "generation_forecast", "B16", None), ("A", at(22), "generation", "B16", 7.0)],
        "zone_code string, ts timestamp, kind string, psr_type string, value double")
    zones = spark.createDataFrame([("A", "Europe/Rome")] * 2 + [("B", "UTC")], "zone_code string, time_zone string")
    got = {(r.zone_code, r.day.day): tuple(r)[2:] for r in residual_load_outlook(forecasts, current, zones).collect()}
    assert got == {("A", 10): (1, 90.0, at(23), 90.0, at(23), None),
                   ("A", 11): (2, 130.0, at(0, 11), 100.0, at(1, 11), 40.0),
                   ("A", 12): (0, None, None, None, None, None),
                   ("B", 10): (1, 40.0, at(3), 40.0, at(3), None)}


def test_odd_tables_give_one_row_per_zone_and_day(spark, odd_root):
    rows = outlook_of_folder(spark, odd_root).collect()
    assert rows and len({(r.zone_code, r.day) for r in rows}) == len(rows)
