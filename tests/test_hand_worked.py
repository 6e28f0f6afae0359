"""Hand-worked cases for the column functions and small operators.

All inputs are small made-up rows built for the test.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattframe.functions import weather as W
from wattframe.functions.clock import wall_clock
from wattframe.operators import evaluate, explain, features, holidays, selection, series


def rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_wind_and_humidity(spark):
    df = rows(spark, [(3.0, 4.0), (0.0, -1.0), (-1.0, 0.0), (0.0, 1.0), (1.0, 0.0), (0.0, 0.0)],
              "u double, v double")
    got = df.select(W.wind_speed(F.col("u"), F.col("v")).alias("s"),
                    W.wind_direction(F.col("u"), F.col("v")).alias("d")).toPandas()
    assert got["s"].iloc[0] == pytest.approx(5.0)
    assert np.allclose(got["d"], [216.869898, 0, 90, 180, 270, 180], atol=1e-6)
    h = rows(spark, [(293.15, 283.15), (283.15, 293.15), (None, 280.0)], "t double, d double")
    rh = h.select(W.relative_humidity(F.col("t"), F.col("d")).alias("rh")).toPandas()["rh"]
    assert rh.iloc[0] == pytest.approx(52.5413, abs=1e-4)
    assert rh.iloc[1] == 100.0 and np.isnan(rh.iloc[2])


def test_degree_days_and_median(spark):
    df = rows(spark, [(10.0,), (30.0,), (None,)], "t double")
    got = df.select(W.heating_degrees(F.col("t")).alias("h"),
                    W.cooling_degrees(F.col("t")).alias("c")).toPandas()
    assert got.iloc[0].tolist() == [8.0, 0.0] and got.iloc[1].tolist() == [0.0, 5.0]
    assert got.iloc[2].isna().all()
    weather = rows(spark, [([(1, 274.15), (2, None), (3, 277.15), (4, 283.15), (5, 293.15)],)],
                   "weather array<struct<site_id:bigint,temp_k:double>>")
    med = features.with_temperature(weather).select("temp_median").first()[0]
    assert med == pytest.approx(7.0)


def test_wall_clock_autumn_repeat(spark):
    df = rows(spark, [(dt.datetime(2024, 10, 27, 0, 30),), (dt.datetime(2024, 10, 27, 1, 30),)],
              "ts timestamp")
    got = [r[0] for r in df.select(wall_clock(F.col("ts"), F.lit("Europe/Rome"))).collect()]
    assert got == [dt.datetime(2024, 10, 27, 2, 30)] * 2


def test_holiday_codes(spark):
    hol = rows(spark, [("XA", dt.date(2023, 4, 25), "Liberation", "national"),
                       ("XA", dt.date(2024, 4, 25), "Liberation", "national"),
                       ("XA", dt.date(2024, 12, 26), "Second day", "national"),
                       ("XA", dt.date(2024, 12, 26), "SECOND DAY", "national")],
               "country_code string, holiday_date date, name string, scope string")
    cal = holidays.holiday_calendar(hol).toPandas().set_index("day")["holiday"]
    assert cal[dt.date(2023, 4, 24)] == 2 and cal[dt.date(2024, 4, 26)] == 2
    assert cal[dt.date(2024, 12, 27)] == 2 and cal[dt.date(2018 + 6, 12, 24)] == 1
    assert cal[dt.date(2024, 4, 25)] == 1 and cal[dt.date(2024, 4, 23)] == 0


def test_cutoff_first_missing(spark):
    base = dt.datetime(2024, 1, 1)
    data = [("z", base + dt.timedelta(minutes=15 * i), v)
            for i, v in enumerate([5.0, None, 7.0, None, None])]
    df = rows(spark, data, "zone_code string, ts timestamp, actual_load double")
    got = series.forecast_cutoff(df).first()
    assert got["last_observed"] == base + dt.timedelta(minutes=30)
    assert got["first_missing"] == base + dt.timedelta(minutes=15)


def test_lags_are_by_time(spark):
    src = rows(spark, [("z", dt.datetime(2024, 1, d), v) for d, v in [(1, 10.0), (2, 20.0), (5, 50.0)]],
               "zone_code string, slot_local timestamp_ntz, actual_load double")
    src = src.withColumnRenamed("actual_load", "_v")
    req = src.select("zone_code", "slot_local", F.col("slot_local").cast("timestamp").alias("ts"),
                     F.lit(0).alias("holiday"))
    got = features.with_lags(req, src, lags=(3,)).orderBy("slot_local").toPandas()
    assert got["lag_3"].isna().tolist()[:2] == [True, True] and got["lag_3"].iloc[2] == 20.0


def test_wape_best_and_blend(spark):
    t = rows(spark, [("z", dt.datetime(2024, 1, 1, h), "m", p, y)
                     for h, (p, y) in enumerate([(110.0, 100.0), (190.0, 200.0), (330.0, 300.0)])],
             "zone_code string, ts timestamp, method string, forecast double, y_true double")
    s = evaluate.score_methods(t, ["zone_code"], ["m"]).first()
    assert s["wape"] == pytest.approx(0.083333, abs=1e-6)
    scores = rows(spark, [("z", "Xgb", 0.01), ("z", "Cat", 0.03), ("z", "RF", 0.02)],
                  "zone_code string, method string, wape double")
    best = evaluate.mark_best(scores, ["zone_code"], ["Xgb", "Cat", "RF"]).where("is_best")
    assert [r["method"] for r in best.collect()] == ["Xgb"]
    hours = rows(spark, [(9,), (10,), (13,), (14,)], "h int")
    mean, mix = evaluate.blend(F.lit(90.0), F.lit(120.0), F.col("h"))
    got = hours.select(mean.alias("mean"), mix.alias("mix")).toPandas()
    assert np.allclose(got["mean"], 100.0) and got["mix"].tolist() == [90.0, 120.0, 120.0, 90.0]


def test_rollup_and_drivers(spark):
    attrs = "array<struct<feature:string,shap_value:double>>"
    slot = dt.datetime(2024, 1, 23, 10)
    data = [(i, "z", dt.datetime(2024, 1, 22), slot + dt.timedelta(minutes=15 * i), "RF",
             f, 0.0, [("a", s)]) for i, (f, s) in enumerate([(10.0, 1.0), (20.0, 2.0),
                                                               (30.0, 3.0), (40.0, 6.0)])]
    ex = rows(spark, data, "forecast_id bigint, zone_code string, issued_at timestamp, "
              f"slot_ts timestamp_ntz, model string, forecast_mw double, base_value double, attributions {attrs}")
    hourly = explain.explanation_rollup(ex, levels=("hourly",)).first()
    assert hourly["forecast"] == 100.0 and hourly["attributions"][0]["shap_value"] == 3.0
    roll = rows(spark, [("z", dt.datetime(2024, 1, 22), "daily", slot, 1.0, 1,
                         [("a", 3.0), ("b", 1.0), ("c", -2.0)])],
                "zone_code string, issued_at timestamp, level string, period_start timestamp_ntz, "
                f"forecast double, n_slots int, attributions {attrs}")
    d = explain.top_drivers(roll, 2).toPandas()
    assert d[d.side == "top"].sort_values("rank")["feature"].tolist() == ["a", "b"]
    assert d[d.side == "bottom"].sort_values("rank")["feature"].tolist() == ["c", "b"]
    brief = explain.explanation_brief(roll, 1).first()["brief"]
    assert brief == "Forecast 1.00 MW. Up: a (+3.00). Down: c (-2.00)."


def _spearman_brute(x, y):
    rx, ry = pd.Series(x).rank().to_numpy(), pd.Series(y).rank().to_numpy()
    if rx.std() == 0 or ry.std() == 0:
        return None
    return float(np.corrcoef(rx, ry)[0, 1])


def test_spearman_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    n = 40
    y = rng.integers(0, 6, n).astype(float)
    hour = rng.integers(0, 24, n)
    temp = rng.normal(size=n)
    # site 2 reports only on some rows; absent rows count as 0
    present = rng.random(n) > 0.3
    data = []
    for i in range(n):
        weather = [(1, float(temp[i]))] + ([(2, float(temp[i] * 2))] if present[i] else [])
        data.append(("z", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), float(y[i]),
                     int(hour[i]), weather))
    df = rows(spark, data, "zone_code string, ts timestamp, actual_load double, hour int, "
              "weather array<struct<site_id:bigint,temp_k:double>>")
    fields = [c for c in ["weekday", "month", "august", "holiday", "holiday_prev",
                          "holiday_next", "lag_3", "lag_7", "seasonal_lag", "temp_median",
                          "hdd_median", "cdd_median"]]
    for c in fields:
        df = df.withColumn(c, F.lit(1.0))
    full = "array<struct<site_id:bigint,u10:double,v10:double,dewpoint_k:double,temp_k:double," \
           "surface_pressure_pa:double,wind_speed:double,wind_deg:double,humidity_rh:double>>"
    df = df.withColumn("weather", F.transform("weather", lambda e: F.struct(
        e["site_id"].alias("site_id"), *[F.lit(None).cast("double").alias(v) for v in
                                         ["u10", "v10", "dewpoint_k"]],
        e["temp_k"].alias("temp_k"),
        *[F.lit(None).cast("double").alias(v) for v in
          ["surface_pressure_pa", "wind_speed", "wind_deg", "humidity_rh"]])).cast(full))
    df = df.withColumn("site_degree_days", F.array().cast(
        "array<struct<site_id:bigint,hdd:double,cdd:double>>"))
    got = selection.spearman_ranking(df).toPandas().set_index("feature")["rho"]
    assert got["hour"] == pytest.approx(_spearman_brute(hour, y))
    assert got["temp_k@1"] == pytest.approx(_spearman_brute(temp, y))
    site2 = np.where(present, temp * 2, 0.0)
    assert got["temp_k@2"] == pytest.approx(_spearman_brute(site2, y))
    assert pd.isna(got["weekday"])
    tiny = selection.spearman_ranking(rows(spark, [], df.schema)).count()
    assert tiny == 0


def test_calendar_covers_later_years_with_holidays(spark):
    listed = spark.createDataFrame(
        [("AT", dt.date(2027, 1, 6), "Epiphany", "national"), ("AT", None, None, None)],
        "country_code string, holiday_date date, name string, scope string")
    codes = holidays.covering_calendar(listed).toPandas().set_index("day")["holiday"]
    assert codes[dt.date(2027, 1, 6)] == 1 and codes[dt.date(2027, 1, 7)] == 0
    assert (min(codes.index), max(codes.index)) == (dt.date(2021, 1, 1), dt.date(2027, 12, 31))
