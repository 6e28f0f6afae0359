"""The chunked spline fill equals one global not-a-knot solve."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from wattframe.operators import features
from wattframe.operators.decode import CANONICAL
from wattframe.operators.spline import fill_columns, fill_long, interpolate
from wattframe.operators.timeseries import weather_quarter_hour


def test_cubic_reproduces_a_cubic():
    x = np.arange(5.0)
    got = interpolate(x, x ** 3, np.array([0.25, 2.5]))
    assert np.allclose(got, [0.015625, 15.625])


def _series(spark, rows):
    pdf = pd.DataFrame(rows, columns=["k", "x", "value"])
    return spark.createDataFrame(pdf, "k string, x double, value double")


def test_chunked_fill_matches_global_solve(spark):
    rng = np.random.default_rng(7)
    rows = []
    # A long hourly-like series with random gaps and one long outage, spread
    # over many chunks; a sparse series; a three-point series; a lone point.
    x = np.arange(0, 3000) * 900.0
    y = np.sin(x / 20000.0) * 100 + rng.normal(size=len(x))
    known = rng.random(len(x)) > 0.6
    known[1200:1500] = False
    known[0] = known[-1] = True
    rows += [("long", a, b if k else None) for a, b, k in zip(x, y, known)]
    rows += [("sparse", a, 5.0 if a == 0 else (9.0 if a == 90000 else None))
             for a in np.arange(0, 90001, 900.0)]
    rows += [("three", 0.0, 1.0), ("three", 900.0, None), ("three", 1800.0, 3.0),
             ("three", 2700.0, None), ("three", 3600.0, 2.0), ("three", 4500.0, None)]
    rows += [("lone", 0.0, None), ("lone", 900.0, 4.0), ("lone", 1800.0, None)]
    df = _series(spark, rows)
    got = (fill_long(df, ["k"], chunk_seconds=86400, context_points=32)
           .toPandas().sort_values(["k", "x"]))
    src = pd.DataFrame(rows, columns=["k", "x", "value"])
    for key, part in src.groupby("k"):
        part = part.sort_values("x")
        kn = part["value"].notna().to_numpy()
        kx, ky = part["x"].to_numpy()[kn], part["value"].to_numpy()[kn]
        expect = part["value"].to_numpy().astype(float).copy()
        inside = (~kn) & (part["x"].to_numpy() > kx.min()) & (part["x"].to_numpy() < kx.max())
        if kn.sum() >= 2:
            expect[inside] = interpolate(kx, ky, part["x"].to_numpy()[inside])
        g = got[got["k"] == key].sort_values("x")
        gv = g["value"].to_numpy(dtype=float)
        assert np.allclose(gv, expect, rtol=1e-9, atol=1e-8, equal_nan=True), key
        assert (g["filled"].to_numpy() == inside).all(), key


def test_linear_fill_carries_last_value(spark):
    rows = [("a", 0.0, None), ("a", 1.0, 1.0), ("a", 2.0, None), ("a", 3.0, 3.0),
            ("a", 4.0, None)]
    got = (fill_long(_series(spark, rows), ["k"], method="linear", carry_last=True,
                     context_points=1).toPandas().sort_values("x"))
    assert np.allclose(got["value"].to_numpy(dtype=float), [np.nan, 1, 2, 3, 3],
                       equal_nan=True)


def test_linear_fill_single_reading_carries_forward(spark):
    rows = [("a", 0.0, None), ("a", 1.0, 4.0), ("a", 2.0, None), ("a", 3.0, None)]
    got = (fill_long(_series(spark, rows), ["k"], method="linear", carry_last=True,
                     context_points=1).toPandas().sort_values("x"))
    assert np.allclose(got["value"].to_numpy(dtype=float), [np.nan, 4, 4, 4], equal_nan=True)


def test_new_slots_cross_outages_and_move_only_given_rows(spark):
    """Slots between hourly rows, also in weeks without rows, equal the global solve after one exchange."""
    hours = [h for h in range(24 * 90) if not 24 * 20 < h < 24 * 80]
    rows = [("a", h * 3600.0, float(np.sin(h / 9.0)), None if h % 50 == 3 else float(h % 24)) for h in hours]
    df = spark.createDataFrame(rows + [("a", 1000.0, 99.0, 99.0)], "k string, x double, v double, w double")
    filled = fill_columns(df, ["k"], "x", ["v", "w"], every=900.0)
    got = filled.toPandas().sort_values("x")
    at = np.arange(0, hours[-1] * 3600.0 + 1, 900.0)
    assert np.array_equal(got["x"], at)
    assert (got["filled"].to_numpy() == ~np.isin(at, [r[1] for r in rows])).all()
    for i, name in ((2, "v"), (3, "w")):
        known = [(r[1], r[i]) for r in rows if r[i] is not None]
        expect = interpolate(*map(np.array, zip(*known)), at)
        assert np.allclose(got[name], expect, rtol=1e-9, atol=1e-8 * np.abs(expect).max())


def test_weather_rows_are_dealt_out_once(spark):
    """Only hourly rows and the sites' first and last hours move between tasks, not the 15-minute rows."""
    values = [f"double(id + {i}) AS {c}" for i, c in enumerate(CANONICAL, 1)]
    merged = spark.range(2000).selectExpr(
        "id % 2 AS site_id", "timestamp_ntz'2024-01-01' + make_dt_interval(0, int(id / 2)) AS valid_time", *values)
    got = weather_quarter_hour(merged)
    assert got.count() == 2 * (999 * 4 + 1)
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2


def test_weather_is_filled_in_next_to_the_rows_of_its_zone(spark):
    """Each slot lists the filled weather of the zone's sites, and nothing moves after it is filled in."""
    values = [f"if(id % 7 = {i}, null, double(id * {i} % 50)) AS {c}" for i, c in enumerate(CANONICAL, 1)]
    merged = spark.range(3000).selectExpr(
        "id % 3 AS site_id", "timestamp_ntz'2024-01-01' + make_dt_interval(0, int(id / 3) + int(id % 3)) AS valid_time", *values)
    sites = spark.createDataFrame([(0, "a"), (1, "a"), (2, "b"), (3, "b")], "site_id long, zone_code string")
    zones = spark.createDataFrame([("a",), ("b",), ("c",)], "zone_code string")
    rows = spark.range(-8, 4100).selectExpr("explode(array('a', 'b', 'c')) AS zone_code", "id AS n",
                                            "timestamp'2024-01-01' + make_dt_interval(0, 0, int(id) * 15) AS ts")
    got = features.with_hourly_weather(rows, merged, sites, zones)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("CoGroups")]
    listed = (weather_quarter_hour(merged).join(sites, "site_id").groupBy("zone_code", F.col("slot").cast("timestamp").alias("ts"))
              .agg(F.array_sort(F.collect_list(F.struct("site_id", *CANONICAL))).alias("weather")))
    expected = rows.join(listed, ["zone_code", "ts"]).select(*rows.columns, "weather")
    assert got.count() == expected.count() > 7900
    assert got.exceptAll(expected).isEmpty()
