"""Hand-worked cases: text times, resumed runs, gap counts, rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wattframe.functions.clock import parse_text_timestamp
from wattframe.functions.text import money_format
from wattframe.operators.series import load_data_quality
from wattframe.sources.history import stored_run_times


def test_times_are_trimmed_of_all_white_space(spark):
    df = spark.createDataFrame([("\t2024-01-05 03:00:00\r\n",), (" 2024-01-05",), ("soon",)], "t string")
    got = [r[0] for r in df.select(parse_text_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 5, 3), dt.datetime(2024, 1, 5), None]


def test_runs_count_even_if_the_valid_time_is_unreadable(spark):
    df = spark.createDataFrame([("2023-12-31 01:00:00", "2023-12-31"), ("??", "2024-01-05")],
                               "valid_time string, run_time string")
    assert stored_run_times(df).agg(F.max("run_time")).first()[0] == dt.datetime(2024, 1, 5)


def test_amounts_are_rounded_once(spark):
    df = spark.createDataFrame([(1.0049999996,), (1234567.895,), (-0.125,)], "x double")
    assert [r[0] for r in df.select(money_format(F.col("x"))).collect()] == ["1.00", "1,234,567.90", "-0.13"]


def test_a_shorter_step_does_not_cancel_a_gap(spark):
    # 00:00 hourly, then 00:15 (no gap), then 03:15 hourly steps: two hours are missing.
    times = ["2024-01-01 00:00:00", "2024-01-01 00:15:00", "2024-01-01 03:15:00"]
    df = spark.createDataFrame([("Z", t, "actual_load", None, 1.0, "PT60M", t) for t in times],
                               "zone_code string, ts string, kind string, psr_type string, value double, "
                               "resolution string, landed_at string")
    df = df.withColumns({c: F.to_timestamp(c) for c in ("ts", "landed_at")})
    assert load_data_quality(df).first()["n_gaps"] == 2
