"""Running results against plain loops over whole series.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tests.conftest import data_root
from wattframe.operators.features import time_split
from wattframe.operators.running import carried_forward, running_totals
from wattframe.operators.timeseries import weather_slot_lineage
from wattframe.plans import features


def series(seed: int):
    rng = random.Random(seed)
    start = dt.datetime(2023, 11, 20)
    return [(key, start + dt.timedelta(hours=7 * i), rng.choice([None, None, None, f"v{i}"]), rng.choice([None, float(i)]))
            for key in ("a", "b", None) for i in range(400) if not 60 < i < 190 or key != "b"]


def test_values_are_carried_forward_and_summed_as_in_a_loop(spark):
    rows = series(1)
    frame = spark.createDataFrame(rows, "k STRING, at TIMESTAMP_NTZ, text STRING, x DOUBLE").repartition(5)
    want_text, want_sum, last, total = {}, {}, {}, {}
    for key, at, text, x in rows:
        last[key] = text or last.get(key)
        total[key] = total.get(key, 0) + (x or 0)
        want_text[key, at], want_sum[key, at] = last[key], total[key]
    assert {(r.k, r["at"]): r.text for r in carried_forward(frame, ["k"], "at", ["text"]).collect()} == want_text
    assert {(r.k, r["at"]): r.t for r in running_totals(frame, ["k"], "at", t=F.col("x")).collect()} == want_sum


def test_slots_carry_the_source_of_the_last_hour(spark):
    hour = lambda h: dt.datetime(2024, 1, 31, 22) + dt.timedelta(hours=h)
    merged = spark.createDataFrame([(1, hour(0), hour(-40), "A ", False), (1, hour(1), hour(-30), None, True), (1, hour(5), hour(-20), "b", False)],
                                   "site_id BIGINT, valid_time TIMESTAMP_NTZ, run_time TIMESTAMP_NTZ, source_file STRING, from_history BOOLEAN")
    got = [(r.source_time, r.source_file) for r in weather_slot_lineage(merged).orderBy("slot").collect()]
    assert got == [(hour(0), "A ")] * 4 + [(hour(1), None)] * 16 + [(hour(5), "b")]


def test_lineage_covers_every_weather_slot_and_is_stored_in_order(spark):
    root = os.path.join(data_root(), "odd")
    lineage = features.weather_slot_lineage(spark, root)
    slots = features.weather_quarter_hour(spark, root).select("site_id", "slot")
    assert lineage.count() == slots.count() == lineage.join(slots, ["site_id", "slot"]).count()
    assert lineage.where("source_time > slot or source_time is null or (source_file is null) != from_history").isEmpty()
    spans = sorted((r.f, r.lo, r.hi) for r in lineage.groupBy(F.col("_metadata.file_name").alias("f")).agg(
        F.min(F.struct("site_id", "slot")).alias("lo"), F.max(F.struct("site_id", "slot")).alias("hi")).collect())
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))


def test_split_never_gathers_a_zone_in_one_task(spark):
    """The cutoffs go to the rows, so that no exchange deals rows out by zone alone."""
    rows = spark.range(40).selectExpr(
        "'z' AS zone_code", "timestamp_seconds(id * 900) AS ts", "double(id) AS actual_load")
    cutoff = spark.sql("SELECT 'z' AS zone_code, timestamp_seconds(9000) AS cutoff")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        split = time_split(rows, cutoff)
        assert "SortMergeJoin" not in split._jdf.queryExecution().executedPlan().toString()
        assert split.where("split = 'forecast'").count() == 30
    finally:
        spark.conf.set(limit, before)
