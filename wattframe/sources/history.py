"""The stored per-site weather history, read back with parsed times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.functions.clock import parse_text_timestamp
from wattframe.functions.weather import nan_to_null

MEASURES = ["u10", "v10", "dewpoint_k", "temp_k", "surface_pressure_pa",
            "wind_speed", "wind_deg", "humidity_rh"]
CANONICAL = ["u10", "v10", "dewpoint_k", "temp_k", "surface_pressure_pa"]


def _with_parsed(history: DataFrame) -> DataFrame:
    return history.withColumns({
        "_valid": parse_text_timestamp(F.col("valid_time")),
        "_run": parse_text_timestamp(F.col("run_time")),
        "_max": parse_text_timestamp(F.col("time_max")),
    })


def parse_history_times(history: DataFrame) -> DataFrame:
    """Rows whose valid and run times both parse, with times typed.

    Accepts 'YYYY-MM-DD' and 'YYYY-MM-DD HH:MM:SS' text, trimmed; NaN
    measurements become null.  Unreadable rows go to
    :func:`history_quarantine` instead.
    """
    p = _with_parsed(history)
    return (p.where(F.col("_valid").isNotNull() & F.col("_run").isNotNull())
            .select("site_id",
                    F.col("_valid").alias("valid_time"),
                    F.col("_run").alias("run_time"),
                    F.col("_max").alias("time_max"),
                    *[nan_to_null(F.col(c)).alias(c) for c in MEASURES]))


def stored_run_times(history: DataFrame) -> DataFrame:
    """Every readable ``run_time``, also of rows whose valid time is not."""
    return (history.select(parse_text_timestamp(F.col("run_time")).alias("run_time"))
            .where(F.col("run_time").isNotNull()))


def history_quarantine(history: DataFrame) -> DataFrame:
    """History rows whose times cannot be read, with the reason."""
    p = _with_parsed(history)
    reason = (F.when(F.col("_valid").isNull() & F.col("_run").isNull(),
                     F.lit("valid_time and run_time unreadable"))
              .when(F.col("_valid").isNull(), F.lit("valid_time unreadable"))
              .otherwise(F.lit("run_time unreadable")))
    return (p.where(F.col("_valid").isNull() | F.col("_run").isNull())
            .select(*history.columns, reason.alias("reason")))
