"""Merging forecast vintages: the newest issue time wins per valid hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.functions.clock import days_interval
from wattframe.operators.cells import nearest_cell_per_site
from wattframe.operators.decode import CANONICAL, DERIVED, decode_weather_rows

MERGED_COLUMNS = ["site_id", "valid_time", "run_time", *CANONICAL, *DERIVED,
                  "from_history"]
MIN_LEAD_DAYS = 1


def at_site_cell(decoded: DataFrame, cells: DataFrame) -> DataFrame:
    """Keep decoded rows at each site's chosen cell.

    The cell table has one short row per site and goes to every task, so that
    the many decoded rows of other cells are dropped where they are read.
    """
    return decoded.join(F.broadcast(cells.select("site_id", "latitude", "longitude")),
                        ["site_id", "latitude", "longitude"], "left_semi")


def min_lead_filter(df: DataFrame, days: int = MIN_LEAD_DAYS) -> DataFrame:
    """Keep forecasts issued at least ``days`` before the time they are for."""
    return df.where(F.col("valid_time") >= F.col("run_time") + days_interval(days))


def batch_candidates(grid: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Decoded grid rows at the site cells, tagged as batch candidates."""
    decoded = decode_weather_rows(grid)
    if cells is None:
        cells = nearest_cell_per_site(grid)
    return (at_site_cell(decoded, cells)
            .select("site_id", "valid_time", "run_time", *CANONICAL, *DERIVED,
                    "source_file", F.lit(False).alias("from_history")))


def history_candidates(parsed_history: DataFrame) -> DataFrame:
    """Parsed history rows with their stored derived columns as they are."""
    return parsed_history.select(
        "site_id", "valid_time", "run_time", *CANONICAL, *DERIVED,
        F.lit(None).cast("string").alias("source_file"),
        F.lit(True).alias("from_history"))


def newest_vintage(candidates: DataFrame, with_file: bool = False) -> DataFrame:
    """One row per (site_id, valid_time): the candidate issued last, on demand with its file.

    Ties on issue time go to history rows, then to the smallest source file,
    then to the greatest temperature (nulls last).  The choice is a single
    ``min`` over an ordering struct, so it is combined map-side and does not
    depend on row or file order.
    """
    order = F.struct(
        (-F.unix_micros(F.col("run_time").cast("timestamp"))).alias("o_run"),
        (~F.col("from_history")).alias("o_batch"),
        F.col("source_file").alias("o_file"),
        F.col("temp_k").isNull().alias("o_tnull"),
        (-F.col("temp_k")).alias("o_temp"),
        # Fully tied rows are interchangeable; prefer ones with values.
        *[F.col(c).isNull().alias(f"o_{c}_null") for c in [*CANONICAL, *DERIVED]],
        *[F.col(c) for c in ["run_time", *CANONICAL, *DERIVED,
                             "from_history"]])
    return (min_lead_filter(candidates)
            .groupBy("site_id", "valid_time")
            .agg(F.min(order).alias("_w"))
            .select("site_id", "valid_time",
                    *[F.col(f"_w.{c}").alias(c) for c in
                      ["run_time", *CANONICAL, *DERIVED, "from_history"]],
                    *[F.col("_w.o_file").alias("source_file")] * with_file))


def merge_vintages(grid: DataFrame, parsed_history: DataFrame,
                   cells: DataFrame | None = None, with_file: bool = False) -> DataFrame:
    """Merge a landed batch into the stored history, newest vintage winning."""
    return newest_vintage(batch_candidates(grid, cells)
                          .unionByName(history_candidates(parsed_history)), with_file)
