"""Choosing the grid cell that stands for each weather site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Squared distances are compared after rounding, so cells that are
# equidistant on paper tie even when the centre carries float noise.
DISTANCE_DECIMALS = 10


def cells_by_distance(grid: DataFrame) -> DataFrame:
    """Each site's distinct cells with ``_d``, the squared distance to their centre."""
    cells = grid.select("site_id", "latitude", "longitude").distinct()
    lat_centre = (cells.select("site_id", "latitude").distinct()
                  .groupBy("site_id").agg(F.avg("latitude").alias("_mlat")))
    lon_centre = (cells.select("site_id", "longitude").distinct()
                  .groupBy("site_id").agg(F.avg("longitude").alias("_mlon")))
    return (cells.join(lat_centre, "site_id").join(lon_centre, "site_id")
            .withColumn("_d", F.round(
                (F.col("latitude") - F.col("_mlat")) ** 2
                + (F.col("longitude") - F.col("_mlon")) ** 2,
                DISTANCE_DECIMALS)))


def nearest_cell_per_site(grid: DataFrame) -> DataFrame:
    """One (site_id, latitude, longitude, n_cells) row per site.

    The centre is the mean of the site's distinct latitudes and the mean of
    its distinct longitudes; the chosen cell minimises the squared distance
    to it, ties going to the larger latitude, then the larger longitude.
    Cells are de-duplicated first (partial aggregation per task), so the
    dense site's many rows never reach one task.
    """
    scored = cells_by_distance(grid)
    best = scored.groupBy("site_id").agg(
        F.min(F.struct(F.col("_d"), (-F.col("latitude")).alias("nlat"),
                       (-F.col("longitude")).alias("nlon"))).alias("_b"),
        F.count(F.lit(1)).cast("int").alias("n_cells"))
    return best.select("site_id",
                       (-F.col("_b.nlat")).alias("latitude"),
                       (-F.col("_b.nlon")).alias("longitude"),
                       "n_cells")


def site_cell_terrain(grid: DataFrame, sites: DataFrame, terrain: DataFrame) -> DataFrame:
    """Terrain of the cell that stands for each site, and the site's best cell by terrain.

    The best cell is, of those that are at least half land, the one closest to the
    site's height; cells of unknown height come last and ties go to the nearest cell.
    """
    ground = terrain.groupBy("latitude", "longitude").agg(
        F.max("elevation_m").alias("_height"), F.max("land_share").alias("land_share"))
    gap = F.abs(F.col("_height") - F.col("elevation_m"))
    order = F.struct("_d", (-F.col("latitude")).alias("nlat"), (-F.col("longitude")).alias("nlon"))
    cells = (cells_by_distance(grid).join(ground, ["latitude", "longitude"], "left")
             .join(sites.select("site_id", "elevation_m").distinct(), "site_id").withColumns({"_gap": gap, "_order": order}))
    cell = F.struct("latitude", "longitude", "land_share", "_gap")
    found = cells.groupBy("site_id", "elevation_m").agg(
        F.min_by(cell, "_order").alias("own"),
        F.min_by(cell, F.when(F.col("land_share") >= 0.5, F.struct(F.col("_gap").isNull(), "_gap", "_order")))
        .alias("best"))
    return found.select(
        "site_id", "own.latitude", "own.longitude", "own.land_share", F.col("own._gap").alias("height_gap_m"),
        F.col("best.latitude").alias("best_latitude"), F.col("best.longitude").alias("best_longitude"))
