"""Place pickup stops by clustering trip origins."""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.points import (
    arc_km,
    bearing,
    distance_km,
    haversine,
    destination_point,
)
from tripflow.kernels.kmeans import fit_centroids
from tripflow.operators.joins import lookup_join
from tripflow.operators.regions import region_centres
from tripflow.operators.trips import with_columns_evaluated_once
from tripflow.sources.scratch import checkpoint, snapshot

# Demand is aggregated on a polar grid whose cells widen with distance from the centre. Within 50 km it has under
# 40,000 cells regardless of trip volume, and the position error is at most a few percent of the distance from the centre.
_SECTORS = 96
_INNERMOST_RING_KM = 1e-6


def place_stops(
    journeys_df: DataFrame,
    num_stops: int = 8,
    radius_km: float = 50,
    min_positions: int = 50,
) -> DataFrame:
    """Place `num_stops` stops per region using k-means, with the count and RMS distance of each stop's assigned origins.

    Only origins within `radius_km` of the region's centre count as demand. Regions with fewer than
    `min_positions` distinct origins in that radius are skipped.
    """
    origins_df = checkpoint(journeys_df.select("region", "row_id", "origin"))
    centres = snapshot(region_centres(origins_df))
    demand_df = (
        lookup_join(origins_df, centres, ["region"])
        .withColumn("km", distance_km("centre", "origin"))
        .where(F.col("km") <= radius_km)
    )

    def fit_region(cells_pdf: pd.DataFrame) -> pd.DataFrame:
        return fit_centroids(cells_pdf, num_stops).assign(
            region=cells_pdf["region"].iat[0]
        )

    grid_df = checkpoint(_aggregate_to_polar_grid(demand_df))
    eligible_regions_df = (
        grid_df.groupBy("region")
        .agg(F.sum("positions").alias("total"))
        .where(F.col("total") >= min_positions)
    )
    position = destination_point("centre", F.atan2("x", "y"), F.hypot("x", "y"))
    stops = snapshot(
        grid_df.join(eligible_regions_df, "region", "left_semi")
        .groupBy("region")
        .applyInPandas(fit_region, "x double, y double, region string")
        .join(centres.rows, "region")
        .groupBy("region")
        .agg(F.sort_array(F.collect_list(position)).alias("stops"))
    )
    exploded_df = stops.rows.select(
        "region", F.posexplode("stops").alias("index", "stop")
    )
    return exploded_df.join(
        _compute_stop_usage(lookup_join(demand_df, stops, ["region"])),
        ["region", "index"],
        "left",
    ).select(
        "region",
        (F.col("index") + 1).alias("stop_no"),
        "stop.*",
        F.zeroifnull("origins").alias("origins"),
        "rms_km",
    )


def _aggregate_to_polar_grid(demand_df: DataFrame) -> DataFrame:
    """Return each cell's mean offset in km east (`x`) and north (`y`) of the centre, trip count and distinct origin count."""
    step = 2 * math.pi / _SECTORS
    km, direction = F.col("km"), F.col("direction")

    def rounded_mean(offset: Column) -> Column:
        # Round to micrometres so that floating-point summation order does not affect the fit.
        return F.round(F.avg(offset), 9)

    return (
        demand_df.withColumn("direction", bearing("centre", "origin"))
        .groupBy(
            "region",
            F.floor(F.log1p(km / _INNERMOST_RING_KM) / step).alias("ring"),
            F.floor(direction / step).alias("sector"),
        )
        .agg(
            rounded_mean(km * F.sin(direction)).alias("x"),
            rounded_mean(km * F.cos(direction)).alias("y"),
            F.count("*").alias("weight"),
            F.count_distinct("origin").alias("positions"),
        )
    )


def _compute_stop_usage(demand_df: DataFrame) -> DataFrame:
    """Assign each origin (not its grid cell) to the nearest stop and return the origin count and RMS distance per stop."""
    haversines_df = with_columns_evaluated_once(
        demand_df,
        {"gaps": F.transform("stops", lambda stop: haversine("origin", stop))},
    )
    min_haversine = F.array_min("gaps")
    return haversines_df.groupBy(
        "region",
        (F.array_position("gaps", min_haversine) - 1).cast("int").alias("index"),
    ).agg(
        F.count("*").alias("origins"),
        F.sqrt(F.avg(F.pow(arc_km(min_haversine), 2))).alias("rms_km"),
    )
