"""Spatial reports on trip origins, destinations and distances."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.boxes import BOUNDS, box_contains
from tripflow.functions.geohash import (
    encode_cell,
    cell_centre,
    cell_to_geohash,
    grid_position,
    parent_cell,
)
from tripflow.functions.points import TRIP_ENDS, distance_km, lon_lat
from tripflow.operators.joins import lookup_join
from tripflow.operators.ordered import exact_percentiles, percentile_points
from tripflow.sources.scratch import checkpoint

SHORT_TRIP_KM = 2
LONG_TRIP_KM = 50
MAP_CELL_LENGTHS = range(3, 8)


def compute_trimmed_bounding_boxes(
    located_trips: DataFrame, trim_percent: int = 1
) -> DataFrame:
    """Compute each region's bounding box of trip endpoints, excluding the outermost `trim_percent` on each side."""
    points = checkpoint(
        located_trips.select(
            "region", "row_id", F.explode(F.array(*TRIP_ENDS)).alias("point")
        )
    )
    corners = percentile_points(
        points, ["region"], "point", {"min": trim_percent, "max": 100 - trim_percent}
    )
    boxes = corners.select(
        "region", *(F.col(name.replace("_", ".")).alias(name) for name in BOUNDS)
    )
    return (
        lookup_join(points, boxes, ["region"])
        .groupBy("region", *BOUNDS)
        .agg(
            F.count("*").alias("points"),
            F.count_if(~box_contains(F.struct(*BOUNDS), "point")).alias(
                "outside_points"
            ),
        )
        .select("region", "points", *BOUNDS, "outside_points")
    )


def summarize_distances(journeys: DataFrame) -> DataFrame:
    """Return short and long trip counts per region, with the total, mean, median and 90th percentile distance."""
    distances = checkpoint(
        journeys.select("region", distance_km("origin", "destination").alias("km"))
    )
    totals = distances.groupBy("region").agg(
        F.count("*").alias("trips"),
        F.count_if(F.col("km") < SHORT_TRIP_KM).alias("short_trips"),
        F.count_if(F.col("km") > LONG_TRIP_KM).alias("long_trips"),
        F.sum("km").alias("total_km"),
        F.avg("km").alias("mean_km"),
    )
    percentiles = exact_percentiles(
        distances, ["region"], "km", {"median_km": 50, "p90_km": 90}, bin_width=0.1
    )
    return totals.join(percentiles, "region")


def build_heatmap(
    located_trips: DataFrame, cell_lengths: range = MAP_CELL_LENGTHS
) -> DataFrame:
    """Count origins and destinations per cell at each zoom level, rolling up coarser levels from the finest."""
    max_length = max(cell_lengths)
    grid_column, grid_row = grid_position("point", max_length)
    counts = checkpoint(
        located_trips.select(
            F.stack(F.lit(2), "origin", F.lit(False), "destination", F.lit(True)).alias(
                "point", "arrives"
            )
        )
        .groupBy(grid_column.alias("column"), grid_row.alias("row"))
        .agg(
            F.count_if(~F.col("arrives")).alias("origins"),
            F.count_if("arrives").alias("destinations"),
        )
        .select(
            encode_cell("column", "row", max_length).alias("cell"),
            "origins",
            "destinations",
        )
    )

    def build_zoom_level(cell_length: int) -> DataFrame:
        parent_counts = counts.groupBy(
            parent_cell("cell", max_length - cell_length).alias("cell")
        ).agg(
            F.sum("origins").alias("origins"),
            F.sum("destinations").alias("destinations"),
        )
        lon, lat = lon_lat(cell_centre("cell", cell_length))
        return (counts if cell_length == max_length else parent_counts).select(
            cell_to_geohash("cell", cell_length).alias("cell"),
            F.lit(cell_length).alias("cell_length"),
            "origins",
            "destinations",
            lon.alias("centre_lon"),
            lat.alias("centre_lat"),
        )

    return reduce(DataFrame.unionByName, map(build_zoom_level, cell_lengths))
