"""Trip flows between known places, regardless of the region reported by the provider."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geohash import grid_point, grid_position
from tripflow.functions.points import TRIP_ENDS, arc_km, distance_km, haversine
from tripflow.operators.joins import lookup_join
from tripflow.operators.regions import place_position
from tripflow.operators.tiles import point_to_tile, with_nearby_tiles
from tripflow.operators.trips import with_columns_evaluated_once
from tripflow.sources.scratch import checkpoint, snapshot

_CELL_LENGTH = 5
# Upper bound on the distance from a cell's centre to any point in it, at this geohash length.
_CELL_RADIUS_KM = 3.5
_CELL_COLUMNS = ["column", "row"]


def count_flows_between_places(
    journeys: DataFrame, places: DataFrame, max_km: float = 30
) -> DataFrame:
    """Match both endpoints of each journey to the nearest place within `max_km`, and count the flows.

    The few candidate nearest places are precomputed for each grid cell that contains an endpoint, so matching
    an endpoint takes one lookup join and no aggregation.
    """
    trips = checkpoint(journeys.select("row_id", *TRIP_ENDS))
    candidates = snapshot(_find_candidate_places(trips, places, max_km))
    for endpoint in TRIP_ENDS:
        cell_cols = dict(zip(_CELL_COLUMNS, grid_position(endpoint, _CELL_LENGTH)))
        trips = (
            with_columns_evaluated_once(
                lookup_join(trips.withColumns(cell_cols), candidates, _CELL_COLUMNS),
                {"nearest": _nearest_place(endpoint)},
            )
            .filter(arc_km("nearest.haversine") <= max_km)
            .select(
                *trips.columns, F.col("nearest.place_id").alias(f"{endpoint}_place_id")
            )
        )

    flows = checkpoint(
        trips.filter(F.col("origin_place_id") != F.col("destination_place_id"))
        .groupBy("origin_place_id", "destination_place_id")
        .agg(
            F.count("*").alias("trips"), F.avg(distance_km(*TRIP_ENDS)).alias("mean_km")
        )
    )
    place_names = snapshot(places.select("place_id", "region"))
    for endpoint in TRIP_ENDS:
        joined = lookup_join(
            flows.withColumn("place_id", F.col(f"{endpoint}_place_id")),
            place_names,
            ["place_id"],
        )
        flows = joined.withColumnRenamed("region", f"{endpoint}_name")
    return flows.select(
        "origin_place_id",
        "destination_place_id",
        "origin_name",
        "destination_name",
        "trips",
        "mean_km",
    )


def _find_candidate_places(
    trips: DataFrame, places: DataFrame, max_km: float
) -> DataFrame:
    """For each cell, collect the `places` at most one cell diameter further from its centre than the nearest place."""
    grid_column, grid_row = grid_position("point", _CELL_LENGTH)
    cells = (
        trips.select(F.explode(F.array(*TRIP_ENDS)).alias("point"))
        .select(grid_column.alias("column"), grid_row.alias("row"))
        .distinct()
        .withColumn(
            "middle",
            grid_point(F.col("column") + 0.5, F.col("row") + 0.5, _CELL_LENGTH),
        )
        .withColumn("tile", point_to_tile("middle", max_km))
    )
    # Deduplicate places by position, since ties always resolve to the lowest place_id.
    positions = places.groupBy(place_position().alias("position")).agg(
        F.min("place_id").alias("place_id")
    )
    search_radius_km = max_km + _CELL_RADIUS_KM
    return (
        cells.join(
            with_nearby_tiles(
                positions.dropna(), "position", search_radius_km, max_km, "tile"
            ),
            "tile",
        )
        .withColumn("km", distance_km("middle", "position"))
        .filter(F.col("km") <= search_radius_km)
        .withColumn("least_km", F.min("km").over(Window.partitionBy(*_CELL_COLUMNS)))
        .filter(F.col("km") <= F.col("least_km") + 2 * _CELL_RADIUS_KM)
        .groupBy(*_CELL_COLUMNS)
        .agg(F.collect_list(F.struct("position", "place_id")).alias("places"))
    )


def _nearest_place(point_col: str) -> Column:
    def to_distance_struct(place: Column) -> Column:
        return F.struct(
            haversine(point_col, place["position"]).alias("haversine"),
            place["place_id"].alias("place_id"),
        )

    return F.array_min(F.transform("places", to_distance_struct))
