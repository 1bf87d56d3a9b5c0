"""Split each region into contiguous service zones with similar demand and mostly internal trips.

Spark finds each region's service area, tiles it at the finest resolution its demand supports, and counts the trips
between tiles. Tiles are then merged based on those flows. Zones may have any shape, and their number is determined
only by the constraints.
"""

from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.boxes import BOUNDS, aggregate_outer_bound
from tripflow.functions.geohash import cell_centre, decode_cell, grid_point, grid_size
from tripflow.functions.points import distance_km
from tripflow.kernels.districts import districts
from tripflow.network.graph import cell_flows, cells_of
from tripflow.operators.joins import lookup_join, spread_over_cores
from tripflow.operators.keyed import most_common
from tripflow.operators.ordered import binned_percentiles
from tripflow.sources.scratch import checkpoint, snapshot

# Zone id for trips that start outside the service area, most of which have invalid coordinates.
OUTSIDE_ZONE = 0

_CELL_LENGTH = 6
# Service area radius, as a multiple of the 90th percentile distance from the busiest cell to trip origins.
_SERVICE_REACH = 3
# Tile area doubles at each level. At the last level, one tile covers the globe.
_LEVELS = list(range(5 * _CELL_LENGTH + 1))
_TRIPS_PER_TILE = 3
_TILE_SCHEMA = "region string, seam long, level int, x long, y long, zone int, trips long, internal_trips long"


@dataclass(frozen=True)
class ZoneConstraints:
    """Constraints on every zone. `min_balance` is the minimum ratio of a zone's demand to the busiest zone's."""

    min_trips: int = 25
    min_balance: float = 0.5
    min_internal_share: float = 0.5


def build_service_zones(
    journeys: DataFrame, constraints: ZoneConstraints | None = None
) -> DataFrame:
    """Return one row per region and `zone`, with its bounding box, tile count, demand and internal trip share.

    Zones are numbered from 1 by demand. Each journey is counted in its origin's zone, or else in `OUTSIDE_ZONE`.
    """
    trip_totals = [F.sum(name).alias(name) for name in ("trips", "internal_trips")]
    return (
        build_zone_tiles(journeys, constraints)
        .groupBy("region", "zone")
        .agg(
            *(aggregate_outer_bound(name).alias(name) for name in BOUNDS),
            F.count("min_lat").alias("tiles"),
            *trip_totals,
        )
        .withColumn("internal_share", F.col("internal_trips") / F.col("trips"))
        .withColumn(
            "demand_share",
            F.col("trips") / F.sum("trips").over(Window.partitionBy("region")),
        )
    )


def build_zone_tiles(
    journeys: DataFrame, constraints: ZoneConstraints | None = None
) -> DataFrame:
    """Return each tile's zone and bounds for `build_service_zones`. Gaps between tiles belong to the nearest tile."""
    constraints = constraints or ZoneConstraints()
    flows = cell_flows(journeys, _CELL_LENGTH)
    tiles = snapshot(_service_area_tiles(cells_of(flows)))
    grid_keys = ["region", "seam", "level"]
    tiled = lookup_join(flows, tiles.rows.select(grid_keys).distinct(), ["region"])
    for cell_col, prefix in (("origin_cell", ""), ("destination_cell", "to_")):
        joined = lookup_join(
            tiled.withColumn("tile", _tile_at(_grid_position(cell_col))),
            tiles,
            [*grid_keys, "tile"],
            "left",
        )
        tiled = joined.withColumns(_service_area_position(prefix)).drop(
            "tile", "served"
        )
    tile_flows = checkpoint(
        tiled.groupBy(*grid_keys, "x", "y", "to_x", "to_y").agg(
            F.sum("trips").alias("trips")
        )
    )

    assign_zones = partial(
        districts,
        min_trips=constraints.min_trips,
        min_balance=constraints.min_balance,
        min_internal_share=constraints.min_internal_share,
    )

    def build_region_zones(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return assign_zones(pdf).assign(**dict(zip(grid_keys, key)))

    in_area_flows = spread_over_cores(
        tile_flows.where(F.col("x") >= 0), "region"
    ).groupBy(*grid_keys)
    zone_tiles = in_area_flows.applyInPandas(
        build_region_zones, _TILE_SCHEMA
    ).withColumns(_tile_bounds())
    outside_flows = tile_flows.where(F.col("x") < 0).withColumns(
        {"zone": F.lit(OUTSIDE_ZONE), "internal_trips": F.lit(0)}
    )
    output_cols = ["region", "zone", "trips", "internal_trips"]
    return zone_tiles.select(*output_cols, *BOUNDS).unionByName(
        outside_flows.select(output_cols), allowMissingColumns=True
    )


def _service_area_tiles(cells: DataFrame) -> DataFrame:
    """Return each `tile` in a region's service area, with its `level` and grid column offset (`seam`)."""
    cells = checkpoint(cells)
    hubs = cells.groupBy("region").agg(most_common("cell", "departures").alias("hub"))
    # Index columns from the meridian opposite the hub, so a region crossing the antimeridian stays contiguous.
    column_offset = (
        decode_cell("hub", _CELL_LENGTH)[0] - grid_size(_CELL_LENGTH)[0] // 2
    )
    hubs = hubs.select(
        "region",
        cell_centre("hub", _CELL_LENGTH).alias("centre"),
        column_offset.alias("seam"),
    )
    cells_with_hub = lookup_join(cells, hubs, ["region"])

    distance_bin = (F.floor(_distance_from_centre_km("cell")) + 1).alias("bin")
    histogram = cells_with_hub.groupBy("region", distance_bin).agg(
        F.sum("departures").alias("count")
    )
    in_area_cells = checkpoint(
        lookup_join(
            cells_with_hub,
            binned_percentiles(histogram, ["region"], {"radius": 90}),
            ["region"],
        )
        .where(_distance_from_centre_km("cell") <= _SERVICE_REACH * F.col("radius"))
        .select("region", "seam", "departures", _grid_position("cell").alias("at"))
    )
    levels = (
        in_area_cells.withColumn("level", F.explode(F.lit(_LEVELS)))
        .groupBy("region", "level")
        .agg(
            F.count_distinct(_tile_at(F.col("at"))).alias("tiles"),
            F.sum("departures").alias("trips"),
        )
        .where(F.col("tiles") <= F.ceil(F.col("trips") / _TRIPS_PER_TILE))
        .groupBy("region")
        .agg(F.min("level").alias("level"))
    )
    tile = _tile_at(F.col("at")).alias("tile")
    served_flag = F.lit(True).alias("served")
    return (
        lookup_join(in_area_cells, levels, ["region"])
        .select("region", "seam", "level", tile, served_flag)
        .distinct()
    )


def _distance_from_centre_km(cell_col: str) -> Column:
    return distance_km("centre", cell_centre(cell_col, _CELL_LENGTH))


def _grid_position(cell_col: str) -> Column:
    column, row = decode_cell(cell_col, _CELL_LENGTH)
    return F.array(
        F.pmod(column - F.col("seam"), F.lit(grid_size(_CELL_LENGTH)[0])), row
    )


def _cells_per_tile() -> list[Column]:
    """Return a tile's width and height in cells, which double on alternate levels."""
    return [F.expr(f"shiftleft(1L, int((level + {axis}) / 2))") for axis in (0, 1)]


def _tile_at(position: Column) -> Column:
    return F.array(
        *(F.floor(position[axis] / size) for axis, size in enumerate(_cells_per_tile()))
    )


def _service_area_position(prefix: str) -> dict[str, Column]:
    """Return the grid column and row of a `tile`, or -1 outside the service area."""
    return {
        prefix + name: F.when(F.col("served"), F.col("tile")[axis]).otherwise(-1)
        for axis, name in enumerate("xy")
    }


def _tile_bounds() -> dict[str, Column]:
    width, height = _cells_per_tile()
    corners = {
        bound: grid_point(
            F.col("seam") + (F.col("x") + offset) * width,
            (F.col("y") + offset) * height,
            _CELL_LENGTH,
        )
        for offset, bound in enumerate(("min", "max"))
    }
    return {
        f"{bound}_{axis}": corner[axis]
        for bound, corner in corners.items()
        for axis in ("lat", "lon")
    }
