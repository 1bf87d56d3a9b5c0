"""Detect pickup hotspots of any shape as connected clusters of busy cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geohash import (
    encode_cell,
    geohash_columns,
    grid_position,
    grid_size,
)
from tripflow.operators.joins import spread_over_cores, with_group_total
from tripflow.operators.keyed import most_common
from tripflow.sources.scratch import checkpoint

# A busy cell has at least 1 / MAX_BUSY_CELLS of its region's journeys, which caps the busy cells per region.
MAX_BUSY_CELLS = 1_000


def find_hotspots(
    journeys: DataFrame, min_trips: int = 3, cell_length: int = 7
) -> DataFrame:
    """Cluster busy cells that share a side or corner. Each hotspot is identified by its minimum geohash.

    A cell is busy if it is the origin of at least `min_trips` journeys and at least 0.1% of its region's total.
    This bounds the busy cells per region regardless of volume, so they can be clustered within a single row.
    """
    column, row = grid_position("origin", cell_length)
    cell_counts = checkpoint(
        journeys.groupBy("region", column.alias("column"), row.alias("row")).count()
    )
    is_busy = (F.col("count") >= min_trips) & (
        F.col("count") * MAX_BUSY_CELLS >= F.col("total")
    )
    return (
        with_group_total(cell_counts, ["region"], "count", "total")
        .filter(is_busy)
        .transform(spread_over_cores, "region")
        .groupBy("region")
        .agg(
            F.max("total").alias("total"),
            F.collect_list(F.struct("column", "row", "count")).alias("busy"),
        )
        .select(
            "region",
            "total",
            F.posexplode(_group_adjacent_cells("busy", cell_length)).alias(
                "patch", "members"
            ),
        )
        .select("region", "total", "patch", F.inline("members"))
        .withColumn("cell", encode_cell("column", "row", cell_length))
        .groupBy("region", "patch")
        .agg(
            F.min("cell").alias("hotspot"),
            F.count("*").alias("cells"),
            F.sum("count").alias("trips"),
            most_common("cell", "count").alias("peak_cell"),
            (F.sum("count") / F.max("total")).alias("share"),
        )
        .drop("patch")
        .withColumns(geohash_columns(cell_length, "hotspot", "peak_cell"))
    )


def _group_adjacent_cells(cells_col: str, cell_length: int) -> Column:
    """Group an array of cells into connected clusters by merging the clusters adjacent to each cell in turn."""
    num_columns, _ = grid_size(cell_length)

    def is_adjacent(cell: Column, other: Column) -> Column:
        row_distance, column_distance = (
            F.abs(cell[axis] - other[axis]) for axis in ("row", "column")
        )
        # The grid wraps at the antimeridian, so the first and last columns are adjacent.
        return (row_distance <= 1) & column_distance.isin(0, 1, num_columns - 1)

    def add_cell(clusters: Column, cell: Column) -> Column:
        def touches_cell(cluster: Column) -> Column:
            return F.exists(cluster, lambda other: is_adjacent(cell, other))

        merged = F.array_append(F.flatten(F.filter(clusters, touches_cell)), cell)
        return F.array_append(
            F.filter(clusters, lambda cluster: ~touches_cell(cluster)), merged
        )

    initial_clusters = F.array().cast(
        "array<array<struct<column: bigint, row: bigint, count: bigint>>>"
    )
    return F.aggregate(cells_col, initial_clusters, add_cell)
