"""Anonymize trip flows for external clients by generalizing or suppressing groups small enough to identify someone."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geohash import geohash_columns, parent_cell
from tripflow.operators.trips import CELL_PAIR, with_cells
from tripflow.sources.scratch import checkpoint, save

# (geohash length, whether to include the hour of day), ordered from finest to coarsest.
GENERALIZATION_LEVELS = ((6, True), (5, True), (5, False), (4, False))


def publish_flows(
    journeys: DataFrame, release_path: str, audit_path: str, min_trips: int = 5
) -> DataFrame:
    """Write groups of at least `min_trips` journeys to the new directory `release_path` and return the saved rows.

    Smaller groups are re-aggregated at the next of the `GENERALIZATION_LEVELS`. Journeys remaining after the last
    level are suppressed, and their count is written to the new directory `audit_path`, which is for internal use only.
    """
    current_length, group_cols = GENERALIZATION_LEVELS[0][0], [
        "region",
        *CELL_PAIR,
        "hour_of_day",
    ]
    remaining = with_cells(journeys, current_length).withColumns(
        {"hour_of_day": F.hour("departure_time"), "trips": F.lit(1)}
    )
    published = []
    for level, (target_length, include_hour) in enumerate(GENERALIZATION_LEVELS, 1):
        generalized_cols = {
            name: parent_cell(name, current_length - target_length)
            for name in CELL_PAIR
        }
        generalized_cols["hour_of_day"] = F.when(
            F.lit(include_hour), F.col("hour_of_day")
        )
        groups = checkpoint(
            remaining.withColumns(generalized_cols)
            .groupBy(*group_cols)
            .agg(F.sum("trips").alias("trips"))
        )
        publishable = groups.filter(F.col("trips") >= min_trips).withColumns(
            geohash_columns(target_length, *CELL_PAIR)
        )
        published.append(
            publishable.select(
                "region",
                F.lit(level).alias("level"),
                *CELL_PAIR,
                "hour_of_day",
                "trips"
            )
        )
        current_length, remaining = target_length, groups.filter(
            F.col("trips") < min_trips
        )
    save(
        remaining.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("withheld_trips")),
        audit_path,
    )
    return save(reduce(DataFrame.unionByName, published), release_path)
