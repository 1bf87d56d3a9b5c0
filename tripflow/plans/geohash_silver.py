"""A finer-grained silver table that deduplicates trips by true geohash cells instead of text prefixes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import TRIP_FIELDS
from tripflow.functions.geohash import geohash_columns
from tripflow.functions.times import hour_start
from tripflow.operators.keyed import first_per_key
from tripflow.operators.trips import (
    located_rows,
    preference,
    unlocated_reason,
    with_cells,
    with_departure,
    with_points,
)
from tripflow.session import run_concurrently
from tripflow.warehouse import Warehouse
from tripflow.warehouse.schemas import TableSpec

GEOHASH_TRIPS = TableSpec(
    "silver.geohash_trips",
    "region string, origin_cell string, destination_cell string, departure_hour timestamp_ntz, "
    "row_id bigint, departure_time timestamp_ntz, datasource string, merged_rows bigint",
    key=("origin_cell", "departure_hour", "destination_cell", "region"),
)

UNLOCATED_ROWS = TableSpec(
    "silver.unlocated_rows",
    "row_id bigint, feed string, extracted_at timestamp_ntz, reason string, "
    + ", ".join(f"{name} string" for name in TRIP_FIELDS),
)


def geohash_trips(bronze: DataFrame, precision: int = 6) -> DataFrame:
    """Deduplicate located rows by region, cell pair and hour, keeping the preferred row and the group's row count."""
    rows = with_cells(located_rows(bronze), precision).withColumn(
        "departure_hour", hour_start("departure_time")
    )
    value_cols = ["row_id", "departure_time", "datasource"]
    trips = first_per_key(
        rows,
        GEOHASH_TRIPS.key,
        value_cols,
        preference(bronze),
        F.count("*").alias("merged_rows"),
    )
    return trips.withColumns(
        geohash_columns(precision, "origin_cell", "destination_cell")
    )


def rebuild_geohash_silver(
    warehouse: Warehouse, bronze: DataFrame, precision: int = 6
) -> None:
    """Overwrite the `geohash_trips` table and quarantine each unlocated row with its rejection reason."""
    flagged_rows = with_points(with_departure(bronze)).withColumn(
        "reason", unlocated_reason()
    )
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.table(GEOHASH_TRIPS).replace, geohash_trips(bronze, precision)
        ),
        partial(
            warehouse.table(UNLOCATED_ROWS).replace,
            flagged_rows.filter(F.isnotnull("reason")),
        ),
    )
