"""Validation and deduplication stages, shared by all jobs, that turn raw rows into trips.

* A **usable row** has a region, both coordinate strings and a parseable timestamp.
* A **silver trip** is the highest-priority usable row for its similarity key.
* A **located row** is a usable row whose points both parse to valid locations.
* A **journey** is a located row after exact duplicates are removed.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import TRIP_FIELDS
from tripflow.functions.geohash import point_to_cell
from tripflow.functions.keys import feed_rank, prefix_cell, similarity_key
from tripflow.functions.points import TRIP_ENDS, is_valid_location, parse_point
from tripflow.functions.times import parse_timestamp
from tripflow.operators.keyed import first_per_key

CELL_PAIR = ("origin_cell", "destination_cell")
DELIVERY_KEY = ("feed", "extracted_at")
# The timestamp comes first because Spark sorts fastest on a high-cardinality numeric leading column.
JOURNEY_KEY = ("departure_time", "region", "origin_coord", "destination_coord")


def with_columns_evaluated_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns through a generator so that Spark does not inline them into downstream filters."""
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", F.inline_outer(F.array(struct_col)))


def with_departure(
    bronze_df: DataFrame, time_formats: Collection[str] = ()
) -> DataFrame:
    """Add `departure_time`, which is null where the timestamp cannot be parsed.

    An existing column is kept, so any job can accept rows already parsed with additional `time_formats`.
    """
    if "departure_time" in bronze_df.columns:
        return bronze_df
    return with_columns_evaluated_once(
        bronze_df, {"departure_time": parse_timestamp("datetime", time_formats)}
    )


def with_points(bronze_df: DataFrame) -> DataFrame:
    """Add `origin` and `destination`, which are null where the coordinate string is malformed."""
    return with_columns_evaluated_once(
        bronze_df, {end: parse_point(f"{end}_coord") for end in TRIP_ENDS}
    )


def unusable_reason() -> Column:
    """Return a row's first validation failure, or null if it is usable. Requires `with_departure`."""
    return (
        F.when(F.coalesce(*TRIP_FIELDS).isNull(), "empty_row")
        .when(F.isnull("region"), "missing_region")
        .when(F.isnull("origin_coord"), "missing_origin")
        .when(F.isnull("destination_coord"), "missing_destination")
        .when(F.isnull("datetime"), "missing_time")
        .when(F.isnull("departure_time"), "bad_time")
    )


def unlocated_reason() -> Column:
    """Return a row's first validation failure, or null if located. Requires `with_departure` and `with_points`."""
    point_error = (
        F.when(F.isnull("origin"), "bad_origin")
        .when(F.isnull("destination"), "bad_destination")
        .when(~is_valid_location("origin"), "origin_off_map")
        .when(~is_valid_location("destination"), "destination_off_map")
    )
    return F.coalesce(unusable_reason(), point_error)


def has_invalid_time() -> Column:
    """Check whether a row's timestamp is present but unparseable. Requires `with_departure`."""
    return F.isnotnull("datetime") & F.isnull("departure_time")


def is_located() -> Column:
    """Check whether a row has a region, a time and valid points. Requires `with_departure` and `with_points`."""
    has_region_and_time = F.isnotnull("region") & F.isnotnull("departure_time")
    return (
        has_region_and_time
        & is_valid_location("origin")
        & is_valid_location("destination")
    )


def preference(df: DataFrame) -> Column:
    """Return the sort key for deduplicating trips: most trusted feed, earliest load, then position in the load."""
    position_cols = [name for name in ("input_offset", "row_id") if name in df.columns]
    return F.struct(
        feed_rank("feed").alias("feed_rank"), "extracted_at", *position_cols
    )


def filter_usable_rows(bronze_df: DataFrame) -> DataFrame:
    """Return the usable rows with `departure_time` added."""
    has_required_fields = (
        F.isnotnull("region")
        & F.isnotnull("origin_coord")
        & F.isnotnull("destination_coord")
    )
    return with_departure(bronze_df.filter(has_required_fields)).filter(
        F.isnotnull("departure_time")
    )


def with_similarity_key(bronze_df: DataFrame) -> DataFrame:
    """Return the usable rows with their `similarity_key` and the two coarse cells used to build it."""
    return filter_usable_rows(bronze_df).withColumns(
        {
            "origin_geohash": prefix_cell("origin_coord"),
            "destination_geohash": prefix_cell("destination_coord"),
            "similarity_key": similarity_key(),
        }
    )


def silver_trips(bronze_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by `similarity_key`, keeping `columns` of the highest-priority row. No others are shuffled."""
    return first_per_key(
        with_similarity_key(bronze_df),
        ["similarity_key"],
        columns,
        preference(bronze_df),
    )


def located_rows(bronze_df: DataFrame) -> DataFrame:
    """Return the located rows with `departure_time`, `origin` and `destination` added."""
    return with_points(filter_usable_rows(bronze_df)).filter(is_located())


def journeys(bronze_df: DataFrame) -> DataFrame:
    """Deduplicate located rows by `JOURNEY_KEY`, keeping the lowest `row_id` with its feed and datasource."""
    # Use separate aggregates so that Spark can prune those a job does not read. Points are parsed after
    # deduplication.
    source_aggs = [
        F.min_by(name, "row_id").alias(name) for name in ("feed", "datasource")
    ]
    deduped_df = (
        filter_usable_rows(bronze_df)
        .groupBy(*JOURNEY_KEY)
        .agg(F.min("row_id").alias("row_id"), *source_aggs)
    )
    return with_points(deduped_df).filter(is_located())


def with_cells(trips: DataFrame, precision: int) -> DataFrame:
    """Add `origin_cell` and `destination_cell`, the numeric geohash cell ids of both endpoints."""
    return with_columns_evaluated_once(
        trips, {f"{end}_cell": point_to_cell(end, precision) for end in TRIP_ENDS}
    )
