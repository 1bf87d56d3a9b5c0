"""Derive region attributes: bounding box, centre and country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import CELL_PHONE
from tripflow.functions.boxes import aggregate_bounds
from tripflow.functions.documents import (
    extract_address_country,
    extract_response_country,
)
from tripflow.functions.points import in_range, make_point, parse_point
from tripflow.operators.keyed import first_per_key
from tripflow.operators.ordered import percentile_points
from tripflow.operators.trips import with_columns_evaluated_once

# Placeholder country for regions with no usable geocoder result.
COUNTRY_NOT_FOUND = "Region not found"


def region_bounding_boxes(bronze_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the bounding box of each region's cell-phone origins, optionally also grouped by `extra_keys`.

    Malformed origins are ignored, so a region with no well-formed origin has null bounds.
    """
    cell_phone_df = bronze_df.filter(
        (F.col("feed") == CELL_PHONE.name) & F.isnotnull("region")
    )
    origins = with_columns_evaluated_once(
        cell_phone_df, {"origin": parse_point("origin_coord")}
    )
    return origins.groupBy("region", *extra_keys).agg(*aggregate_bounds("origin"))


def region_centres(trips: DataFrame) -> DataFrame:
    """Return each region's `centre`: the median longitude and latitude of its origins, which is robust to outliers."""
    return percentile_points(trips, ["region"], "origin", {"centre": 50})


def match_order() -> Column:
    """Return the sort key for a region's geocoder matches: rank with nulls last, then place id."""
    return F.struct(F.isnull("match_rank"), "match_rank", "place_id")


def place_position() -> Column:
    """Return the point of a geocoder match, or null if it is missing or out of range."""
    position = make_point("longitude", "latitude")
    return F.when(in_range(position), position)


def with_country(regions: DataFrame, places: DataFrame) -> DataFrame:
    """Add `place_id`, `country` and `taken_from` to a DataFrame with one row per region.

    Only the best geocoder match is used: its JSON response first, falling back to its display address.
    """
    best_matches = first_per_key(
        places, ["region"], ["place_id", "display_address", "raw"], match_order()
    )
    countries = best_matches.select(
        "region",
        "place_id",
        extract_response_country("raw").alias("reply"),
        extract_address_country("display_address").alias("address"),
    )
    source = (
        F.when(F.isnotnull("reply"), "reply")
        .when(F.isnotnull("address"), "address")
        .otherwise("none")
    )
    return regions.join(countries, "region", "left").select(
        *regions.columns,
        "place_id",
        F.coalesce("reply", "address", F.lit(COUNTRY_NOT_FOUND)).alias("country"),
        source.alias("taken_from"),
    )
