"""Detect and fix region quality issues: spelling variants, missing names and incorrect geocoder matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geohash import point_to_cell, enclosing_cells
from tripflow.functions.names import normalize_name
from tripflow.functions.points import distance_km, is_valid_location
from tripflow.operators.joins import lookup_join
from tripflow.operators.keyed import first_per_key, most_common
from tripflow.operators.regions import match_order, place_position, region_centres
from tripflow.operators.trips import located_rows, with_points
from tripflow.sources.scratch import checkpoint

VOTING_CELL_LENGTHS = range(4, 7)
SUSPECT_DISTANCE_KM = 100


def map_region_spellings(bronze: DataFrame) -> DataFrame:
    """Map each region name to its most frequent variant, ignoring differences in case, accents and spacing."""
    region_counts = (
        bronze.filter(F.isnotnull("region"))
        .groupBy("region")
        .agg(F.count("*").alias("bronze_rows"))
    )
    variants = checkpoint(region_counts.withColumn("folded", normalize_name("region")))
    canonical_names = variants.groupBy("folded").agg(
        most_common("region", "bronze_rows").alias("canonical"),
        F.sum("bronze_rows").alias("group_rows"),
    )
    return variants.join(canonical_names, "folded").select(
        "region", "folded", "canonical", "bronze_rows", "group_rows"
    )


def infer_regions(bronze: DataFrame) -> DataFrame:
    """Infer each missing region as the most frequent region among trips that start nearby.

    Uses the smallest geohash cell enclosing the origin that has located rows. Frequencies are computed
    once per cell rather than once per row.
    """
    origin_cell = point_to_cell("origin", max(VOTING_CELL_LENGTHS)).alias("home")
    cell_levels = F.inline(enclosing_cells("home", VOTING_CELL_LENGTHS))
    rows_without_region = with_points(bronze.filter(F.isnull("region"))).filter(
        is_valid_location("origin")
    )
    rows_to_impute = checkpoint(rows_without_region.select("row_id", origin_cell))
    top_regions = (
        located_rows(bronze)
        .groupBy("region", origin_cell)
        .count()
        .select("region", "count", cell_levels)
        .groupBy("cell_length", "cell", "region")
        .agg(F.sum("count").alias("voters"))
        .groupBy("cell_length", "cell")
        .agg(
            most_common("region", "voters").alias("inferred_region"),
            (F.max("voters") / F.sum("voters")).alias("confidence"),
        )
    )
    result_columns = ["inferred_region", "cell_length", "confidence"]
    candidates = (
        rows_to_impute.select("home")
        .distinct()
        .select("home", cell_levels)
        .join(top_regions, ["cell_length", "cell"])
    )
    best_matches = first_per_key(
        candidates, ["home"], result_columns, -F.col("cell_length")
    )
    return lookup_join(rows_to_impute, best_matches, ["home"], "left").select(
        "row_id", *result_columns
    )


def check_geocoder_matches(
    bronze: DataFrame, places: DataFrame, threshold_km: float = SUSPECT_DISTANCE_KM
) -> DataFrame:
    """Measure the distance from the centre of each region's trip origins to its best and nearest geocoder matches."""
    centres = region_centres(
        checkpoint(located_rows(bronze).select("region", "origin"))
    )
    matches = places.join(centres, "region").withColumn(
        "km", distance_km("centre", place_position())
    )
    return (
        matches.groupBy("region")
        .agg(
            F.min_by("place_id", match_order()).alias("best_place_id"),
            F.min_by("km", match_order()).alias("best_km"),
            F.min_by(
                "place_id", F.when(F.isnotnull("km"), F.struct("km", "place_id"))
            ).alias("nearest_place_id"),
            F.min("km").alias("nearest_km"),
        )
        .withColumn(
            "suspect", F.coalesce(F.col("best_km") > threshold_km, F.lit(False))
        )
    )
