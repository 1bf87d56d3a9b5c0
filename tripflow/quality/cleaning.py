"""Apply all cleaning steps to raw rows and measure their impact on the weekly statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import lookup_join
from tripflow.operators.trips import silver_trips
from tripflow.plans.gold import compute_weekly_counts
from tripflow.quality.regions import infer_regions, map_region_spellings
from tripflow.quality.repair import build_field_repairs, fix_swapped_coordinates
from tripflow.sources.scratch import checkpoint
from tripflow.warehouse.schemas import WEEKLY_STATS


def clean_rows(bronze: DataFrame) -> DataFrame:
    """Repair values where possible, preserving all rows and columns for `load_silver` or any report.

    Each step depends on the previous ones: repair formats, standardize region spellings, fix swapped
    coordinates (using region centres), then impute missing regions (using the origins of other trips).
    """
    variants = (
        map_region_spellings(bronze)
        .filter(F.col("region") != F.col("canonical"))
        .select("region", "canonical")
    )
    standardized = lookup_join(bronze, variants, ["region"], "left").withColumn(
        "region", F.coalesce("canonical", "region")
    )
    repaired = checkpoint(
        fix_swapped_coordinates(
            checkpoint(standardized.withColumns(build_field_repairs()))
        ).select(bronze.columns)
    )
    imputed = (
        repaired.filter(F.isnull("region"))
        .join(infer_regions(repaired), "row_id", "left")
        .withColumn("region", F.col("inferred_region"))
    )
    return repaired.filter(F.isnotnull("region")).unionByName(
        imputed.select(bronze.columns)
    )


def measure_cleaning_impact(bronze: DataFrame) -> DataFrame:
    """Compare silver trip counts before and after `clean_rows`, per region and reporting week."""

    def count_weekly_trips(df: DataFrame, count_column: str) -> DataFrame:
        counts = compute_weekly_counts(silver_trips(df, "region", "departure_time"))
        return counts.select(
            *WEEKLY_STATS.key, F.col("total_trips").alias(count_column)
        )

    return (
        count_weekly_trips(bronze, "delivered_trips")
        .join(
            count_weekly_trips(clean_rows(bronze), "cleaned_trips"),
            list(WEEKLY_STATS.key),
            "full_outer",
        )
        .fillna(0)
        .withColumn("change", F.col("cleaned_trips") - F.col("delivered_trips"))
    )
