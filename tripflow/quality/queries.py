"""Run the data quality checks on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.regions import with_country
from tripflow.plans.refresh import build_trip_tables
from tripflow.plans.silver import quarantine_invalid_rows
from tripflow.quality.cleaning import measure_cleaning_impact
from tripflow.quality.coverage import (
    count_feed_combinations,
    compute_datasource_shares,
    find_coverage_gaps,
)
from tripflow.quality.deliveries import (
    apply_delivery_quality_gate,
    compute_ingestion_lag,
    find_duplicate_content,
)
from tripflow.quality.drift import detect_header_drift
from tripflow.quality.key_audit import count_dedup_errors
from tripflow.quality.reconciliation import reconcile_layers
from tripflow.quality.regions import (
    check_geocoder_matches,
    infer_regions,
    map_region_spellings,
)
from tripflow.quality.repair import get_repaired_rows, fix_swapped_coordinates
from tripflow.quality.rules import build_raw_row_checks, write_guarded
from tripflow.sources.datasets import (
    read_bronze,
    read_log_events,
    read_places,
    read_table,
)
from tripflow.sources.scratch import new_scratch_path
from tripflow.warehouse import Run, Warehouse
from tripflow.warehouse.schemas import REJECTED_TRIPS


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows violating each key, not-null, type and status constraint, and reject the affected writes."""
    checks = build_raw_row_checks(
        read_bronze(spark, data_dir), read_log_events(spark, data_dir)
    )
    return write_guarded(Run(Warehouse.in_scratch(spark)), checks)


def trip_rejects_quarantine(
    spark: SparkSession, data_dir: str, passes: int = 2
) -> DataFrame:
    """Quarantine invalid rows with their rejection reasons; repeated passes are idempotent."""
    warehouse = Warehouse.in_scratch(spark)
    bronze = read_bronze(spark, data_dir)
    for _ in range(passes):
        quarantine_invalid_rows(warehouse, bronze)
    return warehouse.read(REJECTED_TRIPS).drop("load_id", "load_month")


def delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each delivery and quarantine the deliveries below the threshold."""
    return apply_delivery_quality_gate(
        read_bronze(spark, data_dir), new_scratch_path(spark, "gated-deliveries")
    )


def trip_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair known format errors in points and timestamps so that those trips are not dropped."""
    return get_repaired_rows(read_bronze(spark, data_dir))


def swapped_point_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and fix points with swapped longitude and latitude, which inflate their region's bounding box."""
    corrected = fix_swapped_coordinates(read_bronze(spark, data_dir)).filter(
        F.col("swaps") > 0
    )
    return corrected.select(
        "row_id", "region", "origin_coord", "destination_coord", "swaps"
    )


def cleaned_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each region's weekly count changes after fixing formats, spellings, swaps and missing regions."""
    return measure_cleaning_impact(read_bronze(spark, data_dir))


def similarity_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the real trips per region that deduplication by similarity key drops or leaves duplicated."""
    return count_dedup_errors(read_bronze(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose columns were added, dropped, renamed or reordered."""
    return detect_header_drift(
        read_table(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "landing_lines"),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers and reconcile row counts per region to check that every raw row is accounted for."""
    warehouse = Warehouse.in_scratch(spark)
    bronze = read_bronze(spark, data_dir)
    build_trip_tables(Run(warehouse), bronze)
    return reconcile_layers(warehouse, bronze)


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that duplicate previously loaded rows, including whole files sent twice."""
    return find_duplicate_content(read_bronze(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's ingestion lag, which shows how long late-arriving data can change weekly statistics."""
    return compute_ingestion_lag(read_bronze(spark, data_dir))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each region's trips by feed combination to show what each provider contributes."""
    return count_feed_combinations(read_bronze(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more days in which a feed has no data for a region."""
    return find_coverage_gaps(read_bronze(spark, data_dir))


def datasource_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each datasource's monthly contribution to a region's rows and silver trips."""
    return compute_datasource_shares(read_bronze(spark, data_dir))


def region_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the country of every region in any feed, and report the source of each value."""
    rows_with_region = read_bronze(spark, data_dir).filter(F.isnotnull("region"))
    regions = rows_with_region.groupBy("region").agg(F.count("*").alias("bronze_rows"))
    resolved = with_country(regions, read_places(spark, data_dir))
    return resolved.select("region", "place_id", "country", "taken_from", "bronze_rows")


def region_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map region name variants to a canonical spelling."""
    return map_region_spellings(read_bronze(spark, data_dir))


def missing_region_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing regions from trips that start nearby."""
    return infer_regions(read_bronze(spark, data_dir))


def geocoder_match_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions whose country probably comes from a place with the same name far from their trips."""
    return check_geocoder_matches(
        read_bronze(spark, data_dir), read_places(spark, data_dir)
    )
