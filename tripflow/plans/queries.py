"""Run the warehouse jobs over a folder of Parquet tables, each in a new scratch warehouse.

Jobs that merge into existing tables are run as a `Backfill`, so their results show how a later run affects
the rows written by an earlier one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.times import timestamp_literal
from tripflow.operators.trips import silver_trips
from tripflow.plans.compaction import compact, describe_file_layout
from tripflow.plans.geohash_silver import GEOHASH_TRIPS, rebuild_geohash_silver
from tripflow.plans.gold import (
    load_trip_fact,
    refresh_region_dimension,
    refresh_weekly_stats,
    upsert_weekly_stats,
)
from tripflow.plans.ingest import import_bronze
from tripflow.plans.refresh import build_trip_tables
from tripflow.plans.region_history import REGION_HISTORY, build_region_history
from tripflow.plans.release import reprocess_rejects, build_reprocessing_report
from tripflow.plans.rollback import rollback_deliveries
from tripflow.plans.silver import count_invalid_timestamps, load_silver, get_step_source
from tripflow.quality.deliveries import compute_delivery_quality
from tripflow.sources.datasets import create_local_dataframe, read_bronze, read_places
from tripflow.sources.scratch import checkpoint
from tripflow.warehouse import Run, Warehouse
from tripflow.warehouse.run_log import require_success
from tripflow.warehouse.schemas import (
    REGION_DIMENSION,
    SILVER_TRIPS,
    TRIP_FACT,
    WEEKLY_STATS,
)


@dataclass(frozen=True)
class Backfill:
    """A two-stage backfill: one run at `cutoff` over rows extracted before it, then one at `clock` over all rows."""

    cutoff: datetime
    clock: datetime

    def stages(
        self, warehouse: Warehouse, bronze: DataFrame
    ) -> Iterator[tuple[Run, DataFrame]]:
        """Yield each run with all bronze rows available to it."""
        yield Run(warehouse, self.cutoff), bronze.filter(
            F.col("extracted_at") < timestamp_literal(self.cutoff)
        )
        yield Run(warehouse, self.clock), bronze

    def increments(
        self, warehouse: Warehouse, bronze: DataFrame
    ) -> Iterator[tuple[Run, DataFrame]]:
        """Yield each run with only the bronze rows that are new since the previous run."""
        is_before_cutoff = F.col("extracted_at") < timestamp_literal(self.cutoff)
        yield Run(warehouse, self.cutoff), bronze.filter(is_before_cutoff)
        yield Run(warehouse, self.clock), bronze.filter(~is_before_cutoff)


BACKFILL = Backfill(cutoff=datetime(2024, 10, 1), clock=datetime(2025, 3, 1))


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, import the raw trips, reopen the warehouse from storage and return row counts per table."""
    warehouse = Warehouse.in_scratch(spark, with_catalog=True).setup()
    import_bronze(warehouse, read_bronze(spark, data_dir))
    return (
        Warehouse(spark, warehouse.root, warehouse.catalog.prefix).setup().row_counts()
    )


def silver_trips_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feeds into a silver table deduplicated by similarity key."""
    warehouse = Warehouse.in_scratch(spark)
    require_success(*load_silver(Run(warehouse), read_bronze(spark, data_dir)))
    trip_cols = [
        "region",
        "origin_geohash",
        "destination_geohash",
        "departure_time",
        "datasource",
    ]
    return warehouse.read(SILVER_TRIPS).select(
        "similarity_key", "trip_id", *trip_cols, "layer"
    )


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, backfill: Backfill = BACKFILL
) -> DataFrame:
    """Merge later deliveries into an existing silver table, reporting the source row and run of each trip."""
    trip_cols = [
        "row_id",
        "feed",
        "region",
        "departure_time",
        "datasource",
        "inserted_at",
    ]
    return (
        _backfill_silver(spark, data_dir, backfill)
        .read(SILVER_TRIPS)
        .select("similarity_key", *trip_cols)
    )


def silver_month_partitions(
    spark: SparkSession, data_dir: str, backfill: Backfill = BACKFILL
) -> DataFrame:
    """Load silver incrementally by watermark and report which month partitions the second stage appended to."""
    added_count = F.count_if(F.col("inserted_at") == timestamp_literal(backfill.clock))
    return (
        _backfill_silver(spark, data_dir, backfill)
        .read(SILVER_TRIPS)
        .groupBy("departure_month")
        .agg(
            (F.count("*") - added_count).alias("trips_before"),
            added_count.alias("trips_added"),
            F.count("*").alias("trips"),
            (added_count > 0).alias("touched"),
        )
    )


def silver_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver in strict mode and report each feed's logged outcome and invalid timestamp count."""
    warehouse = Warehouse.in_scratch(spark)
    bronze = read_bronze(spark, data_dir)
    load_silver(Run(warehouse), bronze, strict=True)
    invalid_counts = [
        (get_step_source(feed), count)
        for feed, count in count_invalid_timestamps(bronze).items()
    ]
    steps = warehouse.ingestion_logs().join(
        create_local_dataframe(
            spark, invalid_counts, "source_file string, bad_times bigint"
        ),
        "source_file",
    )
    return steps.select(
        "source_file", "status", "records_inserted", "bad_times", "error_message"
    )


def geohash_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver using true geohash cells, counting the source rows merged into each trip."""
    warehouse = Warehouse.in_scratch(spark)
    rebuild_geohash_silver(warehouse, read_bronze(spark, data_dir))
    return warehouse.read(GEOHASH_TRIPS)


def weekly_stats_upsert(
    spark: SparkSession, data_dir: str, backfill: Backfill = BACKFILL
) -> DataFrame:
    """Count trips per region and week in each stage, and upsert the counts into the weekly fact table."""
    warehouse = Warehouse.in_scratch(spark)
    for run, rows in backfill.stages(warehouse, read_bronze(spark, data_dir)):
        require_success(
            upsert_weekly_stats(run, silver_trips(rows, "region", "departure_time"))
        )
    metric_cols = ["avg_trips_daily", "total_trips"]
    return warehouse.read(WEEKLY_STATS).select(
        *WEEKLY_STATS.key, *metric_cols, "inserted_at", "last_updated", "layer"
    )


def weekly_stats_incremental(
    spark: SparkSession, data_dir: str, backfill: Backfill = BACKFILL
) -> DataFrame:
    """Refresh only the weeks with new trips and report the second stage's upsert action for each row."""
    warehouse = Warehouse.in_scratch(spark)
    for run, rows in backfill.stages(warehouse, read_bronze(spark, data_dir)):
        previous_stats = checkpoint(
            warehouse.table(WEEKLY_STATS)
            .read()
            .select(*WEEKLY_STATS.key, "total_trips")
        )
        require_success(*load_silver(run, rows, past_mark=True))
        require_success(refresh_weekly_stats(run, incremental=True))
    action = (
        F.when(F.isnull("previous_trips"), "inserted")
        .when(F.col("last_updated") == timestamp_literal(backfill.clock), "updated")
        .otherwise("untouched")
    )
    metric_cols = ["previous_trips", "total_trips", "avg_trips_daily"]
    return (
        warehouse.read(WEEKLY_STATS)
        .join(
            previous_stats.withColumnRenamed("total_trips", "previous_trips"),
            list(WEEKLY_STATS.key),
            "left",
        )
        .select(*WEEKLY_STATS.key, *metric_cols, action.alias("action"), "last_updated")
    )


def trip_fact_load(
    spark: SparkSession, data_dir: str, backfill: Backfill = BACKFILL
) -> DataFrame:
    """Load each stage's new silver trips into the trip fact table."""
    warehouse = Warehouse.in_scratch(spark)
    for run, rows in backfill.stages(warehouse, read_bronze(spark, data_dir)):
        require_success(
            *load_silver(run, rows, past_mark=True),
            load_trip_fact(run, incremental=True),
        )
    return warehouse.read(TRIP_FACT).drop("departure_month")


def region_dimension_upsert(
    spark: SparkSession, data_dir: str, backfill: Backfill = BACKFILL
) -> DataFrame:
    """Upsert each region's country and bounding box into the dimension in each stage."""
    warehouse = Warehouse.in_scratch(spark)
    places = read_places(spark, data_dir)
    for run, rows in backfill.stages(warehouse, read_bronze(spark, data_dir)):
        require_success(refresh_region_dimension(run, rows, places))
    return warehouse.read(REGION_DIMENSION)


def region_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region history table, with one version per change to a region's bounding box."""
    table = Warehouse.in_scratch(spark).table(REGION_HISTORY)
    table.replace(build_region_history(read_bronze(spark, data_dir)))
    return table.read()


def delivery_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, roll back deliveries that fail quality checks and return the affected trips."""
    warehouse = Warehouse.in_scratch(spark)
    import_bronze(warehouse, read_bronze(spark, data_dir))
    build_trip_tables(Run(warehouse), warehouse.bronze())
    return rollback_deliveries(
        Run(warehouse),
        compute_delivery_quality(warehouse.bronze()).filter(~F.col("passed")),
    )


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, repair and reprocess its rejected rows, and report the outcome of each."""
    warehouse = Warehouse.in_scratch(spark)
    bronze = read_bronze(spark, data_dir)
    build_trip_tables(Run(warehouse), bronze)
    require_success(*reprocess_rejects(Run(warehouse), bronze))
    return build_reprocessing_report(warehouse, bronze)


def silver_compaction(
    spark: SparkSession, data_dir: str, backfill: Backfill = BACKFILL
) -> DataFrame:
    """Compact the small silver files left by late-arriving trips and compare each month's layout before and after."""
    warehouse = _backfill_silver(spark, data_dir, backfill)
    table = warehouse.table(SILVER_TRIPS)

    def get_partition_stats(suffix: str) -> DataFrame:
        stats = describe_file_layout(table).select("partition", "stored_rows", "files")
        return stats.toDF("departure_month", f"trips_{suffix}", f"files_{suffix}")

    stats_before = checkpoint(get_partition_stats("before"))
    require_success(compact(Run(warehouse), SILVER_TRIPS))
    return stats_before.join(
        get_partition_stats("after"), "departure_month", "full_outer"
    )


def _backfill_silver(
    spark: SparkSession, data_dir: str, backfill: Backfill
) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    for run, rows in backfill.stages(warehouse, read_bronze(spark, data_dir)):
        require_success(*load_silver(run, rows, past_mark=True))
    return warehouse
