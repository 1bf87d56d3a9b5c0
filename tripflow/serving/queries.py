"""Serving queries that run against a directory of Parquet tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.trips import journeys, silver_trips
from tripflow.plans.gold import (
    refresh_region_dimension,
    upsert_weekly_stats,
    compute_weekly_counts,
)
from tripflow.plans.origins import load_journey_origins
from tripflow.plans.queries import BACKFILL
from tripflow.serving.areas import get_area_average, compute_area_averages
from tripflow.serving.closures import compute_closure_impact
from tripflow.serving.misses import classify_unanswered_requests
from tripflow.serving.stats import (
    answer_requests,
    count_trips_as_of_request,
    get_region_week_stats,
)
from tripflow.serving.status import get_latest_statuses, list_steps, with_duration
from tripflow.session import run_concurrently
from tripflow.sources.datasets import (
    read_bronze,
    read_log_events,
    read_places,
    read_table,
)
from tripflow.sources.scratch import union_snapshots, snapshot
from tripflow.warehouse import Run, Warehouse
from tripflow.warehouse.run_log import require_success
from tripflow.warehouse.schemas import INGESTION_LOGS, LOG_EVENTS


def region_week_lookup(
    spark: SparkSession,
    data_dir: str,
    region: str = "Velmorrath",
    week: int = 21,
    year: int = 2024,
) -> DataFrame:
    """Look up a region's average for one week in the gold tables, along with its country and bounding box."""
    return get_region_week_stats(
        _build_gold_tables(spark, data_dir), region, week, year
    )


def stats_requests_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all logged requests in bulk, including the JSON response for each."""
    return answer_requests(
        _build_gold_tables(spark, data_dir),
        read_table(spark, data_dir, "stats_requests"),
    )


def unanswered_request_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unanswered requests by cause and suggest the canonical name for misspelt regions."""
    weekly_counts = compute_weekly_counts(
        silver_trips(read_bronze(spark, data_dir), "region", "departure_time")
    )
    return classify_unanswered_requests(
        weekly_counts, read_table(spark, data_dir, "stats_requests")
    )


def stats_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data completeness of each requested week as of the request time."""
    return count_trips_as_of_request(
        read_bronze(spark, data_dir), read_table(spark, data_dir, "stats_requests")
    )


def area_weekly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of trips per week in each requested area."""
    return compute_area_averages(
        journeys(read_bronze(spark, data_dir)),
        read_table(spark, data_dir, "area_requests"),
    )


def car_free_zone_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the internal, inbound, outbound and through trips affected by closing each requested area to cars."""
    return compute_closure_impact(
        journeys(read_bronze(spark, data_dir)),
        read_table(spark, data_dir, "area_requests"),
    )


def stored_area_lookup(
    spark: SparkSession,
    data_dir: str,
    region: str = "Velmorrath",
    box: str = "41.25,4.35,41.35,4.49",
) -> DataFrame:
    """Load journey origins in two increments, querying the stored table for one area after each."""
    warehouse = Warehouse.in_scratch(spark)
    results = []
    for run_no, (run, batch) in enumerate(
        BACKFILL.increments(warehouse, read_bronze(spark, data_dir)), 1
    ):
        require_success(load_journey_origins(run, batch))
        result = get_area_average(Warehouse(spark, warehouse.root), region, box)
        results.append(snapshot(result.select(F.lit(run_no).alias("run_no"), "*")))
    return union_snapshots(results)


def latest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each table's latest load."""
    return get_latest_statuses(read_log_events(spark, data_dir))


def run_log_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a run log into the audit layer and read the latest state of each step from its catalog view."""
    warehouse = Warehouse.in_scratch(spark, with_catalog=True)
    log_table = warehouse.table(LOG_EVENTS)
    log_table.append_unchecked(read_log_events(spark, data_dir))
    warehouse.catalog.register(LOG_EVENTS, log_table.location)
    warehouse.catalog.register_ingestion_logs()
    return with_duration(spark.table(warehouse.catalog.name_of(INGESTION_LOGS)))


def run_log_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first five steps of the audit log."""
    return list_steps(read_log_events(spark, data_dir))


def _build_gold_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a scratch warehouse with only the two serving tables: weekly stats and the region dimension."""
    run = Run(Warehouse.in_scratch(spark))
    bronze = read_bronze(spark, data_dir)
    weekly_stats_job = partial(
        upsert_weekly_stats, run, silver_trips(bronze, "region", "departure_time")
    )
    dimension_job = partial(
        refresh_region_dimension, run, bronze, read_places(spark, data_dir)
    )
    require_success(*run_concurrently(spark, weekly_stats_job, dimension_job))
    return run.warehouse
