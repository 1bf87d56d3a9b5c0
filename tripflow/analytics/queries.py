"""Analytics queries over a directory of Parquet tables.

Queries with an `output` parameter also write to that new directory, or to a scratch directory by default.
"""

from pyspark.sql import DataFrame, SparkSession

from tripflow.analytics import (
    demand,
    disclosure,
    estimates,
    flows,
    geography,
    intercity,
    linkage,
)
from tripflow.operators.trips import journeys, located_rows, silver_trips
from tripflow.sources.datasets import read_bronze, read_places
from tripflow.sources.scratch import save, new_scratch_path


def iso_week_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled ISO week series per region, with growth and a moving average."""
    return demand.build_weekly_series(
        silver_trips(read_bronze(spark, data_dir), "region", "departure_time")
    )


def country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips by country, region and month, with subtotals."""
    trips_df = silver_trips(
        read_bronze(spark, data_dir), "region", "departure_time", "datasource"
    )
    return demand.build_country_rollup(trips_df, read_places(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's hour-of-week demand profile with the overall profile."""
    return demand.build_hour_of_week_profile(journeys(read_bronze(spark, data_dir)))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a region's trip count is an outlier against its day-of-week baseline."""
    return demand.detect_daily_anomalies(journeys(read_bronze(spark, data_dir)))


def peak_demand_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per region and month for capacity planning."""
    return demand.find_peak_windows(journeys(read_bronze(spark, data_dir)))


def similar_trip_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group trips with a similar origin, destination and hour of day."""
    return save(
        flows.group_similar_journeys(journeys(read_bronze(spark, data_dir))), output
    )


def od_flow_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each region's origin-destination matrix for weekdays and weekends."""
    return save(
        flows.build_flow_matrix(journeys(read_bronze(spark, data_dir))),
        output,
        "day_type",
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's ten busiest corridors as candidates for shared-ride lines."""
    return flows.find_busiest_routes(journeys(read_bronze(spark, data_dir)))


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net flow per cell to identify vehicle surpluses and shortages over the day."""
    return flows.compute_net_flows(journeys(read_bronze(spark, data_dir)))


def recurring_commutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that recur weekly at the same hour."""
    return flows.find_commutes(journeys(read_bronze(spark, data_dir)))


def robust_region_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute region bounding boxes that are robust to outliers."""
    return geography.compute_trimmed_bounding_boxes(
        located_rows(read_bronze(spark, data_dir))
    )


def trip_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip distance statistics per region."""
    return geography.summarize_distances(journeys(read_bronze(spark, data_dir)))


def heatmap_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count trip endpoints at five web map zoom levels and write the result partitioned by level."""
    return save(
        geography.build_heatmap(located_rows(read_bronze(spark, data_dir))),
        output,
        "cell_length",
    )


def intercity_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips between different known places."""
    return intercity.count_flows_between_places(
        journeys(read_bronze(spark, data_dir)), read_places(spark, data_dir)
    )


def cross_feed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each row to other providers' records of the same trip by proximity rather than by key."""
    return linkage.match_across_feeds(located_rows(read_bronze(spark, data_dir)))


def same_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transitively matched near-duplicate records into one cluster per trip."""
    return linkage.cluster_trips(located_rows(read_bronze(spark, data_dir)))


def ride_pooling_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of poolable trips per region and hour."""
    return linkage.compute_pooling_potential(journeys(read_bronze(spark, data_dir)))


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a route sketch per region and month, then estimate distinct route counts from the sketches."""
    sketches_df = save(
        estimates.build_route_sketches(located_rows(read_bronze(spark, data_dir))),
        output,
    )
    return estimates.estimate_distinct_routes(sketches_df)


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip distance percentiles per provider label and month to detect data drift."""
    return estimates.estimate_distance_percentiles(
        located_rows(read_bronze(spark, data_dir))
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50 busiest routes across all regions."""
    return estimates.estimate_top_routes(located_rows(read_bronze(spark, data_dir)))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted 10% stratified sample of trips that covers every region and hour."""
    return estimates.draw_stratified_sample(journeys(read_bronze(spark, data_dir)))


def flow_disclosure_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish flows of at least five trips, generalizing rare flows and suppressing any still below the threshold."""
    output_dirs = new_scratch_path(spark, "release"), new_scratch_path(
        spark, "withheld"
    )
    return disclosure.publish_flows(
        journeys(read_bronze(spark, data_dir)), *output_dirs
    )
