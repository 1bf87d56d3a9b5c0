"""Run the network analyses on the `bronze_trips` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.network.balancing import balance_od_matrix
from tripflow.network.fleet import compute_min_shifts
from tripflow.network.hotspots import find_hotspots
from tripflow.network.rides import match_shared_rides
from tripflow.network.zones import build_service_zones
from tripflow.operators.trips import journeys, located_rows
from tripflow.sources.datasets import read_bronze


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent busy cells into pickup hotspots."""
    return find_hotspots(journeys(read_bronze(spark, data_dir)))


def mobility_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each region into contiguous zones with similar demand and mostly internal trips."""
    return build_service_zones(journeys(read_bronze(spark, data_dir)))


def od_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the car-navigation feed's OD matrix to the departure and arrival totals of all feeds."""
    return balance_od_matrix(located_rows(read_bronze(spark, data_dir)))


def minimum_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of vehicle shifts needed to serve each region's daily trips."""
    return compute_min_shifts(journeys(read_bronze(spark, data_dir)))


def shared_ride_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair trips into shared rides, using each trip at most once, and report the distance saved per ride."""
    return match_shared_rides(journeys(read_bronze(spark, data_dir)))
