"""Serve requests for trip statistics by region and week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.documents import to_json_document
from tripflow.functions.times import reporting_week
from tripflow.operators.joins import lookup_join
from tripflow.operators.ordered import with_running_total
from tripflow.operators.trips import with_similarity_key
from tripflow.warehouse import Warehouse
from tripflow.warehouse.schemas import REGION_DIMENSION, WEEKLY_STATS

RESPONSE_COLUMNS = ("region", "country", "weekly_avg", "bounding_box")


def read_region_weeks(warehouse: Warehouse) -> DataFrame:
    """Join the weekly fact table to the region dimension. Country and bounding box are null for unmatched regions."""
    return (
        warehouse.read(WEEKLY_STATS)
        .join(warehouse.read(REGION_DIMENSION), "region", "left")
        .select(
            *WEEKLY_STATS.key,
            "total_trips",
            F.col("avg_trips_daily").alias("weekly_avg"),
            "country",
            F.col("region_bounding_box").alias("bounding_box"),
        )
    )


def get_region_week_stats(
    warehouse: Warehouse, region: str, week: int, year: int
) -> DataFrame:
    """Return the stats for one region and week, or an empty DataFrame if there were no trips."""
    matches_request = (
        (F.col("region") == region)
        & (F.col("week_number") == week)
        & (F.col("year") == year)
    )
    return (
        read_region_weeks(warehouse).filter(matches_request).select(*RESPONSE_COLUMNS)
    )


def answer_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return an `outcome` for each distinct request, plus the stats and JSON response when it is `ok`."""
    joined = lookup_join(
        _deduplicate_requests(requests),
        read_region_weeks(warehouse),
        WEEKLY_STATS.key,
        "left",
    )
    has_match = F.isnotnull("weekly_avg")
    return joined.select(
        "request_id",
        F.when(~_is_complete(), "invalid")
        .when(has_match, "ok")
        .otherwise("not_found")
        .alias("outcome"),
        *RESPONSE_COLUMNS,
        F.when(has_match, to_json_document(*RESPONSE_COLUMNS)).alias("document"),
    )


def count_trips_as_of_request(bronze: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the trips loaded for each requested week as of the request time.

    To avoid joining each request to every load of its week, requests and loads are unioned into one timeline
    per region and week, and trips are counted with a running total.
    """
    week_key = WEEKLY_STATS.key
    arrivals = (
        with_similarity_key(bronze)
        .withColumns(reporting_week("departure_time"))
        .groupBy(*week_key, "similarity_key")
        .agg(F.min("extracted_at").alias("at"))
        .groupBy(*week_key, "at")
        .agg(F.count("*").alias("trips"))
    )
    valid_requests = _deduplicate_requests(requests).filter(_is_complete())
    timeline = arrivals.unionByName(
        valid_requests.select(
            *week_key,
            F.col("requested_at").alias("at"),
            F.lit(0).alias("trips"),
            "request_id",
        ),
        allowMissingColumns=True,
    )
    # Arrivals have a null request ID, so they sort before requests with the same timestamp.
    running_totals = with_running_total(
        timeline, week_key, ["at", "request_id"], F.col("trips"), "known_trips"
    )
    return running_totals.filter(F.isnotnull("request_id")).select(
        "request_id",
        "known_trips",
        F.col("group_total").alias("final_trips"),
        F.try_divide("known_trips", "group_total").alias("completeness"),
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    return requests.withColumnRenamed("week", "week_number").distinct()


def _is_complete() -> Column:
    return F.isnotnull("region") & F.isnotnull("week_number") & F.isnotnull("year")
