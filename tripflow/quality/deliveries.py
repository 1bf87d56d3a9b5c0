"""Quality checks for deliveries. A delivery is the batch of rows loaded from one feed at one time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.feeds import REQUIRED_FIELDS, TRIP_FIELDS
from tripflow.functions import any_null
from tripflow.functions.keys import content_digest
from tripflow.functions.points import is_valid_location
from tripflow.functions.times import (
    DAYS_PER_WEEK,
    SECONDS_PER_DAY,
    epoch_seconds,
    month_start,
)
from tripflow.operators.joins import lookup_join
from tripflow.operators.ordered import exact_percentiles
from tripflow.operators.trips import (
    DELIVERY_KEY,
    has_invalid_time,
    is_located,
    with_departure,
    with_points,
)
from tripflow.sources.scratch import checkpoint, save, snapshot

MIN_LOCATED_PERCENT = 90
LATE_AFTER_SECONDS = DAYS_PER_WEEK * SECONDS_PER_DAY


def compute_delivery_quality(
    bronze: DataFrame, min_located_percent: int = MIN_LOCATED_PERCENT
) -> DataFrame:
    """Count quality issues per delivery; `passed` requires at least `min_located_percent` of rows to be located."""

    def has_invalid_point(endpoint: str) -> Column:
        return F.isnotnull(f"{endpoint}_coord") & ~is_valid_location(endpoint)

    return (
        with_points(with_departure(bronze))
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(any_null(*REQUIRED_FIELDS)).alias("missing_rows"),
            F.count_if(has_invalid_time()).alias("bad_time_rows"),
            F.count_if(
                has_invalid_point("origin") | has_invalid_point("destination")
            ).alias("bad_point_rows"),
            F.count_if(F.col("departure_time") > F.col("extracted_at")).alias(
                "future_rows"
            ),
            F.count_if(is_located()).alias("located_rows"),
        )
        .withColumn(
            "passed",
            F.col("located_rows") * 100 >= F.col("total_rows") * min_located_percent,
        )
    )


def apply_delivery_quality_gate(
    bronze: DataFrame, output_path: str, min_located_percent: int = MIN_LOCATED_PERCENT
) -> DataFrame:
    """Write whole deliveries to the `verdict=accepted` or `verdict=quarantined` partition of a new directory.

    The write takes a single pass. Returns the `compute_delivery_quality` metrics used to route the deliveries.
    """
    quality = snapshot(compute_delivery_quality(bronze, min_located_percent))
    verdict = (
        F.when(F.col("passed"), "accepted").otherwise("quarantined").alias("verdict")
    )
    save(
        lookup_join(bronze, quality, DELIVERY_KEY).select(*bronze.columns, verdict),
        output_path,
        "verdict",
    )
    return quality.rows


def find_duplicate_content(bronze: DataFrame) -> DataFrame:
    """Count each delivery's previously loaded content, flagging a resend if the same feed already sent all of it."""
    digest_counts = bronze.groupBy(
        content_digest(*TRIP_FIELDS).alias("content"), *DELIVERY_KEY
    ).count()
    # Pre-aggregation limits each window partition to one row per delivery, regardless of the number of duplicates.
    first_seen_overall = F.min("extracted_at").over(Window.partitionBy("content"))
    first_seen_in_feed = F.min("extracted_at").over(
        Window.partitionBy("content", "feed")
    )
    return (
        digest_counts.withColumn("first_anywhere", first_seen_overall)
        .withColumn("first_in_feed", first_seen_in_feed)
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.sum("count").alias("total_rows"),
            F.count("*").alias("distinct_rows"),
            F.count_if(F.col("first_in_feed") < F.col("extracted_at")).alias(
                "seen_in_feed"
            ),
            F.count_if(F.col("first_anywhere") < F.col("extracted_at")).alias(
                "seen_anywhere"
            ),
        )
        .withColumn("is_resend", F.col("seen_in_feed") == F.col("distinct_rows"))
    )


def compute_ingestion_lag(bronze: DataFrame) -> DataFrame:
    """Summarize the lag between trip departure and ingestion, per feed and load month."""
    group_keys = ["feed", "load_month"]
    timestamped = with_departure(bronze).filter(F.isnotnull("departure_time"))
    lag = epoch_seconds("extracted_at") - epoch_seconds("departure_time")
    lags = checkpoint(
        timestamped.select(
            "feed", month_start("extracted_at").alias("load_month"), lag.alias("lag")
        )
    )
    totals = lags.groupBy(*group_keys).agg(
        F.count("*").alias("trips"),
        F.max("lag").alias("max_lag_s"),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late_trips"),
        F.count_if(F.col("lag") < 0).alias("future_trips"),
    )
    percentiles = exact_percentiles(
        lags, group_keys, "lag", {"median_lag_s": 50, "p95_lag_s": 95}, bin_width=600
    )
    return totals.join(percentiles, group_keys).select(
        *group_keys,
        "trips",
        "median_lag_s",
        "p95_lag_s",
        "max_lag_s",
        "late_trips",
        "future_trips",
    )
