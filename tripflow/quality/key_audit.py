"""Measure the accuracy of deduplication by similarity key.

The key is cheap to compute but coarse. It merges distinct trips in the same longitude band and clock hour,
and misses duplicate records of a trip that fall on opposite sides of a band or hour boundary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.analytics.linkage import SAME_TRIP_RULE
from tripflow.functions.keys import content_digest
from tripflow.operators.proximity import ProximityRule, TripProximityIndex
from tripflow.operators.trips import JOURNEY_KEY, located_rows, silver_trips


def count_dedup_errors(
    bronze: DataFrame, rule: ProximityRule = SAME_TRIP_RULE
) -> DataFrame:
    """Compare each region's located silver trips with its `real_trips`, the clusters of matching records.

    `lost_trips` counts real trips with no record in silver, and `doubled_trips` counts silver records
    beyond the first for each real trip. So `silver_trips` is `real_trips - lost_trips + doubled_trips`.
    Exact duplicates count as one trip: they share the same matches, or form their own cluster if they have none.
    """
    silver_ids = silver_trips(bronze, "row_id").select(
        "row_id", F.lit(True).alias("survives")
    )
    records = located_rows(bronze).withColumn("journey", content_digest(*JOURNEY_KEY))
    # Most records have no match or duplicate. Each of these singletons is a real trip, so just count them per region.
    journey = F.when(F.isnull("component") & F.col("shares_bundle"), F.col("journey"))
    is_singleton = F.isnull("component") & F.isnull("journey")
    real_count = F.when(is_singleton, F.col("reports")).otherwise(1)
    silver_count = F.col("kept")
    return (
        TripProximityIndex(records, rule, "region", "journey")
        .components()
        .select("row_id", "region", "component", journey.alias("journey"))
        .join(silver_ids, "row_id", "left")
        .groupBy("region", "component", "journey")
        .agg(F.count("*").alias("reports"), F.count("survives").alias("kept"))
        .groupBy("region")
        .agg(
            F.sum(real_count).alias("real_trips"),
            F.sum(silver_count).alias("silver_trips"),
            F.sum(F.greatest(real_count - silver_count, F.lit(0))).alias("lost_trips"),
            F.sum(F.greatest(silver_count - real_count, F.lit(0))).alias(
                "doubled_trips"
            ),
        )
    )
