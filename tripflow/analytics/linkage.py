"""Match trips by spatiotemporal proximity for cross-feed record linkage and ride-pooling analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import lookup_join
from tripflow.operators.proximity import ProximityRule, TripProximityIndex
from tripflow.operators.trips import preference
from tripflow.sources.scratch import checkpoint

# Allow for clock skew and positioning error between two providers' records of the same trip.
SAME_TRIP_RULE = ProximityRule(seconds=120, km=0.15, same_feed=False)
# Riders wait up to 10 minutes and walk up to 500 m. Matching across feeds would pool a trip with its own duplicate.
SHARED_RIDE_RULE = ProximityRule(seconds=600, km=0.5, same_feed=True)


def match_across_feeds(
    located_df: DataFrame, rule: ProximityRule = SAME_TRIP_RULE
) -> DataFrame:
    """Return the match count and the closest match in time for each row matched in another feed."""
    matched_df = (
        TripProximityIndex(located_df, rule).partners().filter(F.col("partners") > 0)
    )
    return matched_df.select(
        "row_id",
        F.col("partners").alias("matches"),
        F.col("closest.row_id").alias("best_row_id"),
        F.col("closest.feed").alias("best_feed"),
        F.col("closest.offset").alias("offset_s"),
    )


def cluster_trips(
    located_df: DataFrame, rule: ProximityRule = SAME_TRIP_RULE
) -> DataFrame:
    """Cluster rows into connected components of cross-feed matches and flag each cluster's preferred row.

    Duplicates within a feed do not match each other, so they share a cluster only through another feed.
    """
    ranked_df = located_df.withColumn("preference", preference(located_df))
    components_df = checkpoint(
        TripProximityIndex(ranked_df, rule, "preference").components()
    )
    clusters_df = (
        components_df.filter(F.isnotnull("component"))
        .groupBy("component")
        .agg(
            F.min("row_id").alias("cluster_id"),
            F.count("*").alias("cluster_rows"),
            F.min("preference")["row_id"].alias("survivor"),
        )
    )
    return lookup_join(
        components_df.drop("preference"), clusters_df, ["component"], "left"
    ).select(
        "row_id",
        F.coalesce("cluster_id", "row_id").alias("cluster_id"),
        F.coalesce("cluster_rows", F.lit(1)).alias("cluster_rows"),
        (F.coalesce("survivor", "row_id") == F.col("row_id")).alias("is_survivor"),
    )


def compute_pooling_potential(
    journeys_df: DataFrame, rule: ProximityRule = SHARED_RIDE_RULE
) -> DataFrame:
    """Compute the count and share of poolable journeys by region and hour of day."""
    group_cols = ["region", "hour_of_day"]
    return (
        TripProximityIndex(
            journeys_df.withColumn("hour_of_day", F.hour("departure_time")),
            rule,
            *group_cols
        )
        .partners()
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("partners") > 0).alias("poolable_trips"),
            F.sum("partners").alias("partners"),
        )
        .withColumn("poolable_share", F.col("poolable_trips") / F.col("trips"))
    )
