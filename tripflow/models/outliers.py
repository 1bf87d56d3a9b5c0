"""Score trips that are valid but anomalous for their region.

Baselines use medians and percentiles, which are robust to outliers. Estimates for regions with few
trips are shrunk towards the global baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.points import distance_km
from tripflow.functions.times import HOURS_PER_DAY
from tripflow.operators.joins import lookup_join
from tripflow.operators.ordered import binned_percentiles
from tripflow.operators.regions import region_centres
from tripflow.sources.scratch import checkpoint

OUTLIER_THRESHOLD = 5.0

# Distance columns, keyed by the reason reported when that distance has the largest deviation.
_DISTANCE_COLUMNS = {
    "length": "length_km",
    "remote_origin": "origin_km",
    "remote_destination": "destination_km",
}
# Distances are compared as log(1 + km), in bins of this width.
_BIN_WIDTH = 0.02
# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816
_MIN_SPREAD = 0.2
# Prior strength: the trip count at which regional and global statistics have equal weight.
_PRIOR_TRIPS = 20


def score_outliers(
    journeys_df: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return one row per journey with its outlier `score`, main `reason` and `is_outlier` flag.

    The score combines z-scores for the trip's length, the excess distance of its origin and destination
    from the region's centre, and the rarity of its departure hour in that region.
    """
    trips_df = checkpoint(
        journeys_df.select(
            "row_id", "region", "departure_time", "origin", "destination"
        )
    )
    features_df = checkpoint(
        lookup_join(trips_df, region_centres(trips_df), ["region"]).select(
            "row_id",
            "region",
            "departure_time",
            distance_km("origin", "destination").alias("length_km"),
            distance_km("centre", "origin").alias("origin_km"),
            distance_km("centre", "destination").alias("destination_km"),
        )
    )
    profiles_df = _distance_profiles(features_df).join(
        _hour_profiles(features_df), "region"
    )

    def z_score(reason: str) -> Column:
        return (
            F.log1p(_DISTANCE_COLUMNS[reason]) - F.col(f"{reason}.typical")
        ) / F.col(f"{reason}.spread")

    hourly_counts = F.col("hourly")
    deviations = {
        "length": F.abs(z_score("length")),
        "remote_origin": F.greatest(z_score("remote_origin"), F.lit(0)),
        "remote_destination": F.greatest(z_score("remote_destination"), F.lit(0)),
        # Convert this hour's fraction of peak traffic to the z-score with the same fraction of peak normal density.
        "odd_hour": F.sqrt(
            2
            * F.log(
                F.array_max(hourly_counts) / hourly_counts[F.hour("departure_time")]
            )
        ),
    }
    score = F.sqrt(sum(F.pow(deviation, 2) for deviation in deviations.values()))
    reasons = [
        F.struct(value.alias("value"), F.lit(name).alias("reason"))
        for name, value in deviations.items()
    ]
    return (
        lookup_join(features_df, profiles_df, ["region"])
        .select(
            *features_df.columns,
            score.alias("score"),
            F.greatest(*reasons)["reason"].alias("reason"),
        )
        .withColumn("is_outlier", F.col("score") > threshold)
    )


def _distance_profiles(features_df: DataFrame) -> DataFrame:
    """Return a struct of the log-scale median (`typical`) and `spread` for each region and distance feature."""
    percentiles = {"median": 50, "p90": 90}
    bins = [
        F.round(F.log1p(column) / _BIN_WIDTH).alias(reason)
        for reason, column in _DISTANCE_COLUMNS.items()
    ]
    histogram_df = checkpoint(
        features_df.unpivot("region", bins, "reason", "bin")
        .groupBy("region", "reason", "bin")
        .count()
    )
    global_histogram_df = histogram_df.groupBy("reason", "bin").agg(
        F.sum("count").alias("count")
    )
    # Only three rows, one per distance feature, so this is safe to broadcast.
    global_stats_df = binned_percentiles(global_histogram_df, ["reason"], percentiles)
    region_weight = F.col("trips") / (F.col("trips") + _PRIOR_TRIPS)
    median, p90 = (
        (region_weight * F.col(name) + (1 - region_weight) * F.col(f"common.{name}"))
        * _BIN_WIDTH
        for name in percentiles
    )
    profile = F.struct(
        median.alias("typical"),
        F.greatest((p90 - median) / _P90_Z_SCORE, F.lit(_MIN_SPREAD)).alias("spread"),
    )
    return (
        binned_percentiles(histogram_df, ["region", "reason"], percentiles)
        .join(
            histogram_df.groupBy("region", "reason").agg(F.sum("count").alias("trips")),
            ["region", "reason"],
        )
        .join(
            F.broadcast(
                global_stats_df.select("reason", F.struct(*percentiles).alias("common"))
            ),
            "reason",
        )
        .groupBy("region")
        .agg(
            *(
                F.max(F.when(F.col("reason") == reason, profile)).alias(reason)
                for reason in _DISTANCE_COLUMNS
            )
        )
    )


def _hour_profiles(features_df: DataFrame) -> DataFrame:
    """Return `hourly` trip counts per region, with additive smoothing so sparse data does not make an hour look rare."""
    hour = F.hour("departure_time")
    counts = [
        F.count_if(hour == value) + _PRIOR_TRIPS / HOURS_PER_DAY
        for value in range(HOURS_PER_DAY)
    ]
    return features_df.groupBy("region").agg(F.array(*counts).alias("hourly"))
