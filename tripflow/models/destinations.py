"""Predict a trip's destination from its origin and departure time.

The model stores the most frequent destination for each context, ranging from a single cell at one time of
day to the whole region. Each prediction comes from the trip's highest-confidence context, so high-volume
cells use their own statistics and sparse cells back off to a coarser context.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geohash import geohash_columns, parent_cell
from tripflow.functions.times import timestamp_literal
from tripflow.operators.joins import lookup_join
from tripflow.operators.keyed import most_common
from tripflow.operators.trips import with_cells
from tripflow.sources.scratch import checkpoint

_CELL_LENGTH = 6
_FEATURE_COLUMNS = ["region", "origin_cell", "day_part"]
_CONTEXT_KEY = ["region", "level", "area", "period"]

# Each level is (origin geohash prefix length, whether to include the time of day).
_CONTEXT_LEVELS = ((0, False), (0, True), (5, True), (6, False), (6, True))
_WHOLE_REGION = 0

# The top count is inflated by sampling noise. Discount it and smooth the total to lower confidence in sparse contexts.
_DISCOUNT, _PADDING = 0.9, 4


def extract_features(journeys_df: DataFrame) -> DataFrame:
    """Return each journey's feature columns, with its `row_id`, `departure_time` and `destination_cell` label."""
    hour = F.hour("departure_time")
    day_part = (
        F.when(hour.between(5, 10), "morning")
        .when(hour.between(11, 14), "midday")
        .otherwise("evening")
    )
    features_df = with_cells(journeys_df, _CELL_LENGTH).withColumn("day_part", day_part)
    return features_df.select(
        "row_id", "departure_time", *_FEATURE_COLUMNS, "destination_cell"
    )


def fit_destination_model(training_df: DataFrame) -> DataFrame:
    """Compute each context's most frequent destination (`favourite`) and `confidence` from `extract_features` output."""
    return (
        training_df.groupBy(*_FEATURE_COLUMNS, "destination_cell")
        .count()
        .select("region", "destination_cell", "count", _explode_contexts())
        .groupBy(*_CONTEXT_KEY, "destination_cell")
        .agg(F.sum("count").alias("trips"))
        .groupBy(*_CONTEXT_KEY)
        .agg(
            most_common("destination_cell", "trips").alias("favourite"),
            ((F.max("trips") - _DISCOUNT) / (F.sum("trips") + _PADDING)).alias(
                "confidence"
            ),
        )
    )


def predict_destinations(model_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Add `predicted_cell` and the region's top destination as `baseline_cell`. Trips in unseen regions are dropped."""
    predictions_df = (
        features_df.select(*_FEATURE_COLUMNS)
        .distinct()
        .select("*", _explode_contexts())
        .join(model_df, _CONTEXT_KEY)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(
            F.max(F.when(F.col("level") == _WHOLE_REGION, F.col("favourite"))).alias(
                "baseline_cell"
            ),
            F.max_by("favourite", F.struct("confidence", "level")).alias(
                "predicted_cell"
            ),
        )
    )
    return lookup_join(features_df, predictions_df, _FEATURE_COLUMNS)


def predict_holdout(journeys_df: DataFrame, split: datetime) -> DataFrame:
    """Train on journeys before `split` and return predictions for the rest, with their `actual_cell`."""
    features_df = checkpoint(extract_features(journeys_df))
    is_training = F.col("departure_time") < timestamp_literal(split)
    cell_columns = ["actual_cell", "baseline_cell", "predicted_cell"]
    return (
        predict_destinations(
            fit_destination_model(features_df.filter(is_training)),
            features_df.filter(~is_training),
        )
        .withColumnRenamed("destination_cell", "actual_cell")
        .withColumns(geohash_columns(_CELL_LENGTH, *cell_columns))
        .select("row_id", *cell_columns)
    )


def _explode_contexts() -> Column:
    contexts = [
        F.struct(
            F.lit(level).alias("level"),
            parent_cell("origin_cell", _CELL_LENGTH - prefix_length).alias("area"),
            (F.col("day_part") if use_day_part else F.lit("all day")).alias("period"),
        )
        for level, (prefix_length, use_day_part) in enumerate(_CONTEXT_LEVELS)
    ]
    return F.inline(F.array(*contexts))
