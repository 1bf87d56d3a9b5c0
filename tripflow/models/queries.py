"""Fit and evaluate the models on the `bronze_trips` table in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripflow.analytics.demand import count_daily_trips
from tripflow.models.destinations import predict_holdout
from tripflow.models.forecast import backtest
from tripflow.models.gravity import fit_decay
from tripflow.models.outliers import score_outliers
from tripflow.models.stops import place_stops
from tripflow.operators.trips import journeys
from tripflow.sources.datasets import read_bronze

TRAINING_END = datetime(2024, 11, 1)


def pickup_stop_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place eight pickup stops per region by clustering trip origins."""
    return place_stops(journeys(read_bronze(spark, data_dir)))


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each region's demand forecast on the last two weeks, returning forecasts and actuals."""
    return backtest(count_daily_trips(journeys(read_bronze(spark, data_dir))))


def destination_prediction(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Train on journeys before `split` and predict destinations for the rest."""
    return predict_holdout(journeys(read_bronze(spark, data_dir)), split)


def gravity_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the gravity model's distance decay rate for each region."""
    return fit_decay(journeys(read_bronze(spark, data_dir)))


def trip_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journey's outlier score relative to its region, with the main reason."""
    return score_outliers(journeys(read_bronze(spark, data_dir)))
