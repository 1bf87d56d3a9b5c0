"""Scale one provider's partial origin-destination matrix to the marginal totals of all feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.feeds import CAR_NAVIGATION, Feed
from tripflow.functions.geohash import geohash_columns
from tripflow.operators.trips import CELL_PAIR, with_cells
from tripflow.sources.scratch import checkpoint

_ITERATIONS_PER_CHECKPOINT = 4


def balance_od_matrix(
    located_trips: DataFrame,
    feed: Feed = CAR_NAVIGATION,
    iterations: int = 10,
    cell_length: int = 5,
) -> DataFrame:
    """Scale the feed's matrix to total departures, then total arrivals, by iterative proportional fitting.

    Each window partition is one row or column of a region's matrix: one entry per cell, regardless of trip volume.
    """
    windows = {
        cell_col: Window.partitionBy("region", cell_col) for cell_col in CELL_PAIR
    }
    matrix = (
        with_cells(located_trips, cell_length)
        .groupBy("region", *CELL_PAIR)
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("feed") == feed.name).alias("observed_trips"),
        )
        .withColumns(
            {
                f"{cell_col}_target": F.sum("trips").over(window)
                for cell_col, window in windows.items()
            }
        )
        .filter(F.col("observed_trips") > 0)
        .withColumn("balanced_trips", F.col("observed_trips").cast("double"))
    )
    balanced = F.col("balanced_trips")
    for iteration in range(iterations):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            matrix = checkpoint(matrix)
        for cell_col, window in windows.items():
            matrix = matrix.withColumn(
                "balanced_trips",
                balanced * F.col(f"{cell_col}_target") / F.sum(balanced).over(window),
            )
    return matrix.withColumns(geohash_columns(cell_length, *CELL_PAIR)).select(
        "region", *CELL_PAIR, "observed_trips", "balanced_trips"
    )
