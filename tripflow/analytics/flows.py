"""Origin-destination flows between geohash cells."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geohash import geohash_columns
from tripflow.functions.times import DAYS_PER_WEEK, as_date, is_weekend, week_start
from tripflow.operators.joins import with_group_total
from tripflow.operators.keyed import most_common
from tripflow.operators.trips import CELL_PAIR, with_cells
from tripflow.sources.scratch import checkpoint


def group_similar_journeys(journeys: DataFrame, cell_length: int = 6) -> DataFrame:
    """Group journeys by region, cell pair and hour of day, with each group's mean origin and destination."""
    group_cols = ["region", *CELL_PAIR, "hour_of_day"]
    coordinates = {
        f"{endpoint}_{axis}": f"{endpoint}.{axis}"
        for endpoint in ("origin", "destination")
        for axis in ("lon", "lat")
    }
    return (
        _with_cells_and_hour(journeys, cell_length)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct(as_date("departure_time")).alias("active_days"),
            *(F.avg(field).alias(name) for name, field in coordinates.items()),
        )
        .withColumns(geohash_columns(cell_length, *CELL_PAIR))
    )


def build_flow_matrix(journeys: DataFrame, cell_length: int = 5) -> DataFrame:
    """Build each region's origin-destination matrix for weekdays and weekends, with shares and return flows."""
    day_type = (
        F.when(is_weekend("departure_time"), "weekend")
        .otherwise("weekday")
        .alias("day_type")
    )
    grouped = with_cells(journeys, cell_length).groupBy("region", day_type, *CELL_PAIR)
    flows = checkpoint(grouped.agg(F.count("*").alias("trips")))
    undirected_window = Window.partitionBy(
        "region", "day_type", F.least(*CELL_PAIR), F.greatest(*CELL_PAIR)
    )
    return_trips = F.sum("trips").over(undirected_window) - F.when(
        _is_inter_cell_trip(), F.col("trips")
    ).otherwise(0)
    return (
        with_group_total(
            flows, ["region", "day_type", "origin_cell"], "trips", "departures"
        )
        .select(
            *flows.columns,
            (F.col("trips") / F.col("departures")).alias("origin_share"),
            return_trips.alias("return_trips"),
        )
        .withColumns(geohash_columns(cell_length, *CELL_PAIR))
    )


def find_busiest_routes(
    journeys: DataFrame, count: int = 10, cell_length: int = 6
) -> DataFrame:
    """Return each region's `count` busiest undirected routes between different cells, with their peak hour."""
    routes = checkpoint(
        _with_cells_and_hour(journeys, cell_length)
        .filter(_is_inter_cell_trip())
        .withColumns({"cell_a": F.least(*CELL_PAIR), "cell_b": F.greatest(*CELL_PAIR)})
        .groupBy("region", "cell_a", "cell_b", "hour_of_day")
        .count()
        .groupBy("region", "cell_a", "cell_b")
        .agg(
            F.sum("count").alias("trips"),
            most_common("hour_of_day", "count").alias("peak_hour"),
        )
    )
    # Spark also applies the row_number limit before the shuffle, so each task emits at most `count` rows per region.
    rank_window = Window.partitionBy("region").orderBy(
        F.desc("trips"), "cell_a", "cell_b"
    )
    return (
        routes.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= count)
        .join(routes.groupBy("region").agg(F.sum("trips").alias("total")), "region")
        .withColumns(
            geohash_columns(cell_length, "cell_a", "cell_b")
            | {"share": F.col("trips") / F.col("total")}
        )
        .select("region", "position", "cell_a", "cell_b", "trips", "peak_hour", "share")
    )


def compute_net_flows(journeys: DataFrame, cell_length: int = 6) -> DataFrame:
    """Compute arrivals minus departures per cell and hour of day, with a running total from midnight."""
    endpoints = F.stack(
        F.lit(2), "origin_cell", F.lit(False), "destination_cell", F.lit(True)
    )
    cell_window = Window.partitionBy("region", "cell").orderBy("hour_of_day")
    return (
        _with_cells_and_hour(journeys, cell_length)
        .select("region", "hour_of_day", endpoints.alias("cell", "arrives"))
        .groupBy("region", "cell", "hour_of_day")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .withColumn("net", F.col("arrivals") - F.col("departures"))
        .withColumn("running_net", F.sum("net").over(cell_window))
        .withColumns(geohash_columns(cell_length, "cell"))
    )


def find_commutes(
    journeys: DataFrame, min_weeks: int = 4, cell_length: int = 6
) -> DataFrame:
    """Find weekday routes travelled at the same hour in at least `min_weeks` weeks, with their longest streak."""
    group_cols = ["region", *CELL_PAIR, "hour_of_day"]
    # Gaps and islands: subtracting row_number weeks maps all consecutive weeks to the same date.
    streak_key = F.date_sub(
        "week",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy("week"))
        * DAYS_PER_WEEK,
    )
    return (
        _with_cells_and_hour(
            journeys.filter(~is_weekend("departure_time")), cell_length
        )
        .filter(_is_inter_cell_trip())
        .groupBy(*group_cols, week_start("departure_time").alias("week"))
        .count()
        .withColumn("streak", streak_key)
        .groupBy(*group_cols, "streak")
        .agg(
            F.sum("count").alias("trips"),
            F.count("*").alias("weeks"),
            F.min("week").alias("start"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("weeks").alias("active_weeks"),
            F.max("weeks").alias("longest_streak"),
            most_common("start", "weeks").alias("streak_start"),
        )
        .filter(F.col("active_weeks") >= min_weeks)
        .withColumns(geohash_columns(cell_length, *CELL_PAIR))
    )


def _with_cells_and_hour(journeys: DataFrame, cell_length: int) -> DataFrame:
    return with_cells(journeys, cell_length).withColumn(
        "hour_of_day", F.hour("departure_time")
    )


def _is_inter_cell_trip() -> Column:
    return F.col("origin_cell") != F.col("destination_cell")
