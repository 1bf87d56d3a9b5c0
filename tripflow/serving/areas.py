"""Compute weekly trip averages for areas defined by a region and a bounding box."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.boxes import box_contains, box_literal, parse_box
from tripflow.functions.points import make_point
from tripflow.functions.times import DAYS_PER_WEEK, week_start
from tripflow.operators.box_counts import BoxCounter
from tripflow.operators.joins import lookup_join
from tripflow.operators.trips import with_columns_evaluated_once
from tripflow.sources.scratch import checkpoint
from tripflow.warehouse import Warehouse
from tripflow.warehouse.schemas import JOURNEY_ORIGINS


def parse_areas(requests: DataFrame) -> DataFrame:
    """Parse area requests into `area_id`, `region`, `box` and a `valid` flag."""
    parsed = with_columns_evaluated_once(requests, {"box": parse_box("bounding_box")})
    return parsed.select(
        "area_id",
        "region",
        "box",
        (F.isnotnull("region") & F.isnotnull("box")).alias("valid"),
    )


def compute_area_averages(journeys: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the average number of journeys starting in each area per week.

    The average covers every week from the region's first journey to its last. Duplicate requests are computed
    once and share the result. Invalid requests get null metrics.
    """
    areas = parse_areas(requests)
    origins = checkpoint(
        journeys.select("region", F.col("origin").alias("point"), "departure_time")
    )
    counts = (
        BoxCounter(areas.filter("valid"), ["region"])
        .count(origins)
        .select("area_id", "points")
    )
    week_spans = origins.groupBy("region").agg(
        _count_weeks_spanned("departure_time").alias("weeks")
    )
    joined = lookup_join(areas, week_spans, ["region"], "left").join(
        counts, "area_id", "left"
    )
    trips, weeks = (
        F.when(F.col("valid"), F.zeroifnull(name)) for name in ("points", "weeks")
    )
    return joined.select(
        "area_id",
        "valid",
        trips.alias("trips"),
        weeks.alias("weeks"),
        F.try_divide(trips, weeks).alias("weekly_avg"),
    )


def get_area_average(warehouse: Warehouse, region: str, box: str) -> DataFrame:
    """Return one row of `trips`, `weeks` and `weekly_avg` for an area, using the output of `load_journey_origins`.

    A malformed or inverted box raises `ValueError`. An unknown region yields zero trips and weeks and a null average.
    """
    is_inside = box_contains(box_literal(box), make_point("lon", "lat"))
    return (
        warehouse.read(JOURNEY_ORIGINS)
        .filter(F.col("region") == region)
        .agg(
            F.count_if(is_inside).alias("trips"),
            F.coalesce(_count_weeks_spanned("week_start"), F.lit(0)).alias("weeks"),
        )
        .withColumn("weekly_avg", F.try_divide("trips", "weeks"))
    )


def _count_weeks_spanned(time_col: str) -> Column:
    return (
        F.datediff(week_start(F.max(time_col)), week_start(F.min(time_col)))
        / DAYS_PER_WEEK
        + 1
    ).cast("long")
