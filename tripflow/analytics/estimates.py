"""Estimates from bounded-size sketches and weighted sampling, for when exact aggregation is too expensive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geohash import geohash_columns, grid_size
from tripflow.functions.points import distance_km
from tripflow.functions.times import month_start
from tripflow.kernels.frequent_items import summary
from tripflow.operators.joins import lookup_join
from tripflow.operators.ordered import exact_percentiles, top_n_rows, with_row_number
from tripflow.operators.trips import CELL_PAIR, with_cells
from tripflow.sources.scratch import checkpoint

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_REGISTER_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# With this many counters, a missed route's count exceeds a candidate's by less than 1/10,000 of all rows.
_MAX_COUNTERS = 10_000
# Sampling keys are 64-bit hashes, so this width gives 64 evenly filled buckets.
_HASH_BUCKET_WIDTH = 2.0**58


def build_route_sketches(located_trips: DataFrame, cell_length: int = 7) -> DataFrame:
    """Return the row count and a mergeable HyperLogLog `sketch` of distinct routes per region and month."""
    return (
        with_cells(located_trips, cell_length)
        .groupBy("region", month_start("departure_time").alias("departure_month"))
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*CELL_PAIR), _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate each region's distinct `routes` per month and for `all` time from `build_route_sketches` output."""
    month = F.substring(F.col("departure_month").cast("string"), 1, 7)
    return (
        sketches.withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("region", "period")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
        )
    )


def estimate_distance_percentiles(
    located_trips: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate trip distance percentiles per datasource and month."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        distance_km("origin", "destination"), fractions, _RANK_ACCURACY
    )
    return (
        located_trips.groupBy(
            "datasource", month_start("departure_time").alias("departure_month")
        )
        .agg(
            F.count("*").alias("trips"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("lengths"),
        )
        .select("*", F.explode("lengths").alias("percentile", "length_km"))
        .select("datasource", "departure_month", "percentile", "trips", "length_km")
    )


def estimate_top_routes(located_trips: DataFrame, count: int = 50) -> DataFrame:
    """Estimate the `count` busiest pairs of 5-character geohash cells without counting every route.

    Each task builds a fixed-size frequent-items sketch. A second pass counts the top candidates exactly.
    """
    cell_length = 5
    grid_columns, grid_rows = grid_size(cell_length)
    num_cells = grid_columns * grid_rows
    routes = with_cells(located_trips, cell_length).select(
        (F.col("origin_cell") * num_cells + F.col("destination_cell")).alias("item")
    )
    num_counters = max(_MAX_COUNTERS, count)
    sketches = routes.mapInPandas(
        partial(summary, counters=num_counters), "item long, count long"
    )
    candidates = (
        sketches.groupBy("item")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "item")
    )
    exact_counts = (
        routes.join(
            F.broadcast(checkpoint(candidates.limit(num_counters))), "item", "left_semi"
        )
        .groupBy("item")
        .count()
    )
    decoded_routes = exact_counts.select(
        F.expr(f"item div {num_cells}").alias("origin_cell"),
        (F.col("item") % num_cells).alias("destination_cell"),
        F.col("count").alias("trips"),
    )
    return top_n_rows(decoded_routes, [-F.col("trips"), *CELL_PAIR], count).withColumns(
        geohash_columns(cell_length, *CELL_PAIR)
    )


def draw_stratified_sample(
    journeys: DataFrame, percent: int = 10, seed: int = 0
) -> DataFrame:
    """Sample `percent` of the journeys per region and hour, rounding up, with weights that sum to each stratum's size.

    Each journey's sampling key (`lot`) is a hash of its id, unique per id, and the lowest keys are selected.
    The sample is therefore independent of row order, and only the sampled journeys are shuffled.
    """
    stratum_cols = ["region", "hour_of_day"]
    trip_cols = ["row_id", "feed", "departure_time"]
    derived_cols = {
        "hour_of_day": F.hour("departure_time"),
        "lot": F.xxhash64(F.lit(seed), "row_id"),
    }
    hashed_journeys = checkpoint(
        journeys.withColumns(derived_cols).select(*stratum_cols, *trip_cols, "lot")
    )
    thresholds = exact_percentiles(
        hashed_journeys, stratum_cols, "lot", {"last_lot": percent}, _HASH_BUCKET_WIDTH
    )
    strata = (
        hashed_journeys.groupBy(*stratum_cols).count().join(thresholds, stratum_cols)
    )
    sampled = lookup_join(hashed_journeys, strata, stratum_cols).where(
        F.col("lot") <= F.col("last_lot")
    )
    return with_row_number(sampled, stratum_cols, ["row_id"]).select(
        *stratum_cols,
        F.col("position").alias("draw_no"),
        *trip_cols,
        (F.col("count") / F.col("group_total")).alias("weight"),
    )
