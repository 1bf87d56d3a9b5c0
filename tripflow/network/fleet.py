"""The minimum fleet problem (Vazifeh et al., 2018): serve a day's trips in the fewest shifts."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.points import EARTH_RADIUS_KM, TRIP_ENDS, distance_km
from tripflow.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    as_date,
    epoch_seconds,
)
from tripflow.kernels.augmenting_paths import find_matched_left_nodes
from tripflow.kernels.successions import SuccessorGraph
from tripflow.operators.joins import lookup_join
from tripflow.operators.matching import EDGES_PER_NODE, EDGES_PER_TASK, maximum_matching
from tripflow.operators.tiles import proximity_join
from tripflow.session import ROWS_PER_TASK, SHUFFLE_PARTITIONS, Threshold
from tripflow.sources.scratch import checkpoint, snapshot

PAIRS_PER_TASK = Threshold("spark.tripflow.pairsPerTask", 500_000_000)

_REGION_DAY_KEY = ["region", "trip_date"]
_BUCKETS_PER_TASK = 8


def compute_min_shifts(
    journeys: DataFrame, speed_kmh: float = 25, max_wait_seconds: int = 900
) -> DataFrame:
    """Compute the minimum number of shifts (chains of journeys one vehicle can drive) per region and day.

    Every journey that is assigned a successor saves one shift, so the result is the number of journeys
    minus the size of a maximum matching between journeys and their feasible successors.

    Successor edges grow quadratically with a day's journeys, so they are built in the task that matches them, and
    only the journeys are shuffled. Days too large for one task fall back to a distributed join and matching.
    """
    spark = journeys.sparkSession
    second_of_day = F.pmod(epoch_seconds("departure_time"), F.lit(SECONDS_PER_DAY))
    dated_journeys = journeys.withColumns(
        {"trip_date": as_date("departure_time"), "second": second_of_day}
    )
    trips = snapshot(
        dated_journeys.select(
            *_REGION_DAY_KEY, "row_id", "second", "origin", "destination"
        )
    )
    min_buckets = max(
        1, math.ceil(trips.count * EDGES_PER_NODE.of(spark) / ROWS_PER_TASK.of(spark))
    )
    oversized_days = snapshot(_find_oversized_days(trips.rows, max_wait_seconds))
    if not oversized_days.count:
        return _count_shifts_within_tasks(
            trips.rows, min_buckets, speed_kmh, max_wait_seconds
        )
    small_day_trips, large_day_trips = (
        lookup_join(trips.rows, oversized_days, _REGION_DAY_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    large_day_shifts = _count_shifts_across_tasks(
        checkpoint(large_day_trips), speed_kmh, max_wait_seconds
    )
    return _count_shifts_within_tasks(
        small_day_trips, min_buckets, speed_kmh, max_wait_seconds
    ).unionByName(large_day_shifts)


def _find_oversized_days(trips: DataFrame, max_wait: int) -> DataFrame:
    """Find region-days over the per-task limit on edges or on candidate pairs (estimated from hourly counts)."""
    spark, count = trips.sparkSession, F.col("count")
    hourly_counts = trips.groupBy(
        *_REGION_DAY_KEY, F.floor(F.col("second") / SECONDS_PER_HOUR)
    ).count()
    too_many_edges = F.sum(count) * EDGES_PER_NODE.of(spark) > EDGES_PER_TASK.of(spark)
    too_many_pairs = F.sum(count) * F.max(count) * (
        max_wait / SECONDS_PER_HOUR
    ) > PAIRS_PER_TASK.of(spark)
    return (
        hourly_counts.groupBy(*_REGION_DAY_KEY)
        .agg((too_many_edges | too_many_pairs).alias("over"))
        .where("over")
        .select(_REGION_DAY_KEY)
    )


def _count_shifts_within_tasks(
    trips: DataFrame, min_buckets: int, speed_kmh: float, max_wait: int
) -> DataFrame:
    """Hash region-days into at least `min_buckets` buckets, and match them in batches whose edges fit one task."""
    spark = trips.sparkSession
    edges_per_node = EDGES_PER_NODE.of(spark)
    rows_per_task = ROWS_PER_TASK.of(spark)
    seconds_per_radian = EARTH_RADIUS_KM / speed_kmh * SECONDS_PER_HOUR

    def count_bucket_shifts(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.assign(
            day=pdf.groupby(_REGION_DAY_KEY, sort=False, dropna=False).ngroup()
        ).sort_values(["day", "second"])
        day_ids = pdf["day"].to_numpy()
        trip_counts = np.bincount(day_ids)
        matched_nodes = [
            find_matched_left_nodes(
                batch["day"].to_numpy(),
                SuccessorGraph(batch, seconds_per_radian, max_wait).few_per_node,
                edges_per_node,
            )
            for _, batch in pdf.groupby(
                (trip_counts.cumsum() * edges_per_node // rows_per_task)[day_ids]
            )
        ]
        match_counts = np.bincount(
            day_ids[np.concatenate(matched_nodes)], minlength=trip_counts.size
        )
        return pdf.drop_duplicates("day")[_REGION_DAY_KEY].assign(
            trips=trip_counts, shifts=trip_counts - match_counts
        )

    num_tasks = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
        math.ceil(min_buckets / _BUCKETS_PER_TASK),
    )
    bucketed = trips.select(
        F.pmod(
            F.xxhash64(*_REGION_DAY_KEY),
            F.lit(num_tasks * math.ceil(min_buckets / num_tasks)),
        )
        .cast("int")
        .alias("pack"),
        *_REGION_DAY_KEY,
        "second",
        _free_at(speed_kmh),
        *(
            F.col(end)[axis].alias(f"{end}_{axis}")
            for end in TRIP_ENDS
            for axis in ("lon", "lat")
        ),
    )
    schema = trips.select(
        *_REGION_DAY_KEY,
        *(F.lit(None).cast("long").alias(name) for name in ("trips", "shifts")),
    ).schema
    return (
        bucketed.repartitionById(num_tasks, "pack")
        .groupBy("pack")
        .applyInPandas(count_bucket_shifts, schema)
    )


def _count_shifts_across_tasks(
    trips: DataFrame, speed_kmh: float, max_wait: int
) -> DataFrame:
    matching = maximum_matching(_build_successor_edges(trips, speed_kmh, max_wait))
    return (
        trips.join(matching, F.col("row_id") == F.col("left"), "left")
        .groupBy(*_REGION_DAY_KEY)
        .agg(F.count("*").alias("trips"), F.count_if(F.isnull("left")).alias("shifts"))
    )


def _driving_seconds(start: str, end: str, speed_kmh: float) -> Column:
    return distance_km(start, end) / speed_kmh * SECONDS_PER_HOUR


def _free_at(speed_kmh: float) -> Column:
    return (
        F.col("second") + _driving_seconds("origin", "destination", speed_kmh)
    ).alias("free_at")


def _build_successor_edges(
    trips: DataFrame, speed_kmh: float, max_wait: int
) -> DataFrame:
    """Link each journey (`left`) to the pickups its vehicle can reach in time, within `max_wait` of drop-off."""
    radius_km = speed_kmh * max_wait / SECONDS_PER_HOUR
    free_at = F.col("free_at")
    vehicles = trips.select(
        *_REGION_DAY_KEY,
        F.col("row_id").alias("left"),
        F.col("second").alias("left_at"),
        _free_at(speed_kmh),
        "destination",
    ).withColumn(
        "slot",
        F.explode(
            F.sequence(F.floor(free_at / max_wait), F.floor(free_at / max_wait + 1))
        ),
    )
    pickup_slot = F.floor(F.col("second") / max_wait).alias("slot")
    pickups = trips.select(
        *_REGION_DAY_KEY,
        pickup_slot,
        F.col("row_id").alias("right"),
        "second",
        "origin",
    )
    candidates = proximity_join(
        pickups,
        vehicles,
        ["slot", *_REGION_DAY_KEY],
        {"origin": "destination"},
        radius_km,
        tile_km=radius_km,
    )
    feasible = candidates.where(
        (F.col("second") > F.col("left_at"))
        & F.col("second").between(free_at, free_at + max_wait)
        & (
            free_at + _driving_seconds("destination", "origin", speed_kmh)
            <= F.col("second")
        )
    )
    # A hash collision puts two region-days in one graph, which is harmless because they share no journeys.
    return feasible.select(
        F.xxhash64(*_REGION_DAY_KEY).alias("graph"),
        "left",
        "right",
        F.col("second").alias("cost"),
    )
