"""Greedily pair journeys into shared rides, in descending order of distance saved."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.analytics.linkage import SHARED_RIDE_RULE
from tripflow.functions.points import TRIP_ENDS, distance_km, within_km
from tripflow.functions.times import epoch_seconds
from tripflow.kernels.greedy_pairs import certain_pairs
from tripflow.operators.keyed import filter_new_keys
from tripflow.operators.proximity import ProximityRule
from tripflow.operators.tiles import proximity_join
from tripflow.sources.scratch import checkpoint, save

# Time block length as a multiple of the maximum wait. After a half-block shift, every pair that
# crossed a block boundary falls within one block.
_WAITS_PER_BLOCK = 6
_TILE_RADII = 6
_RIDE_COLUMNS = ["first", "second", "region", "gap_s", "saved_m"]


def match_shared_rides(
    journeys: DataFrame, rule: ProximityRule = SHARED_RIDE_RULE
) -> DataFrame:
    """Greedily match journeys within each feed, selecting a pair unless either journey is in a ride that saves more.

    Ties are broken by the lowest ids. Each time block resolves all pairs that do not depend on another block,
    however long the chain of conflicting pairs. Unresolved pairs are retried in shifted blocks until none remain.
    """
    pairs = save(_find_pairs_with_savings(journeys, rule))
    ride_batches = []
    for iteration in count():
        ride_batches.append(
            save(
                _match_within_blocks(
                    pairs,
                    _WAITS_PER_BLOCK * max(rule.seconds, 1),
                    shift=iteration % 2 / 2,
                )
            )
        )
        matched_ids = ride_batches[-1].select(F.explode(F.array("first", "second")))
        for id_col in ("first", "second"):
            pairs = filter_new_keys(pairs, matched_ids.toDF(id_col), [id_col])
        pairs = save(pairs)
        if pairs.isEmpty():
            return reduce(DataFrame.union, ride_batches).toDF(
                "first_row_id", "second_row_id", *_RIDE_COLUMNS[2:]
            )


def _find_pairs_with_savings(journeys: DataFrame, rule: ProximityRule) -> DataFrame:
    """Find pairs of nearby journeys whose shared route is shorter than their separate routes combined."""
    slot_seconds = max(rule.seconds, 1)
    join_keys = ["slot", "region", "feed"]
    trip = F.struct(epoch_seconds("departure_time").alias("at"), "row_id", *TRIP_ENDS)
    trips = checkpoint(journeys.select("region", "feed", trip.alias("trip")))
    slot = F.floor(F.col("trip.at") / slot_seconds)
    candidates = proximity_join(
        trips.withColumn("slot", slot).withColumnRenamed("trip", "b"),
        trips.withColumn("slot", F.explode(F.array(slot, slot + 1))).withColumnRenamed(
            "trip", "a"
        ),
        join_keys,
        points={f"b.{end}": f"a.{end}" for end in TRIP_ENDS},
        radius_km=rule.km,
        tile_km=_TILE_RADII * rule.km,
    )
    gap = F.col("b.at") - F.col("a.at")
    in_time_window = gap.between(0, rule.seconds) & (
        (gap > 0) | (F.col("a.row_id") < F.col("b.row_id"))
    )
    origins_near, destinations_near = (
        within_km(f"a.{end}", f"b.{end}", rule.km) for end in TRIP_ENDS
    )
    separate_km = distance_km("a.origin", "a.destination") + distance_km(
        "b.origin", "b.destination"
    )
    first_dropoff_km = F.least(
        distance_km("b.origin", "a.destination"),
        distance_km("b.origin", "b.destination"),
    )
    shared_km = (
        distance_km("a.origin", "b.origin")
        + first_dropoff_km
        + distance_km("a.destination", "b.destination")
    )
    saved_m = F.round((separate_km - shared_km) * 1000).cast("long")
    nearby_pairs = candidates.filter(in_time_window & origins_near & destinations_near)
    pairs = nearby_pairs.select(
        "a.row_id", "b.row_id", "region", gap, saved_m, "feed", "a.at"
    )
    return pairs.toDF(*_RIDE_COLUMNS, "feed", "at").filter(F.col("saved_m") > 0)


def _match_within_blocks(
    pairs: DataFrame, block_seconds: int, shift: float
) -> DataFrame:
    """Match each block's pairs in one task, largest saving first. Pairs crossing a boundary go to both blocks."""
    start_period, end_period = (
        F.floor(time / block_seconds + shift)
        for time in (F.col("at"), F.col("at") + F.col("gap_s"))
    )
    block_pairs = pairs.withColumn(
        "period", F.explode(F.sequence(start_period, end_period))
    ).select(
        *_RIDE_COLUMNS,
        F.xxhash64("region", "feed", "period").alias("block"),
        (start_period == end_period).alias("inner"),
    )
    sorted_pairs = block_pairs.repartition("block").sortWithinPartitions(
        "block", F.desc("saved_m"), "first", "second"
    )
    return sorted_pairs.mapInArrow(certain_pairs, sorted_pairs.schema).select(
        _RIDE_COLUMNS
    )
