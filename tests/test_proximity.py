"""Check proximity matching on dense clusters of near-duplicates against a brute-force pairwise comparison."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.rows import bronze, km, point, trip, values
from tripflow.analytics.linkage import (
    SAME_TRIP_RULE,
    match_across_feeds,
    compute_pooling_potential,
    cluster_trips,
)
from tripflow.feeds import FEEDS
from tripflow.functions.points import make_point
from tripflow.functions.times import from_epoch_seconds
from tripflow.operators.proximity import ProximityRule, TripProximityIndex
from tripflow.operators.trips import located_rows

MIDNIGHT = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def crowds(spark):
    """Dense and sparse trip clusters at the year boundary, some separated by roughly the distance threshold."""
    rng = random.Random(13)

    def make_jittered_trip(lon, lat, jitter):
        coords = {
            f"{endpoint}_coord": point(
                lon + rng.uniform(-jitter, jitter),
                endpoint_lat + rng.uniform(-jitter, jitter),
            )
            for endpoint, endpoint_lat in [("origin", lat), ("destination", lat + 0.1)]
        }
        departure_time = MIDNIGHT + timedelta(seconds=rng.choice([-60, 0, 60, 61]))
        return trip(departure_time, feed=rng.choice(FEEDS).name, **coords)

    centres = [
        (0, 0.01, 0.0002),
        (0.00135, 0.01, 0.0002),
        (0.0027, 0.01, 0),
        (7, 45, 0.002),
        (9, 45, 0.00001),
    ]
    rows = [make_jittered_trip(*centre) for centre in centres for _ in range(60)]
    # Two buckets where only one trip from each is within the distance threshold of the other.
    for feed, lons in [
        ("cell_phone", (20.00002, 20.0003)),
        ("app_usage", (20.0016, 20.0019)),
    ]:
        rows += [trip(MIDNIGHT, feed=feed, origin_coord=point(lon, 0)) for lon in lons]
    return located_rows(bronze(spark, *rows))


def brute_force_neighbours(located_df, rule):
    rows = located_df.collect()

    def is_neighbour(row, other):
        return (
            row.row_id != other.row_id
            and (row.feed == other.feed) == rule.same_feed
            and abs((row.departure_time - other.departure_time).total_seconds())
            <= rule.seconds
            and max(
                km(row.origin, other.origin), km(row.destination, other.destination)
            )
            <= rule.km
        )

    return {row: [other for other in rows if is_neighbour(row, other)] for row in rows}


def test_cross_feed_matches_equal_brute_force(crowds, either_method):
    expected = []
    for row, neighbours in brute_force_neighbours(crowds, SAME_TRIP_RULE).items():
        candidates = [
            ((other.departure_time - row.departure_time).total_seconds(), other)
            for other in neighbours
        ]
        if candidates:
            offset, best_match = min(
                candidates,
                key=lambda candidate: (abs(candidate[0]), candidate[1].row_id),
            )
            expected.append(
                (
                    row.row_id,
                    len(neighbours),
                    best_match.row_id,
                    best_match.feed,
                    offset,
                )
            )
    assert sorted(match_across_feeds(crowds).collect()) == sorted(expected)


def test_same_feed_neighbour_counts_equal_brute_force(crowds):
    rule = ProximityRule(seconds=60, km=0.15, same_feed=True)
    expected = [
        (row.row_id, len(neighbours))
        for row, neighbours in brute_force_neighbours(crowds, rule).items()
    ]
    assert values(
        TripProximityIndex(crowds, rule).partners(), "row_id", "partners"
    ) == sorted(expected)


def test_clusters_include_transitive_matches_across_expanded_buckets(crowds):
    neighbours_by_row = brute_force_neighbours(crowds, SAME_TRIP_RULE)
    cluster_by_row_id = {row.row_id: {row.row_id} for row in neighbours_by_row}
    for row, neighbours in neighbours_by_row.items():
        merged = cluster_by_row_id[row.row_id].union(
            *(cluster_by_row_id[other.row_id] for other in neighbours)
        )
        cluster_by_row_id.update(dict.fromkeys(merged, merged))
    expected = [
        (row_id, min(cluster), len(cluster))
        for row_id, cluster in sorted(cluster_by_row_id.items())
    ]
    assert (
        values(cluster_trips(crowds), "row_id", "cluster_id", "cluster_rows")
        == expected
    )


def test_dense_cluster_with_billions_of_pairs_is_counted_from_aggregates(spark):
    num_rows, id_col = 150_000, F.col("id")
    trips_df = spark.range(num_rows).select(
        id_col.alias("row_id"),
        F.lit("Alder").alias("region"),
        F.get(F.lit([feed.name for feed in FEEDS]), (id_col % 3).cast("int")).alias(
            "feed"
        ),
        from_epoch_seconds(id_col % 50).alias("departure_time"),
        make_point(7 + id_col / num_rows * 0.0004, F.lit(45.0)).alias("origin"),
        make_point(F.lit(7.1), 45 + id_col % 997 * 3e-7).alias("destination"),
    )
    assert match_across_feeds(trips_df).groupBy("matches").count().collect() == [
        (num_rows * 2 // 3, num_rows)
    ]
    assert values(compute_pooling_potential(trips_df), "trips", "partners") == [
        (num_rows, num_rows * (num_rows // 3 - 1))
    ]
