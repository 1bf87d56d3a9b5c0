import random
from datetime import datetime, timedelta
from itertools import combinations, permutations

import pytest

from tests.brute_force import max_matching_size, term
from tests.jobs import counting_jobs, get_task_metrics
from tests.rows import bronze, km, point, trip, values
from tripflow.network import queries
from tripflow.network.fleet import PAIRS_PER_TASK, compute_min_shifts
from tripflow.network.rides import match_shared_rides
from tripflow.network.zones import OUTSIDE_ZONE, build_service_zones, build_zone_tiles
from tripflow.operators.matching import EDGES_PER_NODE, EDGES_PER_TASK
from tripflow.operators.tiles import MAX_UNTILED_ROWS
from tripflow.operators.trips import journeys
from tripflow.sources.datasets import read_bronze

MORNING = datetime(2024, 5, 20, 8)


def is_feasible_successor(a, b):
    gap_s = (b.departure_time - a.departure_time).total_seconds()
    idle_s = gap_s - a.km / 25 * 3600
    return (
        gap_s > 0
        and km((a.d_lon, a.d_lat), (b.o_lon, b.o_lat)) / 25 * 3600 <= idle_s <= 900
    )


def brute_force_shifts(data_dir):
    expected = []
    for region_day, trips in term(data_dir, "journeys").groupby(
        ["region", "trip_date"]
    ):
        pairs = permutations(trips.itertuples(), 2) if len(trips) > 1 else []
        matching_size = max_matching_size(
            (a.row_id, b.row_id) for a, b in pairs if is_feasible_successor(a, b)
        )
        expected.append((*region_day, len(trips), len(trips) - matching_size))
    assert any(shifts < trips for *_, trips, shifts in expected)
    return expected


def test_fleet_size_matches_brute_force(spark, any_dir):
    assert sorted(
        queries.minimum_fleet_size(spark, any_dir).collect()
    ) == brute_force_shifts(any_dir)


def test_fleet_size_matches_brute_force_on_high_volume_code_paths(
    spark, awkward_dir, configure
):
    configure(MAX_UNTILED_ROWS.key, 2)
    configure(EDGES_PER_NODE.key, 2)
    assert sorted(
        queries.minimum_fleet_size(spark, awkward_dir).collect()
    ) == brute_force_shifts(awkward_dir)


def test_day_exceeding_task_edge_limit_is_solved_in_under_100_jobs(spark, configure):
    rng = random.Random(2)

    def sample_point():
        return point(7 + rng.random() / 4, 45 + rng.random() / 5)

    departures = [
        MORNING + timedelta(seconds=rng.randrange(50_000)) for _ in range(2000)
    ]
    rows = [
        trip(departure, origin_coord=sample_point(), destination_coord=sample_point())
        for departure in departures
    ]
    journeys_df = journeys(bronze(spark, *rows))
    expected = compute_min_shifts(journeys_df).collect()
    configure(EDGES_PER_TASK.key, 1500)
    with counting_jobs(spark) as jobs:
        assert compute_min_shifts(journeys_df).collect() == expected
    assert len(jobs) < 100


def make_dense_trips(num_trips, **overrides):
    """Generate short trips in a two-hour window, so that trips have many feasible successors."""
    rng = random.Random(num_trips)

    def sample_point():
        return point(7 + rng.random() / 40, 45 + rng.random() / 50)

    departures = [
        MORNING + timedelta(seconds=rng.randrange(7200)) for _ in range(num_trips)
    ]
    return [
        trip(
            departure,
            origin_coord=sample_point(),
            destination_coord=sample_point(),
            **overrides,
        )
        for departure in departures
    ]


def test_dense_day_shuffles_journeys_but_not_successor_pairs(spark):
    journeys_df = journeys(bronze(spark, *make_dense_trips(1000)))
    with counting_jobs(spark) as jobs:
        assert compute_min_shifts(journeys_df).collect()[0].trips == 1000
    assert (
        sum(
            task.shuffleWriteMetrics().recordsWritten()
            for task in get_task_metrics(spark, jobs)
        )
        < 3 * 1000
    )


def test_single_task_and_distributed_fleet_sizes_match(spark, configure):
    journeys_df = journeys(
        bronze(
            spark,
            *make_dense_trips(200, region="Busy"),
            *make_dense_trips(40, region="Quiet"),
        )
    )
    default_edges_per_node = EDGES_PER_NODE.of(spark)
    configure(EDGES_PER_NODE.key, 1)
    single_task_result = sorted(compute_min_shifts(journeys_df).collect())
    configure(EDGES_PER_NODE.key, default_edges_per_node)
    configure(PAIRS_PER_TASK.key, 1000)
    configure(MAX_UNTILED_ROWS.key, 2)
    assert sorted(compute_min_shifts(journeys_df).collect()) == single_task_result


def test_shift_ends_after_fifteen_idle_minutes_or_at_midnight(spark):
    cases = {
        "Patient": (MORNING, 900),
        "Gone": (MORNING, 901),
        "Night": (datetime(2024, 5, 20, 23, 59), 120),
    }
    rows = [
        trip(
            departure,
            region=region,
            origin_coord=point(7, 45),
            destination_coord=point(7, 45),
        )
        for region, (start, gap_s) in cases.items()
        for departure in (start, start + timedelta(seconds=gap_s))
    ]
    shifts = values(
        compute_min_shifts(journeys(bronze(spark, *rows))), "region", "shifts"
    )
    assert shifts == [("Gone", 2), ("Night", 1), ("Night", 1), ("Patient", 1)]


def brute_force_rides(trips):
    candidate_pairs = []
    for (region, _), group in trips.sort_values(["departure_time", "row_id"]).groupby(
        ["region", "feed"]
    ):
        for a, b in combinations(group.itertuples(), 2):
            if (gap_s := (b.departure_time - a.departure_time).total_seconds()) <= 600:
                (a_origin, a_dest), (b_origin, b_dest) = (
                    ((t.o_lon, t.o_lat), (t.d_lon, t.d_lat)) for t in (a, b)
                )
                shared_km = (
                    km(a_origin, b_origin)
                    + min(km(b_origin, a_dest), b.km)
                    + km(a_dest, b_dest)
                )
                if max(km(a_origin, b_origin), km(a_dest, b_dest)) <= 0.5:
                    candidate_pairs.append(
                        (
                            a.row_id,
                            b.row_id,
                            region,
                            gap_s,
                            round(1000 * (a.km + b.km - shared_km)),
                        )
                    )
    rides, matched_ids = [], set()
    for pair in sorted(candidate_pairs, key=lambda pair: (-pair[-1], pair)):
        if pair[-1] > 0 and matched_ids.isdisjoint(pair[:2]):
            rides.append(pair)
            matched_ids.update(pair[:2])
    return sorted(rides)


def test_shared_rides_match_brute_force(spark, any_dir):
    expected = brute_force_rides(term(any_dir, "journeys"))
    assert (
        expected
        and sorted(queries.shared_ride_assignment(spark, any_dir).collect()) == expected
    )


def test_chain_of_conflicting_rides_is_matched_greedily_by_savings(spark):
    # Each trip can only be pooled with adjacent trips, and later pairs save more distance.
    rows = [
        trip(
            MORNING + timedelta(minutes=10 * n),
            destination_coord=point(8 + n / 500, 45.01),
        )
        for n in range(15)
    ]
    rides = values(
        match_shared_rides(journeys(bronze(spark, *rows))),
        "first_row_id",
        "second_row_id",
        "gap_s",
    )
    assert rides == [(first_id, first_id + 1, 600) for first_id in range(2, 15, 2)]


def test_zones_recover_four_districts_across_antimeridian(spark):
    rng = random.Random(5)
    districts = [(lon, lat) for lon in (179.94, -179.94) for lat in (-16.0, -16.1)]

    def sample_point(district):
        return point(*(centre + rng.uniform(-0.02, 0.02) for centre in district))

    rows = [
        trip(
            origin_coord=sample_point(district),
            destination_coord=sample_point(
                district if trip_index % 10 else districts[index - 1]
            ),
        )
        for index, district in enumerate(districts)
        for trip_index in range(45)
    ]
    zones_df = build_service_zones(
        journeys(bronze(spark, *rows, trip(), trip(origin_coord="?")))
    )
    assert values(zones_df, "zone", "trips", "internal_trips") == [
        (OUTSIDE_ZONE, 1, 0)
    ] + [(n, 45, 40) for n in (1, 2, 3, 4)]


@pytest.mark.parametrize("count", [3, 5])
def test_zones_recover_districts_of_varying_count_and_shape(spark, count):
    rng = random.Random(count)
    # The first district is L-shaped and wraps around the second.
    districts = [
        [(0, 0), (0, 1), (0, 2), (1, 2), (2, 2)],
        *([(2 * index, 0)] for index in range(1, count)),
    ]

    def sample_point(district):
        column, row = rng.choice(district)
        return point(7 + (column + rng.random()) / 25, 45 + (row + rng.random()) / 25)

    rows = [
        trip(
            origin_coord=sample_point(district),
            destination_coord=sample_point(
                district if trip_index % 10 else districts[index - 1]
            ),
        )
        for index, district in enumerate(districts)
        for trip_index in range(300)
    ]
    zones_df = build_service_zones(journeys(bronze(spark, *rows)))
    # A tile with no departures and a single cross-district arrival may be assigned to either district.
    expected = [(zone + 1, 300, pytest.approx(270, abs=1)) for zone in range(count)]
    assert values(zones_df, "zone", "trips", "internal_trips") == expected


def test_large_region_is_fully_covered_with_one_zone_per_town(spark):
    rng = random.Random(1)

    def sample_point(town):
        return point(town % 5 + rng.random() / 20, 40 + town // 5 + rng.random() / 20)

    rows = [
        trip(origin_coord=sample_point(town), destination_coord=sample_point(town))
        for town in range(20)
        for _ in range(60)
    ]
    assert (
        values(build_service_zones(journeys(bronze(spark, *rows))), "internal_trips")
        == [60] * 20
    )


def test_zone_boundary_has_single_cell_resolution_in_region_with_many_cells(spark):
    rng = random.Random(2)
    districts = [
        [
            (column, row)
            for column in range(first_column, first_column + 15)
            for row in range(24)
        ]
        for first_column in (0, 15)
    ]

    def get_cell_centre(column, row):
        return point(
            (640 + column + 0.5) * 360 / 2**15, (8192 + row + 0.5) * 180 / 2**15
        )

    rows = [
        trip(
            origin_coord=get_cell_centre(*origin_cell),
            destination_coord=get_cell_centre(*destination_cell),
        )
        for cells in districts
        for origin_cell in cells
        for destination_cell in rng.sample(cells, 6)
    ]
    zones_df = build_service_zones(journeys(bronze(spark, *rows)))
    assert (
        values(zones_df, "tiles", "trips", "internal_trips") == [(360, 2160, 2160)] * 2
    )


def test_zones_are_disjoint_balanced_and_self_contained(spark, sample_dir):
    trips = term(sample_dir, "journeys")
    actual = queries.mobility_zones(spark, sample_dir).toPandas()
    tiles = build_zone_tiles(journeys(read_bronze(spark, sample_dir))).toPandas()
    assert actual.groupby("region").trips.sum().equals(trips.groupby("region").size())
    assert actual.zone.max() > 1

    trip_tiles = trips.merge(tiles, on="region")
    origin_zones, destination_zones = (
        trip_tiles[
            trip_tiles[f"{prefix}_lat"].between(
                trip_tiles.min_lat, trip_tiles.max_lat, "left"
            )
            & trip_tiles[f"{prefix}_lon"].between(
                trip_tiles.min_lon, trip_tiles.max_lon, "left"
            )
        ][["row_id", "region", "zone"]]
        for prefix in "od"
    )
    zones = actual[actual.zone != OUTSIDE_ZONE].set_index(["region", "zone"])
    assert (
        origin_zones.row_id.is_unique
        and origin_zones.groupby(["region", "zone"]).size().to_dict()
        == zones.trips.to_dict()
    )
    internal_counts = (
        origin_zones.merge(destination_zones).groupby(["region", "zone"]).size()
    )
    assert (
        internal_counts.to_dict()
        == zones.internal_trips[zones.internal_trips > 0].to_dict()
    )
    for _, region_zones in zones.groupby("region"):
        assert len(region_zones) == 1 or (
            region_zones.internal_share.min() > 0.5
            and region_zones.trips.min() >= 0.5 * region_zones.trips.max()
        )
