"""Check ties, nulls and boundary cases in the trip and request reports against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from tests.brute_force import encode_geohash
from tests.rows import bronze, places, point, table, trip, values
from tripflow.analytics import demand, flows, geography
from tripflow.analytics.disclosure import publish_flows
from tripflow.analytics.intercity import count_flows_between_places
from tripflow.network.balancing import balance_od_matrix
from tripflow.network.hotspots import find_hotspots
from tripflow.operators.trips import journeys, located_rows
from tripflow.plans.gold import compute_weekly_counts
from tripflow.serving.closures import compute_closure_impact
from tripflow.serving.misses import classify_unanswered_requests

MONDAY = datetime(2024, 12, 16, 8)
# Locations on the same meridian, 0.1 degrees apart. Their geohash cells sort in the same order.
LOCATIONS = {name: (7.0, 45.01 + i / 10) for i, name in enumerate("ABCDE")}
LOCATION_SPACING_KM = 11.119492664


def cell(name, precision=6):
    return encode_geohash(LOCATIONS[name], precision)[0]


def make_route_trip(route, seconds=0, **time_offset):
    coords = {
        "origin_coord": point(*LOCATIONS[route[0]]),
        "destination_coord": point(*LOCATIONS[route[1]]),
    }
    return trip(MONDAY + timedelta(seconds=seconds, **time_offset), **coords)


def make_route_trips(routes):
    return [
        make_route_trip(route, seconds) for seconds, route in enumerate(routes.split())
    ]


@pytest.fixture
def made(spark):
    return lambda *rows: journeys(bronze(spark, *rows))


def test_weekly_series_fills_gaps_and_uses_iso_year(made):
    series_df = demand.build_weekly_series(
        made(
            make_route_trip("AB"),
            make_route_trip("AB", weeks=2),
            make_route_trip("AB", days=20),
            make_route_trip("AB", weeks=3),
        )
    )
    assert values(
        series_df, "iso_year", "week_number", "total_trips", "growth", "moving_avg"
    ) == [
        (2024, 51, 1, None, 1.0),
        (2024, 52, 0, -1.0, 0.5),
        (2025, 1, 2, None, 1.0),
        (2025, 2, 1, -0.5, 1.0),
    ]


def test_peak_window_is_end_exclusive_and_breaks_ties_by_earliest_start(made):
    trips_df = made(
        make_route_trip("AB"),
        make_route_trip("AB"),
        make_route_trip("BA", 3599),
        make_route_trip("AB", 3600),
        make_route_trip("AB", 7200),
    )
    assert values(
        demand.find_peak_windows(trips_df), "window_start", "peak_trips", "origin_cells"
    ) == [(MONDAY, 2, 2)]


def test_daily_anomaly_requires_deviation_above_five_times_spread(made):
    counts = [1] * 8 + [6, 7]
    trips_df = made(
        *(
            make_route_trip("AB", n, weeks=week)
            for week, count in enumerate(counts)
            for n in range(count)
        )
    )
    assert values(
        demand.detect_daily_anomalies(trips_df),
        "trips",
        "expected",
        "spread",
        "direction",
    ) == [(7, 1.0, 0.0, "high")]


def test_lift_is_null_for_hours_without_trips_in_any_region(made):
    profile_df = demand.build_hour_of_week_profile(
        made(
            make_route_trip("AB"), make_route_trip("AB", hours=1) | {"region": "Birch"}
        )
    ).filter("region = 'Alder'")
    assert profile_df.count() == 168
    active_hours_df = profile_df.filter("lift IS NOT NULL")
    assert values(active_hours_df, "iso_weekday", "hour_of_day", "share", "lift") == [
        (1, 8, 1.0, 2.0),
        (1, 9, 0.0, 0.0),
    ]


def test_busiest_routes_ignore_direction_and_break_ties_by_cell_and_hour(made):
    trips_df = made(
        make_route_trip("AB", hours=2),
        make_route_trip("BA"),
        make_route_trip("CB"),
        make_route_trip("BC"),
        make_route_trip("AA"),
        make_route_trip("CD"),
    )
    assert values(
        flows.find_busiest_routes(trips_df, count=2),
        "position",
        "cell_a",
        "cell_b",
        "peak_hour",
        "share",
    ) == [
        (1, cell("A"), cell("B"), 8, 0.4),
        (2, cell("B"), cell("C"), 8, 0.4),
    ]


def test_flow_matrix_counts_return_trips_per_day_type(made):
    matrix_df = flows.build_flow_matrix(
        made(*make_route_trips("AA AB AB AB"), make_route_trip("BA", days=5))
    )
    assert values(matrix_df, "day_type", "trips", "origin_share", "return_trips") == [
        ("weekday", 1, 0.25, 1),
        ("weekday", 3, 0.75, 0),
        ("weekend", 1, 1.0, 0),
    ]


def test_same_cell_trip_counts_as_departure_and_arrival(made):
    net_flows_df = flows.compute_net_flows(
        made(*make_route_trips("AA AB"), make_route_trip("BA", hours=3))
    ).filter(f"cell = '{cell('A')}'")
    assert values(
        net_flows_df, "hour_of_day", "departures", "arrivals", "running_net"
    ) == [(8, 2, 1, -1), (11, 0, 1, 0)]


def test_commutes_exclude_weekends_and_report_earliest_longest_streak(made):
    recurring_trips = [make_route_trip("AB", weeks=week) for week in (1, 2, 4, 5)]
    trips_df = made(
        *recurring_trips,
        make_route_trip("AB", weeks=3, days=5),
        *(make_route_trip("BA", weeks=week) for week in range(3)),
    )
    assert values(
        flows.find_commutes(trips_df), "trips", "longest_streak", "streak_start"
    ) == [(4, 2, date(2024, 12, 23))]


def test_trimmed_bounding_box_uses_exact_percentiles_and_inclusive_bounds(spark):
    located_df = located_rows(
        bronze(
            spark,
            make_route_trip("AE"),
            make_route_trip("BE"),
            *[make_route_trip("CD")] * 98,
        )
    )
    assert values(
        geography.compute_trimmed_bounding_boxes(located_df),
        "points",
        "min_lat",
        "max_lat",
        "outside_points",
    ) == [(200, 45.11, 45.31, 3)]


def test_distance_summary_includes_zero_length_trips_and_does_not_interpolate(made):
    (row,) = geography.summarize_distances(
        made(*make_route_trips("AA AB AC AE"))
    ).collect()
    assert row[1:] == pytest.approx(
        (
            4,
            1,
            0,
            7 * LOCATION_SPACING_KM,
            1.75 * LOCATION_SPACING_KM,
            LOCATION_SPACING_KM,
            4 * LOCATION_SPACING_KM,
        )
    )


def test_endpoints_map_to_nearest_place_in_range_and_break_ties_by_lowest_id(
    spark, made
):
    towns = [("South", 45.01), ("Twin", 45.01), ("Middle", 45.11), ("Unplaced", None)]
    places_df = places(
        spark,
        *({"region": name, "latitude": lat, "longitude": 7.0} for name, lat in towns),
    )
    flows_df = count_flows_between_places(
        made(*make_route_trips("AB AD BC AE")), places_df
    )
    assert values(flows_df, "origin_name", "destination_name", "trips", "mean_km") == [
        ("South", "Middle", 2, pytest.approx(2 * LOCATION_SPACING_KM))
    ]


def test_hotspot_merges_diagonal_cells_across_equator_and_antimeridian(made):
    origins = (
        [(179.9999, 0.0001)] * 3
        + [(-179.9999, -0.0001)] * 3
        + [(179.9999, -0.0001)] * 2
    )
    trips_df = made(
        *(
            make_route_trip("AB", seconds) | {"origin_coord": point(*origin)}
            for seconds, origin in enumerate(origins)
        )
    )
    min_cell = encode_geohash(origins[3], 7)[0]
    assert values(
        find_hotspots(trips_df), "hotspot", "cells", "trips", "peak_cell", "share"
    ) == [(min_cell, 2, 6, min_cell, 0.75)]


def test_balancing_matches_arrival_totals_without_adding_od_pairs(spark):
    observed_trips = [
        row | {"feed": "car_navigation"} for row in make_route_trips("AB AC")
    ]
    matrix_df = balance_od_matrix(
        located_rows(bronze(spark, *observed_trips, *make_route_trips("AB DB DE")))
    )
    assert values(
        matrix_df, "destination_cell", "observed_trips", "balanced_trips"
    ) == [
        (cell("B", 5), 1, pytest.approx(3)),
        (cell("C", 5), 1, pytest.approx(1)),
    ]


def test_flows_below_five_trips_are_generalized_or_suppressed(spark, made, tmp_path):
    trips_df = made(
        *make_route_trips("AB " * 5 + "BA " * 4),
        *(make_route_trip("AC", hours=hour) for hour in range(5)),
    )
    published_df = publish_flows(
        trips_df, str(tmp_path / "release"), str(tmp_path / "record")
    )
    assert values(published_df, "level", "origin_cell", "hour_of_day", "trips") == [
        (1, cell("A"), 8, 5),
        (3, cell("A", 5), None, 5),
    ]
    assert spark.read.parquet(str(tmp_path / "record")).collect() == [(4,)]


def test_closure_impact_counts_trips_by_intersection_type_and_ignores_point_contact(
    spark, made
):
    boxes = ["45.11,6,45.21,7", "45.15,6,45.15,8", "0,0,90,90", "0,0,1,1", "bad"]
    requests_df = table(
        spark,
        "area_requests",
        [{"region": "Alder", "bounding_box": box} for box in boxes],
    )
    impact_df = compute_closure_impact(
        made(*make_route_trips("BB BD AB AE DE")), requests_df
    )
    assert values(impact_df, *impact_df.columns) == [
        (1, 1, 1, 1, 1, pytest.approx(2 * LOCATION_SPACING_KM)),
        (2, 0, 0, 0, 0, 0),
        (3, 5, 0, 0, 0, pytest.approx(8 * LOCATION_SPACING_KM)),
        (4, 0, 0, 0, 0, 0),
    ]


def test_unanswered_requests_are_classified_by_cause(spark, made):
    cases = [
        ("Alder", 53, 2024, "impossible_week", None),
        ("Alder", 53, 2020, "no_trips", None),
        # The first days of 2021 fall in ISO week 53.
        ("Alder", 53, 2021, "no_trips", None),
        ("Alder", 1, 0, "impossible_week", None),
        ("Alder", None, 2024, "incomplete", None),
        (" ÁLDER", 51, 2024, "misspelt_region", "Alder"),
        ("Alde", 51, 2024, "misspelt_region", "Alder"),
        ("Older", 51, 2024, "misspelt_region", "Alder"),
        ("Olden", 51, 2024, "unknown_region", None),
    ]
    requests = [
        dict(zip(("region", "week", "year"), case))
        for case in [*cases, ("Alder", 51, 2024)]
    ]
    unanswered_df = classify_unanswered_requests(
        compute_weekly_counts(made(make_route_trip("AB"))),
        table(spark, "stats_requests", requests),
    )
    assert [
        row[1:] for row in values(unanswered_df, "request_id", "cause", "suggestion")
    ] == [case[3:] for case in cases]
