"""Validate models against brute-force references or by their accuracy on holdout data."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.brute_force import encode_geohash, term
from tests.rows import bronze, km, point, trip, values
from tripflow.models import queries
from tripflow.models.destinations import predict_holdout
from tripflow.models.forecast import backtest
from tripflow.models.outliers import score_outliers
from tripflow.models.stops import place_stops
from tripflow.operators.trips import journeys
from tripflow.sources.datasets import create_local_dataframe

DAILY_COUNTS_SCHEMA = "region string, trip_date date, trips bigint"


def rms(distances):
    return math.sqrt(np.mean(np.square(distances)))


def test_stops_report_exact_demand_and_reduce_rms_distance(spark, any_dir):
    actual = (
        queries.pickup_stop_placement(spark, any_dir).toPandas().sort_values("stop_no")
    )
    for region, trips in term(any_dir, "journeys").groupby("region"):
        centre = tuple(
            sorted(trips[axis])[(len(trips) - 1) // 2] for axis in ("o_lon", "o_lat")
        )
        origins = [
            origin
            for origin in zip(trips.o_lon, trips.o_lat)
            if km(origin, centre) <= 50
        ]
        region_stops = actual[actual.region == region]
        stops = list(zip(region_stops.lon, region_stops.lat))
        assert len(set(stops)) == len(stops) == (8 if len(set(origins)) >= 50 else 0)
        if stops:
            distances = np.array(
                [[km(origin, stop) for stop in stops] for origin in origins]
            )
            nearest_stop, min_distances = distances.argmin(axis=1), distances.min(
                axis=1
            )
            assert stops == sorted(stops)
            assert list(region_stops.origins) == list(
                np.bincount(nearest_stop, minlength=8)
            )
            assert list(region_stops.rms_km) == pytest.approx(
                [rms(min_distances[nearest_stop == n]) for n in range(8)], abs=1e-6
            )
            assert rms(min_distances) <= 0.6 * rms(
                [km(origin, centre) for origin in origins]
            )


def test_stops_are_distinct_for_near_identical_origins(spark):
    rows = [trip(origin_coord=f"POINT (7.5000000000{n:02} 45.0)") for n in range(60)]
    stops_df = place_stops(journeys(bronze(spark, *rows)))
    assert len(set(values(stops_df, "lon", "lat"))) == 8
    assert sum(values(stops_df, "origins")) == 60


def sum_squared_error(rows, column):
    return sum((row[column] - row.actual_trips) ** 2 for row in rows)


def test_forecast_covers_last_two_weeks_for_each_known_region(spark, any_dir):
    counts = Counter(
        term(any_dir, "journeys")[["region", "trip_date"]].itertuples(index=False)
    )
    holdout_start = max(day for _, day in counts) - timedelta(days=13)
    baseline_days = {
        holdout_start + timedelta(n): holdout_start + timedelta(n % 7 - 7)
        for n in range(14)
    }
    expected = [
        (region, day, counts[region, day], counts[region, baseline_day])
        for region in {region for region, day in counts if day < holdout_start}
        for day, baseline_day in baseline_days.items()
    ]
    rows = queries.daily_demand_forecast(spark, any_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(0 <= row.forecast_trips < math.inf for row in rows)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root, size):
    rows = queries.daily_demand_forecast(spark, str(data_root / size)).collect()
    assert sum_squared_error(rows, "forecast_trips") <= 0.85 * sum_squared_error(
        rows, "naive_trips"
    )


def test_forecast_fits_trend_weekends_and_holidays_without_holdout_leakage(spark):
    days = [date(2023, 12, 1) + timedelta(days=n) for n in range(405)]

    def simulate_demand(n, day):
        return int(
            (1000 + 2 * n)
            * (0.6 if day.weekday() > 4 else 1)
            * (0.4 if (day.month, day.day) == (1, 1) else 1)
        )

    counts = [("Alder", day, simulate_demand(n, day)) for n, day in enumerate(days)]
    rows = (
        backtest(create_local_dataframe(spark, counts, DAILY_COUNTS_SCHEMA))
        .orderBy("trip_date")
        .collect()
    )
    forecasts = [row.forecast_trips for row in rows]
    assert forecasts == pytest.approx([row.actual_trips for row in rows], rel=0.03)

    altered_counts = counts[:-14] + [("Alder", days[-1], 1)]
    rows = (
        backtest(create_local_dataframe(spark, altered_counts, DAILY_COUNTS_SCHEMA))
        .orderBy("trip_date")
        .collect()
    )
    assert [row.forecast_trips for row in rows] == pytest.approx(forecasts)


def test_forecast_uses_full_training_history(spark):
    def forecast_first_day(oldest_trips):
        counts = [
            ("Alder", date(2023, 1, 1) + timedelta(n), oldest_trips if n < 100 else 10)
            for n in range(560)
        ]
        return (
            backtest(create_local_dataframe(spark, counts, DAILY_COUNTS_SCHEMA))
            .orderBy("trip_date")
            .first()
            .forecast_trips
        )

    assert forecast_first_day(10) == pytest.approx(10) and forecast_first_day(
        1000
    ) != pytest.approx(10)


def test_destinations_are_predicted_for_holdout_journeys_in_known_regions(
    spark, any_dir
):
    trips = term(any_dir, "journeys")
    is_training = trips.departure_time < queries.TRAINING_END
    baseline = (
        trips[is_training]
        .groupby("region")
        .d6.agg(lambda cells: cells.mode().min())
        .rename("baseline")
    )
    expected = trips[~is_training].join(baseline, "region", "inner")
    rows = queries.destination_prediction(spark, any_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        zip(expected.row_id, expected.d6, expected.baseline)
    )
    assert {len(row.predicted_cell) for row in rows} == {6}


def test_predictions_outperform_most_frequent_destination_baseline(spark, sample_dir):
    rows = queries.destination_prediction(spark, sample_dir).toPandas()
    assert (rows.predicted_cell == rows.actual_cell).sum() >= 1.2 * (
        rows.baseline_cell == rows.actual_cell
    ).sum()


def test_predictions_use_time_of_day_without_target_leakage(spark):
    work = (7.8, 45.1)
    gym = (7.4, 44.9)
    unseen_destination = (9.0, 40.0)
    training_trips = [
        trip(datetime(2024, 5, day, hour), destination_coord=point(*destination))
        for day in range(1, 20)
        for hour, destination in [(8, work), (18, gym)]
    ]
    holdout_trips = [
        trip(datetime(2024, 6, 1, hour), destination_coord=point(*unseen_destination))
        for hour in (8, 18)
    ]
    predictions_df = predict_holdout(
        journeys(bronze(spark, *training_trips, *holdout_trips)), datetime(2024, 6, 1)
    ).orderBy("row_id")
    assert [row.predicted_cell for row in predictions_df.collect()] == [
        encode_geohash(work, 6)[0],
        encode_geohash(gym, 6)[0],
    ]


def test_gravity_model_decay_maximises_likelihood(spark, any_dir):
    fits = {
        row.region: row for row in queries.gravity_model_fit(spark, any_dir).collect()
    }
    assert fits
    for region, trips in term(any_dir, "journeys").query("km <= 50").groupby("region"):
        origins, destinations = (
            [
                encode_geohash(coord, 5)[1]
                for coord in zip(trips[f"{prefix}_lon"], trips[f"{prefix}_lat"])
            ]
            for prefix in "od"
        )
        departures, arrivals = Counter(origins), Counter(destinations)
        assert (region in fits) == (
            len(trips) >= 50 and min(len(departures), len(arrivals)) >= 3
        )
        if region in fits:
            total_km = sum(map(km, origins, destinations))
            decays = np.linspace(0, 5, 25_001)
            log_likelihood = -decays * total_km
            for origin, count in departures.items():
                normalisers = np.exp(
                    -np.outer(
                        decays, [km(origin, destination) for destination in arrivals]
                    )
                ) @ list(arrivals.values())
                log_likelihood -= count * np.log(normalisers)
            best_decays = decays[log_likelihood >= log_likelihood.max() - 1e-9]
            assert fits[region][1:3] == (
                len(trips),
                pytest.approx(total_km / len(trips)),
            )
            assert np.abs(best_decays - fits[region].decay).min() <= 0.001


def test_injected_outliers_are_flagged_with_expected_reason(spark):
    rng = random.Random(9)

    def make_inlier_trip():
        lon = rng.gauss(7.6, 0.03)
        lat = rng.gauss(45, 0.03)
        destination = point(rng.gauss(lon, 0.03), rng.gauss(lat, 0.03))
        return trip(
            datetime(2024, 5, 20, rng.randint(7, 19)),
            origin_coord=point(lon, lat),
            destination_coord=destination,
        )

    anomalies = [
        trip(origin_coord=point(45, 7.6), destination_coord=point(45.02, 7.6)),
        trip(destination_coord=point(12.5, 41.9)),
        trip(datetime(2024, 5, 20, 3), destination_coord=point(7.58, 44.99)),
    ]
    bronze_df = bronze(
        spark,
        *anomalies,
        *(make_inlier_trip() for _ in range(500)),
        trip(region="Lonely"),
        trip("?"),
    )
    swapped_coords, long_trip, night_trip, *inliers = (
        score_outliers(journeys(bronze_df)).orderBy("row_id").collect()
    )
    assert (
        swapped_coords.is_outlier
        and swapped_coords.reason.startswith("remote")
        and long_trip.is_outlier
    )
    assert (night_trip.reason, night_trip.is_outlier) == ("odd_hour", False)
    assert len(inliers) == 501 and not any(row.is_outlier for row in inliers)


def test_every_journey_has_finite_outlier_score(spark, any_dir):
    scores = queries.trip_outlier_scores(spark, any_dir).toPandas()
    assert sorted(scores.row_id) == sorted(term(any_dir, "journeys").row_id)
    assert np.isfinite(scores.score).all()
