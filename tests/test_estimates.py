"""Estimates and samples must stay within their error bounds of the exact results."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import term
from tests.rows import bronze, trip
from tripflow.analytics import estimates, queries
from tripflow.functions.geohash import geohash_columns
from tripflow.functions.points import make_point
from tripflow.operators.trips import CELL_PAIR, journeys, with_cells


def test_approx_distinct_routes_within_error_bounds(spark, any_dir):
    rows = term(any_dir, "located").assign(route=lambda df: df.o7 + df.d7)
    rows["period"] = [[f"{month:%Y-%m}", "all"] for month in rows.departure_month]
    exact = (
        rows.explode("period")
        .groupby(["region", "period"])
        .route.agg(["size", "nunique"])
    )
    actual = (
        queries.approx_distinct_routes(spark, any_dir)
        .toPandas()
        .set_index(["region", "period"])
        .sort_index()
    )
    assert actual.trips.equals(exact["size"])
    assert (
        (actual.routes - exact["nunique"]).abs()
        <= np.maximum(0.05 * exact["nunique"], 2)
    ).all()


def test_approx_distance_quantiles_within_error_bounds(spark, any_dir):
    groups = (
        term(any_dir, "located")
        .fillna({"datasource": "none"})
        .groupby(["datasource", "departure_month"])
    )
    actual = queries.approx_distance_quantiles(spark, any_dir).fillna("none").collect()
    assert len(actual) == 4 * groups.ngroups
    for row in actual:
        lengths = sorted(groups.get_group((row.datasource, row.departure_month)).km)
        min_rank = max(math.floor((row.percentile - 0.5) * len(lengths) / 100), 1)
        max_rank = min(
            math.ceil((row.percentile + 0.5) * len(lengths) / 100), len(lengths)
        )
        assert row.trips == len(lengths)
        assert (
            lengths[min_rank - 1] - 1e-6
            <= row.length_km
            <= lengths[max_rank - 1] + 1e-6
        )


def assert_heavy_routes(actual, exact_counts):
    total = sum(exact_counts.values())
    routes = [(row.origin_cell, row.destination_cell) for row in actual]
    assert len(set(routes)) == len(actual) == min(50, len(exact_counts))
    ranked = sorted(
        actual, key=lambda row: (-row.trips, row.origin_cell, row.destination_cell)
    )
    assert [row.position for row in ranked] == list(range(1, len(actual) + 1))
    assert all(row.trips == exact_counts[route] for row, route in zip(actual, routes))
    max_omitted_count = max(
        (exact_counts[route] for route in exact_counts.keys() - routes), default=0
    )
    assert (
        max_omitted_count <= min(exact_counts[route] for route in routes) + total / 2500
    )


def test_approx_heavy_routes_within_error_bounds(spark, any_dir):
    exact_counts = term(any_dir, "located").groupby(["o5", "d5"]).size().to_dict()
    assert_heavy_routes(
        queries.approx_heavy_routes(spark, any_dir).collect(), exact_counts
    )


def test_heavy_routes_when_cardinality_exceeds_sketch_capacity(spark):
    route = F.when(F.col("id") % 4 == 0, F.col("id") % 28).otherwise(F.col("id"))
    endpoints = {
        "origin": make_point(route % 1000 / 10, F.lit(1.0)),
        "destination": make_point(route / 10_000, F.lit(2.0)),
    }
    trips_df = spark.range(300_000).withColumns(endpoints)
    cells = (
        with_cells(trips_df, 5)
        .withColumns(geohash_columns(5, *CELL_PAIR))
        .select(*CELL_PAIR)
        .toPandas()
    )
    assert_heavy_routes(
        estimates.estimate_top_routes(trips_df).collect(),
        cells.value_counts().to_dict(),
    )


def test_stratified_sample_preserves_strata_and_weights(spark, any_dir):
    trips = term(any_dir, "journeys")
    stratum_sizes = trips.groupby(["region", "hour_of_day"]).size()
    sample = (
        queries.stratified_trip_sample(spark, any_dir).toPandas().sort_values("row_id")
    )
    strata = sample.groupby(["region", "hour_of_day"])
    assert strata.size().equals(-(-stratum_sizes // 10))
    assert np.allclose(strata.weight.sum(), stratum_sizes)
    assert sample.draw_no.equals(strata.cumcount() + 1)
    assert sample.row_id.is_unique
    assert len(
        sample.merge(trips, on=["row_id", "region", "feed", "departure_time"])
    ) == len(sample)


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark):
    bronze_df = bronze(
        spark,
        *(trip(datetime(2024, 1, 1, 8) + timedelta(days=day)) for day in range(6000)),
    )
    sample = set(estimates.draw_stratified_sample(journeys(bronze_df)).collect())
    assert sample == set(
        estimates.draw_stratified_sample(journeys(bronze_df.repartition(7))).collect()
    )
    assert sum(row.weight for row in sample if row.row_id <= 3000) == pytest.approx(
        3000, rel=0.15
    )
