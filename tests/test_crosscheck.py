"""Cross-check each query against its reference SQL, where available."""

import pytest

from tests.compare import assert_matches_sql
from tripflow.cli import discover_queries
from tripflow.crosscheck import has_sql, load_query_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if has_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Queries that select an execution strategy based on input size or use range partitioning.
SIZE_AWARE_QUERIES = [
    "area_weekly_average",
    "car_free_zone_impact",
    "cross_feed_matches",
    "delivery_lateness",
    "delivery_rollback",
    "failure_streak_alerts",
    "intercity_flows",
    "missing_region_fill",
    "peak_demand_window",
    "ride_pooling_potential",
    "robust_region_boxes",
    "same_trip_clusters",
    "slow_step_alerts",
    "stats_as_of_request",
    "stats_requests_answer",
]


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, load_query_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", SIZE_AWARE_QUERIES)
def test_matches_sql_with_large_input_strategies(
    spark, awkward_dir, cluster_methods, name
):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_estimates(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
