"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.rows import bronze, trip
from tripflow import Run
from tripflow.operators.joins import lookup_join
from tripflow.operators.regions import region_bounding_boxes
from tripflow.operators.trips import journeys, silver_trips
from tripflow.plans.gold import recount_weeks
from tripflow.plans.silver import load_silver
from tripflow.serving.queries import region_week_lookup
from tripflow.serving.status import get_latest_status
from tripflow.session import BROADCAST_BYTES, BROADCAST_ROWS
from tripflow.sources.datasets import read_bronze, read_log_events
from tripflow.warehouse.schemas import SILVER_TRIPS


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


def select_first_trip(silver_df):
    return silver_df.filter(F.col("row_id") == 1).withColumn("adjustment", F.lit(0))


def test_deduplication_uses_partial_aggregation_and_single_shuffle(
    spark, sample_dir, plan_of
):
    bronze_df = read_bronze(spark, sample_dir)
    for deduplicated_df in (silver_trips(bronze_df, "region"), journeys(bronze_df)):
        plan = plan_of(deduplicated_df)
        assert plan.count("hashpartitioning") == 1
        assert "partial_min" in plan and "Python" not in plan


def test_region_bounding_boxes_prunes_columns_and_pushes_down_feed_filter(
    spark, sample_dir, plan_of
):
    plan = plan_of(region_bounding_boxes(read_bronze(spark, sample_dir)))
    assert get_scanned_columns(plan) == {"feed", "region", "origin_coord"}
    assert "EqualTo(feed,cell_phone)" in plan


def test_lookup_prunes_year_partitions_and_pushes_region_filter_to_both_tables(
    spark, sample_dir, plan_of
):
    plan = plan_of(region_week_lookup(spark, sample_dir, "Alder", 21, 2024))
    assert re.search(r"PartitionFilters: .*year#\d+ = 2024", plan)
    assert plan.count("EqualTo(region,Alder)") == 2


def test_recount_scans_only_month_partitions_of_changed_weeks(
    spark, warehouse, plan_of
):
    load_silver(
        Run(warehouse),
        bronze(spark, trip("2024-05-31 08:00:00"), trip("2024-09-10 08:00:00")),
    )
    silver_df = warehouse.read(SILVER_TRIPS)
    plan = plan_of(
        recount_weeks(Run(warehouse), silver_df, select_first_trip(silver_df)).rows
    )
    assert re.search(
        r"PartitionFilters: \[departure_month#\d+ IN \(2024-05-01,2024-06-01\)\]", plan
    )


def test_recount_filters_out_unchanged_regions_and_weeks_before_shuffle(
    spark, warehouse, plan_of
):
    load_silver(
        Run(warehouse),
        bronze(spark, trip(), trip(region="Birch"), trip("2024-05-06 08:00:00")),
    )
    silver_df = warehouse.read(SILVER_TRIPS)
    weekly_df = recount_weeks(
        Run(warehouse), silver_df, select_first_trip(silver_df)
    ).rows
    assert "BroadcastHashJoin LeftSemi" in plan_of(weekly_df)
    assert weekly_df.select("region", "week_number").collect() == [("Alder", 21)]


def test_latest_status_aggregates_only_steps_for_requested_table(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        get_latest_status(read_log_events(spark, sample_dir), "gold.events_fact")
    )
    assert (
        "EqualTo(table_name,gold.events_fact)" in plan
        and "BroadcastHashJoin LeftSemi" in plan
    )


@pytest.mark.parametrize(
    ("limit", "value", "is_broadcast"),
    [
        (BROADCAST_ROWS, 10, True),
        (BROADCAST_ROWS, 9, False),
        (BROADCAST_BYTES, 10_000, False),
    ],
)
def test_lookup_join_broadcasts_only_within_row_and_byte_limits(
    spark, configure, plan_of, limit, value, is_broadcast
):
    configure(limit.key, value)
    lookup_df = spark.range(10).withColumn(
        "details", F.struct(F.repeat(F.lit("x"), 1000).alias("text"))
    )
    assert (
        "BroadcastHashJoin" in plan_of(lookup_join(spark.range(100), lookup_df, ["id"]))
    ) == is_broadcast
