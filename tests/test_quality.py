"""Tests for cleaning raw rows. The data quality issues are synthetic."""

import pytest

from tests.brute_force import term
from tests.jobs import counting_jobs, get_task_metrics
from tests.rows import FIELDS, bronze, trip, values
from tripflow.operators.joins import sparse_join
from tripflow.quality import queries
from tripflow.quality.cleaning import clean_rows, measure_cleaning_impact
from tripflow.quality.key_audit import count_dedup_errors
from tripflow.quality.repair import fix_swapped_coordinates
from tripflow.session import BROADCAST_ROWS


def at(hour, **overrides):
    return trip(f"2024-05-20 {hour:02}:15:00") | overrides


REPAIRABLE_ROWS = [
    at(1),
    at(2),
    at(3, region=" ÁLDER"),
    at(4, origin_coord="point(7,61 45,01)", datetime="20.05.2024 04:15:00"),
    at(
        5,
        region="alder",
        origin_coord="POINT(45.01 7.61)",
        destination_coord="POINT (45.05 7.72)",
    ),
    at(6, region=None),
]
UNREPAIRABLE_ROWS = [
    at(7, datetime="soon"),
    at(8, region=None, origin_coord="POINT (99 9)"),
    at(9, destination_coord=None),
]


def test_cleaning_fixes_repairable_rows_and_drops_none(spark):
    cleaned_df = clean_rows(bronze(spark, *REPAIRABLE_ROWS, *UNREPAIRABLE_ROWS))
    expected = [at(hour) for hour in range(1, 7)] + UNREPAIRABLE_ROWS
    assert cleaned_df.orderBy("row_id").select(FIELDS).collect() == [
        tuple(map(row.get, FIELDS)) for row in expected
    ]


def test_cleaning_normalizes_region_names_and_recovers_rejected_trips(spark):
    impact_df = measure_cleaning_impact(
        bronze(spark, *REPAIRABLE_ROWS, *UNREPAIRABLE_ROWS)
    )
    assert values(
        impact_df, "region", "delivered_trips", "cleaned_trips", "change"
    ) == [
        (" ÁLDER", 1, 0, -1),
        ("Alder", 2, 6, 4),
        ("alder", 1, 0, -1),
    ]


def test_cleaned_sample_has_more_trips_and_fewer_regions_than_silver(spark, sample_dir):
    weekly_pdf = queries.cleaned_weekly_stats(spark, sample_dir).toPandas()
    assert (
        len(term(sample_dir, "silver"))
        == weekly_pdf.delivered_trips.sum()
        < weekly_pdf.cleaned_trips.sum()
    )
    assert (
        weekly_pdf[weekly_pdf.cleaned_trips > 0].region.nunique()
        < weekly_pdf[weekly_pdf.delivered_trips > 0].region.nunique()
    )


def test_dedup_audit_counts_false_merges_and_missed_duplicates(spark):
    distant_trips = [at(8), at(8, origin_coord="POINT (7.61 45.2)")]
    cross_hour_duplicates = [
        trip("2024-05-20 10:59:59"),
        trip("2024-05-20 11:00:01", feed="app_usage"),
    ]
    assert count_dedup_errors(
        bronze(spark, *distant_trips, *cross_hour_duplicates, trip("?"))
    ).collect() == [("Alder", 3, 3, 1, 1)]


def test_exact_duplicates_within_feed_count_as_one_trip(spark):
    assert count_dedup_errors(bronze(spark, at(8), at(8), at(8))).collect() == [
        ("Alder", 1, 1, 0, 0)
    ]


def test_dedup_audit_limits_extra_shuffle_when_duplicates_exceed_broadcast_limit(
    spark, configure
):
    unique_trips = [trip(f"{year}-05-20 08:15:00") for year in range(1000, 7000)]
    cross_feed_duplicates = [
        row | {"feed": "app_usage"} for row in unique_trips[100:300]
    ]
    bronze_df = bronze(
        spark, *unique_trips, *unique_trips[:200], *cross_feed_duplicates
    )

    def count_shuffle_records():
        with counting_jobs(spark) as jobs:
            assert count_dedup_errors(bronze_df).collect() == [
                ("Alder", 6000, 6000, 0, 0)
            ]
        return sum(
            task.shuffleWriteMetrics().recordsWritten()
            for task in get_task_metrics(spark, jobs)
        )

    broadcast_baseline = count_shuffle_records()
    configure(BROADCAST_ROWS.key, 100)
    assert count_shuffle_records() < broadcast_baseline + len(unique_trips)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sparse_join_matches_standard_join(spark, configure, how):
    configure(BROADCAST_ROWS.key, 5)
    df = spark.range(900).selectExpr("id", "nullif(id % 300, 0) AS key")
    lookup_df = spark.range(60).selectExpr("nullif(id % 40, 0) AS key", "id AS label")
    actual_df = sparse_join(df, lookup_df, ["key"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert sorted(actual_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_valid_coordinates_are_not_swapped_for_rare_spellings_or_single_row_regions(
    spark,
):
    swapped_rows = [
        at(9, region=name, origin_coord="POINT (45.01 7.61)")
        for name in ("ALDER", "Lonely")
    ]
    repaired_df = fix_swapped_coordinates(
        bronze(spark, *swapped_rows, *(at(hour) for hour in range(5)))
    )
    assert values(
        repaired_df.where("row_id <= 2"), "region", "origin_coord", "destination_coord"
    ) == [
        ("ALDER", "POINT (7.61 45.01)", "POINT (7.72 45.05)"),
        ("Lonely", "POINT (45.01 7.61)", "POINT (7.72 45.05)"),
    ]
