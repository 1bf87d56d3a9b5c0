import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.brute_force import term
from tests.faults import SimulatedCrash, crash_on_call
from tests.rows import HEADER, bronze, write_feed_file, line, places, trip, values
from tripflow import Run, Warehouse, refresh
from tripflow.functions.times import OPTIONAL_TIME_PATTERNS
from tripflow.plans.bindings import BY_NAME
from tripflow.plans.compaction import APPENDED_TABLES, compact, describe_file_layout
from tripflow.plans.ingest import import_bronze
from tripflow.plans.origins import load_journey_origins
from tripflow.plans.queries import silver_compaction
from tripflow.plans.refresh import build_layers, build_trip_tables
from tripflow.plans.release import reprocess_rejects, build_reprocessing_report
from tripflow.plans.rollback import rollback_deliveries
from tripflow.plans.silver import load_silver
from tripflow.quality.reconciliation import reconcile_layers
from tripflow.serving.areas import get_area_average
from tripflow.serving.stats import get_region_week_stats, read_region_weeks
from tripflow.serving.status import get_latest_status
from tripflow.warehouse.run_log import require_success
from tripflow.warehouse.schemas import (
    BRONZE_BY_NAME,
    LOG_EVENTS,
    REJECTED_TRIPS,
    SILVER_TRIPS,
    TRIP_FACT,
    WEEKLY_STATS,
)
from tripflow.warehouse.table import Table

JUNE, JULY, AUGUST = (datetime(2024, month, 1) for month in (6, 7, 8))


@pytest.fixture
def run_refresh(spark, warehouse, landing, archive):
    return lambda **options: refresh(
        warehouse, str(landing), str(archive), places(spark), **options
    )


def get_step_outcomes(steps):
    return [(step.status, step.records_inserted) for step in steps]


def test_silver_deduplicates_by_longitude_prefix_and_departure_hour(spark, warehouse):
    bronze_df = bronze(
        spark,
        trip("2024-05-20 08:00:00", feed="app_usage"),
        trip("2024-05-20 08:10:00", extracted_at=JULY),
        trip("2024-05-20 08:59:59", origin_coord="POINT (7.69 12.0)"),
        trip("2024-05-20 08:30:00"),
        trip("2024-05-20 08:30:00", origin_coord="POINT (7.70 45.01)"),
        trip("2024-05-20 09:00:00", feed="app_usage"),
        trip("2024-05-21 08:00:00"),
    )
    assert [
        step.records_inserted for step in load_silver(Run(warehouse), bronze_df)
    ] == [3, 0, 1]
    assert values(warehouse.read(SILVER_TRIPS), "row_id") == [3, 5, 6, 7]


def test_reload_preserves_existing_trips_and_does_not_duplicate_rejects(
    spark, warehouse
):
    initial_rows = [trip(feed="app_usage"), trip("not a time"), trip(region=None)]
    load_silver(Run(warehouse, JUNE), bronze(spark, *initial_rows))
    assert (
        get_step_outcomes(
            load_silver(Run(warehouse, JULY), bronze(spark, *initial_rows, trip()))
        )
        == [("success", 0)] * 3
    )
    assert values(warehouse.read(SILVER_TRIPS), "feed", "inserted_at") == [
        ("app_usage", JUNE)
    ]
    assert values(warehouse.read(REJECTED_TRIPS), "reason") == [
        "bad_time",
        "missing_region",
    ]


def test_strict_mode_fails_only_malformed_feed_and_does_not_advance_watermark(
    spark, warehouse
):
    bronze_df = bronze(
        spark,
        trip(),
        trip("soon"),
        trip(feed="car_navigation"),
        trip(None, feed="app_usage"),
    )
    steps = load_silver(Run(warehouse), bronze_df, strict=True, past_mark=True)
    assert get_step_outcomes(steps) == [("fail", 0), ("success", 1), ("success", 0)]
    assert values(warehouse.read(SILVER_TRIPS), "feed") == ["car_navigation"]
    assert warehouse.mark(SILVER_TRIPS.name) is None


def test_strict_mode_fails_dimension_load_on_malformed_cell_phone_origin(
    spark, warehouse, run_refresh
):
    import_bronze(
        warehouse,
        bronze(
            spark,
            trip(),
            trip(origin_coord=None),
            trip(origin_coord="?", feed="app_usage"),
        ),
    )
    assert run_refresh(strict=True)[-1].status == "success"
    import_bronze(warehouse, bronze(spark, trip(origin_coord="POINT(1 2)", row_id=9)))
    assert [
        step.table_name for step in run_refresh(strict=True) if step.status == "fail"
    ] == ["gold.geolocation_dim"]


def test_rows_loaded_by_column_name_reach_gold_and_can_be_rolled_back(
    spark, warehouse, landing, run_refresh
):
    for hour, run_time in enumerate([JUNE, JULY]):
        write_feed_file(
            landing / f"{hour}/cell_phone_trips.csv",
            "4," + line(hour),
            header="party_size," + HEADER,
        )
        run_refresh(clock=run_time, binding=BY_NAME)
    assert values(read_region_weeks(warehouse), "total_trips", "country") == [
        (2, "Northland")
    ]
    rollback_deliveries(Run(warehouse), bronze(spark, trip(extracted_at=JULY)))
    assert values(read_region_weeks(warehouse), "total_trips") == [1]
    assert values(warehouse.read(BRONZE_BY_NAME), "extracted_at", "party_size") == [
        (JUNE, "4")
    ]


def test_corrupt_bronze_table_fails_only_its_feed(spark, warehouse, tmp_path):
    import_bronze(warehouse, bronze(spark, trip(), trip(feed="app_usage")))
    (partition_dir,) = tmp_path.glob("warehouse/bronze/cell_phone_data/load_id=*")
    (partition_dir / "part-damaged.parquet").write_text("deliberately not Parquet")
    steps = load_silver(Run(warehouse), warehouse.bronze())
    assert get_step_outcomes(steps) == [("fail", 0), ("success", 0), ("success", 1)]


@pytest.mark.parametrize("incremental", [False, True])
def test_refresh_handles_extreme_dates(spark, warehouse, run_refresh, incremental):
    timestamps = [
        datetime.min,
        datetime(1582, 10, 10),
        datetime(9999, 12, 31, 23, 59, 59),
    ]
    for run_time in (JUNE, JULY):
        import_bronze(
            warehouse,
            bronze(spark, *(trip(ts, extracted_at=run_time) for ts in timestamps)),
        )
        require_success(*run_refresh(clock=run_time, incremental=incremental))
    assert values(warehouse.read(SILVER_TRIPS), "departure_time") == timestamps
    assert values(warehouse.read(WEEKLY_STATS), "year", "total_trips") == [
        (1, 1),
        (1582, 1),
        (9999, 1),
    ]


def test_refresh_logs_every_step_and_is_idempotent(warehouse, landing, run_refresh):
    assert get_latest_status(warehouse.read(LOG_EVENTS)).isEmpty()
    for filename in ("cell_phone_trips.csv", "navigation_trips.csv", "app_logs.csv"):
        write_feed_file(landing / filename, *(line(hour) for hour in range(14)))
    initial_steps = run_refresh()
    rerun_steps = run_refresh()

    assert [step.records_inserted for step in initial_steps] == [
        14,
        14,
        14,
        14,
        0,
        0,
        1,
        14,
        1,
    ]
    assert [
        (step.table_name, step.source_file, step.records_inserted)
        for step in rerun_steps
    ] == [
        ("silver.trips_events", "Step: bronze.cell_phone_data", 0),
        ("silver.trips_events", "Step: bronze.car_navigation_data", 0),
        ("silver.trips_events", "Step: bronze.app_usage_data", 0),
        ("gold.weekly_region_stats_fact", "silver.trips_events", 1),
        ("gold.events_fact", "silver.trips_events", 0),
        ("gold.geolocation_dim", "bronze.cell_phone_data", 1),
    ]
    assert values(warehouse.ingestion_logs(), "status") == ["success"] * 15
    assert get_region_week_stats(warehouse, "Alder", 21, 2024).collect() == [
        ("Alder", "Northland", 2.0, "45.01,7.61,45.01,7.61")
    ]
    assert get_region_week_stats(warehouse, "alder", 21, 2024).isEmpty()
    assert json.loads(
        get_latest_status(warehouse.read(LOG_EVENTS)).first().document
    ) == {
        "last_event": "success",
        "table": "gold.weekly_region_stats_fact",
        "last_execution_on": str(rerun_steps[3].execution_end),
    }


@pytest.mark.parametrize("incremental", [False, True])
def test_failed_step_leaves_table_unchanged_and_next_run_recovers(
    warehouse, landing, run_refresh, incremental
):
    write_feed_file(landing / "1/cell_phone_trips.csv", line(1))
    run_refresh(incremental=incremental)
    write_feed_file(landing / "2/cell_phone_trips.csv", line(2))
    with crash_on_call(Table, "replace", error=OSError):
        steps = run_refresh(incremental=incremental)
    assert [step.table_name for step in steps if step.status == "fail"] == [
        WEEKLY_STATS.name
    ]
    assert (
        values(warehouse.read(WEEKLY_STATS), "total_trips"),
        warehouse.read(TRIP_FACT).count(),
    ) == ([1], 2)
    assert values(reconcile_layers(warehouse, warehouse.bronze()), "balanced") == [
        False
    ]

    run_refresh(incremental=incremental)
    assert values(warehouse.read(WEEKLY_STATS), "total_trips") == [2]
    assert values(reconcile_layers(warehouse, warehouse.bronze()), "balanced") == [True]


def test_incremental_refresh_updates_only_changed_rows_and_partitions(
    spark, warehouse, run_refresh
):
    import_bronze(warehouse, bronze(spark, trip(), trip("2024-01-01 10:00:00")))
    run_refresh(clock=JUNE, incremental=True)
    may_partition_files = (
        warehouse.table(SILVER_TRIPS).read([date(2024, 5, 1)]).inputFiles()
    )
    new_trip = trip(
        "2024-12-31 10:00:00", extracted_at=JULY, origin_coord="POINT (7.9 44.0)"
    )
    import_bronze(warehouse, bronze(spark, trip(extracted_at=JULY), new_trip))
    run_refresh(clock=JULY, incremental=True)

    assert (
        get_step_outcomes(run_refresh(clock=AUGUST, incremental=True))
        == [("success", 0)] * 6
    )
    weekly_stats = values(
        warehouse.read(WEEKLY_STATS),
        "week_number",
        "total_trips",
        "inserted_at",
        "last_updated",
    )
    assert weekly_stats == [(1, 2, JUNE, JULY), (21, 1, JUNE, JUNE)]
    assert set(values(read_region_weeks(warehouse), "bounding_box")) == {
        "44.0,7.61,45.01,7.9"
    }
    assert (
        warehouse.table(SILVER_TRIPS).read([date(2024, 5, 1)]).inputFiles()
        == may_partition_files
    )


def test_incremental_refresh_does_not_read_old_files(
    warehouse, landing, run_refresh, tmp_path
):
    write_feed_file(landing / "1/cell_phone_trips.csv", line())
    run_refresh(incremental=True)
    for layer in ("bronze", "silver"):
        for old_file in (tmp_path / "warehouse" / layer).rglob("*.parquet"):
            old_file.write_text("deliberately not Parquet")

    write_feed_file(
        landing / "2/cell_phone_trips.csv", line().replace("2024-05", "2024-09")
    )
    assert get_step_outcomes(run_refresh(incremental=True)) == [
        ("success", count) for count in (1, 1, 0, 0, 1, 1, 1)
    ]
    assert "fail" in {step.status for step in run_refresh()}


def test_incremental_refresh_processes_loads_with_equal_or_older_timestamps(
    spark, warehouse, landing, run_refresh
):
    for hour in (1, 2):
        write_feed_file(landing / f"{hour}/cell_phone_trips.csv", line(hour))
        run_refresh(clock=JULY, incremental=True)
    import_bronze(
        warehouse,
        bronze(
            spark, trip(extracted_at=JUNE, origin_coord="POINT (7.9 44.0)", row_id=-1)
        ),
    )
    run_refresh(clock=JUNE, incremental=True)
    assert (
        warehouse.read(SILVER_TRIPS).count() == warehouse.read(TRIP_FACT).count() == 3
    )
    assert values(read_region_weeks(warehouse), "total_trips", "bounding_box") == [
        (3, "44.0,7.61,45.01,7.9")
    ]


def test_silver_load_reads_input_once(spark, warehouse):
    load_silver(Run(warehouse), bronze(spark, trip(), trip("never")))
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda text: rows_read.add(1) or text).asNondeterministic()
    bronze_df = bronze(
        spark, trip("2024-05-21 08:00:00"), trip(), trip("soon")
    ).withColumn("datetime", counting_udf("datetime"))
    assert get_step_outcomes(load_silver(Run(warehouse), bronze_df))[0] == (
        "success",
        1,
    )
    assert rows_read.value == 3


@pytest.mark.parametrize("failing_write", [1, 2])
def test_logged_counts_are_correct_after_transient_write_failure(
    spark, warehouse, failing_write
):
    with crash_on_call(Table, "insert_absent", failing_write, error=OSError):
        steps = load_silver(
            Run(warehouse),
            bronze(spark, trip(), trip("2024-05-21 08:00:00"), trip("never")),
        )
    assert get_step_outcomes(steps) == [("success", 2), ("success", 0), ("success", 0)]
    assert (
        warehouse.read(SILVER_TRIPS).count(),
        warehouse.read(REJECTED_TRIPS).count(),
    ) == (2, 1)


def test_optional_timestamp_formats_are_parsed_only_when_enabled(
    spark, warehouse, tmp_path
):
    raw_timestamps = [
        "2024-05-20 08:15:00.250",
        "2024-05-20T09:15",
        "2024-05-21",
        "2024-05-21 00:30:00",
    ]
    bronze_df = bronze(
        spark,
        *map(
            trip,
            [
                *raw_timestamps,
                "2024-05-22 08:15:00.1234567",
                "2024-05-22 08",
                "2024-02-30",
            ],
        ),
    )
    default_warehouse = Warehouse(spark, str(tmp_path / "plain"))
    load_silver(Run(default_warehouse), bronze_df)
    assert values(default_warehouse.read(SILVER_TRIPS), "row_id") == [4]
    load_silver(Run(warehouse), bronze_df, time_forms=OPTIONAL_TIME_PATTERNS)
    departures = [
        datetime(2024, 5, 20, 8, 15, 0, 250_000),
        datetime(2024, 5, 20, 9, 15),
        datetime(2024, 5, 21),
    ]
    assert values(warehouse.read(SILVER_TRIPS), "departure_time") == departures
    assert values(warehouse.read(REJECTED_TRIPS), "row_id") == [5, 6, 7]


def test_area_average_is_served_from_persisted_origins(spark, warehouse):
    outside_trip = trip(
        "2024-06-03 08:00:00", origin_coord="POINT (7.6 45.01)", extracted_at=JULY
    )
    for rows in ([trip()], [trip(extracted_at=JULY), outside_trip]):
        import_bronze(warehouse, bronze(spark, *rows))
        require_success(load_journey_origins(Run(warehouse)))
    reopened_warehouse = Warehouse(spark, warehouse.root)
    box = "45.01, 7.61, 46, 8"
    assert get_area_average(reopened_warehouse, "Alder", box).collect() == [
        (1, 3, 1 / 3)
    ]
    assert get_area_average(reopened_warehouse, "Nowhere", box).collect() == [
        (0, 0, None)
    ]
    for invalid_box in ("1,2,3", "46,7,45,8", "a,b,c,d"):
        with pytest.raises(ValueError, match="box"):
            get_area_average(reopened_warehouse, "Alder", invalid_box)
    rollback_deliveries(Run(warehouse), bronze(spark, outside_trip))
    assert get_area_average(warehouse, "Alder", box).collect() == [(1, 1, 1.0)]


def test_repaired_rejects_are_reprocessed_once_and_not_rejected_again(spark, warehouse):
    bronze_df = bronze(
        spark,
        trip(),
        trip(region=None),
        trip("20.05.2024 09:15:00"),
        trip("?", origin_coord="point(7 45)"),
    )
    build_trip_tables(Run(warehouse), bronze_df)
    assert (
        get_step_outcomes(reprocess_rejects(Run(warehouse), bronze_df))
        == [("success", 1)] * 3
    )
    load_silver(Run(warehouse), bronze_df)
    assert (
        get_step_outcomes(reprocess_rejects(Run(warehouse), bronze_df))
        == [("success", 0)] * 3
    )
    assert values(warehouse.read(REJECTED_TRIPS), "row_id", "origin_coord") == [
        (4, "point(7 45)")
    ]
    report = values(
        build_reprocessing_report(warehouse, bronze_df),
        "row_id",
        "region",
        "outcome",
        "week_trips",
    )
    assert report == [
        (2, "Alder", "duplicate", 2),
        (3, "Alder", "inserted", 2),
        (4, "Alder", "held", None),
    ]


def collect_warehouse_state(warehouse):
    weekly_df = read_region_weeks(warehouse)
    return [
        values(warehouse.bronze(), "row_id"),
        values(warehouse.read(REJECTED_TRIPS), "row_id"),
        values(warehouse.read(SILVER_TRIPS), "trip_id", "row_id"),
        values(warehouse.read(TRIP_FACT), "trip_id", "region"),
        values(weekly_df, *weekly_df.columns),
    ]


@pytest.mark.parametrize("interrupted_at", [None, 3, 5])
def test_rollback_matches_rebuild_without_delivery(
    spark, warehouse, tmp_path, interrupted_at
):
    retained_rows = [trip(feed="app_usage"), trip("2024-05-21 08:00:00"), trip("never")]
    rollback_rows = [
        trip(extracted_at=JULY),
        trip("2024-05-22 08:00:00", extracted_at=JULY),
        trip("2023-02-01 08:00:00", extracted_at=JULY, origin_coord="POINT (99 9)"),
        trip(extracted_at=JULY, region="Birch"),
        trip(None, extracted_at=JULY),
    ]
    expected_warehouse = Warehouse(spark, str(tmp_path / "fresh")).setup()
    for target, rows in [
        (warehouse, retained_rows + rollback_rows),
        (expected_warehouse, retained_rows),
    ]:
        import_bronze(target, bronze(spark, *rows))
        build_layers(Run(target), places(spark))

    delivery_df = bronze(spark, *rollback_rows).where(F.col("row_id") == 1)
    if interrupted_at:
        with crash_on_call(Table, "replace", interrupted_at), pytest.raises(
            SimulatedCrash
        ):
            rollback_deliveries(Run(warehouse), delivery_df)
    rollback_deliveries(Run(warehouse), delivery_df)
    assert collect_warehouse_state(warehouse) == collect_warehouse_state(
        expected_warehouse
    )


def test_compaction_merges_files_without_changing_rows(warehouse, landing, run_refresh):
    for hour in (1, 2):
        write_feed_file(landing / f"{hour}/cell_phone_trips.csv", line(hour), "no time")
        run_refresh(incremental=True)
    state_before = collect_warehouse_state(warehouse)
    logs_before = set(warehouse.ingestion_logs().collect())

    assert {compact(Run(warehouse), spec).status for spec in APPENDED_TABLES} == {
        "success"
    }
    assert collect_warehouse_state(warehouse) == state_before and logs_before < set(
        warehouse.ingestion_logs().collect()
    )
    # The log table has a second file because its own compaction is logged.
    assert [
        values(describe_file_layout(warehouse.table(spec)), "files")
        for spec in APPENDED_TABLES
    ] == [[1], [1], [1], [2]]
    assert compact(Run(warehouse), SILVER_TRIPS).records_inserted == 0


def test_silver_compaction_preserves_row_counts_per_partition(spark, sample_dir):
    monthly_pdf = (
        silver_compaction(spark, sample_dir).toPandas().set_index("departure_month")
    )
    expected = term(sample_dir, "silver").groupby("departure_month").size().to_dict()
    assert (
        monthly_pdf.trips_before.to_dict()
        == monthly_pdf.trips_after.to_dict()
        == expected
    )
    assert monthly_pdf.files_before.max() > monthly_pdf.files_after.max() == 1
