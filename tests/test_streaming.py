"""Streaming results must match batch results regardless of row order or micro-batch replays."""

import os
from datetime import date, datetime, timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.rows import (
    make_arrow_table,
    write_feed_file,
    make_log_event,
    line,
    places,
    table,
    trip,
    values,
)
from tripflow import Run
from tripflow.serving.stats import read_region_weeks
from tripflow.sources.datasets import stream_table
from tripflow.sources.files import FileSystem
from tripflow.sources.landing import EmptyFileFinder
from tripflow.streaming import audit, demand, layers
from tripflow.streaming.sinks import STATE_PARTITIONS, Sink
from tripflow.warehouse import schemas

MONDAY = datetime(2024, 3, 25, 8)


def after(**offset):
    return MONDAY + timedelta(**offset)


def run_with_replay(start_query):
    """Fail a stream between writing and committing its batch, then restart it to replay the batch."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, write_then_fail)

    with mock.patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def send(spark, warehouse, tmp_path):
    """Run table rows through a job as a new micro-batch. Each file is backdated over a year before the previous one."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    sent_rows = []

    def send_batch(job, table_name, *rows):
        offset = len(sent_rows)
        sent_rows.extend(rows)
        pq.write_table(
            make_arrow_table(table_name, sent_rows).slice(offset),
            input_dir / f"{offset}.parquet",
        )
        os.utime(
            input_dir / f"{offset}.parquet", (0, after(days=-400 * offset).timestamp())
        )
        run_with_replay(
            lambda: job(
                stream_table(spark, str(input_dir), table_name), sink=Sink(warehouse)
            )
        )

    return send_batch


def test_landing_files_are_loaded_once_regardless_of_age(spark, warehouse, landing):
    def start_query():
        return layers.start_landing_stream(str(landing), places(spark), Sink(warehouse))

    write_feed_file(
        landing / "drop 1/cell_phone_trips.csv",
        line(1),
        line(2),
        "too,many,,,,fields",
        "Alder",
    )
    write_feed_file(landing / "2/app_logs.csv", line(3), header="a,b")
    write_feed_file(landing / "3/other.csv", line(4))
    write_feed_file(landing / "4/app_logs.csv", header=None)
    run_with_replay(start_query)
    write_feed_file(
        landing / "5/cell_phone_trips.csv",
        line(2),
        line(5),
        modified=datetime(2020, 1, 1),
    )
    run_with_replay(start_query)

    assert values(read_region_weeks(warehouse), "total_trips", "country") == [
        (3, "Northland")
    ]
    assert warehouse.bronze().count() == 5
    specs = (schemas.OVERLONG_LINES, schemas.REJECTED_TRIPS, schemas.TRIP_FACT)
    assert [warehouse.read(spec).count() for spec in specs] == [1, 1, 3]
    failed_logs = warehouse.ingestion_logs().filter("status = 'fail'")
    assert set(values(failed_logs, "source_file")) == {
        "2/app_logs.csv",
        "4/app_logs.csv",
    }


def test_stream_archives_only_successfully_loaded_files(
    spark, warehouse, landing, archive
):
    write_feed_file(landing / "1/cell_phone_trips.csv", line())
    rejected_file = write_feed_file(landing / "2/app_logs.csv", line(), header="a,b")
    run_with_replay(
        lambda: layers.start_landing_stream(
            str(landing), places(spark), Sink(warehouse), str(archive)
        )
    )
    assert (
        list(landing.rglob("*.csv")) == [rejected_file]
        and (archive / "1/cell_phone_trips.csv").is_file()
    )
    assert values(read_region_weeks(warehouse), "total_trips") == [1]


def test_silver_deduplication_keeps_trip_from_earliest_batch(warehouse, send):
    send(
        layers.merge_into_silver,
        "bronze_trips",
        trip(feed="app_usage"),
        trip(feed="car_navigation"),
        trip("?"),
    )
    send(
        layers.merge_into_silver,
        "bronze_trips",
        trip(),
        trip(MONDAY),
        *[trip("?", row_id=9)] * 2,
    )
    assert values(warehouse.read(schemas.SILVER_TRIPS), "row_id") == [2, 5]
    assert values(warehouse.read(schemas.REJECTED_TRIPS), "row_id") == [3, 9]


def test_late_trips_update_past_weekly_stats(warehouse, send):
    send(
        layers.maintain_weekly_stats,
        "bronze_trips",
        trip(MONDAY),
        trip(after(weeks=30)),
    )
    send(
        layers.maintain_weekly_stats, "bronze_trips", trip(MONDAY), trip(after(days=6))
    )
    assert values(
        warehouse.read(schemas.WEEKLY_STATS), "week_number", "total_trips"
    ) == [(13, 2), (43, 1)]


def test_region_bounding_boxes_only_expand(spark, warehouse, send):
    def job(stream_df, sink):
        return layers.maintain_region_dimension(stream_df, places(spark), sink)

    send(
        job,
        "bronze_trips",
        trip(origin_coord="POINT (1 2)"),
        trip(region="Birch", origin_coord="?"),
    )
    send(job, "bronze_trips", trip(origin_coord="?"), trip(feed="app_usage"))
    send(job, "bronze_trips", trip(origin_coord="POINT (3 0)"))
    assert values(
        warehouse.read(schemas.REGION_DIMENSION),
        "region",
        "country",
        "region_bounding_box",
    ) == [
        ("Alder", "Northland", "0.0,1.0,2.0,3.0"),
        ("Birch", "Region not found", "None,None,None,None"),
    ]


def test_each_row_is_counted_once_in_four_sliding_windows(warehouse, send):
    send(demand.maintain_sliding_demand, "bronze_trips", trip("2024-04-01 06:00:00"))
    send(
        demand.maintain_sliding_demand,
        "bronze_trips",
        trip("2024-04-01 05:59:59"),
        trip(origin_coord="?"),
    )
    windows = values(warehouse.read(demand.SLIDING_DEMAND), "window_start", "trips")
    expected_starts = [
        datetime(2024, 3, 31, 6) + timedelta(hours=6 * step) for step in range(5)
    ]
    assert windows == list(zip(expected_starts, [1, 2, 2, 2, 1]))


def test_area_counts_deduplicate_across_batches(spark, warehouse, send):
    boxes = ["45,7,46,8", "45,7,46,8", "45.01,7.61,45.01,7.61", "0,0,1,1", "oops"]
    requests = table(
        spark,
        "area_requests",
        [{"region": "Alder", "bounding_box": box} for box in boxes],
    )

    def job(stream_df, sink):
        return demand.maintain_area_counts(stream_df, requests, sink)

    send(job, "bronze_trips", trip(MONDAY), trip(MONDAY), trip(MONDAY, region="Birch"))
    send(
        job,
        "bronze_trips",
        trip(MONDAY, feed="app_usage"),
        trip(MONDAY, origin_coord="POINT (7.5 45.5)"),
    )
    counts = values(warehouse.read(demand.AREA_WEEKS), "area_id", "week_start", "trips")
    assert counts == [
        (area_id, date(2024, 3, 25), trips)
        for area_id, trips in [(1, 2), (2, 2), (3, 1)]
    ]


def test_late_row_merges_two_sessions(warehouse, send):
    def read_sessions():
        return values(
            warehouse.read(demand.PROVIDER_SESSIONS),
            "first_departure",
            "last_departure",
            "trips",
        )

    send(
        demand.maintain_provider_sessions,
        "bronze_trips",
        *(trip(after(days=day)) for day in (0, 1, 2)),
    )
    assert len(read_sessions()) == 3
    send(
        demand.maintain_provider_sessions,
        "bronze_trips",
        trip(after(hours=20)),
        trip(datasource=None),
    )
    assert read_sessions() == [
        (MONDAY, after(days=1), 3),
        (after(days=2), after(days=2), 1),
    ]


def test_session_extends_into_next_month_without_rewriting_older_partitions(
    warehouse, send
):
    sessions_table = warehouse.table(demand.PROVIDER_SESSIONS)
    send(
        demand.maintain_provider_sessions,
        "bronze_trips",
        trip("2024-01-05 10:00:00"),
        trip("2024-03-31 20:00:00"),
    )
    january_files = sessions_table.read([date(2024, 1, 1)]).inputFiles()
    send(demand.maintain_provider_sessions, "bronze_trips", trip("2024-04-01 06:00:00"))
    assert values(sessions_table.read(), "last_month", "trips") == [
        (date(2024, 1, 1), 1),
        (date(2024, 4, 1), 2),
    ]
    assert sessions_table.read([date(2024, 1, 1)]).inputFiles() == january_files


def test_only_status_changes_are_published(warehouse, send):
    send(
        audit.publish_statuses,
        "log_events",
        make_log_event("b", "success", MONDAY, after(minutes=1), event_id=9),
    )
    send(
        audit.publish_statuses,
        "log_events",
        make_log_event("b", "processing", MONDAY),
        make_log_event("a", "fail", MONDAY),
    )
    send(
        audit.publish_statuses, "log_events", make_log_event("c", None, after(hours=1))
    )
    feed = values(warehouse.read(audit.STATUS_FEED), "batch_id", "log_id", "last_event")
    assert feed == [(0, "b", "success"), (2, "c", None)]
    assert values(
        audit.get_published_statuses(warehouse), "log_id", "last_execution_on"
    ) == [("c", None)]


def test_state_partition_count_is_independent_of_shuffle_partitions(
    spark, send, configure, tmp_path
):
    configure(STATE_PARTITIONS.key, 2)
    send(audit.publish_statuses, "log_events", make_log_event("a", "success", MONDAY))
    assert (
        len(list(tmp_path.glob("warehouse/_checkpoints/status-feed/state/0/[0-9]*")))
        == 2
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_running_status_feed_picks_up_new_warehouse_log_events(warehouse):
    query = audit.publish_statuses(
        warehouse.table(schemas.LOG_EVENTS).read_stream(), Sink(warehouse, "1 second")
    )
    try:
        step = Run(warehouse).step("gold.events_fact", None, lambda: 1)
        query.processAllAvailable()
    finally:
        query.stop()
    published = values(
        audit.get_published_statuses(warehouse), "last_event", "last_execution_on"
    )
    assert published == [("success", step.execution_end)]


def test_alert_moves_to_earlier_month_without_rewriting_other_partitions(
    warehouse, send
):
    alerts_table = warehouse.table(audit.STEP_ALERTS)
    send(
        audit.watch_steps,
        "log_events",
        make_log_event("old", "processing", MONDAY),
        make_log_event("new", "fail", after(days=90)),
    )
    march_files = alerts_table.read([date(2024, 3, 1)]).inputFiles()
    send(
        audit.watch_steps,
        "log_events",
        make_log_event("new", "processing", after(days=60)),
    )
    assert values(alerts_table.read(), "month", "alert") == [
        (date(2024, 3, 1), "hung"),
        (date(2024, 5, 1), "hung"),
    ]
    assert alerts_table.read([date(2024, 3, 1)]).inputFiles() == march_files


def test_empty_file_scan_skips_drop_folders_already_delivered(spark, landing):
    finder = EmptyFileFinder(spark, str(landing))
    write_feed_file(landing / "1/app_logs.csv", header=None)
    (landing / "2").mkdir()
    assert [file.relative for file in finder.find_new()] == ["1/app_logs.csv"]
    write_feed_file(landing / "2/app_logs.csv", header=None)
    with mock.patch.object(
        FileSystem, "walk", autospec=True, side_effect=FileSystem.walk
    ) as mock_walk:
        assert [file.relative for file in finder.find_new()] == ["2/app_logs.csv"]
    assert mock_walk.call_args.args[-1] == {"2"}


def test_late_events_update_and_clear_alerts(warehouse, send):
    def send_and_read_alerts(*events):
        send(audit.watch_steps, "log_events", *events)
        return dict(values(warehouse.read(audit.STEP_ALERTS), "log_id", "alert"))

    start_events = [make_log_event(log_id, "processing", MONDAY) for log_id in "ab"]
    assert send_and_read_alerts(
        *start_events, make_log_event("c", "fail", after(minutes=30), after(minutes=31))
    ) == {"c": "never_opened"}
    assert send_and_read_alerts(
        make_log_event("d", "processing", after(minutes=31))
    ) == {"a": "hung", "b": "hung", "c": "never_opened"}
    assert send_and_read_alerts(
        make_log_event("a", "success", MONDAY, after(minutes=30)),
        make_log_event("b", "fail", MONDAY, after(minutes=31)),
        make_log_event("c", "processing", after(minutes=30)),
    ) == {"b": "overran"}
