import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.rows import bronze, write_feed_file, line, places, trip, values
from tripflow import Warehouse
from tripflow.cli import discover_queries, main
from tripflow.streaming.audit import get_published_statuses
from tripflow.warehouse.schemas import REGION_DIMENSION


@pytest.fixture
def tripflow(spark, tmp_path, capsys):
    """Provide a CLI runner that sets directory options to temp paths and returns the exit code and JSON records."""
    places(spark).write.parquet(str(tmp_path / "places"))

    def run_cli(command, dir_options, *args):
        options = [f"--{name}={tmp_path / name}" for name in dir_options.split()]
        if "warehouse" in dir_options:
            options.append(f"--catalog-prefix={tmp_path.name}_")
        exit_code = main([command, *options, *args])
        return exit_code, [
            json.loads(record) for record in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def test_refresh_query_and_rollback_end_to_end(spark, tripflow, landing, tmp_path):
    write_feed_file(
        landing / "cell_phone_trips.csv",
        *(line(hour) for hour in range(7)),
        modified=datetime(2020, 1, 1),
    )
    write_feed_file(landing / "app_logs.csv", header=None)
    exit_code, steps = tripflow("refresh", "warehouse landing archive places")
    assert (exit_code, [step["status"] for step in steps].count("fail")) == (1, 1)

    expected_stats = {
        "region": "Alder",
        "country": "Northland",
        "weekly_avg": 1.0,
        "bounding_box": "45.01,7.61,45.01,7.61",
    }
    assert tripflow("stats", "warehouse", "Alder", "21", "2024") == (
        0,
        [expected_stats],
    )
    assert tripflow("status", "warehouse")[1][0]["last_event"] == "success"
    assert len(tripflow("log", "warehouse")[1]) == 5
    assert {
        file["outcome"] for file in tripflow("files", "warehouse landing archive")[1]
    } == {"success", "fail"}

    loaded_at = (
        Warehouse(spark, str(tmp_path / "warehouse")).bronze().first().extracted_at
    )
    assert tripflow("withdraw", "warehouse", "cell_phone", str(loaded_at))[1] == [
        {"action": "deleted", "count": 7}
    ]
    assert tripflow("stats", "warehouse", "Alder", "21", "2024") == (0, [])
    assert (
        tripflow("expire", "archive expired")[1][0]["relative"]
        == "cell_phone_trips.csv"
    )


def test_area_query_extra_timestamp_formats_and_release(tripflow, landing):
    day_first_line = line(2).replace("2024-05-20", "20.05.2024")
    write_feed_file(
        landing / "app_logs.csv", line(1).replace(":00,", ":00.250,"), day_first_line
    )
    tripflow(
        "refresh",
        "warehouse landing archive places",
        "--areas",
        "--time-forms",
        "fraction",
    )
    assert tripflow("area", "warehouse", "Alder", "--box=-5,7,46,8")[1] == [
        {"trips": 1, "weeks": 1, "weekly_avg": 1.0}
    ]
    with pytest.raises(SystemExit, match="four numbers"):
        tripflow("area", "warehouse", "Alder", "--box=everywhere")
    assert [
        step["records_inserted"] for step in tripflow("release", "warehouse")[1]
    ] == [1, 1, 1]


def test_replay_rebuilds_warehouse_from_archive(tripflow, archive):
    write_feed_file(archive / "app_logs.csv", line(1), line(1))
    assert tripflow("replay", "warehouse archive")[0] == 0
    row_counts = {
        row["table_name"]: row["row_count"] for row in tripflow("setup", "warehouse")[1]
    }
    assert (row_counts["bronze.app_usage_data"], row_counts["silver.trips_events"]) == (
        2,
        1,
    )


def test_streams_process_available_data_and_stop(spark, tripflow, landing, tmp_path):
    write_feed_file(landing / "1/cell_phone_trips.csv", line())
    tripflow("follow", "warehouse landing places")
    tripflow("watch", "warehouse")
    assert (
        values(
            get_published_statuses(Warehouse(spark, str(tmp_path / "warehouse"))),
            "last_event",
        )
        == ["success"] * 5
    )


def test_ingests_single_file_by_column_name_and_compacts_audit_log(tripflow, landing):
    header = "datetime,region,destination_coord,origin_coord"
    export_path = write_feed_file(
        landing / "export.txt", 't,"two\nlines",d,o', header=header
    )
    exit_code, (step,) = tripflow(
        "ingest",
        "warehouse archive",
        "app_usage",
        str(export_path),
        "--by-name",
        "--multi-line",
    )
    assert (exit_code, step["table_name"], step["records_inserted"]) == (
        0,
        "bronze.trips_by_name",
        1,
    )
    with pytest.raises(SystemExit, match="no such file"):
        tripflow("ingest", "warehouse archive", "app_usage", str(export_path))

    exit_code, steps = tripflow("compact", "warehouse")
    assert (
        exit_code,
        [step["table_name"] for step in steps if step["records_inserted"]],
    ) == (0, ["audit.log_events"])


def test_region_dimension_stream_requires_places_table(spark, tripflow, tmp_path):
    bronze(spark, trip()).write.parquet(str(tmp_path / "inbox/1"))
    with pytest.raises(SystemExit, match="needs --places"):
        tripflow("stream", "warehouse inbox", "region-dimension")
    tripflow("stream", "warehouse inbox places", "region-dimension")
    assert values(
        Warehouse(spark, str(tmp_path / "warehouse")).read(REGION_DIMENSION), "country"
    ) == ["Northland"]


def test_every_named_query_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"| `{name}` |" not in readme] == []


def test_named_query_writes_parquet_output(spark, tripflow, sample_dir, tmp_path):
    tripflow("query", "output", f"--data={sample_dir}", "run_log_listing")
    assert spark.read.parquet(str(tmp_path / "output")).count() == 5
