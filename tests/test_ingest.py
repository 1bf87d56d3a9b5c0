import csv
import io
import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from tests.faults import SimulatedCrash, crash_on_call
from tests.rows import FIELDS, HEADER, bronze, write_feed_file, line, trip, values
from tripflow import Run
from tripflow.feeds import APP_USAGE
from tripflow.plans import ingest
from tripflow.plans.archive import expire_archive, replay_archive, build_replay_report
from tripflow.plans.bindings import BY_NAME, BY_POSITION
from tripflow.plans.file_outcomes import get_file_outcomes
from tripflow.plans.silver import load_silver
from tripflow.warehouse.schemas import BRONZE_BY_NAME, OVERLONG_LINES, SILVER_TRIPS
from tripflow.warehouse.table import Table

NOON = datetime(2025, 1, 20, 12)


@pytest.fixture
def load(warehouse, landing, archive):
    def run_ingest(binding=BY_POSITION):
        steps = ingest.ingest_landing(
            Run(warehouse), str(landing), str(archive), binding
        )
        return {
            step.source_file: (step.status, step.records_inserted) for step in steps
        }

    return run_ingest


def test_missing_directories_are_created_and_nothing_is_logged(load, landing, archive):
    assert load() == {}
    assert landing.is_dir() and archive.is_dir()


def test_lines_are_padded_skipped_or_quarantined(load, warehouse, landing):
    quoted_line = '"x,y","say ""hi""","",#N/A,"null"'
    lines = [
        "a, b ,0042,NA,back\\",
        "short",
        "",
        "   ",
        ",,,,",
        HEADER,
        quoted_line,
        "1,2,3,4,5,",
    ]
    write_feed_file(
        landing / "app_logs.csv", *lines, header="\N{BYTE ORDER MARK}v,w,x,y,z"
    )
    assert load() == {"app_logs.csv": ("success", 5)}
    assert warehouse.bronze().orderBy("input_offset", "row_id").select(
        FIELDS
    ).collect() == [
        ("a", " b ", "0042", None, "back\\"),
        ("short", None, None, None, None),
        (None, None, None, None, None),
        tuple(FIELDS),
        ("x,y", 'say "hi"', None, None, None),
    ]
    assert values(warehouse.read(OVERLONG_LINES), "feed", "overlong_line") == [
        ("app_usage", "1,2,3,4,5,")
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_special_characters_round_trip(load, warehouse, landing, quoting):
    rng = random.Random(3)
    records = [
        tuple(
            "".join(rng.choices('ab,""\\ é#\t', k=rng.randrange(5))) or None
            for _ in FIELDS
        )
        for _ in range(3000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    write_feed_file(landing / "app_logs.csv", *buffer.getvalue().splitlines())
    load()
    assert (
        warehouse.bronze().orderBy("input_offset", "row_id").select(FIELDS).collect()
        == records
    )


def test_multi_line_mode_reads_quoted_newlines(load, warehouse, landing):
    write_feed_file(
        landing / "app_logs.csv",
        '"two\nlines",o,d,t,s',
        "",
        "  ",
        "short",
        "1,2,3,4,5,6",
    )
    load(replace(BY_POSITION, multi_line=True))
    assert values(warehouse.bronze(), "region", "datasource") == [
        ("short", None),
        ("two\nlines", "s"),
    ]
    assert warehouse.read(OVERLONG_LINES).count() == 1


def test_row_ids_are_unique_across_loads(spark, load, warehouse, landing):
    ingest.import_bronze(warehouse, bronze(spark, trip(), trip(row_id=2**63 - 1)))
    for batch_dir in "12":
        write_feed_file(landing / batch_dir / "app_logs.csv", line(), line())
        load()
    assert len(set(values(warehouse.bronze(), "row_id"))) == 6


def test_import_preserves_wall_clock_time_of_ltz_timestamps(spark, warehouse):
    bronze_df = bronze(spark, trip(extracted_at=NOON))
    ingest.import_bronze(
        warehouse,
        bronze_df.withColumn(
            "extracted_at", bronze_df.extracted_at.cast("timestamp_ltz")
        ),
    )
    assert values(warehouse.bronze(), "extracted_at") == [NOON]


def test_ingest_file_accepts_any_filename_with_explicit_feed(
    warehouse, landing, archive
):
    path = str(write_feed_file(landing / "export.txt", line()))
    step = ingest.ingest_file(Run(warehouse), path, APP_USAGE, str(archive))
    assert (step.table_name, step.status, step.records_inserted) == (
        APP_USAGE.table_name,
        "success",
        1,
    )
    assert (archive / path.lstrip("/")).is_file()
    assert ingest.ingest_file(Run(warehouse), path, APP_USAGE, str(archive)) is None
    assert warehouse.ingestion_logs().count() == 1


def test_outcomes_are_reported_per_file(load, warehouse, landing, archive, monkeypatch):
    monkeypatch.setattr(ingest, "FILES_PER_WRITE", 3)
    write_feed_file(
        landing / "drop [1] 100%+/cell_phone_trips.csv", line(), line() + ",extra"
    )
    write_feed_file(landing / "2/app_logs.csv")
    write_feed_file(landing / "3/app_logs.csv", header=None)
    write_feed_file(landing / "4/app_logs.csv", line(), header="a;b;c;d;e")
    write_feed_file(landing / "5/app_logs.CSV", line())
    load()
    write_feed_file(landing / "6/app_logs.csv", line())
    outcomes_df = get_file_outcomes(warehouse, str(landing), str(archive))
    columns = [
        "source_file",
        "outcome",
        "location",
        "records_inserted",
        "quarantined_lines",
        "logged",
    ]
    assert values(outcomes_df, *columns) == [
        ("2/app_logs.csv", "success", "archive", 0, 0, True),
        ("3/app_logs.csv", "fail", "landing", 0, 0, True),
        ("4/app_logs.csv", "fail", "landing", 0, 0, True),
        ("5/app_logs.CSV", "skipped", "landing", 0, 0, False),
        ("6/app_logs.csv", "waiting", "landing", 0, 0, False),
        ("drop [1] 100%+/cell_phone_trips.csv", "success", "archive", 1, 1, True),
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_handles_long_lines_and_headers_and_keeps_tab_only_lines(
    load, warehouse, landing, multi_line
):
    write_feed_file(
        landing / "app_logs.csv",
        line(),
        "," * 50_000,
        "\t",
        line(),
        header="x" * 200_000 + HEADER,
    )
    assert load(replace(BY_POSITION, multi_line=multi_line)) == {
        "app_logs.csv": ("success", 3)
    }
    assert values(warehouse.bronze(), "region") == ["\t", "Alder", "Alder"]
    assert values(warehouse.read(OVERLONG_LINES), "overlong_line") == ["," * 50_000]


def test_write_failure_is_isolated_to_failing_file(
    load, warehouse, landing, monkeypatch
):
    original_read = ingest.read_deliveries

    def fail_on_second_file(spark, paths, *args):
        return original_read(
            spark, [path.replace("/2/", "/gone/") for path in paths], *args
        )

    monkeypatch.setattr(ingest, "read_deliveries", fail_on_second_file)
    for batch_dir in "123":
        write_feed_file(landing / batch_dir / "app_logs.csv", line(), line())
    assert [outcome for _, outcome in sorted(load().items())] == [
        ("success", 2),
        ("fail", 0),
        ("success", 2),
    ]
    assert warehouse.bronze().count() == 4


def test_files_with_same_name_size_and_mtime_are_all_ingested(
    load, warehouse, landing, archive, tmp_path
):
    for subdir, hour in [("x", 1), ("y", 2), ("y", 3)]:
        path = write_feed_file(
            tmp_path / subdir / "app_logs.csv", line(hour), modified=NOON
        )
        ingest.ingest_file(Run(warehouse), str(path), APP_USAGE, str(archive))
    for hour in (4, 5, 5):
        write_feed_file(landing / "app_logs.csv", line(hour), modified=NOON)
        load()
    replay_archive(Run(warehouse), str(archive))
    assert [
        int(timestamp[11:13]) for timestamp in values(warehouse.bronze(), "datetime")
    ] == [1, 2, 3, 4, 5, 5]
    assert (
        values(
            get_file_outcomes(warehouse, str(landing), str(archive)), "records_inserted"
        )
        == [1] * 6
    )


def test_redelivered_filename_is_loaded_and_archived_again(
    load, warehouse, landing, archive
):
    for day in range(2):
        write_feed_file(
            landing / "app_logs.csv", line(), modified=NOON + timedelta(days=day)
        )
        load()
    assert warehouse.bronze().count() == 2
    assert len(list(archive.rglob("app_logs.csv"))) == 2
    assert values(
        get_file_outcomes(warehouse, str(landing), str(archive)), "records_inserted"
    ) == [1, 1]


@pytest.mark.parametrize(
    "moment",
    [
        *((Table, "adopt", call_number) for call_number in (1, 2, 3, 4)),
        (ingest, "move_into", 1),
    ],
)
def test_restart_after_crash_ingests_rows_exactly_once(
    load, warehouse, landing, moment
):
    for name in ("1/app_logs.csv", "2/app_logs.csv", "3/cell_phone_trips.csv"):
        write_feed_file(
            landing / name, line(), line(), line() + ",extra", modified=NOON
        )
    with crash_on_call(*moment), pytest.raises(SimulatedCrash):
        load()
    load()
    assert (warehouse.bronze().count(), warehouse.read(OVERLONG_LINES).count()) == (
        6,
        3,
    )
    assert not list(landing.rglob("*.csv"))
    assert values(warehouse.ingestion_logs(), "status").count("processing") == 3


def test_dedup_keeps_first_row_of_first_file_regardless_of_input_splits(
    load, warehouse, landing, configure
):
    configure("spark.sql.files.maxPartitionBytes", 3000)
    write_feed_file(
        landing / "10/app_logs.csv",
        *[line(datasource="later file")] * 300,
        modified=NOON,
    )
    write_feed_file(
        landing / "9/app_logs.csv",
        *(line(datasource=f"line {n}") for n in range(100)),
        modified=NOON,
    )
    load()
    load_silver(Run(warehouse), warehouse.bronze())
    assert warehouse.bronze().count() == 400
    assert values(warehouse.read(SILVER_TRIPS), "datasource") == ["line 0"]


def test_binding_by_name_maps_header_columns_and_evolves_schema(
    load, warehouse, landing
):
    write_feed_file(
        landing / "1/app_logs.csv",
        "t,r,d,o",
        header=" DateTime,region,destination_coord,origin_coord",
    )
    write_feed_file(
        landing / "2/app_logs.csv",
        "r,o,d",
        header="region,origin_coord,destination_coord",
    )
    write_feed_file(landing / "3/app_logs.csv", line(), header=HEADER + ",Region")
    assert [status for status, _ in load(BY_NAME).values()].count("fail") == 2
    write_feed_file(
        landing / "4/app_logs.csv",
        "r,o,d,t,s,2,top,1.5",
        header=HEADER + ",party size,layer,fare.eur",
    )
    load(BY_NAME)
    columns = [*FIELDS, "party size", "provider_layer", "`fare.eur`", "layer"]
    assert values(warehouse.read(BRONZE_BY_NAME), *columns) == [
        ("r", "o", "d", "t", None, None, None, None, "bronze"),
        ("r", "o", "d", "t", "s", "2", "top", "1.5", "bronze"),
    ]


def test_only_files_within_retention_are_replayed(spark, warehouse, archive, tmp_path):
    expired_dir = tmp_path / "expired"
    cutoff = NOON - timedelta(days=30)
    write_feed_file(
        archive / "1/cell_phone_trips.csv",
        line(1),
        modified=cutoff - timedelta(seconds=1),
    )
    write_feed_file(archive / "2/app_logs.csv", line(1), line(2), modified=cutoff)
    write_feed_file(archive / "3/navigation_trips.csv", line(2), line(2), modified=NOON)
    expire_archive(spark, str(archive), str(expired_dir), NOON)
    for _ in range(2):
        replay_archive(Run(warehouse), str(archive))
    report_df = build_replay_report(warehouse, str(archive), str(expired_dir))
    assert values(report_df, *report_df.columns) == [
        ("1/cell_phone_trips.csv", "expired", 0, 0),
        ("2/app_logs.csv", "replayed", 2, 1),
        ("3/navigation_trips.csv", "replayed", 2, 1),
    ]
