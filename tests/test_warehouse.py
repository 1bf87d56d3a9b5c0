from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.faults import SimulatedCrash, crash_on_call
from tests.rows import bronze, make_log_event, table, trip, values
from tripflow import Run, Warehouse
from tripflow.operators.constraints import ConstraintViolation
from tripflow.plans.ingest import import_bronze
from tripflow.plans.silver import silver_rows
from tripflow.quality.rules import build_raw_row_checks, write_guarded
from tripflow.sources.datasets import create_local_dataframe
from tripflow.sources.files import FileSystem
from tripflow.sources.scratch import new_scratch_path, get_shared_folder
from tripflow.warehouse.schemas import CORE_TABLES, LOG_EVENTS, SILVER_TRIPS, TableSpec
from tripflow.warehouse.table import IncompleteSwapError

COUNTS_SPEC = TableSpec(
    "gold.counts",
    "name string, part int, amount int",
    key=("name", "part"),
    partition_by="part",
)
CONSTRAINT_ERRORS = (ConstraintViolation, SparkRuntimeException)


def counts(spark, *rows):
    return create_local_dataframe(spark, rows, COUNTS_SPEC.columns)


def test_setup_registers_existing_tables_in_new_catalog(spark, tmp_path):
    root = str(tmp_path / "it's a warehouse")
    first_warehouse = Warehouse(spark, root, catalog_prefix="first_").setup()
    import_bronze(first_warehouse, bronze(spark, trip(), trip(), trip(feed="ferry")))
    Run(first_warehouse).step("gold.events_fact", None, lambda: 4)
    assert spark.table("first_bronze.cell_phone_data").count() == 2

    Warehouse(spark, root, catalog_prefix="restarted_").setup().setup()
    row_counts = {
        spec.name: spark.table(f"restarted_{spec.name}").count() for spec in CORE_TABLES
    }
    assert {name: count for name, count in row_counts.items() if count} == {
        "bronze.cell_phone_data": 2
    }
    (step,) = spark.table("restarted_audit.ingestion_logs").collect()
    assert (step.status, step.records_inserted) == ("success", 4)
    assert step.execution_time_seconds == step.execution_end - step.execution_start


def test_setup_rejects_catalog_prefix_used_by_another_warehouse(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one"), catalog_prefix="taken_").setup()
    with pytest.raises(ValueError, match="already defined"):
        Warehouse(spark, str(tmp_path / "other"), catalog_prefix="taken_").setup()


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    counts_table = warehouse.table(COUNTS_SPEC)
    counts_table.upsert(counts(spark, ("a", 1, 1), ("a", 2, 1), ("b", 2, 1)))
    original_files = counts_table.read([1]).inputFiles()
    assert counts_table.upsert(counts(spark, ("a", 2, 5), ("a", 3, 5))) == 2
    assert values(counts_table.read(), "name", "part", "amount") == [
        ("a", 1, 1),
        ("a", 2, 5),
        ("a", 3, 5),
        ("b", 2, 1),
    ]
    assert counts_table.read([1]).inputFiles() == original_files


@pytest.mark.parametrize("write", ["append", "upsert", "replace"])
def test_null_key_is_rejected_without_modifying_table(spark, warehouse, write):
    counts_table = warehouse.table(COUNTS_SPEC)
    counts_table.append(counts(spark, ("a", 1, 1)))
    with pytest.raises(CONSTRAINT_ERRORS, match="must not be null"):
        getattr(counts_table, write)(counts(spark, ("b", 1, 2), (None, 1, 2)))
    assert values(counts_table.read(), "name") == ["a"]


@pytest.mark.parametrize("move", range(2, 7))
def test_interrupted_swap_fails_reads_until_next_writer_completes_it(
    spark, warehouse, move
):
    warehouse.table(COUNTS_SPEC).append(counts(spark, ("a", 1, 1), ("a", 2, 1)))
    with crash_on_call(FileSystem, "move", move), pytest.raises(SimulatedCrash):
        warehouse.table(COUNTS_SPEC).replace(
            counts(spark, ("a", 1, 9)), partitions=[1, 2]
        )
    with pytest.raises(IncompleteSwapError):
        warehouse.read(COUNTS_SPEC)
    assert values(warehouse.table(COUNTS_SPEC).read(), "amount") == [9]


@pytest.mark.parametrize(
    ("spec", "moves"), [(COUNTS_SPEC, 6), (replace(COUNTS_SPEC, partition_by=None), 3)]
)
def test_replace_rolls_back_on_any_rename_error(spark, warehouse, spec, moves):
    warehouse.table(spec).replace(counts(spark, ("a", 1, 1), ("a", 2, 1)))
    for move in range(1, moves + 1):
        with crash_on_call(FileSystem, "move", move, error=OSError), pytest.raises(
            OSError
        ):
            warehouse.table(spec).replace(counts(spark, ("a", 1, 9), ("a", 2, 9)))
        assert values(warehouse.read(spec), "amount") == [1, 1]


def test_replace_backs_up_only_data_from_earlier_runs(spark, warehouse, tmp_path):
    warehouse.table(COUNTS_SPEC).replace(counts(spark, ("a", 1, 0)))
    reopened_warehouse = Warehouse(spark, warehouse.root)
    for amount in (1, 2, 3):
        reopened_warehouse.table(COUNTS_SPEC).replace(counts(spark, ("a", 1, amount)))
    backup_files = (tmp_path / "warehouse/_replaced").rglob("*.parquet")
    assert values(spark.read.parquet(*map(str, backup_files)), "amount") == [0]
    assert (
        len(list((tmp_path / "warehouse/_replaced" / COUNTS_SPEC.name).iterdir())) == 1
    )


@pytest.mark.parametrize("write", ["append", "upsert", "insert_absent"])
def test_duplicate_key_is_rejected_without_modifying_table(spark, warehouse, write):
    counts_table = warehouse.table(COUNTS_SPEC)
    counts_table.append(counts(spark, ("a", 1, 1)))
    with pytest.raises(CONSTRAINT_ERRORS, match="name, part must be unique"):
        getattr(counts_table, write)(
            counts(spark, ("b", 1, 2), ("b", 1, 3)),
            *([[1]] if write == "insert_absent" else []),
        )
    assert values(counts_table.read(), "name") == ["a"]


def test_silver_rejects_existing_keys_and_log_rejects_unknown_status(spark, warehouse):
    trips = silver_rows(Run(warehouse), bronze(spark, trip()))
    silver_table = warehouse.table(SILVER_TRIPS)
    silver_table.append(trips)
    for changed_key, duplicate_key in [
        ("trip_id", "similarity_key"),
        ("similarity_key", "trip_id"),
    ]:
        with pytest.raises(ConstraintViolation) as exc_info:
            silver_table.append(trips.withColumn(changed_key, F.lit("another")))
        assert exc_info.value.broken == {f"{duplicate_key} must be unique": 1}

    events = table(
        spark,
        "log_events",
        [
            make_log_event("a", status, datetime(2024, 1, 1))
            for status in (None, "Success")
        ],
    )
    with pytest.raises(ConstraintViolation, match=r"status IN .* \(1 rows\)"):
        warehouse.table(LOG_EVENTS).append(events)
    assert warehouse.table(LOG_EVENTS).append(events.filter(F.isnull("status"))) == 1


def test_step_is_logged_while_running_and_on_failure(warehouse):
    in_progress_logs = []

    def failing_action():
        in_progress_logs.extend(
            values(warehouse.ingestion_logs(), "status", "execution_end")
        )
        raise OSError("disk full")

    step = Run(warehouse).step(
        "gold.events_fact", "silver.trips_events", failing_action
    )
    assert in_progress_logs == [("processing", None)]
    final_logs = values(
        warehouse.ingestion_logs(),
        "status",
        "records_inserted",
        "error_message",
        "execution_end",
    )
    assert final_logs == [("fail", 0, "OSError: disk full", step.execution_end)]


def test_watermarks_are_independent_and_monotonic(warehouse):
    latest_timestamp = datetime(2024, 3, 31, 2, 30, 0, 1)
    warehouse.advance_mark("a", latest_timestamp)
    warehouse.advance_mark("a", datetime(2024, 1, 1))
    assert (warehouse.mark("a"), warehouse.mark("b")) == (latest_timestamp, None)


def test_write_guarded_writes_only_tables_that_pass_checks(spark, warehouse, tmp_path):
    events = table(
        spark, "log_events", [make_log_event("a", None, datetime(2024, 1, 1))]
    )
    report = write_guarded(
        Run(warehouse), build_raw_row_checks(bronze(spark, trip(), trip()), events)
    )
    assert values(report.filter(~F.col("passed")), "rule", "violations") == [
        ("silver_key_unique", 1)
    ]
    assert values(
        warehouse.ingestion_logs(), "table_name", "status", "records_inserted"
    ) == [
        ("checked.log_events", "success", 1),
        ("checked.region_origins", "success", 2),
        ("checked.trips", "fail", 0),
    ]
    assert not list(tmp_path.glob("warehouse/checked/trips/*"))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "table")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
