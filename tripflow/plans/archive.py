"""Apply the retention policy to archived files, and replay them to rebuild a warehouse."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans.ingest import ingest_files
from tripflow.plans.silver import load_silver
from tripflow.sources.files import FileSystem
from tripflow.sources.landing import (
    DeliveredFile,
    files_to_dataframe,
    list_files,
    move_into,
)
from tripflow.warehouse import Run, Step, Warehouse
from tripflow.warehouse.schemas import SILVER_TRIPS

DEFAULT_RETENTION = timedelta(days=30)


def expire_archive(
    spark: SparkSession,
    archive_dir: str,
    expired_dir: str,
    now: datetime,
    retention: timedelta = DEFAULT_RETENTION,
) -> list[DeliveredFile]:
    """Move files that arrived more than `retention` ago out of the archive, and return them.

    They are moved to `expired_dir`, which replays do not read. Delivered files belong to their owner,
    so the library never deletes them.
    """
    fs = FileSystem(spark, archive_dir)
    expired_files = [
        file
        for file in list_files(spark, archive_dir)
        if now - file.modified_at > retention
    ]
    for file in expired_files:
        move_into(fs, file, expired_dir)
    return expired_files


def replay_archive(run: Run, archive_dir: str) -> list[Step]:
    """Load the archived files into bronze and silver in arrival order, leaving them in the archive."""
    ingest_steps = ingest_files(run, list_files(run.warehouse.spark, archive_dir))
    return ingest_steps + load_silver(run, run.warehouse.bronze())


def build_replay_report(
    warehouse: Warehouse, archive_dir: str, expired_dir: str
) -> DataFrame:
    """Return each `source_file` with its `action` and the number of `bronze_rows` and `silver_trips` it supplied."""
    spark = warehouse.spark
    report_df = files_to_dataframe(
        spark,
        {
            "replayed": list_files(spark, archive_dir),
            "expired": list_files(spark, expired_dir),
        },
    )
    for count_col, df in {
        "bronze_rows": warehouse.bronze(),
        "silver_trips": warehouse.read(SILVER_TRIPS),
    }.items():
        report_df = report_df.join(
            df.groupBy("load_id").agg(F.count("*").alias(count_col)), "load_id", "left"
        )
    return report_df.select(
        "source_file", F.col("location").alias("action"), "bronze_rows", "silver_trips"
    ).fillna(0)
