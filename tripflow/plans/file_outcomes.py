"""Report the ingestion outcome of each delivered file from the current state of the folders, tables and log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.steps import SUCCESS
from tripflow.sources.files import FileSystem
from tripflow.sources.landing import bound_for, files_to_dataframe, list_files
from tripflow.warehouse import Warehouse
from tripflow.warehouse.schemas import OVERLONG_LINES


def get_file_outcomes(warehouse: Warehouse, landing: str, archive: str) -> DataFrame:
    """Return one row per file in the landing folder or the archive, as indicated by `location`.

    `outcome` is `success` for an archived file and `skipped` for one that matches no feed; otherwise
    it is the status of the latest ingestion attempt, or `waiting` if there has been none.
    """
    spark = warehouse.spark
    landing_files = map(
        partial(bound_for, FileSystem(spark, archive), archive),
        list_files(spark, landing),
    )
    attempts = warehouse.ingestion_logs().groupBy("source_file")
    bronze_counts = (
        warehouse.bronze()
        .groupBy("load_id")
        .agg(F.count("*").alias("records_inserted"))
    )
    overlong_counts = (
        warehouse.read(OVERLONG_LINES)
        .groupBy("load_id")
        .agg(F.count("*").alias("quarantined_lines"))
    )
    outcome = (
        F.when(F.isnull("table_name"), "skipped")
        .when(F.col("location") == "archive", SUCCESS)
        .otherwise(F.coalesce("status", F.lit("waiting")))
    )
    return (
        files_to_dataframe(
            spark, {"landing": landing_files, "archive": list_files(spark, archive)}
        )
        .join(
            attempts.agg(F.max_by("status", "execution_start").alias("status")),
            "source_file",
            "left",
        )
        .join(bronze_counts, "load_id", "left")
        .join(overlong_counts, "load_id", "left")
        .select(
            "source_file",
            "file_name",
            "table_name",
            outcome.alias("outcome"),
            "location",
            "records_inserted",
            "quarantined_lines",
            F.isnotnull("status").alias("logged"),
        )
        .fillna(0)
    )
