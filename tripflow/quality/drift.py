"""Detect schema drift in provider files, which would silently corrupt a load that maps columns by position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import FEED_BY_FILE_NAME, TRIP_FIELDS
from tripflow.functions.csv_text import field_count, split_fields


def detect_header_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each feed file's header with the expected columns, and each line's field count with the header.

    `files` has `file_id`, `file_name` and `header`, which is null for an empty file; `lines` has
    `file_id` and `line_text`.
    """
    expected_columns = F.lit(list(TRIP_FIELDS))
    header_columns = F.transform(
        split_fields(F.col("header")), lambda name: F.lower(F.trim(name))
    )
    field_counts = (
        lines.filter(F.trim("line_text") != "")
        .groupBy("file_id", field_count(F.col("line_text")).alias("width"))
        .count()
    )
    file_stats = (
        files.filter(F.col("file_name").isin(*FEED_BY_FILE_NAME))
        .select("file_id", F.coalesce(header_columns, F.array()).alias("names"))
        .join(field_counts, "file_id", "left")
        .withColumn("count", F.when(F.size("names") > 0, F.col("count")))
        .groupBy("file_id", "names")
        .agg(
            F.sum("count").alias("data_lines"),
            F.sum(F.when(F.col("width") != F.size("names"), F.col("count"))).alias(
                "ragged_lines"
            ),
        )
    )
    missing_columns = F.array_except(expected_columns, "names")
    extra_columns = F.filter("names", lambda name: ~name.isin(*TRIP_FIELDS))
    drift = (
        F.when(F.size("names") == 0, "empty")
        .when((F.size(missing_columns) > 0) & (F.size(extra_columns) > 0), "changed")
        .when(F.size(missing_columns) > 0, "dropped")
        .when(F.size(extra_columns) > 0, "added")
        .when(F.col("names") == expected_columns, "none")
        .otherwise("reordered")
    )
    return file_stats.select(
        "file_id",
        drift.alias("drift"),
        F.array_join(missing_columns, "|").alias("missing_columns"),
        F.array_join(extra_columns, "|").alias("extra_columns"),
        "data_lines",
        "ragged_lines",
    ).fillna(0)
