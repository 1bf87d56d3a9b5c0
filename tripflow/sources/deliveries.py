"""Read delivered CSV files as string fields, with source metadata for each row.

The files are read as plain text and parsed here because Spark's CSV reader would fail an entire file on a single
line with too many fields, and would treat a tab-only line as blank.
"""

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.csv_text import null_if_token, split_raw_fields, unquoted
from tripflow.session import temporary_setting

# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
_ROW_NUMBER_BITS = 33


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]


def one_split_per_task(spark: SparkSession) -> AbstractContextManager:
    """Prevent Spark from packing multiple files into a partition, so each header is the first row of a task."""
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return temporary_setting(spark, "spark.sql.files.openCostInBytes", split_bytes)


def read_deliveries(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str], multi_line: bool
) -> DataFrame:
    """Read CSV files with the same schema into a `fields` struct, mapping values to `columns` by position.

    Headers and blank lines are dropped, short lines are padded, and null tokens become null; all other
    text is preserved. `overlong_line` holds the raw text of a line with any number of extra fields,
    and is null otherwise. `file_uri` and `block_start` identify the row's source file and input split.
    The result must be materialized within `one_split_per_task`.

    Without `multi_line`, fields cannot span lines, which lets Spark split a large file across tasks.
    """
    lines = spark.read.text(escape_glob_paths(paths)).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("block_start"),
        (F.monotonically_increasing_id() % 2**_ROW_NUMBER_BITS).alias("number"),
    )
    lines = lines.filter((F.col("block_start") > 0) | (F.col("number") > 0))
    if multi_line:
        lines = _merge_multiline_records(lines)
    tokenized = lines.filter(F.ltrim("line") != "").withColumn(
        "raw", split_raw_fields(F.col("line"))
    )
    fields = (
        null_if_token(unquoted(F.get("raw", index))).alias(name)
        for index, name in enumerate(columns)
    )
    return tokenized.select(
        F.struct(*fields).alias("fields"),
        F.when(F.size("raw") > len(columns), F.col("line")).alias("overlong_line"),
        "file_uri",
        "block_start",
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge multiline CSV records. A line continues a record if an odd number of quotes precedes it in the file."""
    file_window = Window.partitionBy("file_uri").orderBy("block_start", "number")
    quote_count = F.regexp_count("line", F.lit('"'))
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("block_start", "number", "line"))
    )
    return (
        lines.withColumn(
            "opens_record",
            (F.sum(quote_count).over(file_window) - quote_count) % 2 == 0,
        )
        .withColumn("record", F.count_if("opens_record").over(file_window))
        .groupBy("file_uri", "record")
        .agg(
            F.min("block_start").alias("block_start"),
            F.array_join(sorted_lines["line"], "\n").alias("line"),
        )
        .sortWithinPartitions("file_uri", "record")
    )
