"""Compact the small files produced by frequent loads to reduce per-file read overhead."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.warehouse import Run, Step
from tripflow.warehouse.schemas import (
    LOG_EVENTS,
    REJECTED_TRIPS,
    SILVER_TRIPS,
    TRIP_FACT,
    TableSpec,
)
from tripflow.warehouse.table import Table

COMPACTION_SOURCE = "Compaction"
SMALL_FILE_BYTES = 8 * 1024 * 1024

# Tables that every load appends to. The others are rewritten anyway, or have one partition per load.
APPENDED_TABLES = (SILVER_TRIPS, TRIP_FACT, REJECTED_TRIPS, LOG_EVENTS)


def describe_file_layout(table: Table) -> DataFrame:
    """Return the `files`, `bytes` and `stored_rows` totals per `partition`, which is null for unpartitioned tables."""
    partition_col = (
        F.col(table.spec.partition_by) if table.spec.partition_by else F.lit(None)
    )
    return (
        table.read()
        .select(
            partition_col.alias("partition"),
            "_metadata.file_name",
            "_metadata.file_size",
        )
        .groupBy("partition", "file_name", "file_size")
        .count()
        .groupBy("partition")
        .agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("stored_rows"),
        )
    )


def compact(
    run: Run, spec: TableSpec, small_file_bytes: int = SMALL_FILE_BYTES
) -> Step:
    """Rewrite partitions with a small average file size. Rows are unchanged, so watermarks are unaffected.

    Like any writer, this needs exclusive access to the table. Stop any stream reading the log during
    compaction; on restart it reprocesses the compacted rows, which is idempotent.
    """

    def compact_partitions() -> int:
        table = run.warehouse.table(spec)
        is_fragmented = (F.col("files") > 1) & (
            F.col("bytes") < F.col("files") * small_file_bytes
        )
        fragmented_partitions = [
            row.partition
            for row in describe_file_layout(table).filter(is_fragmented).collect()
        ]
        if not fragmented_partitions:
            return 0
        return table.replace(
            table.read(fragmented_partitions if spec.partition_by else None)
        )

    return run.step(spec.name, COMPACTION_SOURCE, compact_partitions)
