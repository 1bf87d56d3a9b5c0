"""Start streaming queries that write to a warehouse, and apply their batches exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow.operators.keyed import filter_new_keys
from tripflow.session import SHUFFLE_PARTITIONS, Threshold, temporary_setting
from tripflow.warehouse import Warehouse
from tripflow.warehouse.table import Table

STATE_PARTITIONS = Threshold("spark.tripflow.statePartitions", 8)

WriteBatch = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Sink:
    """The target warehouse and trigger interval of a streaming query.

    With an `interval` such as `1 minute`, the query keeps running. Without one, it processes the available
    data and stops. On restart, it resumes from its checkpoint in the warehouse.
    """

    warehouse: Warehouse
    interval: str | None = None

    def start(
        self, job: str, stream: DataFrame, write_batch: WriteBatch
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of new rows to `write_batch`."""
        return self._writer(job, stream, write_batch).start()

    def start_aggregate(
        self, job: str, aggregates: DataFrame, write_batch: WriteBatch
    ) -> StreamingQuery:
        """Start an update-mode query that passes changed groups to `write_batch`; the state store retains all groups.

        Every batch commits every state partition, however few rows it has. The query therefore starts with
        `STATE_PARTITIONS` instead of the shuffle partition count sized for trip data. This count cannot change later.
        """
        spark = aggregates.sparkSession
        with temporary_setting(spark, SHUFFLE_PARTITIONS, STATE_PARTITIONS.of(spark)):
            return (
                self._writer(job, aggregates, write_batch).outputMode("update").start()
            )

    def _writer(
        self, job: str, stream: DataFrame, write_batch: WriteBatch
    ) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(write_batch).trigger(**trigger)
        return writer.option(
            "checkpointLocation", self.warehouse.checkpoint_folder(job)
        )


def accumulate_idempotently(table: Table, increments: DataFrame, batch_id: int) -> None:
    """Add a batch's increments to the stored totals by key, skipping any already applied before a crash.

    Each stored row records the last `batch_id` applied to it.
    """
    keys = [*table.spec.key, table.spec.partition_by]
    sum_exprs = [
        F.sum(name).alias(name) for name in increments.columns if name not in keys
    ]

    def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        pending = filter_new_keys(
            incoming, existing.filter(F.col("batch_id") >= batch_id), table.spec.key
        )
        return (
            existing.unionByName(pending)
            .groupBy(*keys)
            .agg(*sum_exprs, F.max("batch_id").alias("batch_id"))
        )

    table.merge(increments.withColumn("batch_id", F.lit(batch_id)), merge_totals)
