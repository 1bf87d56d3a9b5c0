"""Incremental reads for a target table. Progress is committed after the write, so a failed run loses no data."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import timestamp_literal
from tripflow.warehouse import Warehouse
from tripflow.warehouse.schemas import SILVER_TRIPS

# Job name under which the latest write number of each silver month partition is tracked.
_SILVER_WRITES = "silver_writes"


@dataclass(frozen=True)
class Increment:
    """A batch of rows to process and a callback that marks them as processed."""

    rows: DataFrame
    commit: Callable[[], None] = lambda: None

    def process(self, write: Callable[[DataFrame], int]) -> int:
        """Pass the rows to `write` and call `commit` if it succeeds."""
        written_count = write(self.rows)
        self.commit()
        return written_count


def read_bronze_increment(
    warehouse: Warehouse, consumer: str, bronze: DataFrame | None, incremental: bool
) -> Increment:
    """Use `bronze` if given, else read the bronze tables, limited to the consumer's new loads if `incremental`.

    Loads are tracked by ID rather than by timestamp, and file listing is skipped for processed loads.
    """
    if bronze is not None:
        return Increment(bronze)
    load_ids = warehouse.load_ids() - (
        warehouse.progress(consumer).keys() if incremental else set()
    )
    rows = warehouse.bronze(load_ids if incremental else None)
    return Increment(
        rows, partial(warehouse.note_progress, consumer, dict.fromkeys(load_ids, 1))
    )


def read_after_watermark(
    warehouse: Warehouse, consumer: str, rows: DataFrame
) -> Increment:
    """Read rows extracted after the consumer's watermark. Only suits external tables loaded in extraction order."""
    if watermark := warehouse.mark(consumer):
        rows = rows.filter(F.col("extracted_at") > timestamp_literal(watermark))
    return Increment(
        rows,
        lambda: warehouse.advance_mark(
            consumer, rows.agg(F.max("extracted_at")).first()[0]
        ),
    )


def register_silver_write(warehouse: Warehouse, months: Iterable[date]) -> int:
    """Register an upcoming write to the given month partitions and return its `write_no`."""
    write_no = max(warehouse.progress(_SILVER_WRITES).values(), default=0) + 1
    warehouse.note_progress(_SILVER_WRITES, dict.fromkeys(map(str, months), write_no))
    return write_no


def read_silver_increment(
    warehouse: Warehouse, consumer: str, incremental: bool
) -> Increment:
    """Read all silver trips or, with `incremental`, only those from writes the consumer has not processed."""
    silver = warehouse.table(SILVER_TRIPS)
    writes = warehouse.progress(_SILVER_WRITES)
    last_processed = warehouse.progress(consumer).get(_SILVER_WRITES)
    commit = partial(
        warehouse.note_progress,
        consumer,
        {_SILVER_WRITES: max(writes.values(), default=0)},
    )
    if not incremental or last_processed is None:
        return Increment(silver.read(), commit)
    months = [month for month, write_no in writes.items() if write_no > last_processed]
    return Increment(
        silver.read(months).filter(F.col("write_no") > last_processed), commit
    )
