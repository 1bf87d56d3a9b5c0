"""Manage all tables of a warehouse under a single root directory."""

import uuid
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.steps import get_latest_steps
from tripflow.sources.files import FileSystem
from tripflow.sources.scratch import new_scratch_path
from tripflow.warehouse import schemas
from tripflow.warehouse.catalog import Catalog
from tripflow.warehouse.schemas import TableSpec
from tripflow.warehouse.table import Table


class Warehouse:
    """A file-backed warehouse. All state is on disk, so a new instance with the same root resumes from it.

    With a `catalog_prefix`, which may be empty, `setup` also registers the tables in the session
    catalog as `<prefix>bronze.cell_phone_data` and so on.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ):
        self.spark = spark
        self._fs = FileSystem(spark, root)
        self.root = self._fs.qualified(root)
        self.catalog = (
            None
            if catalog_prefix is None
            else Catalog(spark, self.root, catalog_prefix)
        )
        self._own_files: dict[str, set[str]] = {}

    @classmethod
    def in_scratch(cls, spark: SparkSession, with_catalog: bool = False) -> Self:
        """Create an empty warehouse in the shared scratch directory, for one-off builds."""
        prefix = f"w{uuid.uuid4().hex[:12]}_" if with_catalog else None
        return cls(spark, new_scratch_path(spark, "warehouse"), prefix)

    def setup(self) -> Self:
        """Create missing tables and catalog entries. Idempotent: never drops, truncates or duplicates anything."""
        for spec in (*schemas.CORE_TABLES, *schemas.SUPPORT_TABLES):
            table = self.table(spec)
            if self.catalog:
                self.catalog.register(spec, table.location)
        if self.catalog:
            self.catalog.register_ingestion_logs()
        return self

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, prepared for writing."""
        table = Table(
            self.spark, self._fs, self.root, spec, self.catalog, self._own_files
        )
        table.prepare()
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an existing table. This changes nothing on disk, so it is safe for concurrent readers.

        Raises `IncompleteSwapError` during a swap rather than returning partial data.
        """
        return Table(self.spark, self._fs, self.root, spec, None, {}).read()

    def load_ids(self) -> set[str]:
        """Return the IDs of all loads in bronze."""
        specs = [*schemas.BRONZE.values(), schemas.BRONZE_BY_NAME]
        return {load_id for spec in specs for load_id in self.table(spec).partitions()}

    def bronze(self, load_ids: Collection[str] | None = None) -> DataFrame:
        """Union the bronze tables, optionally limited to `load_ids`. Filters on the `feed` column prune whole tables."""
        feed_dfs = [
            self.table(spec).read(load_ids).withColumn("feed", F.lit(feed.name))
            for feed, spec in schemas.BRONZE.items()
        ]
        by_name_table = self.table(schemas.BRONZE_BY_NAME)
        if not by_name_table.is_blank():
            feed_dfs.append(by_name_table.read(load_ids).select(feed_dfs[0].columns))
        return reduce(DataFrame.unionByName, feed_dfs)

    def ingestion_logs(self) -> DataFrame:
        """Return the latest audit log row for each step, with its duration."""
        steps = get_latest_steps(self.read(schemas.LOG_EVENTS))
        return steps.withColumn(
            "execution_time_seconds", F.col("execution_end") - F.col("execution_start")
        )

    def row_counts(self) -> DataFrame:
        """Return `table_name`, `layer` and `row_count` for the seven data tables and the audit log."""
        tables = {spec.name: self.read(spec) for spec in schemas.CORE_TABLES}
        tables[schemas.INGESTION_LOGS] = self.ingestion_logs()
        counts = [
            df.select(
                F.lit(name).alias("table_name"),
                F.lit(name.partition(".")[0]).alias("layer"),
                F.count("*").alias("row_count"),
            )
            for name, df in tables.items()
        ]
        return reduce(DataFrame.unionByName, counts)

    def mark(self, consumer: str) -> datetime | None:
        """Return the high-water mark up to which a consumer has processed its input."""
        return self._marks().get(consumer)

    def advance_mark(self, consumer: str, mark: datetime | None) -> None:
        """Advance a consumer's high-water mark. The mark never decreases."""
        marks = self._marks()
        if mark is not None and (consumer not in marks or mark > marks[consumer]):
            records = [
                {"consumer": name, "mark": timestamp}
                for name, timestamp in (marks | {consumer: mark}).items()
            ]
            self.table(schemas.HIGH_WATER_MARKS).replace_records(records)

    def progress(self, job: str) -> dict[str, int]:
        """Return a job's saved progress value for each input, such as a load or a month."""
        return {
            record["input"]: record["number"]
            for record in self._progress_table(job).records()
        }

    def note_progress(self, job: str, updates: Mapping[str, int]) -> None:
        """Upsert entries into a job's `progress`."""
        existing = self.progress(job)
        if not updates.items() <= existing.items():
            records = [
                {"input": name, "number": number}
                for name, number in (existing | updates).items()
            ]
            self._progress_table(job).replace_records(records)

    def last_row_id(self) -> int:
        """Return the highest reserved `row_id`, an upper bound for all bronze rows."""
        return max(
            (
                record["last_row_id"]
                for record in self.table(schemas.USED_ROW_IDS).records()
            ),
            default=0,
        )

    def reserve_row_ids(self, max_row_id: int | None) -> None:
        """Reserve IDs through `max_row_id`. Call this before writing the rows, so a crash cannot cause ID reuse."""
        if max_row_id is not None and max_row_id > self.last_row_id():
            self.table(schemas.USED_ROW_IDS).replace_records(
                [{"last_row_id": max_row_id}]
            )

    def checkpoint_folder(self, job: str) -> str:
        """Return a stream's checkpoint path. It is kept with the tables, since neither is valid without the other."""
        return f"{self.root}/_checkpoints/{job}"

    def _progress_table(self, job: str) -> Table:
        return self.table(
            TableSpec(
                f"_progress.{job.replace('.', '_')}", "input string, number bigint"
            )
        )

    def _marks(self) -> dict[str, datetime]:
        return {
            record["consumer"]: record["mark"]
            for record in self.table(schemas.HIGH_WATER_MARKS).records()
        }
