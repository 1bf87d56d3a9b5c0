"""A table stored as a plain partitioned directory, with writes that are safe to retry.

Rows are never overwritten in place. New data is written to a staging directory first and then swapped
in by renaming, so a failed job leaves the table unchanged. Replaced files are backed up under `_replaced`,
unless the current run wrote them. Concurrent writers are not supported.
"""

import io
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripflow.functions import quote_identifier
from tripflow.operators.constraints import (
    ConstraintViolation,
    enforce_unique_key,
    violations,
)
from tripflow.operators.keyed import filter_new_keys, upserted
from tripflow.sources.datasets import (
    to_arrow_table,
    create_file_stream_reader,
    create_local_dataframe,
)
from tripflow.sources.files import FileSystem
from tripflow.sources.scratch import snapshot
from tripflow.warehouse.catalog import Catalog
from tripflow.warehouse.schemas import TableSpec

_EMPTIED_STAGING = "_swap"


class IncompleteSwapError(RuntimeError):
    """Raised when a table is read during a directory swap, or after its writer crashed mid-swap."""


def new_staging_path(root: str) -> str:
    """Return a unique staging path on the warehouse file system, so data can be committed by renaming."""
    return f"{root}/_staging/{uuid.uuid4().hex}"


class StagedRows(NamedTuple):
    """A staged DataFrame with its row count and, for partitioned tables, its partition values."""

    rows: DataFrame
    row_count: int
    partitions: list | None


class Table:
    """A warehouse table. Use `Warehouse.table` to get an instance."""

    def __init__(
        self,
        spark: SparkSession,
        fs: FileSystem,
        root: str,
        spec: TableSpec,
        catalog: Catalog | None,
        own_files: dict[str, set[str]],
    ):
        """`own_files` maps each directory to the files written there by the current run's replace operations."""
        self._own_files = own_files
        self.spark = spark
        self.spec = spec
        self.location = f"{root}/{spec.name.replace('.', '/')}"
        self._fs = fs
        self._root = root
        self._catalog = catalog
        self._pending = f"{root}/_pending/{spec.name}"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.spec.columns)

    def prepare(self) -> None:
        """Complete any swap left unfinished by a previous writer, and create the table directory if missing."""
        if self._fs.exists(self._pending):
            self._swap([], self._parts_of(self._pending))
        self._fs.make_folder(self.location)

    def is_blank(self) -> bool:
        """Return whether the table has never been written to, in which case merges can skip the join."""
        return not any(self._fs.names(self.location))

    def has_partition(self, value: object) -> bool:
        return self._fs.exists(self._partition_in(self.location, value))

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        return sorted(name.partition("=")[2] for name in self._fs.names(self.location))

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        if self._fs.exists(self._pending):
            raise IncompleteSwapError(
                f"{self.spec.name} is being replaced; try again, or run setup if its writer died"
            )
        paths = [self.location]
        if partitions is not None:
            requested = set(map(str, partitions))
            paths = [
                self._partition_in(self.location, value)
                for value in self.partitions()
                if value in requested
            ]
        reader = self.spark.read.option("basePath", self.location)
        if self.spec.evolving and any(map(self._fs.total_bytes, paths)):
            df = reader.parquet(*paths, mergeSchema=True)
            return create_local_dataframe(
                self.spark, [], self.spec.columns
            ).unionByName(df, allowMissingColumns=True)
        return reader.schema(self.spec.columns).parquet(*paths)

    def read_stream(self) -> DataFrame:
        """Read an append-only table as a streaming DataFrame."""
        return create_file_stream_reader(self.spark, self.spec.columns).parquet(
            self.location
        )

    def append(self, df: DataFrame) -> int:
        """Validate and append rows, returning the row count. Raises `ConstraintViolation` on a key or check failure."""
        if self.spec.keys or self.spec.checks:
            checks = {condition: F.expr(condition) for condition in self.spec.checks}
            if failed_constraints := dict(
                violations(df, self.read(), self.spec.keys, checks).collect()
            ):
                raise ConstraintViolation(failed_constraints)
        return self.append_unchecked(df)["count"]

    def append_unchecked(self, df: DataFrame, **counts: Column) -> dict[str, int]:
        """Append without validating constraints, for keys known to be new or history that must be kept as is.

        Returns the row `count` and any additional `counts` metrics, observed during the write.
        """
        metrics = self._write(df, self.location, "append", counts)
        self._announce()
        return metrics

    def insert_absent(
        self,
        df: DataFrame,
        partitions: Collection,
        target_filter: Column | None = None,
        **counts: Column,
    ) -> dict[str, int]:
        """Like `append_unchecked`, but skip rows whose key already exists. Duplicate new keys fail the write.

        A key must determine its partition. The lookup is limited to the incoming rows' `partitions`, and
        narrowed by `target_filter` if given, so the cost does not grow with table size.
        """
        if not partitions:
            return dict.fromkeys(["count", *counts], 0)
        if not self.is_blank():
            target = self.read(partitions)
            df = filter_new_keys(
                df,
                target if target_filter is None else target.filter(target_filter),
                self.spec.key,
            )
        return self.append_unchecked(self._without_repeats(df), **counts)

    def upsert(self, source: DataFrame | StagedRows) -> int:
        """Insert or update rows by key, preserving `inserted_at`. Returns the source row count."""
        return self.merge(
            source, partial(upserted, keys=self.spec.key, keep=["inserted_at"])
        )

    def merge(
        self,
        source: DataFrame | StagedRows,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> int:
        """Overwrite the affected partitions with `merge_fn(target, source)`. Returns the source row count.

        Duplicate keys in `source` fail the write.
        """
        if isinstance(source, DataFrame) and self.is_blank():
            return self.replace(self._without_repeats(source))
        staged = self.stage(source) if isinstance(source, DataFrame) else source
        if staged.row_count:
            self.replace(
                merge_fn(
                    self.read(staged.partitions), self._without_repeats(staged.rows)
                ),
                staged.partitions,
            )
        return staged.row_count

    def stage(self, df: DataFrame) -> StagedRows:
        partition_col = self.spec.partition_by
        staged = (
            snapshot(df, partitions=F.collect_set(partition_col))
            if partition_col
            else snapshot(df)
        )
        return StagedRows(staged.rows, staged.count, staged.metrics.get("partitions"))

    def replace(self, df: DataFrame, partitions: Collection | None = None) -> int:
        """Overwrite the partitions present in `df` or listed in `partitions`, or the whole table if unpartitioned.

        Returns the number of rows written.
        """
        staging_dir = new_staging_path(self._root)
        metrics = self._write(df, staging_dir, "error", {})
        self._adopt_own(staging_dir, partitions or ())
        return metrics["count"]

    def adopt(self, source_dir: str, partitions: Collection = ()) -> str:
        """Commit a directory written in this table's layout. Any `partitions` missing from it are truncated.

        On error, all renames are rolled back. After a crash, `prepare` completes the swap.
        Returns the backup directory containing the replaced files.
        """
        self._fs.make_folder(source_dir)
        for value in partitions:
            self._fs.make_folder(self._partition_in(source_dir, value))
        backup_dir = self._swap(
            [(source_dir, self._pending)], self._parts_of(source_dir)
        )
        self._announce()
        return backup_dir

    def records(self) -> list[dict]:
        """Read all records of a small metadata table without running a Spark job."""
        files = (
            self._fs.read_bytes(f"{self.location}/{name}")
            for name in self._fs.names(self.location)
        )
        return [
            record
            for content in files
            for record in pq.ParquetFile(io.BytesIO(content)).read().to_pylist()
        ]

    def append_records(self, records: Sequence[dict]) -> None:
        """Append a few metadata records. Needs no executors, so it works even when Spark jobs are failing."""
        if records:
            self._write_records(records, self.location)
            self._announce()

    def replace_records(self, records: Sequence[dict]) -> None:
        staging_dir = new_staging_path(self._root)
        self._write_records(records, staging_dir)
        self._adopt_own(staging_dir)

    def _adopt_own(self, staging_dir: str, partitions: Collection = ()) -> None:
        """Commit this run's staged files, deleting the replaced files only if this run also wrote them."""
        files = {
            subpath: set(self._fs.entries(staging_dir + subpath))
            for subpath in self._parts_of(staging_dir)
        }
        superseded = [
            subpath for subpath in files if self._is_own(self.location + subpath)
        ]
        backup_dir = self.adopt(staging_dir, partitions)
        self._own_files.update(
            {self.location + subpath: names for subpath, names in files.items()}
        )
        for subpath in superseded:
            self._fs.discard(backup_dir + subpath)
        if self.spec.partition_by and self._fs.entries(backup_dir) == [
            _EMPTIED_STAGING
        ]:
            self._fs.discard(backup_dir)

    def _is_own(self, directory: str) -> bool:
        return directory in self._own_files and self._own_files[directory] == set(
            self._fs.entries(directory)
        )

    def _write_records(self, records: Sequence[dict], output_dir: str) -> None:
        buffer = io.BytesIO()
        pq.write_table(to_arrow_table(records, self.schema), buffer)
        self._fs.add_file(output_dir, ".parquet", buffer.getvalue())

    def _parts_of(self, base_dir: str) -> list[str]:
        """Return the subpaths a swap renames: one per partition, or an empty one if the table is unpartitioned."""
        return (
            [f"/{name}" for name in self._fs.names(base_dir)]
            if self.spec.partition_by
            else [""]
        )

    def _swap(self, moves: list[tuple[str, str]], subpaths: Sequence[str]) -> str:
        """Apply `moves`, then move the pending `subpaths` into the table. Rolls back every move on error."""
        backup_dir = f"{self._root}/_replaced/{self.spec.name}/{uuid.uuid4().hex}"
        for subpath in subpaths:
            if self._fs.exists(self.location + subpath):
                moves.append((self.location + subpath, backup_dir + subpath))
            moves.append((self._pending + subpath, self.location + subpath))
        if self.spec.partition_by:
            moves.append((self._pending, f"{backup_dir}/{_EMPTIED_STAGING}"))
        self._fs.move_all(moves)
        return backup_dir

    def _without_repeats(self, df: DataFrame) -> DataFrame:
        return enforce_unique_key(
            df,
            self.spec.key,
            f"{self.spec.name}: {', '.join(self.spec.key)} must be unique",
        )

    def _write(
        self, df: DataFrame, output_dir: str, mode: str, counts: dict[str, Column]
    ) -> dict[str, int]:
        """Cast `df` to the table schema and write it, rebalancing to avoid small or oversized files."""
        partition_cols = [self.spec.partition_by] if self.spec.partition_by else []
        extra_cols = [
            quote_identifier(name)
            for name in df.columns
            if self.spec.evolving and name not in self.schema.names
        ]
        output_df = df.selectExpr(*map(self._conformed, self.schema), *extra_cols).hint(
            "rebalance", *partition_cols
        )
        if self.spec.sorted_by:
            output_df = output_df.sortWithinPartitions(
                *partition_cols, *self.spec.sorted_by
            )
        observation = Observation()
        aggregates = [
            count.alias(name)
            for name, count in {"count": F.count("*"), **counts}.items()
        ]
        output_df.observe(observation, *aggregates).write.parquet(
            output_dir, mode, self.spec.partition_by
        )
        return observation.get

    def _conformed(self, field: StructField) -> str:
        expr = (
            f"CAST({quote_identifier(field.name)} AS {field.dataType.simpleString()})"
        )
        if any(field.name in key for key in self.spec.keys):
            expr = f"coalesce({expr}, raise_error('{self.spec.name}.{field.name} must not be null'))"
        return f"{expr} AS {quote_identifier(field.name)}"

    def _partition_in(self, base_dir: str, value: object) -> str:
        return f"{base_dir}/{self.spec.partition_by}={value}"

    def _announce(self) -> None:
        if self._catalog:
            self._catalog.sync(self.spec)
