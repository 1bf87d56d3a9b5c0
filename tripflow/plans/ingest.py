"""Ingest delivered CSV files into bronze exactly once.

Each batch of pending files is parsed and written by one Spark job without a shuffle. Each file becomes one
`load_id` partition, committed by an atomic rename. After a restart, a file is therefore either fully
loaded and only needs archiving, or not loaded at all.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import accumulate, batched

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.feeds import TRIP_FIELDS, Feed
from tripflow.functions.times import month_start, timestamp_literal
from tripflow.plans.bindings import BY_POSITION, Binding
from tripflow.sources.datasets import INPUT_SCHEMAS, create_local_dataframe
from tripflow.sources.deliveries import one_split_per_task, read_deliveries
from tripflow.sources.files import PARALLEL_FILE_CALLS, FileSystem
from tripflow.sources.landing import (
    DeliveredFile,
    bound_for,
    read_header_names,
    sort_by_arrival,
    list_files,
    move_into,
)
from tripflow.warehouse import Run, Step, Warehouse
from tripflow.warehouse.run_log import Outcome, attempt, run_with_failure_isolation
from tripflow.warehouse.schemas import BRONZE, OVERLONG_LINES, TableSpec
from tripflow.warehouse.table import new_staging_path

FILES_PER_WRITE = 1_000
# Generated row IDs never reach this bound, and continuing from an imported ID above it could overflow.
_ROW_ID_UPPER_BOUND = 2**62


@dataclass(frozen=True)
class _FileLoad:
    """A file that passed header validation. `offset` is the total size of the files that arrived before it."""

    file: DeliveredFile
    table: TableSpec
    columns: tuple[str, ...]
    offset: int


def ingest_landing(
    run: Run, landing: str, archive: str, binding: Binding = BY_POSITION
) -> list[Step]:
    """Ingest the landing folder and move each loaded file to the archive, which must be on the same file system.

    Failed files are left for the next run. Files that match no feed are also left in place, and are not logged.
    """
    spark = run.warehouse.spark
    fs = FileSystem(spark, landing)
    fs.make_folder(landing)
    fs.make_folder(archive)
    return ingest_files(run, list_files(spark, landing), binding, archive)


def ingest_file(
    run: Run, path: str, feed: Feed, archive: str, binding: Binding = BY_POSITION
) -> Step | None:
    """Ingest one file as a delivery of `feed`, regardless of its name. A missing file is not logged.

    The file is logged and archived under its full path, so same-named files in different folders do not collide.
    """
    fs = FileSystem(run.warehouse.spark, path)
    if not fs.exists(path):
        return None
    delivered_file = DeliveredFile(*astuple(fs.status(path)), stated_feed=feed)
    (step,) = ingest_files(run, [delivered_file], binding, archive)
    return step


def ingest_files(
    run: Run,
    files: Iterable[DeliveredFile],
    binding: Binding = BY_POSITION,
    archive: str | None = None,
) -> list[Step]:
    """Ingest the files that match a feed, logging one step per file. Failures are isolated per file.

    If `archive` is set, each file is moved there after its rows are committed and before its step is closed.
    """
    feed_files = sort_by_arrival(file for file in files if file.feed)
    if archive:
        fs = FileSystem(run.warehouse.spark, archive)
        with ThreadPoolExecutor(PARALLEL_FILE_CALLS) as pool:
            feed_files = list(pool.map(partial(bound_for, fs, archive), feed_files))
    offsets = dict(
        zip(feed_files, accumulate((file.size for file in feed_files), initial=0))
    )
    steps = []
    for batch in batched(feed_files, FILES_PER_WRITE):
        open_steps = run.open(
            (binding.table_for(file.feed).name, file.relative) for file in batch
        )
        outcomes = _store_batch(run, {file: offsets[file] for file in batch}, binding)
        if archive:
            loaded_files = [
                file for file in batch if not isinstance(outcomes[file], Exception)
            ]
            move_results = _map_files_concurrently(
                loaded_files, lambda file: move_into(fs, file, archive)
            )
            outcomes |= {file: error for file, error in move_results.items() if error}
        steps += run.close(open_steps, (outcomes[file] for file in batch))
    return steps


def import_bronze(warehouse: Warehouse, rows: DataFrame) -> None:
    """Append externally loaded raw rows, such as from a migration, to the bronze tables of their feeds.

    Rows keep their `extracted_at` and their `row_id`, which must not collide with an existing one. Each month
    becomes one load, so rolling back a delivery rewrites only its month. Rows from unknown feeds are dropped.
    """
    tables = {feed.name: warehouse.table(spec) for feed, spec in BRONZE.items()}
    schema = StructType.fromDDL(INPUT_SCHEMAS["bronze_trips"])
    typed_rows = rows.select(schema.names).to(schema)
    bronze_rows = typed_rows.filter(F.col("feed").isin(*tables)).select(
        "feed",
        *TRIP_FIELDS,
        "extracted_at",
        F.col("extracted_at").alias("inserted_at"),
        F.lit("bronze").alias("layer"),
        "row_id",
        F.concat(
            F.lit(f"import-{uuid.uuid4().hex}-"),
            month_start("extracted_at").cast("string"),
        ).alias("load_id"),
    )
    staging_path = _stage_loads(warehouse, bronze_rows, "feed")
    for feed_name, table in tables.items():
        table.adopt(f"{staging_path}/feed={feed_name}")


def _store_batch(
    run: Run, offsets: dict[DeliveredFile, int], binding: Binding
) -> dict[DeliveredFile, Outcome]:
    files = list(offsets)
    fs = FileSystem(run.warehouse.spark, files[0].path)
    layouts = _map_files_concurrently(
        files, lambda file: binding.columns_for(read_header_names(fs, file))
    )
    header_errors = {
        file: layout
        for file, layout in layouts.items()
        if isinstance(layout, Exception)
    }
    loads = [
        _FileLoad(file, binding.table_for(file.feed), layouts[file], offsets[file])
        for file in files
        if file not in header_errors
    ]
    outcomes = run_with_failure_isolation(
        loads, partial(_store_loads, run, fs, binding)
    )
    return header_errors | {load.file: outcome for load, outcome in outcomes.items()}


def _store_loads(
    run: Run, fs: FileSystem, binding: Binding, loads: Sequence[_FileLoad]
) -> dict[_FileLoad, int]:
    """Write the files that are not yet in bronze and return the stored row count of every load."""
    warehouse = run.warehouse
    tables = {spec: warehouse.table(spec) for spec in {load.table for load in loads}}

    def get_load_ids(file_loads: Sequence[_FileLoad], spec: TableSpec) -> list[str]:
        return [load.file.load_id for load in file_loads if load.table == spec]

    if new_loads := [
        load
        for load in loads
        if not tables[load.table].has_partition(load.file.load_id)
    ]:
        with one_split_per_task(warehouse.spark):
            staging_path = _stage_loads(
                warehouse,
                _read_with_lineage(run, fs, new_loads, binding.multi_line),
                "target",
            )
        # Commit quarantined lines first, because the bronze partition marks a file as fully loaded.
        warehouse.table(OVERLONG_LINES).adopt(
            f"{staging_path}/target={OVERLONG_LINES.name}"
        )
        for spec, table in tables.items():
            table.adopt(
                f"{staging_path}/target={spec.name}", get_load_ids(new_loads, spec)
            )

    load_id_dfs = [
        table.read(get_load_ids(loads, spec)).select("load_id")
        for spec, table in tables.items()
    ]
    row_counts = dict(
        reduce(DataFrame.union, load_id_dfs).groupBy("load_id").count().collect()
    )
    return {load: row_counts.get(load.file.load_id, 0) for load in loads}


def _stage_loads(warehouse: Warehouse, rows: DataFrame, by: str) -> str:
    """Stage rows partitioned by the `by` column (their target table) and `load_id`, and return the staging path."""
    staging_path = new_staging_path(warehouse.root)
    observation = Observation()
    max_row_id = F.max(F.when(F.col("row_id") < _ROW_ID_UPPER_BOUND, F.col("row_id")))
    rows.observe(observation, max_row_id.alias("last")).write.partitionBy(
        by, "load_id"
    ).parquet(staging_path)
    warehouse.reserve_row_ids(observation.get["last"])
    return staging_path


def _read_with_lineage(
    run: Run, fs: FileSystem, loads: Sequence[_FileLoad], multi_line: bool
) -> DataFrame:
    """Read the files, adding lineage columns and the `target` table to each row."""
    spark = run.warehouse.spark
    paths_by_layout = defaultdict(list)
    for load in loads:
        paths_by_layout[load.columns].append(load.file.path)
    lines = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            read_deliveries(spark, paths, columns, multi_line)
            for columns, paths in paths_by_layout.items()
        ),
    )
    # Small enough to broadcast: one row per file, so at most FILES_PER_WRITE rows.
    file_metadata = create_local_dataframe(
        spark,
        (
            (
                fs.uri(load.file.path),
                load.file.relative,
                load.file.load_id,
                load.file.feed.name,
            )
            + (load.table.name, load.offset)
            for load in loads
        ),
        "file_uri string, source_file string, load_id string, feed string, target string, offset bigint",
    )
    target = F.coalesce(
        "target", F.raise_error(F.concat(F.lit("unexpected file "), "file_uri"))
    )
    return lines.join(F.broadcast(file_metadata), "file_uri", "left").select(
        "fields.*",
        "overlong_line",
        "feed",
        timestamp_literal(run.clock).alias("extracted_at"),
        timestamp_literal(run.clock).alias("inserted_at"),
        F.lit("bronze").alias("layer"),
        "source_file",
        (F.col("offset") + F.col("block_start")).alias("input_offset"),
        (F.monotonically_increasing_id() + run.warehouse.last_row_id() + 1).alias(
            "row_id"
        ),
        F.when(F.isnull("overlong_line"), target)
        .otherwise(OVERLONG_LINES.name)
        .alias("target"),
        "load_id",
    )


def _map_files_concurrently[T](
    files: Sequence[DeliveredFile], func: Callable[[DeliveredFile], T]
) -> dict[DeliveredFile, T | Exception]:
    """Apply `func` to each file in a thread pool, since small file system calls are I/O-bound."""
    with ThreadPoolExecutor(PARALLEL_FILE_CALLS) as pool:
        return dict(zip(files, pool.map(partial(attempt, func), files)))
