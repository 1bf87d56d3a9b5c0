"""Incrementally update bronze, silver and gold, using the same jobs as the batch refresh."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripflow.feeds import CELL_PHONE
from tripflow.plans.gold import grow_region_dimension, refresh_weekly_stats
from tripflow.plans.ingest import FILES_PER_WRITE, ingest_files
from tripflow.plans.refresh import build_layers
from tripflow.plans.silver import load_silver
from tripflow.sources.landing import (
    BadHeader,
    EmptyFileFinder,
    get_batch_files,
    arrivals,
)
from tripflow.streaming.sinks import Sink
from tripflow.warehouse import Run
from tripflow.warehouse.run_log import require_success
from tripflow.warehouse.schemas import REGION_DIMENSION


def start_landing_stream(
    landing_dir: str, places: DataFrame, sink: Sink, archive_dir: str | None = None
) -> StreamingQuery:
    """Ingest files as they arrive, move them to `archive_dir` if set, and refresh all layers after each batch.

    The checkpoint tracks files by path, so each must arrive in its own drop folder. A file that is empty
    or has an invalid header is logged as failed and skipped. Any other failure stops the stream, so that
    the batch is retried on restart.
    """
    warehouse = sink.warehouse.setup()
    empty_file_finder = EmptyFileFinder(warehouse.spark, landing_dir)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        run = Run(warehouse)
        steps = ingest_files(
            run,
            [*get_batch_files(batch_df, landing_dir), *empty_file_finder.find_new()],
            archive=archive_dir,
        )
        require_success(*(step for step in steps if not step.failed_with(BadHeader)))
        require_success(*build_layers(run, places, incremental=True))

    return sink.start(
        "landing", arrivals(warehouse.spark, landing_dir, FILES_PER_WRITE), write_batch
    )


def merge_into_silver(bronze: DataFrame, sink: Sink) -> StreamingQuery:
    """Insert a stream's new trips into silver, keeping the trip from the earliest batch for each similarity key."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        require_success(*load_silver(Run(sink.warehouse), batch_df))

    return sink.start("silver", bronze, write_batch)


def maintain_weekly_stats(bronze: DataFrame, sink: Sink) -> StreamingQuery:
    """Load each batch as `merge_into_silver` does, then recompute the stats for weeks with new trips."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        run = Run(sink.warehouse)
        require_success(*load_silver(run, batch_df))
        require_success(refresh_weekly_stats(run, incremental=True))

    return sink.start("weekly-stats", bronze, write_batch)


def maintain_region_dimension(
    bronze: DataFrame, places: DataFrame, sink: Sink
) -> StreamingQuery:
    """Expand each region's bounding box as cell-phone rows arrive, and look up the country for new regions."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        run = Run(sink.warehouse)
        update_dimension = partial(grow_region_dimension, run, batch_df, places)
        require_success(
            run.step(REGION_DIMENSION.name, CELL_PHONE.table_name, update_dimension)
        )

    return sink.start(
        "region-dimension", bronze.select("feed", "region", "origin_coord"), write_batch
    )
