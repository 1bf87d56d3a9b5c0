"""End-to-end refresh: landing files to bronze, then silver, then the three gold tables."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tripflow.plans.bindings import BY_POSITION, Binding
from tripflow.plans.gold import (
    load_trip_fact,
    refresh_region_dimension,
    refresh_weekly_stats,
)
from tripflow.plans.ingest import ingest_landing
from tripflow.plans.silver import load_silver
from tripflow.session import run_concurrently
from tripflow.warehouse import Run, Step, Warehouse
from tripflow.warehouse.run_log import require_success


def refresh(
    warehouse: Warehouse,
    landing: str,
    archive: str,
    places: DataFrame,
    clock: datetime | None = None,
    *,
    binding: Binding = BY_POSITION,
    incremental: bool = False,
    strict: bool = False,
    time_forms: Collection[str] = (),
) -> list[Step]:
    """Refresh the warehouse and return the logged steps in execution order.

    A failed step does not block later steps and is retried by the next refresh. With `incremental`,
    each step reads only data written since its last successful run. With `strict`, invalid rows are not
    skipped: an unparseable timestamp fails its feed, and a malformed cell-phone origin fails the dimension.
    `time_forms` lists additional timestamp formats to accept.
    """
    run = Run(warehouse.setup(), clock)
    ingest_steps = ingest_landing(run, landing, archive, binding)
    return ingest_steps + build_layers(
        run, places, incremental=incremental, strict=strict, time_forms=time_forms
    )


def build_layers(
    run: Run,
    places: DataFrame,
    *,
    incremental: bool = False,
    strict: bool = False,
    time_forms: Collection[str] = (),
) -> list[Step]:
    """Build the silver and gold layers from the stored bronze tables."""
    return [
        *load_silver(
            run, incremental=incremental, strict=strict, time_forms=time_forms
        ),
        refresh_weekly_stats(run, incremental=incremental),
        load_trip_fact(run, incremental=incremental),
        refresh_region_dimension(
            run, None, places, incremental=incremental, strict=strict
        ),
    ]


def build_trip_tables(run: Run, bronze: DataFrame) -> None:
    """Build the tables that need no geocoder: rejects, silver and both fact tables. Raise if any step fails."""
    require_success(*load_silver(run, bronze))
    fact_jobs = partial(refresh_weekly_stats, run), partial(load_trip_fact, run)
    require_success(*run_concurrently(run.warehouse.spark, *fact_jobs))
