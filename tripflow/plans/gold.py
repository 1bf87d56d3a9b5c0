"""The gold tables: weekly counts per region, the trip fact and the region dimension."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import CELL_PHONE
from tripflow.functions.boxes import BOUNDS, format_box, aggregate_outer_bound
from tripflow.functions.points import is_wkt_point
from tripflow.functions.times import DAYS_PER_WEEK, date_literal, reporting_week
from tripflow.operators.constraints import check, evaluate_rules, raise_on_violations
from tripflow.operators.joins import lookup_join
from tripflow.operators.regions import region_bounding_boxes, with_country
from tripflow.plans.increments import read_bronze_increment, read_silver_increment
from tripflow.sources.scratch import snapshot
from tripflow.warehouse import Run, Step
from tripflow.warehouse.schemas import (
    REGION_DIMENSION,
    SILVER_TRIPS,
    TRIP_FACT,
    WEEKLY_STATS,
    TableSpec,
)
from tripflow.warehouse.table import StagedRows


def compute_weekly_counts(trips: DataFrame) -> DataFrame:
    """Compute `total_trips` and `avg_trips_daily` per region and reporting week; partial weeks count as 7 days."""
    return (
        _with_reporting_week(trips)
        .groupBy(*WEEKLY_STATS.key)
        .agg(*_weekly_metrics(F.count("*")))
    )


def recount_weeks(run: Run, trips: DataFrame, changes: DataFrame) -> StagedRows:
    """Recompute the weekly counts of stored silver `trips` for only the regions and weeks affected by `changes`.

    The `adjustment` of a change is 0 if `trips` already reflects it, 1 for a pending insert and -1 for a
    pending delete. Recomputing the counts, rather than incrementing the stored totals, keeps reruns
    idempotent.
    """
    key = list(WEEKLY_STATS.key)
    adjustments = (
        _with_reporting_week(changes)
        .groupBy(*key)
        .agg(F.sum("adjustment").alias("trips"))
    )
    deltas = snapshot(adjustments, weeks=F.collect_set(F.array("week_number", "year")))
    months = sorted(
        {
            month
            for week in deltas.metrics["weeks"]
            for month in _months_of_reporting_week(*week)
        }
    )
    pruned = trips.filter(
        F.col("departure_month").isin([date_literal(month) for month in months])
    )
    existing = lookup_join(
        _with_reporting_week(pruned), deltas, key, "left_semi"
    ).select(*key, F.lit(1).alias("trips"))
    weekly_counts = (
        existing.unionByName(deltas.rows)
        .groupBy(*key)
        .agg(*_weekly_metrics(F.sum("trips")))
    )
    years = sorted({year for _, year in deltas.metrics["weeks"]})
    return StagedRows(
        weekly_counts.withColumns(run.stamps("gold")), deltas.count, years
    )


def refresh_weekly_stats(run: Run, *, incremental: bool = False) -> Step:
    """Upsert the weekly counts of the stored silver trips.

    With `incremental`, only the regions and weeks with new trips since the last run are updated.
    """

    def upsert_counts(trips: DataFrame) -> int:
        stats_table = run.warehouse.table(WEEKLY_STATS)
        if not incremental or stats_table.is_blank():
            return _upsert_weeks(run, compute_weekly_counts(trips))
        changes = trips.withColumn("adjustment", F.lit(0))
        return stats_table.upsert(
            recount_weeks(run, run.warehouse.read(SILVER_TRIPS), changes)
        )

    return _run_step_from_silver(run, WEEKLY_STATS, incremental, upsert_counts)


def upsert_weekly_stats(run: Run, trips: DataFrame) -> Step:
    """Upsert weekly counts like `refresh_weekly_stats`, from silver `trips` that need not be stored."""
    return run.step(
        WEEKLY_STATS.name,
        SILVER_TRIPS.name,
        lambda: _upsert_weeks(run, compute_weekly_counts(trips)),
    )


def load_trip_fact(run: Run, *, incremental: bool = False) -> Step:
    """Insert the stored silver trips whose IDs are not yet in the fact table."""

    def insert_new_trips(trips: DataFrame) -> int:
        months = [
            month for (month,) in trips.select("departure_month").distinct().collect()
        ]
        return run.warehouse.table(TRIP_FACT).insert_absent(
            trips.withColumns(run.stamps("gold")), months
        )["count"]

    return _run_step_from_silver(run, TRIP_FACT, incremental, insert_new_trips)


def build_region_dimension_rows(boxes: DataFrame, places: DataFrame) -> DataFrame:
    """Add the country and the formatted bounding box to each region."""
    return with_country(boxes, places).withColumn("region_bounding_box", format_box())


def refresh_region_dimension(
    run: Run,
    bronze: DataFrame | None,
    places: DataFrame,
    *,
    incremental: bool = False,
    strict: bool = False
) -> Step:
    """Upsert each region of the cell-phone feed with its country and the bounding box of its origins.

    A malformed origin is excluded from the box, or fails the step with `strict`. If `bronze` is None, the
    warehouse's bronze tables are read. With `incremental`, new rows expand the existing boxes.
    """

    def validate_origins(rows: DataFrame) -> DataFrame:
        if strict:
            origin_rule = check("origin_point_type", is_wkt_point("origin_coord"))
            raise_on_violations(
                evaluate_rules(
                    rows.filter(F.col("feed") == CELL_PHONE.name), [origin_rule]
                )
            )
        return rows

    def write_dimension(rows: DataFrame) -> int:
        if incremental:
            return grow_region_dimension(run, validate_origins(rows), places)
        return _upsert_regions(
            run, region_bounding_boxes(validate_origins(rows)), places
        )

    def process_increment() -> int:
        return read_bronze_increment(
            run.warehouse, REGION_DIMENSION.name, bronze, incremental
        ).process(write_dimension)

    return run.step(REGION_DIMENSION.name, CELL_PHONE.table_name, process_increment)


def grow_region_dimension(run: Run, new_rows: DataFrame, places: DataFrame) -> int:
    """Expand the stored bounding boxes to cover new bronze rows. Reprocessing rows leaves the boxes unchanged."""
    incoming = region_bounding_boxes(new_rows).withColumn("is_new", F.lit(True))
    existing = (
        run.warehouse.table(REGION_DIMENSION)
        .read()
        .select("region", *BOUNDS, F.lit(False).alias("is_new"))
    )
    boxes = (
        incoming.unionByName(existing)
        .groupBy("region")
        .agg(
            *(aggregate_outer_bound(name).alias(name) for name in BOUNDS),
            F.max("is_new").alias("is_new")
        )
    )
    return _upsert_regions(run, boxes.filter("is_new"), places)


def _run_step_from_silver(
    run: Run, target: TableSpec, incremental: bool, write: Callable[[DataFrame], int]
) -> Step:
    def process_increment() -> int:
        return read_silver_increment(run.warehouse, target.name, incremental).process(
            write
        )

    return run.step(target.name, SILVER_TRIPS.name, process_increment)


def _upsert_weeks(run: Run, weekly_counts: DataFrame) -> int:
    return run.warehouse.table(WEEKLY_STATS).upsert(
        weekly_counts.withColumns(run.stamps("gold"))
    )


def _upsert_regions(run: Run, boxes: DataFrame, places: DataFrame) -> int:
    rows = build_region_dimension_rows(boxes, places).withColumns(run.stamps("gold"))
    return run.warehouse.table(REGION_DIMENSION).upsert(rows)


def _with_reporting_week(trips: DataFrame) -> DataFrame:
    return trips.withColumns(reporting_week("departure_time"))


def _weekly_metrics(total: Column) -> list[Column]:
    return [
        total.alias("total_trips"),
        (total / DAYS_PER_WEEK).alias("avg_trips_daily"),
    ]


def _months_of_reporting_week(week: int, year: int) -> set[date]:
    """Return the months of a calendar year that overlap an ISO week number, possibly both January and December."""
    days = map(
        date.fromordinal,
        range(date(year, 1, 1).toordinal(), date(year, 12, 31).toordinal() + 1),
    )
    return {day.replace(day=1) for day in days if day.isocalendar().week == week}
