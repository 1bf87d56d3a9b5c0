"""Repair quarantined rows and load them into the existing tables without rebuilding the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import reporting_week
from tripflow.operators.joins import lookup_join
from tripflow.operators.keyed import filter_new_keys
from tripflow.operators.trips import with_similarity_key, filter_usable_rows
from tripflow.plans.gold import load_trip_fact, refresh_weekly_stats
from tripflow.plans.silver import insert_trips
from tripflow.quality.regions import infer_regions
from tripflow.quality.repair import build_field_repairs
from tripflow.warehouse import Run, Step, Warehouse
from tripflow.warehouse.schemas import (
    REJECTED_TRIPS,
    RELEASED_ROWS,
    SILVER_TRIPS,
    WEEKLY_STATS,
)


def reprocess_rejects(run: Run, bronze: DataFrame) -> list[Step]:
    """Repair rejected rows, insert those that become usable into silver and refresh both fact tables.

    Points and timestamps in known bad formats are normalized, and a missing region is inferred from `bronze`
    trips with nearby origins. Existing trips are never overwritten. Rows that remain quarantined keep their
    original values. Released rows are deleted from quarantine last, so a failed run can be retried idempotently.
    """
    warehouse = run.warehouse

    def release_repaired_rows() -> int:
        rejects = warehouse.table(REJECTED_TRIPS)
        usable = rejects.stage(
            filter_usable_rows(_repair_rejects(rejects.read(), bronze))
        )
        if not usable.row_count:
            return 0
        inserted_count = insert_trips(run, usable.rows)
        warehouse.table(RELEASED_ROWS).insert_absent(usable.rows, usable.partitions)
        rejects.replace(
            filter_new_keys(
                rejects.read(usable.partitions), usable.rows, rejects.spec.key
            ),
            usable.partitions,
        )
        return inserted_count

    return [
        run.step(SILVER_TRIPS.name, REJECTED_TRIPS.name, release_repaired_rows),
        refresh_weekly_stats(run, incremental=True),
        load_trip_fact(run, incremental=True),
    ]


def build_reprocessing_report(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Report each row ever rejected as `held`, `inserted` or `duplicate`, with its week's trip total if released."""
    silver_keys = warehouse.read(SILVER_TRIPS).select(
        *RELEASED_ROWS.key, F.lit("inserted").alias("outcome")
    )
    released = with_similarity_key(warehouse.table(RELEASED_ROWS).read()).join(
        silver_keys, list(RELEASED_ROWS.key), "left"
    )
    weekly_totals = warehouse.read(WEEKLY_STATS).select(
        *WEEKLY_STATS.key, F.col("total_trips").alias("week_trips")
    )
    enriched = lookup_join(
        released.withColumns(reporting_week("departure_time")),
        weekly_totals,
        WEEKLY_STATS.key,
    )
    quarantined = _repair_rejects(warehouse.read(REJECTED_TRIPS), bronze).select(
        "row_id", "region", F.lit("held").alias("outcome")
    )
    outcomes = enriched.fillna({"outcome": "duplicate"}).select(
        *quarantined.columns, "similarity_key", "week_trips"
    )
    return outcomes.unionByName(quarantined, allowMissingColumns=True)


def _repair_rejects(rejects: DataFrame, bronze: DataFrame) -> DataFrame:
    enriched = rejects.join(
        infer_regions(bronze).select("row_id", "inferred_region"), "row_id", "left"
    )
    return enriched.withColumns(
        {"region": F.coalesce("region", "inferred_region"), **build_field_repairs()}
    )
