"""Roll back loaded deliveries, restoring every layer to the state it would have without them."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.boxes import BOUNDS, format_box
from tripflow.functions.keys import similarity_key
from tripflow.functions.times import timestamp_literal
from tripflow.operators.joins import lookup_join
from tripflow.operators.keyed import filter_new_keys, upserted
from tripflow.operators.regions import region_bounding_boxes
from tripflow.operators.trips import DELIVERY_KEY, filter_usable_rows, with_departure
from tripflow.plans.gold import recount_weeks
from tripflow.plans.origins import journey_origins
from tripflow.plans.silver import silver_rows
from tripflow.session import run_concurrently
from tripflow.sources.scratch import Snapshot, checkpoint, snapshot
from tripflow.warehouse import Run
from tripflow.warehouse.run_log import require_success
from tripflow.warehouse.schemas import (
    BRONZE,
    BRONZE_BY_NAME,
    JOURNEY_ORIGINS,
    OVERLONG_LINES,
    REGION_DIMENSION,
    REJECTED_TRIPS,
    RELEASED_ROWS,
    SILVER_TRIPS,
    TRIP_FACT,
    WEEKLY_STATS,
    TableSpec,
)
from tripflow.warehouse.table import Table

ROLLBACK_SOURCE = "Rollback"


def rollback_deliveries(
    run: Run, deliveries: DataFrame, time_forms: Collection[str] = ()
) -> DataFrame:
    """Remove the deliveries identified by `feed` and `extracted_at` from the warehouse.

    Returns one row per silver trip sourced from them: it is `replaced` by the best remaining record
    with the same similarity key, or `deleted` if there is none. Only affected partitions are rewritten.

    Gold is corrected first and bronze last, so each table is derived from layers that still contain
    the deliveries, and retrying a failed call completes the rollback. `time_forms` must match the
    timestamp formats used by the original loads.
    """
    rollback = _Rollback(
        run, snapshot(deliveries.select(*DELIVERY_KEY).distinct()), time_forms
    )
    rollback.apply()
    old = rollback.lost.rows.select(
        "similarity_key", "region", F.col("row_id").alias("old_row_id")
    )
    new = rollback.successors.select(
        "similarity_key", F.col("row_id").alias("new_row_id")
    )
    action = F.when(F.isnull("new_row_id"), "deleted").otherwise("replaced")
    return old.join(new, "similarity_key", "left").select(
        *old.columns, action.alias("action"), "new_row_id"
    )


class _Rollback:
    """Holds the trips to remove (`lost`) and their replacements (`successors`), and corrects each table.

    Each per-table correction returns its row count.
    """

    def __init__(self, run: Run, delivery_keys: Snapshot, time_forms: Collection[str]):
        self._run = run
        self._warehouse = run.warehouse
        self._withdrawn = delivery_keys
        self._remaining = with_departure(
            self._kept(self._warehouse.bronze()), time_forms
        )
        silver = self._warehouse.table(SILVER_TRIPS)
        self.lost = silver.stage(self._taken(silver.read()))
        released = with_departure(
            self._kept(self._warehouse.table(RELEASED_ROWS).read())
        )
        candidates = self._remaining.unionByName(released, allowMissingColumns=True)
        keyed = filter_usable_rows(candidates).withColumn(
            "similarity_key", similarity_key()
        )
        matches = lookup_join(
            keyed,
            self.lost.rows.select("similarity_key"),
            ["similarity_key"],
            "left_semi",
        )
        self.successors = checkpoint(
            silver_rows(run, matches.select(self._remaining.columns))
        )

    def apply(self) -> None:
        self._correct(
            {
                WEEKLY_STATS: self._correct_weeks,
                TRIP_FACT: self._correct_trips,
                REGION_DIMENSION: self._correct_regions,
                REJECTED_TRIPS: self._remove_rows,
                RELEASED_ROWS: self._remove_rows,
                OVERLONG_LINES: self._remove_rows,
                JOURNEY_ORIGINS: lambda table: table.replace(
                    journey_origins(self._remaining), table.partitions()
                ),
            }
        )
        self._correct({SILVER_TRIPS: self._correct_trips})
        feed_corrections = {
            spec: partial(self._remove_rows, feed=feed.name)
            for feed, spec in BRONZE.items()
        }
        self._correct(feed_corrections | {BRONZE_BY_NAME: self._remove_rows})

    def _correct(self, corrections: dict[TableSpec, Callable[[Table], int]]) -> None:
        """Correct independent tables concurrently, logging one step per table."""
        tables = [
            table
            for table in map(self._warehouse.table, corrections)
            if not table.is_blank()
        ]
        steps = [
            partial(
                self._run.step,
                table.spec.name,
                ROLLBACK_SOURCE,
                partial(corrections[table.spec], table),
            )
            for table in tables
        ]
        require_success(*run_concurrently(self._warehouse.spark, *steps))

    def _correct_trips(self, table: Table) -> int:
        months = self.lost.partitions
        retained = filter_new_keys(table.read(months), self.lost.rows, table.spec.key)
        replacements = self.successors.withColumns(
            self._run.stamps(table.spec.layer)
        ).select(retained.columns)
        table.replace(retained.unionByName(replacements), months)
        return self.lost.row_count

    def _correct_weeks(self, table: Table) -> int:
        def upsert_and_drop_empty_weeks(
            target: DataFrame, updates: DataFrame
        ) -> DataFrame:
            return upserted(
                target, updates, table.spec.key, keep=["inserted_at"]
            ).filter(F.col("total_trips") > 0)

        changes = self.lost.rows.withColumn("adjustment", F.lit(-1)).unionByName(
            self.successors.withColumn("adjustment", F.lit(1)), allowMissingColumns=True
        )
        return table.merge(
            recount_weeks(self._run, self._warehouse.read(SILVER_TRIPS), changes),
            upsert_and_drop_empty_weeks,
        )

    def _correct_regions(self, table: Table) -> int:
        """Recompute bounding boxes, which cannot be shrunk from their bounds alone. Countries are preserved."""
        recomputed = (
            table.read()
            .drop(*BOUNDS)
            .join(region_bounding_boxes(self._remaining), "region")
        )
        updates = {
            "region_bounding_box": format_box(),
            "last_updated": timestamp_literal(self._run.clock),
        }
        return table.replace(recomputed.withColumns(updates))

    def _remove_rows(self, table: Table, feed: str | None = None) -> int:
        """Delete the rolled-back rows. Pass `feed` for a single-feed table, which has no `feed` column."""

        def read(partitions: list | None = None) -> DataFrame:
            df = table.read(partitions)
            return df.withColumn("feed", F.lit(feed)) if feed else df

        delete_counts = dict(
            self._taken(read()).groupBy(table.spec.partition_by).count().collect()
        )
        if delete_counts:
            table.replace(self._kept(read(list(delete_counts))), delete_counts)
        return sum(delete_counts.values())

    def _taken(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self._withdrawn, DELIVERY_KEY, "left_semi")

    def _kept(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self._withdrawn, DELIVERY_KEY, "left_anti")
