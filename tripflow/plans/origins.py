"""Store journey origins so that any region and bounding box can be queried without scanning bronze."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tripflow.functions.keys import content_digest
from tripflow.functions.times import month_start, week_start
from tripflow.operators.trips import JOURNEY_KEY, journeys, with_departure
from tripflow.plans.increments import read_bronze_increment
from tripflow.warehouse import Run, Step
from tripflow.warehouse.schemas import JOURNEY_ORIGINS


def journey_origins(bronze: DataFrame) -> DataFrame:
    """Derive journeys from bronze rows and project them to the `JOURNEY_ORIGINS` schema."""
    return journeys(bronze).select(
        content_digest(*JOURNEY_KEY).alias("journey"),
        "region",
        "origin.lat",
        "origin.lon",
        week_start("departure_time").alias("week_start"),
        month_start("departure_time").alias("departure_month"),
    )


def load_journey_origins(
    run: Run, bronze: DataFrame | None = None, time_forms: Collection[str] = ()
) -> Step:
    """Insert new journeys from `bronze` if given, otherwise from the warehouse's unprocessed loads."""

    def insert_new_origins(rows: DataFrame) -> int:
        table = run.warehouse.table(JOURNEY_ORIGINS)
        staged_origins = table.stage(journey_origins(with_departure(rows, time_forms)))
        return table.insert_absent(staged_origins.rows, staged_origins.partitions)[
            "count"
        ]

    def process_increment() -> int:
        return read_bronze_increment(
            run.warehouse, JOURNEY_ORIGINS.name, bronze, incremental=True
        ).process(insert_new_origins)

    return run.step(JOURNEY_ORIGINS.name, "bronze", process_increment)
