"""Validate raw rows against the warehouse's key, not-null, type and status constraints before writing."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import CELL_PHONE
from tripflow.functions.keys import similarity_key
from tripflow.operators.constraints import (
    Rule,
    check,
    evaluate_rules,
    not_null,
    raise_on_violations,
    unique,
)
from tripflow.operators.steps import FAIL, PROCESSING, SUCCESS
from tripflow.operators.trips import has_invalid_time, with_departure
from tripflow.sources.scratch import checkpoint
from tripflow.warehouse import Run
from tripflow.warehouse.schemas import TableSpec


@dataclass(frozen=True)
class GuardedWrite:
    """Rows that may be appended to a table only if they satisfy all of `rules`."""

    table_name: str
    rows: DataFrame
    rules: Sequence[Rule]


def build_raw_row_checks(
    bronze: DataFrame, log_events: DataFrame
) -> list[GuardedWrite]:
    """Build the checks that raw rows must pass to be written to the audit, trip and region tables uncleaned."""
    log_rules = [
        unique("log_id_unique", F.col("log_id")),
        not_null("log_not_null", "log_id", "table_name", "execution_start"),
        check("log_status", F.col("status").isin(PROCESSING, SUCCESS, FAIL)),
    ]
    trip_rules = [
        check("silver_time_type", ~has_invalid_time()),
        not_null("weekly_key_not_null", "region", "datetime"),
        unique("silver_key_unique", F.col("similarity_key")),
    ]
    trips = with_departure(bronze).withColumn("similarity_key", similarity_key())
    origins = bronze.filter(F.col("feed") == CELL_PHONE.name).select(
        "region", "origin_coord"
    )
    return [
        GuardedWrite("checked.log_events", log_events, log_rules),
        GuardedWrite("checked.trips", trips, trip_rules),
        GuardedWrite(
            "checked.region_origins",
            origins,
            [not_null("dimension_key_not_null", "region")],
        ),
    ]


def write_guarded(run: Run, writes: Sequence[GuardedWrite]) -> DataFrame:
    """Evaluate all rules, execute the writes that pass, and return the validation report.

    A write with a violated rule is logged as a failed step and leaves its table unchanged.
    """
    report = checkpoint(
        reduce(
            DataFrame.unionByName,
            (
                evaluate_rules(write.rows, write.rules).withColumn("write", F.lit(i))
                for i, write in enumerate(writes)
            ),
        )
    )

    def validate_and_append(index: int, write: GuardedWrite) -> int:
        raise_on_violations(report.filter(F.col("write") == index))
        table = run.warehouse.table(
            TableSpec(write.table_name, write.rows.schema.toNullable().toDDL())
        )
        return table.append(write.rows)

    for index, write in enumerate(writes):
        run.step(write.table_name, None, partial(validate_and_append, index, write))
    return report.drop("write")
