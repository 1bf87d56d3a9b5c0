"""Report load status from run log events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.documents import to_json_document
from tripflow.functions.times import format_timestamp
from tripflow.operators.ordered import top_n_rows
from tripflow.operators.steps import get_latest_steps, duration_micros
from tripflow.session import BROADCAST_ROWS
from tripflow.warehouse.schemas import WEEKLY_STATS

STEP_COLUMNS = (
    "table_name",
    "source_file",
    "execution_start",
    "execution_end",
    "status",
    "records_inserted",
    "error_message",
)

# Placeholder end time for a step that has not finished.
MISSING_END_TIME = "None"


def get_latest_statuses(events: DataFrame) -> DataFrame:
    """Return the status and end time of each table's most recently started step, also as a JSON `document`."""
    steps = get_latest_steps(
        events, "table_name", "execution_start", "execution_end", "status"
    )
    latest_step = F.max_by(
        F.struct("status", "execution_end"), F.struct("execution_start", "log_id")
    )
    return (
        steps.groupBy("table_name")
        .agg(latest_step.alias("step"))
        .select(
            "table_name",
            F.col("step.status").alias("last_event"),
            F.coalesce(
                format_timestamp("step.execution_end"), F.lit(MISSING_END_TIME)
            ).alias("last_execution_on"),
        )
        .withColumn(
            "document",
            to_json_document(
                "last_event", F.col("table_name").alias("table"), "last_execution_on"
            ),
        )
    )


def get_latest_status(
    events: DataFrame, table_name: str = WEEKLY_STATS.name
) -> DataFrame:
    """Return `get_latest_statuses` for one table, or an empty DataFrame if it was never loaded.

    Only steps that reference the table are aggregated.
    """
    matches_table = F.col("table_name") == table_name
    # A later event may change a step's table name, so select steps by ID and aggregate all of their events.
    step_ids = events.filter(matches_table).select("log_id").distinct()
    can_broadcast = step_ids.count() <= BROADCAST_ROWS.of(events.sparkSession)
    step_events = events.join(
        F.broadcast(step_ids) if can_broadcast else step_ids, "log_id", "left_semi"
    )
    return get_latest_statuses(step_events).filter(matches_table)


def with_duration(steps: DataFrame) -> DataFrame:
    """Select the audit columns from the latest step records and add `execution_time_us`."""
    return steps.select(
        "log_id", *STEP_COLUMNS, duration_micros().alias("execution_time_us")
    )


def list_steps(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` steps by start time, numbered by `position`."""
    return top_n_rows(
        get_latest_steps(events, *STEP_COLUMNS), ["execution_start", "log_id"], limit
    )
