"""Stream the run log to publish table statuses and alert on steps that do not complete normally."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.times import month_start, timestamp_literal
from tripflow.operators.keyed import filter_new_keys, upserted
from tripflow.operators.steps import FAIL, PROCESSING, SUCCESS, has_status
from tripflow.sources.scratch import snapshot
from tripflow.streaming.sinks import Sink
from tripflow.warehouse import Warehouse
from tripflow.warehouse.schemas import TableSpec

STEP_TIMEOUT = timedelta(minutes=30)

_STATUS_SCHEMA = "table_name string, log_id string, last_event string, last_execution_on timestamp_ntz"
STATUS_FEED = TableSpec("audit.status_feed", f"{_STATUS_SCHEMA}, batch_id bigint")
# The latest status feed row for each table.
CURRENT_STATUSES = TableSpec("audit.current_statuses", _STATUS_SCHEMA)

_STEP_SCHEMA = "log_id string, table_name string, started_at timestamp_ntz, closed_at timestamp_ntz"
# Open steps that may still time out, plus the most recently started step, which supplies the current event time.
WATCHED_STEPS = TableSpec(
    "audit.watched_steps",
    f"{_STEP_SCHEMA}, was_opened boolean, last_start timestamp_ntz",
    key=("log_id",),
)
STEP_ALERTS = TableSpec(
    "audit.step_alerts",
    f"{_STEP_SCHEMA}, alert string, month date",
    ("log_id",),
    partition_by="month",
)


def publish_statuses(events: DataFrame, sink: Sink) -> StreamingQuery:
    """Append each table status change to the status feed for downstream consumers.

    The state store holds only the latest event per table, so a late event never reverts a status.
    """
    status = F.struct(
        "log_id",
        F.col("status").alias("last_event"),
        F.col("execution_end").alias("last_execution_on"),
    )
    latest_status = F.max_by(status, F.struct("execution_start", "log_id", "event_id"))
    statuses = (
        events.groupBy("table_name")
        .agg(latest_status.alias("status"))
        .select("table_name", "status.*")
    )

    is_first_batch = True

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        feed_table, current_table = sink.warehouse.table(
            STATUS_FEED
        ), sink.warehouse.table(CURRENT_STATUSES)
        changes = snapshot(batch_df.subtract(current_table.read()))
        if changes.count:
            # Only the first batch after startup can be a replay of one published before a crash.
            if (
                not is_first_batch
                or feed_table.read().filter(F.col("batch_id") == batch_id).isEmpty()
            ):
                feed_table.append(changes.rows.withColumn("batch_id", F.lit(batch_id)))
            current_table.replace(
                upserted(current_table.read(), changes.rows, ["table_name"])
            )
        is_first_batch = False

    return sink.start_aggregate("status-feed", statuses, write_batch)


def get_published_statuses(warehouse: Warehouse) -> DataFrame:
    """Return the latest published status for each table."""
    return warehouse.table(CURRENT_STATUSES).read()


def watch_steps(
    events: DataFrame, sink: Sink, timeout: timedelta = STEP_TIMEOUT
) -> StreamingQuery:
    """Maintain a table of `hung`, `overran` and `never_opened` step alerts.

    A stateful aggregation pairs each step's start and end events. Each batch re-evaluates the updated steps and
    those still open, so a late event can change or clear an alert. Only the affected month partitions are rewritten.
    The latest start time in the log is used as the current time.
    """
    steps = events.groupBy("log_id").agg(
        F.max_by("table_name", "event_id").alias("table_name"),
        F.min("execution_start").alias("started_at"),
        F.min(F.when(has_status(SUCCESS, FAIL), F.col("execution_end"))).alias(
            "closed_at"
        ),
        F.bool_or(has_status(PROCESSING)).alias("was_opened"),
        F.max("execution_start").alias("last_start"),
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        watched_table = sink.warehouse.table(WATCHED_STEPS)
        alerts_table = sink.warehouse.table(STEP_ALERTS)
        # A late event can move a step's start earlier, so an existing alert may be in any month of this range.
        month_range = F.sequence(
            month_start("started_at"),
            month_start("last_start"),
            F.expr("INTERVAL 1 MONTH"),
        )
        months = F.array_distinct(F.flatten(F.collect_set(month_range))).cast(
            "array<string>"
        )
        candidates = snapshot(
            upserted(watched_table.read(), batch_df, ["log_id"]),
            now=F.max("last_start"),
            months=months,
        )
        if not candidates.count:
            return
        now = candidates.metrics["now"]
        affected_months = candidates.metrics["months"]
        classified = candidates.rows.withColumns(
            {"alert": _classify_alert(now, timeout), "month": month_start("started_at")}
        )
        retained = filter_new_keys(
            alerts_table.read(affected_months), classified, ["log_id"]
        )
        alerts_table.replace(
            retained.unionByName(
                classified.filter(F.isnotnull("alert")).select(retained.columns)
            ),
            affected_months,
        )
        can_time_out = F.isnull("closed_at") & ~F.col("alert").eqNullSafe("hung")
        watched_table.replace(
            classified.filter(
                can_time_out | (F.col("last_start") == timestamp_literal(now))
            )
        )

    return sink.start_aggregate("step-alerts", steps, write_batch)


def _classify_alert(now: datetime, timeout: timedelta) -> Column:
    deadline = F.col("started_at") + F.lit(timeout)
    return (
        F.when(F.isnull("closed_at") & (timestamp_literal(now) > deadline), "hung")
        .when(F.col("closed_at") > deadline, "overran")
        .when(~F.col("was_opened"), "never_opened")
    )
