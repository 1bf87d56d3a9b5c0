"""Alerts for slow steps, repeated load failures and stale tables.

The log has few distinct table names but keeps growing, so these queries avoid sorting a table's steps in a single task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.statistics import array_median
from tripflow.functions.times import MICROS_PER_SECOND, epoch_seconds, micros_between
from tripflow.operators.ordered import with_preceding, with_running_total
from tripflow.operators.steps import (
    FAIL,
    SUCCESS,
    get_latest_steps,
    duration_micros,
    has_status,
)


def find_slow_steps(
    events_df: DataFrame, window_size: int = 20, min_history: int = 5, factor: float = 3
) -> DataFrame:
    """Find successful steps that took over `factor` times the median of their table's previous `window_size` successes."""
    durations_df = (
        get_latest_steps(
            events_df, "table_name", "execution_start", "execution_end", "status"
        )
        .filter(has_status(SUCCESS) & (duration_micros() >= 0))
        .select(
            "log_id", "table_name", "execution_start", duration_micros().alias("micros")
        )
    )
    baseline = array_median("preceding")
    return (
        with_preceding(
            durations_df,
            ["table_name"],
            ["execution_start", "log_id"],
            "micros",
            window_size,
        )
        .filter(
            (F.size("preceding") >= min_history) & (F.col("micros") > factor * baseline)
        )
        .select(
            "log_id",
            "table_name",
            "execution_start",
            (F.col("micros") / MICROS_PER_SECOND).alias("duration_s"),
            (baseline / MICROS_PER_SECOND).alias("baseline_s"),
        )
    )


def find_failure_streaks(events_df: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of consecutive failures per table and source file, with the recovery time if there is one."""
    key_columns = ["table_name", "source_file"]
    order_columns = ["execution_start", "log_id"]
    steps_df = get_latest_steps(
        events_df, *key_columns, "execution_start", "status", "error_message"
    )
    is_success = has_status(SUCCESS)
    running_totals_df = with_running_total(
        steps_df.filter(has_status(SUCCESS, FAIL)),
        key_columns,
        order_columns,
        is_success.cast("int"),
        "successes",
    )
    # Gaps and islands: a streak's failures and the success that ends it share the same count of prior successes.
    streak_id = F.col("successes") - is_success.cast("int")
    failure_sort_key = F.when(~is_success, F.struct(*order_columns))
    return (
        running_totals_df.groupBy(*key_columns, streak_id)
        .agg(
            F.count(failure_sort_key).alias("failures"),
            F.min(failure_sort_key).alias("first"),
            F.max(failure_sort_key).alias("last"),
            F.max_by("error_message", failure_sort_key).alias("last_error"),
            F.min(F.when(is_success, F.col("execution_start"))).alias("recovered_at"),
        )
        .filter(F.col("failures") >= min_failures)
        .select(
            F.col("first.log_id").alias("first_log_id"),
            *key_columns,
            "failures",
            F.col("first.execution_start").alias("first_failed_at"),
            F.col("last.execution_start").alias("last_failed_at"),
            "last_error",
            "recovered_at",
        )
    )


def find_stale_periods(
    events_df: DataFrame, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find periods, including ongoing ones, in which a table was not refreshed for longer than `max_age`.

    The latest start time in the log is used as the current time. Refreshes are grouped into time buckets of `max_age`.
    A stale period cannot fit within one bucket, so only each bucket's first and last refresh need to be compared.
    """
    steps_df = get_latest_steps(
        events_df, "table_name", "execution_start", "execution_end", "status"
    )
    now = steps_df.agg(F.max("execution_start")).scalar()
    time_bucket = F.floor(
        epoch_seconds("execution_end") / max_age.total_seconds()
    ).alias("slot")
    gap_micros = micros_between("refreshed_at", F.coalesce("next_refresh_at", now))
    return (
        steps_df.filter(has_status(SUCCESS) & F.isnotnull("execution_end"))
        .groupBy("table_name", time_bucket)
        .agg(
            F.min("execution_end").alias("first"),
            F.max("execution_end").alias("refreshed_at"),
        )
        .withColumn(
            "next_refresh_at",
            F.lead("first").over(Window.partitionBy("table_name").orderBy("slot")),
        )
        .withColumn("gap", gap_micros)
        .filter(F.col("gap") > max_age // timedelta(microseconds=1))
        .select(
            "table_name",
            "refreshed_at",
            "next_refresh_at",
            F.expr(f"gap div {MICROS_PER_SECOND} AS gap_s"),
        )
    )
