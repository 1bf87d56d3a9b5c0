"""Per-run and daily summaries of the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import MICROS_PER_SECOND, as_date
from tripflow.operators.steps import (
    FAIL,
    SUCCESS,
    get_latest_steps,
    duration_micros,
    has_status,
)

_METRIC_COLUMNS = ("execution_start", "execution_end", "status", "records_inserted")


def summarise_runs(events: DataFrame) -> DataFrame:
    """Return the outcome, time span, inserted row count and slowest step of each refresh run."""
    failed_steps = F.count_if(has_status(FAIL))
    open_steps = F.count_if(~has_status(SUCCESS, FAIL))
    slowest_first = F.when(
        F.isnotnull("execution_end"), F.struct(-duration_micros(), "log_id")
    )
    return (
        get_latest_steps(events, "run_id", *_METRIC_COLUMNS)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("step_count"),
            failed_steps.alias("failed_steps"),
            open_steps.alias("open_steps"),
            F.when(failed_steps > 0, "failed")
            .when(open_steps > 0, "incomplete")
            .otherwise("success")
            .alias("outcome"),
            F.min("execution_start").alias("started_at"),
            F.max("execution_end").alias("ended_at"),
            F.zeroifnull(
                F.sum(F.when(has_status(SUCCESS), F.col("records_inserted")))
            ).alias("records"),
            F.min_by("log_id", slowest_first).alias("slowest_log_id"),
        )
    )


def build_daily_report(events: DataFrame) -> DataFrame:
    """Return step counts, failures, throughput and the most common error pattern per table and day.

    Errors share a pattern if their first lines differ only in numbers.
    """
    has_throughput = (
        has_status(SUCCESS) & F.isnotnull("records_inserted") & (duration_micros() > 0)
    )
    error_pattern = F.regexp_replace(
        F.substring_index("error_message", "\n", 1), "[0-9]+", "#"
    )
    stats_by_error = (
        get_latest_steps(events, "table_name", "error_message", *_METRIC_COLUMNS)
        .withColumns(
            {
                "run_date": as_date("execution_start"),
                "error": F.when(has_status(FAIL), error_pattern),
            }
        )
        .groupBy("table_name", "run_date", "error")
        .agg(
            F.count("*").alias("step_count"),
            F.count_if(has_status(SUCCESS)).alias("successes"),
            F.count_if(has_status(FAIL)).alias("failures"),
            F.sum(F.when(has_throughput, F.col("records_inserted"))).alias("records"),
            F.sum(F.when(has_throughput, duration_micros() / MICROS_PER_SECOND)).alias(
                "seconds"
            ),
        )
    )
    most_frequent_first = F.when(
        F.isnotnull("error"), F.struct(-F.col("failures"), "error")
    )
    return stats_by_error.groupBy("table_name", "run_date").agg(
        *(F.sum(name).alias(name) for name in ("step_count", "successes", "failures")),
        (F.sum("records") / F.sum("seconds")).alias("rows_per_second"),
        F.min_by("error", most_frequent_first).alias("top_error"),
    )
