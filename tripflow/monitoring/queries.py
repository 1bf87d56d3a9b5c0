"""Run the alerts and reports on the `log_events` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.monitoring.alerts import (
    find_failure_streaks,
    find_slow_steps,
    find_stale_periods,
)
from tripflow.monitoring.reports import build_daily_report, summarise_runs
from tripflow.sources.datasets import read_log_events


def slow_step_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on steps that took much longer than recent steps for the same table."""
    return find_slow_steps(read_log_events(spark, data_dir))


def failure_streak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on loads with three or more consecutive failures, and report when they recovered."""
    return find_failure_streaks(read_log_events(spark, data_dir))


def table_freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a table went more than a day without a successful refresh."""
    return find_stale_periods(read_log_events(spark, data_dir))


def refresh_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each refresh run from its logged steps."""
    return summarise_runs(read_log_events(spark, data_dir))


def step_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load counts, failures, throughput and the most common error per table and day."""
    return build_daily_report(read_log_events(spark, data_dir))
