"""Test ties, nulls and boundary cases in the run-log reports, using synthetic logs and hand-computed results."""

from datetime import date, datetime, timedelta

from tests.rows import make_log_event, table, values
from tripflow.monitoring.alerts import (
    find_failure_streaks,
    find_slow_steps,
    find_stale_periods,
)
from tripflow.monitoring.reports import build_daily_report, summarise_runs

START = datetime(2024, 5, 20)


def step(start_minute, status="success", seconds=10, **overrides):
    start = START + timedelta(minutes=start_minute)
    end = None if seconds is None else start + timedelta(seconds=seconds)
    return make_log_event(f"step {start_minute:05}", status, start, end) | overrides


def log(spark, *steps):
    return table(spark, "log_events", steps)


def test_slow_step_must_exceed_three_times_median_of_at_least_five_prior_steps(spark):
    # The fifth step has too little history, and the sixth is exactly three times the median of 3.
    durations = [1, 2, 3, 4, 100, 9, 10.75]
    ignored_steps = [
        step(20, "fail", 500),
        step(21, seconds=None),
        step(22, seconds=-5),
    ]
    slow_steps_df = find_slow_steps(
        log(
            spark,
            *(step(n, seconds=seconds) for n, seconds in enumerate(durations)),
            *ignored_steps,
        )
    )
    assert values(slow_steps_df, "log_id", "duration_s", "baseline_s") == [
        ("step 00006", 10.75, 3.5)
    ]


def test_failure_streaks_ignore_open_steps_and_group_null_source_separately(spark):
    statuses = ["fail", "fail", None, "processing", "fail", "success", "fail", "fail"]
    file_steps = [
        step(n, status, source_file="a.csv", error_message=f"error {n}")
        for n, status in enumerate(statuses)
    ]
    streaks_df = find_failure_streaks(
        log(spark, *file_steps, *(step(n, "fail") for n in (10, 11, 12)))
    )
    assert values(
        streaks_df, "source_file", "failures", "last_error", "recovered_at"
    ) == [
        (None, 3, None, None),
        ("a.csv", 3, "error 4", START + timedelta(minutes=5)),
    ]


def test_stale_periods_exceed_one_day_and_include_ongoing_gap(spark):
    minutes_per_day = 24 * 60
    steps = [
        step(0, seconds=0),
        step(minutes_per_day, seconds=0),
        step(2 * minutes_per_day, seconds=0.5),
        step(4 * minutes_per_day, "fail"),
    ]
    assert values(
        find_stale_periods(log(spark, *steps)), "gap_s", "next_refresh_at"
    ) == [
        (86_400, START + timedelta(days=2, seconds=0.5)),
        (172_799, None),
    ]


def test_run_summary_treats_null_status_as_open_and_breaks_ties_by_id(spark):
    first_run_steps = [
        step(0, records_inserted=5),
        step(1),
        step(2, None, None, records_inserted=7),
    ]
    summary_df = summarise_runs(
        log(spark, *first_run_steps, step(3, "fail", None, run_id=2))
    )
    assert values(
        summary_df,
        "run_id",
        "open_steps",
        "outcome",
        "records",
        "slowest_log_id",
        "ended_at",
    ) == [
        (1, 1, "incomplete", 5, "step 00000", START + timedelta(seconds=70)),
        (2, 0, "failed", 0, None, None),
    ]


def test_daily_report_skips_unmeasurable_steps_and_groups_errors_by_pattern(spark):
    successes = [
        step(0, records_inserted=50),
        step(1),
        step(2, seconds=0, records_inserted=999),
    ]
    messages = ["row 1 bad\nat line 2", "row 22 bad", "zone", "zone", None, None, None]
    failures = [
        step(10 + n, "fail", error_message=message)
        for n, message in enumerate(messages)
    ]
    report_df = build_daily_report(
        log(spark, *successes, *failures, step(24 * 60, "Success"))
    )
    assert values(
        report_df,
        "run_date",
        "step_count",
        "successes",
        "failures",
        "rows_per_second",
        "top_error",
    ) == [
        (date(2024, 5, 20), 10, 3, 7, 5.0, "row # bad"),
        (date(2024, 5, 21), 1, 0, 0, None, None),
    ]
