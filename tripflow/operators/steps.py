"""Derive the current state of each step from run log events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import micros_between

# Step statuses recorded in the run log.
PROCESSING = "processing"
SUCCESS = "success"
FAIL = "fail"


def get_latest_steps(events: DataFrame, *columns: str) -> DataFrame:
    """Return the latest event for each `log_id`. Nulls in that event overwrite earlier values.

    Pass `columns` to avoid shuffling the others, such as long error messages.
    """
    columns = columns or [
        name for name in events.columns if name not in ("log_id", "event_id")
    ]
    latest_df = events.groupBy("log_id").agg(
        F.max_by(F.struct(*columns), "event_id").alias("step")
    )
    return latest_df.select("log_id", "step.*")


def has_status(*statuses: str) -> Column:
    """Check whether `status` is in `statuses`. Never null, so the negation includes null and unknown statuses."""
    return F.coalesce(F.col("status").isin(*statuses), F.lit(False))


def duration_micros() -> Column:
    """Return a step's duration in microseconds: null if unfinished, and negative if the clock was set back."""
    return micros_between("execution_start", "execution_end")
