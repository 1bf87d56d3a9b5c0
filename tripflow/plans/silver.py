"""Merge the feeds into silver, deduplicating trips by similarity key across all history."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import FEEDS, Feed
from tripflow.functions.keys import prefix_cell, trip_id
from tripflow.functions.times import as_date, month_start
from tripflow.operators.trips import (
    has_invalid_time,
    silver_trips,
    unusable_reason,
    with_departure,
)
from tripflow.plans.increments import (
    register_silver_write,
    read_bronze_increment,
    read_after_watermark,
)
from tripflow.sources.scratch import Snapshot, snapshot
from tripflow.warehouse import Run, Step, Warehouse
from tripflow.warehouse.run_log import Outcome, attempt, run_with_failure_isolation
from tripflow.warehouse.schemas import REJECTED_TRIPS, RELEASED_ROWS, SILVER_TRIPS

# Load ID for rows passed in directly instead of being read from the bronze tables.
DIRECT_LOAD = "direct"


def load_silver(
    run: Run,
    bronze: DataFrame | None = None,
    *,
    incremental: bool = False,
    past_mark: bool = False,
    strict: bool = False,
    time_forms: Collection[str] = (),
) -> list[Step]:
    """Insert new trips into silver and quarantine invalid rows, logging one step per feed.

    Existing trips are never updated. Rows are read and parsed once for all feeds; if that fails,
    each feed is retried separately so that a failing feed does not block the others.

    If `bronze` is omitted, the warehouse's bronze tables are read; `incremental` limits this to loads that
    no run has yet merged for all feeds. If `bronze` is given, all its rows are processed; `past_mark` limits
    this to rows extracted after the last such run's watermark. `strict` fails the whole feed on an
    unparseable timestamp instead of quarantining the row. `time_forms` names additional timestamp formats
    to accept, from `OPTIONAL_TIME_PATTERNS`.
    """

    def process_increment() -> dict[Feed, Outcome]:
        increment = read_bronze_increment(
            run.warehouse, SILVER_TRIPS.name, bronze, incremental
        )
        if past_mark:
            increment = read_after_watermark(
                run.warehouse, SILVER_TRIPS.name, increment.rows
            )
        outcomes = _merge_feeds(run, with_departure(increment.rows, time_forms), strict)
        if not any(isinstance(outcome, Exception) for outcome in outcomes.values()):
            # The trips are already written. If the commit fails, the next run safely reprocesses them.
            attempt(increment.commit)
        return outcomes

    open_steps = run.open((SILVER_TRIPS.name, get_step_source(feed)) for feed in FEEDS)
    outcomes = attempt(process_increment)
    if isinstance(outcomes, Exception):
        outcomes = dict.fromkeys(FEEDS, outcomes)
    return run.close(open_steps, (outcomes[feed] for feed in FEEDS))


def get_step_source(feed: Feed) -> str:
    """Return the source name recorded in the run log for a feed's silver step."""
    return f"Step: {feed.table_name}"


def silver_rows(run: Run, bronze: DataFrame, write_no: int | None = None) -> DataFrame:
    """Return the preferred row for each similarity key, in the silver table's schema."""
    trip_columns = [
        "region",
        "origin_geohash",
        "destination_geohash",
        "departure_time",
        "datasource",
    ]
    trips = silver_trips(
        _with_load_id(bronze),
        *trip_columns,
        "feed",
        "extracted_at",
        "load_id",
        "row_id",
    )
    derived_columns = {
        "trip_id": trip_id("similarity_key"),
        "write_no": F.lit(write_no).cast("long"),
        "departure_month": month_start("departure_time"),
    }
    return trips.withColumns(derived_columns | run.stamps("silver"))


def quarantine_invalid_rows(warehouse: Warehouse, bronze: DataFrame) -> int:
    """Idempotently quarantine invalid rows with their rejection reasons. Returns the number inserted."""
    return _quarantine(
        warehouse,
        _validate_rows(with_departure(bronze).filter(F.isnotnull(unusable_reason()))),
    )


def insert_trips(run: Run, valid_rows: DataFrame) -> int:
    """Insert new trips from valid rows into silver, without logging. Returns the number inserted."""
    return _insert_trips(run, _validate_rows(with_departure(valid_rows)))["count"]


def count_invalid_timestamps(
    bronze: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> dict[Feed, int]:
    """Count the rows with an unparseable timestamp in each feed."""
    invalid_rows = with_departure(_filter_by_feeds(bronze, feeds)).filter(
        has_invalid_time()
    )
    return dict(zip(feeds, invalid_rows.agg(*map(_count_feed_rows, feeds)).first()))


def _merge_feeds(run: Run, bronze: DataFrame, strict: bool) -> dict[Feed, Outcome]:
    def merge(feeds: Sequence[Feed]) -> dict[Feed, int]:
        # Unknown feeds have no step of their own, so their rows are only included when all feeds merge together.
        validated = _validate_rows(
            bronze
            if len(feeds) == len(FEEDS) and not strict
            else _filter_by_feeds(bronze, feeds)
        )
        # Insert trips last, so that a failed attempt writes none and the retry counts them.
        _quarantine(run.warehouse, validated)
        insert_counts = _insert_trips(run, validated)
        return {feed: insert_counts[feed.name] for feed in feeds}

    failures = _get_timestamp_failures(bronze) if strict else {}
    return failures | run_with_failure_isolation(
        [feed for feed in FEEDS if feed not in failures], merge
    )


def _validate_rows(bronze: DataFrame) -> Snapshot:
    """Validate `with_departure` output in one pass, setting `reason` on invalid rows and collecting affected dates.

    The raw strings of valid rows are pruned to the parts needed to build their trips.
    """
    df = _with_load_id(bronze).withColumns(
        {"reason": unusable_reason(), "load_month": month_start("extracted_at")}
    )
    is_valid = F.isnull("reason")
    projections = {
        name: prefix_cell(name) for name in ("origin_coord", "destination_coord")
    } | {"datetime": None}
    pruned = df.withColumns(
        {
            name: F.when(is_valid, expr).otherwise(F.col(name))
            for name, expr in projections.items()
        }
    )
    return snapshot(
        pruned.drop("inserted_at", "layer", "source_file"),
        days=F.collect_set(F.when(is_valid, F.unix_date(as_date("departure_time")))),
        months=F.collect_set(F.when(is_valid, month_start("departure_time"))),
        load_months=F.collect_set(F.when(~is_valid, F.col("load_month"))),
    )


def _quarantine(warehouse: Warehouse, validated: Snapshot) -> int:
    key = list(REJECTED_TRIPS.key)
    months = validated.metrics["load_months"]
    rejects = validated.rows.filter(F.isnotnull("reason")).dropDuplicates(key)
    released = warehouse.table(RELEASED_ROWS)
    if not released.is_blank():
        rejects = rejects.join(released.read(months), key, "left_anti")
    return warehouse.table(REJECTED_TRIPS).insert_absent(rejects, months)["count"]


def _insert_trips(run: Run, validated: Snapshot) -> dict[str, int]:
    # The similarity key includes the departure hour, so only existing trips from the same day can match.
    same_day = F.expr(
        f"unix_date(date(departure_time)) IN ({', '.join(map(str, validated.metrics['days'] or [0]))})"
    )
    months = validated.metrics["months"]
    trips = silver_rows(
        run, validated.rows, register_silver_write(run.warehouse, months)
    )
    feed_counts = {feed.name: _count_feed_rows(feed) for feed in FEEDS}
    return run.warehouse.table(SILVER_TRIPS).insert_absent(
        trips, months, same_day, **feed_counts
    )


def _get_timestamp_failures(bronze: DataFrame) -> dict[Feed, Outcome]:
    outcomes = run_with_failure_isolation(
        FEEDS, lambda feeds: count_invalid_timestamps(bronze, feeds)
    )
    return {
        feed: (
            outcome
            if isinstance(outcome, Exception)
            else ValueError(f"{outcome} rows have an unreadable time")
        )
        for feed, outcome in outcomes.items()
        if outcome
    }


def _filter_by_feeds(bronze: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    return bronze.filter(F.col("feed").isin([feed.name for feed in feeds]))


def _count_feed_rows(feed: Feed) -> Column:
    return F.count_if(F.col("feed") == feed.name)


def _with_load_id(bronze: DataFrame) -> DataFrame:
    return (
        bronze
        if "load_id" in bronze.columns
        else bronze.withColumn("load_id", F.lit(DIRECT_LOAD))
    )
