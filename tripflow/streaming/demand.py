"""Incrementally update demand metrics from a stream of bronze rows."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.points import distance_km, make_point
from tripflow.functions.times import as_date, month_start
from tripflow.operators.box_counts import BoxCounter
from tripflow.operators.keyed import filter_new_keys
from tripflow.operators.trips import located_rows, filter_usable_rows
from tripflow.plans.origins import journey_origins
from tripflow.serving.areas import parse_areas
from tripflow.session import run_concurrently
from tripflow.sources.scratch import snapshot
from tripflow.streaming.sinks import Sink, accumulate_idempotently
from tripflow.warehouse.schemas import TableSpec

# An inactivity gap of at least this length ends a provider's session.
SESSION_GAP = timedelta(days=1)

SLIDING_DEMAND = TableSpec(
    "gold.sliding_demand",
    "region string, window_start timestamp_ntz, trips bigint, total_km double, batch_id bigint, month date",
    key=("region", "window_start"),
    partition_by="month",
)

# The journey hashes seen in each batch. A replay appends duplicate rows, which is harmless.
SEEN_JOURNEYS = TableSpec(
    "silver.seen_journeys",
    "journey binary, batch_id bigint, month date",
    partition_by="month",
)

AREA_WEEKS = TableSpec(
    "gold.area_weeks",
    "area_id bigint, week_start date, trips bigint, batch_id bigint, month date",
    key=("area_id", "week_start"),
    partition_by="month",
)

PROVIDER_SESSIONS = TableSpec(
    "gold.provider_sessions",
    "region string, datasource string, first_departure timestamp_ntz, last_departure timestamp_ntz, "
    "trips bigint, batch_id bigint, last_month date",
    key=("region", "datasource", "first_departure"),
    partition_by="last_month",
)


def maintain_sliding_demand(
    bronze: DataFrame, sink: Sink, length: str = "24 hours", slide: str = "6 hours"
) -> StreamingQuery:
    """Count geolocated rows and sum their kilometres per region over sliding windows of departure time."""
    trips = located_rows(bronze).select(
        "region", "departure_time", distance_km("origin", "destination").alias("km")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_totals = (
            batch_df.groupBy("region", F.window("departure_time", length, slide))
            .agg(F.count("*").alias("trips"), F.sum("km").alias("total_km"))
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "month": month_start("window.start"),
                }
            )
        )
        accumulate_idempotently(
            sink.warehouse.table(SLIDING_DEMAND), window_totals.drop("window"), batch_id
        )

    return sink.start("sliding-demand", trips, write_batch)


def maintain_area_counts(
    bronze: DataFrame, requests: DataFrame, sink: Sink
) -> StreamingQuery:
    """Count the journeys that start in each requested area per week, deduplicating across batches."""
    area_counter = BoxCounter(parse_areas(requests).filter("valid"), ["region"])

    def update_counts(new_journeys: DataFrame, batch_id: int) -> None:
        weekly_counts = area_counter.count(new_journeys, by=["week_start"]).select(
            "area_id",
            "week_start",
            F.col("points").alias("trips"),
            month_start("week_start").alias("month"),
        )
        accumulate_idempotently(
            sink.warehouse.table(AREA_WEEKS), weekly_counts, batch_id
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_table = sink.warehouse.table(SEEN_JOURNEYS)
        staged = seen_table.stage(
            _extract_journey_origins(batch_df).withColumn("batch_id", F.lit(batch_id))
        )
        # Deduplicate against earlier batches only, so a replay finds the same new journeys.
        previously_seen = seen_table.read(staged.partitions).filter(
            F.col("batch_id") < batch_id
        )
        new_journeys = filter_new_keys(staged.rows, previously_seen, ["journey"])
        run_concurrently(
            batch_df.sparkSession,
            partial(update_counts, new_journeys, batch_id),
            partial(seen_table.append, staged.rows),
        )

    return sink.start("area-counts", bronze, write_batch)


def maintain_provider_sessions(bronze: DataFrame, sink: Sink) -> StreamingQuery:
    """Sessionise departures by region and datasource, using a 24-hour inactivity gap.

    A late row can bridge a gap, so each batch is merged with the stored sessions it could extend:
    those that end no more than `SESSION_GAP` before its earliest departure.
    """
    provider_keys = ["region", "datasource"]
    departures = filter_usable_rows(bronze.filter(F.isnotnull("datasource"))).select(
        *provider_keys, "departure_time"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A session gap cannot occur within one day, so pre-aggregate to one span per provider and day before sorting.
        spans = batch_df.groupBy(
            *provider_keys, as_date("departure_time").alias("day")
        ).agg(
            F.min("departure_time").alias("first_departure"),
            F.max("departure_time").alias("last_departure"),
            F.count("*").alias("trips"),
            F.lit(batch_id).alias("batch_id"),
        )
        lookback_month = month_start(F.col("first_departure") - F.lit(SESSION_GAP))
        daily_spans = snapshot(
            spans.drop("day"), first_month=F.min(lookback_month).cast("string")
        )
        if not daily_spans.count:
            return
        table = sink.warehouse.table(PROVIDER_SESSIONS)
        affected_months = [
            month
            for month in table.partitions()
            if month >= daily_spans.metrics["first_month"]
        ]
        existing = table.read(affected_months).select(daily_spans.rows.columns)
        is_replay = not existing.filter(F.col("batch_id") >= batch_id).isEmpty()
        if not is_replay:
            table.replace(
                _merge_session_spans(
                    existing.unionByName(daily_spans.rows), provider_keys
                ),
                affected_months,
            )

    return sink.start("provider-sessions", departures, write_batch)


def _extract_journey_origins(bronze: DataFrame) -> DataFrame:
    origins = journey_origins(bronze).withColumnRenamed("departure_month", "month")
    return origins.withColumn("point", make_point("lon", "lat")).drop("lon", "lat")


def _merge_session_spans(spans: DataFrame, provider_keys: list[str]) -> DataFrame:
    provider_window = Window.partitionBy(*provider_keys).orderBy("first_departure")
    max_previous_end = F.max("last_departure").over(
        provider_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("pause", F.col("first_departure") - max_previous_end)
        .withColumn(
            "session",
            F.count_if(F.col("pause") >= F.lit(SESSION_GAP)).over(provider_window),
        )
        .groupBy(*provider_keys, "session")
        .agg(
            F.min("first_departure").alias("first_departure"),
            F.max("last_departure").alias("last_departure"),
            F.sum("trips").alias("trips"),
            F.max("batch_id").alias("batch_id"),
        )
        .withColumn("last_month", month_start("last_departure"))
    )
