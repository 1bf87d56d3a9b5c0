"""Demand over time. Trips are pre-aggregated so that window functions run over time buckets, not raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geohash import point_to_cell
from tripflow.functions.statistics import array_median
from tripflow.functions.times import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    as_date,
    epoch_seconds,
    from_epoch_seconds,
    month_start,
    week_start,
)
from tripflow.operators.joins import lookup_join
from tripflow.operators.keyed import most_common
from tripflow.operators.regions import with_country
from tripflow.sources.scratch import checkpoint, snapshot

HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY


def build_weekly_series(trips: DataFrame, moving_avg_weeks: int = 4) -> DataFrame:
    """Return gap-filled trip counts per region and ISO week, with week-over-week growth and a moving average."""
    week_window = Window.partitionBy("region").orderBy("week_start")
    gap_end = F.coalesce(
        F.date_sub(F.lead("week_start").over(week_window), DAYS_PER_WEEK), "week_start"
    )
    gap_filled = (
        trips.groupBy("region", week_start("departure_time").alias("week_start"))
        .count()
        .withColumn("empty_days", F.datediff(gap_end, "week_start"))
        .withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), "empty_days", F.lit(DAYS_PER_WEEK)))
        )
        .select(
            "region",
            F.date_add("week_start", "ahead").alias("week_start"),
            F.when(F.col("ahead") == 0, F.col("count"))
            .otherwise(0)
            .alias("total_trips"),
        )
    )
    previous_trips = F.lag("total_trips").over(week_window)
    return gap_filled.select(
        "region",
        "week_start",
        F.extract(F.lit("YEAROFWEEK"), "week_start").alias("iso_year"),
        F.weekofyear("week_start").alias("week_number"),
        "total_trips",
        F.try_divide(F.col("total_trips") - previous_trips, previous_trips).alias(
            "growth"
        ),
        F.avg("total_trips")
        .over(week_window.rowsBetween(1 - moving_avg_weeks, 0))
        .alias("moving_avg"),
    )


def build_country_rollup(trips: DataFrame, places: DataFrame) -> DataFrame:
    """Count trips, active days and datasources per country, region and month, with subtotals at each `level`."""
    # Pre-aggregate by day, because the rollup replicates its input for every level and distinct count.
    daily_counts = checkpoint(
        trips.groupBy(
            "region", as_date("departure_time").alias("day"), "datasource"
        ).count()
    )
    country_lookup = with_country(
        daily_counts.select("region").distinct(), places
    ).select("region", "country")
    rollup_cols = ["country", "region", "departure_month"]
    level = F.get(
        F.lit(["month", "region", "country", "total"]), F.bit_count(F.grouping_id())
    )
    return (
        lookup_join(daily_counts, country_lookup, ["region"])
        .withColumn("departure_month", month_start("day"))
        .rollup(*rollup_cols)
        .agg(
            level.alias("level"),
            F.sum("count").alias("trips"),
            F.count_distinct("day").alias("active_days"),
            F.count_distinct("datasource").alias("datasources"),
        )
        .select("level", *rollup_cols, "trips", "active_days", "datasources")
    )


def build_hour_of_week_profile(journeys: DataFrame) -> DataFrame:
    """Return each region's trip share for all 168 hours of the week, and its `lift` over the overall share."""
    hour_of_week = F.weekday(as_date("departure_time")) * HOURS_PER_DAY + F.hour(
        "departure_time"
    )
    counts = snapshot(
        journeys.groupBy("region", hour_of_week.alias("slot")).count(),
        total=F.sum("count"),
    )
    # Small enough to broadcast: one row per hour of the week, so at most 168.
    overall_shares = counts.rows.groupBy("slot").agg(
        (F.sum("count") / counts.metrics["total"]).alias("usual_share")
    )
    trip_count = F.zeroifnull(F.try_element_at("by_slot", "slot"))
    return (
        counts.rows.groupBy("region")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias(
                "by_slot"
            ),
            F.sum("count").alias("total"),
        )
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
        .select(
            "region",
            "slot",
            trip_count.alias("trips"),
            (trip_count / F.col("total")).alias("share"),
        )
        .join(F.broadcast(overall_shares), "slot", "left")
        .select(
            "region",
            (F.floor(F.col("slot") / HOURS_PER_DAY) + 1)
            .cast("int")
            .alias("iso_weekday"),
            (F.col("slot") % HOURS_PER_DAY).alias("hour_of_day"),
            "trips",
            "share",
            (F.col("share") / F.col("usual_share")).alias("lift"),
        )
    )


def count_daily_trips(journeys: DataFrame) -> DataFrame:
    """Count `trips` per region and `trip_date`, omitting days with no trips."""
    return journeys.groupBy("region", as_date("departure_time").alias("trip_date")).agg(
        F.count("*").alias("trips")
    )


def detect_daily_anomalies(
    journeys: DataFrame, lookback_weeks: int = 8, tolerance: float = 5
) -> DataFrame:
    """Return days whose trip count deviates from the same weekday's median over the previous `lookback_weeks`.

    The deviation must exceed `tolerance` times the median absolute deviation, which is floored at 1. Each
    count is exploded to the later dates that use it as a baseline, so long gaps in the data cost nothing.
    """
    region_window = Window.partitionBy("region")
    lag = F.col("lag")
    lagged_counts = (
        count_daily_trips(journeys)
        .withColumns(
            {
                "first_judged": F.date_add(
                    F.min("trip_date").over(region_window),
                    lookback_weeks * DAYS_PER_WEEK,
                ),
                "last_judged": F.max("trip_date").over(region_window),
            }
        )
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(lookback_weeks))))
        .withColumn("trip_date", F.date_add("trip_date", lag * DAYS_PER_WEEK))
        .filter(F.col("trip_date").between(F.col("first_judged"), F.col("last_judged")))
    )
    current_count, *prior_counts = (
        F.sum(F.when(lag == offset, F.col("trips")).otherwise(0))
        for offset in range(lookback_weeks + 1)
    )
    deviation = F.col("trips") - F.col("expected")
    return (
        lagged_counts.groupBy("region", "trip_date")
        .agg(current_count.alias("trips"), F.array(*prior_counts).alias("earlier"))
        .withColumn("expected", array_median("earlier"))
        .withColumn(
            "spread",
            array_median(
                F.transform("earlier", lambda count: F.abs(count - F.col("expected")))
            ),
        )
        .filter(F.abs(deviation) > tolerance * F.greatest("spread", F.lit(1)))
        .withColumn("direction", F.when(deviation > 0, "high").otherwise("low"))
        .drop("earlier")
    )


def find_peak_windows(
    journeys: DataFrame, window_seconds: int = SECONDS_PER_HOUR, cell_length: int = 6
) -> DataFrame:
    """Return the busiest sliding window per region and month, with its number of distinct origin cells.

    Time is bucketed into slots of `window_seconds`. A window spans at most its starting slot and the next,
    so a task never needs more than the per-second counts of two slots.
    """
    second = F.col("second")
    current_slot = F.floor(second / window_seconds)
    candidate_slots = F.explode(F.array(current_slot - 1, current_slot))
    enriched = journeys.withColumns(
        {
            "second": epoch_seconds("departure_time"),
            "cell": point_to_cell("origin", cell_length),
        }
    )
    departures = checkpoint(enriched.select("region", "row_id", "second", "cell"))
    slot_window = Window.partitionBy("region", "slot").orderBy("second")
    # Subtracting two running totals takes linear time, whereas Spark would recompute a sliding frame for every row.
    total_before_start, total_through_end = (
        F.zeroifnull(
            F.sum("count").over(
                slot_window.rangeBetween(Window.unboundedPreceding, frame_end)
            )
        )
        for frame_end in (-1, window_seconds - 1)
    )
    peaks = (
        departures.groupBy("region", "second")
        .count()
        .withColumn("slot", candidate_slots)
        .withColumn("trips", total_through_end - total_before_start)
        .filter(F.col("slot") == current_slot)
        .groupBy(
            "region", month_start(from_epoch_seconds(second)).alias("departure_month")
        )
        .agg(most_common("second", "trips").alias("start"))
        .withColumn("slot", F.floor(F.col("start") / window_seconds))
    )
    return (
        lookup_join(
            departures.withColumn("slot", candidate_slots), peaks, ["region", "slot"]
        )
        .filter((second - F.col("start")).between(0, window_seconds - 1))
        .groupBy(
            "region",
            "departure_month",
            from_epoch_seconds("start").alias("window_start"),
        )
        .agg(
            F.count("*").alias("peak_trips"),
            F.count_distinct("cell").alias("origin_cells"),
        )
    )
