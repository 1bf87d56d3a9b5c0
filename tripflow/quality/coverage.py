"""Coverage metrics per region: feed overlap, reporting gaps and datasource shares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.feeds import FEEDS
from tripflow.functions.times import as_date, month_start
from tripflow.operators.trips import (
    with_similarity_key,
    silver_trips,
    filter_usable_rows,
)


def count_feed_combinations(bronze: DataFrame) -> DataFrame:
    """Count each region's trips by the combination of feeds that report them."""
    feed_flags = {
        f"in_{feed.name}": F.bool_or(F.col("feed") == feed.name) for feed in FEEDS
    }
    return (
        with_similarity_key(bronze)
        .groupBy("region", "similarity_key")
        .agg(*(flag.alias(name) for name, flag in feed_flags.items()))
        .groupBy("region", *feed_flags)
        .agg(F.count("*").alias("trips"))
        .withColumn(
            "share", F.col("trips") / F.sum("trips").over(Window.partitionBy("region"))
        )
    )


def find_coverage_gaps(bronze: DataFrame, min_days: int = 3) -> DataFrame:
    """Find consecutive days on which a feed has no rows for a region, and count other feeds' rows in each gap."""
    daily_counts = (
        filter_usable_rows(bronze)
        .groupBy("region", "feed", as_date("departure_time").alias("day"))
        .count()
    )
    # A feed has no rows in its own gap, so any increase in the region's running total comes from other feeds.
    region_window = Window.partitionBy("region").orderBy(F.unix_date("day"))
    running_totals = daily_counts.withColumns(
        {
            "before": F.sum("count").over(
                region_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
            "through": F.sum("count").over(region_window),
        }
    )
    feed_window = Window.partitionBy("region", "feed").orderBy("day")
    next_active_day = F.lead("day").over(feed_window)
    return running_totals.select(
        "region",
        "feed",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub(next_active_day, 1).alias("gap_end"),
        (F.datediff(next_active_day, "day") - 1).alias("gap_days"),
        (F.lead("before").over(feed_window) - F.col("through")).alias(
            "other_feed_rows"
        ),
    ).filter(F.col("gap_days") >= min_days)


def compute_datasource_shares(bronze: DataFrame) -> DataFrame:
    """Compute each datasource's monthly share of a region's rows, and its row count after deduplication."""
    trip_columns = ["region", "departure_time", "datasource"]
    delivered = filter_usable_rows(bronze).select(
        *trip_columns, F.lit(False).alias("is_silver")
    )
    deduplicated = silver_trips(bronze, *trip_columns).select(
        *trip_columns, F.lit(True).alias("is_silver")
    )
    region_month_window = Window.partitionBy("region", "departure_month")
    return (
        delivered.unionByName(deduplicated)
        .groupBy(
            "region",
            month_start("departure_time").alias("departure_month"),
            "datasource",
        )
        .agg(
            F.count_if(~F.col("is_silver")).alias("delivered_rows"),
            F.count_if("is_silver").alias("silver_trips"),
        )
        .withColumn(
            "share",
            F.col("delivered_rows") / F.sum("delivered_rows").over(region_month_window),
        )
        .withColumn(
            "share_rank",
            F.rank().over(region_month_window.orderBy(F.desc("delivered_rows"))),
        )
    )
