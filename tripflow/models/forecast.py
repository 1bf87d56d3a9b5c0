"""Forecast daily trip counts per region.

Most regions have too few trips to estimate trend or holiday effects, so the forecast is top-down. The overall
total is forecast first, then allocated by each region's recent share and adjusted for its weekday seasonality.
The full history is used, with exponentially decaying weights.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import DAYS_PER_WEEK
from tripflow.operators.joins import lookup_join
from tripflow.sources.scratch import checkpoint, snapshot

_HALF_LIFE_DAYS = 21
_TREND_HALF_LIFE_DAYS = 42
_NEIGHBOURING_DAYS = 28
# A special day (such as a holiday) deviates from the rolling median by over this fraction and this many standard deviations.
_SPECIAL_SHARE, _SPECIAL_DEVIATIONS = 0.2, 3
# Prior strength: the trips a region needs on a weekday for its own seasonality to weigh as much as the global one.
_SEASONALITY_PRIOR_TRIPS = 50


def forecast_demand(daily_df: DataFrame, start: date, days: int) -> DataFrame:
    """Return `forecast_trips` per region and `trip_date` for `days` days from `start`, using earlier daily counts."""
    history_df = daily_df.filter(F.col("trip_date") < start).withColumn(
        "weighted", F.col("trips") * _recency_weight(start)
    )
    # One row per day of history, regardless of the number of trips and regions.
    totals_df = checkpoint(_daily_totals(history_df, start))
    date_desc_window = Window.partitionBy(F.lit(0)).orderBy(F.desc("trip_date"))
    exposure_df = totals_df.select(
        F.col("trip_date").alias("since"),
        F.sum("weighted").over(date_desc_window).alias("exposure"),
    )

    weekday_sums = [
        F.sum(F.when(_weekday() == day, F.col("weighted")).otherwise(0))
        for day in range(DAYS_PER_WEEK)
    ]
    regions_df = history_df.groupBy("region").agg(
        F.sum("weighted").alias("own"),
        F.array(*weekday_sums).alias("own_by_weekday"),
        F.min("trip_date").alias("since"),
    )
    share = F.zeroifnull(F.try_divide("own", "exposure"))
    seasonal_factor = (
        F.col("own_by_weekday")[_weekday()] + _SEASONALITY_PRIOR_TRIPS
    ) / (F.col("own") * F.zeroifnull("weekday_share") + _SEASONALITY_PRIOR_TRIPS)
    return (
        lookup_join(regions_df, exposure_df, ["since"])
        .withColumn("trip_date", _explode_dates(start, days))
        .join(
            F.broadcast(_forecast_totals(totals_df, start, days)), "trip_date", "left"
        )
        .select(
            "region",
            "trip_date",
            (share * seasonal_factor * F.zeroifnull("expected")).alias(
                "forecast_trips"
            ),
        )
    )


def backtest(daily_df: DataFrame, days: int = 14) -> DataFrame:
    """Hold out the last `days` days and forecast them from the earlier data.

    The result includes `actual_trips` and `naive_trips`, a seasonal naive baseline that repeats the last training week.
    """
    counts = snapshot(daily_df, last=F.max("trip_date"))
    start = (counts.metrics["last"] or date.max) - timedelta(days=days - 1)
    last_week_df = counts.rows.filter(_age_days(start).between(1, DAYS_PER_WEEK))
    return (
        forecast_demand(counts.rows, start, days)
        .withColumn("weekday", _weekday())
        .join(
            counts.rows.withColumnRenamed("trips", "actual_trips"),
            ["region", "trip_date"],
            "left",
        )
        .join(
            last_week_df.select(
                "region",
                _weekday().alias("weekday"),
                F.col("trips").alias("naive_trips"),
            ),
            ["region", "weekday"],
            "left",
        )
        .select("region", "trip_date", "actual_trips", "naive_trips", "forecast_trips")
        .fillna(0)
    )


def _daily_totals(history_df: DataFrame, start: date) -> DataFrame:
    """Return zero-filled daily totals across all regions. `factor` is a special day's ratio to the rolling median."""
    calendar_df = (
        history_df.agg(F.min("trip_date").alias("first"))
        .dropna()
        .select(
            F.explode(F.sequence("first", F.date_sub(F.lit(start), 1))).alias(
                "trip_date"
            )
        )
    )
    totals_df = history_df.groupBy("trip_date").agg(
        F.sum("trips").alias("trips"), F.sum("weighted").alias("weighted")
    )
    same_weekday_window = (
        Window.partitionBy(_weekday())
        .orderBy(F.unix_date("trip_date"))
        .rangeBetween(-_NEIGHBOURING_DAYS, _NEIGHBOURING_DAYS)
    )
    baseline = F.col("usual")
    is_special_day = (baseline > 0) & (
        F.abs(F.col("trips") - baseline)
        > F.greatest(_SPECIAL_SHARE * baseline, _SPECIAL_DEVIATIONS * F.sqrt(baseline))
    )
    return (
        calendar_df.join(totals_df, "trip_date", "left")
        .fillna(0)
        .withColumn("usual", F.percentile("trips", 0.5).over(same_weekday_window))
        .withColumns(
            {
                "factor": F.when(is_special_day, F.col("trips") / baseline).otherwise(
                    1
                ),
                "ordinary": F.when(is_special_day, baseline).otherwise(F.col("trips")),
            }
        )
    )


def _forecast_totals(totals_df: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast each day's `expected` total from its weekday level, the trend and last year's special-day factor."""
    age = _age_days(start)
    weight = _recency_weight(start)

    def weighted_comoment(a: Column, b: Column) -> Column:
        trend_weight = _recency_weight(start, _TREND_HALF_LIFE_DAYS)
        return F.sum(trend_weight * a * b) - F.sum(trend_weight * a) * F.sum(
            trend_weight * b
        ) / F.sum(trend_weight)

    weekday_stats_df = totals_df.groupBy(_weekday().alias("weekday")).agg(
        (F.sum(weight * F.col("ordinary")) / F.sum(weight)).alias("level"),
        (F.sum(weight * age) / F.sum(weight)).alias("level_age"),
        F.sum("weighted").alias("weighted"),
        weighted_comoment(F.col("ordinary"), -age).alias("covariation"),
        F.when(F.count("*") > 1, weighted_comoment(age, age)).alias("variation"),
    )

    def sum_over_weekdays(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy(F.lit(0)))

    coefficients_df = weekday_stats_df.withColumns(
        {
            "slope": F.zeroifnull(
                F.try_divide(
                    sum_over_weekdays("covariation"), sum_over_weekdays("variation")
                )
            ),
            "weekday_share": F.try_divide("weighted", sum_over_weekdays("weighted")),
        }
    )
    trend_forecast = F.greatest(
        F.col("level") + F.col("slope") * (F.col("level_age") - age), F.lit(0)
    )
    return (
        coefficients_df.withColumn("trip_date", _explode_dates(start, days))
        .filter(_weekday() == F.col("weekday"))
        .withColumn("year_ago", F.add_months("trip_date", -12))
        .join(
            totals_df.select(F.col("trip_date").alias("year_ago"), "factor"),
            "year_ago",
            "left",
        )
        .select(
            "trip_date",
            "weekday_share",
            (trend_forecast * F.coalesce("factor", F.lit(1))).alias("expected"),
        )
    )


def _explode_dates(start: date, days: int) -> Column:
    return F.explode(F.lit([start + timedelta(days=offset) for offset in range(days)]))


def _weekday() -> Column:
    return F.weekday("trip_date")


def _age_days(start: date) -> Column:
    return F.datediff(F.lit(start), "trip_date")


def _recency_weight(start: date, half_life_days: int = _HALF_LIFE_DAYS) -> Column:
    return F.pow(0.5, _age_days(start) / half_life_days)
