"""Running totals, row numbers and exact percentiles within groups of any size.

A window function sorts each group in a single task. These operators instead range-partition by both the
group keys and the sort columns, so a large group spans many partitions. Each partition is summed
independently, and only one subtotal per partition and group is exchanged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName
from tripflow.functions.points import make_point
from tripflow.operators.joins import fits_broadcast, lookup_join
from tripflow.session import ROWS_PER_TASK
from tripflow.sources.scratch import checkpoint, snapshot

_BLOCK_LOOKBACKS = 10
_COORDINATE_BIN_DEGREES = 0.002


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
    max_group_size: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the inclusive running total of `amount` as `output_col`, and its final value as `group_total`.

    Null is treated as a regular key. Rows that tie on `order_by` are summed in arbitrary order.
    If `max_group_size` is given and fits in one task, range partitioning is skipped.
    `num_partitions` forces the sort to use that many partitions, however small the shuffle is.
    """
    if max_group_size is not None and max_group_size <= ROWS_PER_TASK.of(
        df.sparkSession
    ):
        df = df.repartition(num_partitions, *keys) if num_partitions else df
        group_window = Window.partitionBy(*keys)
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return df.withColumns(
            {
                output_col: F.sum(amount).over(running_window),
                "group_total": F.sum(amount).over(group_window),
            }
        )

    # Range boundaries are sampled. Checkpoint so that both reads below see the same partitions.
    ranged_df = (
        df.repartitionByRange(num_partitions, *keys, *order_by)
        if num_partitions
        else df.repartitionByRange(*keys, *order_by)
    )
    partitioned_df = checkpoint(
        ranged_df.withColumns({"_slice": F.spark_partition_id(), "_amount": amount})
    )
    partitioned_df = partitioned_df.withColumn("_group", F.struct(*keys))
    subtotals = partitioned_df.groupBy("_group", "_slice").agg(
        F.sum("_amount").alias("subtotal")
    )
    subtotal_window = Window.partitionBy("_group")
    offsets = subtotals.select(
        "_group",
        "_slice",
        (
            F.sum("subtotal").over(subtotal_window.orderBy("_slice"))
            - F.col("subtotal")
        ).alias("_carried"),
        F.sum("subtotal").over(subtotal_window).alias("group_total"),
    )
    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = lookup_join(partitioned_df, offsets, ["_group", "_slice"])
    return (
        (
            joined_df.repartition(num_partitions, "_slice", *keys)
            if num_partitions
            else joined_df
        )
        .withColumn(
            output_col, F.col("_carried") + F.sum("_amount").over(running_window)
        )
        .select(*df.columns, output_col, "group_total")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the 1-based row number within each group as `position`, and the group size as `group_total`."""
    return with_running_total(df, keys, order_by, F.lit(1), "position")


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    lookback: int,
) -> DataFrame:
    """Add `preceding`, an array of `value_col` from up to `lookback` previous rows in the group.

    Groups are split into blocks, and the last rows of each block are replicated into the next.
    """
    block_size = lookback * _BLOCK_LOOKBACKS
    current_block, last_block = (
        F.floor((F.col("position") + offset) / block_size) for offset in (0, lookback)
    )
    lookback_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("position")
        .rowsBetween(-lookback, -1)
    )
    return (
        with_row_number(df, keys, order_by)
        .withColumn("_block", F.explode(F.sequence(current_block, last_block)))
        .withColumn("preceding", F.collect_list(value_col).over(lookback_window))
        .filter(F.col("_block") == current_block)
        .select(*df.columns, "preceding")
    )


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first `n` rows in ascending order, with a leading `position` column. Each task emits at most `n`."""
    top_df = df.orderBy(*order_by).limit(n)
    sorted_rows = F.sort_array(
        F.collect_list(
            F.struct(F.struct(*order_by), F.struct(*df.columns).alias("row"))
        )
    )
    numbered_df = top_df.agg(sorted_rows["row"].alias("rows")).select(
        F.posexplode("rows")
    )
    return numbered_df.select((F.col("pos") + 1).alias("position"), "col.*")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bin_width: float,
) -> DataFrame:
    """Compute nearest-rank `percentiles` per group, one column each: the value at rank ceil(n * percent / 100).

    A histogram locates the bin containing each rank, and only the values in those bins are sorted.
    `bin_width` only affects performance. Keys and values must be non-null. `df` is read twice, so
    checkpoint it first if it is expensive to compute.
    """
    binned_df = df.select(
        *keys, value_col, F.floor(F.col(value_col) / bin_width).alias("bin")
    )
    target_bins = snapshot(
        _find_percentile_bins(
            binned_df.groupBy(*keys, "bin").count(), keys, percentiles
        ),
        fullest=F.max("count"),
    )
    if fits_broadcast(target_bins):
        # Filter with a broadcast join to avoid shuffling the values in other bins.
        binned_df = lookup_join(binned_df, target_bins, [*keys, "bin"], "left_semi")
    value_counts = binned_df.groupBy(*keys, "bin", value_col).agg(
        F.count("*").alias("copies")
    )
    candidates = lookup_join(value_counts, target_bins, [*keys, "bin"])
    if (target_bins.metrics["fullest"] or 0) <= ROWS_PER_TASK.of(df.sparkSession):
        bin_window = Window.partitionBy(*keys, "percent").orderBy(value_col)
        cumulative_df = candidates.withColumn(
            "through", F.sum("copies").over(bin_window)
        )
    else:
        cumulative_df = with_running_total(
            candidates, [*keys, "percent"], [value_col], F.col("copies"), "through"
        )
    return _pivot_percentiles(
        cumulative_df.filter(F.col("through") >= F.col("rank")),
        keys,
        value_col,
        percentiles,
    )


def percentile_points(
    df: DataFrame, keys: Sequence[str], point_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute `exact_percentiles` for points, treating longitude and latitude independently."""
    coordinates = df.select(*keys, f"{point_col}.*").unpivot(
        list(keys), ["lon", "lat"], "axis", "degrees"
    )
    axis_percentiles = exact_percentiles(
        coordinates, [*keys, "axis"], "degrees", percentiles, _COORDINATE_BIN_DEGREES
    )

    def get_coordinate(axis: str, name: str) -> Column:
        return F.max(F.when(F.col("axis") == axis, F.col(name)))

    points = [
        make_point(get_coordinate("lon", name), get_coordinate("lat", name)).alias(name)
        for name in percentiles
    ]
    return axis_percentiles.groupBy(*keys).agg(*points)


def binned_percentiles(
    histogram: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the bin containing each percentile, one column each, per group of a `bin` and `count` histogram."""
    return _pivot_percentiles(
        _find_percentile_bins(histogram, keys, percentiles), keys, "bin", percentiles
    )


def _pivot_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    aggs = [
        F.min(F.when(F.col("percent") == p, F.col(value_col))).alias(name)
        for name, p in percentiles.items()
    ]
    return df.groupBy(*keys).agg(*aggs)


def _find_percentile_bins(
    histogram: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the `bin` for each group and `percent`, with its `count` and the target `rank` within it."""
    group_window = Window.partitionBy(*keys)
    return (
        histogram.withColumns(
            {
                "before": F.sum("count").over(group_window.orderBy("bin"))
                - F.col("count"),
                "total": F.sum("count").over(group_window),
            }
        )
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("rank", F.expr("(total * percent + 99) div 100 - before"))
        .filter(F.col("rank").between(1, F.col("count")))
        .select(*keys, "bin", "count", "percent", "rank")
    )
