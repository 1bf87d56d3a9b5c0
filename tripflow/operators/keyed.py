"""Key-based operators for deduplicating, filtering and upserting rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Column,
    *extra_aggs: Column
) -> DataFrame:
    """Return `columns` from each key's first row by `order_by`, plus any `extra_aggs` over all of its rows.

    Uses an aggregate rather than a window so that each task partially aggregates before the shuffle.
    """
    aggregated_df = df.groupBy(*keys).agg(
        F.min_by(F.struct(*columns), order_by).alias("_first"), *extra_aggs
    )
    return aggregated_df.select(
        *keys, "_first.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def most_common(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the mode of pre-counted values. Ties go to the smallest value."""
    return F.min_by(value_col, F.struct(-F.col(count_col), value_col))


def filter_new_keys(df: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is not in `stored`."""
    return df.join(stored.select(*keys), list(keys), "left_anti")


def upserted(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Upsert `incoming` into `stored`: insert new keys and update existing ones, without deleting any.

    Incoming nulls also overwrite stored values. Columns in `keep` retain their original value. Keys must
    be unique and non-null on both sides.
    """
    value_cols = [name for name in stored.columns if name not in keys]
    old_df = stored.select(*keys, F.struct(*value_cols).alias("old"))
    new_df = incoming.select(*keys, F.struct(*value_cols).alias("new"))
    earliest = F.coalesce("old", "new")
    latest = F.coalesce("new", "old")
    merged_cols = [
        (earliest if name in keep else latest)[name].alias(name) for name in value_cols
    ]
    return old_df.join(new_df, list(keys), "full_outer").select(*keys, *merged_cols)
