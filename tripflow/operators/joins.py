"""Join strategies for skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import any_null
from tripflow.session import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    ROWS_PER_TASK,
    SHUFFLE_PARTITIONS,
)
from tripflow.sources.scratch import Snapshot, checkpoint, snapshot

# Keys outside the 10,000 hottest each hold under 0.01% of the rows, and are joined without salting.
MAX_SALTED_KEYS = 10_000
# Rows sampled per salt bucket when estimating a key's size.
_SAMPLES_PER_BUCKET = 32
# Approximate number of keys per 64-bit Bloom filter word. Each key sets four bits in one word.
_KEYS_PER_WORD = 4
_BIT_SHIFTS = (40, 46, 52, 58)


def fits_broadcast(table: Snapshot) -> bool:
    spark = table.rows.sparkSession
    return table.count <= BROADCAST_ROWS.of(
        spark
    ) and table.size_in_bytes <= BROADCAST_BYTES.of(spark)


def broadcast_if_small(table: Snapshot) -> DataFrame:
    """Return the rows with a broadcast hint if they fit the broadcast limits, or a sort-merge hint otherwise."""
    return (
        F.broadcast(table.rows) if fits_broadcast(table) else table.rows.hint("merge")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Snapshot,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join skewed `rows` to a lookup table that has few rows per key.

    The lookup is materialised and measured first. If it is small enough it is broadcast, which avoids
    shuffling `rows`; otherwise the join is salted. `how` is inner, left, left_semi or left_anti.
    """
    if isinstance(lookup, DataFrame):
        lookup = snapshot(lookup)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup.rows), list(keys), how)
    return salted_join(rows, lookup.rows, keys, how)


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame | Snapshot,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like `lookup_join` when most `rows` have no match, without shuffling those even if the lookup is large.

    Rows are prefiltered with a Bloom filter of the lookup's keys, capped at the broadcast limit. It has no false
    negatives, and its false positive rate rises as it fills. `how` is inner or left, and the keys must have the same
    types on both sides. `rows` is read twice, so checkpoint it first if it is expensive to compute.
    """
    if isinstance(lookup, DataFrame):
        lookup = snapshot(lookup)
    if fits_broadcast(lookup):
        return lookup_join(rows, lookup, keys, how)

    num_words = max(
        1, min(lookup.count // _KEYS_PER_WORD, BROADCAST_ROWS.of(rows.sparkSession))
    )
    hash_cols = {
        "_hash": F.xxhash64(*keys),
        "_word": F.pmod(F.xxhash64(*keys), F.lit(num_words)),
    }
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    bloom_filter = (
        lookup.rows.withColumns(hash_cols)
        .groupBy("_word")
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    probed = rows.withColumns(hash_cols).join(
        F.broadcast(checkpoint(bloom_filter)), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    joined = checkpoint(
        salted_join(
            probed.filter(may_match).drop(*hash_cols, "_bits"), lookup.rows, keys, how
        )
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        probed.filter(~may_match).drop(*hash_cols, "_bits"), allowMissingColumns=True
    )


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts each hot key of `rows` across as many tasks as it needs.

    Only the rows of `other` that match hot keys are replicated. The salt is a hash of the whole row, so a
    retried task sends each row to the same partition. Rows should therefore have an id, and floating-point
    sums, whose last digits may differ on a retry, must come from a checkpoint.
    """
    rows, other, join_keys = _salt_join_inputs(
        rows, other, keys, share=ROWS_PER_TASK.of(rows.sparkSession)
    )
    return rows.join(other.hint("merge"), join_keys, how).drop("_salt")


def block_join(
    rows: DataFrame, other: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Join like `salted_join` on many-to-many keys, where the cost is the product of the two sides' row counts.

    These blocks are salted at a much lower threshold.
    """
    rows, other, join_keys = _salt_join_inputs(
        rows, other, block_keys, share=math.isqrt(ROWS_PER_TASK.of(rows.sparkSession))
    )
    return (
        spread_over_cores(rows, *join_keys)
        .join(spread_over_cores(other, *join_keys).hint("merge"), join_keys)
        .drop("_salt")
    )


def spread_over_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data so adaptive query execution does not coalesce it into a few tasks."""
    return rows.repartition(int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *keys)


def with_group_total(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group sum of `value_col` to each row, without moving the group to one partition as a window would.

    `rows` is read twice, so checkpoint it first if it is expensive to compute.
    """
    return lookup_join(
        rows, rows.groupBy(*keys).agg(F.sum(value_col).alias(output_col)), keys
    )


def _salt_join_inputs(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], share: int
) -> tuple[DataFrame, DataFrame, list]:
    """Return both inputs and their join keys, salting hot keys of `rows` into buckets of about `share` rows."""
    keys = list(keys)
    hot_keys = _find_hot_keys(rows, keys, share)
    if not hot_keys.count:
        return rows, other, keys

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(hot_keys.rows), keys, "left").fillna({"_parts": 1})

    # Null keys never match, so their rows can go to any partition.
    row_hash = F.xxhash64(*rows.columns)
    salt = F.when(any_null(*keys), row_hash).otherwise(F.pmod(row_hash, "_parts"))
    salted = with_bucket_count(rows).withColumn("_salt", salt)
    replicated = with_bucket_count(other).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    )
    return salted.drop("_parts"), replicated.drop("_parts"), [*keys, "_salt"]


def _find_hot_keys(rows: DataFrame, keys: Sequence[str], share: int) -> Snapshot:
    """Find the keys with more than `share` rows, and the number of salt buckets (`_parts`) for each.

    Sizes are estimated from a sample to avoid shuffling all keys. The estimate only affects partitioning,
    so an error can cause skew but never changes the join result.
    """
    fraction = min(1.0, _SAMPLES_PER_BUCKET / share)
    sampled_keys = rows.select(*keys).sample(fraction, seed=0)
    bucket_counts = sampled_keys.groupBy(*keys).agg(
        F.ceil(F.count("*") / (fraction * share)).alias("_parts")
    )
    return snapshot(
        bucket_counts.filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"))
        .limit(MAX_SALTED_KEYS)
    )
