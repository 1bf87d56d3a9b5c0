"""Distributed suffix sorting with the DC3 (difference cover modulo 3) algorithm (Kärkkäinen and Sanders, 2003).

Strings are represented as rows of `string`, `index` and `symbol`. Two thirds of the suffixes are sampled, encoded
by their first three symbols, and ranked recursively. The remaining third is then merged in, since any two
suffixes reach sampled positions within two symbols. Every sort is range partitioned with the position as a
tiebreaker, so a symbol or passage that dominates the corpus does not cause partition skew.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrays import is_run_start
from tripflow.llm.staging import keeping_only_the_result, stage

POSITION_COLUMNS = ("string", "index")
_TRIPLE_COLUMNS = ("symbol", "second", "third")
_TRIPLE_SCHEMA = "string long, index int, symbol long, second long, third long"
# For each kind of merge entry (row), flags the kinds (columns) whose smaller entries count towards its rank.
_MERGE_COUNTS = np.array([[1, 1, 0, 0], [1, 0, 0, 0], [0, 0, 0, 1], [0, 0, 1, 0]])
# An assigned symbol is the partition ID followed by this many bits for a partition-local counter.
_SYMBOL_BITS = 40


@keeping_only_the_result
def suffix_ranks(symbols: DataFrame, depth: int) -> DataFrame:
    """Return the `rank` of the suffix at each `string` and `index`, comparing at least its first `depth` symbols.

    Symbols must be integers, with consecutive indexes within each string. A suffix sorts before its extensions.
    Suffixes that share their first `depth` symbols get adjacent or equal ranks, in no particular order.
    Without such ties, the ranks form the inverse suffix array.
    """
    typed_df = symbols.selectExpr(
        "bigint(string) AS string", "int(index) AS index", "bigint(symbol) AS symbol"
    )
    return (
        _compute_rank_terms(typed_df, depth, step=1)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.sum("rank").alias("rank"))
    )


def assign_ordered_symbols(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `columns` with an order-preserving integer `symbol`. Nulls sort first.

    Requires a single sort. Each partition numbers its distinct values and emits its first and last as `edge`
    rows. A value that spans several partitions then takes the symbol assigned in the first of them.
    """

    def assign_local_symbols(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_row, last_row, last_symbol = None, None, 0
        for batch in batches:
            values = batch.select(columns)
            if first_row is None:
                first_row = last_row = values[:1]
            symbols = last_symbol + np.cumsum(
                _differs_from_previous(pa.concat_batches([last_row, values]))
            )
            last_row, last_symbol = values[-1:], symbols[-1]
            null_edges = pa.nulls(len(batch), pa.struct(values.schema))
            yield pa.record_batch(
                [batch["string"], batch["index"], symbols, null_edges],
                [*POSITION_COLUMNS, "symbol", "edge"],
            )
        if first_row is not None:
            null_positions = [
                pa.nulls(2, batch[column].type) for column in POSITION_COLUMNS
            ]
            edges = pa.concat_batches([first_row, last_row]).to_struct_array()
            yield pa.record_batch(
                [*null_positions, np.array([0, last_symbol]), edges],
                [*POSITION_COLUMNS, "symbol", "edge"],
            )

    sorted_df = _range_sort(df.select(*POSITION_COLUMNS, *columns), columns)
    schema = sorted_df.select(
        *POSITION_COLUMNS,
        F.lit(0).cast("long").alias("symbol"),
        F.struct(*columns).alias("edge"),
    ).schema
    symbol = F.shiftleft(F.spark_partition_id().cast("long"), _SYMBOL_BITS) + F.col(
        "symbol"
    )
    encoded_df = stage(
        sorted_df.mapInArrow(assign_local_symbols, schema.toNullable()).withColumn(
            "symbol", symbol
        )
    ).rows

    # There are only two edge rows per shuffle partition, which bounds the size of the window and the broadcast.
    edges_df = encoded_df.filter(F.isnull("string")).repartition(1)
    mapping_df = edges_df.select(
        "symbol", F.min("symbol").over(Window.partitionBy("edge")).alias("first")
    ).distinct()
    joined_df = encoded_df.filter(F.isnotnull("string")).join(
        F.broadcast(mapping_df), "symbol", "left"
    )
    return joined_df.select(
        *POSITION_COLUMNS, F.coalesce("first", "symbol").alias("symbol")
    )


def _differs_from_previous(batch: pa.RecordBatch) -> np.ndarray:
    """Return whether each row after the first differs from the previous row, using null-safe equality."""
    changed = np.zeros(len(batch) - 1, bool)
    for column in batch.columns:
        current, previous = column[1:], column[:-1]
        changed |= np.asarray(
            pc.coalesce(
                pc.not_equal(current, previous),
                pc.xor(current.is_null(), previous.is_null()),
            )
        )
    return changed


def _range_sort(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*columns, *POSITION_COLUMNS).sortWithinPartitions(
        *columns
    )


def _compute_rank_terms(symbols: DataFrame, depth: int, step: int) -> DataFrame:
    """Return one or two rows per suffix, whose `rank` values sum to the suffix's rank.

    At each recursion level, consecutive symbols are `step` indexes apart.
    """
    triples_df = _map_string_batches(
        symbols, partial(_build_triples, step, depth > 3), _TRIPLE_SCHEMA
    )
    if depth <= 3:
        return _add_preceding_counts(
            triples_df.withColumns({"kind": F.lit(0), "rank": F.lit(0)}),
            np.ones((1, 1), int),
        )
    sample_terms_df = _compute_rank_terms(
        assign_ordered_symbols(triples_df, _TRIPLE_COLUMNS), -(-depth // 3), 3 * step
    )
    combined_df = symbols.unionByName(sample_terms_df, allowMissingColumns=True).fillna(
        0
    )
    merge_keys_df = _map_string_batches(
        combined_df,
        partial(_build_merge_keys, step),
        f"{_TRIPLE_SCHEMA}, kind int, rank long",
    )
    return _add_preceding_counts(merge_keys_df, _MERGE_COUNTS)


class _StringBatch:
    """A batch of complete strings, with rows grouped into one position per distinct (`string`, `index`)."""

    def __init__(self, batch: pa.RecordBatch):
        string_ids, indexes = (batch[column].to_numpy() for column in POSITION_COLUMNS)
        keys = np.cumsum(is_run_start(string_ids)) << 32 | indexes
        self._rows, self._order = batch, np.argsort(keys)
        self._starts = np.flatnonzero(is_run_start(keys[self._order]))
        first_rows = self._order[self._starts]
        self._keys = keys[first_rows]
        self.string = string_ids[first_rows]
        self.index = indexes[first_rows]

    def summed(self, column: str) -> np.ndarray:
        return np.add.reduceat(self._rows[column].to_numpy()[self._order], self._starts)

    def ahead(self, offset: int) -> np.ndarray:
        """Return the position `offset` indexes after each position, or -1 if past the end of the string."""
        target_keys = self._keys + offset
        positions = np.searchsorted(self._keys, target_keys)
        return np.where(
            self._keys.take(positions, mode="clip") == target_keys, positions, -1
        )


def _map_string_batches(
    df: DataFrame, func: Callable[[_StringBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to batches split at string boundaries. A task buffers one batch and one string at a time."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            string_ids = batch["string"].to_numpy()
            last_start = np.searchsorted(string_ids, string_ids[-1])
            if (
                last_start
                or buffer
                and buffer[-1]["string"][0].as_py() != string_ids[0]
            ):
                yield func(
                    _StringBatch(pa.concat_batches([*buffer, batch[:last_start]]))
                )
                buffer = []
            buffer.append(batch[last_start:])
        if buffer:
            yield func(_StringBatch(pa.concat_batches(buffer)))

    return (
        df.repartition("string")
        .sortWithinPartitions("string")
        .mapInArrow(map_partition, schema)
    )


def _build_triples(
    step: int, only_sampled: bool, strings: _StringBatch
) -> pa.RecordBatch:
    """Return each suffix's first three symbols, padded with nulls. `only_sampled` keeps only residues 1 and 2."""
    symbols = strings.summed("symbol")
    positions = (
        np.flatnonzero(strings.index // step % 3) if only_sampled else slice(None)
    )
    next_symbols = [
        pa.array(symbols[idx], mask=idx < 0)
        for idx in (strings.ahead(step)[positions], strings.ahead(2 * step)[positions])
    ]
    return pa.record_batch(
        [
            strings.string[positions],
            strings.index[positions],
            symbols[positions],
            *next_symbols,
        ],
        [*POSITION_COLUMNS, *_TRIPLE_COLUMNS],
    )


def _build_merge_keys(step: int, strings: _StringBatch) -> pa.RecordBatch:
    """Build the sort keys that rank all suffixes, given the relative ranks of those at residues 1 and 2.

    A residue-0 suffix is compared with residue 1 by one symbol and the next rank, and with residue 2 by
    two symbols and the rank after them. It is therefore emitted twice, as kinds 0 and 3.
    A suffix's rank is the number of smaller suffixes, summed over the three residues.
    """
    symbols = strings.summed("symbol")
    ranks = strings.summed("rank")
    residues = strings.index // step % 3
    unsampled = np.flatnonzero(residues == 0)
    positions = np.append(np.arange(residues.size), unsampled)
    kinds = np.append(residues, residues[unsampled] + 3)
    second = strings.ahead(step)[positions]
    third = strings.ahead(2 * step)[positions]
    return pa.record_batch(
        {
            "string": strings.string[positions],
            "index": strings.index[positions],
            "symbol": symbols[positions],
            "second": pa.array(
                np.where(kinds < 2, ranks[second], symbols[second]), mask=second < 0
            ),
            "third": pa.array(ranks[third], mask=(third < 0) | (kinds < 2)),
            "kind": kinds,
            "rank": ranks[positions],
        }
    )


def _add_preceding_counts(df: DataFrame, count_matrix: np.ndarray) -> DataFrame:
    """Sort by triple and add to each `rank` the number of preceding rows that `count_matrix` flags for its `kind`."""

    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros((len(count_matrix), 1), np.int64)
        for batch in batches:
            kinds = batch["kind"].to_numpy()
            running_counts = running_counts[:, -1:] + np.cumsum(
                count_matrix[:, kinds], axis=1
            )
            preceding_counts = (
                running_counts[kinds, np.arange(kinds.size)]
                - count_matrix[kinds, kinds]
            )
            yield batch.drop_columns("rank").append_column(
                "rank", pa.array(batch["rank"].to_numpy() + preceding_counts)
            )

    sorted_df = _range_sort(df, _TRIPLE_COLUMNS).select(
        *POSITION_COLUMNS, "kind", F.col("rank").cast("long")
    )
    counted_df = sorted_df.mapInArrow(count_in_partition, sorted_df.schema.toNullable())
    staged_df = stage(counted_df.withColumn("slice", F.spark_partition_id())).rows

    # The aggregate has one row per shuffle partition, which bounds the size of the window and the broadcast.
    kind_filters = {
        f"for_{kind}": F.col("kind").isin(np.flatnonzero(flags).tolist())
        for kind, flags in enumerate(count_matrix)
    }
    totals_df = staged_df.groupBy("slice").agg(
        *(F.count_if(condition).alias(name) for name, condition in kind_filters.items())
    )
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = F.array(
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in kind_filters
        )
    )
    joined_df = staged_df.join(
        F.broadcast(totals_df.select("slice", offsets.alias("carried"))), "slice"
    )
    return joined_df.select(
        *POSITION_COLUMNS,
        (F.col("rank") + F.col("carried")[F.col("kind")]).alias("rank"),
    )
