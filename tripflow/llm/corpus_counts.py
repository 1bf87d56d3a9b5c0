"""Look up corpus-wide counts for the keys (words, shingles or fingerprints) of each text.

This is a grouped count joined back to the texts. Shuffling one row per key would move several times the corpus
size, so texts are hash-partitioned into fixed-size blocks, and each block sends its distinct keys as one
sorted, packed row per key range. With more than `FAN_OUT` blocks, counts are aggregated in multiple levels.
A group therefore never exceeds `FAN_OUT` rows, regardless of corpus size or key skew.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tripflow.llm.arrays import is_run_start, count_values
from tripflow.llm.texts import iter_chunks
from tripflow.session import SHUFFLE_PARTITIONS, Threshold

BLOCK_BYTES = Threshold("spark.tripflow.llm.blockBytes", 8 << 20)
FAN_OUT = Threshold("spark.tripflow.llm.fanOut", 4096)

# Keys are truncated to the bit length of the corpus size in bytes, plus this many bits.
_SPARE_BITS = 10
_MESSAGE_ARROW_TYPES = {
    "sender": pa.int32(),
    "receiver": pa.int32(),
    "keys": pa.binary(),
    "counts": pa.binary(),
}
_MESSAGE_SCHEMA = "sender int, receiver int, keys binary, counts binary"

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]
CountLookup = Callable[[np.ndarray], np.ndarray]
BatchFinalizer = Callable[[pa.RecordBatch, CountLookup], pa.RecordBatch]


def map_with_duplicate_counts(
    texts: DataFrame,
    text_bytes: int,
    extract_keys: KeyExtractor,
    finalize: BatchFinalizer,
    schema: str,
) -> DataFrame:
    """Count the uint64 keys from `extract_keys` across `texts`, then call `finalize` on each chunk with a count lookup.

    The lookup returns 0 for a key that occurs once. Keys are truncated for the shuffle, so fewer than one in a thousand
    collides with another and gets their combined count. Truncation never lowers a count, and equal keys always get
    equal counts.
    """
    dropped_bits = max(0, 64 - _SPARE_BITS - text_bytes.bit_length())

    def truncate_keys(keys: np.ndarray) -> np.ndarray:
        return keys >> dropped_bits << dropped_bits

    return _map_with_counts(
        texts,
        text_bytes,
        lambda chunk: truncate_keys(extract_keys(chunk)),
        lambda chunk, get_counts: finalize(
            chunk, lambda keys: get_counts(truncate_keys(keys))
        ),
        schema,
    )


def map_with_known_counts(
    texts: DataFrame,
    text_bytes: int,
    known_counts: DataFrame,
    extract_keys: KeyExtractor,
    finalize: BatchFinalizer,
    schema: str,
) -> DataFrame:
    """Like `map_with_duplicate_counts`, but read each untruncated `key`'s `count` from `known_counts` (0 if absent)."""
    return _map_with_counts(
        texts, text_bytes, extract_keys, finalize, schema, known_counts
    )


@dataclass(frozen=True)
class _Tally:
    """Distinct keys in ascending order, with their counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_parcels(cls, messages: pa.Table) -> "_Tally":
        keys, counts = (
            _decode_byte_planes(messages[name].to_pylist())
            for name in ("keys", "counts")
        )
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(is_run_start(keys))
        return cls(keys[starts], np.add.reduceat(counts[order].view(np.int64), starts))

    @cached_property
    def _lookup(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.keys), np.append(self.counts, 0)

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        index, counts = self._lookup
        return counts[index.get_indexer(keys)]

    def repeated(self) -> "_Tally":
        return _Tally(self.keys[self.counts > 1], self.counts[self.counts > 1])

    def replies(self, requests: pa.Table) -> pa.Table:
        """Build a response to each sender with the non-zero counts of its requested keys, if there are any."""
        messages = []
        for request in requests.drop_columns("counts").to_pylist():
            keys = _decode_byte_planes([request["keys"]])
            counts = self.counts_of(keys)
            if counts.any():
                messages.append(
                    (
                        request["receiver"],
                        request["sender"],
                        keys[counts > 0],
                        counts[counts > 0],
                    )
                )
        return _build_message_table(messages)


@dataclass(frozen=True)
class _Routes:
    """Message routing for the multi-level aggregation.

    Each level has `width` groups. Each group merges `fan` groups from the level below, for 1 / `fan` of their keys.
    """

    fan: int
    levels: int

    @classmethod
    def between(cls, num_blocks: int, fan_out: int) -> "_Routes":
        levels = max(1, math.ceil(math.log(num_blocks, fan_out)))
        return cls(math.ceil(num_blocks ** (1 / levels)), levels)

    @property
    def width(self) -> int:
        return self.fan**self.levels

    def requests(self, sender: int, tally: _Tally, level: int) -> pa.Table:
        groups_per_range = self.fan ** (self.levels - level)
        final_receivers = (tally.keys >> 32) * np.uint64(self.width) >> 32
        receivers = (
            final_receivers // groups_per_range * groups_per_range
            + sender // self.fan % groups_per_range
        )
        bounds = pairwise([*np.flatnonzero(is_run_start(receivers)), receivers.size])
        return _build_message_table(
            (sender, int(receivers[a]), tally.keys[a:b], tally.counts[a:b])
            for a, b in bounds
        )


def _map_with_counts(
    texts: DataFrame,
    text_bytes: int,
    extract_keys: KeyExtractor,
    finalize: BatchFinalizer,
    schema: str,
    known_counts: DataFrame | None = None,
) -> DataFrame:
    spark = texts.sparkSession
    min_blocks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(text_bytes / BLOCK_BYTES.of(spark)),
    )
    routes = _Routes.between(min_blocks, FAN_OUT.of(spark))

    def build_requests(block_key: tuple, rows: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [extract_keys(chunk) for chunk in iter_chunks(rows.to_batches())]
        )
        return routes.requests(
            block_key[0].as_py(), _Tally(*count_values(keys)), level=1
        )

    def finalize_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        get_counts = _Tally.of_parcels(responses).counts_of
        return pa.Table.from_batches(
            [finalize(chunk, get_counts) for chunk in iter_chunks(rows.to_batches())]
        )

    # Both passes over the blocks reuse the same shuffle.
    blocks = _group_round_robin(
        texts.withColumn(
            "block", F.pmod(F.xxhash64("text"), F.lit(routes.width)).cast("int")
        ),
        "block",
    )
    responses = _resolve_count_requests(
        blocks.applyInArrow(build_requests, _MESSAGE_SCHEMA), routes, 1, known_counts
    )
    return blocks.cogroup(_group_round_robin(responses, "receiver")).applyInArrow(
        finalize_block, schema
    )


def _resolve_count_requests(
    requests: DataFrame, routes: _Routes, level: int, known_counts: DataFrame | None
) -> DataFrame:
    """Return the responses to the count requests at `level`, recursing through the higher levels."""

    def forward_requests(receiver: tuple, messages: pa.Table) -> pa.Table:
        return routes.requests(
            receiver[0].as_py(), _Tally.of_parcels(messages), level + 1
        )

    def relay_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
        return _Tally.of_parcels(responses).replies(messages)

    def count_duplicates(messages: pa.Table) -> pa.Table:
        return _Tally.of_parcels(messages).repeated().replies(messages)

    def look_up_counts(messages: pa.Table, lookup: pa.Table) -> pa.Table:
        return _Tally(
            lookup["key"].to_numpy().view(np.uint64), lookup["count"].to_numpy()
        ).replies(messages)

    grouped = _group_round_robin(requests, "receiver")
    if level < routes.levels:
        responses = _resolve_count_requests(
            grouped.applyInArrow(forward_requests, _MESSAGE_SCHEMA),
            routes,
            level + 1,
            known_counts,
        )
        return grouped.cogroup(_group_round_robin(responses, "receiver")).applyInArrow(
            relay_responses, _MESSAGE_SCHEMA
        )
    if known_counts is None:
        return grouped.applyInArrow(count_duplicates, _MESSAGE_SCHEMA)
    receiver = F.shiftright(F.shiftrightunsigned("key", 32) * routes.width, 32).cast(
        "int"
    )
    lookup = known_counts.select(receiver.alias("receiver"), "key", "count")
    return grouped.cogroup(_group_round_robin(lookup, "receiver")).applyInArrow(
        look_up_counts, _MESSAGE_SCHEMA
    )


def _group_round_robin(df: DataFrame, id_column: str) -> GroupedData:
    """Group by `id_column`, partitioning round-robin, which balances equal-sized groups better than hashing."""
    return df.repartitionById(
        int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), id_column
    ).groupBy(id_column)


def _build_message_table(
    messages: Iterable[tuple[int, int, np.ndarray, np.ndarray]],
) -> pa.Table:
    rows = [
        {
            "sender": sender,
            "receiver": receiver,
            "keys": _encode_byte_planes(keys),
            "counts": _encode_byte_planes(counts),
        }
        for sender, receiver, keys, counts in messages
    ]
    return pa.Table.from_pylist(rows, pa.schema(_MESSAGE_ARROW_TYPES))


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Group bytes by position within each value (byte stream split) so constant bytes compress well in the shuffle."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _decode_byte_planes(payloads: list[bytes]) -> np.ndarray:
    planes = [
        np.frombuffer(payload, np.uint8).reshape(8, -1) for payload in payloads or [b""]
    ]
    return np.concatenate(planes, axis=1).T.copy().view(np.uint64).ravel()
