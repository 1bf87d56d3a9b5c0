"""Detect benchmark contamination with a prefix-filtered set join (Chaudhuri, Ganti and Kaushik, 2006).

Each benchmark item is split into sliding word windows, each represented by its set of shingles. A document that
contains a window must contain one of its rarest few shingles, so only those are used as join keys. The shingle's
offset in the window gives a candidate start position, which is bounds-checked and then verified word by word.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrays import slice_bytes, to_list_array, count_values
from tripflow.llm.staging import (
    keeping_only_the_result,
    stage,
    text_digest,
    join_text_results,
)
from tripflow.llm.texts import NOT_ALPHANUMERIC, Words, iter_chunks, make_text_udf
from tripflow.sources.scratch import Snapshot

SHINGLE_WORDS = 3
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_FILTER_BITS_PER_SHINGLE = 256
# Each shingle sets two Bloom filter bits, indexed by shifting its hash by these amounts.
_FILTER_SHIFTS = (32, 4)
# 16 MiB. A saturated filter sends more false positives to the join, but never drops a match.
_MAX_FILTER_BITS = 1 << 27


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    changed_words: int = 0,
) -> DataFrame:
    """Add `n_words`, `hit_words` (zero-based word positions), the matched `item_ids` and a `contaminated` flag.

    `benchmark` has `item_id` and `text`. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A to Z lowercased. A window is `window_words` consecutive words of an item, or the whole item if it is
    shorter. Every document word inside an occurrence of a window is a hit. An occurrence may differ in up to
    `changed_words` words, capped so that at least one of the window's shingles must remain intact.

    Null texts and texts without words never match, on either side. Duplicate rows get the same result, and each
    item is listed once however often it occurs. An item with a null id adds to `hit_words` but not `item_ids`.
    """
    count_words = make_text_udf(
        lambda texts: pa.array(Words.of(texts, NOT_ALPHANUMERIC).counts), "long"
    )
    hits = _hits(documents, benchmark, window_words, changed_words)
    joined, result_col = join_text_results(
        documents.withColumn("n_words", count_words("text")), hits
    )
    array_columns = {
        name: F.coalesce(F.col(result_col)[name], F.array())
        for name in ("hit_words", "item_ids")
    }
    return joined.withColumns(
        {**array_columns, "contaminated": F.isnotnull(result_col)}
    ).drop(result_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    changed_words: int = 0,
) -> DataFrame:
    """Return the rows that `mark_contamination` would not flag, unchanged."""
    joined, result_col = join_text_results(
        documents, _hits(documents, benchmark, window_words, changed_words)
    )
    return joined.filter(F.isnull(result_col)).drop(result_col)


@keeping_only_the_result
def _hits(
    documents: DataFrame, benchmark: DataFrame, window_words: int, changed_words: int
) -> DataFrame:
    """Return the `hit_words` and `item_ids` of each contaminated text, keyed by `digest`."""
    if window_words < 1 or changed_words < 0:
        raise ValueError(
            "window_words must be positive, and changed_words not negative"
        )
    item_windows = stage(_build_benchmark_windows(benchmark, window_words)).rows
    prefixes = _select_prefix_shingles(
        documents, item_windows.select("window").distinct(), changed_words
    )
    occurrences = stage(
        _find_window_occurrences(documents, prefixes, window_words)
    ).rows

    hit_positions = occurrences.select(
        "digest",
        F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias(
            "word"
        ),
    )
    hits = hit_positions.groupBy("digest").agg(
        F.sort_array(F.collect_set("word")).alias("hit_words")
    )
    matched_items = occurrences.select("digest", "window").join(item_windows, "window")
    item_ids = matched_items.groupBy("digest").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return hits.join(item_ids, "digest")


def _tokenize_words(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (`item_id`, `window`) pairs, with each window as a space-separated string."""
    items = benchmark.select("item_id", _tokenize_words("text").alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1)
    )
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _select_prefix_shingles(
    documents: DataFrame, windows: DataFrame, changed_words: int
) -> Snapshot:
    """Select each window's prefix: the shingles that occur least often in the documents."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, NOT_ALPHANUMERIC)
        tokens, word_indices = words.shingles(SHINGLE_WORDS)
        return to_list_array(
            tokens.view(np.int64), np.searchsorted(word_indices, words.offsets)
        )

    tokens = make_text_udf(hash_shingles, "array<long>")("window")
    shingled_windows = windows.withColumns(
        {"size": F.size(F.split("window", " ")), "all": tokens}
    )
    max_mismatches = F.least(
        F.lit(changed_words), F.floor((F.size("all") - 1) / SHINGLE_WORDS)
    )
    shingles = _stage_shingles(
        shingled_windows.select(
            "window",
            "size",
            max_mismatches.alias("tolerated"),
            F.posexplode("all").alias("place", "token"),
        )
    )
    partial_counts = documents.select("text").mapInArrow(
        _build_shingle_filter(shingles).counts, "token long, count long"
    )
    token_counts = stage(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    ).rows
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "place"
    )
    ranked = shingles.rows.join(token_counts, "token", "left").withColumn(
        "rank", F.row_number().over(rarest_first)
    )
    # Each changed word invalidates at most SHINGLE_WORDS shingles.
    prefixes = ranked.filter(F.col("rank") <= F.col("tolerated") * SHINGLE_WORDS + 1)
    return _stage_shingles(prefixes.filter(F.isnotnull("count")).drop("count", "rank"))


def _stage_shingles(shingles: DataFrame) -> Snapshot:
    return stage(shingles, lengths=F.collect_set(F.least("size", F.lit(SHINGLE_WORDS))))


def _find_window_occurrences(
    documents: DataFrame, prefixes: Snapshot, window_words: int
) -> DataFrame:
    """Return the text `digest` and `start` position of each occurrence of a `window`."""
    bloom_filter = _build_shingle_filter(prefixes)
    probes = documents.select(text_digest().alias("digest"), "text").mapInArrow(
        lambda batches: bloom_filter.probes(batches, window_words - 1),
        "digest binary, token long, position long, n_words long, context_start long, context string",
    )
    candidates = probes.join(prefixes.rows, "token").withColumn(
        "start", F.col("position") - F.col("place")
    )
    in_bounds = candidates.filter(
        (F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.col("n_words"))
    )
    candidate_words = F.slice(
        _tokenize_words("context"),
        (F.col("start") - F.col("context_start") + 1).cast("int"),
        F.col("size"),
    )
    mismatches = F.filter(
        F.zip_with(candidate_words, F.split("window", " "), lambda a, b: a != b),
        lambda differs: differs,
    )
    return (
        in_bounds.filter(F.size(mismatches) <= F.col("tolerated"))
        .select("digest", "window", "start", "size")
        .distinct()
    )


def _build_shingle_filter(shingles: Snapshot) -> "_ShingleFilter":
    num_bits = min(
        _MAX_FILTER_BITS, _FILTER_BITS_PER_SHINGLE << shingles.count.bit_length()
    )
    bit_indices = F.array(
        *(
            F.pmod(F.shiftright("token", shift), F.lit(num_bits))
            for shift in _FILTER_SHIFTS
        )
    )
    set_bits = shingles.rows.select(F.explode(bit_indices).alias("bit"))
    bitmasks = (
        set_bits.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bits = np.zeros(num_bits // 64, np.int64)
    bits[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return _ShingleFilter(bits, tuple(shingles.metrics["lengths"]))


@dataclass(frozen=True)
class _ShingleFilter:
    """A Bloom filter of bounded size, which keeps nearly all document shingles out of the shuffle."""

    bits: np.ndarray
    lengths: tuple[int, ...]

    def counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for tokens, _ in self._passing(Words.of(chunk["text"], NOT_ALPHANUMERIC)):
                yield pa.record_batch(list(count_values(tokens)), ["token", "count"])

    def probes(
        self, batches: Iterator[pa.RecordBatch], context_words: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the shingles that pass the filter, with a `context` of up to `context_words` words on each side."""
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"], NOT_ALPHANUMERIC)
            for tokens, word_indices in self._passing(words):
                rows = words.text_of(word_indices)
                first_word = np.maximum(
                    word_indices - context_words, words.offsets[rows]
                )
                last_word = np.minimum(
                    word_indices + context_words, words.offsets[rows + 1] - 1
                )
                yield pa.record_batch(
                    {
                        "digest": chunk["digest"].take(rows),
                        "token": tokens,
                        "position": word_indices - words.offsets[rows],
                        "n_words": words.counts[rows],
                        "context_start": first_word - words.offsets[rows],
                        "context": slice_bytes(
                            words.data, words.starts[first_word], words.stops[last_word]
                        ).view(pa.string()),
                    }
                )

    def _passing(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each benchmark shingle length, yield the hashes that pass the filter and their first-word indices."""
        for length in self.lengths:
            tokens, word_indices = words.shingles(length)
            tokens = tokens.view(np.int64)
            for shift in _FILTER_SHIFTS:
                bit_indices = (tokens >> shift) & (self.bits.size * 64 - 1)
                hit_indices = np.flatnonzero(
                    (self.bits[bit_indices >> 6] >> (bit_indices & 63)) & 1
                )
                tokens = tokens[hit_indices]
                word_indices = word_indices[hit_indices]
            yield tokens, word_indices
