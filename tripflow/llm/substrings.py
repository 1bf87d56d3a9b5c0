"""Deduplicate long substrings across a corpus using a suffix array (Lee et al., 2022).

Sorting a suffix for every byte would shuffle about 100 times the corpus size, so the array is sparse. It
only holds suffixes at *anchors*: content-defined positions (closed syncmers; Edgar, 2021), chosen so that equal
substrings of the minimum length have their first anchor at the same offset. The result is byte-exact:

1. Anchors whose context is unique in the corpus are dropped, since no duplicate can contain them. Periodic text
   has an anchor in every period, so anchors that repeat an earlier one in the same text are not sorted either.
2. The phrases between consecutive anchors are mapped to symbols, and the symbol sequences are suffix-sorted.
3. Adjacent suffixes are compared byte by byte. Two substrings are equal if the suffixes at their first
   anchors have a long enough common prefix and the few bytes before those anchors also match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_bytes,
    flatten_bytes,
    sliding_uint64,
    mask_low_bytes,
    mix64,
    is_run_start,
)
from tripflow.llm.corpus_counts import CountLookup, map_with_duplicate_counts
from tripflow.llm.staging import (
    deduplicate_texts,
    keeping_only_the_result,
    stage,
    text_or_empty,
    join_text_results,
)
from tripflow.llm.suffix_array import assign_ordered_symbols, suffix_ranks
from tripflow.session import SHUFFLE_PARTITIONS
from tripflow.sources.scratch import Snapshot

_MAX_ID = 2**63 - 1
_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"
_SUFFIX_SCHEMA = (
    "text_id long, doc_id long, tie long, lead binary, prefix binary, "
    "offset int, index int, phrase_length int, depth int, echo_stop int"
)
_MATCH_SCHEMA = (
    "text_id long, doc_id long, tie long, start int, stop int, undecided binary"
)


def find_duplicate_spans(documents: DataFrame, min_length: int = 100) -> DataFrame:
    """Add `removed_spans`, the maximal duplicate byte ranges [`start`, `stop`), and `kept`, the remaining bytes.

    A byte of the UTF-8 text is a duplicate if it is part of a `min_length`-byte substring that also occurs under
    a smaller `doc_id` or earlier in the same text. Occurrences may overlap but cannot span texts.
    Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered by digest.
    Rows with the same id and text count as one document and get the same result.
    """
    joined, result_column = join_text_results(
        documents, _find_spans_by_text(documents, Anchoring(min_length))
    )
    content = text_or_empty().cast("binary")
    is_later_copy = ~F.col(result_column)["doc_id"].eqNullSafe(F.col("doc_id")) & (
        F.length(content) >= min_length
    )
    full_span = F.array(F.struct(F.lit(0), F.length(content))).cast(_SPANS_SCHEMA)
    removed_spans = F.coalesce(
        F.when(is_later_copy, full_span),
        F.col(result_column)["spans"],
        F.array().cast(_SPANS_SCHEMA),
    )
    joined = joined.withColumn("removed_spans", removed_spans).drop(result_column)
    return joined.withColumn("kept", _remove_spans(content, F.col("removed_spans")))


def remove_duplicate_spans(documents: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text`, dropping fully duplicated documents.

    Characters only partly covered by a span are preserved, so the text remains valid UTF-8. Null text stays null.
    """
    passthrough = F.struct("*").withField("text", F.lit(None).cast("string"))
    with_spans = find_duplicate_spans(
        documents.select("doc_id", "text", passthrough.alias("others")), min_length
    )
    content = F.col("text").cast("binary")

    def align_to_char_boundary(position: Column, direction: int) -> Column:
        candidates = [position + direction * distance for distance in range(4)]
        return F.coalesce(
            *(
                F.when(~F.substring(content, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
                for pos in candidates
            )
        )

    def shrink_span(span: Column) -> Column:
        start = align_to_char_boundary(span["start"], 1)
        return F.struct(
            start.alias("start"),
            F.greatest(start, align_to_char_boundary(span["stop"], -1)).alias("stop"),
        )

    spans = F.col("removed_spans")
    first_span = F.get(spans, 0)
    remaining = with_spans.where(
        F.isnull(first_span)
        | (first_span["stop"] - first_span["start"] < F.length(content))
    )
    text = F.when(
        F.isnotnull("text"),
        _remove_spans(content, F.transform(spans, shrink_span)).cast("string"),
    )
    return remaining.select(
        F.col("others").withField("text", text).alias("row")
    ).select("row.*")


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside `spans`, which must be sorted and non-overlapping."""
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.length(content))
    segments = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(content, start + 1, stop - start).cast(
            "string"
        ),
    )
    return F.array_join(segments, "").cast("binary")


@keeping_only_the_result
def _find_spans_by_text(documents: DataFrame, anchoring: "Anchoring") -> DataFrame:
    """Return one row per text `digest`, with its first `doc_id` and the `spans` that duplicate earlier content."""
    texts = deduplicate_texts(documents)
    suffixes = _sample_suffixes(texts, anchoring)
    matches = stage(
        _build_suffix_array(suffixes).mapInArrow(
            anchoring.compare_neighbours, _MATCH_SCHEMA
        )
    ).rows
    duplicates = matches.where(F.isnull("undecided")).unionByName(
        _find_cross_batch_duplicates(matches)
    )
    local_repeats = suffixes.rows.where(F.col("echo_stop") > 0).withColumn(
        "start", F.col("offset") - F.length("lead")
    )
    spans = duplicates.select("text_id", "start", "stop").union(
        local_repeats.select("text_id", "start", "echo_stop")
    )
    return texts.rows.join(_merge_spans(spans), "text_id", "left").select(
        "digest", "doc_id", "spans"
    )


def _sample_suffixes(texts: Snapshot, anchoring: "Anchoring") -> Snapshot:
    eligible_texts = texts.rows.where(
        F.octet_length("text") >= anchoring.min_length
    ).select(
        "text_id",
        F.coalesce("doc_id", F.lit(_MAX_ID)).alias("doc_id"),
        F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long").alias("tie"),
        "text",
    )
    suffixes = map_with_duplicate_counts(
        eligible_texts,
        texts.size_in_bytes,
        anchoring.fingerprints,
        anchoring.suffixes,
        _SUFFIX_SCHEMA,
    )
    return stage(
        suffixes.withColumn("string", F.monotonically_increasing_id() - F.col("index")),
        depth=F.max("depth"),
    )


def _build_suffix_array(suffixes: Snapshot) -> DataFrame:
    """Sort the suffixes, excluding local repeats, and partition them into equal-sized rank ranges."""
    phrases = suffixes.rows.withColumn(
        "phrase", F.substring("prefix", 1, F.col("phrase_length"))
    )
    ranks = suffix_ranks(
        assign_ordered_symbols(phrases, ["phrase"]), suffixes.metrics["depth"] or 1
    )
    # Joining on `string` keeps adjacent suffixes together in the shuffle, where their overlapping bytes compress well.
    ranks_by_string = ranks.groupBy("string").agg(
        F.sort_array(F.collect_list(F.struct("index", "rank"))).alias("ranks")
    )
    num_partitions = int(ranks.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return (
        suffixes.rows.where(F.col("echo_stop") == 0)
        .join(ranks_by_string, "string")
        .withColumn("rank", F.col("ranks")[F.col("index")]["rank"])
        .repartitionById(
            num_partitions,
            F.expr(f"int(rank div {suffixes.count // num_partitions + 1})"),
        )
        .sortWithinPartitions("rank")
        .select("text_id", "doc_id", "tie", "offset", "lead", "prefix")
    )


def _find_cross_batch_duplicates(matches: DataFrame) -> DataFrame:
    """Find substrings that are the first occurrence within their batch but occur earlier in another batch."""
    unresolved = matches.where(F.isnotnull("undecided"))
    position = F.struct("doc_id", "tie", "start")
    first_occurrences = unresolved.groupBy("undecided").agg(
        F.min(position).alias("first"), F.count("*").alias("batches")
    )
    cross_batch = stage(first_occurrences.where(F.col("batches") > 1)).rows
    return (
        unresolved.join(cross_batch, "undecided")
        .where(position > F.col("first"))
        .select(matches.columns)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    text_window = Window.partitionBy("text_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        spans.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("after_gap").over(text_window))
        .groupBy("text_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
    )
    return merged_spans.groupBy("text_id").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


@dataclass(frozen=True)
class Anchoring:
    """Selects the anchor positions at which suffixes are sampled.

    A position is an anchor if the first or last of the `spacing + 1` seeds starting there has the minimum
    hash. This depends on only `context` bytes, and any `spacing` consecutive positions contain an anchor.
    """

    min_length: int

    def __post_init__(self) -> None:
        if self.min_length < 4:
            raise ValueError("min_length must be at least 4")

    @property
    def seed(self) -> int:
        return min(8, self.min_length // 3)

    @property
    def spacing(self) -> int:
        return (self.min_length - self.seed) // 2

    @property
    def context(self) -> int:
        return self.spacing + self.seed

    def anchors(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's position, the row index of its text and a fingerprint of its context."""
        windows = sliding_uint64(data)
        hashes = (mask_low_bytes(windows, self.seed) * GOLDEN_RATIO_64 >> 32).astype(
            np.uint32
        )
        min_hashes, width = hashes, 1
        while width <= self.spacing:
            shift = min(width, self.spacing + 1 - width)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            width = width + shift
        positions = np.flatnonzero(
            (min_hashes == hashes[: min_hashes.size])
            | (min_hashes == hashes[self.spacing :])
        )
        rows = np.searchsorted(offsets, positions, side="right") - 1
        in_bounds = positions + self.context <= offsets[rows + 1]
        positions = positions[in_bounds]
        rows = rows[in_bounds]
        fingerprints = np.zeros(positions.size, np.uint64)
        for byte_offset in range(0, self.context, 8):
            fingerprints = mix64(
                fingerprints
                + mask_low_bytes(
                    windows[positions + byte_offset], self.context - byte_offset
                )
            )
        return positions, rows, fingerprints

    def fingerprints(self, chunk: pa.RecordBatch) -> np.ndarray:
        return self.anchors(*flatten_bytes(chunk["text"]))[2]

    def suffixes(
        self, chunk: pa.RecordBatch, lookup_counts: CountLookup
    ) -> pa.RecordBatch:
        """Return the suffixes that may be part of a duplicate, numbered by `index` within each contiguous run.

        `lead` holds the bytes since the previous anchor, and `prefix` holds the first `min_length` bytes, which
        span `depth` phrases. A phrase includes the next anchor's context, so no phrase is a proper prefix of another
        except at the end of a text, and phrase sequences sort in byte order. An anchor with the same lead and
        prefix as an earlier one in its text is a local repeat, whose duplicate span ends at `echo_stop`.
        """
        data, offsets = flatten_bytes(chunk["text"])
        positions, rows, fingerprints = self.anchors(data, offsets)
        text_starts = offsets[rows]
        text_stops = offsets[rows + 1]
        is_first = is_run_start(rows)
        lead_starts = np.where(is_first, text_starts, np.roll(positions, 1) + 1)
        phrase_stops = np.where(
            np.roll(is_first, -1), text_stops, np.roll(positions, -1) + self.context
        )
        prefix_stops = np.minimum(positions + self.min_length, text_stops)
        depths = np.maximum(
            1,
            np.searchsorted(phrase_stops, prefix_stops) - np.arange(positions.size) + 1,
        )

        is_candidate = lookup_counts(fingerprints) > 0
        run_first, run_last = _run_boundaries(is_first | is_run_start(is_candidate))
        is_candidate &= (
            phrase_stops[run_last] - lead_starts[run_first] >= self.min_length
        )

        full_length = np.flatnonzero(
            is_candidate & (prefix_stops - positions == self.min_length)
        )
        content_ids = (
            slice_bytes(data, lead_starts[full_length], prefix_stops[full_length])
            .dictionary_encode()
            .indices
        )
        is_local_repeat = np.zeros(positions.size, bool)
        is_local_repeat[full_length] = pd.Index(
            rows[full_length] << 32 | content_ids.to_numpy()
        ).duplicated()
        _, last_repeat = _run_boundaries(is_run_start(is_local_repeat))

        # Keep a local repeat only if an earlier suffix needs its phrase, or to represent the run of repeats it starts.
        required_until = np.maximum.accumulate(
            np.where(
                is_candidate & ~is_local_repeat, np.arange(positions.size) + depths, 0
            )
        )
        is_required = is_candidate & (
            (np.arange(positions.size) < required_until) | is_run_start(is_local_repeat)
        )
        selected = np.flatnonzero(is_required)
        int_columns = {
            "offset": (positions - text_starts)[selected],
            "index": selected
            - _run_boundaries(is_first | is_run_start(is_required))[0][selected],
            "phrase_length": (phrase_stops - positions)[selected],
            "depth": depths[selected],
            "echo_stop": np.where(
                is_local_repeat, prefix_stops[last_repeat] - text_starts, 0
            )[selected],
        }
        columns = {
            name: chunk[name].take(rows[selected])
            for name in ("text_id", "doc_id", "tie")
        }
        columns["lead"] = slice_bytes(data, lead_starts[selected], positions[selected])
        columns["prefix"] = slice_bytes(
            data, positions[selected], prefix_stops[selected]
        )
        return pa.record_batch(
            columns
            | {name: values.astype(np.int32) for name, values in int_columns.items()}
        )

    def compare_neighbours(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find the duplicate spans in consecutive batches of the suffix array.

        A run of equal substrings at a batch boundary may extend into the adjacent batch. Its earliest
        occurrence in the batch is emitted with its bytes in `undecided`, to be resolved across batches.
        """
        for batch in batches:
            yield from self._compare_batch(batch)

    def _compare_batch(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        reversed_leads = pc.binary_reverse(batch["lead"])
        lead_order = pc.sort_indices(reversed_leads).to_numpy()
        lead_rank = np.argsort(lead_order)
        lead_lcp = common_prefix_lengths(reversed_leads.take(lead_order))
        prefix_lcp = common_prefix_lengths(batch["prefix"])
        lead_lengths, prefix_lengths = (
            pc.binary_length(batch[name]).to_numpy() for name in ("lead", "prefix")
        )
        corpus_order = np.lexsort(
            [batch[name].to_numpy() for name in ("offset", "tie", "doc_id")]
        )

        # All substrings that share an anchor overlap, so its duplicates form a single span.
        min_lookback = np.full(len(batch), self.spacing)
        max_lookback = np.full(len(batch), -1)
        for lookback in range(lead_lengths.max() + 1):
            lookahead = self.min_length - lookback
            rows = corpus_order[
                ((lead_lengths >= lookback) & (prefix_lengths >= lookahead))[
                    corpus_order
                ]
            ]
            prefix_runs = np.cumsum(prefix_lcp < lookahead)
            lead_runs = np.cumsum(lead_lcp < lookback)
            _, earliest = np.unique(
                prefix_runs[rows] << 32 | lead_runs[lead_rank[rows]], return_index=True
            )
            duplicates = np.delete(rows, earliest)
            earliest = rows[earliest]
            min_lookback[duplicates], max_lookback[duplicates] = (
                np.minimum(min_lookback[duplicates], lookback),
                lookback,
            )

            boundary_rows = batch.take(
                earliest[np.isin(prefix_runs[earliest], prefix_runs[[0, -1]])]
            )
            if len(boundary_rows):
                lead_bytes = pc.binary_slice(
                    boundary_rows["lead"], -lookback, self.spacing if lookback else 0
                )
                content = pc.binary_join_element_wise(
                    lead_bytes,
                    pc.binary_slice(boundary_rows["prefix"], 0, lookahead),
                    b"",
                )
                yield _build_match_batch(boundary_rows, lookback, lookahead, content)
        matched = np.flatnonzero(max_lookback >= 0)
        null_content = pa.nulls(matched.size, pa.binary())
        yield _build_match_batch(
            batch.take(matched),
            max_lookback[matched],
            self.min_length - min_lookback[matched],
            null_content,
        )


def _run_boundaries(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of the run containing each element."""
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=is_start.size)
    return np.repeat(starts, lengths), np.repeat(starts + lengths - 1, lengths)


def _build_match_batch(
    suffixes: pa.RecordBatch,
    lookback: np.ndarray,
    lookahead: np.ndarray,
    undecided: pa.Array,
) -> pa.RecordBatch:
    offsets = suffixes["offset"].to_numpy()
    span_columns = {
        "start": pa.array(offsets - lookback, pa.int32()),
        "stop": pa.array(offsets + lookahead, pa.int32()),
    }
    key_columns = {name: suffixes[name] for name in ("text_id", "doc_id", "tie")}
    return pa.record_batch(key_columns | span_columns | {"undecided": undecided})


def common_prefix_lengths(values: pa.Array) -> np.ndarray:
    """Return each value's longest common prefix (LCP) with the previous value, in bytes; 0 for the first."""
    data, offsets = flatten_bytes(values)
    lengths = np.diff(offsets)
    in_bounds = np.arange(lengths.max() + 1) < lengths[:, None]
    padded = np.zeros(in_bounds.shape, np.uint8)
    padded[in_bounds] = data
    return np.append(
        0,
        np.argmin((padded[1:] == padded[:-1]) & in_bounds[1:] & in_bounds[:-1], axis=1),
    )
