"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

The similarity join uses adaptive prefix filtering (Wang, Li and Feng, 2012). With all shingles ordered rarest
first, two sets with enough overlap share `m` prefix shingles if both prefixes are extended by `m - 1`. For each
text, `m` is chosen to minimise the estimated join and verification cost.

A text's shingle set contains its distinct runs of `shingle_words` words, split on ASCII whitespace and with A to Z
lowercased. A shorter text is a single shingle. A null, empty or blank text has no shingles and never matches.
Shingles are compared by 64-bit hash. The threshold is inclusive and is checked in integer arithmetic.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import lengths_to_offsets, is_run_start
from tripflow.llm.corpus_counts import CountLookup, map_with_duplicate_counts
from tripflow.llm.staging import (
    deduplicate_texts,
    keeping_only_the_result,
    stage,
    text_digest,
    text_or_empty,
    unique_column_name,
    join_text_results,
)
from tripflow.llm.texts import WHITESPACE, Words
from tripflow.operators.components import connected_components

MAX_PREFIX_MATCHES = 4
# Verifying a pair costs about as much as joining one prefix entry for every four shingles.
_SHINGLES_PER_ENTRY = 4

_INT64_LIST_TYPE = pa.list_(pa.int64())
_PROFILE_SCHEMA = "text_id long, size long, matches long, prefix array<long>, reaches array<long>, shared array<long>"
_ENTRY_COLUMNS = ("text_id", "size", "reach", "matches")


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest `doc_id` in the document's connected component.

    Duplicate rows get the same result. A null `doc_id` is clustered but never chosen as a group's id. Exact
    duplicates are collapsed first, and large near-duplicate clusters are resolved through a few hub members, so
    neither is expanded into pairs. The groups still equal the components of the full similarity graph.
    """
    joined, result_col = join_text_results(
        documents, _cluster_distinct_texts(documents, shingle_words, threshold)
    )
    size = F.col(result_col)["size"]
    component_id = F.when(size > 0, F.col(result_col)["first"]["doc_id"]).otherwise(
        F.col("doc_id")
    )
    return joined.withColumns({"n_shingles": size, "component_id": component_id}).drop(
        result_col
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per `group_near_duplicates` group: the one with the smallest `doc_id`, nulls last.

    Ties between different texts with the same id go to the smaller digest. Rows equal in id and text are deduplicated.
    """
    key_col = unique_column_name(documents, "_key")
    keep_col = unique_column_name(documents, "_stays")
    representatives = _cluster_distinct_texts(
        documents, shingle_words, threshold
    ).filter(F.col("digest") == F.col("first.digest"))
    dedup_key = F.struct(
        text_digest().alias("digest"), F.col("doc_id").cast("long").alias("doc_id")
    )
    return (
        documents.withColumn(key_col, dedup_key)
        .dropDuplicates([key_col])
        .join(
            representatives.select(
                F.col("first").alias(key_col), F.lit(True).alias(keep_col)
            ),
            key_col,
            "left",
        )
        .filter(F.col(keep_col) | ~text_or_empty().rlike(r"[^\x20\x09-\x0D]"))
        .drop(key_col, keep_col)
    )


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return every pair of distinct texts that meets the threshold: `doc_id`, `other_doc_id` and `jaccard`.

    Exact duplicates are represented by their smallest id. The number of pairs is quadratic in cluster size, so
    use `group_near_duplicates` unless you need the pairs themselves.
    """
    index = _PrefixIndex.of(documents, shingle_words, threshold)
    entries = index.entries().withColumn("component", F.col("text_id"))
    edges = index.verified(
        _find_candidate_pairs(_join_compatible_shapes(entries, entries), entries)
    )
    for endpoint in ("node", "neighbour"):
        edges = edges.join(
            index.texts.select(
                F.col("text_id").alias(endpoint),
                F.col("doc_id").alias(f"{endpoint}_id"),
            ),
            endpoint,
        )
    id_cols = "node_id", "neighbour_id"
    return edges.select(
        F.least(*id_cols).alias("doc_id"),
        F.greatest(*id_cols).alias("other_doc_id"),
        "jaccard",
    )


@keeping_only_the_result
def _cluster_distinct_texts(
    documents: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each `digest` with its shingle set `size` and `first`, the digest and id of its group's representative."""
    texts = _PrefixIndex.of(documents, shingle_words, threshold).grouped_texts()
    representative = F.min_by(
        F.struct("digest", "doc_id"), F.struct(F.isnull("doc_id"), "doc_id", "digest")
    )
    representatives = stage(
        texts.groupBy("component").agg(representative.alias("first"))
    ).rows
    return texts.join(representatives, "component").select("digest", "size", "first")


@dataclass(frozen=True)
class _PrefixIndex:
    """An index of distinct texts, storing each text's prefix and the shingles it shares with any other text."""

    texts: DataFrame
    profiles: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls, documents: DataFrame, shingle_words: int, threshold: float
    ) -> "_PrefixIndex":
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and the threshold above 0 and at most 1"
            )
        rational_threshold = Fraction(threshold).limit_denominator(10**6)
        texts = deduplicate_texts(documents)
        profiles = map_with_duplicate_counts(
            texts.rows.select("text_id", "text"),
            texts.size_in_bytes,
            lambda chunk: _build_shingle_sets(chunk, shingle_words)[0],
            partial(_build_prefix_profiles, shingle_words, rational_threshold),
            _PROFILE_SCHEMA,
        )
        return cls(texts.rows.drop("text"), stage(profiles).rows, rational_threshold)

    def entries(self) -> DataFrame:
        """Return one row per prefix `token`, where `reach` is the largest set size the entry can match."""
        zipped = F.arrays_zip(
            F.col("prefix").alias("token"), F.col("reaches").alias("reach")
        )
        return self.profiles.select("text_id", "size", "matches", F.inline(zipped))

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return an edge for each candidate (entry, `other`) pair with enough prefix matches and Jaccard similarity."""
        id_cols = "text_id", "other.text_id"
        pairs = (
            candidates.groupBy(
                F.least(*id_cols).alias("node"), F.greatest(*id_cols).alias("neighbour")
            )
            .agg(
                (
                    F.size(F.collect_set("token"))
                    >= F.min(F.least("matches", "other.matches"))
                ).alias("enough")
            )
            .filter("enough")
        )
        shingle_sets = self.profiles.filter(F.col("matches") > 0).select(
            "text_id", F.struct("size", "shared")
        )
        pairs = pairs.join(shingle_sets.toDF("node", "a"), "node").join(
            shingle_sets.toDF("neighbour", "b"), "neighbour"
        )
        intersection_size = F.size(F.array_intersect("a.shared", "b.shared")).cast(
            "long"
        )
        union_size = F.col("a.size") + F.col("b.size") - intersection_size
        meets_threshold = (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )
        return pairs.filter(meets_threshold).select(
            "node", "neighbour", (intersection_size / union_size).alias("jaccard")
        )

    def grouped_texts(self) -> DataFrame:
        """Return the distinct texts with their `size` and `component`.

        Texts that share a shingle are first compared with one hub among them. After that, an edge can only merge
        components if one endpoint is outside the shingle's largest component, so only those endpoints are joined.
        While that would yield more pairs than entries, new hubs are tried, as long as each round halves the pairs.
        """
        labels = self.texts.select(
            F.col("text_id").alias("node"), F.col("text_id").alias("component")
        ).limit(0)
        unresolved_entries = active_entries = self.entries()
        num_pairs, pair_budget = math.inf, None
        for attempt in count():
            labels = _merge_components(
                labels, self.verified(_pair_with_hubs(unresolved_entries, attempt))
            )
            entries = stage(_with_component_labels(active_entries, labels))
            probes = stage(
                _join_compatible_shapes(
                    _exclude_largest_component(entries.rows), entries.rows
                ),
                pairs=F.sum("partners"),
            )
            prev_num_pairs = num_pairs
            num_pairs = probes.metrics["pairs"] or 0
            pair_budget = pair_budget or entries.count
            if num_pairs <= pair_budget or num_pairs > prev_num_pairs / 2:
                break
            # A token with no probes is fully resolved, so later rounds can skip it.
            unresolved_tokens = stage(probes.rows.select("token").distinct()).rows
            active_entries = entries.rows.drop("component").join(
                unresolved_tokens, "token", "left_semi"
            )
            unresolved_entries = probes.rows.select("token", *_ENTRY_COLUMNS).distinct()
        labels = _merge_components(
            labels, self.verified(_find_candidate_pairs(probes.rows, entries.rows))
        )
        return stage(
            _with_component_labels(
                self.texts.join(self.profiles.select("text_id", "size"), "text_id"),
                labels,
            )
        ).rows


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the updated `component` of each connected `node` after adding `edges`."""
    for endpoint in ("node", "neighbour"):
        edges = _with_component_labels(
            edges.withColumnRenamed(endpoint, "text_id"), labels
        ).drop("text_id")
        edges = edges.withColumnRenamed("component", endpoint)
    cross_component_edges = stage(edges.filter(F.col("node") != F.col("neighbour")))
    if not cross_component_edges.count:
        return labels
    merged_labels = stage(connected_components(cross_component_edges.rows)).rows
    non_root_nodes = labels.filter(
        F.col("node") != F.col("component")
    ).withColumnRenamed("component", "text_id")
    return stage(
        _with_component_labels(non_root_nodes, merged_labels)
        .select("node", "component")
        .union(merged_labels)
    ).rows


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    df = df.join(labels.withColumnRenamed("node", "text_id"), "text_id", "left")
    return df.withColumn("component", F.coalesce("component", "text_id"))


def _passes_size_filter(other_col: str) -> Column:
    return (F.col(other_col)["size"] <= F.col("reach")) & (
        F.col("size") <= F.col(other_col)["reach"]
    )


def _pair_with_hubs(entries: DataFrame, attempt: int) -> DataFrame:
    """Pair each entry with its token's hub (`other`), chosen by largest `reach - size` at first and by hash later."""
    hub_score = (
        F.xxhash64("text_id", F.lit(attempt))
        if attempt
        else F.col("reach") - F.col("size")
    )
    hub = F.max_by(F.struct(*_ENTRY_COLUMNS), F.struct(hub_score, "text_id"))
    hubs = (
        entries.groupBy("token")
        .agg(hub.alias("other"), F.count("*").alias("texts"))
        .filter(F.col("texts") > 1)
    )
    pairs = entries.join(stage(hubs).rows, "token")
    return pairs.filter(
        (F.col("text_id") != F.col("other.text_id")) & _passes_size_filter("other")
    )


def _exclude_largest_component(entries: DataFrame) -> DataFrame:
    """Return the entries outside their token's largest component."""
    component_sizes = entries.groupBy("token", "component").count()
    largest = F.max_by("component", F.struct("count", "component"))
    token_stats = component_sizes.groupBy("token").agg(
        largest.alias("largest"), F.count("*").alias("components")
    )
    multi_component_tokens = stage(token_stats.filter(F.col("components") > 1)).rows
    return (
        entries.join(multi_component_tokens, "token")
        .filter(F.col("component") != F.col("largest"))
        .select(entries.columns)
    )


def _join_compatible_shapes(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each probe to every compatible `shape` (size, reach) of its token, with the entry count in `partners`.

    The size filter thus runs once per shape, and a probe is never joined to entries that would fail it.
    """
    shapes = entries.groupBy("token", F.struct("size", "reach").alias("shape")).agg(
        F.count("*").alias("partners"),
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
    )
    has_other_component = (F.col("lowest") != F.col("component")) | (
        F.col("highest") != F.col("component")
    )
    return probes.join(stage(shapes).rows, "token").filter(
        _passes_size_filter("shape") & has_other_component
    )


def _find_candidate_pairs(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair each probe with every `other` entry that has the same token and shape but a different component."""
    shape = F.struct("size", "reach")
    other = F.struct(*_ENTRY_COLUMNS, "component")
    other_entries = entries.select("token", shape.alias("shape"), other.alias("other"))
    return probes.join(other_entries, ["token", "shape"]).filter(
        F.col("component") != F.col("other.component")
    )


def _build_shingle_sets(
    chunk: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words = Words.of(chunk["text"], WHITESPACE)
    shingles, word_indices = words.shingles(shingle_words)
    offsets = np.searchsorted(word_indices, words.offsets)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = is_run_start(shingles)
    distinct_mask[offsets[offsets < shingles.size]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def _build_prefix_profiles(
    shingle_words: int,
    threshold: Fraction,
    chunk: pa.RecordBatch,
    counts_of: CountLookup,
) -> pa.RecordBatch:
    """Build each text's prefix profile. The prefix is null if the text shares too few shingles with the corpus."""
    shingles, offsets = _build_shingle_sets(chunk, shingle_words)
    counts = counts_of(shingles)
    sizes = np.diff(offsets)
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    required_matches = np.zeros(len(chunk), np.int64)
    prefixes, max_match_sizes, shared_shingles = ([None] * len(chunk) for _ in range(3))
    for row in np.flatnonzero(
        (sizes > 0) & (np.diff(lengths_to_offsets(counts > 0)[offsets]) >= min_overlaps)
    ):
        shared_indices = offsets[row] + np.flatnonzero(
            counts[offsets[row] : offsets[row + 1]]
        )
        shared_indices = shared_indices[
            np.argsort(counts[shared_indices], kind="stable")
        ]
        # Most candidates are about the same size as the text, so they only join on this much of its prefix.
        typical_prefix_length = (
            shared_indices.size
            - math.ceil(2 * threshold / (1 + threshold) * int(sizes[row]))
            + 1
        )
        max_matches = min(MAX_PREFIX_MATCHES, min_overlaps[row])
        required_matches[row] = (
            choose_prefix_match_count(
                counts[shared_indices] - 1,
                typical_prefix_length,
                sizes[row],
                max_matches,
            )
            if typical_prefix_length > 0
            else 1
        )
        prefix_length = shared_indices.size - min_overlaps[row] + required_matches[row]
        max_overlaps = shared_indices.size - np.maximum(
            0, np.arange(prefix_length) - required_matches[row] + 1
        )
        shared_shingles[row] = shingles[shared_indices].view(np.int64)
        prefixes[row] = shared_shingles[row][:prefix_length]
        max_match_sizes[row] = (
            max_overlaps * threshold.denominator // threshold.numerator
            + max_overlaps
            - sizes[row]
        )
    array_columns = {
        "prefix": prefixes,
        "reaches": max_match_sizes,
        "shared": shared_shingles,
    }
    scalar_columns = {
        "text_id": chunk["text_id"],
        "size": sizes,
        "matches": required_matches,
    }
    return pa.record_batch(
        scalar_columns
        | {
            name: pa.array(values, _INT64_LIST_TYPE)
            for name, values in array_columns.items()
        }
    )


def choose_prefix_match_count(
    other_text_counts: np.ndarray,
    shortest: int,
    size: int,
    max_matches: int = MAX_PREFIX_MATCHES,
) -> int:
    """Choose how many prefix matches to require for a text, given how many other texts contain each of its shingles.

    The number of entries a prefix joins to is the sum of its shingles' counts, and it takes `m` of them to form a
    candidate with `m` matches. Adding a shingle lowers the cost unless it is much more frequent than the rest.
    """
    entry_counts = np.cumsum(other_text_counts)[shortest - 1 :][:max_matches]
    candidate_counts = entry_counts / np.arange(1, entry_counts.size + 1)
    return (
        int(np.argmin(entry_counts + candidate_counts * size / _SHINGLES_PER_ENTRY)) + 1
    )
