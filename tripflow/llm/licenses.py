"""Detect licenses in documents using the Dice coefficient over word bigrams.

A license is usually a small part of its document, so templates are compared with passages. A candidate passage
starts and ends on a bigram from the template. Pruning is lossless: a passage is skipped only if it has too few
template bigrams or too many non-template bigrams for its Dice coefficient to reach the threshold.
"""

import heapq
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_bytes,
    is_run_start,
    concat_ranges,
)
from tripflow.llm.license_templates import WORD_SYNONYMS, build_default_templates
from tripflow.llm.texts import NOT_ALPHANUMERIC, Words, make_text_udf

# Templates are serialized into the task closure, so their total size is capped.
MAX_TEMPLATE_BYTES = 16 << 20

# Floating-point tolerance for the pruning bounds derived from the threshold.
_EPSILON = 1e-6
# UTF-8 byte sequences for the General Punctuation block and Latin-1 symbols.
_TYPOGRAPHY_PATTERN = re.compile(rb"\xe2[\x80\x81][\x80-\xbf]|\xc2[\xa0-\xbf]")
_MATCHES_SCHEMA = (
    "array<struct<license: string, dice: double, start: long, stop: long>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)


def scan_licenses(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the columns `licenses` (distinct license IDs) and `license_matches` (ordered by position in the text).

    Each match has a `license`, a `dice` score and a byte range [`start`, `stop`). `templates` are (license ID, text)
    pairs and default to common licenses. Matching ignores case, punctuation, line breaks and a few variant
    spellings. Overlaps are resolved by keeping the match that maximizes shared minus differing bigrams, with ties
    broken by ascending license ID. Null and empty texts have no matches. Does not trigger a shuffle.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and be at most 1")
    index = TemplateIndex.of(
        build_default_templates() if templates is None else templates, threshold
    )
    scanned_df = documents.withColumn(
        "license_matches", make_text_udf(index.matches, _MATCHES_SCHEMA)("text")
    )
    return scanned_df.withColumn(
        "licenses", F.array_sort(F.array_distinct("license_matches.license"))
    )


def extract_bigrams(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words and the hash of the normalized bigram starting at each one (0 for a text's last word)."""
    words = Words.of(_mask_typography(texts), NOT_ALPHANUMERIC)
    synonym_hashes = Words.of(
        pa.array([" ".join(pair) for pair in WORD_SYNONYMS.items()]), b" "
    ).hashes
    hashes = words.hashes.copy()
    for variant, canonical in synonym_hashes.reshape(-1, 2):
        hashes[hashes == variant] = canonical
    bigrams = hashes + np.roll(hashes, -1) * GOLDEN_RATIO_64
    bigrams[words.offsets[1:][words.counts > 0] - 1] = 0
    return words, bigrams


def _mask_typography(texts: pa.Array) -> pa.Array:
    """Replace typographic quotes, dashes and spaces with ASCII spaces, preserving byte offsets."""
    data, offsets = flatten_bytes(texts)
    masked = _TYPOGRAPHY_PATTERN.sub(lambda match: b" " * len(match[0]), data.tobytes())
    return to_binary_array(np.frombuffer(masked, np.uint8), offsets).view(pa.string())


class _Match(NamedTuple):
    """A candidate match. `cost` is differing minus shared bigrams, so better matches sort first."""

    cost: int
    template: int
    first: int
    last: int
    dice: float


@dataclass(frozen=True)
class TemplateIndex:
    """Inverted index mapping `bigrams[i]` to the template IDs in `holders[offsets[i]:offsets[i + 1]]`."""

    licenses: list[str]
    sizes: np.ndarray
    bigrams: pd.Index
    offsets: np.ndarray
    holders: np.ndarray
    threshold: float

    @classmethod
    def of(
        cls, templates: Iterable[tuple[str, str]], threshold: float
    ) -> "TemplateIndex":
        templates = sorted(templates)
        texts = pa.array([text for _, text in templates], pa.string())
        if texts.nbytes > MAX_TEMPLATE_BYTES:
            raise ValueError(f"the templates exceed {MAX_TEMPLATE_BYTES} bytes")
        words, bigrams = extract_bigrams(texts)
        idx = np.flatnonzero(bigrams)
        pairs = (
            pd.DataFrame({"key": bigrams[idx], "holder": words.text_of(idx)})
            .drop_duplicates()
            .sort_values("key")
        )
        keys = pairs["key"].to_numpy()
        template_ids = pairs["holder"].to_numpy()
        starts = np.flatnonzero(is_run_start(keys))
        sizes = np.bincount(template_ids, minlength=len(templates))
        license_ids = [license_id for license_id, _ in templates]
        return cls(
            license_ids,
            sizes,
            pd.Index(keys[starts]),
            np.append(starts, keys.size),
            template_ids,
            threshold,
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        words, bigrams = extract_bigrams(texts)
        covered = np.zeros(bigrams.size, bool)
        selected = []
        candidates = sorted(self._matching_passages(words, bigrams))
        while candidates:
            match = heapq.heappop(candidates)
            overlap = covered[match.first : match.last + 1]
            if not overlap.any():
                overlap[:] = True
                selected.append(match)
            elif not overlap[0]:
                # A shorter passage with the same start may still fit before the already selected match.
                idx = np.sort(
                    np.unique(
                        bigrams[match.first : match.first + overlap.argmax()],
                        return_index=True,
                    )[1]
                )
                idx += match.first
                if shorter := self._best_passage(
                    match.template, idx, self._holds(match.template, bigrams[idx])
                ):
                    heapq.heappush(candidates, shorter)
        matches_by_row = [[] for _ in texts]
        for _, template_id, first, last, dice in sorted(
            selected, key=lambda match: match.first
        ):
            row = words.text_of(first)
            start = words.starts[first] - words.text_starts[row]
            stop = words.stops[last + 1] - words.text_starts[row]
            matches_by_row[row].append((self.licenses[template_id], dice, start, stop))
        return pa.array(matches_by_row, pa.list_(_MATCH_ARROW_TYPE))

    def _matching_passages(self, words: Words, bigrams: np.ndarray) -> Iterator[_Match]:
        """Yield the best passage that meets the threshold for each template and start position."""
        min_hits = np.ceil(
            self.sizes * self.threshold / (2 - self.threshold) - _EPSILON
        )
        max_misses = np.minimum(
            self.sizes * (2 / self.threshold - 2) + _EPSILON, bigrams.size
        ).astype(np.int64)
        for template_id, text_hits in self._hits_by_text(words, bigrams, min_hits):
            max_distinct = self.sizes[template_id] + max_misses[template_id]
            for hits in _split_hits_at_gaps(
                bigrams, text_hits, max_misses[template_id]
            ):
                if (
                    hits.size >= min_hits[template_id]
                    and np.unique(bigrams[hits]).size >= min_hits[template_id]
                ):
                    for positions, is_hit in _iter_distinct_bigram_positions(
                        bigrams, hits, max_distinct
                    ):
                        if match := self._best_passage(template_id, positions, is_hit):
                            yield match

    def _best_passage(
        self, template_id: int, positions: np.ndarray, is_hit: np.ndarray
    ) -> _Match | None:
        """Evaluate every end position and return the lowest-cost match that meets the threshold, or None.

        `positions` holds the first occurrence of each distinct bigram, and `is_hit` flags those in the template.
        """
        n_shared = np.cumsum(is_hit)
        total_sizes = np.arange(1, positions.size + 1) + self.sizes[template_id]
        dice = 2 * n_shared / total_sizes
        cost = total_sizes - 3 * n_shared
        ends = np.flatnonzero(dice >= self.threshold)
        if not ends.size:
            return None
        end = ends[cost[ends].argmin()]
        return _Match(
            int(cost[end]),
            int(template_id),
            int(positions[0]),
            int(positions[end]),
            float(dice[end]),
        )

    def _hits(self, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `bigrams` in the index and return the hits' template IDs and positions, sorted in that order."""
        bigram_ids = self.bigrams.get_indexer(bigrams)
        hits = np.flatnonzero(bigram_ids >= 0)
        starts = self.offsets[bigram_ids[hits]]
        stops = self.offsets[bigram_ids[hits] + 1]
        packed = np.sort(
            self.holders[concat_ranges(starts, stops - starts)] << 32
            | np.repeat(hits, stops - starts)
        )
        return packed >> 32, packed & 0xFFFFFFFF

    def _holds(self, template_id: int, bigrams: np.ndarray) -> np.ndarray:
        template_ids, positions = self._hits(bigrams)
        return np.isin(np.arange(bigrams.size), positions[template_ids == template_id])

    def _hits_by_text(
        self, words: Words, bigrams: np.ndarray, min_hits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (template ID, hit positions) per template and text, skipping groups below the template's `min_hits`."""
        template_ids, positions = self._hits(bigrams)
        run_starts = np.flatnonzero(
            is_run_start(template_ids) | is_run_start(words.text_of(positions))
        )
        counts = np.diff(run_starts, append=positions.size)
        for run in np.flatnonzero(counts >= min_hits[template_ids[run_starts]]):
            yield template_ids[run_starts[run]], positions[
                run_starts[run] : run_starts[run] + counts[run]
            ]


def _split_hits_at_gaps(
    bigrams: np.ndarray, hits: np.ndarray, max_misses: int
) -> list[np.ndarray]:
    """Split hits at gaps with more than `max_misses` distinct bigrams, which no match can span."""
    gap_ends = np.flatnonzero(np.diff(hits) - 1 > max_misses) + 1
    return np.split(
        hits,
        [
            i
            for i in gap_ends
            if np.unique(bigrams[hits[i - 1] + 1 : hits[i]]).size > max_misses
        ],
    )


def _iter_distinct_bigram_positions(
    bigrams: np.ndarray, hits: np.ndarray, max_distinct: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starting at each hit, yield the first positions of up to `max_distinct` distinct bigrams and their hit mask."""
    span = bigrams[hits[0] : hits[-1] + 1]
    is_hit = np.zeros(span.size, bool)
    positions = np.empty(0, np.int64)
    is_hit[hits - hits[0]] = True
    for start in reversed(range(span.size)):
        positions = np.concatenate(
            [[start], positions[span[positions] != span[start]]]
        )[:max_distinct]
        if is_hit[start]:
            yield hits[0] + positions, is_hit[positions]
