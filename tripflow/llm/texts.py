"""Utilities for chunking, tokenizing and shingling Arrow batches of text."""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    hash_slices,
    is_run_start,
)

# Intermediate arrays are tens of times larger than the input text, and are fastest when they fit in the CPU cache.
CHUNK_BYTES = 1 << 19

WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# This byte never occurs in valid UTF-8.
_SEPARATOR_BYTE = 0xFF


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices that split `texts` into chunks, each at most `chunk_bytes` plus the size of its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(is_run_start((np.cumsum(sizes) - sizes) // chunk_bytes))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying `chunk_slices` to its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to chunks of texts and returns one value per text."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[row_slice])
            for texts in batches
            for row_slice in chunk_slices(texts, chunk_bytes)
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice, once for a filter and once for the output.
    return F.arrow_udf(map_chunks, result_type).asNondeterministic()


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add `prefix` and `suffix` to each text, treating nulls as empty strings."""
    return pc.binary_join_element_wise(
        prefix, texts.cast(pa.string()).fill_null(""), suffix, ""
    )


@dataclass(frozen=True)
class Words:
    """A tokenized chunk of texts. The words of text `i` are in the range `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Tokenize `texts` on runs of ASCII `separators`. Hashes are case-insensitive for ASCII letters only."""
        data, text_starts = flatten_bytes(pad_texts(texts, "", " "))
        translation_table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode()
            + bytes([_SEPARATOR_BYTE]) * len(separators),
        )
        normalized = np.frombuffer(
            data.tobytes().translate(translation_table), np.uint8
        )
        starts, stops = (
            np.flatnonzero(np.diff(normalized != _SEPARATOR_BYTE, prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        hashes = hash_slices(normalized, starts, stops - starts)
        return cls(
            data,
            text_starts,
            starts,
            stops,
            np.searchsorted(starts, text_starts),
            hashes,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, word_indexes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indexes, side="right") - 1

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each shingle of `size` words.

        A shorter text produces a single shingle, unless it has no words.
        """
        remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(
            self.hashes.size
        )
        hashes = self.hashes.copy()
        shifted_hashes = self.hashes
        for offset in range(1, size):
            shifted_hashes = shifted_hashes[1:] * GOLDEN_RATIO_64
            hashes[: shifted_hashes.size] += shifted_hashes * (
                remaining[: shifted_hashes.size] > offset
            )
        is_shingle_start = remaining >= size
        is_shingle_start[self.offsets[:-1][self.counts > 0]] = True
        return hashes[is_shingle_start], np.flatnonzero(is_shingle_start)
