"""Encode and decode text with a SentencePiece BPE vocabulary (Kudo and Richardson, 2018).

Each word is split into characters. Adjacent pairs that form a vocabulary piece are merge candidates. At each step
the highest-scoring pair is merged (leftmost on ties), and the two new adjacent pairs become candidates. Pieces
never span words, so each distinct word in an Arrow batch is encoded once. No shuffle is required.
"""

import heapq
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripflow.functions import ColumnOrName
from tripflow.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tripflow.llm.texts import pad_texts, make_text_udf

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Larger chunks benefit more from word deduplication.
_CHUNK_BYTES = 4 << 20
# Up to this many symbols, a linear scan for the best merge candidate is faster than a heap.
_SHORT_WORD_LENGTH = 64
_REMOVED = -1
_NO_PAIR = -1
# Texts used to detect unsupported models: normalisation, trimming or another model type changes their encoding.
_PROBE_TEXTS = [
    "Probe text",
    "  two  spaces ",
    "\t\n\x00",
    "\N{LATIN SMALL LIGATURE FI} \N{CIRCLED DIGIT ONE} \U0010fffd",
]


def encode(
    text: ColumnOrName, vocabulary: "Vocabulary", check_every: int = 1
) -> Column:
    """Encode text as token ids, without BOS or EOS tokens. Null or empty text yields an empty array.

    By default every text is validated against the sentencepiece library, and a mismatch fails the job. Set
    `check_every` to validate only every nth text. At least one text per batch is always validated.
    """
    return make_text_udf(
        lambda texts: vocabulary.checked_ids(texts, check_every),
        "array<int>",
        _CHUNK_BYTES,
    )(text)


def token_count(text: ColumnOrName, vocabulary: "Vocabulary") -> Column:
    """Return the number of tokens that `encode` produces."""
    return make_text_udf(
        lambda texts: pc.list_value_length(vocabulary.encode(texts)),
        "int",
        _CHUNK_BYTES,
    )(text)


def decode(ids: ColumnOrName, vocabulary: "Vocabulary") -> Column:
    """Decode an array of token ids. A null array is treated as empty; null ids and control ids are skipped."""

    def decode_batch(batch: pa.Array) -> pa.Array:
        return vocabulary.decode(batch)

    return F.arrow_udf(decode_batch, "string")(ids)


def round_trip(
    text: ColumnOrName, vocabulary: "Vocabulary", check_every: int = 1
) -> Column:
    """Return a struct of the encoded `ids` and their `decoded` text, both validated against sentencepiece."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.checked_ids(texts, check_every)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.checked_texts(ids, check_every)], ["ids", "decoded"]
        )

    return make_text_udf(
        encode_and_decode, "struct<ids: array<int>, decoded: string>", _CHUNK_BYTES
    )(text)


@dataclass(frozen=True)
class Merges:
    """BPE merge table mapping each pair, packed as `left << 32 | right`, to its merged piece and score rank."""

    pairs: pd.Index
    pieces: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, piece_to_id: dict[str, int], scores: np.ndarray) -> "Merges":
        pair_to_id = {
            piece_to_id[piece[:split]] << 32 | piece_to_id[piece[split:]]: piece_id
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        pieces = np.fromiter(pair_to_id.values(), np.int32)
        # The last rank is a sentinel for `_NO_PAIR`.
        ranks = np.unique(np.append(-scores[pieces], np.inf), return_inverse=True)[1]
        return cls(pd.Index(list(pair_to_id)), pieces, ranks)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges within each word. A merged piece replaces its first symbol; the rest become `_REMOVED`."""
        merged = np.full_like(symbols, _REMOVED)
        lengths = np.diff(offsets)
        is_short = lengths <= _SHORT_WORD_LENGTH
        self._merge_in_step(
            symbols,
            concat_ranges(offsets[:-1][is_short], lengths[is_short]),
            lengths[is_short],
            merged,
        )
        for start, stop in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            merged[start:stop] = self._merge_by_heap(symbols[start:stop].tolist())
        return merged

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge_in_step(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        merged: np.ndarray,
    ) -> None:
        """Merge many words in vectorised passes, applying one merge per word in each pass."""
        symbols = symbols[positions]
        candidates = self._find(symbols, np.roll(symbols, -1))
        while lengths.size:
            offsets = lengths_to_offsets(lengths)
            candidates[offsets[1:] - 1] = _NO_PAIR
            best = (
                np.minimum.reduceat(
                    self.ranks[candidates] << 32 | np.arange(candidates.size),
                    offsets[:-1],
                )
                & 0xFFFFFFFF
            )
            can_merge = candidates[best] != _NO_PAIR
            best = best[can_merge]
            active = np.repeat(can_merge, lengths)
            merged[positions[~active]] = symbols[~active]

            symbols[best], active[best + 1] = self.pieces[candidates[best]], False
            symbols = symbols[active]
            positions = positions[active]
            candidates = candidates[active]
            lengths = lengths[can_merge] - 1
            best += lengths_to_offsets(lengths)[:-1] - offsets[:-1][can_merge]
            candidates[best - 1] = self._find(symbols[best - 1], symbols[best])
            candidates[best] = self._find(
                symbols[best], symbols.take(best + 1, mode="wrap")
            )

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.pieces.tolist()))
        )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long word using a priority queue, skipping entries made stale by earlier merges."""
        end = len(symbols)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and right < end
                and (merge := self._by_pair.get(symbols[left] << 32 | symbols[right]))
            ):
                heapq.heappush(
                    heap,
                    (merge[0], left, right, symbols[left], symbols[right], merge[1]),
                )

        for left in range(end):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, left_symbol, right_symbol, piece = heapq.heappop(heap)
            if symbols[left] == left_symbol and symbols[right] == right_symbol:
                symbols[left], symbols[right] = piece, _REMOVED
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return symbols


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for one model. They take a few megabytes and are serialised with the tasks."""

    library: SentencePieceProcessor
    merges: Merges
    characters: pd.Index
    character_ids: np.ndarray
    byte_ids: np.ndarray
    # The decoded bytes of every piece, followed by each piece's start-of-text variant.
    surfaces: pa.BinaryArray

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a BPE model with byte fallback and no normalisation. Raise ValueError for any other model."""
        processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        all_ids = list(range(processor.get_piece_size()))
        is_special = [
            processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i)
            for i in all_ids
        ]
        piece_to_id = {
            processor.id_to_piece(i).replace(SPACE_MARK, " "): i
            for i in all_ids
            if not is_special[i]
        }
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)) or any(
            " " in piece.lstrip(" ") for piece in piece_to_id
        ):
            raise ValueError(f"{path} lacks byte pieces, or has pieces that span words")

        surfaces = {i: processor.decode([i]).encode() for i in all_ids if is_special[i]}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        surfaces |= {i: piece.encode() for piece, i in piece_to_id.items()}
        start_surfaces = [
            surfaces[i] if is_special[i] else surfaces[i].removeprefix(b" ")
            for i in all_ids
        ]
        code_point_to_id = {
            ord(piece): i for piece, i in piece_to_id.items() if len(piece) == 1
        }
        vocabulary = cls(
            processor,
            Merges.of(piece_to_id, np.array(processor.get_score(all_ids))),
            pd.Index(list(code_point_to_id)),
            np.array([*code_point_to_id.values(), _REMOVED], np.int32),
            np.array(byte_ids, np.int32),
            pa.array([surfaces[i] for i in all_ids] + start_surfaces),
        )
        vocabulary.checked_ids(pa.array([*_PROBE_TEXTS, *piece_to_id]), check_every=1)
        return vocabulary

    def checked_ids(self, texts: pa.Array, check_every: int) -> pa.ListArray:
        ids = self.encode(texts)
        for row in range(0, len(texts), check_every):
            text = texts[row].as_py() or ""
            if not np.array_equal(
                ids[row].values.to_numpy(), self.library.encode(text)
            ):
                raise ValueError(
                    f"the sentencepiece library encodes this differently: {text[:80]!r}"
                )
        return ids

    def checked_texts(self, ids: pa.ListArray, check_every: int) -> pa.Array:
        texts = self.decode(ids)
        for row in range(0, len(ids), check_every):
            text = texts[row].as_py()
            if text != self.library.decode(ids[row].values.to_numpy().tolist()):
                raise ValueError(
                    f"the sentencepiece library decodes this differently: {text[:80]!r}"
                )
        return texts

    def encode(self, texts: pa.Array) -> pa.ListArray:
        padded = pad_texts(pc.replace_substring(texts, SPACE_MARK, " "), " ", "")
        data, offsets = flatten_bytes(pc.if_else(pc.equal(padded, " "), "", padded))
        is_word_start = np.append(data == ord(" "), True)
        is_word_start[1:] &= ~is_word_start[:-1]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        is_char_start = data & 0xC0 != 0x80
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.int32
        ).astype(np.int64)
        char_ids = self.character_ids[self.characters.get_indexer(code_points)][
            np.cumsum(is_char_start) - 1
        ]
        # Out-of-vocabulary characters fall back to byte tokens, which are never merged.
        is_symbol = is_char_start | (char_ids == _REMOVED)
        offsets = lengths_to_offsets(is_symbol)[offsets]
        merged = self.merges.apply(
            np.where(char_ids == _REMOVED, self.byte_ids[data], char_ids)[is_symbol],
            offsets,
        )
        return to_list_array(
            merged[merged != _REMOVED], lengths_to_offsets(merged != _REMOVED)[offsets]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        vocab_size = self.library.get_piece_size()
        flat_ids = pc.list_flatten(ids)
        pieces = flat_ids.fill_null(0).to_numpy()
        if pieces.size and not 0 <= pieces.min() <= pieces.max() < vocab_size:
            raise ValueError(f"ids must lie between 0 and {vocab_size - 1}")
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        has_surface = (pc.binary_length(self.surfaces).to_numpy() > 0)[
            pieces
        ] & np.asarray(flat_ids.is_valid())
        pieces = pieces[has_surface]
        offsets = offsets - np.searchsorted(np.flatnonzero(~has_surface), offsets)
        pieces[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, piece_offsets = flatten_bytes(self.surfaces.take(pieces))
        texts = to_binary_array(data, piece_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [_decode_with_replacement(text) for text in texts.to_pylist()]
            )


def _decode_with_replacement(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD. Ids from `encode` never produce invalid bytes."""
    return re.sub(
        "[\udc80-\udcff]",
        "\N{REPLACEMENT CHARACTER}",
        content.decode(errors="surrogateescape"),
    )
