"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

Each text is tokenized on ASCII whitespace, lowercased (A to Z only) and terminated with an end token.
Every vocabulary token is a leaf in a class tree, which deepens as the vocabulary grows:

    P(token | history) = the product of P(branch | class, history) from the root down to the token

Each factor is a small softmax over hashed word-level n-gram and skip-gram features. Its priors come from exact
training word counts, so with all weights at zero the model reduces to the smoothed unigram model.
Training runs for one epoch using iterative parameter mixing (McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from tripflow.llm.corpus_counts import BLOCK_BYTES
from tripflow.llm.staging import (
    deduplicate_texts,
    eager_shuffle_cleanup,
    keeping_only_the_result,
    text_or_empty,
    join_text_results,
)
from tripflow.llm.texts import WHITESPACE, Words, iter_chunks
from tripflow.session import temporary_setting

# Lookback offsets for each feature: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))
# These features use only a word's group, so they stay informative after a rare or out-of-vocabulary word.
GROUP_FEATURES = ((1,),)
PSEUDO_COUNT = 0.5
# Caps the number of copies of a weight that a single task has to average.
MAX_WORKERS = 8192

_END_TOKEN = 0
_ROOT_NODE = 0
_NO_TOKEN = -1
_BATCH_TOKENS = 2048
# Scoring is cheaper than training, so each scoring task processes this many training-sized splits.
_SPLITS_PER_SCORING_TASK = 3
_ROWS_PER_WEIGHT_BLOCK = 256
_ARROW_BATCH_BYTES = 4 << 20
_ALIGNMENT_BYTES = 128
# A row's learning rate starts near 1 / _DAMPING and decays as _MEMORY / visits for large visit counts.
_DAMPING, _MEMORY = 12, 32
_SCORE_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class MaxentModel:
    """A trained factored softmax and its training token count. The tree and weights grow with the vocabulary."""

    softmax: "FactoredSoftmax"
    train_tokens: int


def train_maxent(
    documents: DataFrame,
    width: int = 32,
    rows_per_feature: int = 40_009,
    rounds: int = 4,
) -> MaxentModel:
    """Train a model on the `text` column, including duplicate rows. A null text yields only an end token.

    Each class has up to `width` branches. Each feature has `rows_per_feature` weight rows, plus one per class.
    Texts are hashed into `rounds` buckets, one per round. In each round, every worker runs minibatch gradient
    descent on its partition, and the deltas are averaged, weighted by each worker's feature counts. If the input
    is empty, every token is unknown and has probability 1.
    """
    if width < 2 or width % 2:
        raise ValueError("the width must be a positive even number")
    tree, text_bytes = _build_class_tree(
        documents.select(text_or_empty().alias("text")), width
    )
    tree = documents.sparkSession.sparkContext.broadcast(tree)
    softmax = FactoredSoftmax.untrained(tree, rows_per_feature)
    split_bytes = _compute_split_bytes(documents.sparkSession, softmax)

    # Include the document ID in the hash to spread duplicate texts across workers.
    hashed_df = documents.select(
        text_or_empty().alias("text"), F.xxhash64("doc_id", "text").alias("draw")
    )
    for round_idx in range(rounds if text_bytes else 0):
        n_workers = min(MAX_WORKERS, math.ceil(text_bytes / rounds / split_bytes))
        softmax = _run_training_round(
            hashed_df.where(F.pmod("draw", F.lit(rounds)) == round_idx),
            softmax,
            n_workers,
        )
    return MaxentModel(softmax, int(softmax.tree.counts.sum()))


def score_texts(documents: DataFrame, model: MaxentModel) -> DataFrame:
    """Add token counts (`n_tokens`, `n_known`) and log10 probabilities (`score` and the unigram `base_score`).

    Out-of-vocabulary words map to a single unknown token that has only the pseudo-count. Null texts are scored as
    empty strings, and each distinct text is scored once.
    """
    shared_softmax = SharedSoftmax.of(documents.sparkSession, model.softmax)
    task_bytes = _SPLITS_PER_SCORING_TASK * _compute_split_bytes(
        documents.sparkSession, model.softmax
    )
    with _limit_arrow_batch_size(documents.sparkSession):
        df, result_col = join_text_results(
            documents, _score_distinct_texts(documents, shared_softmax, task_bytes)
        )
    shared_softmax.slabs.destroy()
    return df.withColumns(
        {name: F.col(result_col)[name] for name in _SCORE_COLUMN_TYPES}
    ).drop(result_col)


@keeping_only_the_result
def _score_distinct_texts(
    documents: DataFrame, softmax: "SharedSoftmax", task_bytes: float
) -> DataFrame:
    texts = deduplicate_texts(documents)
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    # Every task must decompress all weights, so coalesce small partitions into an equal number of tasks per core.
    n_tasks = n_cores * max(1, math.ceil(texts.size_in_bytes / task_bytes / n_cores))
    schema = "digest binary, " + ", ".join(
        f"{name} {dtype}" for name, dtype in _SCORE_COLUMN_TYPES.items()
    )
    return (
        texts.rows.select("digest", "text")
        .coalesce(n_tasks)
        .mapInArrow(softmax.scores, schema)
    )


def _compute_split_bytes(spark: SparkSession, softmax: "FactoredSoftmax") -> float:
    """Return the target input size per training worker, in bytes.

    Every worker emits deltas for all weights, so splits scale with the model to keep the shuffle linear in input size.
    """
    n_classes = softmax.tree.class_slots.size
    return BLOCK_BYTES.of(spark) * (
        1
        + n_classes
        / (softmax.visits.size // len(FEATURES + GROUP_FEATURES) - n_classes)
    )


def _limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the Arrow batch size.

    Each batch is buffered several times off-heap, and that memory is needed for the weights.
    """
    return temporary_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES
    )


@dataclass(frozen=True)
class Tokens:
    """A tokenized chunk of texts, with each token's key and suffix bucket (a hash of its last two bytes)."""

    keys: np.ndarray
    endings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, endings: int) -> "Tokens":
        words = Words.of(texts, WHITESPACE)
        last_byte, prev_byte = (
            words.data[np.maximum(words.starts, words.stops - i)] | 0x20 for i in (1, 2)
        )
        suffix_buckets = (
            mix64(prev_byte.astype(np.uint64) << 8 | last_byte) >> 40
        ).astype(np.int32) % endings
        text_ends = words.offsets[1:]
        offsets = words.offsets + np.arange(words.offsets.size)
        return cls(
            np.insert(words.hashes, text_ends, _END_TOKEN),
            np.insert(suffix_buckets, text_ends, 0),
            offsets,
        )


def _count_tokens(
    endings: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count tokens per batch. A sentinel row with `ending` = `_NO_TOKEN` holds the byte count plus one per text."""
    for batch in batches:
        token_chunks = [
            Tokens.of(chunk["text"], endings) for chunk in iter_chunks([batch])
        ]
        codes, keys = pd.factorize(
            np.concatenate([tokens.keys for tokens in token_chunks]).view(np.int64)
        )
        suffix_buckets = np.full(keys.size + 1, _NO_TOKEN, np.int32)
        suffix_buckets[codes] = np.concatenate(
            [tokens.endings for tokens in token_chunks]
        )
        counts = np.append(
            np.bincount(codes),
            pc.sum(pc.binary_length(batch["text"])).as_py() + batch.num_rows,
        )
        yield pa.record_batch(
            {
                "key": np.append(keys, _END_TOKEN),
                "ending": suffix_buckets,
                "count": counts,
            }
        )


@dataclass(frozen=True)
class ClassTree:
    """The softmax class hierarchy. Branch `b` of class `c` is slot `c * width + b` and holds a token or child class.

    The top two levels select a group: either one frequent token or the remaining tokens in a suffix bucket. Each
    bucket's subtree has enough classes to give every token a slot, with more frequent tokens closer to the root.
    Token IDs follow the ascending order of `keys`, and the unknown token comes last.
    """

    keys: np.ndarray
    counts: np.ndarray
    token_slots: np.ndarray
    class_slots: np.ndarray
    ending_slots: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Table, width: int, endings: int) -> "ClassTree":
        """Build the tree from a vocabulary table with `key`, `ending` and `count` columns."""
        keys = vocabulary["key"].to_numpy().view(np.uint64)
        key_order = np.argsort(keys)
        keys, counts = keys[key_order], np.append(
            vocabulary["count"].to_numpy()[key_order], 0
        )
        n_frequent = width * width - endings
        groups = n_frequent + vocabulary["ending"].to_numpy()[key_order]
        groups[np.argsort(-counts[:-1], kind="stable")[:n_frequent]] = np.arange(
            min(n_frequent, keys.size)
        )
        # The unknown token never occurs in training, so assign it to the largest group of rare words.
        largest_bucket = np.bincount(groups, counts[:-1], width * width)[
            n_frequent:
        ].argmax()
        groups = np.append(groups, np.int32(n_frequent + largest_bucket))
        group_mass = np.bincount(groups, counts + PSEUDO_COUNT, width * width)
        group_slots = width + np.argsort(np.argsort(-group_mass, kind="stable"))

        token_slots, class_slots = np.empty(counts.size, np.int64), [-1, *range(width)]
        group_order = np.lexsort((-counts, groups))
        offsets = lengths_to_offsets(np.bincount(groups))
        for group in np.flatnonzero(np.diff(offsets)):
            members = group_order[offsets[group] : offsets[group + 1]]
            n_classes = math.ceil((members.size - 1) / (width - 1))
            slots = np.append(
                group_slots[group],
                len(class_slots) * width + np.arange(n_classes + members.size - 1),
            )
            class_slots.extend(slots[:n_classes].tolist())
            token_slots[members] = slots[n_classes:]

        mass = np.full((len(class_slots), width), 1e-20)
        mass.flat[token_slots] = counts + PSEUDO_COUNT
        for class_id in range(len(class_slots) - 1, _ROOT_NODE, -1):
            mass.flat[class_slots[class_id]] = mass[class_id].sum()
        mass /= mass.sum(axis=1, keepdims=True)
        log_priors = np.log(mass, out=mass).astype(np.float32)
        counts, token_slots = (
            values.astype(np.min_scalar_type(values.max()))
            for values in (counts, token_slots)
        )
        return cls(
            keys,
            counts,
            token_slots,
            np.array(class_slots),
            group_slots[n_frequent:],
            log_priors,
        )

    @property
    def width(self) -> int:
        return self.log_priors.shape[1]

    @cached_property
    def multipliers(self) -> np.ndarray:
        """Per-class hash multipliers, so contexts that collide in one class are unlikely to collide in others."""
        return (
            mix64(np.arange(self.class_slots.size, dtype=np.uint64) + GOLDEN_RATIO_64)
            | 1
        )

    def numbers(self, tokens: Tokens) -> np.ndarray:
        codes, keys = pd.factorize(tokens.keys)
        key_order = np.argsort(keys)
        token_ids = np.empty(keys.size, np.int64)
        token_ids[key_order] = np.searchsorted(self.keys, keys[key_order])
        in_vocab = token_ids < self.keys.size
        in_vocab[in_vocab] = self.keys[token_ids[in_vocab]] == keys[in_vocab]
        return np.where(in_vocab, token_ids, self.keys.size)[codes]

    def groups(self, tokens: Tokens, slots: np.ndarray) -> np.ndarray:
        """Return the second-level slot of each token's group. Unknown words fall back to their suffix bucket."""
        has_own_group = (slots < self.width * (self.width + 1)) & (
            slots != self.token_slots[-1]
        )
        return np.where(has_own_group, slots, self.ending_slots[tokens.endings])

    def paths(self, slots: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the input index, class and branch of every decision on the paths from the root to `slots`."""
        token_idx, levels = np.arange(slots.size), []
        while slots.size:
            class_ids = slots // self.width
            levels.append((token_idx, class_ids, slots - class_ids * self.width))
            non_root = np.flatnonzero(class_ids != _ROOT_NODE)
            token_idx = token_idx[non_root]
            slots = self.class_slots[class_ids[non_root]]
        return tuple(map(np.concatenate, zip(*levels)))


def _build_class_tree(texts_df: DataFrame, width: int) -> tuple[ClassTree, int]:
    """Return the class tree and the total text size in bytes, computed in a single pass."""
    endings = width * width // 4
    counts_df = texts_df.mapInArrow(
        partial(_count_tokens, endings), "key long, ending int, count long"
    )
    with eager_shuffle_cleanup(texts_df.sparkSession), _limit_arrow_batch_size(
        texts_df.sparkSession
    ):
        vocabulary = (
            counts_df.groupBy("key", "ending")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
    # Use zero-copy slices to drop the sentinel row that holds the text size.
    sentinel_idx = max(0, pc.index(vocabulary["ending"], _NO_TOKEN).as_py())
    text_bytes = sum(vocabulary["count"][sentinel_idx : sentinel_idx + 1].to_pylist())
    tokens = pa.concat_tables(
        [vocabulary[:sentinel_idx], vocabulary[sentinel_idx + 1 :]]
    )
    return ClassTree.of(tokens, width, endings), text_bytes


class _BufferPool:
    """Scratch buffers reused across batches to avoid page faults from new allocations."""

    def __init__(self, n_buffers: int, width: int):
        self._arrays = np.empty((n_buffers, 0, width), np.float32)
        self._pair_numbers = np.empty(0, np.int64)

    def arrays(self, n_rows: int) -> np.ndarray:
        """Return all buffers, each with `n_rows` uninitialized rows."""
        n_buffers, capacity, width = self._arrays.shape
        if capacity < n_rows:
            self._arrays = _allocate_aligned_weights(
                (n_buffers, n_rows + n_rows // 8, width)
            )
        return self._arrays[:, :n_rows]

    def pairs_in(self, rows: np.ndarray) -> np.ndarray:
        """Return the flat indices of all weight pairs in `rows`."""
        pairs_per_row = self._arrays.shape[2] // 2
        indices = (rows * pairs_per_row).repeat(pairs_per_row)
        if self._pair_numbers.size < indices.size:
            self._pair_numbers = np.tile(np.arange(pairs_per_row), rows.size)
        indices += self._pair_numbers[: indices.size]
        return indices


@dataclass(frozen=True)
class FactoredSoftmax:
    """A hierarchical softmax that predicts each token through one `width`-way decision per ancestor class.

    Each (feature, class) pair hashes to a row of `weights`, which holds one weight per branch.
    """

    shared_tree: Broadcast[ClassTree]
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(
        cls, tree: Broadcast[ClassTree], rows_per_feature: int
    ) -> "FactoredSoftmax":
        n_rows = len(FEATURES + GROUP_FEATURES) * (
            rows_per_feature + tree.value.class_slots.size
        )
        # Weights are transferred as float16, and each task computes on a float32 copy.
        return cls(
            tree,
            np.zeros((n_rows, tree.value.width), np.float16),
            np.zeros(n_rows, np.int64),
        )

    @property
    def tree(self) -> ClassTree:
        return self.shared_tree.value

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_mass = self.tree.counts.sum() + PSEUDO_COUNT * self.tree.counts.size
        buffers = _BufferPool(2, self.tree.width)
        for chunk in iter_chunks(batches):
            tokens = Tokens.of(chunk["text"], self.tree.ending_slots.size)
            token_ids = self.tree.numbers(tokens)
            log_probs = []
            for token_idx, rows, class_ids, targets in self._batches(tokens, token_ids):
                exp_logits, weights = buffers.arrays(targets.size)
                totals = self._odds(rows, class_ids, exp_logits, repeat(weights))
                target_probs = (
                    exp_logits.take(
                        np.arange(0, exp_logits.size, self.tree.width) + targets
                    )
                    / totals
                )
                log_probs.append(
                    np.bincount(token_idx, np.log10(target_probs, dtype=float))
                )
            counts = self.tree.counts[token_ids].astype(np.int64)
            per_token = {
                "n_tokens": np.ones_like(counts),
                "n_known": np.sign(counts),
                "base_score": np.log10((counts + PSEUDO_COUNT) / total_mass),
                "score": np.concatenate(log_probs),
            }
            totals = {
                name: np.add.reduceat(values, tokens.offsets[:-1])
                for name, values in per_token.items()
            }
            yield pa.record_batch({"digest": chunk["digest"], **totals})

    def learn(self, batches: Iterator[pa.RecordBatch]) -> None:
        """Run minibatch gradient descent over the texts, updating the weights in place."""
        buffers = _BufferPool(2 + len(FEATURES + GROUP_FEATURES), self.tree.width)
        for chunk in iter_chunks(batches):
            tokens = Tokens.of(chunk["text"], self.tree.ending_slots.size)
            for _, *batch in self._batches(tokens, self.tree.numbers(tokens)):
                self._descend(*batch, buffers)

    def _batches(self, tokens: Tokens, token_ids: np.ndarray) -> Iterator[tuple]:
        """Yield sparse minibatches of decisions: (token indices, weight rows per feature, classes, target branches)."""
        slots = self.tree.token_slots[token_ids].astype(np.int64)
        positions = concat_ranges(0, np.diff(tokens.offsets))
        word_contexts = _hash_contexts(token_ids, positions, FEATURES)
        contexts = np.stack(
            word_contexts
            + _hash_contexts(self.tree.groups(tokens, slots), positions, GROUP_FEATURES)
        )
        rows_per_feature = self.visits.size // len(contexts)
        row_offsets = np.arange(0, self.visits.size, rows_per_feature)[:, None]
        for start in range(0, token_ids.size, _BATCH_TOKENS):
            token_idx, class_ids, targets = self.tree.paths(
                slots[start : start + _BATCH_TOKENS]
            )
            hashes = contexts.take(start + token_idx, axis=1, mode="clip")
            hashes *= self.tree.multipliers[class_ids]
            hashes >>= 32
            hashes *= rows_per_feature
            hashes >>= 32
            rows = hashes.view(np.int64)
            rows += row_offsets
            yield token_idx, rows, class_ids, targets

    def _odds(
        self,
        rows: np.ndarray,
        class_ids: np.ndarray,
        out: np.ndarray,
        buffers: Iterable[np.ndarray],
    ) -> np.ndarray:
        """Write exp(logits) to `out` and each feature's weights to `buffers`, and return the softmax denominators."""
        # Indices are always in range. mode="clip" makes NumPy write directly to `out` without a temporary copy.
        logits = self.tree.log_priors.take(class_ids, axis=0, out=out, mode="clip")
        for feature_rows, weights in zip(rows, buffers):
            logits += self.weights.take(feature_rows, axis=0, out=weights, mode="clip")
        return np.einsum("ij->i", np.exp(logits, out=out))

    def _descend(
        self,
        rows: np.ndarray,
        class_ids: np.ndarray,
        targets: np.ndarray,
        buffers: _BufferPool,
    ) -> None:
        """Apply one gradient step in place. A row that is frequent in the batch moves by at most its mean gradient."""
        # With duplicate indices the last write wins, so reverse the batch to keep each row's first occurrence.
        rows = rows[:, ::-1].copy()
        class_ids = class_ids[::-1]
        targets = targets[::-1]
        gradients, updates, *weights = buffers.arrays(targets.size)
        totals = self._odds(rows, class_ids, gradients, weights)
        gradients /= totals[:, None]
        positions = np.arange(targets.size)
        gradients.ravel()[positions * self.tree.width + targets] -= 1
        row_dtype = f"V{self.weights.strides[0]}"
        row_view, pair_view = (
            self.weights.view(dtype).ravel() for dtype in (row_dtype, np.complex64)
        )
        for feature_rows, feature_weights in zip(rows, weights):
            prev_visits, batch_visits, duplicate_idx = self._visit(
                feature_rows, positions
            )
            steps = -_MEMORY / ((_DAMPING + batch_visits) * _MEMORY + prev_visits)
            feature_weights += np.multiply(
                gradients, steps.astype(np.float32)[:, None], out=updates
            )
            # Scatter-add has a per-element cost, so write each row's first update as a whole row and scatter-add
            # only the remaining updates, packing two weights into each complex number.
            row_view.put(feature_rows, feature_weights.view(row_dtype), mode="clip")
            remaining = updates.take(
                duplicate_idx,
                axis=0,
                out=feature_weights[: duplicate_idx.size],
                mode="clip",
            )
            np.add.at(
                pair_view,
                buffers.pairs_in(feature_rows[duplicate_idx]),
                remaining.view(np.complex64).ravel(),
            )

    def _visit(
        self, rows: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Increment the visit count for each entry in `rows`.

        Return the previous counts, this batch's counts, and the positions of duplicates (all but each row's last
        occurrence) in reverse order.
        """
        prev_visits = self.visits[rows]
        # Temporarily use `visits` as scratch space to find each row's last position.
        self.visits[rows] = positions
        last_positions = self.visits[rows]
        batch_visits = np.bincount(last_positions)[last_positions]
        self.visits[rows] = prev_visits + batch_visits
        return (
            prev_visits,
            batch_visits,
            np.flatnonzero(last_positions != positions)[::-1],
        )


@dataclass(frozen=True)
class SharedSoftmax:
    """A softmax broadcast as compressed row blocks, so each task holds only one full uncompressed copy."""

    tree: Broadcast[ClassTree]
    slabs: Broadcast[list[tuple]]
    shape: tuple[int, int]

    @classmethod
    def of(cls, spark: SparkSession, softmax: FactoredSoftmax) -> "SharedSoftmax":
        n_blocks = math.ceil(softmax.visits.size / _ROWS_PER_WEIGHT_BLOCK)
        blocks = [
            (
                _compress_array(softmax.weights[block]),
                _compress_array(softmax.visits[block]),
            )
            for block in map(_weight_block_slice, range(n_blocks))
        ]
        return cls(
            softmax.shared_tree,
            spark.sparkContext.broadcast(blocks),
            softmax.weights.shape,
        )

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return self._copy().scores(batches)

    def changes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train a local copy on one partition and yield the visit count and weight deltas for each block."""
        local_softmax = self._copy()
        local_softmax.learn(batches)
        for block_id, (weights, visits) in enumerate(self.slabs.value):
            new_visits = local_softmax.visits[
                _weight_block_slice(block_id)
            ] - _decompress_array(*visits)
            delta = (
                local_softmax.weights[_weight_block_slice(block_id)].ravel()
                - _decompress_array(*weights)
            ).astype(np.float16)
            yield pa.record_batch(
                {
                    "slab": [block_id],
                    "visits": [new_visits.tobytes()],
                    "change": [delta.tobytes()],
                }
            )

    def _copy(self) -> FactoredSoftmax:
        # Python workers are reused, and Arrow's memory pool retains memory freed by earlier tasks.
        pa.default_memory_pool().release_unused()
        softmax = FactoredSoftmax(
            self.tree,
            _allocate_aligned_weights(self.shape),
            np.empty(self.shape[0], np.int64),
        )
        for block_id, (weights, visits) in enumerate(self.slabs.value):
            softmax.weights[_weight_block_slice(block_id)] = _decompress_array(
                *weights
            ).reshape(-1, self.shape[1])
            softmax.visits[_weight_block_slice(block_id)] = _decompress_array(*visits)
        return softmax


def _allocate_aligned_weights(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate an uninitialized float32 array, aligned so each row spans as few cache lines as possible."""
    buffer = np.empty(4 * math.prod(shape) + _ALIGNMENT_BYTES, np.uint8)
    return np.ndarray(
        shape, np.float32, buffer, offset=-buffer.ctypes.data % _ALIGNMENT_BYTES
    )


def _weight_block_slice(number: int) -> slice:
    return slice(number * _ROWS_PER_WEIGHT_BLOCK, (number + 1) * _ROWS_PER_WEIGHT_BLOCK)


def _hash_contexts(
    symbols: np.ndarray, positions: np.ndarray, features: tuple[tuple[int, ...], ...]
) -> list[np.ndarray]:
    """Return one array per feature with the 64-bit hash of its context at each position."""
    lags = {lag for feature in features for lag in feature}
    lagged = {
        lag: np.where(positions >= lag, np.roll(symbols, lag), _NO_TOKEN).view(
            np.uint64
        )
        for lag in lags
    }
    return [
        reduce(lambda acc, lag: mix64(acc + lagged[lag]), feature, GOLDEN_RATIO_64)
        for feature in features
    ]


def _run_training_round(
    texts_df: DataFrame, softmax: FactoredSoftmax, n_workers: int
) -> FactoredSoftmax:
    """Train on partitions in parallel and average the weight deltas. Only the average is collected to the driver."""
    partition_id = F.pmod(F.shiftright("draw", 32), F.lit(n_workers)).cast("int")
    partitioned_df = texts_df.repartitionById(
        n_workers, partition_id
    ).sortWithinPartitions("draw")
    shared_softmax = SharedSoftmax.of(texts_df.sparkSession, softmax)
    deltas_df = partitioned_df.mapInArrow(
        shared_softmax.changes, "slab long, visits binary, change binary"
    )
    with eager_shuffle_cleanup(texts_df.sparkSession), _limit_arrow_batch_size(
        texts_df.sparkSession
    ):
        blocks = (
            deltas_df.groupBy("slab")
            .applyInArrow(_average_weight_deltas, deltas_df.schema)
            .toArrow()
        )
    shared_softmax.slabs.destroy()
    weights = softmax.weights.copy()
    visits = softmax.visits.copy()
    for block_id, new_visits, delta in zip(
        blocks["slab"].to_pylist(), blocks["visits"], blocks["change"]
    ):
        block = _weight_block_slice(block_id)
        visits[block] += np.frombuffer(new_visits.as_buffer(), np.int64)
        weights[block] += np.frombuffer(delta.as_buffer(), np.float16).reshape(
            -1, shared_softmax.shape[1]
        )
    return replace(softmax, weights=weights, visits=visits)


def _compress_array(values: np.ndarray) -> tuple[bytes, int, np.dtype]:
    return pa.compress(values, "zstd", asbytes=True), values.nbytes, values.dtype


def _decompress_array(compressed: bytes, size: int, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, size, "zstd", asbytes=True), dtype)


def _average_weight_deltas(copies: pa.Table) -> pa.Table:
    visits = np.stack(
        [np.frombuffer(blob, np.int64) for blob in copies["visits"].to_pylist()]
    )
    mixing_weights = visits / np.maximum(1, visits.sum(axis=0))
    deltas = (
        np.frombuffer(blob.as_buffer(), np.float16).reshape(visits.shape[1], -1)
        for blob in copies["change"]
    )
    mean = sum(
        weight[:, None] * delta for weight, delta in zip(mixing_weights, deltas)
    ).astype(np.float16)
    return pa.table(
        {
            "slab": copies["slab"][:1],
            "visits": [visits.sum(axis=0).tobytes()],
            "change": [mean.tobytes()],
        }
    )
