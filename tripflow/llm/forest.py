"""Approximate nearest neighbours by Euclidean distance, using an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array with one hash key per vector, where each bit records a side of a random hyperplane. A
query finds its longest matching prefix in each tree, then shortens the prefix one bit at a time across all trees
until it has enough candidates. Exact distances are computed only for those candidates.

Vectors are hash-partitioned by id into segments of bounded size, each with its own forest, and queries are
replicated to every segment in blocks. Duplicate vectors therefore cause no skew, and no candidate lists are shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrays import concat_ranges
from tripflow.llm.staging import stage
from tripflow.operators.joins import spread_over_cores
from tripflow.session import Threshold
from tripflow.sources.scratch import Snapshot

SEGMENT_ROWS = Threshold("spark.tripflow.llm.segmentRows", 16_384)
HASH_BITS = 48

_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "effort": pa.int64(),
    }
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    num_trees: int = 64,
    target_recall: float = 0.97,
    calibration_queries: int = 200,
) -> DataFrame:
    """Return each query's `count` approximate nearest neighbours: `query_id`, `rank`, `vec_id` and distance `score`.

    Both inputs have `vec_id` and `embedding`. Ranks start at 1, ties go to the smaller id, and a query never matches
    its own id. Rows are skipped if the id is null, or the vector is null, empty or zero or has a null or non-finite
    component. Only vectors of the same dimension are compared. A duplicate vector id is returned once, at its minimum
    distance, and a duplicate query id uses its lexicographically smallest vector.

    The number of candidates needed depends on the data. At most `calibration_queries` queries, sampled by hash, are
    run by brute force to find the smallest number that achieves `target_recall`. All queries then use the forest.
    """
    staged_vectors = stage(_filter_valid_vectors(vectors))
    staged_queries = stage(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    calibration_sample = stage(
        staged_queries.rows.orderBy(F.xxhash64("vec_id")).limit(calibration_queries)
    )
    efforts = (
        _search_segments(
            staged_vectors, calibration_sample, count, num_trees, _Forest.every_row
        )
        .select("effort")
        .toArrow()[0]
        .to_numpy()
    )
    min_candidates = (
        max(
            count,
            (
                math.ceil(np.quantile(efforts, target_recall, method="higher"))
                if efforts.size
                else 0
            ),
        )
        + 1
    )
    return _search_segments(
        staged_vectors,
        staged_queries,
        count,
        num_trees,
        partial(_Forest.candidates, enough=min_candidates),
    ).drop("effort")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return typed.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _search_segments(
    vectors: Snapshot,
    queries: Snapshot,
    count: int,
    num_trees: int,
    select_candidates: Callable,
) -> DataFrame:
    """Score the rows from `select_candidates` in every segment, and return the `count` nearest overall per query."""
    segment_rows = SEGMENT_ROWS.of(vectors.rows.sparkSession)
    partition_counts = {
        "segment": max(1, math.ceil(vectors.count / segment_rows)),
        "block": max(1, math.ceil(queries.count / segment_rows)),
    }

    def partition_and_replicate(df: DataFrame, partition_col: str, replica_col: str):
        partitioned = df.withColumns(
            {
                "length": F.size("embedding"),
                partition_col: F.pmod(
                    F.hash("vec_id"), F.lit(partition_counts[partition_col])
                ),
            }
        )
        replicated = partitioned.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(partition_counts[replica_col] - 1))),
        )
        return spread_over_cores(replicated, "length", *partition_counts).groupBy(
            "length", *partition_counts
        )

    def search_segment(segment: pa.Table, block: pa.Table) -> pa.Table:
        if not segment.num_rows or not block.num_rows:
            return _NEIGHBOURS_SCHEMA.empty_table()
        forest = _Forest.over(segment.sort_by("vec_id"), num_trees)
        block_queries = zip(block["vec_id"].to_pylist(), _to_embedding_matrix(block))
        return pa.Table.from_batches(
            [
                forest.nearest(*query, count, select_candidates)
                for query in block_queries
            ]
        ).combine_chunks()

    cogrouped = partition_and_replicate(vectors.rows, "segment", "block").cogroup(
        partition_and_replicate(queries.rows, "block", "segment")
    )
    neighbours = cogrouped.applyInArrow(
        search_segment, "query_id long, vec_id long, score double, effort long"
    )
    ranked = neighbours.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")),
    )
    return ranked.filter(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score", "effort"
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(table.num_rows, -1)


@dataclass(frozen=True)
class _Forest:
    """One segment's trees, concatenated: `strings` holds hash keys prefixed by tree index, `rows` their row indices."""

    ids: np.ndarray
    vectors: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray
    strings: np.ndarray
    rows: np.ndarray

    @classmethod
    def over(cls, segment: pa.Table, num_trees: int) -> "_Forest":
        vectors = _to_embedding_matrix(segment)
        rng = np.random.default_rng(0)
        normals = rng.standard_normal((num_trees, HASH_BITS, vectors.shape[1]))
        # Hyperplanes through the mean of a few sampled vectors split uncentred data, and also separate by magnitude.
        pivots = np.mean(
            [
                vectors[rng.integers(len(vectors), size=(num_trees, HASH_BITS))]
                for _ in range(4)
            ],
            axis=0,
        )
        thresholds = (normals * pivots).sum(axis=2)
        hash_keys = np.stack(
            [
                _pack_hash_key(vectors @ normals[tree].T > thresholds[tree], tree)
                for tree in range(num_trees)
            ]
        )
        rows = np.argsort(hash_keys, axis=1)
        sorted_keys = np.take_along_axis(hash_keys, rows, axis=1)
        return cls(
            segment["vec_id"].to_numpy(),
            vectors,
            normals,
            thresholds,
            sorted_keys.ravel(),
            rows.ravel(),
        )

    def nearest(
        self, query_id: int, query: np.ndarray, count: int, select_candidates: Callable
    ) -> pa.RecordBatch:
        rows, efforts = select_candidates(self, query)
        ids = self.ids[rows]
        differences = self.vectors.take(rows, axis=0) - query
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        nearest_by_id = {}
        for candidate in np.lexsort((ids, distances)):
            if len(nearest_by_id) == count:
                break
            if ids[candidate] != query_id:
                nearest_by_id.setdefault(ids[candidate], candidate)
        top_k = np.fromiter(nearest_by_id.values(), int)
        return pa.record_batch(
            [
                np.full(top_k.size, query_id),
                ids[top_k],
                distances[top_k],
                efforts[top_k],
            ],
            _NEIGHBOURS_SCHEMA,
        )

    def every_row(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.candidates(query, enough=self.ids.size)

    def candidates(
        self, query: np.ndarray, enough: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate row indices, each with its effort: the smallest `enough` that would retrieve the row."""
        query_keys = _pack_hash_key(
            self.normals @ query > self.thresholds, np.arange(len(self.normals))
        )
        adjacent_keys = self.strings.take(
            np.searchsorted(self.strings, query_keys) + [[-1], [0]], mode="clip"
        )
        suffix_bits = min(
            HASH_BITS, int((adjacent_keys ^ query_keys).min()).bit_length()
        )
        efforts = np.zeros(self.ids.size, np.int64)
        num_candidates = 0
        while suffix_bits <= HASH_BITS and num_candidates < enough:
            prefixes = query_keys >> suffix_bits
            starts, stops = np.searchsorted(
                self.strings, [prefixes << suffix_bits, (prefixes + 1) << suffix_bits]
            )
            rows = self.rows[concat_ranges(starts, stops - starts)]
            efforts[rows[efforts[rows] == 0]] = num_candidates + 1
            num_candidates = np.count_nonzero(efforts)
            suffix_bits = suffix_bits + 1
        return np.flatnonzero(efforts), efforts[efforts > 0]


def _pack_hash_key(bits: np.ndarray, tree_index: np.ndarray | int) -> np.ndarray:
    return bits @ (1 << np.arange(HASH_BITS)) | (tree_index << HASH_BITS)
