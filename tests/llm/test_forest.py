import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import table, with_conflicting_columns
from tripflow.llm.forest import SEGMENT_ROWS, find_nearest_neighbours
from tripflow.llm.queries import forest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result_rows, vectors):
    """Validate every distance and rank, then return recall@10 against the exact nearest neighbours."""
    hits = []
    for query_id in {row.query_id for row in result_rows}:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        neighbours = sorted(row[1:] for row in result_rows if row.query_id == query_id)
        assert [rank for rank, _, _ in neighbours] == list(
            range(1, 11)
        ) and neighbours == sorted(neighbours, key=lambda row: row[:0:-1])
        assert [score for _, _, score in neighbours] == pytest.approx(
            [distances[vec_id] for _, vec_id, _ in neighbours], abs=1e-12
        )
        ground_truth = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        hits += [vec_id in ground_truth for _, vec_id, _ in neighbours]
    return np.mean(hits)


@pytest.mark.parametrize("clusters", [1, 40])
def test_recall_generalizes_beyond_calibration_queries(spark, configure, clusters):
    configure(SEGMENT_ROWS.key, 1500)
    rng = np.random.default_rng(clusters)
    centres = 50 + 4 * rng.normal(size=(clusters, 24))
    vectors = centres[np.arange(4000) // 7 % clusters] + rng.normal(size=(4000, 24))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_rows = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), calibration_queries=30
    ).collect()
    assert len(result_rows) == 2000 and compute_recall(result_rows, vectors) >= 0.9


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark, configure):
    configure(SEGMENT_ROWS.key, 40)
    vectors_df = table(
        spark,
        [(vec_id, [1.0, 2.0 + (vec_id % 3) * vec_id]) for vec_id in range(150)],
        VECTORS_SCHEMA,
    )
    result_rows = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 3 = 0"), count=2
    ).collect()
    assert len(result_rows) == 100
    assert sorted(row[1:] for row in result_rows if row.query_id == 3) == [
        (1, 0, 0.0),
        (2, 6, 0.0),
    ]


def test_handles_invalid_duplicate_and_too_few_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (1, [4.0, 5.0]),
        (1, [7.0, 9.0]),
        (2, [1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA)
    )
    assert sorted(
        map(tuple, find_nearest_neighbours(vectors_df, vectors_df).collect())
    ) == [(0, 1, 1, 5.0), (1, 1, 0, 5.0)]


def test_handles_empty_input(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, single_row_df).collect()
        == find_nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )


def test_recall_on_sample_vectors(spark, sample_dir):
    vectors = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(forest_neighbours(spark, sample_dir).collect(), vectors) >= 0.9
    )
