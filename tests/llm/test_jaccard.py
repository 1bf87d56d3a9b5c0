import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_near_duplicate,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tripflow.llm import jaccard
from tripflow.llm.jaccard import (
    choose_prefix_match_count,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tripflow.llm.queries import jaccard_groups


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
    } - {()}


def brute_force_similar_pairs(texts, size, threshold):
    shingle_sets = [shingle_set(text, size) for text in texts]
    min_similarity = Fraction(str(threshold))
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    return {
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap >= min_similarity * len(shingle_sets[a] | shingle_sets[b])
    }


def brute_force_groups(texts, size, threshold):
    labels = list(range(len(texts)))
    for a, b in brute_force_similar_pairs(texts, size, threshold):
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_set(text, size)), labels[i]) for i, text in enumerate(texts)
    ]


def groups(spark, texts, size, threshold):
    result_df = group_near_duplicates(make_documents_df(spark, texts), size, threshold)
    return sorted(map(tuple, result_df.drop("text").collect()))


def make_near_duplicate_corpus():
    """Generate near-duplicates at varying edit distances, plus a transitive chain with dissimilar endpoints."""
    texts = [
        make_near_duplicate(generate_text(size, size), seed, seed % 5)
        for size in (12, 30, 90)
        for seed in range(25)
    ]
    for seed in range(25):
        texts.append(make_near_duplicate(texts[-1], seed, 1))
    random.Random(0).shuffle(texts)
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\twords",
        "É",
        "é",
    ]


@pytest.mark.parametrize(("size", "threshold"), [(3, 0.9), (2, 0.5)])
def test_groups_match_brute_force_connected_components(
    spark, many_parts, size, threshold
):
    assert groups(
        spark, make_near_duplicate_corpus(), size, threshold
    ) == brute_force_groups(make_near_duplicate_corpus(), size, threshold)


@pytest.mark.parametrize(("size", "threshold"), [(5, 0.8), (1, 0.75), (3, 1.0)])
def test_finds_all_similar_pairs_among_distinct_texts(spark, size, threshold):
    rng = random.Random(size)
    overlapping_texts = [
        " ".join(rng.sample("abcdefghijkl", rng.randint(1, 12))) for _ in range(80)
    ]
    texts = list(dict.fromkeys(make_near_duplicate_corpus() + overlapping_texts))
    pairs = find_similar_pairs(
        make_documents_df(spark, texts), size, threshold
    ).collect()
    assert sorted(pair[:2] for pair in pairs) == sorted(
        brute_force_similar_pairs(texts, size, threshold)
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    texts = [
        make_near_duplicate(generate_text(1, 200), seed, 1 + seed % 2)
        for seed in range(400)
    ]
    original_verified = jaccard._PrefixIndex.verified
    candidate_counts = []

    def verified_spy(index, matches):
        candidate_counts.append(
            matches.select("text_id", "other.text_id").distinct().count()
        )
        return original_verified(index, matches)

    monkeypatch.setattr(jaccard._PrefixIndex, "verified", verified_spy)
    assert {label for _, _, label in groups(spark, texts, 5, 0.8)} == {0}
    assert sum(candidate_counts) < 30 * len(texts)


def test_extends_prefix_until_next_shingle_is_too_frequent():
    assert (
        choose_prefix_match_count(np.array([5, 5, 5, 5, 5, 5]), shortest=2, size=400)
        == 4
    )
    assert (
        choose_prefix_match_count(
            np.array([5, 5, 5, 9000, 9000, 9000]), shortest=2, size=400
        )
        == 2
    )
    assert (
        choose_prefix_match_count(np.array([5, 5, 9000, 9000]), shortest=2, size=400)
        == 1
    )
    assert choose_prefix_match_count(np.array([5]), shortest=1, size=1) == 1


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 30_000)
    rows = [
        (3, text),
        (3, text),
        (4, make_near_duplicate(text, 1, 2)),
        (None, text),
        (None, other_text),
        (6, None),
        (7, ""),
        (8, " "),
    ]
    documents_df = with_conflicting_columns(table(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    result_rows = deduplicated_df.collect()
    assert deduplicated_df.columns == documents_df.columns
    assert sorted((row.doc_id for row in result_rows), key=str) == [3, 6, 7, 8, None]
    assert_conflicting_columns_preserved(result_rows)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "one text"),
        (9, "one text"),
        (9, "one text"),
        (None, "another"),
        (9, "a third"),
    ]
    result_rows = group_near_duplicates(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    labels = defaultdict(list)
    for row in result_rows:
        labels[row.text].append(row.component_id)
    assert labels == {"one text": [9, 9, 9], "another": [None], "a third": [9]}
    assert_conflicting_columns_preserved(result_rows)


def test_handles_empty_input(spark):
    assert groups(spark, [], 5, 0.8) == []


def test_matches_brute_force_on_sample_documents(spark, sample_dir, sample_documents):
    rows = sorted(sample_documents, key=lambda row: row["doc_id"])
    labels = brute_force_groups([row["text"] for row in rows], 3, 0.9)
    expected = [
        (rows[i]["doc_id"], size, rows[label]["doc_id"]) for i, size, label in labels
    ]
    assert sorted(map(tuple, jaccard_groups(spark, sample_dir).collect())) == expected
