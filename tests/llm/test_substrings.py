import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_near_duplicate,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tripflow.llm.arrays import flatten_bytes
from tripflow.llm.queries import suffix_dedup
from tripflow.llm.substrings import (
    Anchoring,
    remove_duplicate_spans,
    find_duplicate_spans,
)
from tripflow.llm.suffix_array import assign_ordered_symbols, suffix_ranks


def brute_force_dedup(texts, length):
    """Return each text's removed spans and retained bytes by tracking every substring seen so far."""
    seen, results = set(), []
    for content in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(content[start : start + length])
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                retained_bytes,
            )
        )
    return results


def collect_dedup_results(documents_df, length):
    rows = find_duplicate_spans(documents_df, length).orderBy("doc_id").collect()
    return [
        ([tuple(span) for span in row.removed_spans], bytes(row.kept)) for row in rows
    ]


def test_suffix_ranks_match_inverse_suffix_array(spark, many_parts):
    rng = random.Random(1)
    strings = [
        [*rng.choices([1, 2], k=size), -string_id]
        for string_id, size in enumerate([0, 1, 2, 3, 24, 25, 26])
    ]
    strings.append([1] * 26 + [-9])
    rows = [
        (string_id, index, symbol)
        for string_id, string in enumerate(strings)
        for index, symbol in enumerate(string)
    ]
    ranks = suffix_ranks(
        table(spark, rows, "string int, index int, symbol long"), depth=27
    ).collect()
    suffix_array = sorted(
        (row[:2] for row in rows),
        key=lambda position: strings[position[0]][position[1] :],
    )
    assert {(row.string, row["index"]): row.rank for row in ranks} == {
        position: rank for rank, position in enumerate(suffix_array)
    }


def test_value_spanning_multiple_partitions_gets_one_symbol(spark, many_parts):
    values = [(1, None)] * 400 + [
        (None, None),
        (None, 5),
        (1, 0),
        (1, 0),
        (2, None),
    ] * 3
    rows = [(string_id, 0, *value) for string_id, value in enumerate(values)]
    results = assign_ordered_symbols(
        table(spark, rows, "string long, index int, a long, b long"), ["a", "b"]
    ).collect()
    symbol_value_pairs = sorted({(row.symbol, values[row.string]) for row in results})
    assert len(results) == len(values)
    assert [value for _, value in symbol_value_pairs] == [
        (None, None),
        (None, 5),
        (1, None),
        (1, 0),
        (2, None),
    ]


@given(st.text("ab", min_size=30), st.integers(4, 30))
def test_every_min_length_substring_contains_an_anchor(text, length):
    anchoring = Anchoring(length)
    positions = anchoring.anchors(*flatten_bytes(pa.array([text])))[0]
    assert anchoring.spacing + anchoring.context <= length
    assert all(
        ((positions >= start) & (positions < start + anchoring.spacing)).any()
        for start in range(len(text) - length + 1)
    )


def test_dedup_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(
    spark, many_parts
):
    passage = generate_text(1, 60)
    original = generate_text(2, 150)
    texts = [
        f"{generate_text(seed, seed % 30)} {passage} {generate_text(-seed, seed % 7)}"
        for seed in range(10, 70)
    ]
    texts += [
        original,
        original,
        *(make_near_duplicate(original, seed, 3) for seed in range(8)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{delimiter}{generate_text(3, 40)[:size]}{delimiter}"
        for delimiter, size in zip("<>[]", (99, 99, 100, 100))
    ]
    texts += ["x" * 60, "x" * 61, generate_text(4, 30_000)]
    assert collect_dedup_results(
        make_documents_df(spark, texts), 100
    ) == brute_force_dedup(texts, 100)


@pytest.mark.parametrize("length", [5, 13])
def test_dedup_matches_brute_force_on_highly_repetitive_texts(
    spark, many_parts, length
):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aé", k=rng.randrange(50))) for _ in range(30)]
    assert collect_dedup_results(
        make_documents_df(spark, texts), length
    ) == brute_force_dedup(texts, length)


def test_handles_duplicate_rows_and_null_or_duplicate_ids(spark):
    first_text = generate_text(1, 40)
    second_text = generate_text(2, 40)
    rows = [
        (None, first_text),
        (5, first_text),
        (5, first_text),
        (7, second_text + " one"),
        (7, second_text + " two"),
    ]
    results = find_duplicate_spans(table(spark, rows)).collect()
    assert [bytes(row.kept) for row in results if row.doc_id is None] == [b""]
    assert [row.removed_spans for row in results if row.doc_id == 5] == [[], []]
    lowest_hash_text = min(
        (text for _, text in rows[3:]),
        key=lambda text: hashlib.sha256(text.encode()).digest(),
    )
    assert [
        row.text for row in results if row.doc_id == 7 and not row.removed_spans
    ] == [lowest_hash_text]


def test_span_removal_preserves_utf8_boundaries_and_other_columns(spark):
    passage = generate_text(1, 40)
    # The characters before the passage share their last UTF-8 byte; those after it share their first.
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [f"é{passage}é", f"ĩ{passage}è", passage, None, ""])
    )
    deduplicated_df = remove_duplicate_spans(documents_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == documents_df.columns
    assert {row.doc_id: row.text for row in rows} == {
        0: f"é{passage}é",
        1: "ĩè",
        3: None,
        4: "",
    }
    assert_conflicting_columns_preserved(rows)


def test_empty_input(spark):
    assert find_duplicate_spans(make_documents_df(spark, [])).collect() == []


def test_sample_documents(spark, sample_dir, sample_documents):
    texts = [
        row["text"] for row in sorted(sample_documents, key=lambda row: row["doc_id"])
    ]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for text, (spans, retained_bytes) in zip(texts, brute_force_dedup(texts, 100))
    ]
    assert [
        row[1:] for row in sorted(suffix_dedup(spark, sample_dir).collect())
    ] == expected
