import re

import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from tripflow.llm.decontamination import drop_contaminated, mark_contamination
from tripflow.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap

BENCHMARK_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, changed_words):
    """Compare every n-gram of every benchmark item against every position in the text."""
    doc_words = split(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in (
        (item_id, split(item)) for item_id, item in items if split(item)
    ):
        size = min(10, len(item))
        max_mismatches = min(changed_words, max(0, size - 3) // 3)
        for ngram in (item[i : i + size] for i in range(len(item) - size + 1)):
            for start in range(len(doc_words) - size + 1):
                if (
                    sum(a != b for a, b in zip(ngram, doc_words[start : start + size]))
                    <= max_mismatches
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.add(item_id)
    return (
        len(doc_words),
        sorted(matched_positions),
        sorted(matched_item_ids - {None}),
        bool(matched_positions),
    )


@pytest.mark.parametrize("changed_words", [0, 2])
def test_finds_all_ngram_matches(spark, many_parts, changed_words):
    item = words(1, 25, "south")
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (10, " ".join(item[5:17])),
        (2, "Ab AB"),
        (3, "漢字"),
    ]
    items += [
        (4, "four short words here"),
        (None, "no id"),
        (5, None),
        (6, "?!"),
        (7, "la " * 12),
    ]
    texts = [
        f"{generate_text(2, 20)} {', '.join(part)}. {generate_text(3, 5)}"
        for part in (item[:9], item[:10], item[4:])
    ]
    texts += [
        " ".join(item[:5]),
        " ".join(item[5:]),
        " ".join(reversed(item)),
        " ".join([*item[:4], "x", *item[5:10]]),
    ]
    texts += [
        "four short words",
        "FOUR-short_words\nhere",
        "No id",
        "la " * 9,
        "la " * 15,
        *EDGE_CASE_TEXTS,
        *texts,
    ]
    result_df = mark_contamination(
        make_documents_df(spark, texts),
        table(spark, items, BENCHMARK_SCHEMA),
        changed_words=changed_words,
    )
    rows = sorted(result_df.collect())
    assert [row[2:] for row in rows] == [
        brute_force_contamination(text, items, changed_words) for text in texts
    ]


def test_preserves_uncontaminated_rows(spark):
    rows = [
        (None, "a leaked answer"),
        (None, "clean"),
        (1, None),
        (2, "clean"),
        (2, "clean"),
        (3, generate_text(1, 50_000)),
    ]
    documents_df = with_conflicting_columns(table(spark, rows))
    clean_df = drop_contaminated(
        documents_df,
        with_conflicting_columns(
            table(spark, [(1, "leaked answer")], BENCHMARK_SCHEMA)
        ),
    )
    result_rows = clean_df.collect()
    assert clean_df.columns == documents_df.columns
    assert sorted((row[:2] for row in result_rows), key=str) == sorted(
        rows[1:], key=str
    )
    assert_conflicting_columns_preserved(result_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        mark_contamination(
            make_documents_df(spark, []), table(spark, [(1, "item")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    (row,) = mark_contamination(
        make_documents_df(spark, ["two words"]), table(spark, [], BENCHMARK_SCHEMA)
    ).collect()
    assert row[2:] == (2, [], [], False)


def test_matches_sql_on_sample_documents(spark, sample_dir):
    assert_matches_sql(
        benchmark_overlap(spark, sample_dir), sample_dir, BENCHMARK_OVERLAP_SQL
    )
