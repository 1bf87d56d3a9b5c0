"""Tests for word tokenization, shingling and corpus-wide counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import make_documents_df, generate_text
from tripflow.llm.arrays import to_list_array
from tripflow.llm.corpus_counts import BLOCK_BYTES, FAN_OUT, map_with_duplicate_counts
from tripflow.llm.texts import WHITESPACE, Words, chunk_slices

TEXTS_STRATEGY = st.lists(
    st.one_of(st.none(), st.text("aAéÉ\x00 \n"), st.text("aaaaaab ")), min_size=1
)


@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, size):
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        tuple(words[start : start + size])
        for words in tokenized_texts
        if words
        for start in range(max(1, len(words) - size + 1))
    ]
    hashes, _ = Words.of(
        pa.array(["skipped", *texts], pa.string())[1:], WHITESPACE
    ).shingles(size)
    assert len(hashes) == len(shingles)
    assert len(set(zip(hashes, shingles))) == len(set(hashes)) == len(set(shingles))


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(["x" * 4, None, "x" * 500, "x" * 4, ""])
    assert list(chunk_slices(texts, 100)) == [slice(0, 3), slice(3, 5)]


@pytest.mark.parametrize("fan_out", [3, 6, 100])
def test_counts_are_independent_of_aggregation_depth(spark, configure, fan_out):
    configure(BLOCK_BYTES.key, 2**40 // 27 + 1)
    configure(FAN_OUT.key, fan_out)
    texts = [f"everywhere {generate_text(seed, seed)}" for seed in range(100)]

    def hash_words(chunk):
        return Words.of(chunk["text"], WHITESPACE).hashes

    def build_counts_batch(chunk, lookup_counts):
        words = Words.of(chunk["text"], WHITESPACE)
        counts = to_list_array(
            np.maximum(1, lookup_counts(words.hashes)), words.offsets
        )
        return pa.record_batch({"doc_id": chunk["doc_id"], "counts": counts})

    counts_df = map_with_duplicate_counts(
        make_documents_df(spark, texts),
        2**40,
        hash_words,
        build_counts_batch,
        "doc_id long, counts array<long>",
    )
    word_counts = Counter(" ".join(texts).split())
    expected = [[word_counts[word] for word in text.split()] for text in texts]
    assert [row.counts for row in sorted(counts_df.collect())] == expected
