import hashlib
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tripflow.llm.pieces import SPACE_MARK, decode, encode, round_trip, token_count
from tripflow.llm.queries import piece_round_trip

TEXT_STRATEGY = st.one_of(
    st.text(),
    st.text(f" {SPACE_MARK}aeht=\r\n", max_size=200),
    st.text("abn", min_size=65),
    st.none(),
)
# The lowest IDs are byte tokens, so random sequences of them are usually invalid UTF-8.
TOKEN_IDS_STRATEGY = st.lists(
    st.one_of(st.integers(3, 300), st.integers(3, 31_999), st.just(0))
)


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_encode_matches_sentencepiece(vocabulary, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [vocabulary.library.encode(text or "") for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [
        vocabulary.library.decode(row) for row in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=200)
@given(st.lists(TOKEN_IDS_STRATEGY, min_size=1, max_size=4))
def test_decode_matches_sentencepiece_for_arbitrary_ids(vocabulary, rows):
    rows = [
        *rows,
        *(
            [vocabulary.library.bos_id(), *row, vocabulary.library.eos_id()]
            for row in rows
        ),
    ]
    decoded = vocabulary.decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [vocabulary.library.decode(row) for row in rows]


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(vocabulary):
    ids = vocabulary.library.encode("two words")
    assert vocabulary.decode(pa.array([None, [None, *ids]])).to_pylist() == [
        "",
        "two words",
    ]
    with pytest.raises(ValueError, match="ids must lie"):
        vocabulary.decode(pa.array([[-1]]))


def test_raises_on_sentencepiece_mismatch(vocabulary):
    ranks = vocabulary.merges.ranks.copy()
    ranks[:-1] = ranks[-2::-1]
    corrupted_vocabulary = replace(
        vocabulary, merges=replace(vocabulary.merges, ranks=ranks)
    )
    with pytest.raises(ValueError, match="differently"):
        corrupted_vocabulary.checked_ids(
            pa.array([generate_text(1, 50)]), check_every=64
        )


@pytest.mark.parametrize("step", ["encodes", "decodes"])
def test_round_trip_raises_on_single_row_mismatch(spark, vocabulary, step):
    # Corrupt the lookup tables so that only the text containing a null byte is affected.
    byte_ids = vocabulary.byte_ids.copy()
    surfaces = vocabulary.surfaces.to_pylist()
    if step == "encodes":
        byte_ids[0] = byte_ids[1]
    else:
        surfaces[byte_ids[0]] = b"?"
    corrupted_vocabulary = replace(
        vocabulary, byte_ids=byte_ids, surfaces=pa.array(surfaces)
    )
    documents_df = make_documents_df(spark, ["plain words"] * 39 + ["nul\x00inside"])
    with pytest.raises(PythonException, match=f"{step} this differently"):
        documents_df.select(round_trip("text", corrupted_vocabulary)).collect()


def test_round_trips_edge_case_long_and_duplicate_texts(spark, many_parts, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<s> </s> <unk> <0x41>",
        " " * 5000,
        generate_text(1, 30_000).replace(" ", ""),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, texts))
    encoded_df = documents_df.select(
        "doc_id",
        encode("text", vocabulary).alias("ids"),
        token_count("text", vocabulary),
    )
    rows = sorted(encoded_df.withColumn("decoded", decode("ids", vocabulary)).collect())
    expected_ids = [vocabulary.library.encode(text or "") for text in texts]
    assert [row[1:] for row in rows] == [
        (ids, len(ids), text or "") for ids, text in zip(expected_ids, texts)
    ]


def test_empty_input(spark, vocabulary):
    assert (
        make_documents_df(spark, []).select(round_trip("text", vocabulary)).collect()
        == []
    )


def test_sample_documents(spark, sample_dir, sample_documents, vocabulary):
    def compute_count_and_hashes(ids):
        texts = ",".join(map(str, ids)), vocabulary.library.decode(ids)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    expected = {
        row["doc_id"]: compute_count_and_hashes(vocabulary.library.encode(row["text"]))
        for row in sample_documents
    }
    assert {
        row.doc_id: row[1:] for row in piece_round_trip(spark, sample_dir).collect()
    } == expected
