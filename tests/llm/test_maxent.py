import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tripflow.llm.corpus_counts import BLOCK_BYTES
from tripflow.llm.maxent import (
    FactoredSoftmax,
    SharedSoftmax,
    score_texts,
    train_maxent,
)
from tripflow.llm.queries import maxent_scores


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def make_unigram_scorer(train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score_unigrams(text):
        token_counts = [counts[token] for token in tokens(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(
                sum(
                    math.log10((count + 0.5) / smoothed_total) for count in token_counts
                )
            ),
        )

    return score_unigrams


def scores(spark, model, texts):
    return (
        score_texts(make_documents_df(spark, texts), model).orderBy("doc_id").collect()
    )


def generate_markov_text(seed, distance):
    """Generate text in which each word is determined by the word `distance` positions earlier."""
    word_ids = random.Random(seed).choices(range(41), k=distance)
    while len(word_ids) < 30:
        word_ids.append((7 * word_ids[-distance] + 3) % 41)
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.mark.parametrize("distance", [1, 3])
def test_distributed_training_learns_bigram_and_skip_gram_context(
    spark, configure, distance
):
    configure(BLOCK_BYTES.key, 60_000)
    model = train_maxent(
        make_documents_df(
            spark, [generate_markov_text(seed, distance) for seed in range(5000)]
        )
    )
    eval_text = generate_markov_text(-9999, distance)
    original, shuffled = scores(
        spark,
        model,
        [eval_text, " ".join(random.Random(1).sample(eval_text.split(), 30))],
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        shuffled.score < original.base_score < original.base_score / 2 < original.score
    )


def test_distinguishes_rare_words_with_same_suffix_as_targets_and_context(spark):
    # Synthetic corpus: 1,000 common words, plus pairs of rarer words that share a suffix.
    common_text = " ".join(f"common{i}" for i in range(1000))
    pairs = [f"ask{i}ing tell{i}ing" for i in range(100)]
    model = train_maxent(make_documents_df(spark, [common_text] * 40 + pairs * 30))
    seen_row, *unseen_rows = scores(
        spark,
        model,
        [pairs[1], "ask1ing tell2ing", "ask2ing tell1ing", "tell1ing ask1ing"],
    )
    for unseen_row in unseen_rows:
        assert unseen_row.base_score == pytest.approx(seen_row.base_score)
        assert unseen_row.score < seen_row.score - 1


def test_tree_and_weights_grow_with_vocabulary_size(spark):
    texts = (" ".join(f"w{i}" for i in range(size)) for size in (100, 50_000))
    small, large = (
        train_maxent(make_documents_df(spark, [text]), rounds=0).softmax
        for text in texts
    )
    assert large.weights.size > small.weights.size + 50_000
    assert len(set(large.tree.token_slots.tolist())) == 50_002


def test_worker_allocates_only_one_full_copy_of_weights(spark):
    softmax = train_maxent(make_documents_df(spark, ["a b"]), rounds=0).softmax
    shared_softmax = SharedSoftmax.of(spark, softmax)
    batch = pa.record_batch({"text": ["a b a b"]})
    tracemalloc.start()
    try:
        changed = [
            np.frombuffer(delta_batch["change"][0].as_py(), np.float16).any()
            for delta_batch in shared_softmax.changes([batch])
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert any(changed)
    assert peak_bytes < 1.1 * (4 * softmax.weights.size + softmax.visits.nbytes)


def test_worker_input_batch_size_is_bounded(spark, monkeypatch):
    def check_batch_sizes(batches):
        assert max(batch.nbytes for batch in batches) < 5 << 20
        return iter(())

    monkeypatch.setattr(SharedSoftmax, "changes", staticmethod(check_batch_sizes))
    documents_df = spark.range(1000).selectExpr(
        "id AS doc_id", "repeat('word ', 1500) AS text"
    )
    assert train_maxent(documents_df, rounds=1).train_tokens == 1_501_000


def test_counts_tokens_and_bytes_in_single_pass(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def make_text_and_count_reads(doc_id):
        read_count.add(1)
        return f"word{doc_id}"

    model = train_maxent(
        spark.range(10)
        .toDF("doc_id")
        .withColumn("text", make_text_and_count_reads("doc_id")),
        rounds=0,
    )
    assert (read_count.value, model.train_tokens, model.softmax.tree.keys.size) == (
        10,
        20,
        11,
    )


def test_scoring_small_splits_uses_one_copy_of_weights_per_core(
    spark, configure, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    task_count = spark.sparkContext.accumulator(0)
    original_scores = SharedSoftmax.scores

    def score_and_count_tasks(shared_softmax, batches):
        task_count.add(1)
        return original_scores(shared_softmax, batches)

    model = train_maxent(make_documents_df(spark, ["a b"]), rounds=0)
    monkeypatch.setattr(SharedSoftmax, "scores", score_and_count_tasks)
    configure("spark.sql.files.maxRecordsPerFile", 1)
    configure("spark.sql.files.minPartitionNum", 3 * num_cores)
    results = scores(
        spark, model, ["a " * num_words for num_words in range(3 * num_cores)]
    )
    assert [row.n_tokens - 1 for row in results] == list(range(3 * num_cores))
    assert task_count.value == num_cores


def test_gradient_steps_reuse_buffers(spark):
    local_softmax = SharedSoftmax.of(
        spark,
        train_maxent(
            make_documents_df(spark, [generate_text(1, 5000)]), rounds=0
        ).softmax,
    )._copy()
    batch = pa.record_batch({"text": [generate_text(2, 2000)]})

    def iter_warmup_and_traced_batches():
        yield batch
        tracemalloc.start()
        yield batch

    try:
        local_softmax.learn(iter_warmup_and_traced_batches())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    bytes_read_per_step = (
        local_softmax.visits.sum() // 2 * local_softmax.weights.strides[0]
    )
    assert peak_bytes < bytes_read_per_step


def test_gradient_steps_match_reference_implementation(spark, monkeypatch):
    text = generate_text(1, 5000) + " over and over" * 500
    local_softmax = SharedSoftmax.of(
        spark, train_maxent(make_documents_df(spark, [text]), rounds=0).softmax
    )._copy()
    expected_weights = local_softmax.weights.copy()
    expected_visits = local_softmax.visits.copy()
    original_descend = FactoredSoftmax._descend

    def descend_and_update_reference(softmax, weight_rows, nodes, targets, *args):
        exp_logits = np.exp(
            softmax.tree.log_priors[nodes] + expected_weights[weight_rows].sum(axis=0)
        )
        gradients = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True)
            - np.eye(softmax.tree.width)[targets]
        )
        batch_visits = np.bincount(weight_rows.ravel(), minlength=expected_visits.size)
        np.subtract.at(
            expected_weights,
            weight_rows,
            gradients / (12 + batch_visits + expected_visits / 32)[weight_rows, None],
        )
        expected_visits[:] += batch_visits
        original_descend(softmax, weight_rows, nodes, targets, *args)

    monkeypatch.setattr(FactoredSoftmax, "_descend", descend_and_update_reference)
    local_softmax.learn(
        pa.record_batch({"text": [batch_text]})
        for batch_text in ("", text, "a few words")
    )
    assert expected_visits.any() and np.array_equal(
        local_softmax.visits, expected_visits
    )
    np.testing.assert_allclose(local_softmax.weights, expected_weights, atol=1e-5)


def test_probabilities_of_all_texts_sum_to_one(spark):
    model = train_maxent(
        make_documents_df(spark, [""] * 3000 + ["a", "b", "a b"] * 100),
        width=2,
        rounds=1,
    )
    texts = longest_texts = [""]
    for _ in range(6):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "b", "unknown")
        ]
        texts = texts + longest_texts
    assert 0.999 < sum(10**row.score for row in scores(spark, model, texts)) < 1 + 1e-6


def test_untrained_softmax_matches_unigram_model(spark):
    model = train_maxent(make_documents_df(spark, [generate_text(1, 5000)]), rounds=0)
    (row,) = scores(spark, model, [generate_text(2, 500)])
    assert row.score == pytest.approx(row.base_score, rel=1e-6)


def test_scores_edge_case_long_and_duplicate_rows(spark, many_parts):
    train_texts = [*EDGE_CASE_TEXTS, "Twice over", "twice OVER", generate_text(1, 500)]
    model = train_maxent(
        with_conflicting_columns(make_documents_df(spark, train_texts)), rounds=1
    )
    rows = [
        (None, "twice"),
        (1, generate_text(2, 9000)),
        (1, "twice"),
        (1, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    results = score_texts(with_conflicting_columns(table(spark, rows)), model).collect()
    assert len(results) == len(rows) and model.train_tokens == sum(
        len(tokens(text)) for text in train_texts
    )
    for row in results:
        assert (row.n_tokens, row.n_known, row.base_score) == make_unigram_scorer(
            train_texts
        )(row.text)
        assert -math.inf < row.score < 0
    assert_conflicting_columns_preserved(results)


def test_empty_training_and_scoring_input(spark):
    model = train_maxent(make_documents_df(spark, []))
    assert scores(spark, model, ["two words"])[0][2:] == (3, 0, 0, 0)
    assert scores(spark, model, []) == []


def test_held_out_sample_documents(spark, sample_dir, sample_documents):
    texts_by_id = {row["doc_id"]: row["text"] for row in sample_documents}
    score_unigrams = make_unigram_scorer(
        text
        for doc_id, text in texts_by_id.items()
        if zlib.crc32(str(doc_id).encode()) % 5 != 1
    )
    rows = maxent_scores(spark, sample_dir).collect()
    assert all(
        (row.n_tokens, row.n_known, row.base_score)
        == score_unigrams(texts_by_id[row.doc_id])
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
