"""Language identification with a nearest-centroid classifier.

Each text is lowercased and represented as a normalised TF-IDF vector of hashed byte n-grams. Each language has
several centroids, fitted by spherical k-means, to cover multiple scripts or styles. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is too low.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName
from tripflow.llm.arrays import flatten_bytes, count_values
from tripflow.llm.staging import unique_column_name
from tripflow.llm.texts import iter_chunks, pad_texts, make_text_udf

UNDETERMINED = "und"
NGRAM_BYTES = (2, 3, 4)
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
# The model is serialised with the tasks. This many centroids take 256 MiB.
MAX_CENTROIDS = 1024

_LETTER_PATTERN = r"\p{L}"
_KNUTH_MULTIPLIER = np.uint32(2654435761)
_ITERATIONS = 8
# Text lengths are bucketed into bands by log2.
_NUM_LENGTH_BANDS = 32
_NEAREST_CENTROID_SCHEMA = "struct<language: int, band: int, cosine: double>"

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. Each column of `centroids` is a centroid for the language `languages[owners[column]]`.

    `usual_cosines` holds the baseline cosine similarity of correctly classified texts, by language and length band.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    usual_cosines: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language index, length band and cosine similarity to the nearest centroid."""
        similarities = _cosine_similarities(
            _build_tfidf_vectors(texts, self.idf), self.centroids
        )
        bands = np.log2(
            np.maximum(1, pc.binary_length(texts).fill_null(0).to_numpy())
        ).astype(np.int32)
        return (
            self.owners[similarities.argmax(axis=1)],
            bands,
            similarities.max(axis=1).astype(float).clip(0, 1),
        )


def train_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Document frequencies and baseline similarities are computed over all rows. The centroids are fitted on at most
    `sample_per_language` distinct, untruncated texts per language, sampled by hash.
    """
    training_df = labelled.select("lang", "text").where(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    )
    max_languages = MAX_CENTROIDS // centroids_per_language
    text_counts = dict(
        training_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer centroids each"
        )
    languages = sorted(text_counts)
    if not languages:
        return LanguageModel(
            [],
            np.ones(NUM_FEATURES),
            np.zeros((NUM_FEATURES, 1)),
            np.zeros(1, int),
            np.zeros((1, _NUM_LENGTH_BANDS)),
        )

    idf = _compute_idf(training_df)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        batches = sample.sort_by("draw").to_batches()
        vectors = [
            vector
            for chunk in iter_chunks(batches)
            for vector in _build_tfidf_vectors(chunk["text"], idf)
        ]
        centroids = list(fit_spherical_kmeans(vectors, centroids_per_language).T)
        return pa.table(
            {
                "lang": [sample["lang"][0].as_py()] * len(centroids),
                "centroid": centroids,
            }
        )

    samples = _sample_per_language(
        training_df, text_counts, sample_per_language
    ).groupBy("lang")
    centroid_table = (
        samples.applyInArrow(fit_centroids, "lang string, centroid array<float>")
        .toArrow()
        .sort_by("lang")
    )
    centroids = np.stack(centroid_table["centroid"].to_numpy(), axis=1)
    language_indices = pc.index_in(
        centroid_table["lang"], pa.array(languages)
    ).to_numpy()
    model = LanguageModel(
        languages,
        idf,
        centroids,
        language_indices,
        np.zeros((len(languages), _NUM_LENGTH_BANDS)),
    )
    return replace(
        model, usual_cosines=_compute_baseline_similarities(training_df, model)
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_similarity_ratio: float = 0.5
) -> DataFrame:
    """Add the fields of `predict_language` as columns. Only `text` is read, so equal texts get the same prediction."""
    prediction_col = unique_column_name(documents, "_verdict")
    predictions = documents.withColumn(
        prediction_col, predict_language("text", model, min_similarity_ratio)
    )
    return predictions.withColumns(
        {
            name: F.col(prediction_col)[name]
            for name in ("lang_pred", "score", "rejected")
        }
    ).drop(prediction_col)


def predict_language(
    text: ColumnOrName, model: LanguageModel, min_similarity_ratio: float = 0.5
) -> Column:
    """Return a struct of `lang_pred`, its cosine similarity `score` from 0 to 1, and a `rejected` flag.

    A text is rejected if its score is below `min_similarity_ratio` times the baseline for that language and length.
    It is still assigned its nearest language, with ties broken alphabetically. A null text or one with no letters
    is rejected as `und` with score 0. A model trained on no data predicts `und` for every text, and rejects
    only those that are null or have no letters.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        language_indices, bands, similarities = model.nearest(texts)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        columns = {
            "lang_pred": labels.take(
                np.where(has_letter, language_indices, len(model.languages))
            ),
            "score": similarities * has_letter,
            "rejected": ~has_letter
            | (
                similarities
                < min_similarity_ratio * model.usual_cosines[language_indices, bands]
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    return make_text_udf(
        predict_batch, "struct<lang_pred: string, score: double, rejected: boolean>"
    )(text)


def fit_spherical_kmeans(vectors: list[SparseVector], num_clusters: int) -> np.ndarray:
    """Fit up to `num_clusters` unit-length centroids and return them as matrix columns.

    Clusters below half the average size are dropped, so that noisy and mislabelled texts get no centroid.
    """
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(_ITERATIONS):
        sums = np.zeros((num_clusters, NUM_FEATURES), np.float32)
        for cluster, (features, values) in zip(assignments, vectors):
            sums[cluster, features] += values
        sums = sums[
            np.bincount(assignments, minlength=num_clusters) * 2 * num_clusters
            >= len(vectors)
        ]
        centroids = np.ascontiguousarray(sums.T / np.linalg.norm(sums, axis=1))
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=1)
    return centroids


def _cosine_similarities(
    vectors: Iterable[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [values @ centroids.take(features, axis=0) for features, values in vectors]
    )


def _count_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct hashed n-gram features of each full text, and their counts."""
    data, offsets = flatten_bytes(pad_texts(pc.utf8_lower(texts), " ", " "))
    data = np.maximum(data, ord(" ")).astype(np.uint32)
    ngrams, features = data, {}
    for size in range(2, max(NGRAM_BYTES) + 1):
        ngrams = ngrams[:-1] << 8 | data[size - 1 :]
        features[size] = (ngrams * _KNUTH_MULTIPLIER) >> (32 - FEATURE_BITS)
    for start, stop in pairwise(offsets.tolist()):
        yield count_values(
            np.concatenate(
                [
                    features[size][start : max(start, stop - size + 1)]
                    for size in NGRAM_BYTES
                ]
            )
        )


def _build_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[SparseVector]:
    for features, counts in _count_ngrams(texts):
        values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
        yield features, values / np.sqrt(values @ values)


def _compute_idf(df: DataFrame) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last feature holds the document count.
        doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
        for chunk in iter_chunks(batches):
            doc_freqs[NUM_FEATURES] += len(chunk)
            np.add.at(
                doc_freqs,
                np.concatenate(
                    [features for features, _ in _count_ngrams(chunk["text"])]
                ),
                1,
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = df.select("text").mapInArrow(
        count_document_frequencies, "feature long, holders long"
    )
    totals = partial_counts.groupBy("feature").sum("holders").toArrow()
    doc_freqs = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), NUM_FEATURES + 1
    )
    return (
        1 + np.log((1 + doc_freqs[NUM_FEATURES]) / (1 + doc_freqs[:NUM_FEATURES]))
    ).astype(np.float32)


def _lookup_by_language(values: dict[str, float]) -> Column:
    return F.create_map(*(F.lit(part) for entry in values.items() for part in entry))[
        F.col("lang")
    ]


def _sample_per_language(
    df: DataFrame, text_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Keep the `sample_size` distinct texts per language with the lowest `draw`. About twice as many are shuffled."""
    hashed = df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    )
    candidates = hashed.where(
        F.col("draw")
        < _lookup_by_language(
            {
                language: (2 * sample_size + 20) / num_texts
                for language, num_texts in text_counts.items()
            }
        )
    )
    ranked = candidates.distinct().withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return ranked.where(F.col("rank") <= sample_size)


def _compute_baseline_similarities(df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the mean cosine similarity of correctly classified texts, by language and length band.

    Longer texts are closer to their centroid, so each band's baseline is capped at that of any longer band. This
    also stops heavily duplicated texts from inflating the baseline for their own band.
    """

    def find_nearest_centroids(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            model.nearest(texts), ["language", "band", "cosine"]
        )

    language_to_index = {name: index for index, name in enumerate(model.languages)}
    predictions = df.select(
        "lang",
        make_text_udf(find_nearest_centroids, _NEAREST_CENTROID_SCHEMA)("text").alias(
            "nearest"
        ),
    ).select("lang", "nearest.*")
    correct_predictions = predictions.where(
        F.col("language") == _lookup_by_language(language_to_index)
    )
    means = (
        correct_predictions.groupBy("language", "band")
        .agg(F.round(F.avg("cosine"), 6).alias("cosine"))
        .toArrow()
        .to_pandas()
    )
    baselines = np.zeros_like(model.usual_cosines)
    for language, observed in means.sort_values("band").groupby("language"):
        # Below the shortest observed band, extrapolate by sqrt(length), which is how similarity scales for few n-grams.
        band_offsets = np.minimum(
            0, np.arange(_NUM_LENGTH_BANDS) - observed["band"].min()
        )
        baselines[language] = np.interp(
            np.arange(_NUM_LENGTH_BANDS), observed["band"], observed["cosine"]
        ) * 2 ** (band_offsets / 2)
    return np.minimum.accumulate(baselines[:, ::-1], axis=1)[:, ::-1]
