"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Training
examples are clustered per language with spherical k-means, so a language can cover several scripts
or registers. A text is assigned the language of the centroid with the highest cosine similarity,
and is rejected if that similarity is far below the expected value for a text of its size.
"""

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import text_or_empty
from ledgerloom.llm.joins import with_group_aggregates
from ledgerloom.llm.ragged import to_list
from ledgerloom.llm.tasks import apply_to_texts, broadcast_per_worker
from ledgerloom.sources.scratch import materialize

UNDETERMINED = "und"

_NUM_FEATURES = 1 << 16
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_K_MEANS_ITERATIONS = 5
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)
_NGRAM_COUNT_DTYPE = np.dtype([("feature", "<u2"), ("count", "<u4")])


class _SparseVector(NamedTuple):
    features: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier where column ``i`` of ``centroids`` represents ``languages[i]``.

    A text is a finite sample of its language, so the expected cosine similarity for a text with
    ``n`` distinct n-grams is ``(1 + spreads[i] / n) ** -0.5``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    spreads: np.ndarray

    def predict(self, text: str, tolerance: float) -> tuple[str, float, bool]:
        ngrams = _count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0, not len(ngrams)
        cosines = _cosine_similarities(_tf_idf(ngrams, self.idf), self.centroids)
        nearest = cosines.argmax()
        cosine = min(float(cosines[nearest]), 1.0)
        expected = (1 + self.spreads[nearest] / len(ngrams)) ** -0.5
        # Low similarity is weak evidence for short texts, so the threshold drops faster than the expected value.
        return (
            self.languages[nearest],
            cosine,
            bool(cosine < (1 - tolerance) * expected**2),
        )


def train_language_model(
    docs: DataFrame, max_examples: int = 4000, centroids_per_language: int = 4
) -> LanguageModel:
    """Train a model on the full ``text`` and ``lang`` of up to ``max_examples`` documents.

    Examples are sampled by a hash of ``doc_id`` and balanced across languages where there is
    enough data. Rows with a null id, a null language or no letters are ignored. The model uses
    256 KiB per centroid.
    """
    ngrams_by_language = defaultdict(list)
    doc_frequencies = np.zeros(_NUM_FEATURES)
    for language, _, ngram_bytes in sorted(
        _sample_training_ngrams(docs, max_examples).collect()
    ):
        if ngram_bytes:
            ngrams_by_language[language].append(
                np.frombuffer(ngram_bytes, _NGRAM_COUNT_DTYPE)
            )
            doc_frequencies[ngrams_by_language[language][-1]["feature"]] += 1
    n_examples = sum(map(len, ngrams_by_language.values()))
    idf = (1 + np.log((1 + n_examples) / (1 + doc_frequencies))).astype(np.float32)

    centroids = [np.empty((_NUM_FEATURES, 0), np.float32)]
    languages = []
    spreads = []
    for language, examples in ngrams_by_language.items():
        vectors = [_tf_idf(ngrams, idf) for ngrams in examples]
        centroids.append(_spherical_k_means(vectors, centroids_per_language))
        languages += [language] * centroids[-1].shape[1]
        spreads += [_estimate_spread(vectors)] * centroids[-1].shape[1]
    return LanguageModel(idf, np.hstack(centroids), tuple(languages), np.array(spreads))


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` for each row.

    ``tolerance``, from 0 to 1, controls how far a text may fall below the expected similarity.
    Rejected texts still report their nearest language. Null texts and texts without letters are
    labelled ``und``, scored 0 and rejected. A model with no languages also labels all other texts
    ``und``, but does not reject them. Texts are not truncated, ties are broken alphabetically by
    language, and null ids and duplicate rows are preserved.
    """
    predictions = docs.select(
        "doc_id", _predict_language(docs, model, tolerance).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.7
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, keeping all input columns."""
    return docs.filter(~_predict_language(docs, model, tolerance)["rejected"])


def _predict_language(
    docs: DataFrame, model: LanguageModel, tolerance: float
) -> Column:
    get_model = broadcast_per_worker(docs.sparkSession, model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = [get_model().predict(text, tolerance) for text in to_list(texts)]
        return pa.array(predictions, _PREDICTION_TYPE)

    return_type = "lang_pred string, score double, rejected boolean"
    return apply_to_texts(text_or_empty(), predict_batch, return_type)


def _sample_training_ngrams(docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample examples using only ids and languages, then count their n-grams in one text scan."""
    docs = docs.select(
        "doc_id", F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    labelled = docs.select("doc_id", "lang").dropna()
    with_counts = with_group_aggregates(
        labelled, ["lang"], spread_by="doc_id", n_docs=F.count("*")
    )
    # A uniform hash scaled by the language's document count approximates the row's rank in that language.
    rank = F.shiftrightunsigned(F.xxhash64("doc_id"), 11).cast("double") * F.col(
        "n_docs"
    )
    sampled = (
        with_counts.orderBy(rank, "doc_id").limit(max_examples).select("doc_id", "lang")
    )
    sampled = F.broadcast(materialize(sampled, "language-examples"))

    def count_batch_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_count_ngrams(text).tobytes() for text in to_list(texts)], pa.binary()
        )

    examples = docs.join(sampled, ["doc_id", "lang"], "left_semi")
    examples = examples.withColumn(
        "ngrams", apply_to_texts(F.col("text"), count_batch_ngrams, "binary")
    )
    return examples.groupBy("lang", "doc_id").agg(F.max("ngrams"))


def _count_ngrams(text: str) -> np.ndarray:
    """Count hashed character n-grams after lowercasing and collapsing non-letter runs to a space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(code_points.view("U1"))
    if not is_letter.any():
        return np.empty(0, _NGRAM_COUNT_DTYPE)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = True
    normalised = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]

    hashes = normalised * _HASH_MULTIPLIER
    ngrams = [code_points[is_letter] * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + normalised[offset:]
        ) * _HASH_MULTIPLIER
        ngrams.append(hashes)
    features, counts = np.unique(np.concatenate(ngrams) >> 16, return_counts=True)
    result = np.empty(len(features), _NGRAM_COUNT_DTYPE)
    result["feature"], result["count"] = features, counts
    return result


def _tf_idf(ngrams: np.ndarray, idf: np.ndarray) -> _SparseVector:
    """Return a unit TF-IDF vector. Square-root TF is used because log TF flattens long texts."""
    features = ngrams["feature"].astype(np.intp)
    weights = np.sqrt(ngrams["count"].astype(np.float32)) * idf[features]
    return _SparseVector(features, weights / np.sqrt(weights @ weights))


def _cosine_similarities(vector: _SparseVector, centroids: np.ndarray) -> np.ndarray:
    return vector.weights @ centroids.take(vector.features, axis=0)


def _sum_vectors(vectors: list[_SparseVector]) -> np.ndarray:
    features, weights = map(np.concatenate, zip(*vectors))
    return np.bincount(features, weights, _NUM_FEATURES)


def _spherical_k_means(vectors: list[_SparseVector], k: int) -> np.ndarray:
    """Return up to ``k`` unit-length centroids as columns, initialised from evenly spaced examples.

    Clusters smaller than a fifth of ``len(vectors) / k`` are dropped. They typically hold
    mislabelled examples, whose centroid would misclassify texts in their true language.
    """
    clusters = [[vector] for vector in vectors[:: -(-len(vectors) // k)]]
    for _ in range(_K_MEANS_ITERATIONS):
        centroids, members = _compute_centroids(clusters), defaultdict(list)
        for vector in vectors:
            members[_cosine_similarities(vector, centroids).argmax()].append(vector)
        clusters = [
            cluster
            for cluster in members.values()
            if 5 * k * len(cluster) >= len(vectors)
        ]
    return _compute_centroids(clusters)


def _compute_centroids(clusters: list[list[_SparseVector]]) -> np.ndarray:
    sums = np.column_stack([_sum_vectors(cluster) for cluster in clusters])
    return (sums / np.linalg.norm(sums, axis=0)).astype(np.float32)


def _estimate_spread(vectors: list[_SparseVector]) -> float:
    """Estimate a language's median spread from leave-one-out cosine similarities."""
    total = _sum_vectors(vectors)
    dot_products = np.array(
        [_cosine_similarities(vector, total) - 1 for vector in vectors]
    )
    squared_norms = np.maximum(total @ total - 2 * dot_products - 1, 1)
    squared_cosines = np.clip(dot_products**2 / squared_norms, 1e-9, 1)
    feature_counts = np.array([len(vector.features) for vector in vectors])
    return float(np.median(feature_counts * (1 / squared_cosines - 1)))
