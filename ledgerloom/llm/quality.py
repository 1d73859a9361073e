"""A quality classifier using a small calibrated network on pooled random-indexing word vectors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import select_texts
from ledgerloom.llm.network import Network, fit_network
from ledgerloom.llm.ragged import to_binary
from ledgerloom.llm.tasks import apply_to_texts, broadcast_per_worker
from ledgerloom.llm.word_vectors import (
    POOLED_SIZE,
    pool_word_vectors,
    train_word_vectors,
)
from ledgerloom.sources.scratch import materialize


class QualityModel(NamedTuple):
    word_vectors: np.ndarray
    network: Network


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hidden_units: int = 32,
) -> QualityModel:
    """Train word vectors on all ``docs`` and the classifier on the labelled subset.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Up to ``max_examples`` labels
    are sampled by a hash of the id. Other values, nulls and labels with no matching document are
    ignored, and a document with conflicting labels is treated as bad. Unless both classes are
    present, the model gives every text the same score.
    """
    vectors = train_word_vectors(docs)
    get_vectors = broadcast_per_worker(docs.sparkSession, vectors)

    def extract_features(texts: pa.Array) -> pa.Array:
        bounds = np.arange(len(texts) + 1) * POOLED_SIZE
        return to_binary(pool_word_vectors(get_vectors(), texts).ravel(), bounds)

    valid_labels = (
        labels.select("doc_id", F.col("quality").try_cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples = (
        select_texts(docs)
        .join(F.broadcast(materialize(sampled_labels, "quality-examples")), "doc_id")
        .withColumn(
            "features", apply_to_texts(F.col("text"), extract_features, "binary")
        )
        .groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
    )
    rows = sorted(examples.collect())
    features = np.frombuffer(b"".join(row.features for row in rows), np.float32)
    targets = np.array([row.label for row in rows], np.float64)
    network = fit_network(features.reshape(-1, POOLED_SIZE), targets, hidden_units)
    return QualityModel(vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, for each input row.

    Texts are not truncated. Null, empty and blank texts are all scored as having no words.
    Null ids and duplicate rows are preserved.
    """
    get_model = broadcast_per_worker(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        vectors, network = get_model()
        return pa.array(
            network.probabilities(pool_word_vectors(vectors, texts)), pa.float64()
        )

    scores = apply_to_texts(F.col("text"), score_batch, "double")
    return select_texts(docs).select("doc_id", scores.alias("score"))
