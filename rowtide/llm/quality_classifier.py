"""A weakly supervised document quality classifier that needs no labelled data.

Heuristic labelling functions vote on every document, and expectation-maximisation over the whole corpus's votes
estimates their accuracies. The resulting posteriors are soft labels for a logistic regression on hashed features,
which also scores the documents on which the labelling functions abstain or disagree.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from rowtide.llm.arrays import mix_hash64
from rowtide.llm.corpus import Columns, map_texts, select_texts, exclude_documents
from rowtide.llm.text_statistics import STATISTICS_SCHEMA, compute_statistics
from rowtide.llm.texts import NUM_BYTE_CLASSES, NUM_SHAPES, STOP, TextBatch, WordBatch
from rowtide.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    sigmoid,
    build_votes_column,
)

TRAINING_DOCUMENTS = 8192
# Number of hash buckets for word, word shape and repetition features, respectively.
BUCKETS = (512, 384, 128)
_L2_PENALTY = 1e-4
_TRAINING_STEPS = 200


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the logistic regression weights, with the bias term last."""

    labels: LabelModel
    weights: np.ndarray


def train(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    training_documents: int = TRAINING_DOCUMENTS,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on a hash sample of at most ``training_documents``."""
    texts = select_texts(documents)
    votes = build_votes_column(labellers).alias("votes")
    stats = map_texts(
        texts,
        lambda batch: compute_statistics(batch, WordBatch(batch)),
        STATISTICS_SCHEMA,
    )
    vote_patterns = stats.groupBy(votes).count().toArrow()
    counts = vote_patterns["count"].to_numpy()
    label_model = LabelModel.fit(
        _to_matrix(vote_patterns["votes"], len(labellers)), counts
    )

    def extract_features(batch: TextBatch) -> Columns:
        words = WordBatch(batch)
        return {
            **compute_statistics(batch, words),
            "features": list(hashed_features(words)),
        }

    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_texts = texts.where(
        sample_key <= training_documents / max(int(counts.sum()), 1)
    )
    features = map_texts(
        sampled_texts,
        extract_features,
        f"doc_id long, {STATISTICS_SCHEMA}, features array<float>",
    )
    sample = (
        features.where("n_words > 0")
        .orderBy(sample_key)
        .limit(training_documents)
        .select(votes, "features")
        .toArrow()
    )
    targets = label_model.posterior(_to_matrix(sample["votes"], len(labellers)))
    return QualityModel(
        label_model,
        _fit_logistic_regression(
            _to_matrix(sample["features"], sum(BUCKETS) + 1), targets
        ),
    )


def classify(
    documents: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` in [0, 1] and ``kept`` flag (``score >= threshold``).

    If no ``model`` is given, one is trained on ``documents``. Null texts and texts without words score zero.
    """
    weights = (model or train(documents)).weights

    def score_batch(batch: TextBatch) -> Columns:
        words = WordBatch(batch)
        return {
            "score": sigmoid(hashed_features(words) @ weights) * (words.per_text > 0)
        }

    scores = map_texts(
        select_texts(documents), score_batch, "doc_id long, score double"
    )
    return scores.withColumn("kept", col("score") >= threshold)


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """Drop the documents that ``classify`` rejects, preserving all columns."""
    return exclude_documents(
        documents, classify(documents, **options).where("NOT kept")
    )


def hashed_features(words: WordBatch) -> np.ndarray:
    """Return one row per text: the square root of each bucket's relative word frequency, then a bias term of 1."""
    prev_end_class = np.roll(words.shapes % NUM_BYTE_CLASSES, 1)
    prev_end_class[words.bounds[:-1][words.per_text > 0]] = STOP
    shapes = (
        np.minimum(words.lengths // 4, 2) * NUM_BYTE_CLASSES + prev_end_class
    ) * NUM_SHAPES + words.shapes
    frequency_bins = np.minimum(
        8 * (words.occurrences[1] - 1) // (words.per_text[words.text_index] + 8), 3
    )
    repetition = 4 * frequency_bins + 2 * (words.occurrences[2] > 1) + words.repeated
    num_texts, bucket_counts = len(words.per_text), []
    for hashes, num_buckets in zip(
        (words.hashes, mix_hash64(shapes), mix_hash64(repetition)), BUCKETS
    ):
        indices = words.text_index * num_buckets + (hashes % num_buckets).astype(
            np.int64
        )
        bucket_counts.append(
            np.bincount(indices, minlength=num_texts * num_buckets).reshape(
                num_texts, num_buckets
            )
        )
    frequencies = (
        np.hstack(bucket_counts, dtype=np.float32)
        / np.maximum(words.per_text, 1, dtype=np.float32)[:, None]
    )
    return np.hstack([np.sqrt(frequencies), np.ones((num_texts, 1), np.float32)])


def _to_matrix(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    return rows.combine_chunks().flatten().to_numpy().reshape(len(rows), width)


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise cross-entropy with Nesterov's method. Rows have a squared norm of 4, so a step size of 1 is safe."""
    weights = lookahead = np.zeros(features.shape[1], np.float32)
    targets = targets.astype(np.float32)
    for step in range(_TRAINING_STEPS):
        gradient = (sigmoid(features @ lookahead) - targets) @ features / max(
            len(targets), 1
        ) + _L2_PENALTY * lookahead
        weights, prev_weights = lookahead - gradient, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights.astype(np.float64)
