"""Document scoring by masked pseudo-likelihood: the sum of word log-probabilities given left and right context.

Words are counted by 64-bit hash, in a table that grows with the corpus. Every word that reaches a minimum count gets
its own token, with no cap on vocabulary size. Rare words share one token per word shape and split its probability
in proportion to their counts, which are joined to the documents.

Each training epoch uses every document once and is divided into phases. In each phase, all tasks run gradient descent
on their own partitions from the same initial weights, and Spark then averages the results. The weights are broadcast
and take 128 bytes per token.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched
from tempfile import TemporaryFile
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, pmod, xxhash64

from rowtide.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    find_runs,
    segment_sums,
)
from rowtide.llm.corpus import (
    Columns,
    map_batches,
    map_texts,
    iter_text_slices,
    select_texts,
)
from rowtide.llm.texts import NUM_SHAPES, TextBatch, WordBatch
from rowtide.llm.token_network import (
    TokenPrediction,
    Trees,
    run_gradient_descent,
    init_token_weights,
)
from rowtide.llm.window_network import HIDDEN, build_context_windows
from rowtide.workspace import materialize, scratch_scope

_UNSEEN_COUNT = 0.01
_BATCH_WORDS = 4096
_SLICES_PER_AGGREGATION = 64
_BLOCK_ROWS = 256
_PREDICTION_SCHEMA = (
    "doc_id long, n_tokens long, if_unseen double, word array<long>, times array<long>"
)


class Vocabulary(NamedTuple):
    """Frequent-word ``hashes``, their ``tokens`` followed by the shape tokens, and per-token ``counts``.

    Token ids are ordered by shape and then by count, so that adjacent tokens are similar.
    """

    hashes: pd.Index
    tokens: np.ndarray
    counts: np.ndarray

    def look_up(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token id and a mask of the rare or unseen words."""
        indices = self.hashes.get_indexer(words.hashes.view(np.int64))
        return (
            self.tokens[
                np.where(indices < 0, len(self.hashes) + words.shapes, indices)
            ],
            indices < 0,
        )


@dataclass(frozen=True)
class MaskedModel:
    """Masked language model. ``rare_words`` holds the count ``n`` of each out-of-vocabulary ``word``."""

    vocabulary: Vocabulary
    rare_words: DataFrame
    trees: Trees
    weights: np.ndarray


def train(
    documents: DataFrame,
    phases: int = 3,
    epochs: int = 1,
    rate: float = 0.02,
    min_count: int = 5,
) -> MaskedModel:
    """Build the vocabulary and train a model on all documents. The weights vary slightly with input partitioning.

    Words that occur fewer than ``min_count`` times are treated as rare: too infrequent to learn their contexts.
    """
    texts = select_texts(documents)
    counts_df = materialize(_count_words(texts))
    rare_df = counts_df.where(col("n") < min_count)
    vocabulary, trees = _build_vocabulary(
        counts_df.where(col("n") >= min_count), rare_df
    )
    model = MaskedModel(
        vocabulary, rare_df, trees, init_token_weights(trees, vocabulary.counts)
    )
    for phase in range(phases * epochs):
        phase_df = texts.where(pmod(xxhash64("doc_id"), phases) == phase % phases)
        _train_and_average(phase_df, model, rate * (1 - phase / (phases * epochs)))
    return model


def score(documents: DataFrame, model: MaskedModel | None = None) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` in nats, and ``pseudo_perplexity``.

    If no ``model`` is given, one is trained on these documents. A text that is null or has no words gets zero
    tokens, a log-likelihood of zero and a null perplexity.
    """
    model = model or train(documents)
    with _broadcast_model(model) as network:
        predictions_df = materialize(
            map_texts(
                select_texts(documents), partial(_predict, network), _PREDICTION_SCHEMA
            )
        )
    rare_df = predictions_df.selectExpr(
        "doc_id", "inline(arrays_zip(word, times))"
    ).join(model.rare_words, "word")
    corrections_df = rare_df.select(
        "doc_id", lit(0), col("times") * log(col("n") / _UNSEEN_COUNT)
    )
    terms_df = predictions_df.selectExpr(
        "doc_id", "n_tokens", "if_unseen AS term"
    ).union(corrections_df)
    agg_exprs = F.sum("n_tokens").alias("n_tokens"), F.sum("term").alias(
        "pseudo_log_likelihood"
    )
    scores_df = terms_df.groupBy("doc_id").agg(*agg_exprs)
    return scores_df.withColumn(
        "pseudo_perplexity", expr("exp(-try_divide(pseudo_log_likelihood, n_tokens))")
    )


@contextmanager
def _broadcast_model(model: MaskedModel) -> Iterator[Broadcast]:
    """Broadcast the model state that tasks need, as plain tuples because executors cannot import library classes."""
    sc = model.rare_words.sparkSession.sparkContext
    network = sc.broadcast((tuple(model.vocabulary), tuple(model.trees), model.weights))
    try:
        yield network
    finally:
        network.destroy()


def _unpack_broadcast(network: Broadcast) -> tuple[Vocabulary, Trees, np.ndarray]:
    vocabulary, trees, weights = network.value
    return Vocabulary(*vocabulary), Trees(*trees), weights


def _predict(network: Broadcast, texts: TextBatch) -> Columns:
    """Compute each text's log-likelihood with all rare words treated as unseen, and count each rare word per text."""
    vocabulary, trees, weights = _unpack_broadcast(network)
    words = WordBatch(texts)
    tokens, is_rare = vocabulary.look_up(words)
    log_probs = np.zeros(len(words))
    log_probs[is_rare] = np.log(_UNSEEN_COUNT / vocabulary.counts[tokens[is_rare]])
    windows = build_context_windows(tokens, words.text_index, trees.edge)
    for start in range(0, len(words), _BATCH_WORDS):
        batch = slice(start, start + _BATCH_WORDS)
        log_probs[batch] += TokenPrediction(
            weights, trees, windows[:, batch], tokens[batch]
        ).log_probabilities
    text_indices = words.text_index[is_rare]
    hashes = words.hashes.view(np.int64)[is_rare]
    hashes = hashes[np.lexsort((hashes, text_indices))]
    run_starts, run_lengths = find_runs(run_start_mask(text_indices, hashes))
    offsets = counts_to_offsets(
        np.bincount(text_indices[run_starts], minlength=len(texts))
    ).astype(np.int32)
    return {
        "n_tokens": words.per_text,
        "if_unseen": segment_sums(log_probs, words.bounds, np.float64),
        "word": pa.ListArray.from_arrays(offsets, hashes[run_starts]),
        "times": pa.ListArray.from_arrays(offsets, run_lengths),
    }


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the ``shape`` and count ``n`` of each distinct ``word`` hash."""

    def to_word_table(words: WordBatch) -> pa.Table:
        return pa.table(
            {"word": words.hashes.view(np.int64), "shape": words.shapes.astype(np.int8)}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tables in batched(
            map(to_word_table, map(WordBatch, iter_text_slices(batches))),
            _SLICES_PER_AGGREGATION,
        ):
            by_word = pa.concat_tables(tables).group_by(
                ["word", "shape"], use_threads=False
            )
            yield from by_word.aggregate([([], "count_all")]).to_batches()
        pa.default_memory_pool().release_unused()

    partial_counts_df = map_batches(
        texts, count_partition, "word long, shape byte, count_all long"
    )
    return partial_counts_df.groupBy("word", "shape").agg(F.sum("count_all").alias("n"))


def _build_vocabulary(
    frequent_df: DataFrame, rare_df: DataFrame
) -> tuple[Vocabulary, Trees]:
    """Build the vocabulary and trees. Each shape token counts its rare words plus a pseudocount for unseen words."""
    frequent_words = frequent_df.toArrow().sort_by("word")
    rare_by_shape = rare_df.groupBy("shape").agg(F.sum("n").alias("n")).toArrow()
    shape_counts = (
        np.bincount(
            rare_by_shape["shape"].to_numpy(), rare_by_shape["n"].to_numpy(), NUM_SHAPES
        )
        + _UNSEEN_COUNT
    )
    counts = np.concatenate([frequent_words["n"].to_numpy(), shape_counts])
    shapes = np.concatenate([frequent_words["shape"].to_numpy(), np.arange(NUM_SHAPES)])
    order = np.lexsort((-counts, shapes))
    vocabulary = Vocabulary(
        pd.Index(frequent_words["word"].to_numpy()), np.argsort(order), counts[order]
    )
    return vocabulary, Trees.of(shapes[order], vocabulary.counts)


@scratch_scope()
def _train_and_average(texts: DataFrame, model: MaskedModel, rate: float) -> None:
    """Train on each partition, then update the model in place with the mean delta, weighted by word count.

    Each task emits deltas for the full weight matrix, so the input is coalesced to at most one partition per core.
    """

    def average_deltas(block: pa.Table) -> pa.Table:
        deltas = [
            np.frombuffer(delta, np.float32) for delta in block["moved"].to_pylist()
        ]
        mean_delta = np.average(deltas, axis=0, weights=block["n"].to_numpy()).astype(
            np.float32
        )
        return pa.table({"first": block["first"][:1], "moved": [mean_delta.tobytes()]})

    texts = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    with _broadcast_model(model) as network:
        deltas_df = map_batches(
            texts,
            partial(_train_partition, network, rate),
            "first long, moved binary, n long",
        )
        mean_deltas_df = materialize(
            deltas_df.groupBy("first").applyInArrow(
                average_deltas, "first long, moved binary"
            )
        )
    for start, delta in mean_deltas_df.toLocalIterator():
        model.weights[start : start + _BLOCK_ROWS] += np.frombuffer(
            delta, np.float32
        ).reshape(-1, HIDDEN)


def _train_partition(
    network: Broadcast, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Train on one partition and yield the weight deltas in blocks.

    The worker's weights are updated in place and then restored from disk, to avoid holding two copies in memory.
    """
    vocabulary, trees, weights = _unpack_broadcast(network)

    def iter_minibatches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for words in map(WordBatch, iter_text_slices(batches)):
            tokens, _ = vocabulary.look_up(words)
            windows, stride = build_context_windows(
                tokens, words.text_index, trees.edge
            ), -(-len(words) // _BATCH_WORDS)
            yield from (
                (windows[:, offset::stride], tokens[offset::stride])
                for offset in range(stride)
            )

    with TemporaryFile() as snapshot:
        snapshot.write(weights.data)
        snapshot.seek(0)
        try:
            if num_words := run_gradient_descent(
                weights, trees, iter_minibatches(), rate
            ):
                for block_starts in batched(range(0, len(weights), _BLOCK_ROWS), 64):
                    blocks = (
                        weights[start : start + _BLOCK_ROWS].ravel()
                        for start in block_starts
                    )
                    deltas = [
                        (
                            block
                            - np.frombuffer(snapshot.read(block.nbytes), np.float32)
                        ).tobytes()
                        for block in blocks
                    ]
                    yield {
                        "first": block_starts,
                        "moved": deltas,
                        "n": [num_words] * len(block_starts),
                    }
        finally:
            snapshot.seek(0)
            snapshot.readinto(weights.data)
