"""Extension of the window network to arbitrary vocabulary sizes, using hierarchical softmax.

Consecutive token ids share a symbol. Each token's embedding is scaled by position-specific gates and added to its
symbol's embedding. The tokens of a symbol are the leaves of a binary tree, and at each internal node the hidden
units predict which branch to take. Every token is therefore predicted from its context at a cost logarithmic in
the vocabulary size.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np

from rowtide.llm.arrays import counts_to_offsets, run_start_mask, restore_order
from rowtide.llm.window_network import (
    HIDDEN,
    RADIUS,
    ROWS,
    SYMBOLS,
    Prediction,
    scatter_add_rows,
    group_order,
    init_weights,
    to_input_indices,
)

_GATES = 2 * RADIUS
_COMMON_ROWS = ROWS + _GATES
# Learning rate multiplier for Adagrad, which normalizes per row (Adam does so per weight) and has a decaying step size.
_TOKEN_RATE_FACTOR = 20
# Rows per scatter-add, chosen so that they stay in the CPU cache while being updated column by column.
_ROW_BATCH_SIZE = 1024


class Trees(NamedTuple):
    """Hierarchical softmax trees, one per symbol.

    ``symbols`` maps each token to its symbol, with a final entry for the padding token. ``offsets`` delimits each
    symbol's range of tokens.
    """

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, shapes: np.ndarray, counts: np.ndarray) -> Self:
        """Group tokens into single-shape symbols of roughly equal frequency. Tokens must be sorted by shape."""
        n_spare_symbols, counts = SYMBOLS - len(np.unique(shapes)), np.ceil(
            counts
        ).astype(np.int64)
        bin_size = bisect_left(
            range(counts.sum()),
            True,
            1,
            key=lambda cap: counts.clip(max=cap).sum() <= n_spare_symbols * cap,
        )
        symbols = (
            np.cumsum(
                run_start_mask(
                    shapes,
                    counts_to_offsets(counts.clip(max=bin_size))[:-1] // bin_size,
                )
            )
            - 1
        )
        return cls(
            np.append(symbols, SYMBOLS).astype(np.int16),
            counts_to_offsets(np.bincount(symbols)),
        )

    @property
    def edge(self) -> int:
        """The id of the padding token used beyond text boundaries, equal to the vocabulary size."""
        return len(self.symbols) - 1

    def paths(
        self, tokens: np.ndarray
    ) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
        """Return the indices that sort ``tokens`` by descending depth, and an iterator over their leaf-to-root paths.

        Each step yields the parent nodes and branch signs (1 or -1) of the tokens that have not yet reached the
        root. Each tree uses binary heap indexing, relative to its symbol's offset.
        """
        symbols = self.symbols[tokens]
        leaves = self.offsets[symbols + 1] - 2 * self.offsets[symbols] + tokens
        order = np.argsort(-leaves)

        def walk_to_root(
            nodes: np.ndarray, tree_offsets: np.ndarray
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            while n_active := np.count_nonzero(nodes > 1):
                signs = (nodes[:n_active] & 1).astype(np.float32) * 2 - 1
                nodes = nodes[:n_active] >> 1
                yield tree_offsets[:n_active] + nodes, signs

        return order, walk_to_root(leaves[order], self.offsets[symbols[order]])


def init_token_weights(trees: Trees, counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Initialize weights so that predicted token probabilities are roughly proportional to ``counts``."""
    rng = np.random.default_rng(seed)
    weights = np.zeros((_COMMON_ROWS + 2 * len(trees.symbols), HIDDEN), np.float32)
    window_weights, gates, embeddings, nodes = _unpack_layers(weights)
    # The epsilon keeps the bias finite for symbols with no tokens.
    window_weights[:] = init_weights(
        (np.bincount(trees.symbols[:-1], counts, SYMBOLS) + 1e-9) / counts.sum(), seed
    )
    gates[:] = rng.choice([-1, 1], gates.shape)
    rng.standard_normal(dtype=np.float32, out=embeddings)
    embeddings *= 0.05
    order, steps = trees.paths(np.arange(trees.edge))
    subtree_counts = np.zeros((2, len(nodes)))
    for rows, signs in steps:
        np.add.at(
            subtree_counts.ravel(),
            rows + len(nodes) * (signs > 0),
            counts[order[: len(rows)]],
        )
    is_used = subtree_counts[0] > 0
    nodes[is_used, -1] = np.log(subtree_counts[1, is_used] / subtree_counts[0, is_used])
    return weights


class GradientTerms(NamedTuple):
    """Sparse gradient terms: a scale times a vector for each of ``rows``, with their squared norms in ``squares``."""

    rows: np.ndarray
    scales: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray


class TokenPrediction:
    """A forward pass over one batch. Token log-probabilities and gradients are computed on demand."""

    def __init__(
        self, weights: np.ndarray, trees: Trees, windows: np.ndarray, tokens: np.ndarray
    ):
        window_weights, self._gates, embeddings, nodes = _unpack_layers(weights)
        symbols = trees.symbols.take(tokens)
        self._grouped = group_order(symbols)
        self._windows = windows.take(self._grouped, axis=1)
        self._first_node = _COMMON_ROWS + len(embeddings)
        self._embedded = embeddings.take(self._windows, axis=0)
        gated_sum = np.einsum("pth,ph->th", self._embedded, self._gates)
        contexts = to_input_indices(trees.symbols.take(self._windows))
        self._of_symbols = Prediction(
            window_weights, contexts, symbols[self._grouped], gated_sum
        )
        self._order, steps = trees.paths(tokens[self._grouped])
        self._hidden = self._of_symbols.hidden.take(self._order, axis=0)
        self._nodes, self._steps = nodes, list(steps)

    @property
    def log_probabilities(self) -> np.ndarray:
        """The log-probability of each token, given its context window."""
        path_log_probs = np.zeros(len(self._hidden))
        for rows, signs in self._steps:
            logits = (
                _rowwise_dot(self._nodes.take(rows, axis=0), self._hidden[: len(rows)])
                * signs
            )
            path_log_probs[: len(rows)] += np.minimum(logits, 0) - np.log(
                1 + np.exp(-np.abs(logits))
            )
        return restore_order(
            self._of_symbols.log_probabilities
            + restore_order(path_log_probs, self._order),
            self._grouped,
        )

    def gradient(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradient of the total negative log-likelihood.

        Returns the dense gradient of the leading rows shared by all tokens, followed by the row indices and values
        of the sparse gradient of the remaining rows. Values with the same row index must be summed.
        """
        dense_grad, sparse_grads = self.factored_gradient()
        rows, scales, vectors, _ = map(np.concatenate, zip(*sparse_grads))
        return dense_grad, rows, scales[:, None] * vectors

    def factored_gradient(self) -> tuple[np.ndarray, list[GradientTerms]]:
        """Like ``gradient``, but keep the sparse terms factored so they share vectors and stay in the CPU cache."""
        sparse_grads = []
        hidden_grad = np.zeros_like(self._hidden)
        hidden_sq_norms = _rowwise_dot(self._hidden, self._hidden)
        for rows, signs in self._steps:
            vectors = self._nodes.take(rows, axis=0)
            hidden = self._hidden[: len(rows)]
            errors = (np.tanh(_rowwise_dot(vectors, hidden) / 2) - signs) / 2
            vectors *= errors[:, None]
            hidden_grad[: len(rows)] += vectors
            sparse_grads.append(
                GradientTerms(
                    self._first_node + rows,
                    errors,
                    hidden,
                    errors**2 * hidden_sq_norms[: len(rows)],
                )
            )
        window_grad, gated_sum_grad = self._of_symbols.gradients(
            restore_order(hidden_grad, self._order)
        )
        ones = np.ones_like(hidden_sq_norms)
        sq_norms_by_position = self._gates**2 @ (gated_sum_grad**2).T
        for tokens, gate, sq_norms in zip(
            self._windows, self._gates, sq_norms_by_position
        ):
            sparse_grads.append(
                GradientTerms(
                    _COMMON_ROWS + tokens, ones, gate * gated_sum_grad, sq_norms
                )
            )
        return (
            np.vstack(
                [window_grad, np.einsum("pth,th->ph", self._embedded, gated_sum_grad)]
            ),
            sparse_grads,
        )


def run_gradient_descent(
    weights: np.ndarray,
    trees: Trees,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rate: float,
) -> int:
    """Update ``weights`` in place for each batch of windows and tokens, and return the number of tokens processed.

    The shared rows use Adam. The remaining rows use sparse Adagrad, which updates only the rows used by the batch.
    """
    # An unpickled array has its own copy of the dtype, which makes ``np.add.at`` take a much slower path.
    weights = weights.view(weights.dtype.type)
    shared_weights = weights[:_COMMON_ROWS]
    sq_norm_sums = np.ones(len(weights), np.float32)
    n_tokens = 0
    first_moment = np.zeros_like(shared_weights)
    second_moment = np.zeros_like(shared_weights)
    for step, (windows, tokens) in enumerate(batches, 1):
        dense_grad, sparse_grads = TokenPrediction(
            weights, trees, windows, tokens
        ).factored_gradient()
        for terms in sparse_grads:
            np.add.at(sq_norm_sums, terms.rows, terms.squares)
        for rows, scales, vectors, _ in sparse_grads:
            updates = (
                vectors
                * (
                    -_TOKEN_RATE_FACTOR
                    * learning_rate
                    * scales
                    / np.sqrt(sq_norm_sums.take(rows))
                )[:, None]
            )
            for start in range(0, len(rows), _ROW_BATCH_SIZE):
                scatter_add_rows(
                    weights,
                    rows[start : start + _ROW_BATCH_SIZE],
                    updates[start : start + _ROW_BATCH_SIZE],
                )
        # The epsilon keeps the moments of unused weights from decaying into subnormal floats, which are slow.
        dense_grad += 1e-12
        first_moment += 0.1 * (dense_grad - first_moment)
        second_moment += 0.01 * (dense_grad**2 - second_moment)
        shared_weights -= (
            learning_rate
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 0.1)
        )
        n_tokens += len(tokens)
    return n_tokens


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("th,th->t", left, right)


def _unpack_layers(weights: np.ndarray) -> list[np.ndarray]:
    """Return views of the window network weights, gates, token embeddings and tree nodes (bias in the last column)."""
    return np.split(weights, [ROWS, _COMMON_ROWS, (_COMMON_ROWS + len(weights)) // 2])
