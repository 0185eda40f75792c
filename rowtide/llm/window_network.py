"""A small neural network that predicts a masked symbol from its left and right context.

Each window position has its own embedding table; the embeddings are summed and passed through tanh. The output is a
hierarchical softmax, over symbol groups and then the members of the target group, at 1/16 the cost of a full softmax.
"""

from functools import cached_property
from itertools import pairwise

import numpy as np

BRANCHES = 32
SYMBOLS = BRANCHES**2
RADIUS = 2
HIDDEN = 16
_BOUNDARY_SYMBOL = SYMBOLS
_INPUTS = 2 * RADIUS * (SYMBOLS + 1)
ROWS = _INPUTS + BRANCHES + SYMBOLS


def build_context_windows(
    values: np.ndarray, text_index: np.ndarray, pad_value: int = _BOUNDARY_SYMBOL
) -> np.ndarray:
    """Return each value's neighbours, with one row per window offset. Windows are padded at text boundaries."""
    positions = np.arange(len(values)) + RADIUS * (text_index + 1)
    padded = np.full(positions.max(initial=0) + RADIUS + 1, pad_value)
    padded[positions] = values
    return np.stack(
        [padded[positions + offset] for offset in range(-RADIUS, RADIUS + 1) if offset]
    )


def to_input_indices(windows: np.ndarray) -> np.ndarray:
    """Map each symbol in the windows to its position-specific embedding index."""
    return windows + np.arange(2 * RADIUS)[:, None] * (SYMBOLS + 1)


def init_weights(probabilities: np.ndarray, seed: int = 0) -> np.ndarray:
    """Initialise small random weights, with output biases that match the unigram ``probabilities``."""
    weights = (
        np.random.default_rng(seed).normal(0, 0.05, (ROWS, HIDDEN)).astype(np.float32)
    )
    _, group_weights, member_weights = _unpack_layers(weights)
    grouped = probabilities.reshape(BRANCHES, BRANCHES)
    group_weights[:, -1], member_weights[:, :, -1] = np.log(
        grouped.sum(axis=1)
    ), np.log(grouped / grouped.sum(axis=1, keepdims=True))
    return weights


def group_order(targets: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``targets`` by softmax group, as ``Prediction`` requires."""
    return np.argsort((targets // BRANCHES).astype(np.uint8), kind="stable")


def scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add each update to its row of ``table`` in place. A complex-valued view adds two columns at a time."""
    complex_dtype = np.result_type(table, np.complex64)
    for columns, column_updates in zip(
        table.view(complex_dtype).T, updates.view(complex_dtype).T
    ):
        np.add.at(columns, row_indices, column_updates)


class Prediction:
    """A forward pass over a batch that computes the targets' ``log_probabilities`` and, on demand, the gradients.

    The targets must be sorted by ``group_order``. ``added`` holds an extra embedding for each target's context.
    """

    def __init__(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        added: np.ndarray,
    ):
        embeddings, group_weights, member_weights = _unpack_layers(weights)
        branches = np.stack(np.divmod(targets, BRANCHES))
        self._weights, self._contexts = weights, contexts
        group_bounds = enumerate(
            pairwise(np.searchsorted(branches[0], np.arange(BRANCHES + 1)).tolist())
        )
        self._by_group = [
            (group, slice(start, stop))
            for group, (start, stop) in group_bounds
            if start < stop
        ]
        self._picked = (branches + [[0], [BRANCHES]]) * len(targets) + np.arange(
            len(targets)
        )
        self.hidden = hidden = embeddings.take(contexts[0], axis=0)
        for input_indices in contexts[1:]:
            hidden += embeddings.take(input_indices, axis=0)
        hidden += added
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1
        hidden_t = np.ascontiguousarray(hidden.T)
        logits = np.empty((2, BRANCHES, len(targets)), weights.dtype)
        np.matmul(group_weights, hidden_t, out=logits[0])
        for group, rows in self._by_group:
            np.matmul(member_weights[group], hidden_t[:, rows], out=logits[1, :, rows])
        logits -= logits.max(axis=1, keepdims=True)
        target_logits = logits.take(self._picked)
        self._exponentials = np.exp(logits, out=logits)
        self._sums = self._exponentials.sum(axis=1)
        self.log_probabilities = (target_logits - np.log(self._sums)).sum(axis=0)

    def gradients(self, aux_hidden_grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the summed negative log-likelihood with respect to the weights and ``added``.

        They include an auxiliary loss whose gradient with respect to ``hidden`` is ``aux_hidden_grad``.
        """
        _, group_weights, member_weights = _unpack_layers(self._weights)
        weight_grad = np.zeros_like(self._weights)
        embedding_grad, group_grad, member_grad = _unpack_layers(weight_grad)
        (group_logit_grad, member_logit_grad), hidden_grad = (
            self._errors,
            np.empty_like(self.hidden),
        )
        for group, rows in self._by_group:
            logit_grad = member_logit_grad[:, rows]
            np.matmul(logit_grad, self.hidden[rows], out=member_grad[group])
            np.matmul(logit_grad.T, member_weights[group], out=hidden_grad[rows])
        np.matmul(group_logit_grad, self.hidden, out=group_grad)
        hidden_grad += group_logit_grad.T @ group_weights
        hidden_grad += aux_hidden_grad
        hidden_grad *= 1 - self.hidden**2
        for input_indices in self._contexts:
            scatter_add_rows(embedding_grad, input_indices, hidden_grad)
        return weight_grad, hidden_grad

    @cached_property
    def _errors(self) -> np.ndarray:
        """The gradient with respect to the logits, computed in place by overwriting ``_exponentials``."""
        logit_grad = np.multiply(
            self._exponentials, 1 / self._sums[:, None, :], out=self._exponentials
        )
        logit_grad.reshape(-1)[self._picked] -= 1
        return logit_grad


def _unpack_layers(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of the embeddings and the two output layers. Each output layer's last column is its bias."""
    embeddings, group_weights, member_weights = np.split(
        weights, [_INPUTS, _INPUTS + BRANCHES]
    )
    return embeddings, group_weights, member_weights.reshape(BRANCHES, BRANCHES, HIDDEN)
