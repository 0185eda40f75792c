"""Heuristic labelling functions for text quality, and a label model that estimates their accuracy without ground truth."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, when

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_LABELLERS = 12
# Prior pseudo-counts of (correct, incorrect) votes per labeller, for good and bad documents respectively.
_PRIOR_ON_GOOD = (19, 1)
_PRIOR_ON_BAD = (2, 2)


@dataclass(frozen=True)
class Labeller:
    """A labelling function that thresholds ``measure``, a SQL expression over text statistics.

    It abstains between the two thresholds and on texts shorter than ``min_words``.
    """

    name: str
    measure: str
    good_below: float
    bad_above: float
    min_words: int = 20

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        value = when(col("n_words") >= self.min_words, expr(self.measure))
        return (
            when(value > self.bad_above, BAD)
            .when(value < self.good_below, GOOD)
            .otherwise(ABSTAIN)
            .cast("byte")
        )


LABELLERS = (
    Labeller("symbols", "try_divide(n_symbols, n_words)", 0.02, 0.2),
    Labeller("marked_words", "try_divide(n_marked_words, n_words)", 0.08, 0.2),
    Labeller("few_letters", "1 - try_divide(n_letters, word_chars)", 0.08, 0.22),
    Labeller("capitals", "try_divide(n_capitals, n_letters)", 0.15, 0.4),
    Labeller("fragments", "try_divide(n_sentences, n_words)", 0.25, 0.5),
    Labeller("run_on", "n_words / (n_sentences + 1)", 40, 70),
    Labeller("open_lines", "1 - try_divide(n_closed_lines, n_lines)", 0.05, 0.45),
    Labeller("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.35),
    Labeller("repeated_windows", "try_divide(n_repeat_words, n_words)", 0.1, 0.4),
    Labeller("recurring_pairs", "try_divide(n_recurring_pairs, n_words)", 0.3, 0.5),
    Labeller("dominant_word", "try_divide(top_word_count, n_words)", 0.12, 0.2),
)


def build_votes_column(labellers: Sequence[Labeller]) -> Column:
    """Build an array column of all votes. The labeller count is capped to keep the table of distinct arrays small."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"between 1 and {MAX_LABELLERS} labellers are supported")
    return array(*(labeller.vote() for labeller in labellers))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene (1979) label model.

    Assumes that votes are conditionally independent given a document's class and that abstentions are uninformative.
    """

    share_good: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation over rows of ``votes`` weighted by ``counts``.

        Rows with two or more bad votes are initialised as likely bad.
        """
        is_good_vote = votes == GOOD
        is_bad_vote = votes == BAD
        posterior = sigmoid(3.0 - 2.5 * is_bad_vote.sum(axis=1))
        for _ in range(max_iterations):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            model = cls(
                (good_counts.sum() + 4) / (counts.sum() + 5),
                _smoothed_accuracy(
                    good_counts @ is_good_vote,
                    good_counts @ is_bad_vote,
                    _PRIOR_ON_GOOD,
                ),
                _smoothed_accuracy(
                    bad_counts @ is_bad_vote, bad_counts @ is_good_vote, _PRIOR_ON_BAD
                ),
            )
            posterior, previous_posterior = model.posterior(votes), posterior
            if np.allclose(posterior, previous_posterior, rtol=0, atol=1e-7):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.share_good / (1 - self.share_good))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            - (votes == BAD) @ bad_vote_weights
        )


def _smoothed_accuracy(
    correct: np.ndarray, incorrect: np.ndarray, prior: tuple[int, int]
) -> np.ndarray:
    return (correct + prior[0]) / (correct + incorrect + sum(prior))
