import pickle
import random
from unittest import mock

import numpy as np
import pytest

from rowtide.llm import lm_scoring
from rowtide.llm.token_network import (
    TokenPrediction,
    Trees,
    run_gradient_descent,
    init_token_weights,
)
from rowtide.llm.window_network import SYMBOLS, build_context_windows
from tests.llm.corpora import create_documents_df


def generate_phrases(seed, count=300, pairs=20):
    """Generate a random sequence of word pairs in which each word determines the other."""
    return " ".join(
        f"ask{pair_id} tell{pair_id}"
        for pair_id in random.Random(seed).choices(range(pairs), k=count)
    )


@pytest.fixture(scope="module")
def model(spark):
    return lm_scoring.train(
        create_documents_df(
            spark, [generate_phrases(seed) for seed in range(1200)], partitions=2
        ),
        rate=0.1,
    )


@pytest.fixture(scope="module")
def large_model(spark):
    texts = [generate_phrases(seed, 1000, pairs=3000) for seed in range(1200)]
    return lm_scoring.train(create_documents_df(spark, texts, partitions=2))


@pytest.mark.parametrize("size", [SYMBOLS, 9 * SYMBOLS])
def test_gradient_matches_finite_differences(size):
    rng = np.random.default_rng(0)
    trees = Trees.of(np.zeros(size), np.ones(size))
    weights = init_token_weights(trees, np.ones(size))
    weights = weights + rng.normal(0, 0.1, weights.shape)
    tokens = rng.integers(size, size=200)
    batch = (
        trees,
        build_context_windows(tokens, np.arange(200) // 7, trees.edge),
        tokens,
    )
    perturbation = 1e-6 * rng.normal(size=weights.shape)
    log_probs_plus, log_probs_minus = (
        TokenPrediction(weights + step, *batch).log_probabilities
        for step in (perturbation, -perturbation)
    )
    dense_grad, row_indices, sparse_grad = TokenPrediction(weights, *batch).gradient()
    directional_derivative = (dense_grad * perturbation[: len(dense_grad)]).sum() + (
        sparse_grad * perturbation[row_indices]
    ).sum()
    assert (log_probs_minus - log_probs_plus).sum() / 2 == pytest.approx(
        directional_derivative, rel=1e-5
    )


def test_adagrad_step_on_unpickled_weights_is_exact_and_uses_numpy_fast_path():
    size = 9 * SYMBOLS
    rng = np.random.default_rng(0)
    trees = Trees.of(np.zeros(size), np.ones(size))
    weights = pickle.loads(
        pickle.dumps(init_token_weights(trees, np.ones(size)), pickle.HIGHEST_PROTOCOL)
    )
    tokens = rng.integers(size, size=3000)
    batch = build_context_windows(tokens, np.arange(3000) // 7, trees.edge), tokens
    dense_grad, row_indices, sparse_grad = TokenPrediction(
        weights, trees, *batch
    ).gradient()
    expected = weights.astype(np.float64)
    squared_grad_sums = 1 + np.bincount(row_indices, (sparse_grad**2).sum(axis=1))
    np.add.at(
        expected,
        row_indices,
        -0.4 * sparse_grad / np.sqrt(squared_grad_sums[row_indices, None]),
    )
    with mock.patch.object(np, "add", wraps=np.add) as add_spy:
        assert run_gradient_descent(weights, trees, [batch], 0.02) == 3000
    np.testing.assert_allclose(
        weights[len(dense_grad) :], expected[len(dense_grad) :], atol=1e-5
    )
    assert all(
        call.args[0].dtype is call.args[2].dtype for call in add_spy.at.call_args_list
    )


def test_token_probabilities_sum_to_one(model, large_model):
    for trained_model in (model, large_model):
        tokens = trained_model.vocabulary.tokens
        window = build_context_windows(np.arange(5), np.zeros(5, int))[
            :, [2] * len(tokens)
        ]
        log_probs = TokenPrediction(
            trained_model.weights, trained_model.trees, window, tokens
        ).log_probabilities
        assert np.exp(log_probs).sum() == pytest.approx(1, rel=1e-4)


def test_large_vocabulary_model_distinguishes_words_by_context(spark, large_model):
    fluent = generate_phrases(-1, 3000, pairs=3000)
    shuffled = " ".join(random.Random(0).sample(fluent.split(), 6000))
    scores = sorted(
        lm_scoring.score(
            create_documents_df(spark, [fluent, shuffled]), large_model
        ).collect()
    )
    fluent, shuffled = (row.pseudo_perplexity for row in scores)
    # A model that predicted only the symbol of each of the 6000 words could not get below the first bound.
    assert fluent < 6000 / SYMBOLS and shuffled > 6000


def test_probabilities_of_frequent_rare_and_unseen_words_sum_to_one(spark):
    words = [f"w{i}x" for i in range(1500)]
    trained_model = lm_scoring.train(
        create_documents_df(spark, [" ".join(words[: 1500 - 50 * i]) for i in range(9)])
    )
    scores = lm_scoring.score(
        create_documents_df(spark, [*words, "unseen"]), trained_model
    ).collect()
    assert sum(np.exp(row.pseudo_log_likelihood) for row in scores) == pytest.approx(
        1, rel=1e-4
    )


def test_rare_word_counts_stay_exact_at_high_cardinality(spark):
    texts = [
        " ".join(f"w{i}x" for i in range(start, 200_000, 50)) for start in range(50)
    ]
    trained_model = lm_scoring.train(
        create_documents_df(spark, [*texts, *[texts[0]] * 3, "thrice thrice thrice"])
    )
    # The nonsense words are synthetic test data.
    probes = [
        "thrice",
        *(f"w{i}x" for i in range(1, 21)),
        *(f"qz{i}x" for i in range(20)),
    ]
    scores = np.array(
        [
            row[2]
            for row in sorted(
                lm_scoring.score(
                    create_documents_df(spark, probes), trained_model
                ).collect()
            )
        ]
    )
    assert np.exp(scores - scores[1]) == pytest.approx(
        [3] + [1] * 20 + [0.01] * 20, rel=1e-4
    )


def test_scores_held_out_text_with_bidirectional_context(spark, model):
    fluent = generate_phrases(-1)
    shuffled = " ".join(random.Random(0).sample(fluent.split(), 600))
    scores = sorted(
        lm_scoring.score(
            create_documents_df(spark, [fluent, shuffled, "never seen before"]), model
        ).collect()
    )
    fluent, shuffled, out_of_vocabulary = (row.pseudo_perplexity for row in scores)
    # With unidirectional context, every other word has 20 equally likely values, giving a perplexity of 4.5.
    assert fluent < 2 and 40 < shuffled < out_of_vocabulary


def test_score_is_independent_of_adjacent_documents(spark, model):
    texts = [
        None,
        "ask1 tell1",
        generate_phrases(0, 40_000),
        " ",
        "ask1 tell1",
        "tell2",
    ]
    scores = sorted(
        lm_scoring.score(
            create_documents_df(spark, texts, partitions=1), model
        ).collect()
    )
    assert [row.n_tokens for row in scores] == [0, 2, 80_000, 0, 2, 1]
    assert scores[0][1:] == scores[3][1:] == (0, 0.0, None)
    assert scores[1][1:] == pytest.approx(scores[4][1:], rel=1e-4)
