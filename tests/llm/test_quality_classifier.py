import numpy as np
import pytest

from rowtide.llm import queries
from rowtide.llm.quality_classifier import classify, train
from rowtide.llm.weak_labels import LabelModel
from rowtide.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpora import create_documents_df, junk, prose


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracy_on_good = [0.99, 0.9, 0.8, 0.95, 0.6]
    accuracy_on_bad = [0.7, 0.9, 0.85, 0.4, 0.6]
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.share_good == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.02
    )


def test_model_trained_on_sample_classifies_unseen_documents(spark):
    model = train(
        create_documents_df(spark, [*map(prose, range(400)), *map(junk, range(100))]),
        training_documents=300,
    )
    good_texts = [*map(prose, range(500, 540)), prose(1, 30_000)]
    bad_texts = [*map(junk, range(500, 520)), None, "", " \n"]
    predictions_df = classify(
        create_documents_df(spark, good_texts + bad_texts), model
    ).select("doc_id", "kept")
    assert_same_rows(
        predictions_df, enumerate([True] * len(good_texts) + [False] * len(bad_texts))
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        classify(
            create_documents_df(
                spark, [prose(seed, 1 + 3 * seed) for seed in range(100)]
            )
        )
        .where("NOT kept")
        .count()
        == 0
    )


def test_query_agrees_with_held_out_labels(spark, data_root):
    labels_df = read_table(spark, f"{data_root}/sf0.01", "labels")
    predictions_df = queries.quality_scores(spark, f"{data_root}/sf0.01").join(
        labels_df, "doc_id"
    )
    keep_rate_by_label = dict(
        predictions_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1
