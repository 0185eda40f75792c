import math

import pytest

from rowtide.llm import queries
from rowtide.llm.quality_rules import (
    STRICTEST_LEVEL,
    RiskBound,
    QualityRule,
    binomial_upper_bound,
    calibrate,
    evaluate_rules,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    junk,
    prose,
    load_sample_texts,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"


def binomial_tail(failures, trials, rate):
    return sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )


@pytest.mark.parametrize(("failures", "trials"), [(0, 1), (0, 90), (3, 200), (49, 50)])
def test_upper_bound_inverts_binomial_tail(failures, trials):
    assert binomial_tail(
        failures, trials, binomial_upper_bound(failures, trials, 0.01)
    ) == pytest.approx(0.01, 1e-4)
    assert binomial_upper_bound(trials, trials, 0.01) == 1


def test_base_metrics_match_brute_force(spark):
    eight_gram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        eight_gram,
        eight_gram,
        f"{eight_gram} x {eight_gram}",
        f"{eight_gram[2:]} x {eight_gram[2:]}",
        "w " * 8,
        "w " * 9,
    ]
    texts += [prose(1, 60000), *map(junk, range(5))]
    result_df = evaluate_rules(
        create_documents_df(spark, texts), spark.createDataFrame([], LABELS_SCHEMA)
    )
    expected = [
        (doc_id, *(metrics := brute_force.compute_base_metrics(text)), not metrics[-1])
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(result_df.select(*BASE_COLUMNS, "kept"), expected)


def test_calibrate_selects_strictest_level_within_risk_bound_per_stratum(spark):
    rule = QualityRule("noise", "noise", lax=1.0, strict=0.0)
    risk_bound = RiskBound(false_rejection=0.2, confidence=0.9)
    values_by_stratum = {
        "few": [0.001] * 10,
        "calm": [k / 401 for k in range(1, 200)],
        "wild": [k / 61 for k in range(1, 61)],
    }
    rows = [
        (stratum, value, False)
        for stratum, values in values_by_stratum.items()
        for value in values
    ]
    schema = "doc_id long, stratum string, noise double, base_failed boolean"
    metrics_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    expected = {}
    for stratum, values in values_by_stratum.items():
        for level in range(STRICTEST_LEVEL + 1):
            n_rejected = sum(value > 1 - level / STRICTEST_LEVEL for value in values)
            if binomial_tail(n_rejected, len(values), 0.2) <= 0.1 / len(
                values_by_stratum
            ):
                expected[stratum] = (stratum, level, n_rejected, len(values))
    result_df = calibrate(
        metrics_df, metrics_df.selectExpr("doc_id", "1 AS quality"), [rule], risk_bound
    )
    assert expected.keys() == {"calm", "wild"}
    assert_same_rows(
        result_df.select("stratum", "level", "n_rejected", "n_good"), expected.values()
    )


def test_calibrated_rules_apply_only_to_strata_with_enough_labels(spark):
    labelled_df = create_documents_df(
        spark,
        {seed: prose(seed) for seed in range(150)}
        | {200 + seed: junk(seed) for seed in range(5)},
        None,
    )
    documents_df = labelled_df.union(
        create_documents_df(spark, {300: junk(0), 301: junk(3)}, "fr")
    )
    labels = [
        *((doc_id, 1) for doc_id in range(100)),
        (0, 1),
        (200, 1),
        (200, 0),
        (201, None),
        (None, 1),
        (999, 1),
    ]
    result_df = evaluate_rules(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert_same_rows(
        result_df.where("NOT kept").select("doc_id"),
        [(doc_id,) for doc_id in (*range(200, 205), 301)],
    )
    assert result_df.where("doc_id = 202").first().failed_rules == ["capitals"]


def test_query_on_sample_data(spark, data_root):
    expected = [
        (doc_id, *brute_force.compute_base_metrics(text))
        for doc_id, text in load_sample_texts(f"{data_root}/sf0.01").items()
    ]
    assert_same_rows(
        queries.quality_rule_results(spark, f"{data_root}/sf0.01").select(BASE_COLUMNS),
        expected,
    )
