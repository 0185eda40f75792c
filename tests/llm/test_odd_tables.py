"""Contract tests for all operators: empty tables, missing and duplicate IDs, nulls and extra columns."""

import pytest
from pyspark.sql.functions import lit

from rowtide.llm import bpe, lm_scoring
from rowtide.llm.corpus import select_texts
from rowtide.llm.licenses import scan_licenses
from rowtide.llm.packing import pack
from rowtide.llm.quality_classifier import classify
from rowtide.llm.quality_rules import evaluate_rules
from rowtide.llm.repeats import compute_repeat_removal
from rowtide.llm.simhash import find_near_duplicates
from rowtide.llm.token_counts import count_tokens
from tests.compare import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, SCHEMA

ROWS = [
    (1, "twice", "en", "web", 5),
    (1, "twice", "en", "web", 5),
    (2, "a lesser text", "en", "web", 13),
    (2, "the greater text", None, None, None),
    (3, None, None, None, None),
    (4, "", "en", "web", 0),
    (None, "no id", "en", "web", 5),
]
OPERATORS = {
    "simhash": lambda documents_df, _: find_near_duplicates(documents_df),
    "bpe": lambda documents_df, _: bpe.encode(
        documents_df, [bytes([byte]) for byte in range(256)]
    ),
    "token_counts": lambda documents_df, tokenizer: count_tokens(
        documents_df, [tokenizer]
    ),
    "packing": pack,
    "classifier": lambda documents_df, _: classify(documents_df),
    "lm_scoring": lambda documents_df, _: lm_scoring.score(documents_df),
    "licenses": lambda documents_df, _: scan_licenses(documents_df),
    "rules": lambda documents_df, _: evaluate_rules(
        documents_df, documents_df.selectExpr("doc_id", "1 AS quality")
    ),
    "repeats": lambda documents_df, _: compute_repeat_removal(documents_df),
}


def test_select_texts_deduplicates_by_doc_id(spark):
    expected = [(1, b"twice"), (2, b"the greater text"), (3, b""), (4, b"")]
    assert_same_rows(select_texts(spark.createDataFrame(ROWS, SCHEMA)), expected)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_and_empty_tables(spark, tokenizer, name):
    documents_df = spark.createDataFrame(ROWS, SCHEMA).coalesce(1)
    result_df = OPERATORS[name](
        documents_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x"))),
        tokenizer,
    )
    assert sorted(row.doc_id for row in result_df.collect()) == [1, 2, 3, 4]
    empty_result_df = OPERATORS[name](documents_df.limit(0), tokenizer)
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )
