import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from rowtide.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, create_documents_df, junk, prose

SHARED_PASSAGE = prose(-1, 80)
CLEAN_DOCS = {doc_id: prose(doc_id + 2) for doc_id in range(60)} | {
    doc_id: f"{prose(doc_id)} ({doc_id}){SHARED_PASSAGE}{doc_id}" for doc_id in (70, 81)
}
DUPLICATE_DOCS = {100: CLEAN_DOCS[0], 101: CLEAN_DOCS[1].replace(" ", "  ")}
SHORT_DOCS = {200: prose(200, 12)}
LOW_QUALITY_DOCS = {300 + seed: junk(seed) for seed in range(15)} | {400: None, 401: ""}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    documents_df = create_documents_df(
        spark, CLEAN_DOCS | DUPLICATE_DOCS | SHORT_DOCS | LOW_QUALITY_DOCS
    ).union(create_documents_df(spark, {None: prose(500), 5: CLEAN_DOCS[5]}))
    documents_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x"))
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.range(60).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir


def test_each_stage_returns_expected_rows_and_preserves_schema(
    spark, tables, library_ids
):
    documents_df = spark.read.parquet(f"{tables}/documents.parquet")
    deduplicated_texts = {
        doc_id: retained_bytes.decode()
        for doc_id, (_, retained_bytes) in brute_force.remove_repeated_spans(
            CLEAN_DOCS, 100
        ).items()
    }
    assert (
        SHARED_PASSAGE in deduplicated_texts[70]
        and SHARED_PASSAGE not in deduplicated_texts[81]
    )
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [
            CLEAN_DOCS | DUPLICATE_DOCS | SHORT_DOCS,
            CLEAN_DOCS | DUPLICATE_DOCS,
            CLEAN_DOCS,
            deduplicated_texts,
        ],
    ):
        documents_df, input_df = (
            materialize(stage(spark, documents_df, tables)),
            documents_df,
        )
        assert documents_df.dtypes == input_df.dtypes
        actual = sorted(documents_df.select("doc_id", "text", "n_chars").collect())
        assert actual == [
            (doc_id, text, len(text)) for doc_id, text in sorted(expected.items())
        ]
    pieces = sorted(
        corpus_pipeline.run(spark, tables)
        .select("sequence_id", "offset", "ids")
        .collect()
    )
    packed_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert packed_ids == [
        token
        for _, text in sorted(deduplicated_texts.items())
        for token in (*library_ids(text), 0)
    ]


def test_empty_input_produces_empty_output(spark, tables):
    documents_df = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, tables))
    assert documents_df.collect() == []
