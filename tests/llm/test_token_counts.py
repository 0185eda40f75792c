import pytest

from rowtide.llm import queries
from rowtide.llm.token_counts import TokenLedger
from rowtide.llm.vocabularies import Tokenizer, vocabulary_file
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, prose

SCHEMA = "doc_id long, text string, source string, lang string"


def compute_expected_counts(documents, version, encode):
    groups = {}
    for _, text, *group_key in documents:
        groups.setdefault((*group_key, version), []).append(
            (1, len((text or "").encode()), len(encode(text)))
        )
    return [
        (*group_key, *map(sum, zip(*counts))) for group_key, counts in groups.items()
    ]


def test_fast_tokenizer_matches_reference_library(tokenizer, library_ids):
    alphabet = " a".join(map(chr, range(0x530)))
    for text in [
        *EDGE_CASE_TEXTS,
        prose(0, 2000),
        alphabet,
        "x" + " " * 70_000 + "y",
        "z" * 20_000,
    ]:
        assert tokenizer.encode((text or "").encode()).tolist() == library_ids(text)


def test_non_byte_level_vocabulary_falls_back_to_native_library():
    uncased_tokenizer = Tokenizer(vocabulary_file("word_bpe_49k.json"))
    assert (
        uncased_tokenizer.encode(b"Hello  World").tolist()
        == uncased_tokenizer.encode(b"hello world").tolist()
    )
    with pytest.raises(ValueError, match="byte-level"):
        uncased_tokenizer.spellings()


def test_totals_reflect_upserts_and_deletes_exactly_once(
    spark, folder, tokenizer, library_ids
):
    first_batch = [
        (doc_id, text, ["web", None][doc_id % 2], "en")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(50, "x", "old", "de")]
    second_batch = [
        (3, prose(3), "web", "fr"),
        first_batch[4],
        (5, "revised and deleted", "web", "en"),
        (60, "new", "web", None),
    ]
    ledger = TokenLedger(spark, folder, [tokenizer])
    ledger.commit(
        "a", spark.createDataFrame(first_batch + first_batch[:2], SCHEMA).coalesce(1)
    )
    assert_same_rows(
        ledger.totals(),
        compute_expected_counts(first_batch, tokenizer.version, library_ids),
    )
    deletes_df = spark.createDataFrame(
        [(5,), (50,), (50,), (999,), (None,)], "doc_id long"
    )
    ledger.commit(
        "b", spark.createDataFrame(second_batch, SCHEMA).coalesce(1), deletes_df
    )
    TokenLedger(spark, folder, [tokenizer]).commit(
        "a", spark.createDataFrame(first_batch, SCHEMA)
    )
    remaining = {
        row[0]: row for row in first_batch + second_batch if row[0] not in (5, 50)
    }
    assert_same_rows(
        ledger.totals(),
        compute_expected_counts(remaining.values(), tokenizer.version, library_ids),
    )
    deltas_df = ledger.entries.read().where("batch_id = 'b'").select("doc_id", "sign")
    assert_same_rows(deltas_df, [(3, -1), (3, 1), (5, -1), (50, -1), (60, 1)])


def test_incremental_query_matches_full_recompute(
    spark, tmp_path, folder, tokenizer, library_ids, monkeypatch
):
    documents = [
        (doc_id, text, ["web", None][doc_id % 2], "en")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS * 10)
    ]
    documents_df = spark.createDataFrame(
        [*documents, *documents[:30], (None, "no id", "web", "en")], SCHEMA
    )
    documents_df.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(queries, "new_folder", lambda *_: folder)
    assert_same_rows(
        queries.token_totals(spark, str(tmp_path)),
        compute_expected_counts(documents, tokenizer.version, library_ids),
    )
    entries = TokenLedger(spark, folder, [tokenizer]).entries.read().collect()
    assert {
        (row.batch_id, row.sign, row.tokenizer_version == tokenizer.version)
        for row in entries
    } == {
        ("drafts", 1, False),
        ("inserts-and-revisions", -1, False),
        ("inserts-and-revisions", 1, True),
        ("deletes", -1, True),
        ("re-inserts", 1, True),
    }


def test_retry_completes_partially_failed_batch(
    spark, folder, tokenizer, library_ids, monkeypatch
):
    documents = [(1, "some words", "web", "en")]
    failing_ledger = TokenLedger(spark, folder, [tokenizer])
    monkeypatch.setattr(failing_ledger.rollup, "merge", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_ledger.commit("a", spark.createDataFrame(documents, SCHEMA).coalesce(1))
    restarted_ledger = TokenLedger(spark, folder, [tokenizer])
    restarted_ledger.commit("a", spark.createDataFrame(documents, SCHEMA))
    assert_same_rows(
        restarted_ledger.totals(),
        compute_expected_counts(documents, tokenizer.version, library_ids),
    )


def test_tokenizer_change_preserves_old_counts_for_unchanged_documents(
    spark, folder, tokenizer, library_ids
):
    new_tokenizer = Tokenizer(vocabulary_file("piece_bpe_32k.model"))
    unchanged_doc = (1, prose(1), "web", "en")
    original_doc = (2, "before", "web", "en")
    updated_doc = (2, "and after", "web", "en")
    TokenLedger(spark, folder, [tokenizer]).commit(
        "a", spark.createDataFrame([unchanged_doc, original_doc], SCHEMA).coalesce(1)
    )
    ledger = TokenLedger(spark, folder, [new_tokenizer])
    ledger.commit(
        "b", spark.createDataFrame([unchanged_doc, updated_doc], SCHEMA).coalesce(1)
    )
    new_counts = compute_expected_counts(
        [unchanged_doc, updated_doc],
        new_tokenizer.version,
        lambda text: new_tokenizer.encode(text.encode()),
    )
    assert_same_rows(
        ledger.totals(),
        compute_expected_counts([unchanged_doc], tokenizer.version, library_ids)
        + new_counts,
    )
