import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import bpe, queries
from rowtide.llm.vocabularies import SPLIT_PATTERN, read_ranks, vocabulary_file
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    load_sample_texts,
)

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
TEXTS = st.text(
    st.sampled_from("aab  \n\t'st1é漢=\x1c\x85 ")
    | st.characters(codec="utf-8", max_codepoint=0x52F)
)


def build_tiktoken_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder():
    return bpe.PrefixEncoder(read_ranks(vocabulary_file(queries.MULTILINGUAL_RANKS)))


@pytest.fixture(scope="module")
def expected_ids(encoder):
    return build_tiktoken_encoder(encoder.tokens)


@settings(deadline=None)
@given(TEXTS)
def test_token_ids_match_tiktoken(encoder, expected_ids, text):
    assert encoder.encode(text.encode()).tolist() == expected_ids(text)


def test_last_token_table_encodes_every_prefix_and_is_resumable(encoder, expected_ids):
    piece = "".join(
        random.Random(0).choices(["a", "aaaa", "an", "the", "tion", "ing"], k=60)
    )
    table = encoder.last_tokens(piece.encode())
    for length in range(len(piece)):
        assert encoder.ids(table[:length]) == expected_ids(piece[:length])
        assert encoder.last_tokens(piece.encode(), table[:length]) == table


@settings(deadline=None)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_edit_matches_full_reencode(
    encoder, expected_ids, prefix, old, new, suffix
):
    table = encoder.edited([], 0, 0, (prefix + old + suffix).encode())
    edited = encoder.edited(
        table, len(prefix.encode()), len((prefix + old).encode()), new.encode()
    )
    assert encoder.ids(edited) == expected_ids(prefix + new + suffix)


def test_edit_recomputes_only_affected_piece(encoder, monkeypatch):
    prefix = prose(1, 500).encode() + b" inter"
    recomputed = []
    original_last_tokens = encoder.last_tokens
    table = encoder.edited([], 0, 0, prefix + b"national " + prose(2, 500).encode())

    def spy_last_tokens(piece, known):
        recomputed.append(piece[len(known) :])
        return original_last_tokens(piece, known)

    monkeypatch.setattr(encoder, "last_tokens", spy_last_tokens)
    encoder.edited(table, len(prefix), len(prefix) + 6, b"continent")
    assert recomputed == [b"continental"]


def test_edit_pretokenizes_only_nearby_text(encoder, expected_ids, monkeypatch):
    prefix = prose(1, 2000)
    suffix = prose(2, 2000)
    input_sizes = []
    original_split = encoder._pieces
    table = encoder.edited([], 0, 0, f"{prefix} {suffix}".encode())
    monkeypatch.setattr(
        encoder,
        "_pieces",
        lambda text: input_sizes.append(len(text)) or original_split(text),
    )
    edited = encoder.edited(
        table, len(prefix.encode()), len(prefix.encode()), b" it's  new"
    )
    assert max(input_sizes) < 80 and encoder.ids(edited) == expected_ids(
        f"{prefix} it's  new {suffix}"
    )


def test_successive_random_edits_match_full_reencode(encoder, expected_ids):
    rng, text, table = random.Random(0), "", []
    for _ in range(2000):
        start = rng.randint(0, len(text))
        end = min(start + rng.randrange(4), len(text))
        replacement = "".join(
            rng.choices([*"as't1.é  \n\t\x85", "the"], k=rng.randrange(4))
        )
        table = encoder.edited(
            table,
            len(text[:start].encode()),
            len(text[:end].encode()),
            replacement.encode(),
        )
        text = text[:start] + replacement + text[end:]
        assert encoder.ids(table) == expected_ids(text)


def test_edit_merges_across_spaces_when_pattern_allows():
    no_split_encoder = bpe.PrefixEncoder(
        [*BYTE_TOKENS, b"a ", b"a b", b"a bc"], pattern=r"[\s\S]+"
    )
    assert no_split_encoder.ids(
        no_split_encoder.edited(no_split_encoder.edited([], 0, 0, b"a b"), 3, 3, b"c")
    ) == [258]


def test_edge_case_and_long_texts_round_trip(spark, encoder, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "ab" * 50_000, prose(0, 20_000)]
    decoded_df = bpe.decode(
        bpe.encode(create_documents_df(spark, texts), encoder.tokens), encoder.tokens
    )
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(decoded_df, expected)


def test_unknown_and_null_ids_decode_to_null(spark):
    rows = [
        (1, [104, 105]),
        (2, [104, 256]),
        (3, [-1]),
        (4, [None]),
        (5, None),
        (6, []),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1),
        BYTE_TOKENS,
    )
    assert_same_rows(
        decoded_df.select("doc_id", "decoded"),
        enumerate([b"hi", None, None, None, None, b""], 1),
    )


def test_apply_edits_handles_appends_insertions_and_deletions(spark):
    tokens = [*BYTE_TOKENS, b"ab", b"abab", b" a"]
    edits = [
        (0, None, None, "ab"),
        (1, 1, None, "b"),
        (2, 2, 3, None),
        (3, 0, 99, "a a"),
    ]
    edits = spark.createDataFrame(
        edits, "doc_id long, edit_start int, edit_end int, replacement string"
    )
    edited_df = bpe.apply_edits(
        bpe.encode_editable(create_documents_df(spark, ["ab ab"] * 4), tokens).join(
            edits, "doc_id"
        ),
        tokens,
    )
    expected = map(build_tiktoken_encoder(tokens), ["ab abab", "abb ab", "abab", "a a"])
    assert_same_rows(edited_df.select("doc_id", "ids"), enumerate(expected))


@pytest.mark.parametrize("tokens", [BYTE_TOKENS[1:], [*BYTE_TOKENS, b"abc"]])
def test_rejects_invalid_bpe_vocabularies(tokens):
    with pytest.raises(ValueError):
        bpe.PrefixEncoder(tokens)


def test_query_on_sample_data(spark, data_root, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )

    expected = [
        build_expected_row(*document)
        for document in load_sample_texts(f"{data_root}/sf0.001").items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, f"{data_root}/sf0.001"), expected)
