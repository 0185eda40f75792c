import math
import zlib
from itertools import accumulate, groupby, pairwise
from unittest import mock

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import queries
from rowtide.llm.packing import PackingConfig, find_optimal_splits, pack
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    load_sample_texts,
)


def check_pieces(pieces, ids_by_document, max_length):
    """Assert that the pieces, in sequence order, reconstruct the corpus. Return the unpadded sequence lengths."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    positions = [
        (piece.doc_id, piece.start + i) for piece in pieces for i in range(piece.length)
    ]
    assert positions == [
        (doc_id, position)
        for doc_id, ids in sorted(ids_by_document.items())
        for position in range(len(ids))
    ]
    for piece in pieces:
        ids = np.array(ids_by_document[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[piece.start :][: piece.length]),
        )
    sequence_lengths = []
    for sequence_pieces in (
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ):
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total <= max_length
        assert {piece.padding for piece in sequence_pieces} == {
            0 if total.bit_count() == 1 else max_length - total
        }
        sequence_lengths.append(total)
    return sequence_lengths


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 1, 7])),
        min_size=1,
        max_size=40,
    )
)
def test_find_optimal_splits_minimizes_cost(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = [0, *(penalty for _, penalty in steps)]
    penalty_by_position = dict(zip(positions, penalties))
    min_costs = {0: 0}

    def compute_cost(start, end):
        return (
            10 - (end - start) + penalty_by_position[end]
            if end - start <= 10
            else math.inf
        )

    for end in positions[1:]:
        min_costs[end] = min(
            prefix_cost + compute_cost(start, end)
            for start, prefix_cost in min_costs.items()
        )
    splits = find_optimal_splits(positions, penalties, 10)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert (
        sum(compute_cost(*sequence) for sequence in pairwise(splits))
        == min_costs[positions[-1]]
    )


def test_sharded_packing_preserves_tokens_and_order_regardless_of_partitioning(
    spark, tokenizer, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 5000),
        *(prose(seed, seed) for seed in range(1, 80)),
    ]
    texts = {(-1) ** i * i**9: text for i, text in enumerate(texts)}
    documents_df = create_documents_df(spark, texts)
    pieces, repartitioned_pieces = (
        sorted(
            pack(df, tokenizer, PackingConfig(length=64), 2000)
            .selectExpr("*", "crc32(ids) AS ids_crc32")
            .collect()
        )
        for df in (documents_df, documents_df.repartition(5))
    )
    check_pieces(
        pieces, {doc_id: [*library_ids(text), 0] for doc_id, text in texts.items()}, 64
    )
    assert (
        pieces == repartitioned_pieces
        and len({piece.sequence_id >> 32 for piece in pieces}) > 2
    )


# Synthetic text fragments, some of which are deliberately invalid UTF-8.
FRAGMENTS = [
    *map(str.encode, [*"   \n\t\x00\x1c\x85\xa0　'.7é語", "'s", "ll", "the", " the"]),
    b"\xff",
    b"\xe2\x80",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map(b"".join), max_size=6
    )
)
def test_batch_encoding_matches_reference_library(tokenizer, library_ids, texts):
    texts = [*texts, *(b"a " + text + b"a " for text in texts)]
    expected = [library_ids(text.decode(errors="replace")) for text in texts]
    assert [ids.tolist() for ids in tokenizer.encode_all(texts)] == expected


def test_word_shared_across_texts_is_encoded_once(tokenizer, library_ids):
    texts = [
        *(f"Text {i} holds a recurring word." for i in range(50)),
        "",
        "a b" + " " * 40_000 + "c d",
    ]
    original_encode = tiktoken.Encoding.encode_to_numpy
    with mock.patch.object(
        tiktoken.Encoding, "encode_to_numpy", autospec=True, side_effect=original_encode
    ) as encode_spy:
        encoded = tokenizer.encode_all(map(str.encode, texts))
    assert (
        sum(call.args[1].count("recurring") for call in encode_spy.call_args_list) == 1
    )
    assert [ids.tolist() for ids in encoded] == list(map(library_ids, texts))


def test_splits_prefer_sentence_boundaries(spark, tokenizer):
    config = PackingConfig(length=200, truncation_penalty=1000)
    pieces = pack(
        create_documents_df(spark, ["One more short sentence here. " * 150]),
        tokenizer,
        config,
    ).collect()
    last_tokens = [
        tokenizer.spellings()[np.frombuffer(piece.ids, "<u4")[-1]]
        for piece in sorted(pieces)[:-1]
    ]
    assert last_tokens == [b"."] * 4


def test_query_on_sample_data(spark, data_root, library_ids):
    ids_by_document = {
        doc_id: [*library_ids(text), 0]
        for doc_id, text in load_sample_texts(f"{data_root}/sf0.001").items()
    }
    sequence_lengths = check_pieces(
        queries.packed_pieces(spark, f"{data_root}/sf0.001").collect(),
        ids_by_document,
        1024,
    )
    assert sum(sequence_lengths) > 0.98 * 1024 * len(sequence_lengths)
