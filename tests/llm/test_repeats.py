import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import queries
from rowtide.llm.repeats import strip_repeats, compute_repeat_removal
from rowtide.llm.suffix_arrays import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    load_sample_texts,
)

REPEAT_PATTERNS = st.sampled_from([b"\0", b"a", b"ab", b"\xff\0", b" ", b"abc" * 15])


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(st.tuples(REPEAT_PATTERNS, st.integers(1, 70)), max_size=5),
    st.sampled_from([7, 100, 10000]),
)
def test_sorted_buckets_concatenate_to_suffix_array(runs, max_bucket_size):
    data = b"".join(pattern * count for pattern, count in runs)[:1500]
    sorter = SuffixSorter(np.frombuffer(data, np.uint8))
    buckets = list(sorter.sorted_buckets(np.arange(len(data)), max_bucket_size))
    assert all(len(bucket) <= max_bucket_size for bucket in buckets)
    assert [offset for bucket in buckets for offset in bucket] == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )


@pytest.mark.parametrize(
    ("min_bytes", "anchor_bytes"), [(100, 2**20), (100, 600), (12, 200)]
)
def test_repeat_removal_matches_brute_force(spark, min_bytes, anchor_bytes):
    rng = random.Random(min_bytes)
    passage = prose(0, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        "xyz" * 9000,
        passage[:99],
        passage[:100],
        passage[:50],
        passage[50:],
        *[prose(1)] * 30,
    ]
    texts += [
        prose(seed, 20) + passage[: rng.randrange(60, 400)] + prose(-seed - 99, 20)
        for seed in range(2, 60)
    ]
    texts += [
        (prose(period, 40)[:period] * 110)[: 100 + period] for period in range(100, 110)
    ]
    texts += [
        (rng.randbytes(60).hex()[:period] * 110)[: 100 + period]
        for period in range(1, 100)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=400)) for _ in range(20)]
    texts_by_id = dict(
        zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts)
    )
    expected = [
        (
            doc_id,
            len((texts_by_id[doc_id] or "").encode()),
            [{"start": start, "end": end} for start, end in spans],
            retained_bytes,
        )
        for doc_id, (spans, retained_bytes) in brute_force.remove_repeated_spans(
            texts_by_id, min_bytes
        ).items()
    ]
    assert_same_rows(
        compute_repeat_removal(
            create_documents_df(spark, texts_by_id), min_bytes, anchor_bytes
        ),
        expected,
    )


def test_deduplicates_shifted_copy_of_long_text(spark):
    long_text = random.Random(0).randbytes(1_000_000).hex()
    result_df = compute_repeat_removal(
        create_documents_df(
            spark, [long_text, f"xyz{long_text[:700_000]}!{long_text[700_000:]}"]
        )
    )
    assert_same_rows(
        result_df.select("doc_id", "kept"), [(0, long_text.encode()), (1, b"xyz!")]
    )


def test_output_is_valid_utf8_when_repeat_ends_mid_character(spark):
    shared = "0123456789"
    texts = [f"é{shared}é", f"<ĩ{shared}è>", shared, None, ""]
    result_df = strip_repeats(create_documents_df(spark, texts), min_bytes=10)
    assert_same_rows(
        result_df.select("doc_id", "text"), enumerate([texts[0], "<>", "", None, ""])
    )


def test_query_on_sample_data(spark, data_root):
    texts = load_sample_texts(f"{data_root}/sf0.001")
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in brute_force.remove_repeated_spans(
            texts, 100
        ).items()
    ]
    assert_same_rows(queries.repeat_removal(spark, f"{data_root}/sf0.001"), expected)
