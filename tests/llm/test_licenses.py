"""Tests for license notice detection. The documents that quote the notices are synthetic."""

import random
import textwrap

import pytest

from rowtide.llm import queries
from rowtide.llm.license_templates import TRIGGER_WORDS, TEMPLATES, LicenseTemplate
from rowtide.llm.licenses import _TemplateCompressor, _LicenseScanner, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    load_sample_texts,
)

MIT = TEMPLATES[0].text


def test_distinguishes_similar_templates_at_any_offset(spark):
    expected = [template for template in TEMPLATES for _ in range(3)]
    texts = [
        f"{prose(doc_id, 40 * (doc_id % 3))}\n{textwrap.fill(template.text, 60, subsequent_indent=' * ')} {prose(-doc_id)}"
        for doc_id, template in enumerate(expected)
    ]
    result_df = scan_licenses(create_documents_df(spark, texts)).select(
        "doc_id", "licenses", "notices.similarity"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, [template.license], [1.0])
            for doc_id, template in enumerate(expected)
        ],
    )


def test_reports_span_and_diff_for_each_notice_in_long_text(spark):
    variant = MIT.replace("free of charge", "at a fair charge")
    text = f"{prose(0, 30_000)} ALL RIGHTS RESERVED. Released under the MIT Licence. {prose(1)}\n{variant}"
    (row,) = scan_licenses(create_documents_df(spark, [text])).collect()
    assert row.licenses == ["LicenseRef-All-Rights-Reserved", "MIT"]
    matched_texts = [text[notice.start : notice.end] for notice in row.notices]
    assert matched_texts == [
        "ALL RIGHTS RESERVED",
        "Released under the MIT Licence",
        variant[:-1],
    ]
    assert (row.notices[2].missing, row.notices[2].added) == (
        ["free", "of"],
        ["at", "a", "fair"],
    )


def test_detects_long_notice_without_first_trigger_word(spark):
    # These notices are deliberately corrupted.
    texts = [
        MIT.removeprefix("Permission"),
        TEMPLATES[2].text.replace("Redistribution", "Re-distribution", 1),
    ]
    result_df = scan_licenses(
        create_documents_df(spark, [f"{prose(0)} {text} {prose(1)}" for text in texts])
    )
    expected = [
        (0, ["MIT"], [["permission"]]),
        (1, ["BSD-2-Clause"], [["redistribution"]]),
    ]
    assert_same_rows(
        result_df.select("doc_id", "licenses", "notices.missing"), expected
    )


def test_tries_every_occurrence_of_trigger_word_in_template():
    (notice,) = _LicenseScanner(TEMPLATES[:1], ["permission"], 0.8).notices(
        MIT.removeprefix("Permission").encode()
    )
    assert notice["missing"] == ["permission"]


def test_long_notices_do_not_depend_on_single_trigger_word():
    for template in (
        candidate for candidate in TEMPLATES if len(candidate.text.split()) > 10
    ):
        for excluded_word in TRIGGER_WORDS:
            scanner = _LicenseScanner(
                [template],
                [word for word in TRIGGER_WORDS if word != excluded_word],
                0.8,
            )
            assert [
                notice["similarity"]
                for notice in scanner.notices(template.text.encode())
            ] == [1.0]


def test_ignores_mentions_negations_and_unknown_versions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "The pilot was licensed under the old rules, and all seats were reserved.",
        "This file is not licensed under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        MIT.replace("is hereby granted", "is not granted"),
    ]
    assert (
        scan_licenses(create_documents_df(spark, texts))
        .where("size(notices) > 0")
        .collect()
        == []
    )


def test_custom_templates_require_trigger_word(spark):
    custom_templates = [
        LicenseTemplate("LicenseRef-Tea", "Copying costs one cup of tea.")
    ]
    texts = ["So copying costs one cup of tea!"]
    assert scan_licenses(
        create_documents_df(spark, texts), custom_templates, cues=["copying"]
    ).first().licenses == ["LicenseRef-Tea"]
    with pytest.raises(ValueError, match="cues"):
        scan_licenses(create_documents_df(spark, texts), custom_templates)


def test_query_on_sample_data(spark, data_root):
    expected = [
        (
            doc_id,
            sorted(
                {template.license for template in TEMPLATES if template.text in text}
            ),
        )
        for doc_id, text in load_sample_texts(f"{data_root}/sf0.01").items()
    ]
    assert any(licenses for _, licenses in expected)
    assert_same_rows(
        queries.license_notices(spark, f"{data_root}/sf0.01").select(
            "doc_id", "licenses"
        ),
        expected,
    )


def test_skips_compression_for_trigger_words_in_ordinary_prose(monkeypatch):
    scanner = _LicenseScanner(TEMPLATES, TRIGGER_WORDS, 0.8)
    monkeypatch.setattr(
        _TemplateCompressor,
        "reduction",
        lambda *_: pytest.fail("a block was compressed"),
    )
    text = (
        b"The band released an album, which was distributed without permission. Seats are reserved. "
        * 500
    )
    assert list(scanner.notices(text)) == []


def test_block_pruning_does_not_change_results(monkeypatch):
    rng = random.Random(0)
    scanner = _LicenseScanner(TEMPLATES, TRIGGER_WORDS, 0.8)
    # Corrupt the notices so that many score near the similarity threshold.
    texts = [
        " ".join(
            rng.choices([word, "", f"{word} also"], [16, 3, 1])[0]
            for word in template.text.split()
        ).encode()
        for template in TEMPLATES * 3
    ]
    notices_with_pruning = [list(scanner.notices(text)) for text in texts]
    assert 0.2 < sum(map(bool, notices_with_pruning)) / len(texts) < 0.8
    monkeypatch.setattr(_TemplateCompressor, "best_similarity", lambda *_: 1.0)
    assert [list(scanner.notices(text)) for text in texts] == notices_with_pruning
