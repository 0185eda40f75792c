"""Small test corpora. All text, including the low-quality samples, is synthetic."""

import random

import pyarrow.parquet as pq

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMN_NAMES = "row count place kept score spans start size ids bytes shard stratum fingerprint lookup_doc_id".split()
_SYLLABLES = "ba ko ri tu men sal dor vi ne pla os ür é gan li".split()
_FUNCTION_WORDS = "the of and to in is a it".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "Two WORDS",
    "ÉCOLE École école no break \x1c \x00 \U0001f600 漢字かな",
    "a" * 3000,
    "ab " * 700,
    "line\nline\n\n \nline \nline\r\n<b>#1 & 100% | $5*</b>",
    "it's  they'll   <|endoftext|> 12345\n\n\nend ",
]


def prose(seed, n_words=150):
    """Generate sentences and paragraphs of synthetic words."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for _ in range(n_words):
        content_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else content_word
        (separator,) = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def junk(seed):
    """Generate one of five kinds of low-quality text that is unsuitable for training."""
    words = prose(seed).split()
    return [
        " ".join(f"{word}$$$" for word in words),
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(words[:3] * 50),
        "\n".join([" ".join(words[:15]) + "."] * 12),
    ][seed % 5]


def create_documents_df(spark, texts, lang="en", partitions=3):
    """Create a documents DataFrame from a list of texts or a dict of texts keyed by id."""
    texts = texts if isinstance(texts, dict) else dict(enumerate(texts))
    rows = [
        (doc_id, text, lang, "web", None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    return spark.createDataFrame(rows, SCHEMA).coalesce(partitions)


def load_sample_texts(data_dir):
    """Load the texts of a sample documents table, keyed by id."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
