"""Per-text statistics used by quality rules and heuristic labellers."""

import numpy as np

from rowtide.llm.arrays import segment_sums
from rowtide.llm.texts import (
    CONTINUATION,
    NUM_BYTE_CLASSES,
    STOP,
    SYMBOL,
    UPPER,
    TextBatch,
    WordBatch,
)

STATISTICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of eight that occur twice or more, the first occurrence included",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines that end in a full stop, question mark or exclamation mark",
    "n_letters": "ASCII letters, and all characters beyond ASCII",
    "n_capitals": "letters from A to Z",
    "n_sentences": "words that end in a full stop, question mark or exclamation mark",
    "n_marked_words": "words that end in a symbol or begin with neither a letter nor a digit",
    "n_recurring_pairs": "pairs of neighbouring words that occur twice or more",
    "top_word_count": "occurrences of the most frequent word",
}
STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)


def compute_statistics(texts: TextBatch, words: WordBatch) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. All values are zero for a text with no words."""
    byte_bounds = words.offsets[words.bounds]
    first_classes, last_classes = np.divmod(words.shapes, NUM_BYTE_CLASSES)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, words.text_index, words.occurrences[1])
    n_lines, n_dup_lines, n_closed_lines = np.array(
        [_count_lines(text) for text in texts], np.int64
    ).T
    return {
        "n_words": words.per_text,
        "word_chars": segment_sums(words.kinds != CONTINUATION, byte_bounds),
        "n_symbols": segment_sums(words.kinds == SYMBOL, byte_bounds),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": segment_sums(words.repeated, words.bounds),
        "n_lines": n_lines,
        "n_closed_lines": n_closed_lines,
        "n_letters": segment_sums(words.kinds <= UPPER, byte_bounds),
        "n_capitals": segment_sums(words.kinds == UPPER, byte_bounds),
        "n_sentences": segment_sums(last_classes == STOP, words.bounds),
        "n_marked_words": segment_sums(
            (last_classes == SYMBOL) | (first_classes == STOP), words.bounds
        ),
        "n_recurring_pairs": segment_sums(words.occurrences[2] > 1, words.bounds),
        "top_word_count": top_word_count,
    }


def _count_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.rstrip()[-1] in b".!?" for line in lines),
    )
