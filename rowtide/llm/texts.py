"""Array-backed batches of complete texts and their words, for use within a task."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from rowtide.llm.arrays import factorize, coverage_mask, counts_to_offsets

# Byte classes. A non-ASCII character is treated as a lowercase letter followed by continuation bytes.
LOWER, UPPER, DIGIT, STOP, PAUSE, SYMBOL, OTHER, CONTINUATION = range(8)
NUM_BYTE_CLASSES = 8
_BYTES_BY_CLASS = {
    LOWER: bytes([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]),
    UPPER: bytes(range(ord("A"), ord("Z") + 1)),
    DIGIT: b"0123456789",
    STOP: b".!?",
    PAUSE: b",;:",
    SYMBOL: b"#*$%&|<>",
    CONTINUATION: bytes(range(0x80, 0xC0)),
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for byte_class, members in _BYTES_BY_CLASS.items()
            if byte in members
        ),
        OTHER,
    )
    for byte in range(256)
)
NUM_SHAPES = 4 * NUM_BYTE_CLASSES
REPEAT_WORDS = 8


class TextBatch:
    """Wraps the non-null binary column ``text`` of ``rows``. Text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, rows: pa.RecordBatch):
        column = rows["text"].cast(pa.large_binary())
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        self.rows = rows
        self.data = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        self.offsets = offsets - offsets[0]
        self.lengths = np.diff(offsets)

    def __len__(self) -> int:
        return len(self.rows)

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def ids(self) -> np.ndarray:
        """The ``doc_id`` of each text."""
        return self.rows["doc_id"].to_numpy()


class WordBatch:
    """The words of a batch, split on ASCII whitespace. Text i contains words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: TextBatch):
        is_word_byte = (texts.data != 32) & (texts.data - np.uint8(9) > 4)
        continues_word = np.concatenate(
            [[False], is_word_byte[1:] & is_word_byte[:-1], [False]]
        )[: len(is_word_byte) + 1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        self.data = texts.data.tobytes().translate(None, b" \t\n\v\f\r")
        self.offsets = counts_to_offsets(self.lengths)
        self.bounds = np.searchsorted(starts, texts.offsets)
        self.per_text = np.diff(self.bounds)
        self.text_index = np.repeat(np.arange(len(texts)), self.per_text)

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def kinds(self) -> np.ndarray:
        """The byte class of each byte in ``data``."""
        return np.frombuffer(self.data.translate(_BYTE_CLASS_TABLE), np.uint8)

    @cached_property
    def shapes(self) -> np.ndarray:
        """The shape id of each word, which encodes the classes of its first and last bytes.

        Ids are less than ``NUM_SHAPES``. An id modulo ``NUM_BYTE_CLASSES`` is the class of the last byte.
        """
        first_classes = np.minimum(self.kinds[self.offsets[:-1]], STOP).astype(np.int64)
        return first_classes * NUM_BYTE_CLASSES + self.kinds[self.offsets[1:] - 1]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        unique_words = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            self._encoded.indices.to_numpy()
        ]

    @cached_property
    def occurrences(self) -> dict[int, np.ndarray]:
        """The within-text frequency of the n-gram starting at each word, keyed by n (1, 2, 4 and 8).

        Each n-gram is encoded from the codes of its two halves, so the counts are exact. An n-gram that extends
        past the end of its text has a count of 1.
        """
        n_words = len(self)
        codes = factorize(self.text_index * n_words + self._encoded.indices.to_numpy())
        counts = {1: np.bincount(codes)[codes]}
        for half_width in (1, 2, 4):
            is_repeated = counts[half_width] > 1
            same_text = self.text_index[:-half_width] == self.text_index[half_width:]
            starts = np.flatnonzero(
                is_repeated[:-half_width] & is_repeated[half_width:] & same_text
            )
            codes[starts] = ngram_codes = factorize(
                codes[starts] * n_words + codes[starts + half_width]
            )
            counts[2 * half_width] = np.ones(n_words, np.int64)
            counts[2 * half_width][starts] = np.bincount(ngram_codes)[ngram_codes]
        return counts

    @cached_property
    def repeated(self) -> np.ndarray:
        """A mask of the words covered by an 8-gram that occurs more than once in the same text."""
        starts = np.flatnonzero(self.occurrences[REPEAT_WORDS] > 1)
        return coverage_mask(starts, starts + REPEAT_WORDS, len(self))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
