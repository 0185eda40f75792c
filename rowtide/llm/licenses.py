"""License notice detection using conditional compression.

A passage that quotes a template compresses much better when that template is the compression dictionary. At each
cue (trigger word), a template is scored this way against a template-sized block, once per occurrence of the cue in
the template. The candidates that save the most bytes are then verified with a word-level diff against their blocks.

Most cues occur in ordinary prose. A block is pruned if it lacks too many words of every template for any alignment
to reach the similarity threshold, so pruning does not affect the results.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from rowtide.llm.corpus import Columns, map_batches, iter_text_slices, select_texts
from rowtide.llm.license_templates import (
    TRIGGER_WORDS,
    LICENSE_NAME_WORDS,
    NEGATIONS,
    TEMPLATES,
    LicenseTemplate,
)

_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_MAX_CANDIDATES = 10
_NOTICE_SCHEMA = (
    "struct<license: string, start: int, end: int, reduction: double, similarity: double, "
    "missing: array<string>, added: array<string>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: Sequence[str] = TRIGGER_WORDS,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return each document's ``doc_id``, its ``notices`` in text order, and their sorted, distinct ``licenses``.

    Each notice has its ``license``, zero-based ``start`` and ``end`` character offsets, the compression
    ``reduction`` relative to a verbatim copy, the word-level ``similarity``, and the words ``missing`` from or
    ``added`` to the template. Matching ignores case, punctuation and line breaks. Ties are broken by template
    order. Null and empty texts produce empty lists.
    """
    for template in templates:
        if set(cues).isdisjoint(_tokenize(template.text)):
            raise ValueError(
                f"a template of {template.license} has none of the cues, so it could never be found"
            )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        scanner = _LicenseScanner(templates, cues, min_similarity)
        for texts in iter_text_slices(batches):
            yield {
                "doc_id": texts.ids,
                "notices": [list(scanner.notices(text)) for text in texts],
            }

    notices_df = map_batches(
        select_texts(documents),
        scan_partition,
        f"doc_id long, notices array<{_NOTICE_SCHEMA}>",
    )
    return notices_df.selectExpr(
        "doc_id", "array_sort(array_distinct(notices.license)) AS licenses", "notices"
    )


def _normalise_text(text: str) -> str:
    return text.lower().replace("licenc", "licens")


def _tokenize(text: str) -> list[str]:
    return [_normalise_text(word).removesuffix(".0") for word in _WORD.findall(text)]


def _build_compressor(
    dictionary: zstandard.ZstdCompressionDict | None = None,
) -> zstandard.ZstdCompressor:
    """Build a compressor without entropy coding of literals, which would mask match savings on short blocks."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=4
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@dataclass(frozen=True)
class _Alignment:
    """Word-level diff between a template and the text's words from ``first`` to ``last``, inclusive."""

    first: int
    last: int
    shared: int
    missing: list[str]
    added: list[str]
    changes_meaning: bool

    @property
    def similarity(self) -> float:
        return 2 * self.shared / (2 * self.shared + len(self.missing) + len(self.added))

    @property
    def evidence(self) -> int:
        return self.shared - len(self.missing) - len(self.added)


class _TemplateCompressor:
    """Compressor that uses a license template as its dictionary."""

    def __init__(
        self,
        template: LicenseTemplate,
        cues: Sequence[str],
        base_compressor: zstandard.ZstdCompressor,
    ):
        self.license = template.license
        self.words = _tokenize(template.text)
        self._places = {
            cue: [index for index, word in enumerate(self.words) if word == cue]
            for cue in cues
        }
        dictionary = zstandard.ZstdCompressionDict(
            self._spelt(self.words), zstandard.DICT_TYPE_RAWCONTENT
        )
        self._plain = base_compressor
        self._primed = _build_compressor(dictionary)
        self._most_saved = max(self._saved(self.words), 1)

    def blocks(self, cue: str, cue_index: int, min_index: int) -> Iterator[slice]:
        """Yield padded candidate blocks, starting no earlier than ``min_index``, for the ``cue`` at ``cue_index``."""
        margin = len(self.words) // 4 + 3
        for offset in self._places[cue]:
            yield slice(
                max(cue_index - offset - margin, min_index),
                cue_index - offset + len(self.words) + margin,
            )

    def best_similarity(self, block: list[str]) -> float:
        """Return an upper bound on similarity, assuming the block's template words are contiguous and in order."""
        overlap = sum(map(set(block).__contains__, self.words))
        return 2 * overlap / (overlap + len(self.words))

    def reduction(self, block: list[str]) -> float:
        """Return the bytes saved on ``block`` as a fraction of the bytes saved on the template itself."""
        return self._saved(block) / self._most_saved

    def _saved(self, words: list[str]) -> int:
        encoded = self._spelt(words)
        return len(self._plain.compress(encoded)) - len(self._primed.compress(encoded))

    @staticmethod
    def _spelt(words: list[str]) -> bytes:
        return f" {' '.join(words)} ".encode()


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cues: Sequence[str],
        min_similarity: float,
    ):
        base_compressor = _build_compressor()
        self.dictionaries = [
            _TemplateCompressor(template, cues, base_compressor)
            for template in templates
        ]
        self.by_cue = {
            cue: [
                compressor
                for compressor in self.dictionaries
                if cue in compressor.words
            ]
            for cue in cues
        }
        self.min_similarity = min_similarity

    def notices(self, data: bytes) -> Iterator[dict]:
        """Yield the verified, non-overlapping license notices in a text."""
        text = data.decode(errors="replace")
        if not any(map(_normalise_text(text).__contains__, self.by_cue)):
            return
        words, spans, min_index = _tokenize(text), [], 0
        for index, word in enumerate(words):
            if (
                index >= min_index
                and word in self.by_cue
                and (best_match := self._best_at(words, index, min_index))
            ):
                alignment, reduction, compressor = best_match
                spans = spans or [match.span() for match in _WORD.finditer(text)]
                min_index = alignment.last + 1
                yield {
                    "license": compressor.license,
                    "start": spans[alignment.first][0],
                    "end": spans[alignment.last][1],
                    "reduction": reduction,
                    "similarity": alignment.similarity,
                    "missing": alignment.missing,
                    "added": alignment.added,
                }

    def _best_at(
        self, words: list[str], cue_index: int, min_index: int
    ) -> tuple[_Alignment, float, _TemplateCompressor] | None:
        blocks = {
            comp: list(comp.blocks(words[cue_index], cue_index, min_index))
            for comp in self.by_cue[words[cue_index]]
        }
        if all(
            comp.best_similarity(words[block]) < self.min_similarity
            for comp in blocks
            for block in blocks[comp]
        ):
            return None
        reductions = {
            comp: [comp.reduction(words[block]) for block in blocks[comp]]
            for comp in blocks
        }
        verified_matches = [
            (alignment, reduction, compressor)
            for compressor in sorted(blocks, key=lambda comp: -max(reductions[comp]))[
                :_MAX_CANDIDATES
            ]
            for block, reduction in zip(blocks[compressor], reductions[compressor])
            if (alignment := _align(compressor.words, words, block, cue_index))
            and alignment.similarity >= self.min_similarity
            and not alignment.changes_meaning
        ]
        return max(verified_matches, key=lambda match: match[0].evidence, default=None)


def _align(
    template: list[str], words: list[str], block: slice, cue_index: int
) -> _Alignment | None:
    """Align a template to the block's best-matching span around the cue. Return None if the cue is unmatched."""
    matches = SequenceMatcher(
        None, template, words[block], autojunk=False
    ).get_matching_blocks()
    pairs = [
        (match.a + offset, block.start + match.b + offset)
        for match in matches
        for offset in range(match.size)
    ]
    before = [pair for pair in pairs if pair[1] < cue_index]
    after = [pair for pair in pairs if pair[1] >= cue_index]
    if not after or after[0][1] != cue_index:
        return None
    template_indices, text_indices = zip(
        *_trim_sparse_tail([after[0], *before[::-1]])[:0:-1], *_trim_sparse_tail(after)
    )
    missing = sorted(set(range(len(template))).difference(template_indices))
    added = sorted(
        set(range(text_indices[0], text_indices[-1])).difference(text_indices)
    )
    is_negated = not {"not", "never"}.isdisjoint(
        words[max(text_indices[0] - template_indices[0] - 1, 0) : text_indices[0]]
    )
    has_significant_diff = any(
        _is_significant_word(template, i) for i in missing
    ) or any(_is_significant_word(words, i) for i in added)
    differences = [template[i] for i in missing], [words[i] for i in added]
    return _Alignment(
        text_indices[0],
        text_indices[-1],
        len(template_indices),
        *differences,
        is_negated or has_significant_diff,
    )


def _trim_sparse_tail(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Drop trailing matches that are too sparse for the number of words they span."""
    scores = [
        3 * count - abs(text_index - pairs[0][1])
        for count, (_, text_index) in enumerate(pairs)
    ]
    return pairs[: scores.index(max(scores)) + 1]


def _is_significant_word(words: list[str], index: int) -> bool:
    """Return whether a word is a negation, part of a license name, or a license version number."""
    word = words[index]
    is_version = (
        word[0].isdigit()
        and index > 0
        and words[index - 1] in {"version", "v", "by", *LICENSE_NAME_WORDS}
    )
    return is_version or word in NEGATIONS or word in LICENSE_NAME_WORDS
