"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is. So of all tokens ending at a given
byte, exactly one is compatible with the last token of the preceding prefix. Storing that *last token* for every
prefix encodes the text and all its prefixes at once. An entry never depends on later bytes, so appending is exact,
and an edit only invalidates nearby entries.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import accumulate
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from rowtide.llm.arrays import counts_to_offsets
from rowtide.llm.corpus import Columns, map_batches, map_texts, select_texts
from rowtide.llm.texts import TextBatch
from rowtide.llm.vocabularies import SPLIT_PATTERN

_PIECE_CACHE_SIZE = 2**18
_PAIR_CACHE_SIZE = 2**19
_SPLIT_BOUNDARY = regex.compile(rb"[!-~][ \t\r\n]")


def encode(
    documents: DataFrame, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and token ``ids``.

    ``tokens`` is the vocabulary in rank order. Merges are applied to each match of ``pattern`` independently.
    Null and empty texts produce no ids. Invalid UTF-8 is replaced with U+FFFD.
    """
    encoder = PrefixEncoder(tokens, pattern)

    def encode_slice(texts: TextBatch) -> Columns:
        encoded = [encoder.encode(text) for text in texts]
        return {
            "ids": pa.ListArray.from_arrays(
                counts_to_offsets([len(ids) for ids in encoded]),
                np.concatenate(encoded),
            )
        }

    return map_texts(
        select_texts(documents), encode_slice, "doc_id long, ids array<int>"
    )


def decode(encoded_df: DataFrame, tokens: Sequence[bytes]) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and ``decoded`` bytes, which are null if any id is null or unknown."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        token_bytes = pa.array([*tokens, None], pa.binary())
        for batch in filter(len, batches):
            ids = batch["ids"]
            clamped_ids = np.minimum(
                ids.flatten().fill_null(-1).to_numpy().view(np.uint32), len(tokens)
            )
            offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            pieces = pa.ListArray.from_arrays(
                offsets, token_bytes.take(clamped_ids), mask=ids.is_null()
            )
            yield {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "decoded": pc.binary_join(pieces, b""),
            }

    input_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return map_batches(
        input_df, decode_partition, "doc_id long, ids array<int>, decoded binary"
    )


def encode_editable(
    documents: DataFrame, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize like ``encode``, also returning the per-prefix ``last_tokens`` table required by ``apply_edits``."""
    insertions_df = select_texts(documents).selectExpr(
        "doc_id",
        "NULL AS last_tokens",
        "0 AS edit_start",
        "0 AS edit_end",
        "text AS replacement",
    )
    return apply_edits(insertions_df, tokens, pattern)


def apply_edits(
    edits_df: DataFrame, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Replace a byte range in each text and return the updated ``ids`` and ``last_tokens``.

    ``edits_df`` must have ``doc_id``, ``edit_start``, ``edit_end``, ``replacement`` and the current ``last_tokens``.
    A null start appends, a null end inserts and a null replacement deletes. The result is identical to encoding
    the edited text from scratch.
    """
    encoder = PrefixEncoder(tokens, pattern)

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tables = [
                encoder.edited(*(value.as_py() for value in row))
                for row in zip(*batch.columns[1:])
            ]
            yield {
                "doc_id": batch["doc_id"],
                "ids": list(map(encoder.ids, tables)),
                "last_tokens": tables,
            }

    input_df = edits_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(cast(last_tokens AS array<int>), array()) AS known",
        "greatest(least(edit_start, size(known)), 0) AS start",
        "greatest(edit_end, start) AS end",
        "coalesce(binary(replacement), X'') AS replacement",
    )
    return map_batches(
        input_df, edit_partition, "doc_id long, ids array<int>, last_tokens array<int>"
    )


class PrefixEncoder:
    """BPE encoder for single texts. Every byte must be a token, and every other token a merge of two earlier ones."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = list(tokens)
        self.splitter = regex.compile(pattern)
        self.lengths = [len(token) for token in tokens]
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        self._fits: dict[int, bool] = {}
        ranks = {token: rank for rank, token in enumerate(tokens) if len(token) == 1}
        if len(ranks) < 256:
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        for rank, token in enumerate(tokens):
            if len(token) > 1:
                splits = (
                    (ranks.get(token[:pos]), ranks.get(token[pos:]))
                    for pos in range(1, len(token))
                )
                pair = next(
                    (
                        pair
                        for pair in splits
                        if None not in pair and self._stay_apart(*pair)
                    ),
                    None,
                )
                if pair is None:
                    raise ValueError(
                        f"token {rank} is not the merge of two earlier tokens"
                    )
                self.halves[rank], self.merges[pair], ranks[token] = pair, rank, rank

    def encode(self, text: bytes) -> np.ndarray:
        """Encode a text as token ids."""
        pieces = self.splitter.findall(text.decode(errors="replace"), concurrent=False)
        return np.frombuffer(b"".join(map(self._packed_ids, pieces)), np.int32)

    def last_tokens(self, piece: bytes, prefix_table: Sequence[int] = ()) -> list[int]:
        """Compute the last token of each prefix of ``piece``, resuming after the entries in ``prefix_table``."""
        table = [*prefix_table, *[-1] * (len(piece) - len(prefix_table))]
        pair_cache = self._fits
        for end, (token, length) in self._automaton.iter(
            piece.decode("latin-1"), max(len(prefix_table) - self._longest, 0)
        ):
            if table[end] >= 0:
                continue
            if length <= end:
                pair_key = table[end - length] << 32 | token
                if (is_compatible := pair_cache.get(pair_key)) is None:
                    if len(pair_cache) >= _PAIR_CACHE_SIZE:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        pair_key >> 32, token
                    )
                if not is_compatible:
                    continue
            table[end] = token
        return table

    def ids(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a last-token table to recover the token ids."""
        ids, end = [], len(table) - 1
        while end >= 0:
            ids.append(table[end])
            end -= self.lengths[table[end]]
        return ids[::-1]

    def edited(
        self, table: Sequence[int], start: int, end: int, replacement: bytes
    ) -> list[int]:
        """Return the table after an edit, re-splitting only the span between the nearest enclosing split boundaries."""
        span_start = next(self._seams(table, range(start - 1, 0, -1)), 0)
        span_end = next(self._seams(table, range(end + 1, len(table))), len(table))
        span_table = self._rewritten(
            table[span_start:span_end],
            start - span_start,
            end - span_start,
            replacement,
        )
        return [*table[:span_start], *span_table, *table[span_end:]]

    def _seams(self, table: Sequence[int], positions: range) -> Iterator[int]:
        """Yield the safe split boundaries: positions where whitespace follows a visible ASCII character.

        The default pattern splits each side of such a boundary independently. Custom patterns have no such
        guarantee, so nothing is yielded for them.
        """
        if self.splitter.pattern == SPLIT_PATTERN:
            yield from (
                pos
                for pos in positions
                if _SPLIT_BOUNDARY.match(self._text(table[pos - 1 : pos + 1]))
            )

    def _text(self, table: Sequence[int]) -> bytes:
        return bytes(self.tokens[token][-1] for token in table)

    def _rewritten(
        self, table: Sequence[int], start: int, end: int, replacement: bytes
    ) -> list[int]:
        """Re-encode an edited span, reusing common-prefix entries for pieces that start where an old piece did."""
        old_text = self._text(table)
        old_pieces = self._pieces(old_text)
        new_pieces = self._pieces(old_text[:start] + replacement + old_text[end:])
        length_delta = sum(map(len, new_pieces.values())) - len(old_text)
        new_table = []
        for offset, piece in new_pieces.items():
            old_offset = offset if offset < start else offset - length_delta
            old_piece = old_pieces.get(old_offset, b"")
            mismatches = (
                index
                for index, (old, new) in enumerate(zip(old_piece, piece))
                if old != new
            )
            prefix_table = table[
                old_offset : old_offset
                + next(mismatches, min(len(old_piece), len(piece)))
            ]
            new_table += (
                prefix_table
                if len(prefix_table) == len(piece)
                else self.last_tokens(piece, prefix_table)
            )
        return new_table

    def _pieces(self, text: bytes) -> dict[int, bytes]:
        pieces = [
            piece.encode()
            for piece in self.splitter.findall(text.decode(errors="replace"))
        ]
        return dict(zip(accumulate(map(len, pieces), initial=0), pieces))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as that same pair.

        Undoes their merges in reverse rank order. No pair of subtokens adjacent across the boundary may have a
        merge that precedes the one that consumed either of them. On equal rank, the leftmost merge applies first.
        """
        rank_limit = no_merge_rank = len(self.tokens)
        while self.merges.get((left, right), no_merge_rank) >= rank_limit:
            if left in self.halves and (left > right or right not in self.halves):
                rank_limit, left = left, self.halves[left][1]
            elif right in self.halves:
                rank_limit = right + 1
                right = self.halves[right][0]
            else:
                return True
        return False

    @cached_property
    def _longest(self) -> int:
        return max(self.lengths)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for rank, token in enumerate(self.tokens):
            automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _packed_ids(self):
        @lru_cache(_PIECE_CACHE_SIZE)
        def encode_piece(piece: str) -> bytes:
            ids = self.ids(self.last_tokens(piece.encode()))
            return pack(f"{len(ids)}i", *ids)

        return encode_piece
