"""Tokenizers loaded from vocabulary files. Each file is read on the driver and serialized with the tasks."""

import base64
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from rowtide.llm.arrays import counts_to_offsets

# The pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_WHITESPACE_RUN = 2**14
# A split boundary lies between a visible ASCII character and a space. SPLIT_PATTERN never matches or looks across one.
_BETWEEN_SPLIT_BOUNDARIES = re.compile(r"(?<=[!-~]) .*[!-~](?= )", re.DOTALL)

Encode = Callable[[str], np.ndarray]


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> list[bytes]:
    """Read the tokens of a ``.tiktoken`` file, ordered by rank."""
    entries = sorted(
        (int(rank), token)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    )
    if [rank for rank, _ in entries] != list(range(len(entries))):
        raise ValueError(f"the ranks in {path} have gaps or repeats")
    return [base64.b64decode(token) for _, token in entries]


class Tokenizer:
    """Wraps a ``tokenizers`` JSON file or a SentencePiece model. Special tokens in the input are encoded as plain text.

    ``version`` combines the file name and a content hash. Plain byte-level BPE uses tiktoken, which produces the
    same ids several times faster.
    """

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self._is_json = path.endswith(".json")
        self._byte_tokens = (
            _byte_level_tokens(json.loads(self._content)) if self._is_json else None
        )
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(self._content).hexdigest()[:12]}"
        )

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids, replacing invalid bytes with U+FFFD."""
        decoded = text.decode(errors="replace")
        return (
            self._merged(decoded)
            if self._suits_tiktoken(decoded)
            else self._general(decoded)
        )

    def encode_all(self, texts: Iterable[bytes]) -> list[np.ndarray]:
        """Encode a batch with the same results as ``encode``. Byte-level BPE deduplicates words before merging."""
        head_tail_ids, middles = [], []
        for decoded in (text.decode(errors="replace") for text in texts):
            if not self._suits_tiktoken(decoded):
                head_ids, middle, tail = self._general(decoded), "", ""
            elif match := _BETWEEN_SPLIT_BOUNDARIES.search(decoded):
                head_ids, middle, tail = (
                    self._merged(decoded[: match.start()]),
                    match[0],
                    decoded[match.end() :],
                )
            else:
                head_ids, middle, tail = self._merged(decoded), "", ""
            head_tail_ids.append(
                (head_ids, self._merged(tail) if tail else head_ids[:0])
            )
            middles.append(middle.encode())
        if not any(middles):
            return [head_ids for head_ids, _ in head_tail_ids]
        return [
            np.concatenate([head_ids, ids, tail_ids])
            for (head_ids, tail_ids), ids in zip(
                head_tail_ids, self._word_by_word(middles)
            )
        ]

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id. Only supported for byte-level vocabularies."""
        if self._byte_tokens is None:
            raise ValueError(f"{self.version} is not a plain byte-level BPE")
        return self._byte_tokens

    def _suits_tiktoken(self, text: str) -> bool:
        """Check whether tiktoken can encode ``text``. Its regex overflows the stack on very long whitespace runs."""
        chunks = (
            text[start : start + _LONG_WHITESPACE_RUN]
            for start in range(
                0, len(text) - _LONG_WHITESPACE_RUN, _LONG_WHITESPACE_RUN
            )
        )
        return self._byte_tokens is not None and not any(map(str.isspace, chunks))

    def _merged(self, text: str) -> np.ndarray:
        return self._fast.encode_to_numpy(text, disallowed_special=())

    def _word_by_word(self, texts: list[bytes]) -> list[np.ndarray]:
        """Encode texts that start and end on split boundaries, tokenizing each distinct word once.

        The words also start and end on split boundaries, so they can be concatenated in any order.
        """
        data = np.frombuffer(b"".join(texts), np.uint8)
        boundaries = (
            np.flatnonzero(
                (data[1:] == ord(" "))
                & (data[:-1] >= ord("!"))
                & (data[:-1] <= ord("~"))
            )
            + 1
        )
        word_offsets = np.concatenate([[0], boundaries, [len(data)]])
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        _, dict_offsets, dict_data = words.dictionary.buffers()
        dict_offsets = np.frombuffer(dict_offsets, np.int64, len(words.dictionary) + 1)
        ids = self._merged(dict_data[: dict_offsets[-1]].to_pybytes().decode())
        ids_by_unique_word = pa.LargeListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self._sizes[ids]), dict_offsets), ids
        )
        ids_by_word = ids_by_unique_word.take(words.indices)
        first_word_indices = np.searchsorted(
            word_offsets, counts_to_offsets([len(text) for text in texts])[1:-1]
        )
        return np.split(
            ids_by_word.values.to_numpy(),
            ids_by_word.offsets.to_numpy()[first_word_indices],
        )

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.fromiter(map(len, self._byte_tokens), np.int32)

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self._byte_tokens)}
        return tiktoken.Encoding(
            self.version,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Encode:
        if not self._is_json:
            model = sentencepiece.SentencePieceProcessor(model_proto=self._content)
            return lambda text: np.array(model.encode(text), np.uint32)
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_sizes", "_fast", "_general")
        }


def _byte_level_tokens(config: dict) -> list[bytes] | None:
    """Return the token bytes by id for a plain byte-level BPE (default pattern, merges in id order), otherwise None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if not (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("BPE", "ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and config.get("normalizer") is None
        and all(token["special"] for token in config.get("added_tokens", []))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    ):
        return None
    merged_tokens = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    tokens = sorted(model["vocab"], key=model["vocab"].get)[: 256 + len(merged_tokens)]
    if tokens[256:] != merged_tokens:
        return None
    # Byte-level vocabularies store visible bytes as themselves and remap the rest to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(remapped_bytes)}
    return [token.translate(byte_decoder).encode("latin-1") for token in tokens]
