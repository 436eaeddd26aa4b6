"""Load public, pretrained tokenizer vocabularies from caller-supplied files."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from sondeline.llm.arrays import sizes_to_offsets, concat_ranges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
ENGLISH = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that these vocabularies apply before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def read_pieces(path: str) -> tuple[bytes, ...]:
    """Read a tiktoken file's pieces in rank order. Bare filenames resolve in ``$TOKENIZER_DIR``."""
    file = (
        Path(path)
        if os.path.dirname(path)
        else Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
    )
    entries = sorted(
        map(bytes.split, file.read_bytes().splitlines()), key=lambda e: int(e[1])
    )
    return tuple(base64.b64decode(piece) for piece, _ in entries)


def common_words(path: str = ENGLISH, count: int = 3000) -> list[str]:
    """Return the first (most frequent) ``count`` whole lowercase words in a rank file."""
    words = (
        piece[1:]
        for piece in read_pieces(path)
        if piece.startswith(b" ") and len(piece) > 3
    )
    return [word.decode() for word in words if word.isalpha() and word.islower()][
        :count
    ]


@dataclass(frozen=True)
class Tokenizer:
    """Byte-level BPE tokenizer. Serialized with tasks, so executors do not need the rank file."""

    pieces: tuple[bytes, ...]

    @classmethod
    def load(cls, path: str = MULTILINGUAL) -> Tokenizer:
        """Read the rank file at ``path``."""
        return cls(read_pieces(path))

    @property
    def end_of_text(self) -> int:
        """The end-of-text token id, which is the first id after the vocabulary."""
        return len(self.pieces)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The tiktoken encoder for individual strings."""
        ranks = {piece: rank for rank, piece in enumerate(self.pieces)}
        return tiktoken.Encoding(
            "corpus", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text."""
        word_ids, text_offsets, _, _, token_counts = self._by_word(texts)
        return np.diff(sizes_to_offsets(token_counts[word_ids])[text_offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_of_text`` to each text."""
        word_ids, text_offsets, tokens, token_starts, token_counts = self._by_word(
            texts
        )
        text_offsets = sizes_to_offsets(token_counts[word_ids])[text_offsets]
        tokens = tokens[concat_ranges(token_starts[word_ids], token_counts[word_ids])]
        return np.insert(
            tokens, text_offsets[1:], self.end_of_text
        ), text_offsets + np.arange(len(text_offsets))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Encode each distinct word once, which is several times faster and gives the same ids."""
        words, text_offsets = _split_at_word_starts(texts)
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary
        data, offsets = _get_string_buffers(unique_words)
        lengths = np.diff(offsets)

        # Encode all words that start at a safe boundary in one call, then split by byte length.
        is_safe = lengths > 1
        is_safe[is_safe] = _is_word_start(data, offsets[:-1][is_safe])
        inputs = [
            "".join(unique_words.filter(is_safe).to_pylist()),
            *unique_words.filter(~is_safe).to_pylist(),
        ]
        tokens = np.concatenate(
            [self.encoding.encode_to_numpy(text) for text in inputs]
        )
        order = np.argsort(~is_safe, kind="stable")
        piece_lengths = np.fromiter(map(len, self.pieces), np.int32)
        token_offsets = np.searchsorted(
            sizes_to_offsets(piece_lengths[tokens]), sizes_to_offsets(lengths[order])
        )
        token_starts, token_counts = np.empty((2, len(unique_words)), np.int32)
        token_starts[order], token_counts[order] = token_offsets[:-1], np.diff(
            token_offsets
        )
        return (
            dict_encoded.indices.to_numpy(),
            text_offsets,
            tokens.view(np.int32),
            token_starts,
            token_counts,
        )


def _get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and byte offsets of an Arrow string array."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    data = pa.concat_arrays([texts]).buffers()[2]
    return np.frombuffer(data or b"", np.uint8)[: offsets[-1]], offsets


def _is_word_start(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag positions where a space precedes a visible character. No token spans such a boundary."""
    is_visible = np.ones(256, bool)
    is_visible[_WHITESPACE_LEAD_BYTES] = False
    return (data[positions] == 0x20) & is_visible[data[positions + 1]]


def _split_at_word_starts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = _get_string_buffers(texts)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = _is_word_start(data, spaces)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)
