"""Vectorised NumPy helpers for processing batches of texts within a task."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier for polynomial hashes modulo 2**64, and its inverse.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))

# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
ROW_BYTES = 256

_BATCH_WORDS = 8192

# Kana and Han characters. They are written without spaces, so each counts as a word.
_CJK_RANGE = (0x3040, 0x9FFF)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split ``texts`` into contiguous slices of at most ``max_bytes`` bytes plus one text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    split_points = (np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1).tolist()
    return (
        slice(start, stop) for start, stop in pairwise([0, *split_points, len(texts)])
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair into one array."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def map_characters(
    text: str, encode_char: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each character through ``encode_char``, calling it once per distinct character."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    distinct_codes = [
        *range(128),
        *np.flatnonzero(np.bincount(codes[codes > 127])).tolist(),
    ]
    lookup = np.zeros(distinct_codes[-1] + 1, dtype)
    lookup[distinct_codes] = [encode_char(chr(code)) for code in distinct_codes]
    return lookup[codes]


def is_letter(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


@dataclass(frozen=True)
class Words:
    """The lower-cased words of several texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    codes: np.ndarray  # code points of all texts, with 0 for non-word characters
    origins: np.ndarray  # start offset of each text in ``codes``
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def spell(self, indices: np.ndarray) -> list[str]:
        """Decode the selected words to strings."""
        sizes = self.ends[indices] - self.starts[indices] + 1
        codes = self.codes[concat_ranges(self.starts[indices], sizes)]
        codes[np.cumsum(sizes) - 1] = 0
        return codes.tobytes().decode("utf-32-le").split("\0")[:-1]


def split_words(texts: Sequence[str], is_word_char: Callable[[str], bool]) -> Words:
    """Tokenise texts into runs of characters matching ``is_word_char``, case-folded and hashed."""

    def fold_case(character: str) -> int:
        return (
            ord(character.lower()[0].replace("ς", "σ"))
            if is_word_char(character)
            else 0
        )

    codes = map_characters("\n".join(["", *texts, ""]), fold_case, np.uint32)
    text_offsets = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    in_word = codes != 0
    is_joinable = in_word & ((codes < _CJK_RANGE[0]) | (codes > _CJK_RANGE[1]))
    is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
    starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
    ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
    hashes = _hash_words(codes, starts, ends)
    return Words(
        codes, text_offsets, starts, ends, hashes, np.searchsorted(starts, text_offsets)
    )


def _hash_words(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute polynomial word hashes in batches to limit memory use (eight bytes per character)."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _BATCH_WORDS):
        batch = slice(batch_start, batch_start + _BATCH_WORDS)
        batch_codes = codes[starts[batch_start] : ends[batch][-1]]
        offsets = starts[batch] - starts[batch_start]
        terms = np.cumprod(np.broadcast_to(HASH_MULTIPLIER, len(batch_codes)))
        terms *= batch_codes
        inverse_powers = np.cumprod(
            np.broadcast_to(_HASH_MULTIPLIER_INVERSE, len(batch_codes))
        )[offsets]
        hashes[batch] = mix(np.add.reduceat(terms, offsets) * inverse_powers)
    return hashes
