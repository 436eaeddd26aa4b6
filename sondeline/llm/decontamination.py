"""Detect benchmark contamination in documents with approximate word-level matching.

A match allows up to ``k`` word edits. If an item is split into ``k + 1`` pieces, at least one must
occur exactly (pigeonhole principle), so searching only around exact hits misses nothing. Candidates
are verified with the bit-parallel edit distance of Myers, "A fast bit-vector algorithm for
approximate string matching", 1999. The documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from sondeline.llm.arrays import (
    HASH_MULTIPLIER,
    Words,
    is_letter,
    concat_ranges,
    split_words,
)
from sondeline.llm.frames import (
    prepare_for_udf,
    apply_text_kernel,
    to_valid_utf8,
    with_fields,
)
from sondeline.workspace import save_pass

_MATCHES_SCHEMA = (
    "matches array<struct<item_id: long, distance: int, start: int, end: int>>"
)

# Longer pieces are indexed by a prefix of this many words, which still finds every exact match.
_KEY_WORDS = 6
_FILTER_BITS = 22


def find_best_alignment(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a span of ``text`` and its earliest end."""
    masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    # Bit i marks a positive or negative vertical delta from row i to i + 1 of the current column.
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = masks.get(symbol, 0)
        diagonal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diagonal | v_pos)
        h_neg = v_pos & diagonal
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diagonal | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diagonal & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _split_alphanumeric_words(texts: Sequence[str]) -> Words:
    return split_words(
        texts, lambda character: is_letter(character) or character.isnumeric()
    )


def _hash_ngrams(words: Words, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with the hashes of the n-grams starting at each word."""
    hashes = words.hashes
    for length in range(1, max_length + 1):
        yield length, hashes
        hashes = hashes[:-1] * HASH_MULTIPLIER + words.hashes[length:]


class _PieceIndex:
    """An index of benchmark item pieces, sorted by hash."""

    def __init__(self, items: Sequence[tuple], error_rate: float, min_words: int):
        words = _split_alphanumeric_words([text for _, text in items])
        self.item_ids = [item_id for item_id, _ in items]
        self.words = words.hashes
        self.bounds = words.bounds
        self.sizes = np.diff(words.bounds)
        self.budgets = np.floor(self.sizes * error_rate + 1e-9).astype(np.int64)

        piece_counts = np.where(self.sizes >= min_words, self.budgets + 1, 0)
        item_index = np.repeat(np.arange(len(items)), piece_counts)
        piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        offsets, ends = (
            (piece_index + step) * self.sizes[item_index] // piece_counts[item_index]
            for step in (0, 1)
        )
        lengths = np.minimum(ends - offsets, _KEY_WORDS)
        keys = np.zeros(len(item_index), np.uint64)
        for length, hashes in _hash_ngrams(words, _KEY_WORDS):
            keys[lengths == length] = hashes[
                (words.bounds[item_index] + offsets)[lengths == length]
            ]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = item_index[order]
        self.offsets = offsets[order]
        self.lengths = set(lengths.tolist())

    def search(self, texts: pa.Array) -> list[list]:
        """Return the best match of each item in each text."""
        words = _split_alphanumeric_words(texts.to_pylist())
        best_matches = {}
        for doc_index, item, start, end in self._windows(words):
            pattern = self.words[self.bounds[item] : self.bounds[item + 1]].tolist()
            window = words.hashes[start:end].tolist()
            distance, match_end = find_best_alignment(pattern, window)
            if (
                distance
                < best_matches.get((doc_index, item), [self.budgets[item] + 1])[0]
            ):
                _, match_length = find_best_alignment(
                    pattern[::-1], window[:match_end][::-1]
                )
                span = (
                    words.starts[start + match_end - match_length],
                    words.ends[start + match_end - 1],
                )
                best_matches[doc_index, item] = (
                    distance,
                    *(int(offset - words.origins[doc_index]) for offset in span),
                )
        matches = [[] for _ in range(len(texts))]
        for (doc_index, item), match in best_matches.items():
            matches[doc_index].append((self.item_ids[item], *match))
        return [matches]

    def _hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and piece index of each exact hit."""
        hash_filter = np.zeros(1 << _FILTER_BITS, bool)
        hash_filter[self.keys >> 64 - _FILTER_BITS] = True
        positions = [np.zeros(0, np.int64)]
        pieces = [np.zeros(0, np.int64)]
        for length, hashes in _hash_ngrams(words, max(self.lengths, default=0)):
            if length in self.lengths:
                candidates = np.flatnonzero(hash_filter[hashes >> 64 - _FILTER_BITS])
                first_hits = np.searchsorted(self.keys, hashes[candidates])
                hit_counts = (
                    np.searchsorted(self.keys, hashes[candidates], "right") - first_hits
                )
                positions.append(np.repeat(candidates, hit_counts))
                pieces.append(concat_ranges(first_hits, hit_counts))
        return np.concatenate(positions), np.concatenate(pieces)

    def _windows(self, words: Words) -> list[list[int]]:
        """Return the document, item and word range around each hit, merging overlapping ranges."""
        positions, pieces = self._hits(words)
        doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
        items = self.items[pieces]
        aligned_starts = positions - self.offsets[pieces]
        max_edits = self.budgets[items]
        starts = np.maximum(aligned_starts - max_edits, words.bounds[doc_indices])
        ends = np.minimum(
            aligned_starts + self.sizes[items] + max_edits,
            words.bounds[doc_indices + 1],
        )
        windows = np.column_stack([doc_indices, items, starts, ends])[
            np.lexsort((ends, starts, items))
        ]
        is_new_window = np.ones(len(windows), bool)
        is_new_window[1:] = (windows[1:, 1] != windows[:-1, 1]) | (
            windows[1:, 2] >= windows[:-1, 3]
        )
        return np.column_stack(
            [windows[is_new_window, :3], windows[np.roll(is_new_window, -1), 3]]
        ).tolist()


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.2,
    min_words: int = 8,
    index_characters: int = 16_000_000,
    text: str = "text",
) -> DataFrame:
    """Add ``matches`` and ``contaminated``, given a ``benchmark`` of ``item_id`` and ``text``.

    Words are alphanumeric runs, compared case-insensitively. An item of ``m`` words matches if its
    word-level Levenshtein distance to a span of the document is at most ``floor(m * error_rate)``.
    Items shorter than ``min_words`` words are ignored because they can occur by chance.
    ``matches`` holds each matching item's ``item_id``, minimum ``distance``, and the ``start`` and
    ``end`` of the earliest span at that distance, as code point offsets.

    Tasks receive the benchmark in batches of about ``index_characters``; a larger one takes several
    passes over the documents. Texts are never truncated. Null and empty texts match nothing.
    Benchmark items are deduplicated, but documents are not. Input columns are preserved unless an
    added column has the same name. Empty ``docs`` give no rows; an empty benchmark gives no matches.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError("The error rate must lie in [0, 1), and an item needs a word.")
    items = benchmark.select(
        col("item_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    total_characters = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_passes = -(-total_characters // index_characters)

    docs = prepare_for_udf(docs)
    for pass_index in range(num_passes):
        batch = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_passes)) == pass_index
        )
        index = _PieceIndex(batch.distinct().collect(), error_rate, min_words)
        matches = apply_text_kernel(index.search, _MATCHES_SCHEMA, text)["matches"]
        if pass_index:
            docs = save_pass(docs)
            matches = concat("matches", matches)
        docs = with_fields(docs, struct(sort_array(matches).alias("matches")))
    return docs.withColumn("contaminated", size("matches") > 0)
