"""Language identification using unigram models that marginalize over subword segmentations.

Each language has its own probability distribution over the pieces of a fixed public vocabulary. The
likelihood of a word is the sum over all its segmentations, computed with the forward algorithm. The
probabilities are fitted by expectation-maximisation (EM) over the same lattice. See Kudo,
"Subword regularization", 2018.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from sondeline.llm.arrays import (
    Words,
    is_letter,
    concat_ranges,
    run_starts,
    slice_by_bytes,
    split_words,
)
from sondeline.llm.frames import (
    broadcast_if_small,
    prepare_for_udf,
    apply_text_kernel,
    to_valid_utf8,
    with_fields,
)
from sondeline.workspace import save_pass

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Probability mass that each language spreads uniformly over all pieces, so that text unseen in
# training does not favour any language.
_SMOOTHING = 0.01
_MAX_WORD_LENGTH = 128
_BATCH_BYTES = 4 << 20
_BATCH_SCORES = 65_536


class PieceTrie:
    """A trie over a byte-level vocabulary, for vectorized matching at many positions."""

    def __init__(self, pieces: Sequence[bytes]):
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = -1
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children))
            terminal_nodes.append(node)
        self.size = len(pieces)
        self.children = pd.Index(list(children))
        self.piece_at = np.full(len(children) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))


class Lattice:
    """A segmentation lattice for a batch of words, each prefixed with a space.

    Nodes are byte boundaries and edges are pieces. ``steps`` holds the edges in topological order,
    so a node's incoming edges precede its outgoing edges. No node appears twice within a step.
    """

    def __init__(self, trie: PieceTrie, words: Sequence[str]):
        data = np.frombuffer(f" {'\0 '.join(words)}\0".encode(), np.uint8)
        self.size = len(data)
        self.last = np.flatnonzero(data == 0)
        self.first = np.r_[0, self.last[:-1] + 1]
        self.word_of = np.repeat(np.arange(len(words)), self.last - self.first + 1)
        depths = (np.arange(self.size) - self.first[self.word_of]).astype(np.uint16)

        steps = {}
        starts = np.argsort(depths, kind="stable")
        nodes, length = np.full(self.size, -1), 0
        while len(starts):
            next_bytes = data[starts + length]
            nodes = trie.children.get_indexer(nodes << 8 | next_bytes)
            length = length + 1
            is_prefix = (nodes >= 0) & (next_bytes != 0)
            starts = starts[is_prefix]
            nodes = nodes[is_prefix]
            pieces = trie.piece_at[nodes]
            match_starts = starts[pieces >= 0]
            pieces = pieces[pieces >= 0]
            boundaries = run_starts(depths[match_starts])
            for start, piece in zip(
                np.split(match_starts, boundaries)[1:], np.split(pieces, boundaries)[1:]
            ):
                steps[depths[start[0]], length] = (start, start + length, piece)
        self.steps = [steps[key] for key in sorted(steps)]

    def forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each node's forward log probability, summed over paths, per input column."""
        shape = (self.size, *log_probabilities.shape[1:])
        log_alpha = np.full(shape, -np.inf, log_probabilities.dtype)
        log_alpha[self.first] = 0
        for start, end, piece in self.steps:
            incoming = log_alpha.take(start, 0) + log_probabilities.take(piece, 0)
            log_alpha[end] = np.logaddexp(log_alpha.take(end, 0), incoming)
        return log_alpha

    def expected_pieces(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts for one language, weighted by ``word_counts``."""
        log_alpha = self.forward(log_probabilities)
        log_beta = np.full(self.size, -np.inf)
        log_beta[self.last] = np.log(word_counts) - log_alpha[self.last]
        expected_counts = np.zeros(len(log_probabilities))
        for start, end, piece in reversed(self.steps):
            outgoing = log_beta[end] + log_probabilities[piece]
            log_beta[start] = np.logaddexp(log_beta[start], outgoing)
            np.add.at(expected_counts, piece, np.exp(log_alpha[start] + outgoing))
        return expected_counts


@dataclass(frozen=True)
class LanguageModels:
    """Unigram log probabilities, with one row per piece and one column per language."""

    languages: tuple[str, ...]
    trie: PieceTrie
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: Sequence[str]) -> np.ndarray:
        """Return a text-by-language log-likelihood matrix, scoring each distinct word once."""
        words = split_words(texts, is_letter)
        word_ids, chunks, chunk_word_ids = _deduplicate_words(words)
        batch_size = _BATCH_SCORES // len(self.languages)
        scores = np.zeros((len(chunks), len(self.languages)))
        for start in range(0, len(chunks), batch_size):
            lattice = Lattice(self.trie, chunks[start : start + batch_size])
            scores[start : start + batch_size] = lattice.forward(
                self.log_probabilities
            )[lattice.last]
        text_ids = words.owners()
        word_scores = (np.bincount(chunk_word_ids, column) for column in scores.T)
        return np.column_stack(
            [
                np.bincount(text_ids, lang_scores[word_ids], len(texts))
                for lang_scores in word_scores
            ]
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its posterior under a uniform prior."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        texts = texts.to_pylist()
        scores = self.log_likelihoods(texts)
        posterior = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.array(self.languages, object)[scores.argmax(1)]
        return np.where(has_letters, predictions, UNDETERMINED), posterior * has_letters


def train_language_models(
    labelled_df: DataFrame,
    pieces: Sequence[bytes],
    *,
    texts_per_language: int = 1000,
    iterations: int = 3,
    label: str = "lang",
    text: str = "text",
) -> LanguageModels:
    """Train one model per non-null ``label`` over the ``pieces`` of a byte-level vocabulary.

    Each model is trained on at most ``texts_per_language`` distinct texts, sampled by hash.
    Labels whose texts contain no letters are skipped.
    """
    texts_df = labelled_df.select(
        col(label).cast("string").alias("lang"), to_valid_utf8(text).alias("text")
    )
    texts_df = texts_df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    texts_df = texts_df.withColumn("digest", xxhash64("text"))
    # Sample the minimum digest per hash bucket to avoid shuffling a whole language to one task.
    bucket = pmod("digest", lit(texts_per_language))
    sample_keys_df = texts_df.groupBy("lang", bucket).agg(
        F.min("digest").alias("digest")
    )
    sample_keys_df = save_pass(sample_keys_df.select("lang", "digest"))
    language_rows = (
        sample_keys_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label} names more than {MAX_LANGUAGES} languages."
        )
    word_counts_df = (
        texts_df.join(
            broadcast_if_small(sample_keys_df), ["lang", "digest"], "left_semi"
        )
        .distinct()
        .repartition(labelled_df.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(_count_words, "lang string, word string, count long")
    )
    word_counts_df = save_pass(
        word_counts_df.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )

    languages = tuple(sorted(row.lang for row in language_rows))
    trie = PieceTrie(pieces)
    probabilities = np.full((trie.size, len(languages)), 1 / trie.size)
    models = LanguageModels(languages, trie, np.log(probabilities, dtype=np.float32))
    for _ in range(iterations if languages else 0):
        models = _run_em_step(models, prepare_for_udf(word_counts_df))
    return models


def identify_language(
    docs: DataFrame, models: LanguageModels, *, text: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its probability as ``score``.

    Texts are tokenized into lowercase runs of letters and are never truncated. Texts that are null
    or contain no letters get ``und`` with a score of 0, as do all texts if ``models`` has no
    languages. Ties are broken by language name. Duplicate rows get identical results. Existing
    columns are preserved unless they share a name with an output column, and empty input returns
    no rows.
    """
    schema_ddl = "lang_pred string, score double"
    return with_fields(
        prepare_for_udf(docs),
        apply_text_kernel(models.predict, schema_ddl, text, _BATCH_BYTES),
    )


def _deduplicate_words(words: Words) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Return each occurrence's word id, the distinct words' text chunks and each chunk's word id.

    A word is a single chunk unless it exceeds ``_MAX_WORD_LENGTH``, in which case it is split to
    bound the lattice depth.
    """
    word_ids, unique_hashes = pd.factorize(words.hashes)
    representatives = np.zeros(len(unique_hashes), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    chunks = words.spell(representatives)
    chunk_counts = -(
        (words.starts[representatives] - words.ends[representatives])
        // _MAX_WORD_LENGTH
    )
    chunk_word_ids = np.repeat(np.arange(len(unique_hashes)), chunk_counts)
    if len(chunk_word_ids) > len(unique_hashes):
        offsets = (
            concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _MAX_WORD_LENGTH
        )
        chunks = [
            chunks[i][start : start + _MAX_WORD_LENGTH]
            for i, start in zip(chunk_word_ids, offsets)
        ]
    return word_ids, chunks, chunk_word_ids


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for row_slice in slice_by_bytes(batch["text"], _BATCH_BYTES):
            texts = batch["text"][row_slice].to_pylist()
            word_ids, chunks, chunk_word_ids = _deduplicate_words(
                split_words(texts, is_letter)
            )
            labels = pa.repeat(language, len(chunks))
            counts = np.bincount(word_ids)[chunk_word_ids]
            chunks = pa.array(chunks, pa.string())
            yield pa.record_batch({"lang": labels, "word": chunks, "count": counts})


def _run_em_step(models: LanguageModels, word_counts_df: DataFrame) -> LanguageModels:
    """Run one EM iteration, collecting at most one row per piece and language to the driver."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(models.log_probabilities.shape)
        for language, batch in _split_by_language(batches):
            lang_idx = models.languages.index(language)
            lattice = Lattice(models.trie, batch["word"].to_pylist())
            log_probs = models.log_probabilities[:, lang_idx].astype(np.float64)
            expected_counts[:, lang_idx] += lattice.expected_pieces(
                log_probs, batch["count"].to_numpy()
            )
        flat_indices = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            {"cell": flat_indices, "uses": expected_counts.flat[flat_indices]}
        )

    totals_df = (
        word_counts_df.mapInArrow(compute_expected_counts, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
    )
    flat_indices, sums = (column.to_numpy() for column in totals_df.toArrow().columns)
    piece_counts = np.zeros(models.log_probabilities.shape)
    piece_counts.flat[flat_indices] = sums
    probabilities = (1 - _SMOOTHING) * piece_counts / piece_counts.sum(
        0
    ) + _SMOOTHING / models.trie.size
    return LanguageModels(
        models.languages, models.trie, np.log(probabilities).astype(np.float32)
    )
