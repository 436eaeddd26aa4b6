"""Score documents by the cross-entropy difference between target and background language models.

See Moore and Lewis, "Intelligent selection of language model training data", 2010. Both models use
the same public subword vocabulary, n-gram order and smoothing method. The smoothing strength is
scaled to the size of each corpus so that the larger one is not favoured.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, log2, shiftright

from sondeline.llm.arrays import ROW_BYTES, run_starts, slice_by_bytes
from sondeline.llm.frames import prepare_for_udf, to_valid_utf8
from sondeline.llm.vocabulary import Tokenizer
from sondeline.operators.groups import skew_safe_join
from sondeline.workspace import save_pass

# Bits per token in an n-gram packed into one integer. The predicted token is in the lowest bits.
_BITS = 16
_BATCH_BYTES = ROW_BYTES << _BITS - 1

# Losses are summed as fixed-point integers so that scores do not depend on row order.
_FIXED_POINT_SCALE = 1 << 24


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    tokenizer: Tokenizer,
    *,
    order: int = 2,
    prior: float = 50.0,
    broadcast_grams: int = 2_000_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``n_tokens``, ``target_bits``, ``background_bits`` and ``score`` for each ``key``.

    The bits columns are mean losses per token, and ``score`` is target minus background, so lower
    means closer to the target. The target model is trained on the documents where ``is_target`` is
    true, and the background model on all documents. Each order is smoothed towards the next lower
    one with ``prior`` pseudo-counts. Each token is scored with leave-one-out counts.

    N-grams that make up at least ``1 / broadcast_grams`` of the corpus are broadcast, so there are
    at most ``broadcast_grams`` of them. The rest are joined by key and are too rare to cause skew.

    Texts are scored without truncation, including the end-of-text token; a null or empty text is
    that token alone. Without target documents the target model is uniform. Identical texts tie
    exactly. Rows with the same key, including a null key, are scored together as one document.
    Other columns are ignored, and an empty input returns no rows.
    """
    if not (1 <= order <= 3 and prior > 0 and tokenizer.end_of_text < 1 << _BITS):
        raise ValueError(
            "Use an order from 1 to 3, a positive prior and under 65,536 tokens."
        )
    texts = prepare_for_udf(
        docs.select(
            col(key).cast("long").alias("id"),
            to_valid_utf8(text).alias("text"),
            coalesce(is_target, lit(False)).alias("is_target"),
        )
    )
    counts = texts.mapInArrow(
        lambda batches: _count(batches, tokenizer, order),
        "gram long, target long, background long",
    )
    counts = save_pass(_sum_counts_by_ngram(counts, col("gram")))
    sizes = counts.agg(F.sum("target"), F.sum("background")).first()
    target_size, background_size = (size or 1 for size in sizes)
    priors = {"target": prior, "background": prior * background_size / target_size}
    losses = save_pass(
        _compute_ngram_losses(counts, order, priors, tokenizer.end_of_text + 1)
    )

    is_common = col("background") >= background_size / broadcast_grams
    common_losses = (
        losses.filter(is_common).drop("background").toArrow().sort_by("gram")
    )
    partial_scores = save_pass(
        texts.mapInArrow(
            lambda batches: _score_batches(batches, tokenizer, order, common_losses),
            "id long, is_target boolean, gram long, n long, target long, background long",
        )
    )
    rare_scores = partial_scores.drop("target", "background").join(
        losses.filter(~is_common), "gram"
    )
    rare_scores = rare_scores.selectExpr(
        "id",
        "n",
        "n * if(is_target, inside, outside) AS target",
        "n * general AS background",
    )
    all_scores = (
        partial_scores.filter("gram IS NULL")
        .select(rare_scores.columns)
        .unionByName(rare_scores)
    )
    return all_scores.groupBy(col("id").alias(key)).agg(
        F.sum("n").alias("n_tokens"),
        expr(f"sum(target) / sum(n) / {_FIXED_POINT_SCALE}").alias("target_bits"),
        expr(f"sum(background) / sum(n) / {_FIXED_POINT_SCALE}").alias(
            "background_bits"
        ),
        expr(f"sum(target - background) / sum(n) / {_FIXED_POINT_SCALE}").alias(
            "score"
        ),
    )


def _sum_counts_by_ngram(counts: DataFrame, ngram: Column) -> DataFrame:
    sums = (F.sum(corpus).alias(corpus) for corpus in ("target", "background"))
    return counts.groupBy(ngram.alias("gram")).agg(*sums)


def _compute_ngram_losses(
    counts: DataFrame, order: int, priors: dict[str, float], vocab_size: int
) -> DataFrame:
    """Compute each n-gram's loss under the background (``general``) and target models.

    The target loss depends on whether the document is ``inside`` or ``outside`` the target corpus.
    """
    models = {
        "general": ("background", 1),
        "inside": ("target", 1),
        "outside": ("target", 0),
    }

    def ngram_suffix(length: int) -> Column:
        return col("gram").bitwiseAND((1 << _BITS * length) - 1)

    def smoothed_probability(name: str, corpus: str, held_out: int) -> Column:
        count, context_count = (
            greatest(col(c) - held_out, lit(0)) for c in (corpus, f"all_{corpus}")
        )
        return (
            (count + priors[corpus] * col(name)) / (context_count + priors[corpus])
        ).alias(name)

    probs = None
    for length in range(1, order + 1):
        ngrams = (
            counts
            if length == order
            else _sum_counts_by_ngram(counts, ngram_suffix(length))
        )
        ngrams = ngrams.withColumns(
            {"context": shiftright("gram", _BITS), "end": ngram_suffix(length - 1)}
        )
        contexts = _sum_counts_by_ngram(ngrams, col("context")).toDF(
            "context", "all_target", "all_background"
        )
        ngrams = skew_safe_join(ngrams, contexts, ["context"])
        if probs is None:
            ngrams = ngrams.withColumns({name: lit(1 / vocab_size) for name in models})
        else:
            ngrams = skew_safe_join(
                ngrams, probs.select(col("gram").alias("end"), *models), ["end"]
            )
        probs = ngrams.select(
            "gram",
            "background",
            *(smoothed_probability(n, *m) for n, m in models.items()),
        )
    bits = (
        F.round(-log2(name) * _FIXED_POINT_SCALE).cast("long").alias(name)
        for name in models
    )
    return probs.select("gram", "background", *bits)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, order: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield document batches with their distinct n-grams, counts and per-occurrence document indices."""
    for batch in batches:
        for batch_slice in slice_by_bytes(batch["text"], _BATCH_BYTES):
            docs = batch[batch_slice]
            tokens, offsets = tokenizer.encode(docs["text"])
            tokens = tokens.astype(np.uint16)
            ngrams = tokens.astype(np.uint64)
            for lag in range(1, order):
                tokens = np.roll(tokens, 1)
                tokens[offsets[:-1]] = tokenizer.end_of_text
                ngrams |= tokens.astype(np.uint64) << _BITS * lag
            ngrams <<= _BITS
            ngrams |= np.repeat(np.arange(len(docs), dtype=np.uint16), np.diff(offsets))
            ngrams.sort()
            doc_idx = ngrams.astype(np.uint16)
            ngrams >>= _BITS
            starts = run_starts(ngrams)
            ngrams = ngrams[starts].view(np.int64)
            yield docs, ngrams, np.diff(starts, append=len(doc_idx)), doc_idx


def _count(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, order: int
) -> Iterator[pa.RecordBatch]:
    for docs, ngrams, counts, doc_idx in _count_ngrams(batches, tokenizer, order):
        in_target = docs["is_target"].to_numpy(zero_copy_only=False)[doc_idx]
        target_counts = np.add.reduceat(
            in_target, np.cumsum(counts) - counts, dtype=np.int64
        )
        yield pa.record_batch(
            {"gram": ngrams, "target": target_counts, "background": counts}
        )


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    order: int,
    common_losses: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """For each document, emit one row of summed common n-gram losses and one row per rare n-gram."""
    # Append a zero-loss sentinel entry that all rare n-grams map to.
    common_ngrams = np.append(common_losses["gram"].to_numpy(), np.iinfo(np.int64).max)
    losses = [
        np.append(common_losses[name].to_numpy(), 0.0)
        for name in ("inside", "outside", "general")
    ]

    def build_batch(docs: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
        for name in ("gram", "n", "target", "background"):
            values = columns.get(name, pa.nulls(len(docs)))
            docs = docs.append_column(name, pa.array(values).cast(pa.int64()))
        return docs

    for docs, ngrams, counts, doc_idx in _count_ngrams(batches, tokenizer, order):
        docs = docs.select(["id", "is_target"])
        lookup_idx = np.searchsorted(common_ngrams, ngrams)
        is_rare = common_ngrams[lookup_idx] != ngrams
        lookup_idx[is_rare] = -1
        inside, outside, general = (
            np.bincount(doc_idx, np.repeat(loss[lookup_idx], counts), len(docs))
            for loss in losses
        )
        target = np.where(
            docs["is_target"].to_numpy(zero_copy_only=False), inside, outside
        )
        is_rare_occurrence = np.repeat(is_rare, counts)
        scored_counts = np.bincount(doc_idx[~is_rare_occurrence], minlength=len(docs))
        yield build_batch(docs, n=scored_counts, target=target, background=general)

        rare, doc_idx = (
            np.repeat(ngrams[is_rare], counts[is_rare]),
            doc_idx[is_rare_occurrence],
        )
        starts = run_starts(rare << _BITS | doc_idx)
        yield build_batch(
            docs.take(doc_idx[starts]),
            gram=rare[starts],
            n=np.diff(starts, append=len(rare)),
        )
