"""Pack documents into training batches, using length buckets that minimize padding."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from sondeline.llm.arrays import sizes_to_offsets
from sondeline.llm.frames import prepare_for_udf, apply_text_kernel, with_fields
from sondeline.llm.vocabulary import Tokenizer
from sondeline.workspace import save_pass

MAX_BUCKETS = 256

# Independently numbered shards per bucket. Fixed so that batches do not depend on the cluster.
_NUM_SHARDS = 4096
_BATCH_BYTES = 8 << 20


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` padded lengths that minimize total padding.

    ``cost[j]`` is the minimum padded size of the ``j`` shortest lengths. The optimal last split point
    is non-decreasing in ``j``, so each additional bucket is solved by divide and conquer.
    Ties go to the lowest split point.
    """
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cum_counts = sizes_to_offsets([histogram[length] for length in lengths[1:]])
    cost, backpointers = lengths * cum_counts, []
    for _ in range(min(buckets, len(histogram)) - 1):
        next_cost = np.zeros_like(cost)
        splits = np.zeros_like(cost)
        stack = [(1, len(histogram), 0, len(histogram))]
        while stack:
            first, last, low, high = stack.pop()
            if first <= last:
                j = (first + last) // 2
                candidates = slice(low, min(high, j - 1) + 1)
                totals = cost[candidates] + lengths[j] * (
                    cum_counts[j] - cum_counts[candidates]
                )
                splits[j], next_cost[j] = low + totals.argmin(), totals.min()
                stack += [
                    (first, j - 1, low, splits[j]),
                    (j + 1, last, splits[j], high),
                ]
        cost = next_cost
        backpointers.append(splits)
    ends = [len(histogram)]
    for splits in reversed(backpointers):
        ends.append(splits[ends[-1]])
    return sorted(int(lengths[end]) for end in ends if end)


def pack(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    with_tokens: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Split documents into sequences and assign them to batches, returning one row per sequence.

    Each document ends with the end-of-text token and is split into sequences of at most ``max_length``
    tokens, so nothing is truncated and a null or empty text is one token. A sequence covers
    ``n_tokens`` from ``token_start`` and is padded to the ``padded_length`` of its ``bucket``. It
    takes one ``slot`` of batch ``batch_id``. No batch exceeds ``token_budget``, including padding,
    and only the last batch of a bucket can be partial. ``with_tokens`` adds the ``tokens`` column.

    Sequences are shuffled by a hash of their key, so equal lengths do not cause skew. Duplicate rows
    and rows with a null key each get their own slots. Other columns are ignored, and an empty input
    returns no rows.
    """
    if not (1 <= max_length <= token_budget and 1 <= buckets <= MAX_BUCKETS):
        raise ValueError(
            f"A sequence must fit the budget, in 1 to {MAX_BUCKETS} buckets."
        )
    texts = prepare_for_udf(docs.select(col(key).alias("id"), col(text).alias("text")))
    sequences = save_pass(
        _split_into_sequences(texts, tokenizer, max_length, with_tokens)
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, buckets) or [max_length]

    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = token_budget // np.array(boundaries)
    batch_offsets = sizes_to_offsets(-(-bucket_sizes // batch_sizes))

    def bucket_lookup(values) -> str:
        return f"array({', '.join(f'{value}L' for value in values)})[bucket]"

    bucket = sum((col("n_tokens") > boundary).cast("int") for boundary in boundaries)
    return _numbered(sequences.withColumn("bucket", bucket)).select(
        col("id").alias(key),
        "token_start",
        "n_tokens",
        "bucket",
        expr(f"int({bucket_lookup(boundaries)}) AS padded_length"),
        expr(
            f"{bucket_lookup(batch_offsets)} + place DIV {bucket_lookup(batch_sizes)} AS batch_id"
        ),
        expr(f"int(place % {bucket_lookup(batch_sizes)}) AS slot"),
        *["tokens"] * with_tokens,
    )


def build_padded_batches(packed: DataFrame, pad_token: int) -> DataFrame:
    """Return ``input_ids`` and unpadded ``lengths`` per batch of ``pack(..., with_tokens=True)``."""
    padding = array_repeat(lit(pad_token), col("padded_length") - col("n_tokens"))
    row = struct("slot", "n_tokens", concat("tokens", padding).alias("ids"))
    batches = packed.groupBy("batch_id").agg(
        sort_array(collect_list(row)).alias("rows")
    )
    return batches.selectExpr(
        "batch_id", "rows.ids AS input_ids", "rows.n_tokens AS lengths"
    )


def _split_into_sequences(
    texts: DataFrame, tokenizer: Tokenizer, max_length: int, with_tokens: bool
) -> DataFrame:
    def tokenize(batch: pa.Array) -> list:
        if not with_tokens:
            return [tokenizer.count(batch) + 1]
        tokens, offsets = tokenizer.encode(batch)
        return [np.diff(offsets), np.split(tokens, offsets[1:-1])]

    fields = "length int" + ", tokens array<int>" * with_tokens
    return (
        with_fields(texts, apply_text_kernel(tokenize, fields, "text", _BATCH_BYTES))
        .withColumn(
            "token_start", expr(f"explode(sequence(0, length - 1, {max_length}))")
        )
        .selectExpr(
            "id",
            "token_start",
            f"least(length - token_start, {max_length}) AS n_tokens",
            *[f"slice(tokens, token_start + 1, {max_length}) AS tokens"] * with_tokens,
        )
    )


def _numbered(sequences: DataFrame) -> DataFrame:
    """Add each sequence's index in its bucket as ``place``, without moving a bucket to one task."""
    sharded = sequences.withColumn(
        "shard", pmod(xxhash64("id", "token_start"), lit(_NUM_SHARDS))
    )
    shard_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("shard")
    ) - col("count")
    # Small enough to broadcast: at most MAX_BUCKETS * _NUM_SHARDS rows.
    offsets = (
        sharded.groupBy("bucket", "shard").count().withColumn("offset", shard_offset)
    )
    shard_window = Window.partitionBy("bucket", "shard").orderBy(*sequences.columns)
    return (
        sharded.withColumn("place", row_number().over(shard_window) - 1)
        .join(broadcast(offsets), ["bucket", "shard"])
        .withColumn("place", col("place") + col("offset"))
    )
