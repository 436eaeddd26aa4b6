"""Test length bucketing against exhaustive search, and that batches preserve the input tokens."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sondeline.llm import queries
from sondeline.llm.packing import optimal_boundaries, pack, build_padded_batches
from tests.builders import values
from tests.llm.corpus import documents, prose, with_conflicting_columns


def _padded_size(histogram: dict[int, int], boundaries) -> int:
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


def _assert_well_formed(rows: list, token_budget: int) -> None:
    batches = defaultdict(list)
    boundaries = {row.padded_length for row in rows}
    for row in rows:
        batches[row.batch_id].append(row)
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens > 0)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch in batches.values():
        [length] = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * length <= token_budget
        partial_batch_counts[length] += len(batch) < token_budget // length
    assert max(partial_batch_counts.values()) <= 1


_HISTOGRAMS = st.dictionaries(
    st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=10
)


@given(_HISTOGRAMS, st.integers(1, 6))
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(num_buckets - 1, len(shorter)))
    boundaries = optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    min_size = min(
        _padded_size(histogram, [*candidate, longest]) for candidate in candidates
    )
    assert _padded_size(histogram, boundaries) == min_size


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text(" \n\t\xa0 's1é語.ab\0", max_size=30), min_size=1, max_size=6
    )
)
def test_encoding_by_distinct_words_matches_reference_tokenizer(
    tokenizer, tokens_of, texts
):
    tokens, offsets = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    assert [ids.tolist() for ids in np.split(tokens, offsets[1:-1])] == list(
        map(tokens_of, texts)
    )


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, tokenizer, tokens_of):
    texts = [(key, prose(key, key % 23)) for key in range(1, 200)]
    texts += [
        (200, None),
        (201, prose("long", 5000)),
        (202, "<|endoftext|>"),
        (None, "no key"),
    ]
    texts += [(203, "twice")] * 2
    docs = with_conflicting_columns(
        documents(spark, texts), "id", "bucket", "length", "tokens"
    )
    packed = pack(
        docs, tokenizer, max_length=64, buckets=4, token_budget=500, with_tokens=True
    )
    rows = packed.collect()
    _assert_well_formed(rows, 500)
    assert Counter(
        (row.doc_id, row.token_start, *row.tokens) for row in rows
    ) == Counter(
        (key, start, *tokens[start : start + 64])
        for key, tokens in ((key, tokens_of(text)) for key, text in texts)
        for start in range(0, len(tokens), 64)
    )
    batches = dict(
        values(build_padded_batches(packed, pad_token=-1), "batch_id", "input_ids")
    )
    for row in rows:
        padding = [-1] * (row.padded_length - row.n_tokens)
        assert batches[row.batch_id][row.slot] == row.tokens + padding


def test_query_packs_all_documents_without_truncation(spark, medium_dir, tokens_of):
    packed = queries.length_bucket_batches(spark, medium_dir)
    _assert_well_formed(packed.collect(), 65_536)
    texts = values(
        queries.read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    lengths = dict(packed.groupBy("doc_id").sum("n_tokens").collect())
    assert lengths == {key: len(tokens_of(text)) for key, text in texts}


def test_handles_empty_input_and_rejects_max_length_over_token_budget(spark, tokenizer):
    assert pack(documents(spark, {}), tokenizer).collect() == []
    with pytest.raises(ValueError, match="must fit"):
        pack(documents(spark, {}), tokenizer, max_length=9, token_budget=8)
