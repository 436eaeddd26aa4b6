"""PII detection with a character-level BiLSTM-CRF, combined with rules for fixed-format PII.

The model processes every character of every text in overlapping windows. Each window is decoded
independently, and the resulting spans are then merged across the whole text. No shuffle is needed.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from sondeline.llm import lstm_crf
from sondeline.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    map_characters,
)
from sondeline.llm.frames import (
    prepare_for_udf,
    hash_sample,
    apply_text_kernel,
    to_valid_utf8,
    with_fields,
)
from sondeline.llm.optimizer import Weights
from sondeline.llm.pii_rules import Span, find_rule_spans

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
)
_UNICODE_CATEGORIES = ("Lu", "Ll", "L", "M", "P", "S", "")
_NUM_SYMBOLS = 128 + len(_UNICODE_CATEGORIES)
_EMBEDDING_WIDTH = 11
_TRAINING_WINDOW = 96
_BATCH_WINDOWS = 512
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Tagger:
    """A trained BiLSTM-CRF model and its inference settings.

    Each window covers ``stride`` characters, plus ``margin`` characters of context on each side. A
    span is kept if its log odds relative to leaving it untagged are at least ``min_evidence``.
    """

    kinds: tuple[str, ...]
    weights: Weights
    stride: int = 384
    margin: int = 32
    min_evidence: float = 3.0

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict spans for each text, merging overlapping ones under the highest-scoring kind."""
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        max_evidence = 0.0
        for text_idx, start, end, evidence, tag in sorted(self._proposals(texts)):
            merged = spans_by_text[text_idx]
            kind = self.kinds[tag - 1]
            start = max(start, 0)
            end = min(end, len(texts[text_idx]))
            if merged and start < merged[-1][2]:
                kind = kind if evidence > max_evidence else merged[-1][0]
                merged[-1] = (kind, merged[-1][1], max(end, merged[-1][2]))
                max_evidence = max(evidence, max_evidence)
            elif start < end:
                merged.append((kind, start, end))
                max_evidence = evidence
        return spans_by_text

    def _proposals(self, texts: Sequence[str]) -> Iterator[tuple]:
        """Yield candidate spans decoded from each window, skipping any entirely within a margin."""
        windows, text_indices, offsets = _windows(texts, self.stride, self.margin)
        transitions = self.weights["transitions"]
        width = windows.shape[1]
        for batch_start in range(0, len(windows), _BATCH_WINDOWS):
            emissions = lstm_crf.compute_emissions(
                self.weights, windows[batch_start : batch_start + _BATCH_WINDOWS].T
            )
            decoded_columns, paths = lstm_crf.viterbi_decode(emissions, transitions)
            for column, tags in zip(
                decoded_columns[paths.any(0)].tolist(), paths.T[paths.any(0)]
            ):
                text_idx = int(text_indices[batch_start + column])
                offset = int(offsets[batch_start + column])
                starts = run_starts(tags).tolist()
                for start, end in zip(starts, [*starts[1:], width]):
                    if (
                        (tag := tags[start])
                        and end > self.margin
                        and start < width - self.margin
                    ):
                        evidence = (
                            emissions[start:end, tag, column]
                            - emissions[start:end, 0, column]
                        ).sum()
                        evidence += (
                            transitions[0, tag]
                            + (end - start - 1) * transitions[tag, tag]
                            + transitions[tag, 0]
                        )
                        if evidence >= self.min_evidence:
                            yield text_idx, offset + start, offset + end, evidence, tag


def train_tagger(
    labelled_df: DataFrame,
    *,
    max_texts: int = 30_000,
    hidden: int = 16,
    steps: int = 1200,
) -> Tagger:
    """Train a tagger on ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Uses a hash-based sample of at most ``max_texts`` distinct rows. Null and incomplete spans are
    ignored. Raises ``ValueError`` if there are no labelled spans.
    """
    sample = hash_sample(
        labelled_df.select(to_valid_utf8("text").alias("text"), "spans"), max_texts
    ).toArrow()
    texts = sample["text"].to_pylist()
    spans = [
        (
            text_idx,
            span["kind"],
            max(span["start"], 0),
            min(span["end"], len(texts[text_idx])),
        )
        for text_idx, text_spans in enumerate(sample["spans"].to_pylist())
        for span in text_spans or ()
        if texts[text_idx]
        and span
        and None not in (span["kind"], span["start"], span["end"])
    ]
    if not spans:
        raise ValueError("There are no labelled spans to learn from.")
    kinds = tuple(sorted({kind for _, kind, _, _ in spans}))
    windows, text_indices, _ = _windows(texts, _TRAINING_WINDOW, 0)
    tags = np.zeros(windows.shape, np.int16)
    for text_idx, kind, start, end in spans:
        offset = np.searchsorted(text_indices, text_idx) * _TRAINING_WINDOW
        tags.ravel()[offset + start : offset + max(start, end)] = kinds.index(kind) + 1

    weights = lstm_crf.init_weights(
        _NUM_SYMBOLS, _EMBEDDING_WIDTH, hidden, len(kinds) + 1
    )
    lstm_crf.fit(weights, windows.T, tags.T, steps)
    return Tagger(kinds, weights)


def find_personal_data(
    docs: DataFrame, tagger: Tagger, *, redact: bool = False, text: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected PII, with ``kind``, ``start``, ``end`` and ``by_rule``.

    Offsets are in code points and end-exclusive. Rules detect ``email``, ``ip``, ``card`` and
    ``phone``. Rule spans are always kept and listed first, followed by model spans that do not
    overlap them; each group is ordered by kind and start. If ``redact`` is set, also add a
    ``redacted`` column with each span replaced by its kind in brackets.

    Texts are never truncated, and null or empty texts have no spans. Ties between tags resolve to
    untagged. Duplicate rows get identical results, input columns are preserved unless an output
    column has the same name, and empty input returns no rows.
    """

    def detect_batch(batch: pa.Array) -> list[list]:
        texts = batch.to_pylist()
        spans = list(map(_merge_spans, texts, tagger.spans(texts)))
        return [spans, list(map(_redact_spans, texts, spans))] if redact else [spans]

    output_schema = _SPANS_SCHEMA + ", redacted string" * redact
    return with_fields(
        prepare_for_udf(docs),
        apply_text_kernel(detect_batch, output_schema, text, _BATCH_BYTES),
    )


def _encode_character(character: str) -> int:
    """Encode a character as unaccented ASCII (all digits as ``0``), or else by Unicode category."""
    if character.isdigit():
        return ord("0")
    if character.isspace():
        return ord("\n" if character in "\r\n" else " ")
    base = unicodedata.normalize("NFD", character)[0]
    category = unicodedata.category(character)
    if base.isascii():
        return ord(base)
    return 128 + next(
        i for i, prefix in enumerate(_UNICODE_CATEGORIES) if category.startswith(prefix)
    )


def _windows(texts: Sequence[str], stride: int, margin: int) -> tuple[np.ndarray, ...]:
    """Return encoded sliding windows over the texts, with each window's text index and offset."""
    window_counts = np.array([-(-len(text) // stride) for text in texts], np.int64)
    padded_sizes = window_counts * stride + 2 * margin
    padded = [
        ("\n" * margin + text).ljust(size, "\n")
        for text, size in zip(texts, padded_sizes)
    ]
    symbols = map_characters(
        "".join([*padded, "\n" * (stride + 2 * margin)]), _encode_character, np.uint8
    )
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    offsets = concat_ranges(np.zeros_like(window_counts), window_counts) * stride
    windows = sliding_window_view(symbols, stride + 2 * margin)[
        sizes_to_offsets(padded_sizes)[text_indices] + offsets
    ]
    return windows, text_indices, offsets - margin


def _merge_spans(text: str, model_spans: list[Span]) -> list[tuple]:
    rule_spans = find_rule_spans(text)
    if rule_spans and model_spans:
        rule_mask = np.zeros(len(text), bool)
        for _, start, end in rule_spans:
            rule_mask[start:end] = True
        model_spans = [
            span for span in model_spans if not rule_mask[span[1] : span[2]].any()
        ]
    return [(*span, True) for span in rule_spans] + [
        (*span, False) for span in sorted(model_spans)
    ]


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, pos = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= pos:
            parts += [text[pos:start], f"[{kind.upper()}]"]
        pos = max(pos, end)
    return "".join([*parts, text[pos:]])
