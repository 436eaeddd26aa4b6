"""Main text extraction from web pages using a conditional random field (CRF) over the DOM tree.

Each node is labelled as a *wrapper* around the article, *content* or *clutter* (boilerplate). Each
parent-child edge has a table of potentials that depends on the child's features, so evidence
propagates both up and down the tree: a one-word paragraph inside an article is kept, while a long
one among reader comments is dropped. Each page is processed in a single task, so extraction needs
no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sondeline.llm.arrays import sizes_to_offsets
from sondeline.llm.dom import Element, Nodes
from sondeline.llm.frames import (
    prepare_for_udf,
    hash_sample,
    apply_text_kernel,
    to_valid_utf8,
    with_fields,
)
from sondeline.llm.optimizer import minimize_with_adam
from sondeline.llm.page_features import MEASURE_ROWS, element_features, measure_features
from sondeline.llm.tree_crf import edge_marginals

WRAPPER, CONTENT, CLUTTER = range(3)

# Rows are parent states and columns are child states. Clutter can only contain clutter, and
# content cannot contain a wrapper.
_TRANSITION_MASK = np.array([[0, 0, 0], [-np.inf, 0, 0], [-np.inf, -np.inf, 0]])

# Siblings are highly correlated, so cap their total weight at this many independent observations.
# Otherwise a tiny bias in each of a thousand paragraphs would determine their parent's state.
_WITNESSES = 8

_PAGES_PER_STEP = 50
_WEIGHT_DECAY = 0.02
_TOKEN = re.compile(r"\w+|\S")


class _FeatureGraph:
    """DOM trees for a batch of pages, with node features as row indices into the weight table."""

    def __init__(self, nodes: Nodes, feature_index: dict[str, int]):
        self.parents = np.array(nodes.parents)
        self.depths = np.array(nodes.depths)
        self.damping = np.minimum(
            _WITNESSES / np.bincount(self.parents + 1)[self.parents + 1], 1
        )
        self.damping[nodes.roots] = 1
        # A node's training weight is the product of the damping factors on its path from the root.
        log_damping = np.log(self.damping)
        self.influence = np.exp(
            np.cumsum(log_damping - np.bincount(nodes.ends, log_damping)[:-1])
        )
        self.measures = measure_features(nodes).T.copy()
        element_ids: dict[Element, int] = {}
        self.elements = np.array(
            [
                element_ids.setdefault(element, len(element_ids))
                for element in nodes.elements
            ]
        )
        pairs = (
            (i, name)
            for element, i in element_ids.items()
            for name in element_features(element)
        )
        known_pairs = [
            (i, feature_index[name]) for i, name in pairs if name in feature_index
        ]
        self.named, self.names = np.array(known_pairs).T

    def marginals(self, weights: np.ndarray) -> np.ndarray:
        element_potentials = np.tile(_TRANSITION_MASK, (self.elements.max() + 1, 1, 1))
        np.add.at(element_potentials, self.named, weights[self.names])
        potentials = element_potentials[self.elements]
        for feature_ids in self.measures:
            potentials += weights.take(feature_ids, 0)
        return edge_marginals(potentials, self.parents, self.depths, self.damping)

    def gradient(self, weights: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood of the ground-truth ``states``."""
        errors = self.marginals(weights)
        errors[
            np.arange(len(states)), np.append(states, WRAPPER)[self.parents], states
        ] -= 1
        errors *= self.influence[:, None, None]
        gradients = []
        for error in errors.reshape(len(states), -1).T.copy():
            element_errors = np.bincount(self.elements, error)[self.named]
            measure_grad = sum(
                np.bincount(feature_ids, error, len(weights))
                for feature_ids in self.measures
            )
            gradients.append(
                measure_grad + np.bincount(self.names, element_errors, len(weights))
            )
        return np.column_stack(gradients).reshape(weights.shape)


@dataclass(frozen=True)
class ContentModel:
    """A trained CRF with one weight per feature, parent state and child state."""

    names: dict[str, int]
    weights: np.ndarray

    def extract(self, pages: pa.Array) -> tuple[list, ...]:
        """Return each page's main text, its length and its leaves' mean content marginal."""
        nodes = Nodes(pages.to_pylist())
        marginals = (
            _FeatureGraph(nodes, self.names)
            .marginals(self.weights)[:, :, CONTENT]
            .sum(1)
        )
        is_content = (marginals > 0.5) & np.array([bool(text) for text in nodes.texts])
        texts, confidences = [], []
        for start, end in pairwise([*nodes.roots, len(is_content)]):
            mask = is_content[start:end]
            texts.append(
                " ".join("".join(compress(nodes.texts[start:end], mask)).split())
            )
            confidences.append(
                min(marginals[start:end][mask].mean(), 1) if mask.any() else None
            )
        return texts, [len(text) for text in texts], confidences


def train_content_model(
    labelled_df: DataFrame, *, max_pages: int = 2000, steps: int = 400
) -> ContentModel:
    """Train the model on pages with an ``html`` column and the ground-truth main ``text``.

    Uses at most ``max_pages`` distinct pages, sampled by hash. Nulls are treated as empty strings.
    Raises ``ValueError`` if the input has no rows.
    """
    pages_df = labelled_df.select(
        to_valid_utf8("html").alias("html"), to_valid_utf8("text").alias("text")
    )
    sample = hash_sample(pages_df, max_pages).collect()
    if not sample:
        raise ValueError("There are no labelled pages to learn from.")
    feature_index, batches = {}, []
    for start in range(0, len(sample), _PAGES_PER_STEP):
        html_pages, texts = zip(*sample[start : start + _PAGES_PER_STEP])
        nodes = Nodes(html_pages)
        for name in chain.from_iterable(
            map(element_features, dict.fromkeys(nodes.elements))
        ):
            feature_index.setdefault(name, MEASURE_ROWS + len(feature_index))
        batches.append(
            (_FeatureGraph(nodes, feature_index), _derive_state_labels(nodes, texts))
        )

    weights = np.zeros((MEASURE_ROWS + len(feature_index), 3, 3))

    def compute_gradient(step: int) -> dict[str, np.ndarray]:
        graph, states = batches[step % len(batches)]
        return {"all": graph.gradient(weights, states) + _WEIGHT_DECAY * weights}

    minimize_with_adam({"all": weights}, compute_gradient, steps, rate=0.05)
    return ContentModel(feature_index, weights)


def extract_main_text(
    pages: DataFrame, model: ContentModel, *, html: str = "html"
) -> DataFrame:
    """Extract each page's main text, adding ``text``, ``n_chars`` and ``confidence`` columns.

    Text comes from leaves whose content marginal is strictly greater than 0.5. Character references
    are decoded, blocks are joined in document order, and whitespace is collapsed to single spaces.
    Pages are never truncated, and malformed HTML is tolerated. Pages that are null, empty or have
    no content get an empty text and a null confidence. Duplicate rows get identical results.
    Existing columns are preserved unless they share a name with an output column, and empty input
    returns no rows.
    """
    schema_ddl = "text string, n_chars long, confidence double"
    return with_fields(
        prepare_for_udf(pages), apply_text_kernel(model.extract, schema_ddl, html)
    )


def _derive_state_labels(nodes: Nodes, texts: Sequence[str]) -> np.ndarray:
    """Derive node labels by aligning each page with its ground-truth main text.

    The content subtree is rooted at the lowest element that contains all of the matched text.
    """
    is_content = []
    for (page_start, page_end), text in zip(
        pairwise([*nodes.roots, len(nodes.texts)]), texts
    ):
        tokens = [
            _TOKEN.findall(node_text) for node_text in nodes.texts[page_start:page_end]
        ]
        offsets = sizes_to_offsets([len(node_tokens) for node_tokens in tokens])
        matched = np.zeros(offsets[-1], bool)
        matcher = SequenceMatcher(
            None, list(chain(*tokens)), _TOKEN.findall(text), autojunk=False
        )
        for start, _, size in matcher.get_matching_blocks():
            matched[start : start + size] = True
        is_content.extend(
            2 * np.diff(sizes_to_offsets(matched)[offsets]) > np.diff(offsets)
        )

    cumulative_counts = sizes_to_offsets(is_content)
    subtree_counts = cumulative_counts[nodes.ends] - cumulative_counts[:-1]
    page_totals = np.repeat(
        subtree_counts[nodes.roots], np.diff(nodes.roots, append=len(subtree_counts))
    )
    states = np.append(np.where(subtree_counts > 0, CONTENT, CLUTTER), WRAPPER)
    has_all_content = (
        (subtree_counts == page_totals) & (subtree_counts > 0) & ~np.array(is_content)
    )
    states[np.array(nodes.parents)[has_all_content]] = WRAPPER
    return states[:-1]
