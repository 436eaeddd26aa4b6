"""DOM node features for the content model: tags, attribute keywords and subtree text statistics."""

import re

import numpy as np

from sondeline.llm.arrays import sizes_to_offsets
from sondeline.llm.dom import HEADING_TAGS, INLINE_TAGS, TEXT, Element, Nodes

# Keywords commonly found in class, id and role attributes, grouped by category.
KEYWORDS_BY_CATEGORY = {
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination "
    "skip tags toolbar topbar topnav",
    "header": "branding hdr header logo masthead",
    "footer": "colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommendations recommended related side sidebar "
    "teaser trending widget widgets",
    "notice": "alert alertdialog banner consent cookie cookies dialog disclaimer gdpr modal notice "
    "notification overlay paywall popup",
    "advert": "ad adbox ads adsbygoogle adsense adslot adv advert advertisement advertising "
    "adverts promo promoted promotion sponsor sponsored",
    "form": "cta form login newsletter search signup subscribe subscription",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond "
    "responses",
    "sharing": "byline follow meta share sharing social",
    "content": "article blog body content entry main post prose story text",
}
_CATEGORY_BY_KEYWORD = {
    word: category
    for category, words in KEYWORDS_BY_CATEGORY.items()
    for word in words.split()
}

# A name such as "has-sidebar" describes the surrounding layout, not the element itself.
_QUALIFIERS = {"has", "no", "with", "without"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_PARAGRAPH_TAGS = {
    *HEADING_TAGS,
    "blockquote",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "p",
    "pre",
}

# Phrases typical of the short boilerplate text around an article.
_BOILERPLATE_PHRASE = re.compile(
    r"©|\b(?:advertis|comment|cookie|copyright|log in|newsletter|privacy|read more|related"
    r"|repl[yi]|rights reserved|share|sign (?:in|up)|sponsor|subscri)"
)
_SHORT_TEXT_LENGTH = 300

_NUM_BINS = 16
_NUM_SHAPES = 4
_NUM_MEASURES = 15
MEASURE_ROWS = _NUM_MEASURES * _NUM_SHAPES * _NUM_BINS


def element_features(element: Element) -> list[str]:
    """Return features for an element's tag, attribute words and keyword categories."""
    categories = {
        _CATEGORY_BY_KEYWORD[word]
        for word in element.words
        if word in _CATEGORY_BY_KEYWORD
    }
    if _QUALIFIERS.intersection(element.words):
        categories = set()
    if categories - {"content", "header"} or element.tag in _BOILERPLATE_TAGS:
        categories = {"clutter", *categories} - {"content"}
    words = [f"word {word}" for word in element.words]
    return [
        f"tag {element.tag}",
        *words,
        *(f"means {category}" for category in sorted(categories)),
    ]


def measure_features(nodes: Nodes) -> np.ndarray:
    """Return each node's binned measurements as feature indices below ``MEASURE_ROWS``."""
    parents, ends = np.array(nodes.parents), np.array(nodes.ends)
    node_ids = np.arange(len(parents))
    roots = np.repeat(nodes.roots, np.diff(nodes.roots, append=len(node_ids)))
    parents = np.where(parents < 0, node_ids, parents)
    element_to_id: dict[Element, int] = {}
    element_ids = np.array(
        [
            element_to_id.setdefault(element, len(element_to_id))
            for element in nodes.elements
        ]
    )
    texts = [" ".join(text.split()) for text in nodes.texts]

    def has_tag(*tags: str) -> np.ndarray:
        return np.array([element.tag in tags for element in element_to_id])[element_ids]

    def sum_subtree(values) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[ends] - prefix_sums[:-1]

    def sum_children(values: np.ndarray) -> np.ndarray:
        return np.bincount(parents, values * (parents != node_ids), len(node_ids))

    def bin_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        bin_edges = [1e-9, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.85, 0.999]
        return np.digitize(numerator / np.maximum(denominator, 1), bin_edges)

    def bin_log2(values: np.ndarray, max_bin: int) -> np.ndarray:
        return np.minimum(np.frexp(values)[1], max_bin)

    def encode_position(mask: np.ndarray) -> np.ndarray:
        """Return bit flags for matches among each node's ancestors, subtree, and earlier and later nodes."""
        prefix_sums = sizes_to_offsets(mask)
        ancestors = (
            prefix_sums[:-1]
            - np.cumsum(np.bincount(ends[mask], minlength=len(prefix_sums)))[:-1]
        )
        preceding = prefix_sums[:-1] - prefix_sums[roots] - ancestors
        following = prefix_sums[ends[roots]] - prefix_sums[ends]
        return (
            (ancestors > 0)
            + 2 * (sum_subtree(mask) > 0)
            + 4 * (preceding > 0)
            + 8 * (following > 0)
        )

    node_type = (
        has_tag(TEXT.tag) + 2 * has_tag(*INLINE_TAGS) + 3 * has_tag(*_PARAGRAPH_TAGS)
    )
    text_len = sum_subtree([len(text) for text in texts])
    num_text_nodes = sum_subtree(node_type == 1)
    non_link_len = text_len - sum_subtree(nodes.linked)
    is_boilerplate = np.array(
        ["means clutter" in element_features(element) for element in element_to_id]
    )
    content_len = sum_subtree(
        non_link_len
        * (node_type == 1)
        * (encode_position(is_boilerplate[element_ids]) % 2 == 0)
    )
    prose_len = sum_children(content_len * (node_type > 0)) * (node_type == 0)
    max_prose_len = np.maximum.reduceat(prose_len, nodes.roots)[
        np.searchsorted(nodes.roots, roots)
    ]
    is_last_child = ends == ends[parents]
    matches_sibling = ~is_last_child & (
        element_ids == element_ids[ends % len(node_ids)]
    )
    matches_sibling[ends[matches_sibling]] = True
    phrase_matches = [
        0 < len(t) < _SHORT_TEXT_LENGTH and bool(_BOILERPLATE_PHRASE.search(t.lower()))
        for t in texts
    ]
    has_headline = sum_children(has_tag("h1")) > 0
    measures = [
        bin_log2(text_len, 10),
        bin_log2(text_len // np.maximum(num_text_nodes, 1), 8),
        bin_log2(sum_children(text_len > 0), 4),
        bin_ratio(text_len - non_link_len, text_len),
        bin_ratio(non_link_len, non_link_len[roots]),
        bin_ratio(content_len, content_len[roots]),
        bin_ratio(text_len, text_len[parents]),
        bin_ratio(prose_len, max_prose_len),
        bin_ratio(sum_subtree(phrase_matches), num_text_nodes),
        encode_position(has_tag("h1") & (non_link_len > 0)),
        encode_position(has_tag("article")),
        encode_position(has_tag("main")),
        (node_ids == parents + 1) + 2 * is_last_child + 4 * matches_sibling,
        has_headline + 2 * has_headline[parents] + 4 * node_type[parents],
        sum_subtree(has_tag("input", "button", "select")) > 0,
    ]
    return np.column_stack(measures) + _NUM_BINS * (
        node_type[:, None] + _NUM_SHAPES * np.arange(_NUM_MEASURES)
    )
