"""DOM node features, vectorised over a batch of pages."""

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from obralens.llm.pages.dom import TEXT_TAG, Node
from obralens.llm.words import lengths_to_offsets, expand_run_lengths

# Tags grouped by their structural role in a page.
TAG_GROUPS = {
    "text": TEXT_TAG,
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "quote": "blockquote pre",
    "list": "ul ol dl table tbody thead tr",
    "item": "li dd dt td th",
    "article": "article",
    "main": "main",
    "header": "header",
    "margin": "nav aside footer menu dialog address",
    "form": "form fieldset",
}

# Common keywords in ids, classes and roles, grouped by the page section they usually indicate.
NAME_GROUPS = {
    "content": "article articlebody blog body content entry main post prose story text",
    "furniture": (
        "bottom breadcrumb breadcrumbs colophon complementary contentinfo copyright crumbs foot "
        "footer ftr legal links masthead menu nav navbar navigation pager pagination rail side "
        "sidebar tags toolbar topbar widget widgets"
    ),
    "header": "hdr head header top",
    "insert": (
        "ad ads adsbygoogle adv advert advertisement advertising alert banner byline consent "
        "cookie cookies cta disclaimer gdpr login meta modal more newsletter notice outbrain "
        "overlay paywall popular popup promo recommended related search share sharing signup "
        "social sponsor sponsored subscribe teaser trending"
    ),
    "comments": (
        "cmt comment commentlist comments discussion disqus feedback replies reply respond "
        "responses review reviews thread"
    ),
}

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Sentinel distance for nodes with no matching ancestor.
FAR = 99


class Forest:
    """The nodes of several pages in one flat list, with parents before their children."""

    def __init__(self, pages: Sequence[list[Node]]) -> None:
        self.nodes = [node for page in pages for node in page]
        sizes = np.array([len(page) for page in pages], np.int64)
        self.pages, _ = expand_run_lengths(sizes)
        self.roots = lengths_to_offsets(sizes)[self.pages]
        self.parents = self.roots + self.column("parent")
        depths = []
        for index, parent in enumerate(self.parents.tolist()):
            depths.append(0 if parent == index else depths[parent] + 1)
        self.depths = np.array(depths, np.int64)
        by_depth = np.argsort(self.depths, kind="stable")
        # Node indices grouped by depth, starting at depth 1.
        self.levels = np.split(by_depth, np.cumsum(np.bincount(self.depths)))[1:-1]

    def column(self, name: str) -> np.ndarray:
        """Return the numeric field `name` of every node as an array."""
        return np.array([getattr(node, name) for node in self.nodes], np.int64)

    def summed_up(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of `values` over each node's subtree."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def steps_up_to(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's distance to its nearest ancestor in `mask`, or 0 if it is in `mask`."""
        distances = np.where(mask, 0, FAR)
        for level in self.levels:
            distances[level] = np.minimum(
                distances[level], distances[self.parents[level]] + 1
            )
        return distances

    def page_maximum(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of `values` over each node's page."""
        return np.maximum.reduceat(values, np.flatnonzero(self.depths == 0))[self.pages]

    def sum_before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of `values` within each page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.roots]


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return a matrix of shape (n_features, n_nodes). Each page's features are independent."""
    bitmasks = np.array(
        [_kinds(node.tag, node.names) for node in forest.nodes], np.int64
    )
    group_names = [*TAG_GROUPS, *(f"named_{name}" for name in NAME_GROUPS)]
    flags = {name: bitmasks >> bit & 1 for bit, name in enumerate(group_names)}
    text_lengths = np.array([len(node.text) for node in forest.nodes], np.int64)

    density = _compute_subtree_density(forest, text_lengths, flags)
    siblings = _compute_sibling_statistics(forest, bitmasks, *density[:2])
    prose = _compute_prose_concentration(forest, text_lengths, flags)
    position = [
        forest.depths,
        forest.sum_before(text_lengths) / (density[0][forest.roots] + 1),
        forest.sum_before(flags["title"]),
        forest.summed_up(flags["title"]),
        *(forest.page_maximum(flags[name]) for name in ("title", "article", "main")),
    ]
    context = [*density[:5], *siblings[:2], *prose[:2]]
    ancestor_levels = forest.parents, forest.parents[forest.parents]
    inherited = [
        feature[ancestors] for ancestors in ancestor_levels for feature in context
    ]
    distances = map(forest.steps_up_to, flags.values())
    return np.array(
        [*density, *siblings, *prose, *position, *inherited, *distances], np.float32
    )


@lru_cache(maxsize=2**14)
def _kinds(tag: str, names: str) -> int:
    """Return a membership bitmask with one bit per tag group, followed by one per name group."""
    words = {word.lower() for word in NAME_WORD_PATTERN.findall(names)}
    flags = [tag in group.split() for group in TAG_GROUPS.values()]
    flags += [not words.isdisjoint(group.split()) for group in NAME_GROUPS.values()]
    return sum(flag << bit for bit, flag in enumerate(flags))


def _compute_subtree_density(
    forest: Forest, text_lengths: np.ndarray, flags: dict
) -> list[np.ndarray]:
    n_chars = forest.summed_up(text_lengths)
    n_blocks = forest.summed_up(flags["text"])
    ends_sentence = np.array(
        [node.text.endswith((".", "!", "?", "。")) for node in forest.nodes]
    )
    return [
        n_chars,
        forest.summed_up(forest.column("link_chars")) / (n_chars + 1),
        n_chars / (n_chars[forest.roots] + 1),
        n_blocks,
        forest.summed_up(forest.column("n_controls")),
        n_chars / forest.summed_up(forest.column("n_inline_tags") + 1),
        n_chars / np.maximum(n_blocks, 1),
        forest.summed_up(ends_sentence) / np.maximum(n_blocks, 1),
    ]


def _compute_sibling_statistics(
    forest: Forest, bitmasks: np.ndarray, n_chars: np.ndarray, link_density: np.ndarray
) -> list[np.ndarray]:
    # A root is its own parent, so keep it out of its children's sibling group.
    group_ids = 2 * forest.parents + (forest.depths > 0)
    order = np.argsort(group_ids, kind="stable")
    sizes = np.bincount(group_ids)
    ranks = np.argsort(order)
    positions = expand_run_lengths(sizes)[1][ranks]
    prev_sibling = np.roll(order, 1)[ranks]
    next_sibling = np.roll(order, -1)[ranks]
    n_following = sizes[group_ids] - positions - 1
    _, inverse, n_similar = np.unique(
        group_ids << 20 | bitmasks, return_inverse=True, return_counts=True
    )
    neighbours = [
        np.where(exists, values[neighbour], -1)
        for exists, neighbour in (
            (positions > 0, prev_sibling),
            (n_following > 0, next_sibling),
        )
        for values in (n_chars, link_density)
    ]
    char_ratio = n_chars / (n_chars[forest.parents] + 1)
    return [
        n_similar[inverse],
        char_ratio,
        sizes[group_ids],
        positions,
        n_following,
        *neighbours,
    ]


def _compute_prose_concentration(
    forest: Forest, text_lengths: np.ndarray, flags: dict
) -> list[np.ndarray]:
    """Compute features relative to the page element directly containing the most non-link prose."""
    is_boilerplate = flags["margin"] | flags["named_comments"] | flags["named_insert"]
    is_boilerplate |= flags["named_furniture"]
    prose = np.maximum(text_lengths - forest.column("link_chars"), 0)
    prose = prose * np.where(forest.steps_up_to(is_boilerplate) < FAR, 0.01, 1)
    is_wrapper = (
        flags["paragraph"] | flags["title"] | flags["heading"] | flags["quote"]
    ) > 0
    containers = np.where(
        is_wrapper[forest.parents], forest.parents[forest.parents], forest.parents
    )
    direct_prose = np.bincount(containers, prose, len(prose))
    subtree_prose = forest.summed_up(prose)
    is_densest = (direct_prose == forest.page_maximum(direct_prose)) & (
        direct_prose > 0
    )
    # The lowest common ancestor of the densest element and a title is usually the article.
    is_common_ancestor = (forest.summed_up(is_densest) > 0) & (
        forest.summed_up(flags["title"]) > 0
    )
    is_article = is_common_ancestor & (
        forest.depths == forest.page_maximum(forest.depths * is_common_ancestor)
    )
    return [
        direct_prose / (forest.page_maximum(direct_prose) + 1),
        subtree_prose / (subtree_prose[forest.roots] + 1),
        forest.steps_up_to(is_densest),
        forest.steps_up_to(is_article),
        forest.steps_up_to(forest.summed_up(flags["title"]) > 0),
        forest.summed_up(is_densest),
        forest.sum_before(is_densest),
    ]
