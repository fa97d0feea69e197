"""Extract DOM node features and decode per-node model scores into a consistent labelling."""

import numpy as np

from stockwright.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from stockwright.llm.dom import BOILERPLATE_MASK, NODE_FLAGS, DomForest

# Node labels. A child's label is never lower than its parent's.
WRAPPER, CONTENT, BOILERPLATE = range(3)


class NodeArrays:
    """NumPy representation of a :class:`DomForest`. Each page's root is its own parent."""

    def __init__(self, forest: DomForest):
        self.roots, self.end, self.traits = map(
            np.array, (forest.roots, forest.end, forest.traits)
        )
        self.own_chars = np.array(forest.own_chars)
        self.link_chars = np.array(forest.link_chars)
        self.parent = np.array(forest.parent)
        self.parent[self.roots] = self.roots
        self.page = offsets_to_parent_indices(np.append(self.roots, len(self.end)))
        self.root = self.roots[self.page]
        self.depth = self.above(np.ones(len(self.end))) - 1

    def has(self, flags: int) -> np.ndarray:
        return self.traits & flags != 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values)[:-1]).astype(np.int64)

    def page_max(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.roots)[self.page]

    def relation_to(self, is_landmark: np.ndarray) -> np.ndarray:
        """Encode each node's relationship to the landmark nodes on its page.

        0 = unrelated, 1 = page has no landmarks, 2 = ancestor, 3 = landmark, 4 = descendant.
        """
        path_counts = self.above(is_landmark)
        subtree_counts = self.below(is_landmark)
        conditions = [
            path_counts > is_landmark,
            is_landmark,
            subtree_counts > 0,
            subtree_counts[self.root] == 0,
        ]
        return np.select(conditions, [4, 3, 2, 1], 0)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def extract_node_features(nodes: NodeArrays) -> np.ndarray:
    """Return one row per node with subtree density, position, sibling and tag/attribute features."""
    n_nodes = len(nodes.end)
    parent = nodes.parent
    is_child = nodes.depth > 0
    subtree_chars = nodes.below(nodes.own_chars)
    link_density = _safe_ratio(nodes.below(nodes.link_chars), subtree_chars)
    is_boilerplate = nodes.has(BOILERPLATE_MASK)
    boilerplate_depth = nodes.above(is_boilerplate)
    outside_boilerplate = boilerplate_depth == 0
    own_prose_chars = (nodes.own_chars - nodes.link_chars) * outside_boilerplate
    prose_chars = nodes.below(own_prose_chars)

    def sum_over_children(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * is_child, n_nodes)

    n_children = sum_over_children(np.ones(n_nodes))
    content_score = sum_over_children(
        own_prose_chars * nodes.has(NODE_FLAGS["prose_tag"])
    )
    content_score += own_prose_chars * ~nodes.has(
        NODE_FLAGS["prose_tag"] | NODE_FLAGS["list_tag"]
    )
    density_features = [
        np.log1p(subtree_chars),
        np.log1p(nodes.own_chars),
        np.log1p(_safe_ratio(subtree_chars, nodes.end - np.arange(n_nodes))),
        link_density,
        _safe_ratio(subtree_chars, subtree_chars[nodes.root]),
        _safe_ratio(prose_chars, prose_chars[nodes.root]),
        _safe_ratio(content_score, nodes.page_max(content_score)),
    ]

    is_article = nodes.has(NODE_FLAGS["article_tag"])
    is_title = nodes.has(NODE_FLAGS["title_tag"])
    is_main = nodes.has(NODE_FLAGS["main_tag"])
    has_content_token = nodes.has(NODE_FLAGS["content_token"])
    has_top_score = (content_score == nodes.page_max(content_score)) & (
        content_score > 0
    )
    is_content_root = is_main | (is_article | has_content_token & ~is_boilerplate) & (
        nodes.below(is_title) > 0
    )
    char_offsets = lengths_to_offsets(nodes.own_chars)[:-1]
    position_features = [
        nodes.depth,
        boilerplate_depth,
        nodes.above(is_boilerplate & (nodes.below(is_content_root) == 0)),
        _safe_ratio(char_offsets - char_offsets[nodes.root], subtree_chars[nodes.root]),
        *(
            nodes.relation_to(mask & outside_boilerplate)
            for mask in (is_article, is_main, has_content_token, is_title)
        ),
        *(nodes.relation_to(mask) for mask in (is_content_root, has_top_score)),
        nodes.relation_to(sum_over_children(is_title & outside_boilerplate) > 0),
    ]

    sibling_features = [
        n_children,
        n_children[parent] - 1,
        _safe_ratio(subtree_chars, subtree_chars[parent]),
        _safe_ratio(prose_chars, prose_chars[parent]),
        _safe_ratio(sum_over_children(link_density), n_children)[parent],
        _safe_ratio(sum_over_children(nodes.has(NODE_FLAGS["prose_tag"])), n_children)[
            parent
        ],
        _safe_ratio(sum_over_children(is_boilerplate), n_children)[parent],
    ]
    flag_features = map(nodes.has, NODE_FLAGS.values())
    return np.column_stack(
        [*density_features, *position_features, *sibling_features, *flag_features]
    ).astype(np.float32)


def decode(nodes: NodeArrays, log_probs: np.ndarray) -> np.ndarray:
    """Return the most likely joint labelling, given each node's log probability for each label.

    Descendants of boilerplate cannot be content, and descendants of content cannot be wrappers. Uses
    the Viterbi algorithm on a tree: compute the best subtree scores bottom-up, then assign labels top-down.
    """
    order = np.argsort(nodes.depth, kind="stable")
    levels = np.split(order, lengths_to_offsets(np.bincount(nodes.depth))[1:-1])
    best_scores = log_probs.copy()
    for level in levels[:0:-1]:
        best_by_parent_label = np.maximum.accumulate(best_scores[level, ::-1], axis=1)[
            :, ::-1
        ]
        np.add.at(best_scores, nodes.parent[level], best_by_parent_label)
    labels = np.full(len(order), WRAPPER)
    for level in levels:
        is_allowed = np.arange(3) >= labels[nodes.parent[level], None]
        labels[level] = np.where(is_allowed, best_scores[level], -np.inf).argmax(axis=1)
    return labels
