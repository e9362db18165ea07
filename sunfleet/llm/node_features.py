"""DOM node features: markup, attribute tokens, text density, position and siblings."""

import numpy as np

from sunfleet.llm.dom import ROLES, SEPARATORS, Nodes
from sunfleet.llm.page_names import (
    CLASS_AMONG_WORDS,
    ID_ALONE,
    N_TOKEN_SLOTS,
    NAME_KINDS,
)

_SHORT_LINE_CHARS = 30


def _share(part: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.ceil(20 * part / np.maximum(total, 1))


def _log_bin(count: np.ndarray) -> np.ndarray:
    return np.ceil(2 * np.log2(1 + count))


class _NodeAggregates:
    """Subtree, ancestor and sibling aggregates shared by the feature groups."""

    def __init__(self, nodes: Nodes):
        self.nodes = nodes
        self.parent = nodes.parent
        self.root = np.flatnonzero(nodes.depth == 0)[nodes.page]
        self.chars = nodes.below(nodes.chars)
        self.link_chars = nodes.below(nodes.link_chars)
        self.prose = self.chars - self.link_chars
        self.blocks = nodes.below(nodes.gap == SEPARATORS.index("\n"))
        self.is_landmark = nodes.has_role("landmark")
        self.is_content = nodes.hint("content") > 0
        self.in_code = self.within(nodes.has_role("code") | nodes.has_role("listing"))
        self.has_paragraph = self.holds(nodes.has_role("paragraph"))

        # Ignore hints on a wrapper around the title and most of the page: its name says nothing about its content.
        has_article = self.holds(nodes.has_role("title")) & self.has_paragraph
        self.is_part = (
            ~(has_article & (2 * self.prose > self.prose[self.root])) & ~self.in_code
        )
        is_site_header = nodes.has_role("header") & ~self.within(
            self.is_landmark | self.is_content
        )
        self.is_marked_aside = (
            nodes.has_role("furniture") & self.is_part
            | is_site_header
            | (nodes.hidden > 0)
        )
        self.suspicion = (
            np.max(
                [nodes.hint(kind) for kind in NAME_KINDS if kind != "content"], axis=0
            )
            * self.is_part
        )
        self.is_suspect = self.within(
            self.is_marked_aside | (self.suspicion >= ID_ALONE)
        )
        self.is_title = nodes.has_role("title") & ~self.is_suspect
        _, group_ids, group_sizes = np.unique(
            (nodes.parent << 32) + nodes.pattern,
            return_inverse=True,
            return_counts=True,
        )
        self.n_alike = group_sizes[group_ids]

    def holds(self, mask: np.ndarray) -> np.ndarray:
        return self.nodes.below(mask) > 0

    def within(self, mask: np.ndarray) -> np.ndarray:
        return self.nodes.above(mask) > 0

    def among_siblings(self, values: np.ndarray | int) -> np.ndarray:
        return np.bincount(
            self.parent, values * (self.nodes.depth > 0), len(self.parent)
        )[self.parent]

    def before(self, values: np.ndarray, start: np.ndarray) -> np.ndarray:
        prefix_sum = np.cumsum(values) - values
        return prefix_sum - prefix_sum[start]

    def markup(self) -> list[np.ndarray]:
        nodes = self.nodes
        boilerplate_chars = self.nodes.below(self.nodes.chars * self.is_suspect)
        columns = [*map(nodes.has_role, ROLES), nodes.role[self.parent], self.in_code]
        columns += [
            self.within(nodes.has_role(role))
            for role in ("paragraph", "heading", "item", "inline")
        ]
        for mask in (
            self.is_landmark & ~self.is_suspect,
            self.is_content & ~self.is_suspect,
            self.is_title,
        ):
            has_match = self.holds(mask)
            columns += [
                self.within(mask),
                has_match,
                has_match[self.parent],
                has_match[self.root],
            ]
        boilerplate_share = _share(boilerplate_chars, self.chars)
        return [
            *columns,
            self.within(self.is_marked_aside),
            self.is_suspect,
            boilerplate_share,
            boilerplate_share[self.root],
        ]

    def names(self) -> list[np.ndarray]:
        columns = [self.nodes.tokens >> slot & 1 for slot in range(N_TOKEN_SLOTS)]
        for hint in (*map(self.nodes.hint, NAME_KINDS), self.suspicion):
            inherited = (
                self.within((hint >= threshold) & self.is_part)
                for threshold in (1, ID_ALONE, CLASS_AMONG_WORDS)
            )
            columns += [hint, np.sum(list(inherited), axis=0)]
        return columns

    def density(self) -> list[np.ndarray]:
        nodes, chars = self.nodes, self.chars
        is_link_list = (
            (2 * self.link_chars > chars)
            & (self.blocks > 1)
            & ~self.holds(self.is_title)
        )
        return [
            _log_bin(chars),
            _log_bin(self.blocks),
            _log_bin(chars / np.maximum(self.blocks, 1)),
            _log_bin(chars / (nodes.end - np.arange(len(chars)))),
            _share(self.link_chars, chars),
            _log_bin(100 * nodes.below(nodes.stops) / np.maximum(chars, 1)),
            _share(self.prose, self.prose[self.root]),
            self.has_paragraph,
            self.within(is_link_list & ~self.has_paragraph),
        ]

    def place(self) -> list[np.ndarray]:
        """Compute position features within the page and relative to the likely article.

        The reference points are the innermost landmark, content container and element enclosing a title and its text.
        """
        nodes, root = self.nodes, self.root
        columns = [
            _log_bin(nodes.depth),
            _share(self.before(nodes.chars, root), self.chars[root]),
        ]
        has_article = self.holds(self.is_title) & self.holds(
            nodes.has_role("paragraph") & ~self.is_suspect
        )
        is_landmark = self.is_landmark & ~self.is_suspect
        for mask in (
            has_article & self.is_landmark,
            has_article & self.is_content,
            has_article,
            is_landmark,
        ):
            is_innermost = mask & (nodes.below(mask) == 1)
            is_first = is_innermost & (self.before(is_innermost, root) == 0)
            is_outside = (
                self.holds(is_first)[root]
                & ~self.within(is_first)
                & ~self.holds(is_first)
            )
            columns += [
                self.within(is_first),
                is_outside,
                is_outside & (self.before(is_first, root) > 0),
            ]
        return [*columns, self.before(self.is_title, root) > 0]

    def siblings(self) -> list[np.ndarray]:
        nodes = self.nodes
        parent = self.parent
        prose = self.prose
        max_child_prose = np.zeros_like(prose)
        n_siblings = self.among_siblings(1)
        np.maximum.at(max_child_prose, parent, prose * (nodes.depth > 0))
        next_sibling = np.minimum(nodes.end, len(parent) - 1)
        has_next = nodes.end < nodes.end[parent]
        has_title_sibling = self.among_siblings(self.is_title) > 0
        return [
            _log_bin(n_siblings),
            has_next,
            has_next & self.has_paragraph[next_sibling],
            has_next * _share(self.link_chars, self.chars)[next_sibling],
            _log_bin(self.n_alike),
            _log_bin(self.n_alike[parent]),
            has_title_sibling,
            has_title_sibling[parent],
            _log_bin(self.among_siblings(self.chars) / np.maximum(n_siblings, 1)),
            _share(prose, prose[parent]),
            _share(
                self.among_siblings(prose * nodes.has_role("paragraph")),
                prose[self.root],
            ),
            _share(prose, max_child_prose[parent]) * (nodes.depth > 0),
            _share(self.link_chars[parent], self.chars[parent]),
            _share(self.before(nodes.chars, parent), self.chars[parent]),
        ]

    def threads(self) -> list[np.ndarray]:
        """Compute features that distinguish comment threads from article sections.

        Comments are containers that share a template and start with a short line. Sections start with a heading.
        """
        nodes, last_idx = self.nodes, len(self.parent) - 1
        first_run = np.minimum.accumulate(
            np.where(nodes.chars > 0, np.arange(last_idx + 1), last_idx)[::-1]
        )[::-1]
        line_ids = np.cumsum(nodes.gap == SEPARATORS.index("\n"))
        starts_with_short_line = (
            np.bincount(line_ids, nodes.chars)[line_ids[first_run]] < _SHORT_LINE_CHARS
        )
        starts_with_heading = self.within(
            nodes.has_role("heading") | nodes.has_role("title")
        )[first_run]
        is_container = (
            nodes.has_role("container") | nodes.has_role("item") | self.is_landmark
        ) & (self.blocks > 1)
        is_comment = (
            is_container
            & starts_with_short_line
            & ~starts_with_heading
            & (self.blocks < 5)
            & (self.n_alike > 1)
        )
        comment_share = _share(
            nodes.below(nodes.chars * self.within(is_comment)), self.chars
        )
        has_paragraph_child = (
            np.bincount(self.parent, nodes.has_role("paragraph"), last_idx + 1) > 0
        )
        is_section = is_container & starts_with_heading & has_paragraph_child
        in_thread = self.within(
            (comment_share > 13) & ~self.holds(self.is_title) & ~has_paragraph_child
        )
        in_hinted_boilerplate = self.within((self.suspicion >= ID_ALONE) & ~is_section)
        return [
            self.within(is_comment),
            comment_share,
            in_thread,
            is_section,
            in_hinted_boilerplate,
        ]


def node_features(nodes: Nodes) -> np.ndarray:
    """Build a uint8 feature matrix of shape (n_features, n_nodes).

    Ratios are binned in steps of 5%, and counts in steps of 0.5 on a log2 scale.
    """
    agg = _NodeAggregates(nodes)
    groups = (
        agg.markup(),
        agg.names(),
        agg.density(),
        agg.place(),
        agg.siblings(),
        agg.threads(),
    )
    return np.array([column.astype(np.uint8) for group in groups for column in group])
