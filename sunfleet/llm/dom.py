"""Parse HTML pages into DOM trees stored as flat arrays."""

import html
import re
from collections import Counter
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from sunfleet.llm.page_names import NAME_KINDS, AttributeFeatures, naming

# HTML tags by role. Unlisted elements are inline and become nodes only if they have attribute features.
ROLES = {
    "container": "address caption center dd details div dt fieldset hgroup legend section summary",
    "paragraph": "blockquote figcaption figure p",
    "listing": "pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dl ol ul",
    "item": "li",
    "table": "table tbody td tfoot th thead tr",
    "landmark": "article main",
    "header": "header",
    "furniture": "aside dialog footer form menu nav",
    "code": "code kbd samp",
    "byline": "cite time",
    "inline": "",
    "text": "",
}
# Separators between a text run and the previous one.
SEPARATORS = ("", " ", "\n")

_ROLE_BY_TAG = {
    tag: role_id for role_id, tags in enumerate(ROLES.values()) for tag in tags.split()
}
_FIRST_INLINE_ROLE, _INLINE_ROLE, _TEXT_ROLE = map(
    list(ROLES).index, ("code", "inline", "text")
)
_SPACE, _NEW_BLOCK = 1, 2
# Elements whose content is not visible prose.
_SKIPPED_TAGS = "audio button canvas iframe noscript object script select style svg template textarea title video".split()
_SKIPPED_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in _SKIPPED_TAGS
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.DOTALL,
)


class Nodes(NamedTuple):
    """Elements and text runs in document order. A node's subtree spans from its own index to `end` (exclusive).

    Elements populate the `AttributeFeatures` fields. Text runs populate the counts and `gap`, an index into
    `SEPARATORS`.
    """

    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    role: np.ndarray
    hints: np.ndarray
    hidden: np.ndarray
    tokens: np.ndarray
    pattern: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    stops: np.ndarray
    gap: np.ndarray
    texts: dict[int, str]

    def hint(self, kind: str) -> np.ndarray:
        return self.hints >> 3 * list(NAME_KINDS).index(kind) & 7

    def has_role(self, role: str) -> np.ndarray:
        return self.role == list(ROLES).index(role)

    @property
    def page(self) -> np.ndarray:
        return np.cumsum(self.depth == 0) - 1

    def joined(self, runs: list[int]) -> str:
        """Concatenate text runs, joining each consecutive pair with the strongest separator found between them."""
        gaps = (
            self.gap[previous + 1 : run + 1].max() for previous, run in pairwise(runs)
        )
        return "".join(
            SEPARATORS[gap] + self.texts[run]
            for run, gap in zip(runs, chain([0], gaps), strict=False)
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(self.end) + 1)[:-1])


class _PageParser:
    """Parser that appends one page's nodes to a list of rows, recovering from unclosed and unmatched tags."""

    def __init__(self, rows: list[list[int]], texts: dict[int, str]):
        self._rows, self._texts = rows, texts
        self._open = [("", len(rows))]
        self._n_open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._gap = _NEW_BLOCK
        # For each open inline node, the number of open nested elements with the same tag but no attribute features.
        self._namesakes: list[int] = []
        rows.append([len(rows), *[0] * 11])

    def read(self, page: str) -> None:
        position, unclosed_tags = 0, set()
        while match := _MARKUP_PATTERN.search(page, position):
            if match.start() > position:
                self._add_text(page[position : match.start()])
            (closing_slash, tag, attributes), position = match.groups(""), match.end()
            tag = tag.lower()
            if _ROLE_BY_TAG.get(tag, _INLINE_ROLE) < _FIRST_INLINE_ROLE:
                self._end_block()
                self._in_link &= not closing_slash
                self._close(tag) if closing_slash else self._start(tag, attributes)
            elif tag not in _SKIPPED_END_TAG_PATTERNS:
                self._inline(tag, attributes, bool(closing_slash))
            elif not (
                closing_slash or attributes.endswith("/") or tag in unclosed_tags
            ):
                if end_match := _SKIPPED_END_TAG_PATTERNS[tag].search(page, position):
                    position = end_match.end()
                elif tag in ("script", "style"):
                    position = len(page)
                else:
                    unclosed_tags.add(tag)
        self._add_text(page[position:])
        self._end_block()
        while self._open:
            self._pop()

    def _add_text(self, raw: str) -> None:
        self._pieces.append(text := html.unescape(raw))
        self._link_chars += len(text) * self._in_link

    def _inline(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        matches_open_inline = bool(self._namesakes) and self._open[-1][0] == tag
        if tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif is_end_tag and matches_open_inline and self._namesakes[-1]:
            self._namesakes[-1] -= 1
        elif is_end_tag and self._n_open[tag] > 0:
            self._end_run()
            self._close(tag)
        elif (
            is_end_tag
            or tag in _VOID_TAGS
            or tag in ("html", "body")
            or attributes.endswith(('"/', " /"))
        ):
            pass
        elif tag in _ROLE_BY_TAG or (attributes and any(naming(tag, attributes)[:3])):
            self._end_run()
            self._push(tag, attributes)
            self._namesakes.append(0)
        elif matches_open_inline:
            self._namesakes[-1] += 1
        if tag == "a":
            self._in_link = not is_end_tag

    def _end_run(self) -> None:
        raw = "".join(self._pieces)
        if text := " ".join(raw.split()):
            node = len(self._rows)
            gap = max(self._gap, _SPACE * raw[0].isspace())
            counts = [
                len(text),
                min(self._link_chars, len(text)),
                text.count(".") + text.count(","),
            ]
            self._rows.append(
                [
                    self._open[-1][1],
                    node + 1,
                    len(self._open),
                    _TEXT_ROLE,
                    *AttributeFeatures(),
                    *counts,
                    gap,
                ]
            )
            self._texts[node], self._gap = text, 0
        self._pieces, self._link_chars, self._gap = (
            [],
            0,
            max(self._gap, _SPACE * raw[-1:].isspace()),
        )

    def _end_block(self) -> None:
        if self._pieces:
            self._end_run()
        self._gap = _NEW_BLOCK
        while self._namesakes:
            self._pop()

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        self._push(tag, attributes)

    def _push(self, tag: str, attributes: str) -> None:
        role = _ROLE_BY_TAG.get(tag, _INLINE_ROLE)
        self._rows.append(
            [
                self._open[-1][1],
                0,
                len(self._open),
                role,
                *naming(tag, attributes),
                0,
                0,
                0,
                0,
            ]
        )
        self._open.append((tag, len(self._rows) - 1))
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            self._pop()

    def _pop(self) -> None:
        tag, node = self._open.pop()
        self._n_open[tag] -= 1
        del self._namesakes[-1:]
        self._rows[node][1] = len(self._rows)


def parse_pages(pages: list[str]) -> Nodes:
    """Parse one or more HTML pages into `Nodes`.

    Each page has a root node at depth 0 that is its own parent and represents both ``html`` and ``body``.
    """
    rows, texts = [], {}
    for page in pages:
        _PageParser(rows, texts).read(page)
    return Nodes(*np.array(rows).T.copy(), texts)
