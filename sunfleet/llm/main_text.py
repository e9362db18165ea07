"""Main text extraction from web pages using gradient-boosted trees over DOM nodes.

For each element and text node, the model estimates whether its subtree contains main text. Decoding then selects the
most likely set of nodes such that no node is kept under a dropped ancestor. As a result, a long user comment is
dropped with its thread, while a one-word line is kept with its article.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunfleet.llm.batches import (
    map_text_batches,
    pack_matrix,
    apply_text_udf,
    unpack_matrix,
)
from sunfleet.llm.dom import ROLES, SEPARATORS, Nodes, parse_pages
from sunfleet.llm.learning import bounded_sample, sigmoid
from sunfleet.llm.node_features import node_features
from sunfleet.llm.page_layouts import example_page
from sunfleet.models.cart import RankEncodedFeatures, grow_trees
from sunfleet.models.model import Trees
from sunfleet.session import ship_package
from sunfleet.workspace import materialize

_LEARNING_RATE = 0.4
# Added to each leaf's weight so that a few outliers cannot produce a large leaf value.
_L2_REGULARIZATION = 3.0
# Confidently classified nodes keep a minimum weight so that later trees do not regress on similar nodes. To speed up
# training, they are split into `_N_SHIFTS` folds that are used round-robin.
_MIN_HESSIAN = 0.02
_N_SHIFTS = 8
_MAX_CANDIDATES = 16


def decode(nodes: Nodes, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log odds and includes each kept node's parent. Ties are dropped."""
    subtree_scores = log_odds.tolist()
    parents = nodes.parent.tolist()
    for node in np.flatnonzero(nodes.depth)[::-1].tolist():
        if subtree_scores[node] > 0:
            subtree_scores[parents[node]] += subtree_scores[node]
    return nodes.above(np.array(subtree_scores) <= 0) == 0


def _join_page_texts(nodes: Nodes, keep_mask: np.ndarray) -> dict:
    runs = np.flatnonzero(keep_mask & nodes.has_role("text"))
    runs_by_page = np.split(
        runs, np.searchsorted(runs, np.flatnonzero(nodes.depth == 0)[1:])
    )
    return {
        "main_text": [nodes.joined(page_runs.tolist()) for page_runs in runs_by_page]
    }


def _with_main_text(pages: DataFrame, extract_fn) -> DataFrame:
    html_df = pages.selectExpr("struct(*) AS page", "html AS text")
    return html_df.select(
        "page",
        apply_text_udf(html_df, extract_fn, "main_text string")["main_text"].alias(
            "main_text"
        ),
    )


class MainTextExtractor(NamedTuple):
    """Tree ensemble whose leaf values sum to the log odds that a node contains main text."""

    trees: list[Trees]

    def _extract(self, pages: pa.Array) -> dict:
        nodes = parse_pages(pages.to_pylist())
        features = node_features(nodes)
        log_odds = sum(
            (next(tree.values_at(features, [np.inf]))[0] for tree in self.trees),
            np.zeros(len(nodes.end)),
        )
        return _join_page_texts(
            nodes, decode(nodes, np.where(nodes.hidden, -np.inf, log_odds))
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add or replace the `text` column with the main text of `html`, preserving all rows and other columns.

        Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
        in document order. Null or empty pages and pages without main text yield an empty string. Malformed markup is
        repaired, and page length and depth are unlimited. Duplicate rows are kept. Empty input returns no rows.
        """
        page = col("page").withField("text", col("main_text"))
        return (
            _with_main_text(pages, self._extract)
            .select(page.alias("page"))
            .select("page.*")
        )


def _extract_landmark_text(pages: pa.Array) -> dict:
    """Extract the text of each page's innermost landmark.

    The text is empty unless there is exactly one such landmark and it has no named, hidden or boilerplate descendants.
    """
    nodes = parse_pages(pages.to_pylist())
    is_landmark = nodes.has_role("landmark")
    roots = np.flatnonzero(nodes.depth == 0)
    is_innermost = is_landmark & (nodes.below(is_landmark) == 1)
    in_landmark = nodes.above(is_innermost) > 0
    is_ambiguous = (
        in_landmark
        & ~is_innermost
        & (nodes.has_role("furniture") | (nodes.tokens + nodes.hidden > 0))
    )
    is_eligible = (nodes.below(is_innermost)[roots] == 1) & (
        nodes.below(is_ambiguous)[roots] == 0
    )
    return _join_page_texts(nodes, in_landmark & is_eligible[nodes.page])


def weakly_label_pages(pages: DataFrame, max_pages: int = 200) -> DataFrame:
    """Sample up to `max_pages` pages and label those with an unambiguous ``article`` or ``main`` element.

    Returns `html` and `main_text`. The labels depend only on tags, so the model can learn what the ids and classes
    around an article indicate.
    """
    sample = bounded_sample(
        pages.select("page_id", "html"), max_pages, "page_id, html"
    ).select("html")
    return materialize(
        _with_main_text(sample, _extract_landmark_text).select("page.html", "main_text")
    ).where("main_text != ''")


def generate_synthetic_pages(spark: SparkSession, n_pages: int = 900) -> DataFrame:
    """Generate `html` and `main_text` for synthetic pages with common layouts."""
    ship_package(spark)

    def generate_batches(batches):
        for batch in batches:
            pages = zip(*map(example_page, batch["id"].to_pylist()), strict=True)
            yield pa.record_batch(list(pages), names=["html", "main_text"])

    return spark.range(n_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


def _match_main_text_runs(nodes: Nodes, runs: list[int], lines: set[str]) -> list[int]:
    """Return the text runs of a block that match a line of main text, or an empty list.

    Tries the whole block, then the block without any inline elements, then without one inline element at a time.
    """
    inline_nodes = [
        node
        for node in range(runs[0] - 1, runs[-1])
        if nodes.role[node] == list(ROLES).index("inline")
    ]
    for excluded_nodes in (
        [],
        inline_nodes,
        *([node] for node in inline_nodes[:_MAX_CANDIDATES]),
    ):
        excluded_runs = {
            run for node in excluded_nodes for run in range(node, nodes.end[node])
        }
        if (
            nodes.joined(
                candidate_runs := [run for run in runs if run not in excluded_runs]
            )
            in lines
        ):
            return candidate_runs
    return []


def _label_nodes(batch: pa.RecordBatch) -> dict:
    nodes = parse_pages(batch["text"].to_pylist())
    page_idx = nodes.page
    lines_by_page = [set(text.split("\n")) for text in batch["main_text"].to_pylist()]
    is_main = np.zeros(len(page_idx), bool)
    runs = np.flatnonzero(nodes.has_role("text"))
    for block in np.split(
        runs, np.flatnonzero(nodes.gap[runs] == SEPARATORS.index("\n"))
    )[1:]:
        is_main[
            _match_main_text_runs(
                nodes, block.tolist(), lines_by_page[page_idx[block[0]]]
            )
        ] = True
    return {
        "features": pack_matrix(node_features(nodes).T),
        "holds_main": nodes.below(is_main) > 0,
    }


def fit_boosted_trees(
    matrix: np.ndarray, labels: np.ndarray, n_trees: int, max_depth: int
) -> list[Trees]:
    """Fit trees by Newton boosting with logistic loss. `matrix` has shape (n_features, n_nodes)."""
    features = RankEncodedFeatures(matrix.astype(np.int16))
    log_odds = np.zeros(len(labels))
    trees = []
    for iteration in range(n_trees):
        probability = sigmoid(log_odds)
        hessian = np.maximum(probability * (1 - probability), _MIN_HESSIAN)
        in_fold = np.arange(len(labels)) % _N_SHIFTS == iteration % _N_SHIFTS
        weights = hessian * np.where(
            np.abs(labels - probability) > _MIN_HESSIAN, 1, _N_SHIFTS * in_fold
        )
        if not weights.any():
            break
        tree = grow_trees(
            features,
            (labels - probability) / hessian,
            weights[None],
            max_depth,
            iteration,
        )
        trees.append(
            tree._replace(
                value=_LEARNING_RATE
                * tree.value
                * tree.weight
                / (tree.weight + _L2_REGULARIZATION)
            )
        )
        log_odds += next(trees[-1].values_at(features.matrix, [np.inf]))[0]
    return trees


def fit_extractor(
    labeled_pages: DataFrame,
    n_trees: int = 40,
    max_depth: int = 6,
    max_training_nodes: int = 80_000,
) -> MainTextExtractor:
    """Train an extractor on pages with `html` and `main_text` (one line per block).

    Uses Newton boosting with logistic loss on at most `max_training_nodes` distinct nodes. If there are no training
    nodes, the extractor returns empty text for every page.
    """
    pages = labeled_pages.where("html IS NOT NULL AND main_text IS NOT NULL")
    pages = pages.selectExpr("make_valid_utf8(html) AS text", "main_text")
    nodes = materialize(
        map_text_batches(
            pages, _label_nodes, "features binary, holds_main boolean"
        ).distinct()
    )
    sample = bounded_sample(nodes, max_training_nodes, "features").toArrow()
    if not len(sample):
        return MainTextExtractor([])

    sample = sample.sort_by([("features", "ascending"), ("holds_main", "ascending")])
    matrix = unpack_matrix(sample["features"], np.uint8, -1).T
    return MainTextExtractor(
        fit_boosted_trees(matrix, sample["holds_main"].to_numpy(), n_trees, max_depth)
    )


def extract_main_text(pages: DataFrame, max_training_pages: int = 200) -> DataFrame:
    """Train an extractor and apply `MainTextExtractor.extract` to unlabeled pages (`page_id`, `html`).

    The training set combines the built-in synthetic layouts with up to `max_training_pages` weakly labeled pages.
    """
    labeled_pages = generate_synthetic_pages(pages.sparkSession).unionByName(
        weakly_label_pages(pages, max_training_pages)
    )
    return fit_extractor(labeled_pages).extract(pages)
