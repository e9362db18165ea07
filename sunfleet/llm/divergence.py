"""Measure how term distributions differ between the sources of a corpus, within each language.

A term's contribution to the chi-squared divergence of two sources depends only on its count in each. The divergence
can therefore be computed from their contingency table: the number of terms that occur a times in one source and b
times in the other. Given an indicator matrix with a column per source and count value, a single product with its
transpose yields the contingency tables of all pairs, and each cell is evaluated once however many terms it covers.

Probabilities are fixed-point integers scaled by `scale`, so results are exact and independent of partitioning.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunfleet.llm.batches import (
    TEXT_EXPR,
    to_binary_array,
    map_text_batches,
    get_binary_buffers,
)
from sunfleet.llm.text import count_pairs
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize
from sunfleet.session import get_compute_partition_count
from sunfleet.workspace import materialize

_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "low", "high", "shard"]
_SLICE_BYTES = 2**22
# Maximum terms and indicator columns per matrix product. Within these limits the result is exact in float32.
_TERMS_PER_PRODUCT = 4096
_COLUMNS_PER_PRODUCT = 512
# The square of a probability must fit in 63 bits.
_MAX_SCALE = 2**31
# Byte lookup table: lowercases ASCII letters, preserves non-ASCII bytes and maps term separators to 0.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 0x7F else ord(chr(byte).lower()) * chr(byte).isalpha()
        for byte in range(256)
    ],
    "u1",
)


class DivergenceOptions(NamedTuple):
    """Options for `source_divergence`.

    Terms must occur in at least `min_documents` documents of a language. `smoothing` is added to every count, and up
    to `top_terms` terms are reported per source. `sources_per_block` and `terms_per_shard` limit task memory and never
    change the result.
    """

    min_documents: int = 3
    smoothing: int = 1
    scale: int = 10**9
    top_terms: int = 200
    sources_per_block: int = 32
    terms_per_shard: int = 2**14

    def probability(self, count_col: str, total_col: str) -> str:
        """Build SQL for a count's fixed-point probability given a smoothed total. The product may exceed 64 bits."""
        return f"(1 + ({self.scale} * CAST({count_col} + {self.smoothing} AS decimal(19))) DIV {total_col})"


def _count_terms(batch: pa.RecordBatch) -> dict:
    """Return the occurrence count and document frequency of each term in a batch, per language and source."""
    data, offsets = get_binary_buffers(batch["text"])
    folded = _CASE_FOLD_TABLE.take(data)
    in_term = folded != 0
    follows_separator = np.append(True, ~in_term)
    follows_separator[offsets] = True
    is_term_start = in_term & follows_separator[:-1]
    letters = folded[in_term]
    terms = to_binary_array(
        letters, np.append(np.flatnonzero(is_term_start[in_term]), len(letters))
    ).dictionary_encode()
    terms_per_doc = np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets))
    doc_idx, term_idx, count = count_pairs(
        np.repeat(np.arange(len(batch)), terms_per_doc), terms.indices.to_numpy()
    )

    lang, source = (
        batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _GROUP_KEYS
    )
    _, first_rows, group_idx = np.unique(
        lang * len(batch) + source, return_index=True, return_inverse=True
    )
    doc_term_counts = pa.table(
        {"row": first_rows[group_idx][doc_idx], "term": term_idx, "count": count}
    )
    totals = doc_term_counts.group_by(["row", "term"], use_threads=False).aggregate(
        [("count", "sum"), ("count", "count")]
    )
    row_idx, term_idx, count, doc_freqs = (
        totals[name].to_numpy() for name in ("row", "term", "count_sum", "count_count")
    )
    counts = {
        "term": terms.dictionary.take(term_idx),
        "count": count,
        "n_texts": doc_freqs,
    }
    return {name: batch[name].take(row_idx) for name in _GROUP_KEYS} | counts


def _count_frequent_terms(
    documents: DataFrame, options: DivergenceOptions
) -> DataFrame:
    """Return the per-group `count` and per-language `lang_count` of terms that meet `min_documents`.

    `is_first` flags exactly one row per language and term.
    """
    counts = map_text_batches(
        documents,
        _count_terms,
        "lang string, source string, term binary, count bigint, n_texts bigint",
        _SLICE_BYTES,
    )
    term_window = "OVER (PARTITION BY lang, term)"
    return (
        summarize(
            counts,
            [*_GROUP_KEYS, "string(term) AS term"],
            "sum(count) AS count",
            "sum(n_texts) AS n_texts",
        )
        .selectExpr(
            "* EXCEPT (n_texts)",
            f"sum(count) {term_window} AS lang_count",
            f"sum(n_texts) {term_window} AS lang_texts",
            f"source = first(source) {term_window} AS is_first",
        )
        .where(f"lang_texts >= {options.min_documents}")
        .drop("lang_texts")
    )


def _compute_group_stats(
    documents: DataFrame, counts: DataFrame, options: DivergenceOptions
) -> Lookup:
    """Return each group's index within its language (`number`) and the smoothed group and language totals.

    Groups with no terms are included.
    """
    zero_counts = (
        documents.select(*_GROUP_KEYS)
        .distinct()
        .selectExpr("*", "0L AS count", "false AS is_first")
    )
    all_counts = counts.select(*zero_counts.columns).union(zero_counts)
    lang_window = "OVER (PARTITION BY lang)"
    return Lookup.of(
        summarize(
            all_counts,
            _GROUP_KEYS,
            "sum(count) AS total",
            "count_if(is_first) AS n_first",
        )
        .selectExpr(
            *_GROUP_KEYS,
            "total",
            "row_number() OVER (PARTITION BY lang ORDER BY source) - 1 AS number",
            f"count(*) {lang_window} AS n_sources",
            f"sum(n_first) {lang_window} AS n_terms",
            f"sum(total) {lang_window} AS lang_total",
        )
        .selectExpr(
            "* EXCEPT (total, lang_total)",
            f"total + {options.smoothing} * n_terms AS mass",
            f"lang_total + {options.smoothing} * n_terms AS lang_mass",
            f"greatest(ceil(n_terms / {options.terms_per_shard}), 1) AS n_shards",
        )
    )


class ContingencyTables(NamedTuple):
    """Each indicator column's `group` and count (`level`), and the number of terms each column pair shares (`together`)."""

    group: np.ndarray
    level: np.ndarray
    together: np.ndarray


def build_contingency_tables(counts: np.ndarray) -> Iterator[ContingencyTables]:
    """Yield pairwise contingency tables for a (terms, groups) count matrix, in term blocks that sum to the full tables.

    Terms with similar frequencies share count values, so after sorting by frequency the many rare terms need only a
    few columns.
    """
    counts, n_groups = counts[np.argsort(counts.sum(axis=1))], counts.shape[1]
    blocks = [
        counts[start : start + _TERMS_PER_PRODUCT]
        for start in range(0, len(counts), _TERMS_PER_PRODUCT)
    ]
    while blocks:
        block = blocks.pop()
        column_keys, column_idx = np.unique(
            block * n_groups + np.arange(n_groups), return_inverse=True
        )
        if len(column_keys) > _COLUMNS_PER_PRODUCT and len(block) > 1:
            blocks += np.array_split(block, 2)
            continue
        indicators = np.zeros((len(block), len(column_keys)), np.float32)
        np.put_along_axis(indicators, column_idx.reshape(block.shape), 1, axis=1)
        yield ContingencyTables(
            column_keys % n_groups,
            column_keys // n_groups,
            (indicators.T @ indicators).astype(np.int64),
        )


def _compute_tile_divergence(
    key: tuple[pa.Scalar, ...],
    counts: pa.Table,
    groups: pa.Table,
    options: DivergenceOptions,
) -> pa.Table:
    """Compute one term shard's contribution to the divergence `value` of each source pair from two blocks.

    Shard 0 adds a baseline that assumes zero counts for the whole vocabulary. Each shard then corrects the baseline
    for its own terms.
    """
    _, low_block, high_block, shard = (scalar.as_py() for scalar in key)
    groups = groups.sort_by("number")
    group_numbers = groups["number"].to_numpy()
    n_groups = len(groups)
    smoothed_totals = np.maximum(groups["mass"].to_numpy(), 1).astype(object)

    def compute_probabilities(
        group_idx: np.ndarray, term_counts: np.ndarray
    ) -> np.ndarray:
        return (
            1
            + options.scale
            * (term_counts.astype(object) + options.smoothing)
            // smoothed_totals[group_idx]
        ).astype(np.int64)

    terms = counts["term"].combine_chunks().dictionary_encode()
    matrix = np.zeros((len(terms.dictionary), n_groups), np.int64)
    matrix[
        terms.indices.to_numpy(),
        np.searchsorted(group_numbers, counts["number"].to_numpy()),
    ] = counts["count"].to_numpy()

    p_unseen = compute_probabilities(np.arange(n_groups), np.zeros(n_groups, np.int64))
    baseline_weight = groups["n_terms"][0].as_py() * (shard == 0) - len(matrix)
    divergence = baseline_weight * ((p_unseen[:, None] - p_unseen) ** 2 // p_unseen)
    for group_idx, term_counts, joint_counts in build_contingency_tables(matrix):
        (left, right), p = np.nonzero(joint_counts), compute_probabilities(
            group_idx, term_counts
        )
        np.add.at(
            divergence,
            (group_idx[left], group_idx[right]),
            joint_counts[left, right] * ((p[left] - p[right]) ** 2 // p[right]),
        )

    side = (
        group_numbers
        if low_block == high_block
        else group_numbers // options.sources_per_block
    )
    left, right = np.nonzero(side[:, None] != side)
    key_columns = {name: groups[name].take(left) for name in _GROUP_KEYS}
    return pa.table(
        key_columns
        | {"item": groups["source"].take(right), "value": divergence[left, right]}
    )


def _compute_pairwise_divergence(
    counts: DataFrame, groups: Lookup, options: DivergenceOptions
) -> DataFrame:
    """Compute the divergence of all source pairs within each language, tiled by source block pair and term shard."""
    block_size = options.sources_per_block
    n_partitions = get_compute_partition_count(counts.sparkSession)

    def group_by_tile(df: DataFrame, shard_expr: str, *columns: str):
        block_exprs = (
            f"number DIV {block_size} AS block",
            f"explode(sequence(0, (n_sources - 1) DIV {block_size})) AS other",
        )
        pair_exprs = "least(block, other) AS low", "greatest(block, other) AS high"
        paired = df.where("n_sources > 1").selectExpr("*", *block_exprs)
        tiled = paired.selectExpr(
            "lang", *pair_exprs, f"{shard_expr} AS shard", "number", *columns
        )
        # Both cogroup inputs derive from `groups`, so re-alias the columns to avoid ambiguous references in Spark.
        return (
            tiled.toDF(*tiled.columns)
            .repartition(n_partitions, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
        )

    def compute_tile(
        key: tuple[pa.Scalar, ...], tile_counts: pa.Table, tile_groups: pa.Table
    ) -> pa.Table:
        return _compute_tile_divergence(key, tile_counts, tile_groups, options)

    partial_divergences = (
        group_by_tile(counts, "pmod(xxhash64(term), n_shards)", "term", "count")
        .cogroup(
            group_by_tile(
                groups.table,
                "explode(sequence(0L, n_shards - 1))",
                "source",
                "mass",
                "n_terms",
            )
        )
        .applyInArrow(
            compute_tile, "lang string, source string, item string, value bigint"
        )
    )
    return summarize(partial_divergences, [*_GROUP_KEYS, "item"], "sum(value) AS value")


def _score_overused_terms(counts: DataFrame, options: DivergenceOptions) -> DataFrame:
    p = options.probability("count", "mass")
    q = options.probability("lang_count", "lang_mass")
    overused = counts.selectExpr(
        *_GROUP_KEYS, "term AS item", f"{p} AS p", f"{q} AS q"
    ).where("p > q")
    return overused.selectExpr(*_GROUP_KEYS, "item", "(p - q) * (p - q) DIV q AS value")


def _rank_within_group(scores: DataFrame, part: str) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    return scores.selectExpr(
        *_GROUP_KEYS, f"'{part}' AS part", "item", "value", rank_expr
    )


def source_divergence(
    documents: DataFrame, options: DivergenceOptions = DivergenceOptions()
) -> DataFrame:
    """Rank the most divergent sources and most overrepresented terms for each (`lang`, `source`) group.

    Takes documents with `lang`, `source` and `text`. Returns each group's `item`, `value` and `rank` for two values
    of `part`:

    - ``pair``: every other source in the language, scored by the sum of floor((p - q)^2 / q) over all retained terms,
      where p is the term's probability in the group and q is its probability in the other source.
    - ``term``: the top terms that are more probable in the group than in its language, scored by the same formula
      with q as the language-wide probability.

    Terms are runs of lowercased ASCII letters and non-ASCII characters. A null language, source or text is treated as
    an empty string, and groups with no terms are still compared. Texts are never truncated, duplicate rows are each
    counted, and ties are broken by item. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < options.scale <= _MAX_SCALE or options.smoothing < 1:
        raise ValueError(
            f"the scale must be from 1 to {_MAX_SCALE}, and the smoothing at least 1"
        )
    key_exprs = (
        f"make_valid_utf8(coalesce({name}, '')) AS {name}" for name in _GROUP_KEYS
    )
    normalized = documents.selectExpr(*key_exprs, f"{TEXT_EXPR} AS text")
    counts = materialize(_count_frequent_terms(normalized, options))
    groups = _compute_group_stats(normalized, counts, options)
    counts = groups.attach(counts, _GROUP_KEYS)
    top_terms = _rank_within_group(
        _score_overused_terms(counts, options), "term"
    ).where(f"rank <= {options.top_terms}")
    return _rank_within_group(
        _compute_pairwise_divergence(counts, groups, options), "pair"
    ).union(top_terms)
