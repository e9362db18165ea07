"""Filtering documents by counting rules and by how much they resemble trusted text, with built-in functions only.

Two multinomials over hashed word n-grams describe the trusted target and the raw corpus (Xie et al., "Data selection
for language models via importance resampling", 2023). A document's score is its log-likelihood ratio under the two,
per n-gram. Nothing is resampled: every document is held against one threshold.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, get, greatest, lit, pmod, split

from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize
from sunfleet.workspace import materialize, materialize_with_metrics

RULE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
_SYMBOL_PATTERN = "r'[#*$%&|<>]'"
_WINDOW_WORDS = 3
# Log ratios are whole multiples of one over this, so their sums are exact in any order.
_STEPS_PER_NAT = 2**20
# Scores are rounded down to such grades for the threshold, which bounds the state of its exact percentiles.
_BINS_PER_NAT = 2**14
_TRUSTED_PER_HELD_OUT = 5


class QualityRules(NamedTuple):
    """A document needs `min_words`, of which at most `max_repeat_percent` lie in repeated windows of three words.

    Its n-grams of up to `max_order` words are hashed into `n_buckets`. Its score must reach `threshold`. If that is
    None, it lies `tolerance` times as far below the median of held-out trusted documents as their lowest tenth does.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_order: int = 2
    n_buckets: int = 2**14
    threshold: float | None = None
    tolerance: float = 6.0


def _with_ngrams(rows: DataFrame, max_order: int) -> DataFrame:
    """Add the `words` of each `text`, and as ``grams_<k>`` a 64-bit hash of every run of k of them."""
    rows = rows.selectExpr(
        "*", f"regexp_extract_all(text, {_WORD_PATTERN}, 0) AS words"
    )
    rows = rows.selectExpr("*", "transform(words, word -> xxhash64(word)) AS grams_1")
    for order in range(2, max_order + 1):
        n_grams = f"greatest(size(grams_1) - {order - 1}, 0)"
        heads = f"slice(grams_{order - 1}, 1, {n_grams})"
        lasts = f"slice(grams_1, {order}, {n_grams})"
        grams = f"zip_with({heads}, {lasts}, (head, last) -> xxhash64(head, last))"
        rows = rows.selectExpr("*", f"{grams} AS grams_{order}")
    return rows


def _features_expr(rules: QualityRules) -> str:
    return f"concat({', '.join(f'grams_{order}' for order in range(1, rules.max_order + 1))})"


def _with_rule_counts(rows: DataFrame) -> DataFrame:
    """Add the `RULE_COUNTS` to rows of `_with_grams`.

    Windows are first sorted as single numbers, half hash and half position. Only those that share a hash are then
    compared by their words, so repeats are found exactly and no text costs more than a sort.
    """

    def beside_equal(items: str, value: str) -> str:
        own, before, after = (
            value.format(item)
            for item in ("item", f"get({items}, at - 1)", f"get({items}, at + 1)")
        )
        return f"filter({items}, (item, at) -> {own} = {before} OR {own} = {after})"

    start = f"int(key & {2**32 - 1})"
    phrase = f"concat_ws(' ', {', '.join(f'words[{start} + {step}]' for step in range(_WINDOW_WORDS))})"
    window = f"struct({phrase} AS phrase, {start} AS first, {start} + {_WINDOW_WORDS - 1} AS last)"
    suspects = (
        f"transform({beside_equal('keys', 'shiftright({}, 32)')}, key -> {window})"
    )
    covered = f"transform({beside_equal('windows', '{}.phrase')}, own -> sequence(own.first, own.last))"
    keys = f"transform(grams_{_WINDOW_WORDS}, (gram, at) -> shiftleft(gram, 32) | at)"
    return (
        rows.selectExpr(
            "*",
            f"sort_array({keys}) AS keys",
            rf"filter(split(text, '\n'), line -> line RLIKE {_WORD_PATTERN}) AS lines",
        )
        .selectExpr("*", f"sort_array({suspects}) AS windows")
        .selectExpr(
            "*",
            "bigint(size(words)) AS n_words",
            "bigint(length(concat_ws('', words))) AS word_chars",
            f"bigint(regexp_count(text, {_SYMBOL_PATTERN})) AS n_symbols",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"bigint(size(array_distinct(flatten({covered})))) AS n_repeat_words",
        )
    )


def compute_log_ratios(
    rows: DataFrame, rules: QualityRules = QualityRules()
) -> list[int]:
    """By bucket: how much likelier it is in the `text` that `is_target` than in all, as a logarithm in whole steps.

    The raw counts are smoothed by one, and the target by as many n-grams drawn from the raw corpus. So a bucket
    without evidence counts for nothing, and neither does any if there is no target.
    """
    size = rules.n_buckets
    grams = _with_ngrams(rows, rules.max_order)
    counts, totals = materialize_with_metrics(
        summarize(
            grams.selectExpr(
                "is_target", f"explode_outer({_features_expr(rules)}) AS gram"
            ).where("gram IS NOT NULL"),
            [f"pmod(gram, {size}) AS bucket"],
            "count(*) AS n_raw",
            "count_if(is_target) AS n_target",
        ),
        "coalesce(sum(n_raw), 0) AS n_raw",
        "coalesce(sum(n_target), 0) AS n_target",
    )
    raw = f"((n_raw + 1D) / {totals['n_raw'] + size})"
    target = f"((n_target + {size} * {raw}) / {totals['n_target'] + size})"
    seen = dict(
        counts.selectExpr(
            "bucket", f"int(rint({_STEPS_PER_NAT} * ln({target} / {raw})))"
        ).collect()
    )
    return [seen.get(bucket, 0) for bucket in range(size)]


def _with_score(rows: DataFrame, ratios: list[int], rules: QualityRules) -> DataFrame:
    # As text the table reaches the plan in one call, where it is folded into a constant array.
    table = split(lit(",".join(map(str, ratios))), ",").cast("array<int>")

    def add(steps: Column, gram: Column) -> Column:
        return steps + get(table, pmod(gram, lit(rules.n_buckets)).cast("int"))

    total = aggregate("features", lit(0).cast("bigint"), add)
    score = total / greatest(F.size("features"), lit(1)) / _STEPS_PER_NAT
    return rows.selectExpr("*", f"{_features_expr(rules)} AS features").select(
        "*", score.alias("score")
    )


def _calibrate_threshold(held_out: DataFrame, tolerance: float) -> float:
    grade = f"floor(score * {_BINS_PER_NAT})"
    low, middle = held_out.selectExpr(
        *(f"percentile({grade}, {share})" for share in (0.1, 0.5))
    ).first()
    return (
        (middle - tolerance * (middle - low)) / _BINS_PER_NAT
        if low != middle
        else float("-inf")
    )


def apply_quality_rules(
    documents: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Judge documents (`doc_id`, `text`), given the `doc_id` of some that are `trusted` to be good.

    Every row gets the `RULE_COUNTS`, whether it has `base_failed` the counting rules, its `score`, the `threshold`, and
    whether it is `kept`: if it passes the rules and its score reaches the threshold, so a tie stays. A fifth of the
    trusted texts is left out of the target and sets the threshold, since the others would score too well.

    Words are runs of anything but ASCII white space. A null text is an empty one, which counts and scores 0. Texts
    of any length are read whole. Repeated rows count and are judged each time, and a null id is never trusted. Other
    columns are ignored. If no held-out scores differ, the counting rules decide alone. No rows give none.
    """
    if min(rules.max_order, rules.n_buckets) < 1:
        raise ValueError(
            "the n-grams need an order and a number of buckets of at least 1"
        )
    known = Lookup.of(
        trusted.select("doc_id").distinct().selectExpr("doc_id", "true AS is_trusted")
    )
    rows = known.attach(
        documents.select("doc_id", "text"), ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "make_valid_utf8(coalesce(text, '')) AS text",
        f"is_trusted IS NOT NULL AND pmod(xxhash64(text), {_TRUSTED_PER_HELD_OUT}) = 0 AS is_held_out",
        "is_trusted IS NOT NULL AND NOT is_held_out AS is_target",
    )
    counted = _with_rule_counts(_with_ngrams(rows, max(rules.max_order, _WINDOW_WORDS)))
    fails = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    scored = _with_score(counted, compute_log_ratios(rows, rules), rules)
    scored = materialize(
        scored.selectExpr(
            "doc_id", *RULE_COUNTS, f"{fails} AS base_failed", "score", "is_held_out"
        )
    )

    threshold = rules.threshold
    if threshold is None:
        threshold = _calibrate_threshold(
            scored.where("is_held_out AND NOT base_failed"), rules.tolerance
        )
    judged = scored.drop("is_held_out").withColumn("threshold", lit(float(threshold)))
    return judged.selectExpr("*", "NOT base_failed AND score >= threshold AS kept")
