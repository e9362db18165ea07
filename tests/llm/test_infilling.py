import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunfleet.llm import queries, queries_sql
from sunfleet.llm.fenwick import FenwickTree
from sunfleet.llm.infilling import (
    InfillingOptions,
    fill_in_middle,
    find_cuts,
    restore_text_expr,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support import assert_same_rows, get_data_dir, collect_sorted, run_sql

UNIT_PATTERNS = {
    "character": r"(?s).",
    "token": "[A-Za-z]+|[^A-Za-z]",
    "line": r"[^\n]*\n|[^\n]+",
}
TEXT_FRAGMENTS = [*"aZ@[`{ \né漢😀<>", "<S", "M>", "word", "x" * 127, "y" * 300]


def reference_split(
    text: str, random_values: list[int], unit: str
) -> tuple[int, str, str, str]:
    units = re.findall(UNIT_PATTERNS[unit], text)
    start, end = sorted(value % (len(units) + 1) for value in random_values)
    return (
        len(units),
        "".join(units[:start]),
        "".join(units[start:end]),
        "".join(units[end:]),
    )


def reference_example(
    doc_id: int | None, text: str, options: InfillingOptions
) -> tuple:
    digest = hashlib.sha256(
        f"{options.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    random_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    n_units, prefix, middle, suffix = reference_split(
        text, random_values[:2], options.unit
    )
    has_sentinel = any(
        sentinel in text
        for sentinel in (options.prefix, options.suffix, options.middle)
    )
    if not text or has_sentinel or random_values[2] % 100 >= options.fim_percent:
        return doc_id, n_units, "plain", None, None, text, text
    fim_format, step = (
        ("spm", -1) if random_values[3] % 100 < options.spm_percent else ("psm", 1)
    )
    output = (
        "".join([options.prefix + prefix, options.suffix + suffix][::step])
        + options.middle
        + middle
    )
    return doc_id, n_units, fim_format, len(prefix), len(middle), output, text


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=70)
)
def test_fenwick_tree_matches_prefix_sums(counts):
    tree = FenwickTree(np.array(counts))
    prefix_sums = np.cumsum([(0, 0), *counts], axis=0)
    assert tree.before(np.arange(len(prefix_sums))).tolist() == prefix_sums.tolist()
    limits = np.arange(prefix_sums[-1, 0] + 2)
    blocks, block_prefix_sums = tree.descend(0, limits)
    assert (
        blocks.tolist()
        == (np.searchsorted(prefix_sums[:, 0], limits, side="right") - 1).tolist()
    )
    assert block_prefix_sums.tolist() == prefix_sums[blocks].tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            *[st.integers(0, 2**32 - 1)] * 2,
        ),
        min_size=1,
    ),
    st.sampled_from(list(UNIT_PATTERNS)),
)
def test_find_cuts_matches_reference_split(rows, unit):
    cuts = pa.table(
        find_cuts(*map(pa.array, zip(*rows, strict=True)), unit)
    ).to_pylist()
    for (text, *random_values), actual in zip(rows, cuts, strict=True):
        n_units, prefix, middle, _ = reference_split(text, random_values, unit)
        assert list(actual.values()) == [
            n_units,
            len(prefix.encode()),
            len(middle.encode()),
            len(prefix),
            len(middle),
        ]


@pytest.mark.parametrize(
    "options",
    [
        InfillingOptions(),
        InfillingOptions(7, "line", 100, 50, "«pre'$»", "«suf\\»", "«mid|»"),
    ],
)
def test_edge_case_rows_match_reference_and_round_trip(spark, options):
    rng = random.Random(0)
    rows = [*EDGE_CASE_DOCUMENTS, (-8, "a <P> b"), (9, "<M>"), (10, "«mid|»")]
    rows += [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 9))))
        for doc_id in range(20, 400)
    ]
    examples_df = fill_in_middle(make_documents_df(spark, rows), options)
    expected = Counter(
        reference_example(doc_id, text or "", options) for doc_id, text in rows
    )
    assert (
        Counter(collect_sorted(examples_df, "*", restore_text_expr(options)))
        == expected
    )
    assert {example[2] for example in expected} == {"plain", "psm", "spm"}


def test_sample_documents_match_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_same_rows(
        queries.infilling_examples(spark, data_dir),
        run_sql(queries_sql.INFILLING_EXAMPLES, data_dir),
    )


@pytest.mark.parametrize(
    "wrong", [{"unit": "byte"}, {"prefix": "##"}, {"prefix": "<S>"}, {"middle": ""}]
)
def test_rejects_invalid_options(wrong):
    with pytest.raises(ValueError):
        InfillingOptions(**wrong)


def test_avoids_shuffle_and_handles_empty_input(spark):
    plan = (
        queries.infilling_examples(spark, get_data_dir("sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert ("Exchange" in plan, plan.count("ArrowEvalPython")) == (False, 1)
    assert fill_in_middle(make_documents_df(spark, [])).collect() == []
