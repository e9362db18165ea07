import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from sunfleet.llm import queries, queries_sql
from sunfleet.llm.divergence import (
    DivergenceOptions,
    build_contingency_tables,
    source_divergence,
)
from tests.builders import write_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir, collect_sorted, run_sql

GROUP_COLUMNS_DDL = ", lang string, source string"


def test_contingency_tables_match_brute_force_counts(monkeypatch):
    monkeypatch.setattr("sunfleet.llm.divergence._COLUMNS_PER_PRODUCT", 20)
    counts = np.random.default_rng(0).zipf(1.7, (500, 4)) - 1
    actual = Counter()
    for group, level, joint_counts in build_contingency_tables(counts):
        for a, b in zip(*np.nonzero(joint_counts), strict=True):
            actual[group[a], level[a], group[b], level[b]] += joint_counts[a, b]
    assert actual == Counter(
        (a, row[a], b, row[b]) for row in counts for a, b in product(range(4), repeat=2)
    )


def test_divergence_matches_hand_computed_values(spark):
    # Only x and y meet min_documents. At scale 100, their probabilities are 81 and 21 in source a,
    # 34 and 67 in source b, and 56 and 45 in both combined.
    rows = [(1, "X x-x rare", "en", "a"), (2, "x y", "en", "b"), (3, "y1y", "en", "b")]
    assert collect_sorted(
        source_divergence(
            make_documents_df(spark, rows, GROUP_COLUMNS_DDL),
            DivergenceOptions(min_documents=2, scale=100),
        )
    ) == [
        ("en", "a", "pair", "b", 47**2 // 34 + 46**2 // 67, 1),
        ("en", "a", "term", "x", 25**2 // 56, 1),
        ("en", "b", "pair", "a", 47**2 // 81 + 46**2 // 21, 1),
        ("en", "b", "term", "y", 22**2 // 45, 1),
    ]


@pytest.mark.parametrize(
    "audit",
    [DivergenceOptions(), DivergenceOptions(sources_per_block=2, terms_per_shard=100)],
)
def test_edge_case_rows_match_sql_across_block_and_shard_sizes(
    spark, tmp_path, no_broadcasts, audit
):
    rng = random.Random(0)
    sources = ["hot", "hot", "hot", "a", "A", "é", "😀", "￿", "", None]
    rows = [
        (0, prose(rng, 80, lang), lang, rng.choice(sources))
        for lang in ("en", "de")
        for _ in range(150)
    ]
    rows += [
        (*row, lang, source)
        for row in EDGE_CASE_DOCUMENTS
        for lang, source in ((None, "a"), ("", "b"), ("", None))
    ]
    rows += [
        (7, None, "en", "silent"),
        (8, "one", "rare", "a"),
        (9, "two", "rare", "b"),
    ]
    rows += [(10, "ÉÉ éé", "alone", "a")] * 3
    rows = [
        dict(zip(("doc_id", "text", "lang", "source"), row, strict=True))
        for row in rows
    ]
    write_table(
        tmp_path / "documents.parquet",
        f"doc_id bigint, text string{GROUP_COLUMNS_DDL}",
        rows,
    )
    documents_df = with_conflicting_columns(
        spark.read.parquet(f"{tmp_path}/documents.parquet")
    )
    assert_same_rows(
        source_divergence(documents_df.repartition(3), audit),
        run_sql(queries_sql.SOURCE_AUDIT, str(tmp_path)),
    )


def test_sample_documents_match_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_same_rows(
        queries.source_audit(spark, data_dir),
        run_sql(queries_sql.SOURCE_AUDIT, data_dir),
    )


def test_probabilities_stay_exact_for_trillions_of_words(spark):
    count, total = 3 * 10**12 + 1, 7 * 10**13 + 3
    actual = spark.sql(
        f"SELECT {DivergenceOptions().probability(f'{count}L', f'{total}L')}"
    ).first()[0]
    assert actual == 1 + 10**9 * (count + 1) // total


def test_handles_empty_texts_and_empty_input(spark):
    documents_df = make_documents_df(
        spark, [(1, None, "en", "a"), (2, "", "en", "b")], GROUP_COLUMNS_DDL
    )
    assert collect_sorted(source_divergence(documents_df)) == [
        ("en", "a", "pair", "b", 0, 1),
        ("en", "b", "pair", "a", 0, 1),
    ]
    assert (
        source_divergence(make_documents_df(spark, [], GROUP_COLUMNS_DDL)).collect()
        == []
    )
