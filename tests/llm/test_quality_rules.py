import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from sunfleet.llm import queries, queries_sql
from sunfleet.llm.quality_rules import RULE_COUNTS, QualityRules, apply_quality_rules
from tests.builders import make_df_from_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, prose
from tests.support import assert_same_rows, get_data_dir, collect_sorted, run_sql


def make_trusted_ids_df(spark, doc_ids):
    return make_df_from_tuples(
        spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids]
    )


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_counts(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def chained_hash(*parts: bytes) -> int:
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest


def reference_hash_buckets(text: str, n_buckets: int) -> list[int]:
    unigram_hashes = [chained_hash(word.encode()) for word in split_words(text)]
    hash_bytes = [digest.to_bytes(8, "little") for digest in unigram_hashes]
    return [
        digest % n_buckets
        for digest in (*unigram_hashes, *map(chained_hash, hash_bytes, hash_bytes[1:]))
    ]


def test_scores_threshold_and_verdicts_match_brute_force(spark):
    rng, n_buckets = random.Random(0), 1024
    texts = [prose(rng, rng.randint(40, 200)) for _ in range(300)]
    texts += [
        " ".join(rng.choices([f"${n}" for n in range(30)], k=120)) for _ in range(30)
    ]
    trusted_ids = range(0, 300, 2)
    holdout_ids = [
        doc_id
        for doc_id in trusted_ids
        if np.uint64(chained_hash(texts[doc_id].encode())).view("i8") % 5 == 0
    ]

    buckets = [reference_hash_buckets(text, n_buckets) for text in texts]
    raw_counts = Counter(bucket for doc_buckets in buckets for bucket in doc_buckets)
    target_counts = Counter(
        bucket
        for doc_id in trusted_ids
        if doc_id not in holdout_ids
        for bucket in buckets[doc_id]
    )
    p_raw = {
        bucket: (count + 1) / (raw_counts.total() + n_buckets)
        for bucket, count in raw_counts.items()
    }
    log_ratios = {
        bucket: math.log(
            (target_counts[bucket] + n_buckets * p)
            / (target_counts.total() + n_buckets)
            / p
        )
        for bucket, p in p_raw.items()
    }
    expected_scores = [
        np.mean([log_ratios[bucket] for bucket in doc_buckets])
        for doc_buckets in buckets
    ]
    has_min_words = [len(split_words(text)) >= 50 for text in texts]
    p10, median = np.percentile(
        [expected_scores[doc_id] for doc_id in holdout_ids if has_min_words[doc_id]],
        [10, 50],
    )

    documents_df = make_documents_df(spark, list(enumerate(texts)))
    verdicts_df = apply_quality_rules(
        documents_df,
        make_trusted_ids_df(spark, trusted_ids),
        QualityRules(n_buckets=n_buckets),
    )
    _, actual_scores, thresholds, kept_flags = zip(
        *collect_sorted(verdicts_df, "doc_id", "score", "threshold", "kept"),
        strict=True,
    )
    assert actual_scores == pytest.approx(expected_scores, abs=1e-6)
    assert thresholds == pytest.approx([median - 6 * (median - p10)] * 330, abs=1e-3)
    assert list(kept_flags) == has_min_words[:300] + [False] * 30
    repartitioned_verdicts_df = apply_quality_rules(
        documents_df.repartition(5),
        make_trusted_ids_df(spark, trusted_ids),
        QualityRules(n_buckets=n_buckets),
    )
    assert_same_rows(repartitioned_verdicts_df, verdicts_df, tolerance=0)


def test_sample_counts_match_sql_and_high_quality_documents_are_kept(spark):
    data_dir = get_data_dir("sf0.01")
    verdicts_df = queries.rule_verdicts(spark, data_dir)
    assert_same_rows(
        verdicts_df.select("doc_id", *RULE_COUNTS, "base_failed"),
        run_sql(queries_sql.RULE_COUNTS, data_dir),
    )
    high_quality_df = verdicts_df.join(
        queries.read_corpus_table(spark, data_dir, "labels").where("quality = 1"),
        "doc_id",
    )
    assert (
        high_quality_df.where("NOT base_failed").selectExpr("avg(int(kept))").first()[0]
        > 0.99
    )
    assert verdicts_df.where("base_failed AND kept").isEmpty()


def test_rule_bounds_and_score_threshold_are_inclusive(spark):
    def make_text(n_repeated: int, n_unique: int) -> str:
        return " ".join(["again"] * n_repeated + [f"w{i}" for i in range(n_unique)])

    documents_df = make_documents_df(
        spark,
        list(
            enumerate(
                [
                    make_text(0, 49),
                    make_text(0, 50),
                    make_text(25, 25),
                    make_text(26, 25),
                ]
            )
        ),
    )
    verdicts_df = apply_quality_rules(
        documents_df, make_trusted_ids_df(spark, []), QualityRules(threshold=0.0)
    )
    assert collect_sorted(verdicts_df, "doc_id", "score", "kept") == [
        (0, 0, False),
        (1, 0, True),
        (2, 0, True),
        (3, 0, False),
    ]


def test_edge_case_documents(spark, no_broadcasts):
    # With this many distinct trigrams, some collide on one half of their hash.
    unique_words_text = " ".join(map(str, range(300_000)))
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, "a b\n\n \n \na b\na b\r\n<#> a a a a"),
        (8, "a b"),
        (9, unique_words_text),
    ]
    verdicts_df = apply_quality_rules(
        make_documents_df(spark, rows), make_trusted_ids_df(spark, [None, 1, 1, 2, 99])
    )
    expected = Counter((doc_id, *reference_counts(text or "")) for doc_id, text in rows)
    assert Counter(collect_sorted(verdicts_df, "doc_id", *RULE_COUNTS)) == expected
    assert collect_sorted(verdicts_df.where("kept"), "doc_id") == [(9,)]
    assert collect_sorted(verdicts_df.where("n_words = 0"), "score") == [(0,)] * 3


def test_empty_input(spark):
    assert (
        apply_quality_rules(
            make_documents_df(spark, []), make_trusted_ids_df(spark, [1])
        ).count()
        == 0
    )
