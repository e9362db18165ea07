import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from sunfleet.llm import pigeonhole, queries
from sunfleet.llm.simhash import fingerprint, find_simhash_duplicates
from sunfleet.operators.lookup import Lookup
from tests.builders import make_df_from_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    reference_connected_components,
)
from tests.support import get_data_dir, collect_sorted


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


@given(st.text("aAÄä \t\n\x0b\x1c ", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 4) % 2**64 == reference_fingerprint(text)


def test_threshold_allocation_minimizes_cost_for_required_sum():
    costs = np.random.default_rng(0).random((50, 3, 6)).cumsum(axis=2)
    allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    expected = [
        min(allocations, key=lambda allocation: query_costs[range(3), allocation].sum())
        for query_costs in costs
    ]
    assert (pigeonhole.allocate_thresholds(costs) + 1 == expected).all()


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = (
        np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.2)
    ).astype(float)
    partitions = pigeonhole.partition_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_larger_corpora_get_wider_partitions():
    assert [
        pigeonhole.choose_partition_count(10**power, 4) for power in (5, 8, 10)
    ] == [4, 3, 2]


@pytest.mark.parametrize(("max_distance", "n_partitions"), [(4, 2), (4, 4), (3, 6)])
def test_hamming_link_components_match_brute_force(spark, max_distance, n_partitions):
    rng = random.Random(n_partitions)

    def flip_bits(value: int, n_bits: int, positions=range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    values = [rng.getrandbits(64) for _ in range(150)]
    values += [flip_bits(value, max_distance + i % 2) for i, value in enumerate(values)]
    values += [
        flip_bits(values[0], rng.randint(1, 7), range(0, 64, 3)) for _ in range(400)
    ]
    signed_values = [value - (value >> 63 << 64) for value in set(values)]
    similar_pairs = [
        (a, b)
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]

    lookup = Lookup.of(
        make_df_from_tuples(
            spark, "fingerprint bigint", [(value,) for value in signed_values]
        )
    )
    links = collect_sorted(
        pigeonhole.find_hamming_links(lookup, max_distance, n_partitions, block_size=8)
    )
    assert reference_connected_components(
        signed_values, links
    ) == reference_connected_components(signed_values, similar_pairs)


def test_simhash_groups_match_brute_force_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    texts = collect_sorted(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = reference_connected_components(list(fingerprints), similar_pairs)
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    expected = [
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in fingerprints
    ]
    assert collect_sorted(queries.simhash_groups(spark, data_dir)) == expected


def test_edge_case_documents(spark):
    documents_df = make_documents_df(
        spark,
        [*EDGE_CASE_DOCUMENTS, (7, LONG_TEXT + " more"), (8, "WORDS without any id.")],
    )
    assert collect_sorted(
        find_simhash_duplicates(documents_df),
        "doc_id",
        "component_id",
        "kept",
        "n_rows",
        "fingerprint = 0",
    ) == [
        (None, 8, False, 1, False),
        (1, 1, True, 1, False),
        (1, 1, True, 2, False),
        (2, 2, True, 1, True),
        (3, 2, False, 1, True),
        (4, 2, False, 1, True),
        (5, 5, True, 1, False),
        (6, 6, True, 1, False),
        (7, 6, False, 1, False),
        (8, 8, True, 1, False),
    ]


def test_empty_input(spark):
    assert find_simhash_duplicates(make_documents_df(spark, [])).count() == 0
