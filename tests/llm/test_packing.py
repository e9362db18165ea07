import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sunfleet.llm import packing, queries
from sunfleet.llm.bm25 import WEIGHT_STEP, Index, Statistics, build_index_entries
from sunfleet.llm.packing import assemble_sequences, pack_documents
from sunfleet.llm.prefix_sums import with_exclusive_prefix_sum
from sunfleet.llm.tokenizer import load_tokenizer, vocabulary_path
from sunfleet.session import default_settings, ship_package
from sunfleet.workspace import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, prose
from tests.support import assert_same_rows, get_data_dir, collect_sorted

BPE_VOCABULARY_PATH = vocabulary_path(queries.BPE_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(BPE_VOCABULARY_PATH)
TEXT_FRAGMENTS = [*" \n\t\r\x1c\x85  　aéàß7.,'😀", "'s", "word", "<|endoftext|>"]


def plain_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def entries(spark, texts: list[str]):
    return materialize(
        build_index_entries(
            make_documents_df(spark, list(enumerate(texts))).selectExpr(
                "doc_id AS number", "text"
            )
        )
    )


def reference_bm25_scores(texts: list[str]) -> np.ndarray:
    """Compute the query-by-document BM25 score matrix by brute force, using each text as a query."""
    term_counts = [Counter(re.findall(r"[^\W_]+", text.lower())) for text in texts]
    postings = defaultdict(list)
    for doc_id, doc_counts in enumerate(term_counts):
        for term, tf in doc_counts.items():
            postings[term].append((doc_id, tf))
    scores = np.zeros((len(texts), len(texts)))
    doc_lengths = np.array([doc_counts.total() for doc_counts in term_counts])
    for doc_ids, tf in map(np.transpose, postings.values()):
        idf = np.log(1 + (len(texts) - len(doc_ids) + 0.5) / (len(doc_ids) + 0.5))
        scores[np.ix_(doc_ids, doc_ids)] += (
            idf
            * tf
            * 2.2
            / (tf + 1.2 * (0.25 + 0.75 * doc_lengths[doc_ids] / doc_lengths.mean()))
        )
    return scores


@pytest.fixture
def waves(monkeypatch) -> list:
    """Record the number of documents in the pool before each packing wave."""
    pool_sizes, original_wave = [], packing._wave

    def wave_spy(pool, *args):
        pool_sizes.append(pool.rows.n_rows)
        return original_wave(pool, *args)

    monkeypatch.setattr(packing, "_wave", wave_spy)
    return pool_sizes


def assert_lossless_full_windows(pieces_df, texts: dict[int, str], window: int) -> None:
    token_ids = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for doc_id, start, piece in collect_sorted(pieces_df, "doc_id", "start", "ids"):
        assert start == len(token_ids[doc_id])
        token_ids[doc_id] += np.frombuffer(piece, "<u4").tolist()
    for sequence_id, offset, length in collect_sorted(
        pieces_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert token_ids == {
        doc_id: [*plain_ids(text), 0] for doc_id, text in texts.items()
    }
    assert list(sequence_lengths.items())[:-1] == [
        (i, window) for i in range(len(sequence_lengths) - 1)
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = load_tokenizer(BPE_VOCABULARY_PATH).encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = vocabulary_path("word_bpe_49k.json")
    texts = ["One word, two words. Three", "", " \n"]
    ids, offsets = load_tokenizer(path).encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("n_indexed", [12, 30])
def test_bm25_scores_use_corpus_wide_statistics(spark, n_indexed):
    rng = random.Random(0)
    texts = [prose(rng, rng.randint(5, 30)) for _ in range(30)]
    entries_df = entries(spark, texts)
    hits_df = Index.of(
        entries_df.where(f"number < {n_indexed}"), Statistics.of(entries_df)
    ).search(entries_df, depth=30)
    scores = [
        score for _, _, score in collect_sorted(hits_df, "query", "number", "score")
    ]
    # Each of up to 30 shared terms adds a quantization error of at most WEIGHT_STEP / 2.
    assert scores == pytest.approx(
        reference_bm25_scores(texts)[:, :n_indexed].ravel().tolist(),
        abs=15 * WEIGHT_STEP,
    )


def test_sharded_search_matches_brute_force_top_k_on_sample_data(spark):
    documents_df = queries.read_corpus_table(spark, get_data_dir("sf0.01"), "documents")
    texts = [text or "" for _, text in collect_sorted(documents_df, "doc_id", "text")]
    entries_df = entries(spark, texts)
    scores = reference_bm25_scores(texts)
    index = Index.of(entries_df, Statistics.of(entries_df, 500_000), 500_000)
    hits = collect_sorted(
        index.search(entries_df.where("number % 20 = 0"), depth=10),
        "query",
        "rank",
        "number",
    )
    top_scores = -np.sort(-scores[::20])[:, :10]
    assert [scores[query, doc_id] for query, _, doc_id in hits] == pytest.approx(
        top_scores.ravel().tolist(), rel=1e-5
    )
    shard_sizes = [len(shard.numbers) for shard in index.read_shards()]
    assert (sum(shard_sizes), max(shard_sizes) < 140) == (len(texts), True)


def test_duplicate_queries_get_different_neighbors_and_fallback_candidates(spark):
    texts = ["the query"] * 100 + [
        f"the query {'and more ' * (i // 20)}" for i in range(20, 1020)
    ]
    entries_df = entries(spark, texts + ["unrelated"] * 100)
    hits_df = Index.of(
        entries_df.where("number >= 100"), Statistics.of(entries_df)
    ).search(entries_df.where("number < 100"), 3, True)
    assert {
        doc_id for (doc_id,) in collect_sorted(hits_df.where("rank = 1"), "number")
    } == set(range(100, 120))
    assert hits_df.select("number").distinct().count() > 250


def test_prefix_sum_carries_across_range_partitions(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        prefix_sums = collect_sorted(
            with_exclusive_prefix_sum(
                spark.range(500).repartition(3), ["id"], "id + 1", "before"
            )
        )
    assert prefix_sums == [(i, i * (i + 1) // 2) for i in range(500)]


def test_related_documents_are_packed_together(spark):
    rng = random.Random(1)
    topics = [[f"{'abcdefgh'[topic] * 3}{i}" for i in range(30)] for topic in range(8)]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 8], k=15)))
        for doc_id in range(320)
    ]
    sequences = assemble_sequences(
        pack_documents(make_documents_df(spark, rows), BPE_VOCABULARY_PATH, window=256)
    ).collect()
    assert (
        np.mean([len({doc_id % 8 for doc_id in row.doc_ids}) == 1 for row in sequences])
        > 0.8
    )
    assert sum(len(row.ids) != 4 * 256 for row in sequences) <= 1


def test_window_contains_top_unused_neighbors_across_shards(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(5, 30)) for _ in range(150)]
    pieces_df = pack_documents(
        make_documents_df(spark, list(enumerate(texts))),
        BPE_VOCABULARY_PATH,
        window=256,
    )
    sequences = assemble_sequences(pieces_df).orderBy("sequence_id").collect()
    scores = reference_bm25_scores(texts)
    unused = set(range(150))
    for seed, *neighbors in (row.doc_ids for row in sequences):
        unused.discard(seed)
        for neighbor in neighbors:
            assert scores[seed, neighbor] >= scores[seed, list(unused)].max(
                initial=0
            ) * (1 - 1e-5)
            unused.discard(neighbor)
    sizes = [len(row.ids) // 4 for row in sequences]
    assert (unused, set(sizes[:-1]), sum(sizes)) == (
        set(),
        {256},
        sum(len(plain_ids(text)) + 1 for text in texts),
    )


def test_wave_assignment_matches_sequential_reference(spark, no_broadcasts):
    rng, window = random.Random(4), 100
    sizes = [rng.randint(1, 60) for _ in range(80)]
    pool_rows = [
        (doc_id, doc_id, 1, size, size * (doc_id >= 20), size * (doc_id < 20))
        for doc_id, size in enumerate(sizes)
    ]
    # Each seed scores well above the previous one, so random tie-breaking never applies.
    neighbor_lists = [rng.sample(range(20, 80), 9) for _ in range(20)]
    candidates = [
        ((rank, -seed), seed, doc_id)
        for seed, neighbors in enumerate(neighbor_lists)
        for rank, doc_id in enumerate(neighbors)
    ]
    best_by_doc = {
        doc_id: (priority, seed)
        for priority, seed, doc_id in sorted(candidates, reverse=True)
    }
    expected, sequence_lengths = [], sizes[:20]
    for doc_id, (_, seed) in sorted(best_by_doc.items(), key=lambda item: item[1]):
        if sequence_lengths[seed] < window:
            expected.append(
                (
                    doc_id,
                    seed,
                    sequence_lengths[seed],
                    min(sizes[doc_id], window - sequence_lengths[seed]),
                )
            )
            sequence_lengths[seed] += sizes[doc_id]

    schema = "row_no bigint, number bigint, room bigint, doc_tokens bigint, left bigint, filled bigint"
    pool = packing._Pool.of(spark.createDataFrame(pool_rows, schema), window)
    hits = [
        (seed, np.uint32(neighbors).tobytes(), np.float32([2**seed] * 9).tobytes())
        for seed, neighbors in enumerate(neighbor_lists)
    ]
    ship_package(spark)
    assignments_df = pool.settled(
        spark.createDataFrame(hits, "query bigint, numbers binary, scores binary")
    )
    assert collect_sorted(
        assignments_df, "number", "seed", "offset", "length"
    ) == sorted(expected)


def test_waves_pair_each_seed_with_its_related_document_across_shards(spark, waves):
    rng = random.Random(5)
    seed_texts = [" ".join(f"{letter}{i}" for letter in "xyz") for i in range(40)]
    texts = [
        *seed_texts,
        *(f"{seed_text} {prose(rng, 22)}" for seed_text in seed_texts),
        *(prose(rng, 15) for _ in range(520)),
    ]
    pieces_df = materialize(
        pack_documents(
            make_documents_df(spark, list(enumerate(texts))),
            BPE_VOCABULARY_PATH,
            128,
            task_bytes=120_000,
        )
    )
    assert len(waves) == 2
    assert_lossless_full_windows(pieces_df, dict(enumerate(texts)), 128)
    assert {
        tuple(row.doc_ids[:2])
        for row in assemble_sequences(pieces_df).collect()
        if row.doc_ids[0] < 40
    } == {(seed, seed + 40) for seed in range(40)}


def compute_neighbor_ranks(
    spark, monkeypatch, scale: str, task_bytes: int
) -> np.ndarray:
    """For each placed neighbor, count the documents left unused by its wave that score higher for its seed."""
    documents_df = queries.read_corpus_table(spark, get_data_dir(scale), "documents")
    wave_results = []
    original_wave = packing._wave

    def wave_spy(pool, encoded, *args):
        assignments_df = original_wave(pool, encoded, *args)
        doc_ids = dict(collect_sorted(pool.entries(encoded), "number", "doc_id"))
        placed = [
            (doc_ids[seed], doc_ids[doc_index])
            for seed, doc_index in collect_sorted(assignments_df, "seed", "number")
        ]
        unused = {
            doc_ids[doc_index]
            for (doc_index,) in collect_sorted(
                pool.rows.table.where("left > 0"), "number"
            )
        }
        wave_results.append((placed, list(unused - {doc_id for _, doc_id in placed})))
        return assignments_df

    monkeypatch.setattr(packing, "_wave", wave_spy)
    texts = [text or "" for _, text in collect_sorted(documents_df, "doc_id", "text")]
    pack_documents(
        make_documents_df(spark, list(enumerate(texts))),
        BPE_VOCABULARY_PATH,
        task_bytes=task_bytes,
    )
    scores = reference_bm25_scores(texts)
    placements = (
        (seed, neighbor, unused)
        for placed, unused in wave_results
        for seed, neighbor in placed
        if seed != neighbor
    )
    return np.array(
        [
            (scores[seed, unused] > scores[seed, neighbor] * (1 + 1e-5)).sum()
            for seed, neighbor, unused in placements
        ]
    )


def test_most_placed_neighbors_rank_in_top_ten_unused(spark, monkeypatch):
    ranks = compute_neighbor_ranks(spark, monkeypatch, "sf0.01", task_bytes=1_200_000)
    assert len(ranks) > 400
    assert np.mean(ranks < 10) >= 0.9


def test_exact_and_near_duplicates_pack_deterministically_in_few_waves(spark, waves):
    texts = ["one and the same text"] * 400 + [
        f"nearly the same{' again' * i}" for i in range(800)
    ]
    documents_df = make_documents_df(spark, list(enumerate(texts)))
    first_run_df = materialize(
        pack_documents(documents_df, BPE_VOCABULARY_PATH, window=16, task_bytes=200_000)
    )
    assert 2 <= len(waves) <= 4
    assert_lossless_full_windows(first_run_df, dict(enumerate(texts)), 16)
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        assert_same_rows(
            pack_documents(
                documents_df.repartition(3),
                BPE_VOCABULARY_PATH,
                window=16,
                task_bytes=200_000,
            ),
            first_run_df,
        )


def test_search_uses_every_term_of_long_query(spark):
    words = [f"word{i}" for i in range(200)]
    entries_df = entries(spark, [" ".join(words), *words, "unrelated", ""])
    hits_df = Index.of(
        entries_df.where("number > 0"), Statistics.of(entries_df)
    ).search(entries_df.where("number = 0"), depth=999)
    assert [
        is_match for _, is_match in collect_sorted(hits_df, "number", "score > 0")
    ] == [True] * 200 + [False] * 2


def test_duplicate_rows_exceeding_task_budget_are_packed_without_gaps(spark, waves):
    documents_df = make_documents_df(spark, [(7, "one and the same row")] * 500)
    n_tokens = len(plain_ids("one and the same row")) + 1
    pieces_df = materialize(
        pack_documents(documents_df, BPE_VOCABULARY_PATH, window=64, task_bytes=200_000)
    )
    sizes = [
        len(row.ids) // 4
        for row in assemble_sequences(pieces_df).orderBy("sequence_id").collect()
    ]
    assert (waves, set(sizes[:-1]), sum(sizes)) == ([500], {64}, 500 * n_tokens)
    assert pieces_df.where("start = 0").count() == 500


def test_sample_documents_pack_losslessly_into_full_sequences(spark):
    data_dir = get_data_dir("sf0.01")
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    texts = collect_sorted(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array([*plain_ids(text), 0], "<u4") for doc_id, text in texts
    }
    pieces = collect_sorted(queries.packed_pieces(spark, data_dir))
    for doc_id, start, length, checksum, n_tokens, _, _ in pieces:
        assert (start, n_tokens) == (doc_lengths[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        doc_lengths[doc_id] += length
    for _, _, length, _, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[5:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert sorted(sequence_lengths.values())[1:] == [1024] * (len(sequence_lengths) - 1)


def test_edge_case_documents(spark):
    pieces_df = pack_documents(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS),
        BPE_VOCABULARY_PATH,
        end_id=60_000,
    ).orderBy("sequence_id", "offset")
    packed = []
    for piece in pieces_df.collect():
        if piece.start == 0:
            packed.append([piece.doc_id])
        packed[-1] += np.frombuffer(piece.ids, "<u4").tolist()
    assert Counter(map(tuple, packed)) == Counter(
        (doc_id, *plain_ids(text), 60_000) for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_empty_texts_and_empty_input(spark):
    assert collect_sorted(
        pack_documents(
            make_documents_df(spark, [(1, None), (2, "")]), BPE_VOCABULARY_PATH
        ),
        "doc_id",
        "offset",
    ) == [(1, 0), (2, 1)]
    assert (
        pack_documents(make_documents_df(spark, []), BPE_VOCABULARY_PATH).count() == 0
    )
