import math
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from sunfleet.llm import queries
from sunfleet.llm.lattice import load_vocabulary
from sunfleet.llm.segmentation import decode_pieces, sample_segmentations
from sunfleet.llm.tokenizer import vocabulary_path
from sunfleet.workspace import materialize
from tests.builders import make_df_from_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support import get_data_dir, collect_sorted

PIECE_VOCABULARY_PATH = vocabulary_path(queries.PIECE_VOCABULARY)
REFERENCE_MODEL = SentencePieceProcessor(model_file=PIECE_VOCABULARY_PATH)


def enumerate_segmentations(text: str, alpha: float) -> dict[tuple, float]:
    def segment_suffix(suffix: str) -> list[tuple]:
        splits = (
            (REFERENCE_MODEL.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        )
        return (
            [
                (piece_id, *tail)
                for piece_id, remainder in splits
                if piece_id
                for tail in segment_suffix(remainder)
            ]
            if suffix
            else [()]
        )

    log_prob = load_vocabulary(PIECE_VOCABULARY_PATH).log_prob
    weights = {
        ids: math.exp(alpha * log_prob[list(ids)].sum())
        for ids in segment_suffix(REFERENCE_MODEL.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_sample_size_above_population_returns_each_segmentation_once(spark):
    expected = enumerate_segmentations("the  café", 0.3)
    samples = sample_segmentations(
        make_documents_df(spark, [(1, "the  café")]),
        PIECE_VOCABULARY_PATH,
        len(expected) + 5,
    ).collect()
    assert len(samples) == len(expected) > 50
    assert {
        tuple(row.piece_ids): math.exp(row.log_prob) for row in samples
    } == pytest.approx(expected)
    assert {row.log_inclusion for row in samples} == {0}


def test_samples_without_replacement_with_unbiased_weights(spark):
    n_rows = 6000
    probs = enumerate_segmentations("to be", 0.2)
    documents_df = spark.range(n_rows).selectExpr("id AS doc_id", "'to be' AS text")
    samples = sample_segmentations(
        documents_df, PIECE_VOCABULARY_PATH, n_samples=4, alpha=0.2
    ).collect()
    assert len({(row.doc_id, *row.piece_ids) for row in samples}) == 4 * n_rows

    sample_counts = Counter((row.sample_no, tuple(row.piece_ids)) for row in samples)
    estimated_probs = Counter()
    for row in samples:
        estimated_probs[tuple(row.piece_ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / n_rows
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        observed = (
            sample_counts[0, ids] / n_rows,
            sample_counts[1, ids] / n_rows,
            estimated_probs[ids],
        )
        assert observed == pytest.approx((prob, second_draw_prob, prob), abs=0.02)


def test_samples_decode_with_sentencepiece_and_are_deterministic_per_row(spark):
    data_dir = get_data_dir("sf0.001")
    documents_df = queries.read_corpus_table(spark, data_dir, "documents")
    texts = dict(collect_sorted(documents_df, "doc_id", "text"))
    samples = collect_sorted(queries.sampled_segmentations(spark, data_dir))
    assert len({(doc_id, *ids) for doc_id, _, ids, *_ in samples}) == 3 * len(texts)
    for doc_id, _, ids, log_prob, log_inclusion, round_trip in samples:
        assert (REFERENCE_MODEL.decode(ids), round_trip) == (texts[doc_id], True)
        assert max(log_prob, log_inclusion) <= 0

    subset_df = documents_df.where("doc_id < 9").repartition(4)
    same_seed_samples, reseeded_samples = (
        collect_sorted(
            sample_segmentations(subset_df, PIECE_VOCABULARY_PATH, seed=seed)
        )
        for seed in (0, 1)
    )
    assert same_seed_samples == samples[:27] != reseeded_samples


def test_edge_case_documents_round_trip(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (7, "a" * 5000), (8, " " * 300)]
    samples_df = materialize(
        sample_segmentations(
            make_documents_df(spark, rows), PIECE_VOCABULARY_PATH, n_samples=2
        )
    )
    assert Counter(
        collect_sorted(
            decode_pieces(samples_df, PIECE_VOCABULARY_PATH),
            "doc_id",
            "text",
            "round_trip",
        )
    ) == Counter(
        (doc_id, text or "", True)
        for doc_id, text in rows
        for _ in range(2 if text else 1)
    )


def test_decode_handles_null_empty_and_invalid_piece_ids(spark):
    word_id, invalid_byte_id = REFERENCE_MODEL.piece_to_id(["▁word", "<0xFF>"])
    id_lists = [None, [], [1, word_id, None, -5, 10**6, word_id, 2], [invalid_byte_id]]
    pieces_df = make_df_from_tuples(
        spark,
        "text int, piece_ids array<int>, number int",
        [(0, ids, i) for i, ids in enumerate(id_lists)],
    )
    assert collect_sorted(
        decode_pieces(pieces_df, PIECE_VOCABULARY_PATH), "number", "text"
    ) == [(0, None), (1, ""), (2, "word word"), (3, "�")]


def test_empty_texts_and_empty_input(spark):
    assert collect_sorted(
        sample_segmentations(
            make_documents_df(spark, [(1, None)]), PIECE_VOCABULARY_PATH
        )
    ) == [(1, 0, [], 0, 0, True)]
    assert (
        sample_segmentations(
            make_documents_df(spark, []), PIECE_VOCABULARY_PATH
        ).count()
        == 0
    )
