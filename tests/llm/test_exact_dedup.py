import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sunfleet.llm import queries, queries_sql
from sunfleet.llm.duplicates import drop_duplicate_documents
from sunfleet.llm.exact_dedup import split_content_defined_chunks, find_exact_duplicates
from tests.builders import write_table
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, make_documents_df, prose
from tests.support import assert_same_rows, get_data_dir, collect_sorted, run_sql


@given(
    st.binary(max_size=400) | st.integers(0, 400).map(lambda size: b"a" * size),
    st.integers(1, 40),
)
def test_chunks_have_bounded_size_and_reconstruct_input(content, chunk_bytes):
    chunks = list(split_content_defined_chunks(content, chunk_bytes))
    assert b"".join(chunks) == content
    assert max(map(len, chunks)) <= max(4 * chunk_bytes, 8)


def test_insertion_changes_only_nearby_chunks():
    content = prose(random.Random(0), 5000).encode()
    before, after = (
        set(split_content_defined_chunks(text, 256))
        for text in (content, b"preface" + content)
    )
    assert len(before) > 50
    assert len(before - after) <= 3


def test_sample_documents_match_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_same_rows(
        queries.exact_groups(spark, data_dir),
        run_sql(queries_sql.EXACT_GROUPS, data_dir),
    )


def test_hash_collisions_do_not_merge_distinct_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 6)) for _ in range(60)]
    texts += [
        text.replace(" ", rng.choice(["", "\x0b", " \n", " "])) for text in texts
    ] + ["ab", "ba", "AB"]
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(texts + texts[:1] * 60)
    ]
    write_table(tmp_path / "documents.parquet", "doc_id bigint, text string", rows)
    groups_df = find_exact_duplicates(
        spark.read.parquet(f"{tmp_path}/documents.parquet"),
        chunk_bytes=8,
        digest_bits=1,
    )
    assert_same_rows(
        groups_df.drop("row_key", "n_rows"),
        run_sql(queries_sql.EXACT_GROUPS, str(tmp_path)),
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_handles_edge_case_rows(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    extra_rows = [
        (7, LONG_TEXT + "\n"),
        (8, LONG_TEXT + "!"),
        (9, "Words without any id."),
    ]
    documents_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS + extra_rows)
    groups_df = find_exact_duplicates(documents_df)
    assert collect_sorted(groups_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, 9, 2, False),
        (1, 1, 1, True),
        (1, 1, 2, True),
        (2, 4, 3, False),
        (3, 4, 3, False),
        (4, 4, 3, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 9, 2, True),
    ]
    assert (
        groups_df.where("doc_id = 2").first().text_sha256
        == hashlib.sha256(b"").hexdigest()
    )
    deduplicated_df = drop_duplicate_documents(documents_df, groups_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (1,),
        (1,),
        (4,),
        (5,),
        (7,),
        (8,),
        (9,),
    ]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0
