import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sunfleet.llm import embedding_dedup, queries, queries_sql
from sunfleet.llm.batches import matrix_to_list_array
from sunfleet.llm.embedding_dedup import find_embedding_duplicates
from sunfleet.operators.relational import summarize
from tests.builders import make_df_from_tuples, write_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, get_data_dir, collect_sorted, run_sql

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_pairs_across_cell_and_block_boundaries_are_found_exactly_once(spark, tmp_path):
    rng = np.random.default_rng(0)
    # In low dimensions, many pairs cross a boundary. A third of the rows are near or exact duplicates of one vector.
    scattered = rng.normal(size=(500, 4))
    clustered = 1 + rng.normal(size=(200, 4)) / 8
    vectors = np.vstack([scattered, clustered, np.ones((50, 4)), 3 * scattered[:20]])
    rows = [
        {"vec_id": vec_id, "embedding": vector, "label": vec_id % 2}
        for vec_id, vector in zip(
            rng.permutation(len(vectors)).tolist(), vectors.tolist(), strict=True
        )
    ]
    write_table(tmp_path / "embeddings.parquet", SCHEMA, rows)
    embeddings_df = spark.read.parquet(f"{tmp_path}/embeddings.parquet")
    groups_df = find_embedding_duplicates(
        embeddings_df, rows_per_cell=20, block_rows=40, n_iterations=2
    )
    assert_same_rows(groups_df, run_sql(queries_sql.EMBEDDING_GROUPS, str(tmp_path)))


@pytest.fixture
def cell_sizes(monkeypatch) -> list:
    """Record the number of primary (home cell) members and total members of each compared cell."""
    sizes = []
    original_links_within_cells = embedding_dedup._links_within_cells

    def record_cell_sizes(assigned_df, *args):
        members_df = assigned_df.selectExpr("label", "home", "explode(cells) AS cell")
        counts_df = summarize(
            members_df,
            ["label", "cell"],
            "count_if(home = cell) AS n_residents",
            "count(*) AS n_members",
        )
        sizes.extend(collect_sorted(counts_df, "n_residents", "n_members"))
        return original_links_within_cells(assigned_df, *args)

    monkeypatch.setattr(embedding_dedup, "_links_within_cells", record_cell_sizes)
    return sizes


def with_near_duplicates(spark, data_dir, vectors: np.ndarray, directions: np.ndarray):
    """Write the normalized vectors followed by near duplicates to Parquet, and return them as a DataFrame.

    Each of the first ``len(directions)`` vectors gets one near duplicate just above the cosine similarity threshold.
    """
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    originals = vectors[: len(directions)]
    orthogonal = directions - originals * (directions * originals).sum(
        axis=1, keepdims=True
    )
    near_duplicates = 0.9801 * originals + math.sqrt(
        1 - 0.9801**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    embeddings = np.vstack([vectors, near_duplicates]).astype(np.float32)
    table = pa.table(
        {
            "vec_id": np.arange(len(embeddings)),
            "embedding": matrix_to_list_array(embeddings),
            "label": [0] * len(embeddings),
        }
    )
    pq.write_table(table, data_dir / "embeddings.parquet", row_group_size=2500)
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


@pytest.mark.parametrize("n_topics", [1000, 19_000])
def test_finds_high_dimensional_duplicates_with_few_comparisons(
    spark, tmp_path, cell_sizes, n_topics
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(n_topics, 768))[
        np.arange(19_000) % n_topics
    ] + rng.normal(size=(19_000, 768))
    groups_df = find_embedding_duplicates(
        with_near_duplicates(spark, tmp_path, vectors, rng.normal(size=(1000, 768)))
    )
    assert (
        collect_sorted(groups_df.where("NOT kept"), "vec_id - component_id")
        == [(19_000,)] * 1000
    )
    assert sum(
        n_primary * n_members for n_primary, n_members in cell_sizes
    ) < 0.1 * math.comb(20_000, 2)


def test_exact_search_finds_all_pairs_in_low_rank_embeddings(spark, tmp_path):
    rng = np.random.default_rng(2)
    basis = rng.normal(size=(6, 1500))
    embeddings_df = with_near_duplicates(
        spark,
        tmp_path,
        rng.normal(size=(300, 6)) @ basis,
        rng.normal(size=(300, 6)) @ basis,
    )
    groups_df = find_embedding_duplicates(embeddings_df, caution=math.inf)
    assert_same_rows(groups_df, run_sql(queries_sql.EMBEDDING_GROUPS, str(tmp_path)))


def test_default_settings_match_sql_on_near_duplicates(spark, tmp_path):
    rng = np.random.default_rng(3)
    with_near_duplicates(
        spark, tmp_path, rng.normal(size=(1500, 64)), rng.normal(size=(500, 64))
    )
    expected = run_sql(queries_sql.EMBEDDING_GROUPS, str(tmp_path))
    assert sum(expected["n_links"].to_pylist()) == 1000
    assert_same_rows(queries.embedding_groups(spark, str(tmp_path)), expected)


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (0, [1.0, 0.0, 0.0, 0.0], 0),
        (1, [1.0, 1.0, 1.0, 1.0], 0),
        (2, [1.0, -1.0, -1.0, -1.001], 0),
    ]
    assert collect_sorted(
        find_embedding_duplicates(
            make_df_from_tuples(spark, SCHEMA, rows), min_cosine=0.5
        ),
        "n_links",
    ) == [(0,), (1,), (1,)]


def test_sample_embeddings_match_sql(spark, cell_sizes):
    data_dir = get_data_dir("sf0.01")
    assert_same_rows(
        queries.embedding_groups(spark, data_dir),
        run_sql(queries_sql.EMBEDDING_GROUPS, data_dir),
    )
    n_labels = (
        queries.read_corpus_table(spark, data_dir, "embeddings")
        .select("label")
        .distinct()
        .count()
    )
    assert len(cell_sizes) > 2 * n_labels


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0, 0.0], 1),
        (15, [1.0, 0.0, 0.0], 0),
    ]
    duplicate_rows = [
        (20, [1.0, 0.0], 0),
        (20, [1.0, 0.0], 0),
        (21, [3e38, 1e37], 0),
        (None, [1e-40, 0.0], 0),
    ]
    assert collect_sorted(
        find_embedding_duplicates(
            with_conflicting_columns(
                make_df_from_tuples(spark, SCHEMA, rows + duplicate_rows)
            )
        )
    ) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(16)),
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
    ]


def test_handles_empty_input(spark):
    assert (
        find_embedding_duplicates(make_df_from_tuples(spark, SCHEMA, [])).count() == 0
    )
