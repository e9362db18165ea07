"""Near-duplicate detection for embeddings, comparing vectors within the cells of a spherical k-means clustering.

Unlike SemDeDup (Abbas et al., 2023), this also finds pairs that span a cell boundary. If two linked vectors lie in
different cells, one is within half the distance threshold of the hyperplane between those cells. Each vector therefore
also probes cells with a nearby boundary and is compared with the vectors assigned to them.

In d dimensions, only about 1/√d of the distance between two vectors is perpendicular to a given hyperplane. The probe
radius therefore shrinks for high-dimensional vectors, which would otherwise probe nearly every cell.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sunfleet.llm.batches import list_array_to_matrix, to_list_array, aggregate_array
from sunfleet.llm.duplicates import compute_spanning_edges
from sunfleet.llm.learning import bounded_sample
from sunfleet.operators.components import with_connected_components
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import empty_dataframe, summarize, union_all
from sunfleet.session import ship_package, get_compute_partition_count
from sunfleet.workspace import materialize

# Caps the centroid matrix sent to every task. Past this limit, cells grow and are compared in more blocks.
MAX_CENTROID_VALUES = 2**23
PROBE_FACTOR = 8.0
_MAX_SCORES_IN_MEMORY = 2**21
_ROUNDING_TOLERANCE = 1e-6
_VALID_EMBEDDING_FILTER = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
)


def _normalize_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, dim: int
) -> np.ndarray:
    vectors = list_array_to_matrix(embeddings, dim).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _iter_centroid_similarities(
    batch: pa.RecordBatch, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield memory-bounded slices of a batch with their unit vectors and cosine similarities to the centroids."""
    slice_size = max(1, _MAX_SCORES_IN_MEMORY // len(centroids))
    for start in range(0, len(batch), slice_size):
        batch_slice = batch.slice(start, slice_size)
        vectors = _normalize_embeddings(batch_slice["embedding"], centroids.shape[1])
        yield batch_slice, vectors, vectors @ centroids.T


def _accumulate_centroid_sums(
    batch: pa.RecordBatch, sums: np.ndarray, centroids: np.ndarray
) -> None:
    for _, vectors, similarities in _iter_centroid_similarities(batch, centroids):
        np.add.at(sums, similarities.argmax(axis=1), vectors)


def spherical_kmeans(
    points: DataFrame, dim: int, n_cells: int, n_iterations: int
) -> np.ndarray:
    """Fit up to `n_cells` unit-length centroids, initialized from a sample and refined over all points."""
    seeds = (
        bounded_sample(points, n_cells, "label, embedding")
        .select("embedding")
        .toArrow()["embedding"]
    )
    centroids = _normalize_embeddings(seeds, dim) if len(seeds) else np.eye(1, dim)
    for _ in range(n_iterations):
        sums = aggregate_array(
            points.select("embedding"),
            partial(_accumulate_centroid_sums, centroids=centroids),
            *centroids.shape,
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(
            sums, norms, out=centroids.copy(), where=norms > _ROUNDING_TOLERANCE
        )
    return centroids


def _assign_cells(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray, reach: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice, _, similarities in _iter_centroid_similarities(
            batch, centroids
        ):
            primary_cells, primary_idx = np.unique(
                similarities.argmax(axis=1), return_inverse=True
            )
            centroid_dist = np.sqrt(
                np.maximum(2 - 2 * centroids[primary_cells] @ centroids.T, 0)
            )[primary_idx]
            probe_mask = (
                similarities.max(axis=1, keepdims=True) - similarities
                <= reach * centroid_dist + _ROUNDING_TOLERANCE
            )
            cells = to_list_array(np.nonzero(probe_mask)[1], probe_mask.sum(axis=1))
            yield batch_slice.append_column(
                "home", pa.array(primary_cells[primary_idx])
            ).append_column("cells", cells)


def with_cells(
    points: DataFrame,
    min_cosine: float,
    caution: float,
    rows_per_cell: int,
    n_iterations: int,
) -> DataFrame:
    """Add each point's primary cell (`home`) and probed `cells`, fitting centroids per vector dimension (`width`)."""
    max_label_counts = summarize(
        points.groupBy("label", "width").count(), ["width"], "max(count) AS n_points"
    )
    schema = f"{points.schema.toNullable().toDDL()}, home bigint, cells array<bigint>"
    assigned_dfs = [empty_dataframe(points.sparkSession, schema)]
    for dim, n_points in max_label_counts.where("n_points > 1").collect():
        dim_points = points.where(f"width = {dim}")
        # With more cells than this, cell assignment would cost more than the comparisons within cells.
        n_cells = min(
            ceil(n_points / rows_per_cell),
            ceil(2 * sqrt(n_points)),
            max(MAX_CENTROID_VALUES // dim, 1),
        )
        probe_radius = sqrt(2 - 2 * min_cosine) / 2 * min(caution / sqrt(dim), 1)
        assign = partial(
            _assign_cells,
            centroids=spherical_kmeans(dim_points, dim, n_cells, n_iterations),
            reach=probe_radius,
        )
        assigned_dfs.append(dim_points.mapInArrow(assign, schema))
    return union_all(assigned_dfs)


def _find_tile_links(
    key: tuple[pa.Scalar, ...], tile: pa.Table, min_cosine: float
) -> pa.Table:
    """Compare two blocks of a cell and return each linked `point`, its `n_links` and the smallest connected point."""
    dim = key[1].as_py()
    point_ids, n_rows, primary_cells, is_primary = (
        tile[name].to_numpy() for name in ("point", "n_rows", "home", "is_host")
    )
    vectors = _normalize_embeddings(tile["embedding"], dim)
    primary_idx = np.flatnonzero(is_primary)
    probe_idx = np.flatnonzero(~is_primary)
    is_match = vectors[primary_idx] @ vectors[probe_idx].T >= min_cosine

    # Points that probe each other's primary cells are compared twice. Count the pair where the smaller id is primary.
    probed_cells = pc.list_flatten(tile["cells"]).to_numpy()
    row_idx = pc.list_parent_indices(tile["cells"]).to_numpy()
    cells, cell_idx = np.unique(
        np.concatenate([primary_cells[probe_idx], probed_cells]), return_inverse=True
    )
    probe_mask = np.zeros((len(tile), len(cells)), bool)
    probe_mask[row_idx, cell_idx[len(probe_idx) :]] = True
    src, dst = np.nonzero(
        is_match
        & (
            (point_ids[primary_idx, None] < point_ids[probe_idx])
            | ~probe_mask[primary_idx][:, cell_idx[: len(probe_idx)]]
        )
    )
    src, dst = primary_idx[src], probe_idx[dst]

    linked_points, roots = compute_spanning_edges(point_ids[src], point_ids[dst])
    row_degrees = np.bincount(src, n_rows[dst], len(tile)) + np.bincount(
        dst, n_rows[src], len(tile)
    )
    n_links = np.bincount(
        np.searchsorted(linked_points, point_ids[row_degrees > 0]),
        row_degrees[row_degrees > 0],
    )
    return pa.table(
        {"point": linked_points, "root": roots, "n_links": n_links.astype(np.int64)}
    )


def _links_within_cells(
    assigned: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Compare each cell's primary members with all its members, block by block. Probe-only pairs are skipped."""
    cell_keys = ["label", "width", "cell"]
    members = assigned.selectExpr("*", "explode(cells) AS cell")
    block_count_exprs = (
        f"ceil(count_if(home = cell) / {block_rows}) AS n_low",
        f"ceil(count(*) / {block_rows}) AS n_high",
    )
    cell_sizes = summarize(
        members, cell_keys, *block_count_exprs, "count(*) AS n_members"
    ).where("n_members > 1 AND n_low > 0")
    tiles = (
        Lookup.of(cell_sizes.drop("n_members"))
        .attach(members, cell_keys)
        .selectExpr(
            "*", "explode(if(home = cell, array(true, false), array(false))) AS is_host"
        )
        .selectExpr(
            "*", "explode(sequence(0, if(is_host, n_high, n_low) - 1)) AS other"
        )
        .selectExpr(
            "* EXCEPT (n_low, n_high, other, cells)",
            "if(is_host, cells, array()) AS cells",
            "if(is_host, pmod(xxhash64(point), n_low), other) AS low",
            "if(is_host, other, pmod(xxhash64(point), n_high)) AS high",
        )
    )

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _find_tile_links(key, tile, min_cosine)

    tile_keys = [*cell_keys, "low", "high"]
    repartitioned = tiles.repartition(
        get_compute_partition_count(tiles.sparkSession), *tile_keys
    )
    return repartitioned.groupBy(*tile_keys).applyInArrow(
        compare_tile, "point bigint, root bigint, n_links bigint"
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    caution: float = PROBE_FACTOR,
    rows_per_cell: int = 8,
    block_rows: int = 1024,
    n_iterations: int = 3,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) with the same label and cosine similarity of at least `min_cosine`.

    Each row gets `n_links` (the number of directly linked rows), `component_id` (the smallest id in its connected
    component) and `kept` (whether that id is its own). A row has no links if its label is null, or its vector is
    null, empty, all zeros or contains a null or non-finite value. Vectors of different dimensions never link.
    Duplicate rows link to each other, and the threshold is inclusive. `component_id` is null only if the component
    has no non-null id. Other columns are ignored, and empty input produces empty output.

    A link can be missed only if the pair's distance perpendicular to a cell boundary reaches `caution` times the
    typical value. The search is therefore exact up to `caution`² dimensions, or in any dimension with ``math.inf``.

    Identical vectors are deduplicated before comparison. Cells of any size are compared in pairs of blocks of about
    `block_rows` rows, and each comparison emits one row per vector rather than per pair.
    """
    ship_package(embeddings.sparkSession)
    df = embeddings.select("vec_id", "label", "embedding")
    vector_keys = ["label", "embedding"]
    points = summarize(
        df.where(_VALID_EMBEDDING_FILTER),
        vector_keys,
        "count(*) AS n_rows",
        "min(vec_id) AS first_id",
    )
    points = materialize(
        points.selectExpr(
            "*", "size(embedding) AS width", "monotonically_increasing_id() AS point"
        )
    )

    assigned = materialize(
        with_cells(
            points.drop("first_id"), min_cosine, caution, rows_per_cell, n_iterations
        )
    )
    links = materialize(_links_within_cells(assigned, min_cosine, block_rows))
    degrees = summarize(links, ["point"], "sum(n_links) AS n_others")
    vertices = points.join(degrees, "point", "left").selectExpr(
        "*", "coalesce(n_others, 0) + n_rows - 1 AS n_links"
    )
    members = materialize(
        with_connected_components(
            vertices.where("n_links > 0"),
            "point",
            links.selectExpr("point AS a", "root AS b"),
        )
    )
    component_ids = Lookup.of(
        summarize(members, ["component"], "min(first_id) AS least_id")
    )
    return (
        Lookup.of(
            component_ids.attach(members, ["component"]).select(
                *vector_keys, "n_links", "least_id"
            )
        )
        .attach(df, vector_keys, "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(least_id, vec_id) AS component_id",
            "vec_id <=> coalesce(least_id, vec_id) AS kept",
        )
    )
