"""Shared deduplication helpers: row keys, edge reduction and duplicate removal."""

import numpy as np
from pyspark.sql import DataFrame

from sunfleet.operators.lookup import Lookup

# Documents are identified by a composite key of id and text hash, so ids may be null or non-unique. Rows that match
# on both are treated as the same document ingested more than once.
ROW_KEY = "struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)"


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each vertex in an edge list with the smallest vertex in its connected component.

    The pairs preserve the connectivity of the input edges, using only n pairs for a component of n vertices.
    """
    vertices, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    (src, dst), root = endpoints.reshape(2, -1), np.arange(len(vertices))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return vertices, vertices[root]


def drop_duplicate_documents(
    documents: DataFrame, dedup_results: DataFrame
) -> DataFrame:
    """Return one row, with all its columns, for each document marked `kept` in `dedup_results`.

    Among rows with the same id and text, an arbitrary one is retained. Texts are shuffled only if the list of dropped
    rows is too large to broadcast.
    """
    duplicate_keys = dedup_results.where("NOT kept OR n_rows > 1").select(
        "row_key", "kept"
    )
    duplicate_keys, metrics = Lookup.measured(
        duplicate_keys, "count_if(kept) AS n_repeated"
    )
    keyed_documents = documents.selectExpr(
        f"{ROW_KEY} AS row_key", "struct(*) AS document"
    )
    deduplicated = keyed_documents.join(duplicate_keys.hinted, "row_key", "left_anti")
    if metrics["n_repeated"]:
        repeated_rows = duplicate_keys.where("kept").attach(
            keyed_documents, ["row_key"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["row_key"])
        )
    return deduplicated.select("document.*")
