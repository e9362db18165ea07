"""SimHash near-duplicate detection (Charikar, 2002): texts that share most shingles differ in few fingerprint bits."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sunfleet.llm.batches import apply_text_udf
from sunfleet.llm.duplicates import ROW_KEY
from sunfleet.llm.pigeonhole import unpack_bits, find_hamming_links
from sunfleet.operators.components import with_connected_components
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize
from sunfleet.workspace import materialize

HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed 64-bit integer: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[start:] for start in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    majority = unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(
        np.packbits(majority, bitorder="little"), "little", signed=True
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict:
    return {
        "fingerprint": [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
    }


def find_simhash_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_partitions: int | None = None,
    block_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicate documents (`doc_id`, `text`) into connected components.

    Two documents are linked if the Hamming distance between their fingerprints is at most `max_distance`.

    Returns each document's `fingerprint`, `component_id` (the smallest id in its component), `kept` (whether it is
    the one to keep), and the `row_key` and `n_rows` required by `duplicates.drop_duplicate_documents`. Null ids sort
    last, and ties on id are broken by text hash. Null and blank texts have fingerprint 0 and are linked like any
    other; long texts are not truncated. Rows with the same id and text produce one output row.
    Other columns are ignored, and empty input produces empty output.

    `n_partitions` and `block_size` tune the search in `sunfleet.llm.pigeonhole`, and never change the result.
    """
    hashed = apply_text_udf(
        documents,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )
    doc_fingerprints = documents.select(
        expr(f"{ROW_KEY} AS row_key"), hashed["fingerprint"].alias("fingerprint")
    )
    doc_fingerprints = materialize(
        summarize(doc_fingerprints, ["row_key", "fingerprint"], "count(*) AS n_rows")
    )
    min_key_expr = "min(struct(row_key.doc_id IS NULL, row_key)) AS first"
    fingerprint_lookup = Lookup.of(
        summarize(
            doc_fingerprints, ["fingerprint"], min_key_expr, "count(*) AS n_documents"
        )
    )

    links = find_hamming_links(
        fingerprint_lookup, max_distance, n_partitions, block_size
    )
    members = materialize(
        with_connected_components(fingerprint_lookup.table, "fingerprint", links)
    )
    groups = summarize(
        members,
        ["component"],
        "min(first).row_key AS winner",
        "sum(n_documents) AS group_size",
    )
    canonical_keys = (
        Lookup.of(groups.where("group_size > 1"))
        .attach(members, ["component"])
        .select("fingerprint", "winner")
    )
    return (
        Lookup.of(canonical_keys)
        .attach(doc_fingerprints, ["fingerprint"], "left")
        .selectExpr(
            "row_key.doc_id",
            "fingerprint",
            "coalesce(winner, row_key).doc_id AS component_id",
            "coalesce(winner, row_key) = row_key AS kept",
            "row_key",
            "n_rows",
        )
    )
