"""Exact duplicate detection using content-defined chunking.

Chunk boundaries depend on the content, so a passage produces the same chunks in every document that contains it.
Each distinct chunk is shuffled once per task to check for digest collisions. After that, a document is represented
by its recipe: the ordered list of its chunk identifiers, about 1% of its original size.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from sunfleet.llm.batches import TEXT_EXPR, map_text_batches, ranges
from sunfleet.llm.duplicates import ROW_KEY
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize
from sunfleet.workspace import materialize

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_WINDOW_BYTES = 8
# An odd multiplier for hashing: 2⁶⁴ divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_SCHEMA = "doc_id bigint, text_hash bigint, n_chars int, text_sha256 string, position bigint, digest bigint, chunk binary"


def split_content_defined_chunks(content: bytes, chunk_bytes: int) -> Iterator[bytes]:
    """Yield one or more chunks of about `chunk_bytes`, splitting where a sliding-window hash is below a threshold."""
    min_size = max(chunk_bytes // 4, 1)
    max_size = 4 * chunk_bytes
    start = 0
    if len(content) > max(min_size, _WINDOW_BYTES):
        windows = np.ndarray(
            len(content) - _WINDOW_BYTES + 1, "<u8", content, strides=1
        )
        boundaries = (
            np.flatnonzero(windows * _MULTIPLIER <= (2**64 - 1) // chunk_bytes)
            + _WINDOW_BYTES
        )
        candidate_ends = [*boundaries.tolist(), len(content)]
        while start + min_size < len(content):
            end = min(
                candidate_ends[bisect_left(candidate_ends, start + min_size)],
                start + max_size,
            )
            if end == len(content):
                break
            yield content[start:end]
            start = end
    yield content[start:]


def _chunk_rows(batch: pa.RecordBatch, chunk_bytes: int, digest_bits: int) -> dict:
    contents = [
        text.translate(None, _WHITE_SPACE)
        for text in batch["text"].cast(pa.binary()).to_pylist()
    ]
    chunks_by_doc = [
        list(split_content_defined_chunks(content, chunk_bytes)) for content in contents
    ]
    chunks = [chunk for doc_chunks in chunks_by_doc for chunk in doc_chunks]
    n_chunks = np.array([len(doc_chunks) for doc_chunks in chunks_by_doc])
    doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "text_hash": batch["text_hash"].take(doc_idx),
        "n_chars": pc.utf8_length(batch["text"]).take(doc_idx),
        "text_sha256": pa.array(
            [hashlib.sha256(content).hexdigest() for content in contents]
        ).take(doc_idx),
        "position": ranges(np.zeros_like(n_chunks), n_chunks),
        "digest": [
            xxhash.xxh3_64_intdigest(chunk) >> (64 - digest_bits) for chunk in chunks
        ],
        "chunk": chunks,
    }


def _with_collision_variants(chunks: DataFrame) -> DataFrame:
    """Add a `variant` column to resolve hash collisions, so that (`digest`, `variant`) uniquely identifies a chunk."""
    contents = chunks.select("digest", "chunk")
    colliding_digests = Lookup.of(
        contents.distinct().groupBy("digest").count().where("count > 1")
    )
    if not colliding_digests.n_rows:
        return chunks.selectExpr("*", "1 AS variant")
    colliding_chunks = colliding_digests.attach(
        contents, ["digest"], "left_semi"
    ).distinct()
    variants = Lookup.of(
        colliding_chunks.selectExpr(
            "*", "row_number() OVER (PARTITION BY digest ORDER BY chunk) AS number"
        )
    )
    return variants.attach(chunks, ["digest", "chunk"], "left").selectExpr(
        "*", "coalesce(number, 1) AS variant"
    )


def build_chunk_recipes(
    documents: DataFrame, chunk_bytes: int = 2048, digest_bits: int = 63
) -> DataFrame:
    """Build each document's `recipe`. Recipes are equal if and only if the texts are equal, ignoring whitespace."""
    texts = documents.selectExpr(
        f"{ROW_KEY} AS row_key", f"{TEXT_EXPR} AS text"
    ).select("row_key.*", "text")
    chunks = map_text_batches(
        texts,
        partial(_chunk_rows, chunk_bytes=chunk_bytes, digest_bits=digest_bits),
        _CHUNK_SCHEMA,
    )
    return summarize(
        _with_collision_variants(chunks),
        ["struct(doc_id, text_hash) AS row_key", "n_chars", "text_sha256"],
        "count_if(position = 0) AS n_rows",
        "sort_array(collect_set(struct(position, digest, variant))) AS recipe",
    )


def find_exact_duplicates(
    documents: DataFrame, chunk_bytes: int = 2048, digest_bits: int = 63
) -> DataFrame:
    """Group documents (`doc_id`, `text`) whose texts are identical after removing ASCII whitespace.

    Each group keeps the longest original text, breaking ties by smallest id with nulls last. Each document gets
    `keep_id`, `group_size`, `kept` and `text_sha256` (computed without whitespace), plus the `row_key` and `n_rows`
    required by `duplicates.drop_duplicate_documents`. Null text is treated as empty, and texts are never truncated.
    Rows with the same id and text produce one output row, but all count toward the group size.
    Other columns are ignored, and empty input produces empty output.

    Digests are always checked for collisions, so neither the target `chunk_bytes` nor `digest_bits` affects the result.
    """
    recipes = materialize(build_chunk_recipes(documents, chunk_bytes, digest_bits))
    groups = summarize(
        recipes,
        ["recipe"],
        "min(struct(-n_chars, row_key.doc_id IS NULL, row_key)).row_key AS winner",
        "sum(n_rows) AS group_size",
    )
    return (
        Lookup.of(groups.where("group_size > 1"))
        .attach(recipes, ["recipe"], "left")
        .selectExpr(
            "row_key.doc_id",
            "coalesce(winner, row_key).doc_id AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(winner, row_key) = row_key AS kept",
            "text_sha256",
            "row_key",
            "n_rows",
        )
    )
