"""An inverted BM25 index (Robertson and Zaragoza, 2009), sharded by document and scored with corpus-wide statistics.

The shards and document frequencies are stored as tables in the shared folder. Queries are partitioned across tasks,
and each task scans all shards while keeping a running top-k per query. The results therefore match those of a single
index over all documents, without shuffling or broadcasting postings or partial results. No query terms are pruned,
and the compute cost grows with the number of queries times the number of documents.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from sunfleet.llm.batches import (
    arrow_schema,
    to_binary_array,
    lengths_to_offsets,
    ranges,
    get_binary_buffers,
    apply_text_udf,
    iter_text_slices,
)
from sunfleet.llm.shared_tables import SharedTable
from sunfleet.llm.text import HASH_MULTIPLIER, Characters, count_pairs, lower_case_table
from sunfleet.llm.worker_memory import release_worker_memory
from sunfleet.operators.relational import summarize
from sunfleet.session import ship_package, get_task_slots

BM25_K1 = 1.2
BM25_B = 0.75
INDEX_ENTRY_SCHEMA = (
    "n_words bigint, top_term bigint, terms binary, counts binary, room bigint"
)
# Document numbers are 32-bit so that a score and a number pack into one sortable integer.
MAX_DOCUMENTS = 2**32
TASK_BYTES = 20 * 2**20

_ENTRY_FIELDS = ("number", "n_words", "top_term", "terms", "counts", "room")
# Fixed overhead per entry on top of its terms, which limits the number of short documents in a task.
_BYTES_PER_DOCUMENT = 1024
_BYTES_PER_MATCH = 8
_DOCUMENTS_PER_SHARD = 3072
_MAX_TERM_CLUSTERS = 12
# A term shared by at least this fraction of query-document pairs is faster to score by matrix multiplication.
_COMMON_TERM_FRACTION = 1 / 200
_CELLS_PER_PRODUCT = 2**22
_POSTINGS_PER_STEP = 2**15
_QUERIES_PER_STEP = 256
# Weights are quantized to multiples of this, so scores up to 1,024 are exact regardless of sharding.
WEIGHT_STEP = 2.0**-14
_N_RESERVE_CANDIDATES = 27


def index_entries(texts: pa.Array) -> dict:
    """Return each text's distinct `terms` (64-bit hashes of lowercased words), `counts` and estimated bytes (`room`)."""
    characters = Characters.of(texts)
    n_texts = len(texts)
    folded = lower_case_table(digits=True).take(characters.points)
    start, end = np.flatnonzero(np.diff(folded != 0, prepend=False)).reshape(-1, 2).T
    words = to_binary_array(
        folded[folded != 0], 4 * lengths_to_offsets(end - start)
    ).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    n_words = np.diff(np.searchsorted(start, characters.offsets))
    doc_idx, word_idx, count = count_pairs(
        np.repeat(np.arange(n_texts), n_words), words.indices.to_numpy()
    )
    term_hashes = hashes[word_idx].view("<i8")
    offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=n_texts))
    most_frequent = np.zeros(n_texts, np.int64)
    np.maximum.at(most_frequent, doc_idx, (count << 32) | (term_hashes & 0xFFFFFFFF))
    return {
        "n_words": n_words,
        "top_term": most_frequent & 0xFFFFFFFF,
        "terms": to_binary_array(term_hashes, 8 * offsets),
        "counts": to_binary_array(count.astype("<i4"), 4 * offsets),
        "room": 12 * np.diff(offsets) + _BYTES_PER_DOCUMENT,
    }


def build_index_entries(documents: DataFrame) -> DataFrame:
    """Compute `index_entries` for rows with a `text` and a unique `number` in [0, `MAX_DOCUMENTS`)."""
    entry = apply_text_udf(documents, index_entries, INDEX_ENTRY_SCHEMA)
    return documents.select("number", entry.alias("entry")).select("number", "entry.*")


def map_entry_groups(
    entries: DataFrame,
    func: Callable[[pa.Table], Iterable],
    schema: str,
    task_bytes: int,
) -> DataFrame:
    """Split each partition into chunks of about `task_bytes`, by cumulative `room`, and apply `func` to each chunk."""

    def assign_chunk_ids(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + lengths_to_offsets(batch["room"].to_numpy())
            chunks = np.unique(
                offsets[:-1] // task_bytes, return_index=True, return_counts=True
            )
            yield from (
                (chunk_id, batch.slice(start, n_rows))
                for chunk_id, start, n_rows in zip(*chunks, strict=True)
            )
            bytes_seen = offsets[-1]

    def process_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_worker_memory()
        for _, slices in groupby(assign_chunk_ids(batches), itemgetter(0)):
            yield from func(pa.Table.from_batches([rows for _, rows in slices]))
            release_worker_memory()

    ship_package(entries.sparkSession)
    return entries.mapInArrow(process_chunks, schema)


class Shard(NamedTuple):
    """An index shard: document `numbers` and `lengths`, sorted `terms` and one posting list per term.

    `sizes` holds the posting list lengths. A posting is a shard-local document index (`places`) and a term frequency
    (`counts`).
    """

    numbers: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> "Shard":
        (hashes, offsets), (counts, _) = (
            get_binary_buffers(entries[name].combine_chunks())
            for name in ("terms", "counts")
        )
        encoded = pa.array(hashes.view("<i8")).dictionary_encode()
        terms, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        sizes = np.bincount(term_order := ranks[encoded.indices.to_numpy()])
        # Sorting ranks with their indices in the low bits is much faster and uses less memory than a stable argsort.
        term_order <<= 32
        term_order |= np.arange(len(term_order), dtype=np.uint32)
        term_order.sort()
        term_order &= 0xFFFFFFFF
        doc_idx = np.repeat(
            np.arange(len(entries), dtype=np.uint16), np.diff(offsets) // 8
        )
        doc_fields = (
            entries["number"].to_numpy().astype(np.uint32),
            entries["n_words"].to_numpy(),
        )
        return cls(
            *doc_fields,
            terms,
            sizes,
            doc_idx[term_order],
            counts.view("<i4")[term_order],
        )

    def postings(self, term_idx: np.ndarray) -> np.ndarray:
        """Return the concatenated posting indices for the terms at `term_idx`."""
        return ranges(lengths_to_offsets(self.sizes)[term_idx], self.sizes[term_idx])


_SHARD_DTYPES = Shard(np.uint32, np.int64, np.int64, np.int64, np.uint16, np.int32)


def _assign_term_clusters(
    entries: pa.RecordBatch, cluster_terms: np.ndarray
) -> np.ndarray:
    """Return the 1-based index of each document's most frequent cluster term, or 0 if it contains none."""
    (hashes, offsets), (counts, _) = get_binary_buffers(
        entries["terms"]
    ), get_binary_buffers(entries["counts"])
    short_hashes = hashes.view("<u4")[::2]
    term_freqs = np.zeros((len(entries), len(cluster_terms) + 1), np.int32)
    match_idx = np.flatnonzero(np.isin(short_hashes, cluster_terms))
    doc_idx = np.searchsorted(offsets, 8 * match_idx, "right") - 1
    term_freqs[doc_idx, np.searchsorted(cluster_terms, short_hashes[match_idx]) + 1] = (
        counts.view("<i4")[match_idx]
    )
    return term_freqs.argmax(axis=1)


def build_inverted_index(entries: pa.Table) -> Iterator[Shard]:
    """Shard a chunk of entries, grouping documents by language and length so that few shard pairs are dense.

    Terms that are the most frequent in many documents serve as a proxy for language. The grouping affects search
    time but never the results.
    """
    top_terms, n_docs = np.unique(entries["top_term"].to_numpy(), return_counts=True)
    cluster_terms = top_terms[n_docs * _MAX_TERM_CLUSTERS >= len(entries)].astype(
        np.uint32
    )
    clusters = np.concatenate(
        [_assign_term_clusters(batch, cluster_terms) for batch in entries.to_batches()]
    )
    length_order = np.argsort(entries["n_words"].to_numpy(), kind="stable")
    for members in (
        length_order[clusters[length_order] == cluster]
        for cluster in np.unique(clusters)
    ):
        yield from (
            Shard.of(entries.take(rows))
            for rows in np.array_split(
                members, ceil(len(members) / _DOCUMENTS_PER_SHARD)
            )
        )


def _intersect_terms(
    sorted_terms: np.ndarray, other_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the shared terms in each array. Only the first array needs to be sorted."""
    positions = np.searchsorted(sorted_terms, other_terms)
    in_bounds = np.flatnonzero(positions < len(sorted_terms))
    match_idx = in_bounds[sorted_terms[positions[in_bounds]] == other_terms[in_bounds]]
    return positions[match_idx], match_idx


class Statistics(NamedTuple):
    """Corpus statistics: the document frequency (`n_texts`) per `term`, document count and mean document length."""

    frequencies: SharedTable
    n_documents: int
    mean_length: float

    @classmethod
    def of(cls, entries: DataFrame, task_bytes: int = TASK_BYTES) -> "Statistics":
        def count_terms(table: pa.Table) -> Iterator[pa.RecordBatch]:
            terms = pa.chunked_array(
                [
                    get_binary_buffers(chunk)[0].view("<i8")
                    for chunk in table["terms"].chunks
                ]
            )
            yield pa.record_batch(
                pc.value_counts(terms).flatten(), names=["term", "n_texts"]
            )

        partial_counts = map_entry_groups(
            entries.select("terms", "room"),
            count_terms,
            "term bigint, n_texts bigint",
            task_bytes,
        )
        frequencies = SharedTable.of(
            summarize(partial_counts, ["term"], "sum(n_texts) AS n_texts")
        )
        n_documents, n_words = entries.selectExpr(
            "count(*)", "coalesce(sum(n_words), 0)"
        ).first()
        return cls(frequencies, n_documents, max(n_words, 1) / max(n_documents, 1))

    def rarities(self, blocks: list[Shard]) -> list[np.ndarray]:
        """Compute the inverse document frequency (IDF) of each block's terms in one table scan. Runs inside a task."""
        terms = np.unique(np.concatenate([block.terms for block in blocks]))
        doc_freqs = np.zeros(len(terms))
        for batch in self.frequencies.batches(2**18):
            term_idx, row_idx = _intersect_terms(terms, batch["term"].to_numpy())
            doc_freqs[term_idx] = batch["n_texts"].to_numpy()[row_idx]
        idf = np.log1p((self.n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return [idf[np.searchsorted(terms, block.terms)] for block in blocks]

    def scores(self, queries: Shard, idf: np.ndarray, shard: Shard) -> np.ndarray:
        """Return a shard's (queries, documents) matrix of BM25 scores over all query terms, in units of `WEIGHT_STEP`."""
        n_queries = len(queries.numbers)
        n_docs = len(shard.numbers)
        shard_term_idx, query_term_idx = _intersect_terms(shard.terms, queries.terms)
        is_common = (
            queries.sizes[query_term_idx] * shard.sizes[shard_term_idx]
            >= _COMMON_TERM_FRACTION * n_queries * n_docs
        )
        is_common &= np.cumsum(is_common) * (n_queries + n_docs) <= _CELLS_PER_PRODUCT
        length_norm = np.float32(
            BM25_K1 * (1 - BM25_B + BM25_B * shard.lengths / self.mean_length)
        )

        def gather_postings(term_mask: np.ndarray) -> tuple[np.ndarray, ...]:
            postings = shard.postings(shard_term_idx[term_mask])
            docs_per_term = shard.sizes[shard_term_idx[term_mask]]
            doc_idx = np.int64(shard.places.take(postings))
            term_freqs = np.float32(shard.counts.take(postings))
            max_weights = np.repeat(
                np.float32(
                    idf[query_term_idx[term_mask]] * (BM25_K1 + 1) / WEIGHT_STEP
                ),
                docs_per_term,
            )
            weights = np.maximum(
                np.rint(
                    max_weights * term_freqs / (term_freqs + length_norm.take(doc_idx))
                ),
                1,
            )
            query_idx = queries.places.take(queries.postings(query_term_idx[term_mask]))
            return (
                queries.sizes[query_term_idx[term_mask]],
                query_idx,
                docs_per_term,
                doc_idx,
                weights,
            )

        def to_dense(
            sizes: np.ndarray, columns: np.ndarray, values: np.ndarray | int, width: int
        ) -> np.ndarray:
            cells = np.zeros(len(sizes) * width, np.float32)
            cells[np.repeat(np.arange(len(sizes)) * width, sizes) + columns] = values
            return cells.reshape(len(sizes), width)

        queries_per_term, query_idx, docs_per_term, doc_idx, weights = gather_postings(
            is_common
        )
        scores = to_dense(queries_per_term, query_idx, 1, n_queries).T @ to_dense(
            docs_per_term, doc_idx, weights, n_docs
        )

        queries_per_term, query_idx, docs_per_term, doc_idx, weights = gather_postings(
            ~is_common
        )
        order = np.argsort(query_idx, kind="stable")
        term_idx = np.repeat(np.arange(len(queries_per_term)), queries_per_term)[order]
        row_offsets = query_idx[order].astype(np.int64) * n_docs
        starts = lengths_to_offsets(docs_per_term)[term_idx]
        sizes = docs_per_term[term_idx]
        step_starts = np.searchsorted(
            lengths_to_offsets(sizes), np.arange(0, sizes.sum(), _POSTINGS_PER_STEP)
        )
        for step in (slice(*bounds) for bounds in pairwise([*step_starts, len(sizes)])):
            postings = ranges(starts[step], sizes[step])
            flat_idx = np.repeat(row_offsets[step], sizes[step])
            flat_idx += doc_idx.take(postings, mode="clip")
            np.add.at(scores.reshape(-1), flat_idx, weights.take(postings, mode="clip"))
        return scores


def _tie_break_hashes(doc_numbers: np.ndarray) -> np.ndarray:
    return (doc_numbers * HASH_MULTIPLIER).astype(np.int64)


class _TopKMatches:
    """The running top-k matches and reserve candidates for a block of queries.

    A match is packed into one integer: the score bits, then the XNOR of the query and document hashes. Each query
    therefore breaks ties in a different order, so duplicates of a text do not all retrieve the same few copies.
    """

    def __init__(self, queries: Shard, depth: int, with_reserves: bool):
        self._numbers = queries.numbers
        self._depth = depth
        self._masks = _tie_break_hashes(queries.numbers) ^ (MAX_DOCUMENTS - 1)
        self._best = np.full((len(queries.numbers), depth), -1)
        self._reserves = np.full(
            (len(queries.numbers), (_N_RESERVE_CANDIDATES + 1) * with_reserves), -1
        )
        self._steps = [
            slice(start, start + _QUERIES_PER_STEP)
            for start in range(0, len(queries.numbers), _QUERIES_PER_STEP)
        ]

    def add(self, scores: np.ndarray, shard: Shard) -> None:
        score_bits = scores.view(np.int32)
        doc_hashes = _tie_break_hashes(shard.numbers)
        for step in self._steps:
            self._keep_best(
                self._best[step], self._masks[step], score_bits[step], doc_hashes
            )
        if self._reserves.size:
            self._keep_reserves(score_bits, doc_hashes)

    def _keep_best(
        self,
        top_k: np.ndarray,
        masks: np.ndarray,
        score_bits: np.ndarray,
        doc_hashes: np.ndarray,
    ) -> None:
        """Update `top_k` in place. Each row starts with its lowest match, which few documents in later shards exceed."""
        threshold = (top_k[:, :1] >> 32).astype(np.int32)
        is_candidate = score_bits >= threshold
        if np.count_nonzero(is_candidate) > 2 * top_k.size:
            is_candidate = score_bits >= np.maximum(
                threshold, np.partition(score_bits, -self._depth)[:, [-self._depth]]
            )
        flat_idx = np.flatnonzero(is_candidate)
        query_idx, doc_idx = np.divmod(flat_idx, len(doc_hashes))
        matches = (score_bits.reshape(-1)[flat_idx].astype(np.int64) << 32) | (
            masks[query_idx] ^ doc_hashes[doc_idx]
        )
        is_better = matches > top_k[query_idx, 0]
        sizes = np.bincount(query_idx[is_better], minlength=len(top_k))
        changed = np.flatnonzero(sizes)
        new_matches = np.full((len(changed), sizes.max()), -1)
        new_matches[np.arange(sizes.max()) < sizes[changed, None]] = matches[is_better]
        top_k[changed] = np.partition(
            np.hstack([top_k[changed], new_matches]), -self._depth
        )[:, -self._depth :]

    def _keep_reserves(self, score_bits: np.ndarray, doc_hashes: np.ndarray) -> None:
        """Update the reserves. Reserve k is the best document whose hash first differs from the query's at bit k."""
        hash_order = np.argsort(doc_hashes)
        query_hashes = _tie_break_hashes(self._numbers)
        prefixes = doc_hashes[hash_order] >> _N_RESERVE_CANDIDATES
        start, end = (
            np.searchsorted(prefixes, query_hashes >> _N_RESERVE_CANDIDATES, side)
            for side in ("left", "right")
        )
        query_idx = np.repeat(np.arange(len(query_hashes)), end - start)
        doc_idx = hash_order[ranges(start, end - start)]
        matches = (score_bits[query_idx, doc_idx].astype(np.int64) << 32) | (
            self._masks[query_idx] ^ doc_hashes[doc_idx]
        )
        flat_idx = (
            query_idx * (_N_RESERVE_CANDIDATES + 1)
            + np.frexp(query_hashes[query_idx] ^ doc_hashes[doc_idx])[1]
        )
        np.maximum.at(self._reserves.reshape(-1), flat_idx, matches)

    def answers(self) -> Iterator[dict]:
        inverse_multiplier = np.uint32(pow(int(HASH_MULTIPLIER), -1, MAX_DOCUMENTS))
        for step in self._steps:
            ranked = np.sort(np.hstack([self._best[step], self._reserves[step]]))[
                :, ::-1
            ]
            is_result = (ranked >= 0) & (np.diff(ranked, prepend=-1) != 0)
            doc_numbers = (ranked ^ self._masks[step, None])[is_result].astype(
                np.uint32
            ) * inverse_multiplier
            scores = (ranked[is_result] >> 32).astype(np.int32).view(
                np.float32
            ) * np.float32(WEIGHT_STEP)
            query_numbers = self._numbers[step]
            offsets = 4 * lengths_to_offsets(is_result.sum(axis=1))
            yield {
                "query": query_numbers,
                "numbers": to_binary_array(doc_numbers, offsets),
                "scores": to_binary_array(scores, offsets),
            }


class Matches(NamedTuple):
    """Unpacked `Index.answers` results, with one element per match. Ranks are 1-based."""

    query: np.ndarray
    rank: np.ndarray
    number: np.ndarray
    score: np.ndarray

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["Matches"]:
        for results in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["numbers"])
        ):
            (doc_numbers, offsets), (scores, _) = get_binary_buffers(
                results["numbers"]
            ), get_binary_buffers(results["scores"])
            sizes = np.diff(offsets) // 4
            query_numbers = np.repeat(results["query"].to_numpy(), sizes)
            ranks = ranges(np.ones_like(sizes), sizes)
            yield cls(
                query_numbers,
                ranks,
                np.int64(doc_numbers.view(np.uint32)),
                scores.view(np.float32),
            )


class Index(NamedTuple):
    """A BM25 index: the stored `shards` for a set of documents and the `statistics` of their corpus."""

    shards: SharedTable
    statistics: Statistics
    task_bytes: int

    @classmethod
    def of(
        cls, entries: DataFrame, statistics: Statistics, task_bytes: int = TASK_BYTES
    ) -> "Index":
        """Build the index without shuffling the entries, in chunks of about `task_bytes`."""

        def build_shard_rows(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
            for shard in build_inverted_index(chunk):
                yield pa.record_batch(
                    {
                        name: [values.tobytes()]
                        for name, values in shard._asdict().items()
                    }
                )

        schema = ", ".join(f"{name} binary" for name in Shard._fields)
        shards = map_entry_groups(
            entries.select(*_ENTRY_FIELDS), build_shard_rows, schema, task_bytes
        )
        return cls(SharedTable.of(shards), statistics, task_bytes)

    def read_shards(self) -> Iterator[Shard]:
        for row in self.shards.batches(1):
            yield Shard(
                *(
                    np.frombuffer(column[0].as_buffer(), dtype)
                    for column, dtype in zip(row, _SHARD_DTYPES, strict=True)
                )
            )

    def search(
        self, queries: DataFrame, depth: int, with_reserves: bool = False
    ) -> DataFrame:
        """Return the results of `answers` unpacked into rows of `query`, `rank`, `number` and `score`."""
        return self.answers(queries, depth, with_reserves).mapInArrow(
            lambda batches: (
                pa.record_batch(matches._asdict()) for matches in Matches.of(batches)
            ),
            "query bigint, rank bigint, number bigint, score float",
        )

    def answers(
        self, queries: DataFrame, depth: int, with_reserves: bool = False
    ) -> DataFrame:
        """Return each `query` with the packed `numbers` and `scores` of its top `depth` documents (all, if fewer exist).

        Queries are index entries, and an indexed query may match itself. Reserve candidates rank after the top
        matches: the best document from a random 1/64 sample, the best from another 1/128, and so on. The samples
        differ per query, however similar the queries are.
        """
        schema_ddl = "query bigint, numbers binary, scores binary"
        schema = arrow_schema(schema_ddl)
        n_slots = get_task_slots(queries.sparkSession)

        def search_chunk(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
            blocks = list(build_inverted_index(chunk))
            idfs = self.statistics.rarities(blocks)
            release_worker_memory()
            rankings = [_TopKMatches(block, depth, with_reserves) for block in blocks]
            for shard in self.read_shards():
                for block, idf, ranking in zip(blocks, idfs, rankings, strict=True):
                    ranking.add(self.statistics.scores(block, idf, shard), shard)
            return (
                pa.record_batch(results, schema)
                for ranking in rankings
                for results in ranking.answers()
            )

        queries = queries.selectExpr(
            *_ENTRY_FIELDS[:-1], f"room + {_BYTES_PER_MATCH * depth} AS room"
        )
        # Each chunk scans the whole index, so size partitions to nearly a full chunk and balance them across cores.
        n_chunks = (
            1.1
            * queries.selectExpr("coalesce(sum(room), 1)").first()[0]
            / self.task_bytes
        )
        return map_entry_groups(
            queries.repartition(n_slots * ceil(n_chunks / n_slots)),
            search_chunk,
            schema_ddl,
            self.task_bytes,
        )
