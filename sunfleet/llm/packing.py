"""Sequence packing that places related documents in the same training sequence.

Long documents first fill dedicated windows. The remaining tokens of each document go into a pool, where each seed
document's window is filled with its nearest unassigned BM25 neighbors, as in structured packing (Staniszewski et al.,
2023). A neighbor that does not fit is split and its remainder stays in the pool, so all but the last sequence are full.

Packing runs in rounds, each of which roughly halves the pool. The shortest documents become seeds and query every
shard of an index over the other documents, and Spark resolves conflicting claims to the results. A seed whose window
is not yet full retries in the next round with a larger top-k. Once the pool fits in a single task, the rest is packed
sequentially.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunfleet.llm.batches import TEXT_EXPR, to_binary_array, map_text_batches
from sunfleet.llm.bm25 import (
    INDEX_ENTRY_SCHEMA,
    MAX_DOCUMENTS,
    TASK_BYTES,
    Index,
    Matches,
    Shard,
    Statistics,
    index_entries,
    build_inverted_index,
    map_entry_groups,
)
from sunfleet.llm.prefix_sums import with_exclusive_prefix_sum
from sunfleet.llm.shared_tables import COMPACT_PARQUET_OPTIONS
from sunfleet.llm.text import mix_hash32
from sunfleet.llm.tokenizer import load_tokenizer
from sunfleet.llm.worker_memory import release_worker_memory
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize, union_all
from sunfleet.session import default_settings, run_concurrently, get_task_slots
from sunfleet.workspace import materialize, materialize_in_scope

# A run is a span of a document's tokens placed at an offset in a seed's window. Windows are ordered by `turn`.
_RUN_COLUMNS = ("row_no", "number", "start", "length", "seed", "offset", "turn")
# Each round opens this fraction of the windows that the pool's tokens could fill.
_ROUND_FRACTION = 0.6
_LINKS_PER_NEIGHBOR = 56
_MAX_DEEPENING = 6
_CLAIMS_PER_SEARCH = 4
# Thresholds on the fraction of a round's seeds with unfilled windows. Assignment stops at or below the first, and the
# round counts as stalled above the second.
_SETTLED_SHARE, _STALLED_SHARE = 0.1, 0.85
# Each text slice is matched against all words known to the tokenizer, so use larger slices to amortize the cost.
_SLICE_BYTES = 2**21
# The executor and its Python worker both buffer each batch, so keep batches of wide rows well below the default size.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}
_SEEDS_PER_STEP = 256
_POOL_ROWS_PER_TASK = 100_000


def _encode_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize documents and materialize one row each with its `row_no`, token `ids` and index entry."""

    def encode(batch: pa.RecordBatch) -> dict:
        ids, offsets = load_tokenizer(tokenizer_path).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        tokens = {
            "ids": to_binary_array(ids.astype("<u4"), 4 * offsets),
            "doc_tokens": np.diff(offsets),
        }
        return (
            {name: batch[name] for name in ("doc_id", "text_hash")}
            | tokens
            | index_entries(batch["text"])
        )

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        f"{TEXT_EXPR} AS text",
    )
    schema = f"doc_id bigint, text_hash bigint, ids binary, doc_tokens bigint, {INDEX_ENTRY_SCHEMA}"
    encoded = map_text_batches(texts, encode, schema, _SLICE_BYTES)
    return materialize(
        encoded.selectExpr("*", "monotonically_increasing_id() AS row_no"),
        **COMPACT_PARQUET_OPTIONS,
    )


def _number_by_length(encoded: DataFrame) -> Lookup:
    """Return document sizes with a `number` assigned by ascending length, independent of partitioning."""
    sort_keys = ["doc_tokens", "doc_id", "text_hash", "row_no"]
    doc_sizes = Lookup.of(
        with_exclusive_prefix_sum(
            encoded.select(*sort_keys, "room"), sort_keys, "1", "number"
        ).drop(*sort_keys[1:3])
    )
    if doc_sizes.n_rows > MAX_DOCUMENTS:
        raise ValueError(
            f"{doc_sizes.n_rows} documents are more than the {MAX_DOCUMENTS} that an index can number"
        )
    return doc_sizes


def _select_best_claims(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Select the `query` with the best (lowest) `claim` for each document in a partition of search results.

    Claims are ordered by rank, then by descending bucketed score, then by a reversible pseudorandom tiebreaker from
    which the query is recovered.
    """

    def hash_masks(doc_numbers: np.ndarray) -> np.ndarray:
        return mix_hash32(doc_numbers.astype(np.uint32))

    best_claims = pa.table(dict.fromkeys(["number", "claim"], np.empty(0, np.int64)))
    for query, rank, number, score in Matches.of(batches):
        priority = 256 * rank - np.int64(4 * np.log2(1 + score))
        claims = pa.table(
            {"number": number, "claim": (priority << 32) | (query ^ hash_masks(number))}
        )
        by_document = pa.concat_tables([best_claims, claims]).group_by(
            "number", use_threads=False
        )
        best_claims = by_document.aggregate([("claim", "min")]).rename_columns(
            {"claim_min": "claim"}
        )
    query = (best_claims["claim"].to_numpy() % MAX_DOCUMENTS) ^ hash_masks(
        best_claims["number"].to_numpy()
    )
    yield from best_claims.append_column("query", pa.array(query)).to_batches()


class _Pool(NamedTuple):
    """Packing state: documents with tokens `left`, seeds with partially `filled` windows, and their totals."""

    rows: Lookup
    window: int
    n_tokens: int
    n_seeds: int
    room: int

    @classmethod
    def of(cls, rows: DataFrame, window: int) -> "_Pool":
        sum_exprs = {
            "n_tokens": "left + filled",
            "n_seeds": "int(filled > 0)",
            "room": "room",
        }
        rows, totals = Lookup.measured(
            rows.where(f"left + filled BETWEEN 1 AND {window - 1}"),
            *(
                f"coalesce(sum({expr}), 0) AS {name}"
                for name, expr in sum_exprs.items()
            ),
        )
        return cls(rows, window, *(totals[name] for name in sum_exprs))

    @property
    def n_windows_wanted(self) -> int:
        return int(_ROUND_FRACTION * self.n_tokens / self.window)

    def sized(self, rows: DataFrame) -> DataFrame:
        """Coalesce `rows` to a partition count that matches the pool size, which shrinks every round."""
        return rows.coalesce(
            max(
                get_task_slots(rows.sparkSession),
                self.rows.n_rows // _POOL_ROWS_PER_TASK,
            )
        )

    def entries(self, encoded: DataFrame, condition: str = "true") -> DataFrame:
        pool_docs = self.rows.where(condition).select(
            "row_no", "number", "left", "filled"
        )
        return encoded.drop("ids").join(pool_docs.hinted, "row_no")

    def after(self, runs: DataFrame) -> "_Pool":
        deltas = runs.selectExpr(
            "stack(2, number, -length, 0L, seed, 0L, length) AS (number, left, filled)"
        )
        agg_exprs = (
            f"sum({name}) AS {name}"
            for name in self.rows.table.columns
            if name != "number"
        )
        return _Pool.of(
            self.sized(
                summarize(union_all([self.rows.table, deltas]), ["number"], *agg_exprs)
            ),
            self.window,
        )

    def new_seeds(self, turn: int) -> DataFrame:
        """Return runs that seed new windows with the shortest documents.

        Short seeds leave the most free space and overlap least in their nearest neighbors.
        """
        ranked = with_exclusive_prefix_sum(
            self.rows.table.where("left > 0"), ["number"], "1", "place"
        )
        run_exprs = (
            "doc_tokens - left AS start",
            "left AS length",
            "number AS seed",
            "0L AS offset",
            f"{turn}L AS turn",
        )
        return ranked.where(
            f"place < {self.n_windows_wanted - self.n_seeds}"
        ).selectExpr("row_no", "number", *run_exprs)

    def settled(self, matches: DataFrame) -> DataFrame:
        """Match each document to the seed that ranks it highest, then fill each window with its best candidates."""
        seeds = self.rows.where("filled > 0").select("number AS query", "filled")
        unassigned = self.rows.where("left > 0").select(
            "number", "row_no", "doc_tokens", "left"
        )
        active_matches = matches.join(seeds.hinted, "query", "left_semi")
        claims = active_matches.mapInArrow(
            _select_best_claims, "number bigint, claim bigint, query bigint"
        )
        best_claims = summarize(
            claims, ["number"], "min(claim) AS claim", "min_by(query, claim) AS query"
        )
        offset_expr = "filled + sum(left) OVER (PARTITION BY query ORDER BY claim) - left AS offset"
        run_exprs = (
            "doc_tokens - left AS start",
            f"least(left, {self.window} - offset) AS length",
            "query AS seed",
            "offset",
        )
        candidates = (
            best_claims.join(unassigned.hinted, "number")
            .join(seeds.hinted, "query")
            .selectExpr("*", offset_expr)
        )
        return candidates.where(f"offset < {self.window}").selectExpr(
            "row_no", "number", *run_exprs
        )


def _wave(
    pool: _Pool, encoded: DataFrame, statistics: Statistics, turn: int, task_bytes: int
) -> DataFrame:
    """Run one round of search and assignment, and return the resulting runs.

    Assignment takes several passes so that documents one seed does not need can go to another. Longer seeds share more
    neighbors, so top-k grows as the pool shrinks. If nearly all seeds still lost their claims, as happens with
    duplicates, they also claim fallback candidates. These differ per seed, so contention cannot stall packing.
    """
    has_stalled = pool.n_seeds > _STALLED_SHARE * pool.n_windows_wanted
    n_links = _LINKS_PER_NEIGHBOR * min(
        statistics.n_documents, _MAX_DEEPENING * pool.rows.n_rows
    )
    top_k = ceil(n_links * pool.window / pool.n_tokens)
    max_open_seeds = _SETTLED_SHARE * pool.n_windows_wanted
    runs = [materialize(pool.sized(pool.new_seeds(turn)))]
    pool = pool.after(runs[-1])
    n_tasks = max(get_task_slots(encoded.sparkSession), pool.room // (2 * task_bytes))
    index = Index.of(
        pool.entries(encoded, "left > 0").coalesce(n_tasks), statistics, task_bytes
    )
    matches = materialize(
        index.answers(pool.entries(encoded, "filled > 0"), top_k, has_stalled)
    )
    runs.append(materialize(pool.sized(pool.settled(matches))))
    while (
        len(runs) <= _CLAIMS_PER_SEARCH
        and (pool := pool.after(runs[-1])).n_seeds > max_open_seeds
    ):
        runs.append(materialize(pool.sized(pool.settled(matches))))
    return pool.sized(union_all(runs))


def _pack_sequentially(
    pool: pa.Table, statistics: Statistics, window: int, first_turn: int
) -> Iterator[pa.RecordBatch]:
    """Greedily pack all of a small, sorted pool and yield the resulting runs.

    Seeds with partially filled windows go first, then split documents, then the rest.
    """
    row_no, number, doc_tokens, remaining, filled = (
        pool[name].to_numpy().copy()
        for name in ("row_no", "number", "doc_tokens", "left", "filled")
    )
    shards = list(build_inverted_index(pool))
    runs = []
    release_worker_memory()
    index_positions = np.argsort(np.concatenate([shard.numbers for shard in shards]))
    seed_order = np.lexsort((remaining == doc_tokens, filled == 0))
    seed_batches = np.array_split(seed_order, ceil(len(pool) / _SEEDS_PER_STEP))
    query_blocks = [Shard.of(pool.take(seeds)) for seeds in seed_batches]
    for seeds, query_block, idf in zip(
        seed_batches, query_blocks, statistics.rarities(query_blocks), strict=True
    ):
        if not (remaining[seeds] + filled[seeds]).any():
            continue
        scores = np.hstack(
            [statistics.scores(query_block, idf, shard) for shard in shards]
        )
        for seed, seed_scores in zip(seeds, scores, strict=True):
            if not remaining[seed] + filled[seed]:
                continue
            seed_scores[index_positions[seed]], unassigned = np.inf, np.flatnonzero(
                remaining
            )
            ranked = unassigned[
                np.argsort(-seed_scores[index_positions[unassigned]], kind="stable")
            ]
            offset = filled[seed] + np.cumsum(remaining[ranked]) - remaining[ranked]
            selected = ranked[offset < window]
            offset = offset[offset < window]
            start = doc_tokens[selected] - remaining[selected]
            length = np.minimum(remaining[selected], window - offset)
            run = (
                row_no[selected],
                number[selected],
                start,
                length,
                number[seed],
                offset,
                first_turn + len(runs),
            )
            runs.append(np.broadcast_arrays(*run))
            remaining[selected] -= length
    yield pa.record_batch(list(np.hstack(runs)), names=_RUN_COLUMNS)


def _pack_by_retrieval(
    encoded: DataFrame,
    doc_sizes: Lookup,
    statistics: Statistics,
    window: int,
    task_bytes: int,
) -> DataFrame:
    """Pack the tokens that remain after each document's dedicated windows, and return their runs."""
    rounds = []
    pool = _Pool.of(
        doc_sizes.table.selectExpr(
            "*", f"doc_tokens % {window} AS left", "0L AS filled"
        ),
        window,
    )
    while pool.room > 2 * task_bytes and pool.n_windows_wanted:
        pack_round = partial(_wave, pool, encoded, statistics, len(rounds), task_bytes)
        rounds.append(materialize_in_scope(encoded.sparkSession, pack_round))
        pool = pool.after(rounds[-1])
    pack_remaining = partial(
        _pack_sequentially, statistics=statistics, window=window, first_turn=len(rounds)
    )
    remaining_df = pool.entries(encoded).repartition(1).sortWithinPartitions("number")
    schema = ", ".join(f"{name} bigint" for name in _RUN_COLUMNS)
    return union_all(
        [
            *rounds,
            materialize(
                map_entry_groups(
                    remaining_df, pack_remaining, schema, task_bytes=pool.room
                )
            ),
        ]
    )


def _assign_global_offsets(
    runs: DataFrame, doc_sizes: DataFrame, window: int
) -> DataFrame:
    """Assign global token offsets to all runs. A document's dedicated windows directly precede the one it seeds."""
    seed_order = runs.where("offset = 0").select("number", "turn")
    owners = doc_sizes.join(seed_order, "number", "left").selectExpr(
        "*", f"doc_tokens - doc_tokens % {window} AS n_own"
    )
    size_expr = f"n_own + if(turn IS NULL, 0, {window})"
    owners = with_exclusive_prefix_sum(
        owners.where(f"{size_expr} > 0"), ["turn", "number"], size_expr, "first"
    )
    dedicated_runs = owners.where("n_own > 0").selectExpr(
        "row_no", "0L AS skipped", "first AS run_start", "n_own AS length"
    )
    shared_runs = runs.join(
        owners.selectExpr("number AS seed", "first + n_own AS window_start"), "seed"
    )
    all_runs = dedicated_runs.union(
        shared_runs.selectExpr("row_no", "start", "window_start + offset", "length")
    )
    return all_runs.selectExpr("* EXCEPT (length)", "run_start + length AS run_end")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`), append `end_id` to each, and pack them into sequences of `window` tokens.

    Returns one row per chunk, with its `start` and `length` within the document's `doc_tokens`, its `ids` as
    little-endian uint32, its `sequence_id` and its `offset` in that sequence. Every token is in exactly one chunk.
    Null or empty text yields only `end_id`, and long text spans multiple sequences. Duplicate rows and null ids are
    packed normally. Tie-breaking is deterministic. Other columns are ignored, and empty input returns no rows.

    Each seed queries every shard with all its terms, so the cost is quadratic in the number of documents. Each task
    holds about `task_bytes` of terms in memory (twice that for the final task), and the driver holds only aggregates.
    """
    with default_settings(documents.sparkSession, _SMALL_BATCH_CONF):
        encoded = _encode_documents(documents, tokenizer_path, end_id)
        doc_sizes, statistics = run_concurrently(
            documents.sparkSession,
            lambda: _number_by_length(encoded),
            lambda: Statistics.of(encoded, task_bytes),
        )
        runs = Lookup.of(
            _assign_global_offsets(
                _pack_by_retrieval(encoded, doc_sizes, statistics, window, task_bytes),
                doc_sizes.table,
                window,
            )
        )
    chunk_start = f"greatest(run_start, number * {window})"
    return (
        encoded.join(runs.hinted, "row_no")
        .selectExpr(
            "*",
            f"explode(sequence(run_start DIV {window}, (run_end - 1) DIV {window})) AS number",
        )
        .selectExpr(
            "*",
            f"skipped + {chunk_start} - run_start AS start",
            f"least(run_end, (number + 1) * {window}) - {chunk_start} AS length",
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "substring(ids, int(4 * start + 1), int(4 * length)) AS ids",
            "doc_tokens",
            "number AS sequence_id",
            f"{chunk_start} % {window} AS offset",
        )
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate chunk `ids` per `sequence_id`, keeping chunk `offsets` and `doc_ids` for the attention mask."""
    grouped_df = summarize(
        chunks,
        ["sequence_id"],
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces",
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.offset AS offsets",
        "pieces.doc_id AS doc_ids",
    )
