"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
``distance - m + 1``. Any two fingerprints within the distance are then within the threshold in at least one partition
(Qin et al., "GPH: Similarity search in Hamming space", 2018). Thresholds are chosen per fingerprint to minimize cost.
The choice affects only performance, so no link is missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunfleet.llm.batches import aggregate_array
from sunfleet.llm.duplicates import compute_spanning_edges
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize
from sunfleet.workspace import materialize, materialize_with_metrics

N_BITS = 64
# Each probe shuffles one row, which costs about as much as verifying this many candidates.
PROBE_COST = 20
_KEY_BYTES = 4
_MAX_PAIRS_IN_MEMORY = 2**19


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack values into a bit matrix of shape (n_values, 64), least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, N_BITS)


def _count_probes(width: int, threshold: int) -> int:
    return sum(comb(width, n_flipped) for n_flipped in range(threshold + 1))


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer partitions need more probes but produce smaller buckets, so the count decreases as the corpus grows.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = N_BITS // n_partitions
        budgets = np.array_split(range(max_distance + 1), n_partitions)
        return sum(_count_probes(width, len(budget) - 1) for budget in budgets) * (
            PROBE_COST + n_fingerprints / 2**width
        )

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def partition_correlated_bits(
    cooccurrence: np.ndarray, n_partitions: int
) -> list[list[int]]:
    """Split the bit positions into evenly sized groups of correlated bits.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits i and j set. Each group starts from the most
    correlated unassigned pair and greedily adds the bits most correlated with its members.
    """
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev)) * (
        1 - np.eye(N_BITS)
    )
    unassigned, groups = list(range(N_BITS)), []
    for width in map(len, np.array_split(range(N_BITS), n_partitions)):
        group = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, of shape (n_rows, n_partitions), using dynamic programming.

    ``costs[row, partition, budget]`` is the cost of the threshold ``budget - 1``. Each row's budgets sum to the
    maximum budget, ``costs.shape[2] - 1``.
    """
    n_rows, n_partitions, n_budgets = costs.shape
    prev_budget = np.subtract.outer(np.arange(n_budgets), np.arange(n_budgets))
    min_costs, choices = costs[:, 0], []
    for partition in range(1, n_partitions):
        candidate_costs = np.where(
            prev_budget >= 0,
            min_costs[:, prev_budget] + costs[:, partition, None, :],
            np.inf,
        )
        min_costs = candidate_costs.min(axis=2)
        choices.append(candidate_costs.argmin(axis=2))
    remaining = np.full(n_rows, n_budgets - 1)
    budgets = []
    for choice in reversed(choices):
        budgets.append(choice[np.arange(n_rows), remaining])
        remaining = remaining - budgets[-1]
    return np.column_stack([remaining, *reversed(budgets)]) - 1


def _extract_partition_keys(
    batch: pa.RecordBatch, partitions: list[list[int]]
) -> np.ndarray:
    """Pack each partition's bits into an integer key, returning an array of shape (n_rows, n_partitions)."""
    bits = unpack_bits(batch["fingerprint"].to_numpy())
    return np.column_stack(
        [bits[:, group] @ (1 << np.arange(len(group))) for group in partitions]
    ).astype("<u4")


def _count_bit_pairs(batch: pa.RecordBatch, total: np.ndarray) -> None:
    bits = unpack_bits(batch["fingerprint"].to_numpy()).astype(np.float64)
    total += bits.T @ bits


def _count_key_bytes(
    batch: pa.RecordBatch, total: np.ndarray, partitions: list[list[int]]
) -> None:
    for byte_index, values in enumerate(
        _extract_partition_keys(batch, partitions).view(np.uint8).T
    ):
        total[divmod(byte_index, _KEY_BYTES)] += np.bincount(values, minlength=256)


def _estimate_candidates(
    keys: np.ndarray, byte_counts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Estimate the number of fingerprints within each threshold, assuming a key's bytes are independent.

    The result has shape (n_rows, n_partitions, n_thresholds).
    """
    n_fingerprints = byte_counts[0, 0].sum()
    distances = np.arange(max_distance + 1)
    distance_mask = (
        np.bitwise_count(np.bitwise_xor.outer(np.arange(256), np.arange(256)))[
            :, :, None
        ]
        == distances
    )
    pmf_table = np.tensordot(byte_counts / n_fingerprints, distance_mask, axes=1)
    distance_pmf = np.broadcast_to(distances == 0, (*keys.shape, len(distances)))
    for byte_index in range(_KEY_BYTES):
        byte_pmf = pmf_table[
            np.arange(keys.shape[1]), byte_index, (keys >> (8 * byte_index)) & 255
        ]
        distance_pmf = np.dstack(
            [
                (distance_pmf[..., : d + 1] * byte_pmf[..., d::-1]).sum(axis=2)
                for d in distances
            ]
        )
    return n_fingerprints * distance_pmf.cumsum(axis=2)


def _build_index_entries(
    batches: Iterable[pa.RecordBatch],
    partitions: list[list[int]],
    byte_counts: np.ndarray,
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    n_probes = np.array(
        [
            [
                _count_probes(len(group), threshold)
                for threshold in range(max_distance + 1)
            ]
            for group in partitions
        ]
    )
    for batch in batches:
        keys = _extract_partition_keys(batch, partitions)
        costs = PROBE_COST * n_probes + _estimate_candidates(
            keys, byte_counts, max_distance
        )
        entries = {
            "fingerprint": np.repeat(batch["fingerprint"].to_numpy(), len(partitions)),
            "part": np.tile(np.arange(len(partitions)), len(batch)),
            "bucket": keys.ravel().astype(np.int64),
            "threshold": allocate_thresholds(
                np.pad(costs, [(0, 0), (0, 0), (1, 0)])
            ).ravel(),
        }
        yield pa.record_batch(entries)


def _build_flip_masks(partitions: list[list[int]], max_threshold: int) -> pa.Table:
    """Enumerate the XOR masks that flip up to `max_threshold` bits of each partition's key."""
    return pa.Table.from_pylist(
        [
            {
                "part": part,
                "n_flipped": n_flipped,
                "flip": sum(1 << bit for bit in bits),
            }
            for part, group in enumerate(partitions)
            for n_flipped in range(max_threshold + 1)
            for bits in combinations(range(len(group)), n_flipped)
        ]
    )


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, n_pairs = [], 0
        block_pairs = zip(
            *(
                batch[column].to_numpy(zero_copy_only=False)
                for column in ("probers", "members")
            ),
            strict=True,
        )
        for row_number, (queries, candidates) in enumerate(block_pairs, start=1):
            query_idx, candidate_idx = np.nonzero(
                np.bitwise_count((queries[:, None] ^ candidates).view(np.uint64))
                <= max_distance
            )
            pairs.append([queries[query_idx], candidates[candidate_idx]])
            n_pairs += len(query_idx)
            if n_pairs > _MAX_PAIRS_IN_MEMORY or row_number == len(batch):
                yield pa.record_batch(
                    list(compute_spanning_edges(*np.hstack(pairs))), names=["a", "b"]
                )
                pairs, n_pairs = [], 0


def find_hamming_links(
    fingerprints: Lookup,
    max_distance: int,
    n_partitions: int | None = None,
    block_size: int = 256,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values.

    The edges form the same connected components as the set of all pairs within `max_distance`. Buckets are stored and
    probed in blocks of about `block_size`, which spreads skewed buckets across many tasks.
    """
    if not 0 <= max_distance < N_BITS or not 2 <= (n_partitions or 2) <= N_BITS:
        raise ValueError(
            "the distance must be from 0 to 63, and the number of partitions from 2 to 64"
        )
    fingerprints_df = fingerprints.table.select("fingerprint")
    cooccurrence = aggregate_array(
        fingerprints_df, _count_bit_pairs, N_BITS, N_BITS
    ) / max(fingerprints.n_rows, 1)
    n_partitions = n_partitions or choose_partition_count(
        fingerprints.n_rows, max_distance
    )
    partitions = partition_correlated_bits(cooccurrence, n_partitions)
    byte_counts = aggregate_array(
        fingerprints_df,
        partial(_count_key_bytes, partitions=partitions),
        n_partitions,
        _KEY_BYTES,
        256,
    )

    build_index = partial(
        _build_index_entries,
        partitions=partitions,
        byte_counts=byte_counts,
        max_distance=max_distance,
    )
    entries, metrics = materialize_with_metrics(
        fingerprints_df.mapInArrow(
            build_index,
            "fingerprint bigint, part bigint, bucket bigint, threshold bigint",
        ),
        "coalesce(max(threshold), 0) AS max_threshold",
    )
    bucket_cols = ["part", "bucket"]
    skewed_buckets = Lookup.of(
        summarize(
            entries, bucket_cols, f"ceil(count(*) / {block_size}) AS n_blocks"
        ).where("n_blocks > 1")
    )
    blocks = materialize(
        summarize(
            skewed_buckets.attach(entries, bucket_cols, "left"),
            [
                *bucket_cols,
                "pmod(xxhash64(fingerprint), coalesce(n_blocks, 1)) AS block",
            ],
            "collect_list(struct(fingerprint, threshold)) AS entries",
            "max(threshold) AS max_threshold",
        )
    )

    flip_masks = Lookup.of(
        fingerprints_df.sparkSession.createDataFrame(
            _build_flip_masks(partitions, metrics["max_threshold"])
        )
    )
    queries = (
        blocks.where("max_threshold >= 0")
        .selectExpr(
            *bucket_cols, "entries", "explode(sequence(0, max_threshold)) AS n_flipped"
        )
        .selectExpr(
            *bucket_cols,
            "n_flipped",
            "filter(entries, own -> own.threshold >= n_flipped).fingerprint AS probers",
        )
    )
    probes = flip_masks.attach(queries, ["part", "n_flipped"]).selectExpr(
        "part", "bucket ^ flip AS bucket", "probers"
    )
    probes = skewed_buckets.attach(probes, bucket_cols, "left").selectExpr(
        *bucket_cols,
        "explode(sequence(0, coalesce(n_blocks, 1) - 1)) AS block",
        "probers",
    )
    # Each link is found from both ends, so checking b < a is enough. Most block pairs have no link and are dropped here.
    has_link = f"exists(probers, a -> exists(members, b -> b < a AND bit_count(a ^ b) <= {max_distance}))"
    candidates = blocks.selectExpr(
        *bucket_cols, "block", "entries.fingerprint AS members"
    )
    block_pairs = (
        probes.join(candidates, [*bucket_cols, "block"])
        .where(has_link)
        .select("probers", "members")
    )
    return block_pairs.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "a bigint, b bigint",
    )
