"""SentencePiece encoding and decoding, with several distinct segmentations sampled per text.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples them without
replacement (Kool et al., "Stochastic beams and where to find them", 2019). There are far too many to enumerate, so an
A* search samples only the maximum perturbed score of each region of the lattice, and expands the regions in that order
(Maddison et al., "A* sampling", 2014).
"""

import heapq
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, pairwise
from math import exp, expm1, inf, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, regexp_replace, when

from sunfleet.llm.batches import (
    TEXT_EXPR,
    to_binary_array,
    to_list_array,
    map_text_batches,
    lengths_to_offsets,
    get_binary_buffers,
)
from sunfleet.llm.lattice import Lattice, Vocabulary, load_vocabulary
from sunfleet.session import ship_package

_SAMPLE_SCHEMA = "doc_id bigint, sample_no int, piece_ids array<int>, log_prob double, log_inclusion double, round_trip boolean"


class _Path(NamedTuple):
    """The edges of a segmentation, and the log probability of the suffix starting at each step."""

    edges: np.ndarray
    log_rest: np.ndarray


class _PerturbedAStarSearch:
    """Gumbel-perturbed A* search over the segmentations of one text.

    A region is the set of paths that share a prefix with a sampled path, up to a given step. They either branch at
    that step via an edge not in `excluded` or, if nothing is excluded, branch at that step or any later one. The
    lattice gives every region's exact weight, so the best path of an expanded region is simply a random sample from
    it, and no backtracking is needed.
    """

    def __init__(self, lattice: Lattice, rng: np.random.Generator):
        self._lattice = lattice
        self._random = rng
        self._agenda = []
        self._ticket = count()

    def _options(self, vertex: int, excluded: Sequence[int]) -> dict[int, float]:
        start, end = self._lattice.first_edge[vertex : vertex + 2].tolist()
        log_probs = enumerate(self._lattice.log_prob[start:end].tolist(), start=start)
        return {
            edge: exp(log_prob) for edge, log_prob in log_probs if edge not in excluded
        }

    def _log_weight(self, path: _Path, step: int, excluded: Sequence[int]) -> float:
        if excluded:
            prob = sum(
                self._options(self._lattice.source.item(excluded[0]), excluded).values()
            )
        else:
            prob = -expm1(path.log_rest.item(step))
        return (
            path.log_rest.item(0) - path.log_rest.item(step) + log(prob)
            if prob > 0
            else -inf
        )

    def _defer(
        self,
        log_weight: float,
        upper_bound: float,
        path: _Path,
        step: int,
        excluded: Sequence[int],
    ) -> None:
        """Push a region onto the priority queue with its maximum perturbed score, truncated at `upper_bound`."""
        if log_weight > -inf:
            score = -np.logaddexp(-upper_bound, -self._random.gumbel(log_weight))
            heapq.heappush(
                self._agenda, (-score, next(self._ticket), path, step, excluded)
            )

    def _departure(self, score: float, path: _Path, step: int) -> int:
        """Sample the step at which a region's best path branches from `path`, and enqueue the rest of the region."""
        while True:
            excluded = (path.edges.item(step),)
            log_here = self._log_weight(path, step, excluded)
            log_later = self._log_weight(path, step + 1, ())
            if log_later == -inf or self._random.logistic() < log_here - log_later:
                self._defer(log_later, score, path, step + 1, ())
                return step
            self._defer(log_here, score, path, step, excluded)
            step += 1

    def _finish_word(self, vertex: int, excluded: Sequence[int]) -> Iterator[int]:
        while vertex >= 0:
            edge_probs = self._options(vertex, excluded)
            draw = self._random.random() * sum(edge_probs.values())
            for edge, prob in edge_probs.items():
                draw -= prob
                if draw < 0:
                    break
            yield edge
            vertex = self._lattice.target.item(edge)
            excluded = ()

    def _completed(self, prefix: Sequence[int], rollout: np.ndarray) -> _Path:
        """Extend `prefix`, which ends on a word boundary, to a full path using an independently sampled `rollout`."""
        prefix = np.array(prefix, rollout.dtype)
        suffix = rollout[self._lattice.length.take(prefix).sum() :]
        edges = np.concatenate([prefix, suffix.compress(suffix >= 0)])
        log_rest = np.zeros(len(edges) + 1)
        np.cumsum(self._lattice.log_prob.take(edges)[::-1], out=log_rest[:-1][::-1])
        return _Path(edges, log_rest)

    def top_paths(self, rollouts: Sequence[np.ndarray]) -> tuple[list[_Path], float]:
        """Return up to one distinct path per independent `Lattice.sample`, and the best remaining perturbed score."""
        paths = [self._completed([], rollouts[0])]
        score = self._random.gumbel()
        self._defer(self._log_weight(paths[0], 0, ()), score, paths[0], 0, ())
        while self._agenda and len(paths) < len(rollouts):
            priority, _, path, step, excluded = heapq.heappop(self._agenda)
            score = -priority
            if not excluded:
                step = self._departure(score, path, step)
                excluded = (path.edges.item(step),)
            branch = list(
                self._finish_word(self._lattice.source.item(excluded[0]), excluded)
            )
            paths.append(
                self._completed(
                    [*path.edges[:step].tolist(), *branch], rollouts[len(paths)]
                )
            )
            for region in (
                (path, step, (*excluded, branch[0])),
                (paths[-1], step + 1, ()),
            ):
                self._defer(self._log_weight(*region), score, *region)
        return paths, -self._agenda[0][0] if self._agenda else -inf


def _log_inclusion_probability(log_prob: float, threshold: float) -> float:
    """Return the log probability that a path's perturbed score exceeds the threshold."""
    margin = log_prob - threshold
    return margin if margin < -30 else log(-expm1(-exp(min(margin, 30))))


def _decode_to_bytes(piece_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    """Decode lists of piece ids to bytes, keeping the leading space added during encoding."""
    ids = piece_ids.flatten().fill_null(-1).to_numpy()
    masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.surface)))
    data, offsets = get_binary_buffers(vocabulary.surface.take(masked_ids))
    return to_binary_array(
        data,
        offsets[lengths_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())],
    )


def _sample_slice(
    batch: pa.RecordBatch, model_path: str, n_samples: int, alpha: float
) -> dict:
    vocabulary = load_vocabulary(model_path)
    texts = batch["text"].cast(pa.binary())
    texts = pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_join_element_wise(b"", texts, b" ")
    )
    data, offsets = get_binary_buffers(texts)
    is_split = (
        np.diff((data == ord(" ")).view(np.int8), prepend=np.int8(0), append=np.int8(0))
        > 0
    )
    is_split[offsets] = True
    split_points = np.flatnonzero(is_split)
    words = to_binary_array(data, split_points).dictionary_encode()
    lattice = Lattice(words.dictionary, vocabulary, alpha)

    text_slices = [slice(*pair) for pair in pairwise(offsets.tolist())]
    rngs = [np.random.default_rng(seed % 2**64) for seed in batch["seed"].to_pylist()]
    rollouts, uniforms = [], np.empty(len(data))
    for _ in range(n_samples):
        for rng, text_slice in zip(rngs, text_slices, strict=True):
            rng.random(out=uniforms[text_slice])
        rollouts.append(
            lattice.sample(words.indices.to_numpy(), split_points[:-1], uniforms)
        )

    samples = []
    for row, (rng, text_slice) in enumerate(zip(rngs, text_slices, strict=True)):
        paths, threshold = _PerturbedAStarSearch(lattice, rng).top_paths(
            [rollout[text_slice] for rollout in rollouts]
        )
        for sample_no, (edges, log_rest) in enumerate(paths):
            samples.append(
                (
                    row,
                    sample_no,
                    edges,
                    log_rest.item(0),
                    _log_inclusion_probability(log_rest.item(0), threshold),
                )
            )
    rows, sample_numbers, edges, log_probs, log_inclusions = map(
        list, zip(*samples, strict=True)
    )
    piece_ids = to_list_array(
        lattice.piece.astype(np.int32).take(np.concatenate(edges)),
        list(map(len, edges)),
    )
    return {
        "doc_id": batch["doc_id"].take(rows),
        "sample_no": sample_numbers,
        "piece_ids": piece_ids,
        "log_prob": log_probs,
        "log_inclusion": log_inclusions,
        "round_trip": pc.equal(
            _decode_to_bytes(piece_ids, vocabulary), texts.take(rows)
        ),
    }


def sample_segmentations(
    documents: DataFrame,
    model_path: str,
    n_samples: int = 3,
    alpha: float = 0.3,
    seed: int = 0,
) -> DataFrame:
    """Sample `n_samples` distinct segmentations of the full text of each document (`doc_id`, `text`).

    Returns one row per sample, with its `piece_ids`, zero-based `sample_no`, `log_prob`, and `round_trip` (whether it
    decodes back to the text). ``exp(log_inclusion)`` is its inclusion probability, so weighting samples by
    ``exp(log_prob - log_inclusion)`` gives an unbiased estimate of any expectation over all segmentations. `alpha`
    ranges from 0 (uniform over segmentations) to 1 (the model's distribution).

    Sampling depends only on `seed`, id and text, so it is deterministic for retries, duplicate rows and null ids.
    A text with fewer than `n_samples` segmentations yields all of them, with inclusion probability 1; a null or empty
    text yields only the empty segmentation. Out-of-vocabulary characters use byte fallback.
    Other columns are ignored, and empty input produces empty output.
    """
    if n_samples < 1 or not 0 <= alpha <= 1:
        raise ValueError("n_samples must be at least 1, and alpha from 0 to 1")
    seeded_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"xxhash64({seed}L, doc_id) AS seed",
        f"{TEXT_EXPR} AS text",
    )
    sample_batch = partial(
        _sample_slice, model_path=model_path, n_samples=n_samples, alpha=alpha
    )
    return map_text_batches(seeded_df, sample_batch, _SAMPLE_SCHEMA)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode `piece_ids` into a `text` column, replacing any existing one and preserving all rows and other columns.

    A null list decodes to null. Control pieces, null ids and out-of-vocabulary ids are skipped, and invalid UTF-8
    bytes become the replacement character.
    """
    ship_package(encoded_df.sparkSession)

    @arrow_udf("binary")
    def decode_ids(piece_ids: pa.Array) -> pa.Array:
        return _decode_to_bytes(piece_ids, load_vocabulary(model_path))

    text = regexp_replace(
        make_valid_utf8(decode_ids("piece_ids").cast("string")), r"\A ", ""
    )
    return encoded_df.withColumn("text", when(col("piece_ids").isNotNull(), text))
