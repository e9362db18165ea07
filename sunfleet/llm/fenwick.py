"""Rank and select queries on flagged bytes of a text, using a Fenwick tree over fixed-size blocks (Fenwick, 1994).

All methods are vectorized: they process an array of queries in a logarithmic number of steps.
"""

import numpy as np

BLOCK_BYTES = 128


class FenwickTree:
    """Prefix sums over a blocks × counters matrix. Node i sums the blocks from i - lowbit(i) up to i."""

    def __init__(self, counts: np.ndarray):
        self._nodes = np.vstack([np.zeros((1, counts.shape[1]), np.int64), counts])
        self._strides = [1 << level for level in range(len(counts).bit_length())]
        for stride in self._strides:
            parents = self._nodes[2 * stride :: 2 * stride]
            parents += self._nodes[stride :: 2 * stride][: len(parents)]

    def before(self, blocks: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums at the given blocks as a queries × counters matrix."""
        prefix_sums = np.zeros((len(blocks), self._nodes.shape[1]), np.int64)
        while blocks.any():
            prefix_sums += self._nodes[blocks]
            blocks = blocks & (blocks - 1)
        return prefix_sums

    def descend(self, column: int, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and sums of the longest prefix within each limit on `column`, using binary lifting."""
        blocks = np.zeros(len(limits), np.int64)
        prefix_sums = np.zeros((len(limits), self._nodes.shape[1]), np.int64)
        for stride in reversed(self._strides):
            candidate_sums = prefix_sums + self._nodes.take(
                blocks + stride, axis=0, mode="clip"
            )
            can_advance = (blocks + stride < len(self._nodes)) & (
                candidate_sums[:, column] <= limits
            )
            blocks[can_advance] += stride
            prefix_sums[can_advance] = candidate_sums[can_advance]
        return blocks, prefix_sums


class BlockIndex:
    """Index of unit and code point start offsets in UTF-8 text, built from per-byte flags."""

    def __init__(self, is_unit_start: np.ndarray, is_char_start: np.ndarray):
        size = len(is_unit_start)
        flags = np.zeros((2, (size // BLOCK_BYTES + 1) * BLOCK_BYTES), bool)
        flags[0, :size], flags[1, :size] = is_unit_start, is_char_start
        # Flag the end of the text as a unit start so the final boundary needs no special case.
        flags[0, size] = True
        self._marks = flags.reshape(2, -1, BLOCK_BYTES)
        self._tree = FenwickTree(self._marks.sum(axis=2, dtype=np.int16).T)

    def _within(self, blocks: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return (
            self._marks[:, blocks] & (np.arange(BLOCK_BYTES) < n_bytes[:, None])
        ).sum(axis=2)

    def count(self, offsets: np.ndarray) -> np.ndarray:
        """Count the units and code points that start before each byte offset."""
        blocks, n_bytes = np.divmod(offsets, BLOCK_BYTES)
        return self._tree.before(blocks).T + self._within(blocks, n_bytes)

    def boundary(self, n_units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte and code point offsets at which the first `n_units` units end."""
        blocks, prefix_sums = self._tree.descend(0, n_units)
        n_bytes = (
            self._marks[0, blocks].cumsum(axis=1)
            <= (n_units - prefix_sums[:, 0])[:, None]
        ).sum(axis=1)
        return (
            blocks * BLOCK_BYTES + n_bytes,
            prefix_sums[:, 1] + self._within(blocks, n_bytes)[1],
        )
