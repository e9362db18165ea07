"""Array representations of the characters and words in a batch of texts."""

import sys
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sunfleet.llm.batches import SLICE_BYTES, lengths_to_offsets

# Odd multiplier for Fibonacci hashing: 2**32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Characters(NamedTuple):
    """The concatenated code points of a batch of texts, with a newline after each text, and the text offsets."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), "<u4"
        )
        return cls(
            code_points, lengths_to_offsets([len(string) + 1 for string in strings])
        )

    def count_by_text(self, n_codes: int, *code_arrays: np.ndarray) -> np.ndarray:
        """Return an (n_texts, n_codes) matrix of code counts, given arrays with one code per character."""
        n_texts = len(self.offsets) - 1
        row_offsets = np.repeat(np.arange(n_texts) * n_codes, np.diff(self.offsets))
        counts = sum(
            np.bincount(row_offsets + codes, minlength=n_texts * n_codes)
            for codes in code_arrays
        )
        return counts.reshape(n_texts, n_codes)


class Words(NamedTuple):
    """Alphanumeric runs, each with a 32-bit hash of its lowercase form, its code point range and its text index."""

    term: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, characters: Characters) -> "Words":
        lowered = lower_case_table(digits=True).take(characters.points)
        start, end = (
            np.flatnonzero(np.diff(lowered != 0, prepend=False)).reshape(-1, 2).T
        )
        powers, inverses = _hash_powers(max(2 * SLICE_BYTES, len(lowered)))
        hashes = (
            np.add.reduceat(lowered * powers[: len(lowered)], start, dtype=np.uint32)
            * inverses[start]
        )
        word_counts = np.diff(np.searchsorted(start, characters.offsets))
        return cls(
            mix_hash32(hashes),
            start,
            end,
            np.repeat(np.arange(len(word_counts)), word_counts),
        )

    def stems(
        self, characters: Characters, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than `length`, and hashes of their lowercase prefixes of that length."""
        word_indices = np.flatnonzero(self.end - self.start > length)
        hashes = np.full(len(word_indices), length, np.uint32)
        start = self.start[word_indices]
        for i in range(length):
            hashes = hashes * HASH_MULTIPLIER + lower_case_table(digits=True).take(
                characters.points.take(start + i)
            )
        return word_indices, mix_hash32(hashes)


def all_characters() -> np.ndarray:
    """Return every Unicode character, indexed by code point."""
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")


@cache
def lower_case_table(digits: bool) -> np.ndarray:
    """Build a code point lookup table: letters map to lowercase, digits to themselves if `digits`, the rest to 0."""
    characters = all_characters()
    code_points = np.flatnonzero(
        np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)
    )
    table = np.zeros(len(characters), np.uint32)
    table[code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in code_points.tolist()
    ]
    return table


@lru_cache(maxsize=1)
def _hash_powers(size: int) -> tuple[np.ndarray, ...]:
    """Return powers of the multiplier and its modular inverse, used to make polynomial hashes position-independent."""
    bases = (HASH_MULTIPLIER, pow(int(HASH_MULTIPLIER), -1, 2**32))
    return tuple(
        np.cumprod(np.full(size, base, np.uint32), dtype=np.uint32) for base in bases
    )


def mix_hash32(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 32-bit mix so that the high bits depend on all input bits."""
    values = values * HASH_MULTIPLIER
    return (values ^ (values >> 15)) * HASH_MULTIPLIER


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (major, minor) pairs of 32-bit values in ascending order, with their counts."""
    pairs, counts = np.unique(
        (major.astype(np.uint64) << 32) | minor.astype(np.uint64), return_counts=True
    )
    return (pairs >> 32).astype(np.int64), (pairs & 0xFFFFFFFF).astype(np.int64), counts
