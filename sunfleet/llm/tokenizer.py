"""Byte-level BPE tokenization of full texts, encoding each distinct word only once."""

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from sunfleet.llm.batches import to_binary_array, lengths_to_offsets, get_binary_buffers
from sunfleet.llm.text import all_characters
from sunfleet.llm.worker_memory import kept_between_tasks

# Size limit of each worker's cache of words and token ids. Common words appear early, so entries are never evicted.
_CACHE_BYTES = 24 * 2**20
_WORDS_PER_CALL = 2048


def vocabulary_path(file_name: str) -> str:
    """Return the path of a file under ``TOKENIZER_DIR``. The file must exist at the same path on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


@cache
def _build_trailing_whitespace_table() -> np.ndarray:
    """Build a lookup table of whether a UTF-8 string may end in whitespace, indexed by its last two bytes."""
    table = np.zeros((256, 256), bool)
    characters = all_characters()
    for character in characters[np.strings.isspace(characters)].tolist():
        *leading_bytes, last_byte = character.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return byte lengths by token id, or None unless this is a plain byte-level BPE whose input is safe to split."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(byte in vocabulary for byte in ByteLevel.alphabet())
        and all(
            re.fullmatch(r"[^\s.,]+", token.content) and token.content.isascii()
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the pre-tokenizer splits regardless of the wider context."""
    is_split = np.zeros(len(data) + 1, bool)
    whitespace_indices = np.flatnonzero(
        (data[2:] == ord(" ")) | (data[2:] == ord("\n"))
    )
    preceding_bytes = data.take(whitespace_indices).astype(np.uint16) << 8 | data[
        1:
    ].take(whitespace_indices)
    is_split[2:][whitespace_indices] = ~_build_trailing_whitespace_table().take(
        preceding_bytes
    )
    punctuation_indices = np.flatnonzero(
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_split[1:][punctuation_indices] = np.strings.isalpha(
        data.take(punctuation_indices).view("S1")
    )
    return is_split


class WordTokenizer:
    """Encodes texts to token ids using a `tokenizers` file, without adding special tokens.

    The byte-level pre-tokenizer always splits between a non-whitespace character and following whitespace, and between
    a letter and a following period or comma. Texts can therefore be split at those points, and the parts encoded
    independently or concatenated in a different order. With any other kind of tokenizer, texts are encoded unsplit.
    """

    def __init__(self, path: str):
        self._known_words = self._known_ids = pa.array([], pa.binary())
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._sizes = _token_byte_lengths(self._tokenizer)

    def _encode_each(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )

    def _encode_joined(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Like `_encode_each`, but concatenate words where safe so there is only one encoding to unpack per run."""
        data, offsets = get_binary_buffers(words)
        ids, _ = get_binary_buffers(
            self._encode_each(
                to_binary_array(data, offsets[~_find_safe_split_points(data)[offsets]])
            )
        )
        return to_binary_array(
            ids,
            4
            * np.searchsorted(
                lengths_to_offsets(self._sizes.take(ids.view(np.uint32))), offsets
            ),
        )

    def _encode_anew(self, words: pa.BinaryArray) -> Iterator[pa.BinaryArray]:
        encode = self._encode_each if self._sizes is None else self._encode_joined
        return (
            encode(words.slice(start, _WORDS_PER_CALL))
            for start in range(0, len(words), _WORDS_PER_CALL)
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of the given distinct words as packed bytes, using the cache where possible."""
        # The cache is much larger than the input, so hash the input and probe it with the cached words.
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        cache_hits = np.flatnonzero(matches >= 0)
        indices[matches[cache_hits]] = cache_hits
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(matches) + np.arange(len(uncached_words))
        ids = pa.concat_arrays([self._known_ids, *self._encode_anew(uncached_words)])
        if (
            ids.nbytes + self._known_words.nbytes + uncached_words.nbytes
            <= _CACHE_BYTES
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached_words]),
                ids,
            )
        return ids.take(indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offset into it."""
        data, offsets = get_binary_buffers(texts)
        is_split = (
            np.zeros(len(data) + 1, bool)
            if self._sizes is None
            else _find_safe_split_points(data)
        )
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        words = to_binary_array(data, split_points).dictionary_encode()
        encoded = self._encode_words(words.dictionary)
        ids, word_offsets = get_binary_buffers(encoded.take(words.indices))
        # Arrow's memory pool would otherwise retain the freed memory, where NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()
        return (
            ids.view(np.uint32),
            word_offsets[np.searchsorted(split_points, offsets)] // 4,
        )


@kept_between_tasks
def load_tokenizer(path: str) -> WordTokenizer:
    """Load the tokenizer once per worker, single-threaded by default since Spark already runs one worker per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)
