"""Word segmentation lattices over a SentencePiece vocabulary, with a transition probability for each edge."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from sunfleet.llm.batches import lengths_to_offsets, get_binary_buffers

_SPACE_MARK = "▁"
# This byte never occurs in valid UTF-8, so no piece can match across it.
_WORD_END = b"\xff"


class Vocabulary(NamedTuple):
    """Each piece's bytes and log probability, the byte fallback piece ids, and a trie of the text pieces."""

    surface: pa.BinaryArray
    length: np.ndarray
    log_prob: np.ndarray
    byte_piece: np.ndarray
    next_state: np.ndarray
    state_piece: np.ndarray


def _log_probabilities(scores: np.ndarray, is_text: np.ndarray) -> np.ndarray:
    """Return piece log probabilities. Unigram scores are used as is; integer BPE ranks are converted by Zipf's law."""
    if (scores == scores.round()).all():
        zipf_weights = 1 / np.maximum(np.cumsum(is_text), 1)
        scores = np.log(zipf_weights / zipf_weights[is_text].sum())
    return np.where(is_text, scores, scores[is_text].min())


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece model. It must have byte fallback, no normalization and no pieces that span words."""
    model = SentencePieceProcessor(model_file=path)
    ids = list(range(model.get_piece_size()))
    is_text = ~np.any(
        [
            predicate(ids)
            for predicate in (
                model.is_control,
                model.is_unknown,
                model.is_unused,
                model.is_byte,
            )
        ],
        0,
    )
    pieces = zip(model.id_to_piece(ids), is_text, strict=True)
    surface = [
        piece.replace(_SPACE_MARK, " ").encode() if is_text_piece else b""
        for piece, is_text_piece in pieces
    ]
    byte_piece = model.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
    preserves_text = model.normalize(" ﬁ  A\n").replace(_SPACE_MARK, " ") == "  ﬁ  A\n"
    if not (preserves_text and all(model.is_byte(byte_piece))) or any(
        b" " in piece.lstrip(b" ") for piece in surface
    ):
        raise ValueError(
            f"{path} must have byte fallback, keep text as it is and have no piece that spans words"
        )

    # State 0 is the dead state and 1 is the root. Non-leaf states come first, and only they have a transition row.
    proper_prefixes = dict.fromkeys(
        piece[:length] for piece in surface for length in range(len(piece))
    )
    states = {
        prefix: state_id
        for state_id, prefix in enumerate(
            proper_prefixes | dict.fromkeys(surface), start=1
        )
    }
    next_state = np.zeros((len(proper_prefixes) + 2, 256), np.int32)
    state_piece = np.full(len(states) + 1, -1, np.int32)
    for prefix, state_id in states.items():
        if prefix:
            next_state[states[prefix[:-1]], prefix[-1]] = state_id
    state_piece[[states[surface[piece]] for piece in np.flatnonzero(is_text)]] = (
        np.flatnonzero(is_text)
    )

    for value, piece in enumerate(byte_piece):
        surface[piece] = bytes([value])
    log_prob = _log_probabilities(np.array(model.get_score(ids)), is_text)
    length = np.array(list(map(len, surface)))
    return Vocabulary(
        pa.array(surface),
        length,
        log_prob,
        np.array(byte_piece),
        next_state.ravel(),
        state_piece,
    )


def _find_matching_pieces(
    data: np.ndarray, positions: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pieces matching at each position, longest first, and their offsets. Use byte fallback if none do."""
    query_idx = np.arange(len(positions))
    cursor = positions
    state = np.ones(len(positions), np.int32)
    n_matches = np.zeros(len(positions), np.int32)
    matches = []
    while len(query_idx):
        # Leaf states have no transition row and are clipped to the last row, which is empty.
        state = vocabulary.next_state.take(
            (state << 8) | data.take(cursor), mode="clip"
        )
        active = np.flatnonzero(state > 0)
        query_idx = query_idx.take(active)
        cursor = cursor.take(active) + 1
        state = state.take(active)
        piece = vocabulary.state_piece.take(state)
        terminal_idx = np.flatnonzero(piece >= 0)
        matched_idx = query_idx.take(terminal_idx)
        n_matches[matched_idx] = rank = n_matches.take(matched_idx) + 1
        matches.append((matched_idx, rank, piece.take(terminal_idx)))

    n_pieces = np.maximum(n_matches, 1)
    pieces = np.repeat(vocabulary.byte_piece.take(data.take(positions)), n_pieces)
    offsets = lengths_to_offsets(n_pieces)
    for matched_idx, rank, piece in matches:
        pieces[offsets[1:].take(matched_idx) - rank] = piece
    return pieces, offsets


class Lattice:
    """Segmentation lattice whose vertices are byte positions in words and whose edges are the pieces matching there.

    A path's probability is proportional to the product of its piece probabilities, each raised to `alpha`. The
    outgoing edges of vertex v run from ``first_edge[v]`` to ``first_edge[v + 1]``, and `log_prob` holds their log
    transition probabilities. Vertices are ordered by the number of bytes remaining in their word, so the backward
    pass is vectorized across all words. A negative `target` marks the end of a word.
    """

    def __init__(self, words: pa.BinaryArray, vocabulary: Vocabulary, alpha: float):
        data, offsets = get_binary_buffers(
            pc.binary_join_element_wise(words, b"", _WORD_END)
        )
        lengths = np.diff(offsets) - 1
        length_order = np.argsort(-lengths, kind="stable")
        level_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        level_starts = lengths_to_offsets(level_sizes) - len(words)
        remaining_bytes = np.repeat(np.arange(1, len(level_sizes)), level_sizes[1:])
        rank = np.arange(len(remaining_bytes)) - level_starts.take(remaining_bytes)
        self.entry = np.empty_like(length_order)
        self.entry[length_order] = level_starts[lengths[length_order]] + np.arange(
            len(words)
        )

        self.piece, self.first_edge = _find_matching_pieces(
            data, offsets[1:][length_order].take(rank) - 1 - remaining_bytes, vocabulary
        )
        self.source = np.repeat(
            np.arange(len(remaining_bytes)), np.diff(self.first_edge)
        )
        self.length = vocabulary.length.take(self.piece)
        self.target = level_starts.take(
            remaining_bytes.take(self.source) - self.length
        ) + rank.take(self.source)

        # Backward pass: log weight of all paths from a vertex to its word's end. Negative targets index trailing zeros.
        log_beta = np.zeros(len(remaining_bytes) + len(words))
        edge_scores = (alpha * vocabulary.log_prob).take(self.piece)
        for start, end in zip(
            level_starts[1:-1].tolist(), level_starts[2:].tolist(), strict=True
        ):
            edges = slice(self.first_edge[start], self.first_edge[end])
            edge_scores[edges] += log_beta.take(self.target[edges])
            log_shift = edge_scores.take(self.first_edge[start:end])
            source = self.source[edges] - start
            log_beta[start:end] = log_shift + np.log(
                np.bincount(source, np.exp(edge_scores[edges] - log_shift.take(source)))
            )
        self.log_prob = np.minimum(edge_scores - log_beta.take(self.source), 0)
        # The last edge of each vertex absorbs any probability mass lost to rounding.
        self._share = np.exp(self.log_prob)
        self._share[self.first_edge[1:] - 1] = np.inf

    def sample(
        self, word_idx: np.ndarray, positions: np.ndarray, uniforms: np.ndarray
    ) -> np.ndarray:
        """Sample a path for each word occurrence. Return the edge starting at each byte of the text, or -1 if none."""
        sampled_edges = np.full(len(uniforms), -1, np.int32)
        vertex = self.entry.take(word_idx)
        while len(vertex):
            edge = self.first_edge.take(vertex)
            residual = uniforms.take(positions) - self._share.take(edge)
            pending = np.flatnonzero(residual >= 0)
            residual = residual.take(pending)
            while len(pending):
                edge[pending] = next_edge = edge.take(pending) + 1
                residual -= self._share.take(next_edge)
                still_pending = np.flatnonzero(residual >= 0)
                pending = pending.take(still_pending)
                residual = residual.take(still_pending)
            sampled_edges[positions], vertex = edge, self.target.take(edge)
            active = np.flatnonzero(vertex >= 0)
            vertex = vertex.take(active)
            positions = positions.take(active) + self.length.take(edge.take(active))
        return sampled_edges
