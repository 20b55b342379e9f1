"""SentencePiece vocabulary, represented as byte strings with log-probabilities."""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from docketry.llm.arrays import to_binary_array, lengths_to_offsets, to_byte_buffer

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"

_SPACE_BYTE = ord(" ")
# SentencePiece's marker for a space within a piece.
_SPACE_SYMBOL = "▁"


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Normalise piece scores. Unigram scores are log-probabilities; integer BPE merge ranks are mapped by Zipf's law."""
    if np.array_equal(scores, np.round(scores)):
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    return scores - np.logaddexp.reduce(scores)


@dataclass(frozen=True)
class PieceVocabulary:
    """Surface forms and log-probabilities, indexed by piece id. `ordinary` holds the ids that can match input text.

    Decoding is lossless because text is never normalised and anything out of vocabulary uses byte fallback.
    """

    surfaces: pa.BinaryArray
    log_probabilities: np.ndarray
    ordinary: np.ndarray
    byte_ids: np.ndarray
    adds_blank: bool

    @classmethod
    def load(cls, model_file: str | None = None) -> "PieceVocabulary":
        """Load a model with byte fallback, by default from TOKENIZER_DIR. Executors do not need the model file."""
        model = SentencePieceProcessor(
            model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("the SentencePiece model must have byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ordinary_ids = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        ]
        bytes_by_id = {
            piece: model.id_to_piece(piece).replace(_SPACE_SYMBOL, " ").encode()
            for piece in ordinary_ids
        }
        bytes_by_id |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        ordinary_log_probs = _log_probabilities(
            np.array([model.get_score(piece) for piece in ordinary_ids])
        )
        log_probabilities = np.full(len(model), ordinary_log_probs.min())
        log_probabilities[ordinary_ids] = ordinary_log_probs
        surfaces = pa.array(
            [bytes_by_id.get(piece, b"") for piece in range(len(model))], pa.binary()
        )
        adds_dummy_prefix = model.encode("a", out_type=str)[0].startswith(_SPACE_SYMBOL)
        return cls(
            surfaces,
            log_probabilities,
            np.array(ordinary_ids),
            np.array(byte_ids),
            adds_dummy_prefix,
        )

    def prepared(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes to segment and their offsets, prefixing non-empty texts with a space if the model does."""
        data, offsets = to_byte_buffer(texts)
        needs_prefix = (np.diff(offsets) > 0) & self.adds_blank
        return np.insert(
            data, offsets[:-1][needs_prefix], _SPACE_BYTE
        ), offsets + lengths_to_offsets(needs_prefix)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Decode sequences of valid ids to bytes. Control pieces and the unknown piece produce no output."""
        data, piece_offsets = to_byte_buffer(self.surfaces.take(ids))
        offsets = piece_offsets[lengths_to_offsets(lengths)]
        has_prefix = (np.diff(offsets) > 0) & self.adds_blank
        has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == _SPACE_BYTE
        return to_binary_array(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - lengths_to_offsets(has_prefix),
        )


class PieceMatcher:
    """A trie of the ordinary pieces, stored as a transition table for vectorised matching."""

    def __init__(self, vocabulary: PieceVocabulary):
        pieces = vocabulary.surfaces.take(vocabulary.ordinary).to_pylist()
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(1, len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate([b"", *prefixes])}
        self._next = np.zeros(len(states) << 8, np.min_scalar_type(len(states)))
        self._next[[states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes]] = (
            np.arange(1, len(states))
        )
        self._piece_at = np.full(len(states), -1, np.int32)
        self._piece_at[[states[piece] for piece in pieces]] = vocabulary.ordinary
        self._apart = np.ones(1 << 16, bool)
        self._apart[
            [prefix[-2] << 8 | prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = False

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets no piece can span: text boundaries, and between two bytes never adjacent in a piece."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._apart.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def matches(
        self, data: np.ndarray, is_boundary: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start offsets, piece ids) for the matches of each length, starting at 1."""
        ends = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        length = 0
        while len(ends):
            states = self._next[states << 8 | data[ends]].astype(np.int64)
            ends, length = ends + 1, length + 1
            piece_ids = self._piece_at[states]
            matched = np.flatnonzero(piece_ids >= 0)
            yield length, ends[matched] - length, piece_ids[matched]
            active = np.flatnonzero((states > 0) & ~is_boundary[ends])
            ends, states = ends[active], states[active]
