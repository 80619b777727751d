"""Byte-pair encoding (BPE) for a SentencePiece model, with deterministic, hash-based merge dropout.

The merge queue holds every pair of adjacent symbols that forms a piece. The highest-scoring candidate (leftmost
on ties) is merged, and the pairs formed with the new symbol are enqueued. With dropout (Provilkov et al.,
"BPE-Dropout", 2020), a candidate is skipped if the hash of its text's key, position and piece is below a threshold.

A piece can't span two characters that are never adjacent in the vocabulary. Splitting at these boundaries gives
short segments with independent queues, so each merge step is vectorized across all segments in a batch.
"""

from __future__ import annotations

import heapq
import sys
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from hearthlake.llm.words import mix, lengths_to_offsets, text_bytes

SPACE_MARKER = "▁"
_NO_PIECE = -1
_TOMBSTONE = -2
# A candidate packs its piece's rank in the high bits and its position in the low bits, so the smallest merges next.
_NO_CANDIDATE = np.int64(1 << 62)
_POSITION_MASK = (1 << 32) - 1
# Each merge step scans the whole segment, so segments longer than this use a heap instead.
_LONG_SEGMENT = 128
# Texts used to check that this encoder matches the SentencePiece library for a given model.
_VALIDATION_TEXTS = [
    "Hello  wide world,\tit's 12.5%\n",
    " naïve ﬁt Ａ 東京 \U0001f9ea ",
]


class PieceModel:
    """A BPE model with byte fallback and no normalization other than marking spaces."""

    def __init__(self, model_proto: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self._size = len(processor)
        pieces = processor.id_to_piece(list(range(self._size)))
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)],
            np.int32,
        )
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in reserved_checks)
        }
        self._prefix = (
            " "
            if processor.encode("a", out_type=str)[0].startswith(SPACE_MARKER)
            else ""
        )

        # A literal space marker gets no id, so it uses byte fallback and isn't decoded as a space.
        self._character_ids = np.full(sys.maxunicode + 1, _NO_PIECE, np.int32)
        merges, adjacent_pairs = {}, {}
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                self._character_ids[ord(piece.replace(SPACE_MARKER, " "))] = piece_id
            for left, right in pairwise(piece):
                adjacent_pairs[self._pair(vocab.get(left, 0), vocab.get(right, 0))] = (
                    self._size
                )
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    merges[self._pair(vocab[piece[:split]], vocab[piece[split:]])] = (
                        piece_id
                    )
        # The vocabulary size is a sentinel id for two characters that are adjacent in a piece but don't form one.
        pairs = adjacent_pairs | merges
        self._pairs = pd.Index(list(pairs))
        self._pair_pieces = np.array([*pairs.values(), _NO_PIECE], np.int32)
        _, ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in range(self._size)],
            return_inverse=True,
        )
        self._ranks = np.append(ranks << 32, [_NO_CANDIDATE, _NO_CANDIDATE])

        surfaces = [
            piece.replace(SPACE_MARKER, " ").encode() if piece in vocab else b""
            for piece in pieces
        ]
        for value, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([value])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        actual_ids = self.encode(
            pa.array(_VALIDATION_TEXTS),
            np.zeros(len(_VALIDATION_TEXTS), np.uint64),
            0.0,
        ).to_pylist()
        if not processor.is_byte(
            int(self._byte_ids[0])
        ) or actual_ids != processor.encode(_VALIDATION_TEXTS, num_threads=1):
            raise ValueError(
                "Lossless encoding needs a BPE model with byte fallback and no normalisation"
            )

    def _pair(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        return left * np.int64(self._size + 2) + right

    def piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged piece id for each pair of symbols."""
        return self._pair_pieces[self._pairs.get_indexer(self._pair(left, right))]

    def rank_of(self, pieces: np.ndarray) -> np.ndarray:
        """Return each piece's merge rank, shifted into the high 32 bits of a candidate."""
        return self._ranks.take(pieces)

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as token ids, using its 64-bit key to seed the dropout."""
        prefixed = [self._prefix + text if text else "" for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in prefixed], np.int64)
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
        position_keys = np.arange(len(code_points), dtype=np.uint64) + np.repeat(
            keys - offsets[:-1].view(np.uint64), lengths
        )
        symbols = _MergeState(
            self, self._character_ids.take(code_points), position_keys, dropout
        ).merged(offsets)

        token_starts = np.flatnonzero(symbols != _TOMBSTONE)
        ids = symbols[token_starts]
        token_offsets = np.searchsorted(token_starts, offsets)
        is_unknown = ids == _NO_PIECE
        fallback_chars = code_points[token_starts[is_unknown]]
        counts = np.ones(len(ids), np.int64)
        counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], fallback_chars, "right"
        )
        ids = np.repeat(ids, counts)
        ids[ids == _NO_PIECE] = self._byte_ids[
            np.frombuffer(
                fallback_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts)[token_offsets].astype(np.int32), ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Control ids and nulls decode to empty bytes."""
        data, offsets = text_bytes(self._surfaces.take(ids.flatten()).fill_null(b""))
        offsets = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = pa.Array.from_buffers(
            pa.large_binary(),
            len(ids),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        without_prefix = pc.binary_replace_slice(texts, 0, len(self._prefix), b"")
        return pc.if_else(
            pc.starts_with(texts, self._prefix), without_prefix, texts
        ).cast(pa.binary())


class _MergeState:
    """A doubly linked list of a batch's symbols, indexed by start position, each with its right-hand merge candidate."""

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        position_keys: np.ndarray,
        dropout: float,
    ) -> None:
        self._model, self._places = model, position_keys
        self._skip_below = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
        # Position -1 is an empty sentinel node that terminates both ends of every segment.
        self._symbols = np.append(symbols, np.int32(_NO_PIECE))
        self._before = np.arange(-1, len(symbols))
        self._after = np.arange(1, len(symbols) + 2)
        self._pieces = np.full(len(symbols), _NO_PIECE, np.int32)
        self._candidates = np.full(len(symbols) + 1, _NO_CANDIDATE)

    def merged(self, text_offsets: np.ndarray) -> np.ndarray:
        """Merge until no candidates remain and return the symbol that starts at each position."""
        self._after[text_offsets - 1] = -1
        self._propose(np.arange(len(self._pieces)))
        ends = np.flatnonzero(self._pieces == _NO_PIECE) + 1
        self._after[ends - 1] = self._before[ends] = -1
        segments = np.column_stack([np.append(0, ends)[:-1], ends])
        lengths = segments[:, 1] - segments[:, 0]
        self._step_together(segments[(lengths > 1) & (lengths <= _LONG_SEGMENT)])
        self._step_by_heaps(segments[lengths > _LONG_SEGMENT])
        return self._symbols[:-1]

    def _propose(self, positions: np.ndarray) -> None:
        self._pieces[positions] = pieces = self._model.piece_of(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        is_dropped = (
            mix(self._places[positions] ^ (pieces.astype(np.uint64) << np.uint64(40)))
            < self._skip_below
        )
        self._candidates[positions] = np.where(
            is_dropped, _NO_CANDIDATE, self._model.rank_of(pieces) | positions
        )

    def _merge(self, left: np.ndarray) -> None:
        """Merge the symbols at `left` with their right neighbors. Each must be in a different segment."""
        right = self._after[left]
        self._symbols[left], self._symbols[right] = self._pieces[left], _TOMBSTONE
        self._candidates[left] = self._candidates[right] = _NO_CANDIDATE
        self._after[left] = following = self._after[right]
        self._before[following] = left
        preceding = self._before[left]
        self._propose(np.concatenate([preceding[preceding >= 0], left[following >= 0]]))

    def _step_together(self, segments: np.ndarray) -> None:
        while len(segments):
            best_candidates = np.minimum.reduceat(self._candidates, segments.ravel())[
                ::2
            ]
            active = np.flatnonzero(best_candidates < _NO_CANDIDATE)
            segments = segments.take(active, axis=0)
            self._merge(best_candidates[active] & _POSITION_MASK)

    def _step_by_heaps(self, segments: np.ndarray) -> None:
        heaps = [
            sorted(self._candidates[start:end].tolist()) for start, end in segments
        ]
        while heaps:
            for heap in heaps:
                while (
                    heap[0] < _NO_CANDIDATE
                    and self._candidates[heap[0] & _POSITION_MASK] != heap[0]
                ):
                    heapq.heappop(heap)
            heaps = [heap for heap in heaps if heap[0] < _NO_CANDIDATE]
            left = (
                np.array([heapq.heappop(heap) for heap in heaps], np.int64)
                & _POSITION_MASK
            )
            self._merge(left)
            for heap, new_candidates in zip(
                heaps,
                self._candidates[np.column_stack([left, self._before[left]])].tolist(),
            ):
                for candidate in new_candidates:
                    heapq.heappush(heap, candidate)
