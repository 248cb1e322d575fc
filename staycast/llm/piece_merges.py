"""Apply SentencePiece BPE merges to a batch of texts, with deterministic BPE-dropout (Provilkov et al., 2020).

The SentencePiece library also supports dropout, but it uses a process-wide random generator, so a retried task would
segment differently. Here, dropout is determined by a hash of the text's key, the position and the piece.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from staycast.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets

SPACE_MARKER = "▁"
NUM_CODE_POINTS = 0x110000
NONE, NO_RANK = -1, np.iinfo(np.int32).max

# Runs up to these lengths are merged in vectorized batches. Longer runs are rare and each use a heap.
RUN_WIDTHS = (4, 8, 12, 16, 32, 64)


@dataclass(frozen=True)
class PieceVocabulary:
    """Lookup tables for a BPE model. Arrays indexed by a lookup result end with a "not found" sentinel."""

    surfaces: pa.Array
    byte_ids: np.ndarray
    char_ids: np.ndarray
    ranks: np.ndarray
    pairs: pd.Index
    pair_ids: np.ndarray
    adjacent_chars: pd.Index

    @classmethod
    def load(cls, model_file: str) -> "PieceVocabulary":
        """Load a BPE model with byte fallback whose only normalization is escaping spaces.

        Other models are lossy and raise ``ValueError``.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        vocab_size = model.get_piece_size()
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = (
            i
            for i in range(vocab_size)
            if not any(check(i) for check in special_checks)
        )
        piece_to_id = {
            model.id_to_piece(i).replace(SPACE_MARKER, " "): i for i in normal_ids
        }

        surfaces = {i: piece.encode() for piece, i in piece_to_id.items()} | {
            i: bytes([b]) for b, i in enumerate(byte_ids)
        }
        char_ids = np.full(NUM_CODE_POINTS, NONE, np.int32)
        merges = {}
        adjacent_chars = set()
        for piece, i in piece_to_id.items():
            if len(piece) == 1:
                char_ids[ord(piece)] = i
            for split in range(1, len(piece)):
                if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                    merges[
                        piece_to_id[piece[:split]] << 32 | piece_to_id[piece[split:]]
                    ] = i
                    adjacent_chars.add(ord(piece[split - 1]) << 32 | ord(piece[split]))
        ranks = np.unique(
            [-model.get_score(i) for i in range(vocab_size)], return_inverse=True
        )[1]
        vocabulary = cls(
            pa.array([surfaces.get(i, b"") for i in range(vocab_size)]),
            byte_ids,
            char_ids,
            np.array([*ranks, NO_RANK], np.int32),
            pd.Index(merges, np.int64),
            np.array([*merges.values(), NONE], np.int32),
            pd.Index(sorted(adjacent_chars), np.int64),
        )
        sample_text = "  Unforeseeable ﬁndings,\tCAFÉ  ①\n"
        sample_ids = vocabulary.encode(
            [sample_text], np.zeros(1, np.uint64), 0.0
        ).values.to_pylist()
        if not all(map(model.is_byte, byte_ids.tolist())) or sample_ids != model.encode(
            sample_text
        ):
            raise ValueError(
                f"{model_file} is not a lossless BPE model with byte fallback"
            )
        return vocabulary

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ids[
            self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        prefixed_texts = [f" {text}" if text else "" for text in texts]
        offsets = lengths_to_offsets(list(map(len, prefixed_texts)))
        chars = np.frombuffer(
            "".join(prefixed_texts).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        position_keys = np.repeat(
            keys - offsets[:-1].astype(np.uint64), np.diff(offsets)
        ) + np.arange(len(chars), dtype="u8")
        symbols = self.char_ids[chars]
        unknown_indices = np.flatnonzero(symbols == NONE)

        # A merge cannot cross two characters that are not adjacent in any piece, so split there into independent runs.
        split_points = (
            np.flatnonzero(
                self.adjacent_chars.get_indexer(chars[:-1] << 32 | chars[1:]) == NONE
            )
            + 1
        )
        is_boundary = np.zeros(len(chars) + 1, bool)
        is_boundary[split_points] = is_boundary[offsets] = True
        _MergeQueue(self, symbols, position_keys, dropout).merge_runs(
            np.flatnonzero(is_boundary)
        )

        piece_counts = (symbols != NONE).astype(np.int64)
        piece_counts[unknown_indices] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], chars[unknown_indices], side="right"
        )
        pieces = np.repeat(symbols, piece_counts)
        unknown_text = (
            chars[unknown_indices].astype("<u4").tobytes().decode("utf-32-le")
        )
        pieces[pieces == NONE] = self.byte_ids[
            np.frombuffer(unknown_text.encode(), np.uint8)
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(piece_counts)[offsets], pieces
        )

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes, skipping control pieces, null ids and out-of-vocabulary ids."""
        ids = pieces.flatten().fill_null(NONE).to_numpy()
        surfaces = self.surfaces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.surfaces)))
        ).fill_null(b"")
        offsets = lengths_to_offsets(pieces.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces, mask=pieces.is_null()), b""
        )
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )


class _MergeQueue:
    """Merge ``symbols`` in place, lowest rank first and leftmost on ties. Each result is stored at the left index."""

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        symbols: np.ndarray,
        places: np.ndarray,
        dropout: float,
    ):
        self.vocabulary = vocabulary
        self.symbols = symbols
        self.places = places
        self.skip_below = round(dropout * 2**32)

    def merge_runs(self, boundaries: np.ndarray) -> None:
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        for prev_width, width in zip((1, *RUN_WIDTHS), RUN_WIDTHS):
            in_batch = (lengths > prev_width) & (lengths <= width)
            if in_batch.any():
                self._merge_side_by_side(starts[in_batch], lengths[in_batch], width)
        for run in np.flatnonzero(lengths > RUN_WIDTHS[-1]):
            self._merge_long_run(int(boundaries[run]), int(boundaries[run + 1]))

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair of positions, or ``NONE`` if there is no merge or it is dropped."""
        pieces = self.vocabulary.merged(self.symbols[left], self.symbols[right])
        dropout_hashes = (
            mix64(self.places[left] + pieces.astype(np.uint64) * GOLDEN_GAMMA) >> 32
        )
        return np.where(dropout_hashes < self.skip_below, NONE, pieces)

    def _merge_side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge a batch of short runs with vectorized operations.

        Each run is a row of doubly linked nodes, and each node stores its candidate merge with the next node.
        """
        column = np.tile(np.arange(width), len(starts))
        node = np.arange(len(column))
        position = np.repeat(starts, width) + column
        prev_node = np.where(column > 0, node - 1, NONE)
        next_node = np.where(column + 1 < np.repeat(lengths, width), node + 1, NONE)
        piece = np.full(len(node), NONE, np.int32)
        rank = np.full(len(node), NO_RANK, np.int32)
        active_runs = np.arange(len(starts))
        changed = node
        while len(active_runs):
            changed = changed[next_node[changed] != NONE]
            piece[changed] = candidates = self._candidates(
                position[changed], position[next_node[changed]]
            )
            rank[changed] = self.vocabulary.ranks[candidates]

            best = active_runs * width + rank.reshape(-1, width)[active_runs].argmin(
                axis=1
            )
            has_merge = rank[best] != NO_RANK
            active_runs = active_runs[has_merge]
            left = best[has_merge]
            right = next_node[left]
            self.symbols[position[left]], self.symbols[position[right]] = (
                piece[left],
                NONE,
            )
            rank[left] = rank[right] = NO_RANK
            next_node[left] = following = next_node[right]
            prev_node[following[following != NONE]] = left[following != NONE]
            preceding = prev_node[left]
            changed = np.concatenate([left, preceding[preceding != NONE]])

    def _merge_long_run(self, start: int, stop: int) -> None:
        prev_pos = np.arange(start - 1, stop)
        next_pos = np.arange(start + 1, stop + 1)
        heap = []

        def push_candidates(left: np.ndarray) -> None:
            right = next_pos[left - start]
            pieces = self._candidates(left, right)
            entries = np.stack(
                [
                    self.vocabulary.ranks[pieces],
                    left,
                    right,
                    next_pos[right - start],
                    pieces,
                ],
                axis=1,
            )
            for entry in entries[pieces != NONE].tolist():
                heapq.heappush(heap, entry)

        push_candidates(np.arange(start, stop - 1))
        while heap:
            _, left, right, end, piece = heapq.heappop(heap)
            if (
                self.symbols[left] != NONE
                and next_pos[left - start] == right
                and next_pos[right - start] == end
            ):
                self.symbols[left], self.symbols[right] = piece, NONE
                next_pos[left - start], prev_pos[end - start] = end, left
                push_candidates(
                    np.array([prev_pos[left - start], left])[[left > start, end < stop]]
                )
