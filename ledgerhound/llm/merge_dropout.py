"""Byte-pair encoding (BPE) with seeded merge dropout for one block of texts.

Each text has a priority queue of the adjacent symbol pairs that form a vocabulary piece. The
highest-scoring pair is processed next, with ties going to the leftmost. A hash of the text's key, the
pair's position and its two symbols decides whether it is permanently dropped. Otherwise it is merged,
and the new pairs it forms with its neighbours are enqueued (Provilkov et al., "BPE-Dropout", 2020).

No merge spans two characters that are never adjacent in any piece, so texts split at those boundaries
into segments, mostly words, with independent queues. Segments of equal length are vectorized as the
columns of a matrix, and very long segments use a heap.
"""

import heapq
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgerhound.llm import arrays

SPACE_MARK = "▁"
# A queue entry packs the rank of the pair's score above this many bits for its position in the segment.
POSITION_BITS = 6
NO_ENTRY = 1 << 30
SEGMENTS_PER_BATCH = 8192


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a SentencePiece model.

    `pairs` maps two adjacent ids to a row of `merged` and `entries`, whose last row is a sentinel for
    missing pairs. Character pairs that are only adjacent inside a longer piece have `NO_ENTRY`.
    """

    spellings: pa.Array
    byte_ids: np.ndarray
    character_ids: np.ndarray
    unknown_id: int
    pairs: pd.Index
    merged: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, model) -> "Vocabulary":
        """Build the lookup tables from a `sentencepiece.SentencePieceProcessor`."""
        vocab_size = model.get_piece_size()
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in range(vocab_size)
            if not any(check(piece_id) for check in reserved_checks)
        ]
        ids = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        bytes_by_id = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }

        id_by_code_point = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        character_ids = np.full(max(id_by_code_point) + 2, model.unk_id(), np.int32)
        character_ids[list(id_by_code_point)] = list(id_by_code_point.values())

        merges = {pair: -1 for piece in ids for pair in pairwise(piece)}
        merges |= {
            (piece[:idx], piece[idx:]): piece_id
            for piece, piece_id in ids.items()
            for idx in range(1, len(piece))
        }
        merges = {
            ids[a] * vocab_size + ids[b]: piece_id
            for (a, b), piece_id in merges.items()
            if a in ids and b in ids
        }
        merged = np.array([*merges.values(), -1], np.int32)
        _, ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in range(vocab_size)],
            return_inverse=True,
        )
        entries = np.where(merged < 0, NO_ENTRY, ranks[merged] << POSITION_BITS).astype(
            np.int32
        )
        piece_bytes = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(vocab_size)],
            pa.large_binary(),
        )
        return cls(
            piece_bytes,
            byte_ids,
            character_ids,
            model.unk_id(),
            pd.Index(list(merges)),
            merged,
            entries,
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the table row for each pair of ids, or -1 if the pair is missing."""
        return self.pairs.get_indexer(
            left.astype(np.int64) * len(self.spellings) + right
        )


def is_dropped(seeds: np.ndarray, pairs: np.ndarray, dropout: float) -> np.ndarray:
    """Return whether to drop each candidate merge. Each seed is the text's key plus the left symbol's position."""
    draws = arrays.mix64(
        seeds + pairs.astype(np.uint64) * arrays.GOLDEN_GAMMA
    ) >> np.uint64(11)
    return draws < np.uint64(dropout * 2**53)


def encode(
    vocabulary: Vocabulary, block: pa.Array, keys: np.ndarray, dropout: float
) -> pa.ListArray:
    """Encode each text as piece ids. As in SentencePiece, non-empty texts are prefixed with a space."""
    prefixed_texts = [f" {text}" if text else "" for text in block.to_pylist()]
    lengths = np.array([len(text) for text in prefixed_texts], np.int64)
    offsets = arrays.lengths_to_offsets(lengths)
    code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), np.int32)
    symbols = vocabulary.character_ids.take(code_points, mode="clip")

    pairs = np.append(vocabulary.find(symbols[:-1], symbols[1:]), -1)[
        : len(symbols)
    ].astype(np.int32)
    pairs[offsets[1:][lengths > 0] - 1] = -1
    ends = np.flatnonzero(pairs < 0) + 1
    widths = np.diff(ends, prepend=0)
    starts = ends - widths
    text_idx = arrays.parent_indices(np.searchsorted(starts, offsets))
    seeds = keys.view(np.uint64)[text_idx] + (starts - offsets[text_idx]).astype(
        np.uint64
    )

    is_long = widths > 1 << POSITION_BITS
    for start, end, seed in zip(starts[is_long], ends[is_long], seeds[is_long]):
        symbols[start:end] = _merge_with_heap(
            vocabulary, symbols[start:end].tolist(), seed, dropout
        )
    for width in np.unique(widths[(widths > 1) & ~is_long]):
        segment_idx = np.flatnonzero(widths == width)
        for batch in np.array_split(
            segment_idx, len(segment_idx) // SEGMENTS_PER_BATCH + 1
        ):
            positions = starts[batch] + np.arange(width)[:, None]
            symbols[positions] = _merge_columns(
                vocabulary, symbols[positions], pairs[positions], seeds[batch], dropout
            )

    remaining_idx = np.flatnonzero(symbols >= 0)
    return _with_byte_fallback(
        vocabulary,
        symbols[remaining_idx],
        code_points[remaining_idx],
        np.searchsorted(remaining_idx, offsets),
    )


def _merge_columns(
    vocabulary: Vocabulary,
    symbols: np.ndarray,
    pairs: np.ndarray,
    seeds: np.ndarray,
    dropout: float,
) -> np.ndarray:
    """Apply BPE merges to a matrix with one segment per column. Symbols merged into their left neighbour become -1."""
    width, num_segments = symbols.shape
    # One sentinel row of unknown symbols pads both ends, because negative indices wrap around to it.
    symbols = np.append(symbols, np.full(num_segments, vocabulary.unknown_id, np.int32))
    pairs = np.append(pairs, np.full(num_segments, -1, np.int32))
    positions = np.repeat(np.arange(width + 1, dtype=np.int32), num_segments)
    queue = vocabulary.entries[pairs] + positions
    prev_idx = np.arange(-num_segments, len(symbols) - num_segments)
    next_idx = np.arange(num_segments, len(symbols) + num_segments)
    while True:
        best = queue.reshape(-1, num_segments).min(axis=0)
        columns = np.flatnonzero(best < NO_ENTRY)
        if not len(columns):
            return symbols[:-num_segments].reshape(width, num_segments)
        rows = best[columns] & (1 << POSITION_BITS) - 1
        left = rows * num_segments + columns
        queue[left] = NO_ENTRY
        left = left[
            ~is_dropped(seeds[columns] + rows.astype(np.uint64), pairs[left], dropout)
        ]
        right = next_idx[left]
        following = next_idx[right]
        symbols[left], symbols[right], queue[right] = (
            vocabulary.merged[pairs[left]],
            -1,
            NO_ENTRY,
        )
        next_idx[left], prev_idx[following] = following, left
        new_left = np.concatenate([prev_idx[left], left])
        new_right = np.concatenate([left, following])
        new_pairs = vocabulary.find(symbols[new_left], symbols[new_right])
        pairs[new_left], queue[new_left] = (
            new_pairs,
            vocabulary.entries[new_pairs] + positions[new_left],
        )


def _merge_with_heap(
    vocabulary: Vocabulary, symbols: list[int], seed: np.uint64, dropout: float
) -> list[int]:
    """Merge one long segment like `_merge_columns`, using a heap for O(n log n) rather than quadratic time."""
    symbols = [*symbols, vocabulary.unknown_id]
    seeds = seed + np.arange(len(symbols), dtype=np.uint64)
    prev_idx = list(range(-1, len(symbols) - 1))
    next_idx = list(range(1, len(symbols) + 1))
    queue = []

    def enqueue_pair(left: int, right: int) -> None:
        if (
            key := symbols[left] * len(vocabulary.spellings) + symbols[right]
        ) in vocabulary.pairs:
            pair = vocabulary.pairs.get_loc(key)
            heapq.heappush(
                queue,
                (
                    int(vocabulary.entries[pair]),
                    left,
                    pair,
                    symbols[left],
                    symbols[right],
                ),
            )

    for position in range(len(symbols) - 2):
        enqueue_pair(position, position + 1)
    while queue and queue[0][0] < NO_ENTRY:
        _, left, pair, *queued_symbols = heapq.heappop(queue)
        right = next_idx[left]
        if (
            queued_symbols == [symbols[left], symbols[right]]
            and not is_dropped(seeds[left], np.array([pair]), dropout)[0]
        ):
            symbols[left], symbols[right] = int(vocabulary.merged[pair]), -1
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            enqueue_pair(prev_idx[left], left)
            enqueue_pair(left, next_idx[left])
    return symbols[:-1]


def _with_byte_fallback(
    vocabulary: Vocabulary,
    ids: np.ndarray,
    code_points: np.ndarray,
    offsets: np.ndarray,
) -> pa.ListArray:
    """Replace each out-of-vocabulary character with the pieces for its UTF-8 bytes."""
    unknown_idx = np.flatnonzero(ids == vocabulary.unknown_id)
    utf8_bytes = np.frombuffer(
        code_points[unknown_idx].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    is_lead_byte = utf8_bytes & 0xC0 != 0x80
    ids[unknown_idx] = vocabulary.byte_ids[utf8_bytes[is_lead_byte]]
    insert_after = unknown_idx[np.cumsum(is_lead_byte)[~is_lead_byte] - 1]
    ids = np.insert(
        ids, insert_after + 1, vocabulary.byte_ids[utf8_bytes[~is_lead_byte]]
    )
    return arrays.to_lists(ids, offsets + np.searchsorted(insert_after, offsets))


def decode(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """Decode each list of ids to text, removing the leading space added by `encode`."""
    content, piece_offsets = arrays.from_binary(
        vocabulary.spellings.take(ids.flatten())
    )
    byte_strings = arrays.to_binary(
        content, piece_offsets[arrays.list_offsets(ids)]
    ).to_pylist()
    texts = pa.array(
        [text.decode(errors="replace").removeprefix(" ") for text in byte_strings],
        pa.string(),
    )
    return pc.if_else(ids.is_valid(), texts, None)
