"""Lossless byte-level subword tokenisation.

Each word, with its end-of-word marker, is split into three-byte chunks. An out-of-vocabulary chunk falls
back to a byte pair plus a single byte, or else to single bytes, which are always in the vocabulary.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from ledgerhound.llm import arrays, blocks
from ledgerhound.llm.lexicon import END_OF_WORD
from ledgerhound.llm.window_network import AXES, COORDINATES, SIDE, NUM_TOKENS

# A piece key packs up to three bytes followed by the length, so keys sort lexicographically.
BYTE_KEYS = np.arange(256) << 24 | 1
# Pieces with similar prefixes share the coordinate that the network predicts first.
TOKEN_OF_RANK = COORDINATES @ SIDE ** np.arange(AXES)[::-1]


def select_pieces(
    word_counts: DataFrame, whole_words: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Build the subword vocabulary from the words in `word_counts`, excluding `whole_words`.

    Return the sorted piece keys and the count of each token, with add-one smoothing for every piece.
    """
    candidates = word_counts.mapInArrow(
        partial(_generate_candidates, whole_words), "key long, count long"
    )
    ranked = (
        candidates.groupBy("key")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "key")
    )
    multibyte_keys = (
        ranked.limit(NUM_TOKENS - len(BYTE_KEYS)).toArrow()["key"].to_numpy()
    )
    keys = pa.array(np.union1d(BYTE_KEYS, multibyte_keys))
    token_counts = blocks.sum_partition_matrices(
        word_counts, partial(_count_pieces, whole_words, keys), (NUM_TOKENS, 1)
    ).ravel()
    token_counts[TOKEN_OF_RANK[: len(keys)]] += 1
    return keys, token_counts


def split(words: pa.Array, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split words into pieces and return the token IDs and per-word offsets."""
    chunks, offsets = _chunk_words(words)
    chunk_ranks = _lookup_ranks(chunks, keys)
    oov_idx = np.flatnonzero(chunk_ranks < 0)
    oov_chunks = chunks[oov_idx]
    byte_ranks = _lookup_ranks(BYTE_KEYS, keys)
    pair_ranks = _lookup_ranks(_prefix_keys(oov_chunks, 2), keys)
    sizes = oov_chunks & 3
    counts = np.ones(len(chunks), np.int64)
    counts[oov_idx] = sizes - (pair_ranks >= 0)
    ranks = np.repeat(chunk_ranks, counts)
    starts = arrays.lengths_to_offsets(counts)
    ranks[starts[oov_idx]] = np.where(
        pair_ranks >= 0, pair_ranks, byte_ranks[oov_chunks >> 24]
    )
    # If the first token is a byte pair, the last byte overwrites the second byte written here.
    ranks[starts[oov_idx] + 1] = byte_ranks[oov_chunks >> 16 & 255]
    ranks[starts[oov_idx + 1] - 1] = byte_ranks[oov_chunks >> (32 - 8 * sizes) & 255]
    return TOKEN_OF_RANK.take(ranks), starts[offsets]


def _lookup_ranks(pieces: np.ndarray, keys: pa.Array) -> np.ndarray:
    return pc.index_in(pieces, keys).fill_null(-1).to_numpy()


def _chunk_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split words into chunks of up to three bytes and return the chunk keys and per-word offsets."""
    content, byte_offsets = arrays.from_binary(
        pc.binary_join_element_wise(words.cast(pa.string()), "", chr(END_OF_WORD))
    )
    counts = (np.diff(byte_offsets) + 2) // 3
    offsets = arrays.lengths_to_offsets(counts)
    starts = np.repeat(byte_offsets[:-1] - 3 * offsets[:-1], counts) + np.arange(
        0, 3 * offsets[-1], 3
    )
    byte_windows = np.ndarray(len(content), ">u4", np.pad(content, (0, 4)), strides=1)
    chunks = _prefix_keys(byte_windows[starts].astype(np.int64), 3)
    last_idx = offsets[1:] - 1
    chunks[last_idx] = _prefix_keys(
        chunks[last_idx], byte_offsets[1:] - starts[last_idx]
    )
    return chunks, offsets


def _prefix_keys(chunks: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Return the key for the first `size` bytes of each chunk."""
    return chunks & (-1 << (32 - 8 * size)) | size


def _iter_rare_words(
    whole_words: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for block in blocks.iter_blocks(batches, "word"):
        rare_words = block.filter(pc.invert(pc.is_in(block["word"], whole_words)))
        yield rare_words["word"], rare_words["count"].to_numpy()


def _generate_candidates(
    whole_words: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for words, counts in _iter_rare_words(whole_words, batches):
        chunks, offsets = _chunk_words(words)
        sizes = chunks & 3
        weights = np.repeat(counts, np.diff(offsets))
        for size in (2, 3):
            prefixes = pa.array(
                _prefix_keys(chunks[sizes >= size], size)
            ).dictionary_encode()
            totals = np.bincount(prefixes.indices.to_numpy(), weights[sizes >= size])
            yield pa.record_batch(
                {"key": prefixes.dictionary, "count": totals.astype(np.int64)}
            )


def _count_pieces(
    whole_words: pa.Array, keys: pa.Array, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    token_counts = np.zeros(NUM_TOKENS)
    for words, counts in _iter_rare_words(whole_words, batches):
        tokens, offsets = split(words, keys)
        token_counts += np.bincount(
            tokens, np.repeat(counts, np.diff(offsets)), NUM_TOKENS
        )
    return token_counts[:, None]
