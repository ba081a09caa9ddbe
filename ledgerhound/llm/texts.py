"""Vectorized word splitting, shape features and hashing for a block of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerhound.llm import arrays

# A word's shape combines its letter case, last-character class and length bucket.
CASE_PREDICATES = ("utf8_is_lower", "utf8_is_upper", "utf8_is_title")
LAST_CHAR_CLASSES = (
    "0123456789",
    ".",
    ",",
    "!?",
    ":;",
    "\"'()[]{}",
    "#$%&*+-/<=>@\\^_`|~",
)
LENGTH_BOUNDARIES = (3, 6, 10)
NUM_SHAPES = (
    (len(CASE_PREDICATES) + 1)
    * (len(LAST_CHAR_CLASSES) + 1)
    * (len(LENGTH_BOUNDARIES) + 1)
)


class Words(NamedTuple):
    """Dictionary-encoded words. Text `i` consists of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split each text on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = arrays.lengths_to_offsets(is_word)[arrays.list_offsets(token_lists)]
    return Words(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
    )


def compute_word_shapes(words: pa.Array) -> np.ndarray:
    """Return each word's shape id, in the range [0, `NUM_SHAPES`)."""
    case_class = np.zeros(len(words), np.int64)
    for class_id, predicate in enumerate(CASE_PREDICATES, 1):
        case_class[
            pc.call_function(predicate, [words]).to_numpy(zero_copy_only=False)
        ] = class_id
    byte_to_class = np.zeros(256, np.int64)
    for class_id, characters in enumerate(LAST_CHAR_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    content, offsets = arrays.from_binary(words)
    last_char_class = byte_to_class[content[offsets[1:] - 1]]
    length_bucket = np.digitize(pc.utf8_length(words).to_numpy(), LENGTH_BOUNDARIES)
    return (case_class * (len(LAST_CHAR_CLASSES) + 1) + last_char_class) * (
        len(LENGTH_BOUNDARIES) + 1
    ) + length_bucket


def uint64_windows(content: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian integer, zero-padded at the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content), "<u8", padded, strides=1)


def hashes(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    content, offsets = arrays.from_binary(words)
    lengths = np.diff(offsets)
    n_chunks = (lengths + 7) // 8
    chunk_offsets = 8 * arrays.concat_ranges(0, n_chunks)
    remaining = (np.repeat(lengths, n_chunks) - chunk_offsets).astype(np.uint64)
    chunk_values = uint64_windows(content)[
        np.repeat(offsets[:-1], n_chunks) + chunk_offsets
    ] << 8 * (8 - np.minimum(remaining, 8))
    return arrays.segment_sums(
        arrays.mix64(arrays.mix64(chunk_values) + remaining),
        arrays.lengths_to_offsets(n_chunks),
    )
