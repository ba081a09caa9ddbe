"""Word vectors learned by random indexing, and document features pooled from them.

Every word has a fixed, sparse index vector of random +1 and -1 entries. Its learned vector is the sum
of its neighbours' index vectors across the corpus, so words with similar contexts get similar vectors
(Sahlgren, "An Introduction to Random Indexing", 2005). Word shapes are embedded the same way, so the
shape half of the representation stays informative for rare and unseen words. Words are hashed to a
fixed number of rows, so the table size is independent of the corpus.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerhound.llm import arrays, blocks, texts

WORD_ROWS = 1 << 15
DIMENSIONS = 32
INDEX_SIGNS = (1, 1, -1, -1)
TABLE_SHAPE = (WORD_ROWS + texts.NUM_SHAPES, DIMENSIONS)
# Pseudo-count added to each text's word count when averaging, to smooth the means of short texts.
PRIOR_WORDS = 8
WORDS_PER_BATCH = 1 << 13


def _table_row_indices(words: texts.Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector table row indices for each word's hash and for its shape."""
    word_rows = (texts.hashes(words.distinct) % np.uint64(WORD_ROWS)).astype(np.int64)
    return (
        word_rows[words.codes],
        (WORD_ROWS + texts.compute_word_shapes(words.distinct))[words.codes],
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def learn_word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Learn unit-length word vectors in one pass over `text`. The sums are exact regardless of partitioning."""
    random_values = np.random.default_rng(seed).random(TABLE_SHAPE)
    nonzero_dims = np.argsort(random_values)[:, : len(INDEX_SIGNS)].T.astype(np.uint8)

    def sum_context_vectors(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros(TABLE_SHAPE, np.int64)
        for block in blocks.iter_blocks(batches, "text"):
            words = texts.split_words(block["text"])
            bigram_starts = arrays.concat_ranges(
                words.offsets[:-1], np.maximum(np.diff(words.offsets) - 1, 0)
            )
            for rows in _table_row_indices(words):
                left = rows[bigram_starts]
                right = rows[bigram_starts + 1]
                for row_offset, neighbour in (
                    (left * DIMENSIONS, right),
                    (right * DIMENSIONS, left),
                ):
                    for dims, sign in zip(nonzero_dims, INDEX_SIGNS):
                        np.add.at(table.reshape(-1), row_offset + dims[neighbour], sign)
        return table

    table = blocks.sum_partition_matrices(
        docs.select("text"), sum_context_vectors, TABLE_SHAPE
    )
    # Frequent words co-occur with everything, so project out the common component they add to all vectors.
    for subtable in np.split(table, [WORD_ROWS]):
        common_direction = _normalize_rows(subtable.sum(axis=0, keepdims=True))
        subtable -= subtable @ common_direction.T * common_direction
    return _normalize_rows(table).astype(np.float32)


def pool_features(vectors: np.ndarray, block: pa.Array) -> np.ndarray:
    """Pool the word vectors of each full text into one feature row.

    For both words and shapes, the features are the mean vector, its norm (large when the words are
    all similar) and the mean cosine similarity of adjacent words. The last feature is the log word count.
    """
    words = texts.split_words(block)
    word_counts = np.diff(words.offsets)
    features = []
    for rows in _table_row_indices(words):
        vector_sums = np.zeros((len(block), DIMENSIONS))
        similarities = np.zeros(len(rows), np.float32)
        for doc_idx, (start, end) in enumerate(
            zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())
        ):
            for batch_start in range(start, end, WORDS_PER_BATCH):
                batch = vectors.take(
                    rows[batch_start : min(batch_start + WORDS_PER_BATCH + 1, end)],
                    axis=0,
                )
                vector_sums[doc_idx] += batch[:WORDS_PER_BATCH].sum(axis=0)
                similarities[batch_start : batch_start + len(batch) - 1] = np.einsum(
                    "ij,ij->i", batch[:-1], batch[1:]
                )
        mean = vector_sums / (word_counts + PRIOR_WORDS)[:, None]
        features += [
            mean,
            np.linalg.norm(mean, axis=1),
            arrays.segment_sums(similarities, words.offsets)
            / (word_counts + PRIOR_WORDS),
        ]
    return np.column_stack([*features, np.log1p(word_counts) / 10]).astype(np.float32)
