"""Estimate the probability of an out-of-vocabulary (OOV) word given its word shape.

Words that recur in the corpus are listed with their counts. For each shape, the probability mass of
the unlisted words is distributed over all spellings by a byte-level unigram model, so an ordinary word
is far more likely than gibberish of the same length, but no word has zero probability.

The word list grows with the corpus, so it stays a DataFrame. Texts are grouped into shards of bounded
size, and each shard looks up its distinct words in hash buckets of the list. Even a word that appears
in every text needs only one lookup per shard.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
)
from pyspark.sql.types import StructType

from ledgerhound.llm import arrays, blocks, texts
from ledgerhound.sources.scratch import materialize

END_OF_WORD = ord(" ")
SHARD_BYTES = 4 << 20
WORDS_PER_BUCKET = 250_000


@dataclass(frozen=True)
class Lexicon:
    """Word, shape and byte statistics for scoring OOV words.

    `listed` has the 64-bit `hash` and the `count` of each listed word; a task holds only the rows it needs.
    For each shape, `shape_counts` covers all OOV words and `spelled_counts` only the unlisted ones.
    """

    listed: DataFrame | pa.Table | None
    shape_counts: np.ndarray
    spelled_counts: np.ndarray
    byte_log_probabilities: np.ndarray

    def log_probabilities(self, words: pa.Array, shapes: np.ndarray) -> np.ndarray:
        content, offsets = arrays.from_binary(words)
        spelling_log_probs = (
            arrays.segment_sums(self.byte_log_probabilities[content], offsets)
            + self.byte_log_probabilities[END_OF_WORD]
        )
        log_weights = np.log(self.spelled_counts)[shapes] + spelling_log_probs
        counts = self._counts(_hash_words(words))
        listed_idx = np.flatnonzero(counts)
        log_weights[listed_idx] = np.logaddexp(
            log_weights[listed_idx], np.log(counts[listed_idx])
        )
        return log_weights - np.log(self.shape_counts)[shapes]

    def _counts(self, hashes: pa.Array) -> np.ndarray:
        word_counts = self.listed
        if isinstance(word_counts, DataFrame):
            hashes_df = word_counts.sparkSession.createDataFrame(
                pa.table({"hash": hashes})
            )
            word_counts = word_counts.join(
                broadcast(hashes_df), "hash", "left_semi"
            ).toArrow()
        return (
            word_counts["count"]
            .take(pc.index_in(hashes, word_counts["hash"]))
            .fill_null(0)
            .to_numpy()
        )


def build_lexicon(counts_df: DataFrame, is_listed: Column, tokens: pa.Array) -> Lexicon:
    """Build a lexicon from corpus word counts (`word`, `count`). In-vocabulary `tokens` are predicted without it.

    The listed words are kept in scratch space until the application ends. Shape and byte counts
    use add-one smoothing.
    """
    hashed_df = counts_df.filter(is_listed).select(
        blocks.block_udf(_hash_words, "long")("word").alias("hash"), "count"
    )
    listed_df = materialize(hashed_df, "lexicon").rows
    histograms = blocks.sum_partition_matrices(
        counts_df.withColumn("is_listed", is_listed),
        partial(_count_shapes_and_bytes, tokens),
        (256, 3),
    )
    shape_counts, unlisted_shape_counts, byte_counts = 1 + histograms.T
    return Lexicon(
        listed_df,
        shape_counts[: texts.NUM_SHAPES],
        unlisted_shape_counts[: texts.NUM_SHAPES],
        np.log(byte_counts / byte_counts.sum()),
    )


def map_with_counts(
    df: DataFrame,
    listed_df: DataFrame,
    function: Callable[[pa.Array, pa.Table], pa.Array],
    result_type: str,
) -> DataFrame:
    """Add a `result` column by applying `function` to blocks of `text` and the `listed_df` rows for their words."""
    spark = df.sparkSession
    blocks.configure_arrow_batch_size(spark)
    buckets = max(
        listed_df.count() // WORDS_PER_BUCKET,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    shard_id = arrow_udf(_assign_shards, "long")("shard", octet_length("text"))
    # Materialize because the shards are read twice and must be identical both times.
    sharded = materialize(
        df.withColumn("shard", monotonically_increasing_id()).withColumn(
            "shard", shard_id
        ),
        "shards",
    )
    emit_requests = partial(_emit_count_requests, buckets)
    requests_df = sharded.rows.select("shard", "text").mapInArrow(
        emit_requests, "bucket long, shard long, hashes binary"
    )
    entries = listed_df.withColumn("bucket", pmod("hash", lit(buckets))).groupBy(
        "bucket"
    )
    responses_df = (
        requests_df.groupBy("bucket")
        .cogroup(entries)
        .applyInArrow(_lookup_counts, "shard long, hashes binary, counts binary")
    )

    def process_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, counts = (
            arrays.from_binary(responses[column], np.int64)[0]
            for column in ("hashes", "counts")
        )
        word_counts = pa.table({"hash": hashes, "count": counts})
        results = [
            function(block["text"], word_counts)
            for block in blocks.iter_blocks(shard.to_batches(), "text")
        ]
        return shard.drop_columns("shard").append_column(
            "result", pa.chunked_array(results)
        )

    schema = (
        StructType(list(df.schema))
        .add("result", StructType.fromDDL(result_type))
        .toNullable()
    )
    return (
        sharded.rows.groupBy("shard")
        .cogroup(responses_df.groupBy("shard"))
        .applyInArrow(process_shard, schema)
    )


def _assign_shards(row_ids: pa.Array, sizes: pa.Array) -> pa.Array:
    """Group adjacent rows into shards keyed by their first row id, so that duplicate texts don't cause skew."""
    shard_starts = np.zeros(len(row_ids), np.int64)
    for row_slice in arrays.slice_by_size(sizes.fill_null(0).to_numpy(), SHARD_BYTES):
        shard_starts[row_slice] = row_slice.start
    return row_ids.take(shard_starts)


def _emit_count_requests(
    buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in blocks.iter_group_blocks(batches, "shard", 1):
        hashes = _hash_words(texts.split_words(shard["text"]).distinct).to_numpy()
        hashes = hashes[np.argsort(hashes % buckets)]
        starts = arrays.run_starts(hashes % buckets)
        packed = arrays.to_binary(hashes, np.append(starts, len(hashes)))
        shard_ids = pa.repeat(shard["shard"][0], len(starts))
        yield pa.record_batch(
            [hashes[starts] % buckets, shard_ids, packed], ["bucket", "shard", "hashes"]
        )


def _lookup_counts(asked: pa.Table, entries: pa.Table) -> pa.Table:
    hashes, offsets = arrays.from_binary(asked["hashes"], np.int64)
    counts = (
        entries["count"]
        .take(pc.index_in(hashes, entries["hash"]))
        .fill_null(0)
        .to_numpy()
    )
    matched_idx = np.flatnonzero(counts)
    packed = [
        arrays.to_binary(values[matched_idx], np.searchsorted(matched_idx, offsets))
        for values in (hashes, counts)
    ]
    return pa.table([asked["shard"], *packed], ["shard", "hashes", "counts"])


def _hash_words(words: pa.Array) -> pa.Array:
    return pa.array(texts.hashes(words).view(np.int64))


def _count_shapes_and_bytes(
    tokens: pa.Array, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    """Return three histograms as columns: shapes of words not in `tokens`, and shapes and bytes of the unlisted ones."""
    shape_counts, unlisted_shape_counts, byte_counts = np.zeros((3, 256))
    for batch in batches:
        oov_batch = batch.filter(pc.invert(pc.is_in(batch["word"], tokens)))
        counts = oov_batch["count"].to_numpy()
        shapes = texts.compute_word_shapes(oov_batch["word"])
        unlisted_counts = np.where(
            oov_batch["is_listed"].to_numpy(zero_copy_only=False), 0, counts
        )
        content, offsets = arrays.from_binary(oov_batch["word"])
        shape_counts += np.bincount(shapes, counts, 256)
        unlisted_shape_counts += np.bincount(shapes, unlisted_counts, 256)
        byte_counts += np.bincount(
            content, np.repeat(unlisted_counts, np.diff(offsets)), 256
        )
        byte_counts[END_OF_WORD] += unlisted_counts.sum()
    return np.column_stack([shape_counts, unlisted_shape_counts, byte_counts])
