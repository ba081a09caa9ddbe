"""Corpus-wide TF-IDF weighting and weighted MinHash signatures for word shingles.

Document frequencies are exact. Texts are stored in shards of bounded size. Each shard pre-aggregates
and packs its shingle hashes, which are then shuffled into hash-range buckets. Each bucket returns the
frequencies of shingles that occur in at least two texts. A shingle present in every text therefore
costs one entry per shard, and no task ever holds more than one shard or bucket.

Near duplicates make their shared shingles frequent while their edits stay rare, so the TF-IDF
similarity of two texts drops as their cluster grows. Every text is therefore weighted twice: by term
frequency, which is independent of other texts, and by TF-IDF, which downweights differing boilerplate.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from ledgerhound.llm import arrays, blocks, texts
from ledgerhound.sources.scratch import Materialized, Store, workspace

# Target bytes of input text per shard and per hash bucket.
SHARD_BYTES = 4 << 20
# Multiplier on the shuffle partition count. Shards and buckets are few and large, so extra partitions reduce skew.
MORE_TASKS = 4
SHINGLES_AT_ONCE = 512
WEIGHTINGS = 2
PROFILE_TYPE = "digest string, total array<double>, shared array<double>, hashes binary, weights binary, bands array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and LSH parameters for candidate generation.

    A pair with similarity `s` is missed with probability `(1 - s ** band_rows) ** bands`. With the
    defaults, that is 5 in 100,000 at the threshold and under one in a billion at 0.9 or above.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and shingles and bands must not be empty"
            )

    def is_reached(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether `overlap / union` meets the threshold, within floating-point tolerance."""
        return overlap >= (self.threshold - 1e-9) * union


class Shingles(NamedTuple):
    """Sorted distinct shingle hashes for each text, with their term frequencies."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def extract_shingles(block: pa.Array, size: int) -> Shingles:
    """Extract shingles of `size` lowercased words. A shorter text yields one shingle, or none if it has no words."""
    words = texts.split_words(block)
    lengths = np.diff(words.offsets)
    text_starts = words.offsets[:-1] + size * np.arange(len(block))
    padded_hashes = np.zeros(len(words.codes) + size * len(block), np.uint64)
    padded_hashes[arrays.concat_ranges(text_starts, lengths)] = texts.hashes(
        pc.utf8_lower(words.distinct)
    )[words.codes]
    rolling_hashes = padded_hashes
    for shift in range(1, size):
        rolling_hashes = (
            rolling_hashes[:-1] * arrays.GOLDEN_GAMMA + padded_hashes[shift:]
        )
    num_shingles = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    hashes = rolling_hashes[arrays.concat_ranges(text_starts, num_shingles)]
    offsets = arrays.lengths_to_offsets(num_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    run_starts = arrays.run_starts(hashes, arrays.parent_indices(offsets))
    return Shingles(
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        np.searchsorted(run_starts, offsets),
    )


def compute_signature(
    hashes: np.ndarray, weights: np.ndarray, num_samples: int, seed: int
) -> np.ndarray:
    """Compute a weighted MinHash signature using improved consistent weighted sampling (Ioffe, 2010).

    Two weighted sets match on each sample with probability equal to their weighted Jaccard
    similarity. A sample combines the element with the smallest `a` and its level `t`. The random
    variables `r`, `c` and `beta` depend only on the element, the sample index and the seed.
    All rows of `weights` share these draws, and each produces one row of samples.
    """
    keys = arrays.mix64(
        arrays.mix64(np.array([seed])) + np.arange(3 * num_samples, dtype=np.uint64)
    )
    shape = (*weights.shape[:-1], num_samples)
    min_log_a = np.full(shape, np.inf)
    signature = np.zeros(shape, np.uint64)
    grid = np.indices(shape, sparse=True)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        chunk = slice(start, start + SHINGLES_AT_ONCE)
        draws = _generate_uniforms(
            hashes[chunk], keys.view(np.uint32).reshape(6, num_samples)[:5]
        )
        r = -np.log(next(draws) * next(draws))
        c = -np.log(next(draws) * next(draws))
        beta = next(draws)
        t = np.floor(np.log(weights[..., None, chunk], dtype=np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        argmin = log_a.argmin(axis=-1)
        min_index = (*grid, argmin)
        sample = arrays.mix64(
            hashes[chunk][argmin] ^ arrays.mix64(t[min_index].astype(np.int64))
        )
        signature = np.where(log_a[min_index] < min_log_a, sample, signature)
        min_log_a = np.minimum(min_log_a, log_a[min_index])
    return signature


def _generate_uniforms(
    hashes: np.ndarray, key_rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a (key, hash) matrix of uniform values in the open interval (0, 1) for each row of keys."""
    elements = arrays.mix64(hashes).astype(np.uint32)
    for keys in key_rows:
        bits = keys[:, None] ^ elements
        for multiplier in arrays.MIX_MULTIPLIERS:
            bits *= multiplier.astype(np.uint32)
            bits ^= bits >> np.uint32(15)
        yield (bits >> np.uint32(8) | np.uint32(1)).view(np.int32).astype(
            np.float32
        ) * np.float32(2**-24)


def profiles(
    distinct_texts: DataFrame, config: SimilarityConfig, store: Store
) -> Materialized:
    """Build similarity profiles for the texts (`digest`, `text`) that could have a near duplicate.

    Each shingle has two weights: `count` and `count * (1 + ln((1 + text_count) / (1 + doc_freq)))`. A
    shingle unique to one text contributes to `total` but never to an overlap, so only `shared` shingles
    are stored in `hashes` and `weights`. If `shared / total` is below the threshold under both
    weightings, the text cannot have a near duplicate and is dropped. `bands` holds one hash per LSH
    band of the two signatures, which are computed over all of the text's shingles.
    """
    spark = distinct_texts.sparkSession
    blocks.configure_arrow_batch_size(spark)
    with workspace(spark) as temp_store:
        size = octet_length("text")
        sharded = distinct_texts.withColumn(
            "shard", arrow_udf(_assign_shards, "string")("digest", size)
        )
        stored_texts = temp_store(sharded, "texts", size=coalesce(F.sum(size), lit(0)))
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = max(
            stored_texts.figures["size"] // SHARD_BYTES, shuffle_partitions
        )
        num_partitions = min(num_buckets, MORE_TASKS * shuffle_partitions)
        shard_counts = stored_texts.rows.select("shard", "text").mapInArrow(
            partial(_count_by_shard, config.shingle_words, num_buckets),
            "bucket long, shard string, hashes binary, counts binary",
        )
        by_bucket = shard_counts.repartition(num_partitions, "bucket").groupBy("bucket")
        doc_freqs = temp_store(
            by_bucket.applyInArrow(
                _lookup_shard_counts, "shard string, hashes binary, counts binary"
            ),
            "answers",
        )
        shards, freqs_by_shard = (
            side.rows.repartition(num_partitions, "shard").groupBy("shard")
            for side in (stored_texts, doc_freqs)
        )
        text_count = stored_texts.count

        def build_profiles(shard: pa.Table, frequencies: pa.Table) -> pa.Table:
            return _profile_shard(config, text_count, shard, frequencies)

        return store(
            shards.cogroup(freqs_by_shard).applyInArrow(build_profiles, PROFILE_TYPE),
            "profiles",
        )


def _assign_shards(digests: pa.Array, sizes: pa.Array) -> pa.Array:
    """Group consecutive texts into shards, each keyed by the digest of its first text."""
    shard_starts = np.zeros(len(digests), np.int64)
    for shard_slice in arrays.slice_by_size(sizes.to_numpy(), SHARD_BYTES):
        shard_starts[shard_slice] = shard_slice.start
    return digests.take(shard_starts)


def _count_by_shard(
    size: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in blocks.iter_group_blocks(batches, "shard", 1):
        block_hashes = [
            extract_shingles(block["text"], size).hashes
            for block in blocks.iter_blocks([shard], "text")
        ]
        hashes, counts = np.unique(np.concatenate(block_hashes), return_counts=True)
        bucket_ids = (
            (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        ).astype(np.int64)
        offsets = np.append(arrays.run_starts(bucket_ids), len(hashes))
        packed = [
            arrays.to_binary(values, offsets)
            for values in (hashes, counts.astype(np.uint32))
        ]
        shard_keys = pa.repeat(shard["shard"][0], len(offsets) - 1)
        yield pa.record_batch(
            [bucket_ids[offsets[:-1]], shard_keys, *packed],
            ["bucket", "shard", "hashes", "counts"],
        )


def _lookup_shard_counts(bucket: pa.Table) -> pa.Table:
    hashes, offsets = arrays.from_binary(bucket["hashes"], np.uint64)
    counts, _ = arrays.from_binary(bucket["counts"], np.uint32)
    _, shingle_ids = np.unique(hashes, return_inverse=True)
    doc_freqs = np.bincount(shingle_ids, counts).astype(np.int64)[shingle_ids]
    shared_idx = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared_idx, offsets)
    packed = [
        arrays.to_binary(values[shared_idx], offsets) for values in (hashes, doc_freqs)
    ]
    return pa.table([bucket["shard"], *packed], ["shard", "hashes", "counts"]).filter(
        np.diff(offsets) > 0
    )


def _profile_shard(
    config: SimilarityConfig, text_count: int, shard: pa.Table, doc_freqs: pa.Table
) -> pa.Table:
    shared_hashes = pa.array(arrays.from_binary(doc_freqs["hashes"], np.uint64)[0])
    frequencies = np.append(arrays.from_binary(doc_freqs["counts"], np.int64)[0], 1)
    idf = 1 + np.log((1 + text_count) / (1 + frequencies))
    tables = []
    for block in blocks.iter_blocks(shard.to_batches(), "text"):
        hashes, counts, offsets = extract_shingles(block["text"], config.shingle_words)
        idf_idx = (
            pc.index_in(hashes, shared_hashes).fill_null(len(shared_hashes)).to_numpy()
        )
        weights = np.column_stack([counts, counts * idf[idf_idx]])
        shared_idx = np.flatnonzero(idf_idx < len(shared_hashes))
        shared_offsets = np.searchsorted(shared_idx, offsets)
        total = arrays.segment_sums(weights, offsets)
        shared = arrays.segment_sums(weights[shared_idx], shared_offsets)
        candidates = np.flatnonzero(
            ((shared > 0) & config.is_reached(shared, total)).any(axis=1)
        )
        bands = np.zeros((len(candidates), WEIGHTINGS * config.bands), np.int64)
        for row, (start, end) in enumerate(
            zip(offsets[candidates], offsets[candidates + 1])
        ):
            bands[row] = _compute_band_hashes(
                hashes[start:end], weights[start:end], config
            )
        packed_hashes = arrays.to_binary(hashes[shared_idx], shared_offsets)
        packed_weights = arrays.to_binary(
            weights[shared_idx].ravel(), WEIGHTINGS * shared_offsets
        )
        columns = [
            block["digest"],
            _matrix_to_lists(total),
            _matrix_to_lists(shared),
            packed_hashes,
            packed_weights,
        ]
        block_profiles = pa.table(
            columns, ["digest", "total", "shared", "hashes", "weights"]
        )
        tables.append(
            block_profiles.take(candidates).append_column(
                "bands", _matrix_to_lists(bands)
            )
        )
    return pa.concat_tables(tables)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return arrays.to_lists(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _compute_band_hashes(
    hashes: np.ndarray, weights: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    samples = compute_signature(
        hashes, weights.T.copy(), config.bands * config.band_rows, config.seed
    ).ravel()
    salted_hashes = arrays.mix64(samples + np.arange(len(samples), dtype=np.uint64))
    return salted_hashes.reshape(-1, config.band_rows).sum(axis=1).view(np.int64)
