"""Tiled verification of near-duplicate candidate groups using exact weighted Jaccard similarity."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerhound.llm import arrays, blocks
from ledgerhound.llm.weighted_minhash import WEIGHTINGS, SimilarityConfig
from ledgerhound.operators.joins import skew_aware_join

# Target total size of the profiles in one tile. A task holds two tiles at a time.
TILE_BYTES = 2 << 20
LINKS_PER_BATCH = 10_000


def verify_candidates(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (`source`, `target`) edges giving the same connected components as all similar pairs involving a probe.

    `members` has one row per text (`digest`, `bytes`) in each `group`, with its current `component`
    and an `is_probe` flag. Probes are compared with all members of their group, except those they
    already collided with in a band before `band`. Each group is split into tiles of bounded size,
    and two texts are only compared if they are not yet connected, so the edges from a task form
    a forest.
    """
    is_probe = col("is_probe")
    tile = col("tile")
    probe_tiles = col("probe_tiles")
    # A profile cannot be split, so an oversized one counts as a single tile.
    tile_fraction = least(col("bytes") / TILE_BYTES, lit(1))
    tile_layouts = members.groupBy("group").agg(
        count("*").alias("count"),
        count_if(is_probe).alias("probes"),
        ceil(F.sum(when(is_probe, tile_fraction).otherwise(0))).alias("probe_tiles"),
        ceil(F.sum(when(is_probe, 0).otherwise(tile_fraction))).alias("other_tiles"),
    )
    salted_df = members.withColumn("lot", xxhash64("group", "digest"))
    joined_df = skew_aware_join(
        salted_df,
        tile_layouts.filter((probe_tiles > 0) & (col("count") > 1)),
        "group",
        "count",
        "lot",
    )
    # Probes are assigned to the first tiles, each of which is paired with itself and every later tile.
    tile_id = when(is_probe, pmod("lot", probe_tiles)).otherwise(
        probe_tiles + pmod("lot", "other_tiles")
    )
    partner_tiles = sequence(
        lit(0), probe_tiles + when(is_probe, col("other_tiles")).otherwise(0) - 1
    )
    exploded_df = (
        joined_df.filter(probe_tiles > 0)
        .withColumn("tile", tile_id)
        .withColumn("partner", explode(partner_tiles))
    )
    pair_members = exploded_df.filter("partner != tile OR probes > 1").select(
        xxhash64("group", least(tile, "partner"), greatest(tile, "partner")).alias(
            "meeting"
        ),
        (tile <= col("partner")).alias("asks"),
        (tile >= col("partner")).alias("answers"),
        "digest",
        "component",
        "band",
    )
    partitioned_df = (
        pair_members.join(profiles, "digest")
        .drop("digest")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
    )
    return partitioned_df.mapInArrow(
        partial(_verify_groups, similarity), "source string, target string"
    )


def _verify_groups(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = []
    for tile_pair in blocks.iter_group_blocks(batches, "meeting", 1):
        edges += [
            {"source": source, "target": target}
            for source, target in _spanning_forest(tile_pair, similarity)
        ]
        if len(edges) >= LINKS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(edges)
            edges = []
    if edges:
        yield pa.RecordBatch.from_pylist(edges)


def _spanning_forest(
    tile_pair: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[str, str]]:
    components = tile_pair["component"].dictionary_encode()
    component_ids = components.dictionary.to_pylist()
    labels = components.indices.to_numpy().copy()
    total_weight, shared_weight = (
        tile_pair[name].flatten().to_numpy().reshape(-1, WEIGHTINGS)
        for name in ("total", "shared")
    )
    hashes, offsets = arrays.from_binary(tile_pair["hashes"], np.uint64)
    weights = arrays.from_binary(tile_pair["weights"], np.float64)[0].reshape(
        -1, WEIGHTINGS
    )
    shingle_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    earlier_bands = (
        tile_pair["bands"]
        .flatten()
        .to_numpy()
        .reshape(len(tile_pair), -1)[:, : tile_pair["band"][0].as_py()]
    )
    is_candidate = tile_pair["answers"].to_numpy(zero_copy_only=False)
    probe_weights = np.zeros(weights.shape)
    for probe in np.flatnonzero(tile_pair["asks"].to_numpy(zero_copy_only=False)):
        is_candidate[probe] = False
        max_overlap = np.minimum(shared_weight, shared_weight[probe])
        can_match = similarity.is_reached(
            max_overlap, total_weight + total_weight[probe] - max_overlap
        ).any(axis=1)
        candidates = np.flatnonzero(
            is_candidate & can_match & (labels != labels[probe])
        )
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[probe]).all(axis=1)
        ]
        if not len(candidates):
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        candidate_positions = arrays.concat_ranges(
            offsets[candidates], sizes[candidates]
        )
        probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            probe_weights.take(shingle_ids[candidate_positions], axis=0),
            weights.take(candidate_positions, axis=0),
        )
        probe_weights[shingle_ids[probe_slice]] = 0
        overlap = arrays.segment_sums(
            min_weights, arrays.lengths_to_offsets(sizes[candidates])
        )
        is_similar = similarity.is_reached(
            overlap, total_weight[candidates] + total_weight[probe] - overlap
        ).any(axis=1)
        matched_labels = np.unique(labels[candidates[is_similar]])
        yield from (
            (component_ids[labels[probe]], component_ids[label])
            for label in matched_labels
        )
        labels[np.isin(labels, matched_labels)] = labels[probe]
