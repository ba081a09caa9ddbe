"""Exact deduplication of long substrings using a bucketed suffix array.

Only suffixes that share a long prefix need to be compared, so Spark partitions them into buckets by
an anchor they have in common (see `minimizers`). An anchor that occurs once in the corpus cannot be
part of a repeat, so its bucket is skipped. In the others, identical segments are deduplicated and
counted, and the suffixes are sorted (see `suffix_sorting`); adjacent suffixes that match to the full
depth are repeats. A bucket too large for one task is repartitioned by longer anchors, up to the whole
substring if necessary. Hashes are only used for partitioning; equality is checked on the bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    xxhash64,
)

from ledgerhound.llm import arrays, blocks, minimizers, suffix_sorting
from ledgerhound.llm.documents import (
    KEY_TYPE,
    document_key,
    given,
    restore_columns,
    stash_columns,
)
from ledgerhound.operators.joins import size_aware_join, skew_aware_join
from ledgerhound.sources.scratch import materialize, workspace

SEGMENTS_PER_SORT = 1024
# Each time a bucket is repartitioned, the number of candidate anchors per suffix is divided by this factor.
NARROWING_FACTOR = 12
SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, max_bucket_segments: int = 1024
) -> DataFrame:
    """Remove every byte of `text` covered by a substring of `min_bytes` that also occurs at another position.

    Texts are compared as UTF-8 bytes. Matches may overlap or lie in the same document but never cross
    document boundaries. All occurrences are removed, including the first. `max_bucket_segments` limits
    how much one task sorts together and does not affect the result.

    Every row is returned, with `n_bytes`, the maximal `removed_spans` (`start` and exclusive `end`),
    and `kept_bytes`, which is binary because a span can end inside a character. These columns overwrite
    any of the same name. A null text is treated as empty. Ids do not affect the result and may be null;
    a duplicate row counts as a second occurrence of its text.
    """
    if min_bytes < 1 or max_bucket_segments < 1:
        raise ValueError("min_bytes and max_bucket_segments must be positive")
    blocks.configure_arrow_batch_size(docs.sparkSession)
    keyed_df = stash_columns(docs, key=document_key())
    content = coalesce(given("text"), lit("")).cast("binary")
    strings = keyed_df.select(
        "key", content.alias("content"), lit(1).cast("long").alias("copies")
    )
    repeated_spans = _find_repeated_spans(
        strings, min_bytes, max(1, 2 * min_bytes // 3), max_bucket_segments
    )
    remove_spans_udf = blocks.block_udf(
        _remove_spans, f"spans {SPANS_TYPE}, kept binary"
    )
    deduped_df = keyed_df.join(repeated_spans, "key", "left").withColumn(
        "result", remove_spans_udf(content, "spans")
    )
    return restore_columns(
        deduped_df,
        n_bytes=F.length(content).cast("long"),
        removed_spans=col("result.spans"),
        kept_bytes=col("result.kept"),
    )


def _find_repeated_spans(
    strings: DataFrame, length: int, choices: int, max_bucket_segments: int
) -> DataFrame:
    """Return the repeated `spans` of each string that has any. Each row counts as `copies` occurrences."""
    with workspace(strings.sparkSession) as store:
        anchor_schema = f"key {KEY_TYPE}, start long, end long, anchor long, hits long"
        anchors_df = store(
            strings.mapInArrow(
                partial(_select_anchors, length, choices), anchor_schema
            ),
            "anchors",
        ).rows
        candidates = (
            _filter_shared_anchors(anchors_df)
            .groupBy("key")
            .agg(collect_set(struct("start", "end", "anchor")).alias("wanted"))
        )
        extracted_df = strings.join(store(candidates, "wanted").rows, "key").mapInArrow(
            _extract_segments,
            f"key {KEY_TYPE}, copies long, start long, anchor long, content binary",
        )
        segment_key = struct(
            col("anchor").alias("id"), xxhash64("content").alias("digest")
        )
        occurrences = store(
            extracted_df.withColumn("segment", segment_key), "occurrences"
        ).rows
        deduped_df = occurrences.groupBy("anchor", "content").agg(
            F.sum("copies").alias("copies")
        )
        segments = store(deduped_df.withColumn("key", segment_key), "segments").rows

        # With a single candidate, the anchor is the whole substring and a bucket cannot be split any further.
        bucket_sizes = segments.groupBy("anchor").count()
        oversized_buckets = store(
            bucket_sizes.filter(
                (col("count") > max_bucket_segments) & lit(choices > 1)
            ),
            "crowded",
        )
        flagged_df = size_aware_join(
            segments, oversized_buckets, ["anchor"], spread_by=["key"]
        )
        buckets = (
            flagged_df.filter("count IS NULL")
            .drop("count")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        segment_spans = buckets.mapInArrow(
            partial(_sort_buckets, length),
            f"key {KEY_TYPE}, copies long, spans {SPANS_TYPE}",
        )
        segment_spans = store(segment_spans, "sorted").rows
        if oversized_buckets.count:
            oversized_df = flagged_df.filter("count IS NOT NULL").select(
                *strings.columns
            )
            segment_spans = segment_spans.unionByName(
                _find_repeated_spans(
                    oversized_df,
                    length,
                    max(1, choices // NARROWING_FACTOR),
                    max_bucket_segments,
                )
            )
        return materialize(_spans_by_string(occurrences, segment_spans), "repeats").rows


def _select_anchors(
    length: int, choices: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks.iter_blocks(batches, "content"):
        if parts := list(
            minimizers.cut(*arrays.from_binary(block["content"]), length, choices)
        ):
            row_idx, start, n_suffixes, anchor, hits = map(np.concatenate, zip(*parts))
            hits *= block["copies"].to_numpy()[row_idx]
            columns = [
                block["key"].take(row_idx),
                start,
                start + n_suffixes + length - 1,
                anchor,
                hits,
            ]
            yield pa.record_batch(columns, ["key", "start", "end", "anchor", "hits"])


def _filter_shared_anchors(anchors_df: DataFrame) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    anchor_counts = anchors_df.groupBy("anchor").agg(
        F.sum("hits").alias("hits"), lit(True).alias("is_shared")
    )
    salted_df = anchors_df.drop("hits").withColumn("place", xxhash64("key", "start"))
    return skew_aware_join(
        salted_df, anchor_counts.filter("hits > 1"), "anchor", "hits", "place"
    ).filter("is_shared")


def _extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks.iter_blocks(batches, "content"):
        candidates, row_idx = block["wanted"].flatten(), arrays.parent_indices(
            arrays.list_offsets(block["wanted"])
        )
        strings = block["content"].to_pylist()
        bounds = zip(
            row_idx.tolist(),
            *(candidates.field(name).to_numpy().tolist() for name in ("start", "end")),
        )
        content = pa.array(
            [strings[i][start:end] for i, start, end in bounds], pa.binary()
        )
        columns = {name: block[name].take(row_idx) for name in ("key", "copies")}
        columns |= {name: candidates.field(name) for name in ("start", "anchor")}
        yield pa.record_batch(columns | {"content": content})


def _sort_buckets(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of complete buckets and yield the repeated spans of each segment."""
    for block in blocks.iter_group_blocks(batches, "anchor", SEGMENTS_PER_SORT):
        content, offsets = arrays.from_binary(block["content"])
        n_suffixes = np.diff(offsets) - length + 1
        row_idx = np.repeat(np.arange(len(block)), n_suffixes)
        start = arrays.concat_ranges(0, n_suffixes)
        _, bucket_ids = np.unique(block["anchor"].to_numpy(), return_inverse=True)
        ranks = suffix_sorting.rank_suffixes(
            content, offsets[row_idx] + start, bucket_ids[row_idx], length
        )
        is_repeated = np.bincount(ranks, block["copies"].to_numpy()[row_idx])[ranks] > 1
        row_idx, start, end = _merge_spans(
            row_idx[is_repeated], start[is_repeated], start[is_repeated] + length
        )
        spans = _span_lists(row_idx, start, end, len(block))
        yield block.select(["key", "copies"]).append_column("spans", spans).take(
            np.unique(row_idx)
        )


def _spans_by_string(occurrences: DataFrame, segment_spans: DataFrame) -> DataFrame:
    """Join each segment's spans to all its occurrences and convert them to offsets in the source string."""
    salt = struct(col("start").alias("id"), xxhash64("key").alias("digest"))
    salted_df = occurrences.select(
        "key", "copies", "start", "segment", salt.alias("place")
    )
    joined_df = skew_aware_join(
        salted_df,
        segment_spans.toDF("segment", "weight", "spans"),
        "segment",
        "weight",
        "place",
    )
    spans = joined_df.select("key", "copies", "start", explode("spans").alias("span"))
    shifted_span = struct(
        *(
            (col("start") + col("span")[bound]).alias(bound)
            for bound in ("start", "end")
        )
    )
    return spans.groupBy("key", "copies").agg(collect_set(shifted_span).alias("spans"))


def _merge_spans(
    row_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row and return them in sorted order."""
    row_offset = row_idx * (end.max(initial=0) + 1)
    order = np.argsort(row_offset + start, kind="stable")
    row_idx = row_idx[order]
    row_offset = row_offset[order]
    start = start[order]
    end = end[order]
    prev_max_end = np.maximum.accumulate(np.append(-1, row_offset + end))[:-1]
    run_starts = np.flatnonzero(row_offset + start > prev_max_end)
    return row_idx[run_starts], start[run_starts], np.maximum.reduceat(end, run_starts)


def _span_lists(
    row_idx: np.ndarray, start: np.ndarray, end: np.ndarray, n_rows: int
) -> pa.ListArray:
    return arrays.to_lists(
        arrays.to_structs(start=start, end=end),
        np.searchsorted(row_idx, np.arange(n_rows + 1)),
    )


def _remove_spans(strings: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    content, offsets = arrays.from_binary(strings)
    bounds = (field.to_numpy() for field in spans.flatten().flatten())
    row_idx, start, end = _merge_spans(
        arrays.parent_indices(arrays.list_offsets(spans)), *bounds
    )
    merged_spans = _span_lists(row_idx, start, end, len(strings))
    run_boundaries = np.column_stack(
        [offsets[row_idx] + start, offsets[row_idx] + end]
    ).ravel()
    run_lengths = np.diff(run_boundaries, prepend=0, append=len(content))
    kept_bytes = content[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    cumulative_removed = arrays.lengths_to_offsets(end - start)[
        arrays.list_offsets(merged_spans)
    ]
    return arrays.to_structs(
        spans=merged_spans,
        kept=arrays.to_binary(kept_bytes, offsets - cumulative_removed),
    )
