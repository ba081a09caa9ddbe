"""Test suffix sorting and substring deduplication against brute-force reference implementations."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhound.llm import arrays, minimizers
from ledgerhound.llm.substring_dedup import remove_repeated_substrings
from ledgerhound.llm.suffix_sorting import rank_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    prose,
    table,
    with_clashing_columns,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abc" * 9, b"a" * 40]), max_size=30
).map(b"".join)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(REPETITIVE_BYTES, st.integers(1, 60), st.integers(1, 20), st.integers(1, 3))
def test_suffix_ranks_match_naive_sort(content, depth, shallow_depth, num_buckets):
    content += b"a" * depth
    starts = np.arange(len(content) - depth + 1)
    keys = [(start % num_buckets, content[start : start + depth]) for start in starts]
    ranks = rank_suffixes(
        np.frombuffer(content, np.uint8),
        starts,
        starts % num_buckets,
        depth,
        shallow_depth,
    )
    sorted_keys = sorted(keys)
    assert ranks.tolist() == [sorted_keys.index(key) for key in keys]


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=4),
    st.integers(1, 40),
    st.integers(1, 40),
)
def test_segments_cover_each_suffix_once_and_equal_windows_share_anchor(
    strings, length, choices
):
    content = np.frombuffer(b"".join(strings), np.uint8)
    offsets = arrays.lengths_to_offsets([len(string) for string in strings])
    seen, anchors = [], {}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(minimizers, "SUFFIXES_AT_ONCE", 50)
        for segments in minimizers.cut(content, offsets, length, min(choices, length)):
            for string_idx, segment_start, num_suffixes, anchor, hits in zip(*segments):
                windows = [
                    strings[string_idx][start : start + length]
                    for start in range(segment_start, segment_start + num_suffixes)
                ]
                seen += [
                    (string_idx, start)
                    for start in range(segment_start, segment_start + num_suffixes)
                ]
                assert all(
                    anchors.setdefault(window, anchor) == anchor for window in windows
                )
                assert hits > 1 or len(set(windows)) == len(windows)
    assert seen == [
        (string_idx, start)
        for string_idx, string in enumerate(strings)
        for start in range(len(string) - length + 1)
    ]


def reference_substring_dedup(texts, length):
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        encoded[start : start + length]
        for encoded in contents
        for start in range(len(encoded) - length + 1)
    )
    for content in contents:
        duplicate_mask = np.zeros(len(content), bool)
        for start in range(len(content) - length + 1):
            duplicate_mask[start : start + length] |= (
                counts[content[start : start + length]] > 1
            )
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(content)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes()
        yield len(content), [(run[0], run[-1] + 1) for run in runs], kept_bytes


def collect_results(deduped_df):
    return [
        (row.n_bytes, [tuple(span) for span in row.removed_spans], row.kept_bytes)
        for row in collect_sorted_by_id(deduped_df)
    ]


def test_removes_duplicate_documents_shared_passages_and_periodic_text(spark):
    original = prose(1, 400)
    passage = prose(2, 60)
    digits = "".join(random.Random(1).choices("0123456789", k=399))
    texts = [
        original,
        original,
        replace_random_words(original, 4, 1),
        prose(3, 30_000),
        *EDGE_CASE_TEXTS,
        "ab" * 101,
        "cd" * 100 + "c",
    ]
    texts += [f"{prose(seed)} {passage} {prose(-seed * 7)}" for seed in (4, 5)] + [
        f"{prose(6)} and {prose(6)}"
    ]
    texts += [
        f"{delimiter}{digits[:200]}{delimiter}{digits[200:]}{delimiter}"
        for delimiter in "PQ"
    ]
    texts += [
        prose(7) + "é",
        prose(7) + "è",
        prose(8)[:150],
        prose(8)[150:300],
        prose(8),
    ]
    deduped_df = remove_repeated_substrings(
        with_clashing_columns(documents(spark, texts))
    )
    assert collect_results(deduped_df) == list(reference_substring_dedup(texts, 200))
    assert (
        tuple(deduped_df.select("key", "spans", "result", "document").first())
        == ("theirs",) * 4
    )


def test_splitting_oversized_bucket_finds_all_duplicates(spark, as_if_large):
    passage = prose(1, 50)
    texts = [
        f"{prose(seed % 37, 20)} {passage[seed % 5 * 30 :]} {prose(100 + seed % 23, 20)}"
        for seed in range(60)
    ]
    texts += ["la " * size + str(size) for size in range(60, 200, 7)]
    deduped_df = remove_repeated_substrings(
        documents(spark, texts), max_bucket_segments=2
    )
    assert collect_results(deduped_df) == list(reference_substring_dedup(texts, 200))


def test_null_and_duplicate_ids_do_not_affect_results(spark):
    rows = [
        (None, prose(1)),
        (1, prose(1) + " more"),
        (2, prose(2)),
        (2, prose(2)),
        (2, prose(3)),
    ]
    deduped_df = remove_repeated_substrings(
        table(spark, "documents", rows), min_bytes=30
    )
    assert sorted(collect_results(deduped_df)) == sorted(
        reference_substring_dedup([text for _, text in rows], 30)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
