"""Test weighted MinHash duplicate classes against all-pairs weighted Jaccard similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgerhound.llm import verification, weighted_minhash
from ledgerhound.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from ledgerhound.llm.weighted_minhash import SimilarityConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    prose,
    table,
    with_clashing_columns,
)
from tests.test_query_plans import get_query_plan


def reference_duplicate_classes(texts, threshold=0.8):
    def count_shingles(text):
        words = text.lower().encode().split()
        return Counter(
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        )

    texts = [text or "" for text in texts]
    counts = {text: count_shingles(text) for text in texts}
    doc_frequencies = Counter(
        shingle for shingles in counts.values() for shingle in shingles
    )
    idf = {
        shingle: 1 + math.log((1 + len(counts)) / (1 + frequency))
        for shingle, frequency in doc_frequencies.items()
    }
    classes = {text: {text} for text in counts}
    for weights in (idf, dict.fromkeys(idf, 1)):
        totals = {
            text: sum(
                count * weights[shingle] for shingle, count in counts[text].items()
            )
            for text in counts
        }
        for left, right in combinations(counts, 2):
            common = counts[left].keys() & counts[right].keys()
            overlap = sum(
                min(counts[left][shingle], counts[right][shingle]) * weights[shingle]
                for shingle in common
            )
            if overlap and overlap >= threshold * (
                totals[left] + totals[right] - overlap
            ):
                merged = classes[left] | classes[right]
                classes.update(dict.fromkeys(merged, merged))
    members = [
        [doc_id for doc_id, other in enumerate(texts) if other in classes[text]]
        for text in texts
    ]
    return [(ids[0], len(ids)) for ids in members]


def collect_duplicate_classes(docs, config=SimilarityConfig()):
    return [
        (row.class_id, row.class_size)
        for row in collect_sorted_by_id(near_duplicate_classes(docs, config))
    ]


@pytest.mark.parametrize("size", [6, 1500])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    hashes = np.arange(size, dtype=np.uint64)
    weights_a = rng.uniform(1, 20, size)
    weights_b = weights_a * rng.uniform(0.4, 1.8, size)
    match_rate = np.mean(
        np.equal(
            *(
                weighted_minhash.compute_signature(hashes, weights, 4000, 1)
                for weights in (weights_a, weights_b)
            )
        )
    )
    assert match_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.025,
    )


def test_groups_exact_duplicates_near_duplicates_and_edge_case_texts(spark):
    original = prose(1, 300)
    long_text = prose(2, 20_000)
    texts = [
        prose(3),
        replace_random_words(original, 2, 1),
        original,
        original,
        original.upper(),
        replace_random_words(original, 40, 2),
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 50, 3),
        long_text[: len(long_text) // 2],
        "two words",
        "Two  words",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_duplicate_classes(with_clashing_columns(documents(spark, texts)))
    assert actual == reference_duplicate_classes(texts)
    assert [class_id for class_id, _ in actual[:11]] == [
        0,
        1,
        1,
        1,
        1,
        5,
        6,
        6,
        8,
        9,
        9,
    ]


def test_finds_all_matches_in_buckets_spanning_many_tiles_and_classes(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(verification, "TILE_BYTES", 40_000)
    monkeypatch.setattr(weighted_minhash, "SHARD_BYTES", 5_000)
    texts = []
    for group in range(12):
        texts.append(replace_random_words(prose(1, 200), 3, group))
        for step in range(group % 6):
            texts.append(
                replace_random_words(texts[-1], 1 + step % 3, 100 * group + step)
            )
    expected = reference_duplicate_classes(texts)
    assert 12 <= len(set(expected)) < len(texts) - 12
    assert (
        collect_duplicate_classes(
            documents(spark, texts), SimilarityConfig(bands=8, band_rows=1)
        )
        == expected
    )


@pytest.mark.parametrize("copies", [2, 300])
def test_groups_near_duplicates_regardless_of_class_size(spark, copies):
    original = prose(1, 300)
    texts = [
        original,
        *(replace_random_words(original, 5, seed) for seed in range(copies)),
        prose(2, 300),
    ]
    assert collect_duplicate_classes(documents(spark, texts)) == [(0, copies + 1)] * (
        copies + 1
    ) + [(copies + 1, 1)]


def test_groups_texts_differing_only_in_frequent_boilerplate(spark):
    footers = [prose(1, 30), prose(2, 30)]
    texts = [f"{prose(3, 200)} {footer}" for footer in footers]
    texts += [f"{prose(seed, 60)} {footers[seed % 2]}" for seed in range(4, 64)]
    assert collect_duplicate_classes(documents(spark, texts)) == [(0, 2)] * 2 + [
        (doc_id, 1) for doc_id in range(2, len(texts))
    ]


def test_keeps_exactly_one_row_per_class(spark):
    text_a, text_b = prose(1, 300), prose(2, 300)
    rows = [
        (None, text_a),
        (7, text_a),
        (5, replace_random_words(text_a, 1, 1)),
        (8, text_b),
        (8, text_b),
    ]
    rows += [(9, None), (10, ""), (None, prose(3))]
    docs = with_clashing_columns(table(spark, "documents", rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [tuple(row[:2]) for row in collect_sorted_by_id(deduped_df)] == [
        rows[7],
        rows[2],
        rows[3],
        rows[5],
    ]


def test_handles_empty_input(spark):
    assert collect_duplicate_classes(documents(spark, [])) == []


def test_text_column_is_not_shuffled_when_only_ids_are_selected(
    spark, as_if_large, tmp_path
):
    documents(spark, [prose(1), prose(1)]).write.parquet(str(tmp_path / "documents"))
    classes_df = near_duplicate_classes(
        spark.read.parquet(str(tmp_path / "documents"))
    ).select("doc_id", "class_id")
    plan = get_query_plan(classes_df)
    assert "_given_doc_id" in plan and "_given_text" not in plan
