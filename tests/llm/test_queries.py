"""Test the predefined corpus queries on the sample tables."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from ledgerhound.llm import queries
from ledgerhound.llm.documents import read_table
from tests.comparing import assert_matches_sql
from tests.llm.corpora import collect_sorted_by_id
from tests.llm.test_line_dedup import collect_results, reference_line_dedup
from tests.llm.test_near_dedup import reference_duplicate_classes
from tests.llm.test_quality_rules import reference_counts
from tests.llm.test_substring_dedup import reference_substring_dedup


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return [
        row.text
        for row in collect_sorted_by_id(read_table(spark, small_dir, "documents"))
    ]


def collect_with_labels(spark, data_dir, query):
    return (
        query(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )


def test_predicts_quality_of_held_out_documents(spark, sample_dir):
    held_out = [
        row
        for row in collect_with_labels(spark, sample_dir, queries.quality_scores)
        if row.held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.95
        )


def test_rules_keep_high_quality_and_drop_low_quality_documents(spark, sample_dir):
    results = collect_with_labels(spark, sample_dir, queries.rule_verdicts)
    assert (
        np.mean([row.kept for row in results if row.quality and not row.base_failed])
        >= 0.95
    )
    assert (
        np.mean(
            [row.kept for row in results if not row.quality and not row.base_failed]
        )
        <= 0.05
    )


def test_rule_counts_match_reference(spark, small_dir, texts):
    actual = [
        tuple(row[1:6])
        for row in collect_sorted_by_id(queries.rule_verdicts(spark, small_dir))
    ]
    assert actual == [tuple(reference_counts(text).values())[:5] for text in texts]


def test_line_dedup_matches_reference(spark, small_dir, texts):
    assert collect_results(queries.deduplicate_lines(spark, small_dir)) == list(
        reference_line_dedup(texts, 3, 200)
    )


def test_nearest_vectors_match_reference_sql(spark, small_dir):
    nearest_df = queries.find_nearest_vectors(spark, small_dir)
    assert_matches_sql(
        nearest_df, small_dir, queries.NEAREST_VECTORS_SQL, ["embeddings"]
    )


def test_substring_dedup_matches_reference(spark, small_dir, texts):
    assert [
        tuple(row[1:])
        for row in collect_sorted_by_id(
            queries.summarize_substring_dedup(spark, small_dir)
        )
    ] == [
        (
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for size, spans, deduped_bytes in reference_substring_dedup(texts, 200)
    ]


def test_near_duplicate_classes_match_reference(spark, small_dir, texts):
    assert [
        tuple(row[1:])
        for row in collect_sorted_by_id(
            queries.find_near_duplicate_classes(spark, small_dir)
        )
    ] == reference_duplicate_classes(texts)


def test_mixture_domain_shares_match_configured_weights(spark, sample_dir):
    tokens_by_domain = Counter(
        dict(
            queries.build_source_mixture(spark, sample_dir)
            .groupBy("domain")
            .sum("n_tokens")
            .collect()
        )
    )
    shares = {
        domain: 10 * count / tokens_by_domain.total()
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(queries.RECIPE.domain_weights, rel=0.1)
