"""Test a small synthetic lexicon against hand-computed probabilities."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgerhound.llm import lexicon, texts
from tests.llm.corpora import table


def probabilities(spark, counts, words):
    counts_df = table(spark, "word string, count long", counts.items())
    word_lexicon = lexicon.build_lexicon(
        counts_df, col("count") > 1, tokens=pa.array(["ka"])
    )
    query_words = pa.array(words, pa.string())
    return np.exp(
        word_lexicon.log_probabilities(
            query_words, texts.compute_word_shapes(query_words)
        )
    ).tolist()


def test_scores_known_words_by_count_and_unknown_words_by_spelling(spark):
    counts = {"ka": 100, "lo": 5, "mi": 2, "tu": 1, "Ra": 7}
    # Short lowercase words total 5 + 2 + 1, plus 1 for smoothing; 2 of that goes to out-of-lexicon words.
    # Only "tu" and its end-of-word marker contribute to the byte counts.
    p_unseen_bytes = 2 / 259**3
    p_seen_bytes = 8 / 259**3
    expected = [
        (5 + 2 * p_unseen_bytes) / 9,
        (2 + 2 * p_unseen_bytes) / 9,
        2 * p_seen_bytes / 9,
        2 * p_unseen_bytes / 9,
    ]
    assert probabilities(spark, counts, ["lo", "mi", "tu", "vi"]) == pytest.approx(
        expected, rel=1e-9
    )


def test_scores_very_long_known_word_by_count(spark):
    assert probabilities(spark, {"x" * 100_000: 3}, ["x" * 100_000]) == pytest.approx(
        [3 / 4]
    )


def test_handles_empty_counts_and_empty_word_list(spark):
    assert probabilities(spark, {}, ["a"]) == pytest.approx([256**-2])
    assert probabilities(spark, {}, []) == []
