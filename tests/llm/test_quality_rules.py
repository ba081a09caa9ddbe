"""Test quality rules against pure-Python counts, exact quantiles and hand-computed filter results."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhound.llm import quality_rules, quantile_sketch
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    table,
    with_clashing_columns,
)

TEXTS = st.none() | st.lists(
    st.sampled_from([*"aé#< \n\t\r\x0b\x0c\x1c\u00a0😀", "a b c ", "\na b\n"])
).map("".join)


def reference_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
    }


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_counts_match_reference(texts):
    counts = quality_rules.count_block(
        pa.array(["sliced off", *texts], pa.string())[1:]
    )
    assert counts.to_pylist() == [reference_counts(text or "") for text in texts]


def test_merged_sketches_give_quantiles_within_one_percent(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 3000), np.zeros(500))
    values_df = table(
        spark,
        "batch long, value double",
        [(i % 7, value) for i, value in enumerate(values)],
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(values_df, ["batch"], "value"), []
    )
    assert_same_rows(merged_df, quantile_sketch.build_sketches(values_df, [], "value"))
    levels = {"low": 0.1, "middle": 0.5, "high": 0.99}
    count, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, [], levels
    ).first()
    assert count == 3500
    assert estimates == pytest.approx(
        np.quantile(values, list(levels.values()), method="inverted_cdf"), rel=0.0101
    )


def test_thresholds_adapt_to_language_and_source(spark, as_if_large):
    def make_hashtag_text(seed):
        return prose(seed).replace(" ", " #")

    def make_long_word_text(seed):
        return prose(seed).replace(" ", "ungskeit ")

    baselines = [
        (prose, "en", "web"),
        (make_hashtag_text, "en", None),
        (make_long_word_text, None, "web"),
    ]
    rows = [
        (100 + seed, make_text(seed), lang, source)
        for make_text, lang, source in baselines
        for seed in range(40)
    ]
    rows += [
        (1, make_hashtag_text(1), "en", "web"),
        (2, make_long_word_text(1), "en", "web"),
        (3, prose(1), None, "small source"),
    ]
    low_quality_texts = {
        4: prose(1, 200) + "\nagain" * 9,
        5: prose(1, 49),
        6: "a b " * 40,
    }
    rows += [(doc_id, text, "en", "web") for doc_id, text in low_quality_texts.items()]
    docs = with_clashing_columns(table(spark, "documents", rows))
    results = collect_sorted_by_id(quality_rules.apply_rules(docs))
    expected_failures = [
        ["symbols"],
        ["word_length"],
        ["word_length"],
        ["duplicate_lines"],
    ]
    assert [row.failed_rules for row in results[:4]] == expected_failures
    assert [row.doc_id for row in results if row.base_failed] == [5, 6]
    assert [row.kept for row in results] == [False] * 6 + [True] * 120
    assert_same_rows(quality_rules.filter_by_rules(docs), docs.filter("doc_id >= 100"))


def test_handles_edge_case_rows(spark):
    rows = [
        (None, prose(1, 200_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(2, 50)),
        (50, prose(2, 50)),
    ]
    results = collect_sorted_by_id(
        quality_rules.apply_rules(table(spark, "documents", rows))
    )
    assert [row.n_repeat_words for row in results] == [
        reference_counts(text or "")["n_repeat_words"] for _, text in rows
    ]
    assert [row.kept for row in results[1:]] == [False] * len(EDGE_CASE_TEXTS) + [
        True,
        True,
    ]


def test_handles_empty_input(spark):
    assert quality_rules.apply_rules(documents(spark, [])).collect() == []
