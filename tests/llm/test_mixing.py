"""Test source mixing against hand-computed budgets and a sequential, epoch-by-epoch reference sampler."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from ledgerhound.llm.documents import document_key
from ledgerhound.llm.mixing import MixtureConfig, budgets, sample_mixture
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, prose, table, with_clashing_columns

HIERARCHICAL_RECIPE = MixtureConfig(
    {"novels": "books"},
    default_domain="web",
    source_weights={"blogs": 3, "spam": 0},
    max_epochs=1,
)
LEAVES = {
    ("en", "blogs"): 30,
    ("en", "news"): 200,
    ("de", "news"): 300,
    ("en", "novels"): 5000,
    ("en", "spam"): 9000,
}


@pytest.mark.parametrize(
    ("total", "blogs", "news", "german", "novels"),
    [
        pytest.param(80, 15, 5, 20, 40, id="no shortage"),
        pytest.param(400, 30, 70, 100, 200, id="a sibling source makes up"),
        pytest.param(1000, 30, 200, 270, 500, id="then a sibling language"),
        pytest.param(2000, 30, 200, 300, 1470, id="then a sibling domain"),
        pytest.param(10**15, 30, 200, 300, 5000, id="everything runs dry"),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, total, blogs, news, german, novels
):
    docs = table(
        spark, "documents", [(1, "", *leaf, size) for leaf, size in LEAVES.items()]
    )
    actual = budgets(
        docs, replace(HIERARCHICAL_RECIPE, total_tokens=total), tokens=col("n_chars")
    ).collect()
    assert {(row.lang, row.source): row.budget for row in actual} == dict(
        zip(LEAVES, (blogs, news, german, novels))
    )


def test_samples_each_leaf_in_seeded_epoch_order_up_to_budget(spark, as_if_large):
    rng = random.Random(1)
    sources = ["hot"] * 30 + ["blogs", "blogs", "novels", "spam", None]
    languages = ["en", "de", None]
    rows = [
        (doc_id, "w " * rng.randrange(9), rng.choice(languages), rng.choice(sources))
        for doc_id in range(3000)
    ]
    docs = table(spark, "documents", rows)
    config = replace(HIERARCHICAL_RECIPE, max_epochs=3, corpus_share=0.3, seed=4)
    sort_keys = array(
        *(
            xxhash64(lit(4), lit(epoch).cast("long"), xxhash64(document_key()))
            for epoch in range(3)
        )
    )
    candidates = (
        docs.fillna("").filter("text != ''").withColumn("lots", sort_keys).collect()
    )
    expected = []
    leaves = budgets(docs, config).collect()
    for leaf in leaves:
        leaf_rows, cumulative_tokens = [
            row
            for row in candidates
            if (row.lang, row.source) == (leaf.lang, leaf.source)
        ], 0
        for epoch, _, row in sorted(
            (epoch, row.lots[epoch], row) for epoch in range(3) for row in leaf_rows
        ):
            if cumulative_tokens < leaf.budget:
                expected.append((row.doc_id, leaf.domain, epoch, len(row.text) // 2))
            cumulative_tokens += len(row.text) // 2

    assert sum(leaf.budget for leaf in leaves) == round(
        0.3 * sum(len(row.text) // 2 for row in candidates)
    )
    assert {epoch for _, _, epoch, _ in expected} == {0, 1, 2}
    mixture_df = sample_mixture(with_clashing_columns(docs.repartition(5)), config)
    assert_same_rows(
        mixture_df.select("doc_id", "domain", "epoch", "n_tokens"), expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, prose(1, 100_000)),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
    ]
    mixture_df = sample_mixture(table(spark, "documents", rows), MixtureConfig())
    assert_same_rows(
        mixture_df.select("doc_id", "epoch", "n_tokens"),
        [(None, 0, 100_000), (4, 0, 2), (4, 0, 2)],
    )


def test_handles_empty_input(spark):
    assert sample_mixture(documents(spark, []), HIERARCHICAL_RECIPE).collect() == []


@pytest.mark.parametrize(
    "wrong",
    [{"max_epochs": 0}, {"source_weights": {"a": -1}}, {"corpus_share": float("nan")}],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        MixtureConfig(**wrong)
