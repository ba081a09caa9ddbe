"""Test the window network's gradients against numerical derivatives and its scores on held-out text."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ledgerhound.llm import descent, pseudo_likelihood, window_network
from ledgerhound.llm.window_network import LAYER_SHAPES, NUM_TOKENS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    collect_sorted_by_id,
    documents,
    table,
    with_clashing_columns,
)


def phrases(seed: int, count: int = 40) -> str:
    """Generate text from twenty fixed three-word phrases, so that words are predictable from their context."""
    return " ".join(
        " ".join(VOCABULARY[3 * i : 3 * i + 3])
        for i in random.Random(seed).choices(range(20), k=count)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [*map(phrases, range(600)), *EDGE_CASE_TEXTS]).repartition(
        3, "doc_id"
    )
    return pseudo_likelihood.train(docs, batch_words=64)


@pytest.fixture
def random_network():
    rng = np.random.default_rng(1)
    return rng.normal(
        0, 0.3, descent.weight_count(LAYER_SHAPES)
    ), window_network.compute_prior(rng.integers(1, 99, NUM_TOKENS))


def test_token_probabilities_sum_to_one_for_fixed_context(random_network):
    weights, prior = random_network
    tokens = np.array([[5, 6, masked, 7, 8] for masked in range(NUM_TOKENS)]).ravel()
    positions = 5 * np.arange(NUM_TOKENS) + 2
    log_probs = window_network.log_probabilities(
        descent.named_views(weights, LAYER_SHAPES), prior, tokens, positions
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_numerical_derivatives(random_network):
    (weights, prior), rng = random_network, np.random.default_rng(2)
    batch = (prior, rng.integers(0, NUM_TOKENS, 704), np.arange(2, 702))
    gradient = window_network.gradient(
        descent.named_views(weights, LAYER_SHAPES), *batch
    )
    for name, shape in LAYER_SHAPES.items():
        step = np.zeros_like(weights)
        getattr(descent.named_views(step, LAYER_SHAPES), name)[:] = rng.normal(
            0, 1e-6, shape
        )
        before, after = (
            descent.named_views(perturbed, LAYER_SHAPES)
            for perturbed in (weights - step, weights + step)
        )
        loss_delta = window_network.log_probabilities(
            before, *batch
        ) - window_network.log_probabilities(after, *batch)
        assert loss_delta.sum() == pytest.approx(2 * gradient @ step, rel=1e-4)


def test_large_batch_gradient_equals_sum_of_chunks_with_bounded_memory(random_network):
    (weights, prior), batch_size = random_network, 100_000
    layers = descent.named_views(weights, LAYER_SHAPES)
    positions = np.arange(2, batch_size + 2)
    tokens = np.random.default_rng(3).integers(0, NUM_TOKENS, batch_size + 4, np.uint16)
    tracemalloc.start()
    batch_gradient = window_network.gradient(layers, prior, tokens, positions)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    chunk_gradients = [
        window_network.gradient(layers, prior, tokens, chunk)
        for chunk in np.array_split(positions, 7)
    ]
    np.testing.assert_allclose(batch_gradient, sum(chunk_gradients), atol=1e-8)
    assert peak_bytes < 64 * batch_size


def test_perplexity_increases_from_held_out_to_shuffled_to_gibberish_text(spark, model):
    words = phrases(1000).split()
    texts = [
        words,
        random.Random(1).sample(words, len(words)),
        [f"{word}qz" for word in words],
    ]
    scored = collect_sorted_by_id(
        pseudo_likelihood.score(documents(spark, map(" ".join, texts)), model)
    )
    held_out_ppl, shuffled_ppl, gibberish_ppl = (
        math.exp(row.loss_per_token) for row in scored
    )
    # Without right context, a phrase's first word is one of twenty, giving a per-word perplexity of 20 ** (1 / 3).
    assert held_out_ppl < 1.5 < 20 ** (1 / 3) and 60 < shuffled_ppl < gibberish_ppl


def test_seen_out_of_vocabulary_word_scores_higher_than_unseen_anagram(spark):
    words = [f"ka{i:04}lo" for i in range(NUM_TOKENS)]
    trained_model = pseudo_likelihood.train(
        documents(spark, [" ".join(words)] * 2), epochs=0
    )
    assert words[-1] not in trained_model.words.to_pylist()
    seen_score, unseen_score = (
        trained_model.score_block(pa.array([words[-1], words[-1][::-1]]))
        .field("total")
        .to_pylist()
    )
    assert (
        seen_score == pytest.approx(math.log(1 / len(words)), abs=0.05)
        and unseen_score < seen_score - 10
    )


def test_preserves_rare_word_counts_among_millions_of_duplicate_words(spark):
    words = [f"ka{i:04}lo" for i in range(NUM_TOKENS)]
    trained_model = pseudo_likelihood.train(
        documents(spark, [" ".join(words)] * 2 + ["mi " * 10_000] * 300), epochs=0
    )
    assert words[-1] not in trained_model.words.to_pylist()
    scored = collect_sorted_by_id(
        pseudo_likelihood.score(
            documents(spark, [words[-1][::-1], *words]).repartition(3), trained_model
        )
    )
    unseen_score, *seen_scores = (row.pseudo_log_likelihood for row in scored)
    assert seen_scores == pytest.approx(
        [math.log(2 / (2 * NUM_TOKENS + 3_000_000))] * NUM_TOKENS, abs=0.01
    )
    assert unseen_score < min(seen_scores) - 10


def test_out_of_vocabulary_words_serve_as_both_targets_and_context(spark):
    frequent_text = " ".join(f"ka{i:04}lo" for i in range(NUM_TOKENS))
    bigrams = ["turavi estora", "milone ulanka", "vianor rasomi", "oresta nekatu"]
    bigram_texts = [
        " ".join(random.Random(seed).sample(bigrams, len(bigrams)))
        for seed in range(200)
    ]
    docs = documents(
        spark, [f"{frequent_text} {text}" for text in bigram_texts] + [frequent_text]
    ).coalesce(1)
    trained_model = pseudo_likelihood.train(docs, epochs=2, batch_words=256)
    assert not set(" ".join(bigrams).split()) & set(trained_model.words.to_pylist())
    texts = [
        "turavi estora milone ulanka vianor rasomi",
        "turavi ulanka milone estora vianor rasomi",
    ]
    original, swapped = collect_sorted_by_id(
        pseudo_likelihood.score(documents(spark, texts), trained_model)
    )
    assert original.pseudo_log_likelihood > swapped.pseudo_log_likelihood + 2


def test_preserves_rows_and_columns_for_null_or_blank_text(spark, model):
    scored = collect_sorted_by_id(
        pseudo_likelihood.score(
            with_clashing_columns(documents(spark, [None, "", " "])), model
        )
    )
    actual = [
        (row.text, row["with.dot"], row.n_tokens, row.pseudo_log_likelihood)
        for row in scored
    ]
    assert actual == [(text, "theirs", 0, 0) for text in (None, "", " ")]


def test_batch_scores_match_individual_scores_for_edge_case_rows(spark, model):
    rows = [
        (None, phrases(1, 70_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (50, phrases(2)),
        (50, phrases(2)),
    ]
    scored = collect_sorted_by_id(
        pseudo_likelihood.score(
            with_clashing_columns(table(spark, "documents", rows)).coalesce(1), model
        )
    )
    for row, (_, text) in zip(scored, rows, strict=True):
        assert row.n_tokens == len((text or "").encode().split())
        expected = model.score_block(pa.array([text], pa.string()))[0]["total"].as_py()
        assert row.pseudo_log_likelihood == pytest.approx(expected, rel=1e-4)
        assert row.loss_per_token == (
            pytest.approx(-expected / row.n_tokens, rel=1e-4) if row.n_tokens else None
        )


def test_model_trained_on_empty_input_can_score(spark):
    untrained_model = pseudo_likelihood.train(documents(spark, []))
    assert (
        pseudo_likelihood.score(documents(spark, []), untrained_model).collect() == []
    )
    assert untrained_model.score_block(pa.array(["ab"]))[0][
        "total"
    ].as_py() == pytest.approx(math.log(1 / 128 / 256**3))
