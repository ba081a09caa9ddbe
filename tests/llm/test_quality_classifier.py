"""Test the quality classifier's accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerhound.llm import quality_classifier, random_indexing, texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    table,
    with_clashing_columns,
)


def made_up_document(number: int) -> tuple[str, int]:
    """Return synthetic prose and its quality label. Every fourth document is corrupted in one of three ways."""
    words = prose(number, 30 + number % 90).split()
    if number % 4:
        return " ".join(words), 1
    corrupted = [
        [f"{word}@@" for word in words],
        [word.upper() for word in words],
        words[:1] * len(words),
    ]
    return " ".join(corrupted[number % 3]), 0


@pytest.fixture(scope="module")
def model(spark):
    corpus, quality = zip(*map(made_up_document, range(400)))
    labels = [*enumerate(quality), (0, 0), (1, None), (2, 7), (None, 0), (9999, 0)]
    return quality_classifier.train(
        documents(spark, [*corpus, *EDGE_CASE_TEXTS]),
        table(spark, "labels", labels),
        300,
    )


def test_classifies_held_out_documents_accurately(spark, model):
    corpus, quality = zip(*map(made_up_document, range(1000, 1200)))
    scored = collect_sorted_by_id(
        quality_classifier.classify(documents(spark, corpus), model)
    )
    assert (
        np.mean([row.predicted == label for row, label in zip(scored, quality)]) >= 0.98
    )


def test_scores_long_text_without_truncation(model):
    clean_text = prose(1, 20_000)
    clean_score, corrupted_score = model.probabilities(
        pa.array([clean_text, f"{clean_text} {prose(2, 200_000).upper()}"])
    )
    assert corrupted_score < 0.3 < 0.7 < clean_score


def test_edge_case_row_scores_depend_only_on_text(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1), "de", "books"),
        (50, prose(1)),
        (50, prose(1)),
    ]
    scored = collect_sorted_by_id(
        quality_classifier.classify(
            with_clashing_columns(table(spark, "documents", rows)), model
        )
    )
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert (
        scored[0].score == scored[-1].score == scored[-2].score
        and scored[1].score == scored[2].score
    )


@pytest.mark.parametrize(("labels", "score"), [([], 1), ([(0, 0), (1, 0)], 0)])
def test_empty_or_single_class_labels_yield_constant_score(spark, labels, score):
    docs = documents(spark, [prose(1), None])
    constant_model = quality_classifier.train(docs, table(spark, "labels", labels))
    assert [
        row.score for row in quality_classifier.classify(docs, constant_model).collect()
    ] == [score, score]


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert quality_classifier.classify(
        docs, quality_classifier.train(docs, table(spark, "labels", [(1, 1)]))
    ).isEmpty()


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        ["a cat sleeps", "a dog sleeps", "we pay taxes", "we owe taxes", prose(1)],
    )
    vectors = random_indexing.learn_word_vectors(docs)
    cat, dog, pay = vectors[
        texts.hashes(pa.array(["cat", "dog", "pay"])) % random_indexing.WORD_ROWS
    ]
    assert cat @ dog == pytest.approx(1) and cat @ pay < 0.7
    assert np.array_equal(vectors, random_indexing.learn_word_vectors(docs.coalesce(1)))


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert quality_classifier.fit_temperature(3 * logits, targets) == pytest.approx(
        3, rel=0.08
    )
