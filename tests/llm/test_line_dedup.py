"""Test winnowing-based line deduplication against a brute-force check of every run of lines."""

import random

import pytest

from ledgerhound.llm.line_dedup import delete_repeated_runs, fingerprints
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    table,
    with_clashing_columns,
)


def reference_line_dedup(texts, min_lines, min_bytes):
    seen = set()
    for text in texts:
        lines = text.split("\n") if text else []
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        deleted = set()
        for first in range(len(nonblank_indices)):
            for last in range(first, len(nonblank_indices)):
                run = tuple(
                    lines[i].strip(" \t\r") for i in nonblank_indices[first : last + 1]
                )
                if run in seen and (
                    len(run) >= min_lines or len("".join(run).encode()) >= min_bytes
                ):
                    deleted.update(
                        range(
                            nonblank_indices[first],
                            [*nonblank_indices, nonblank_indices[-1] + 1][last + 1],
                        )
                    )
                seen.add(run)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )
        yield deduped_text, len(lines), len(deleted)


def collect_results(deduped_df):
    return [
        (row.text, row.n_lines, row.n_deleted_lines)
        for row in collect_sorted_by_id(deduped_df)
    ]


@pytest.mark.parametrize(("min_lines", "min_bytes"), [(3, 200), (1, 200), (5, 12)])
def test_matches_reference_on_random_documents(
    spark, as_if_large, min_lines, min_bytes
):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "cc",
        "dé",
        "eeee",
        prose(1, 20),
        prose(2, 20),
        prose(3, 60),
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(14))) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    deduped_df = delete_repeated_runs(
        with_clashing_columns(documents(spark, texts)), min_lines, min_bytes
    )
    assert collect_results(deduped_df) == list(
        reference_line_dedup(texts, min_lines, min_bytes)
    )
    assert (
        tuple(deduped_df.select("key", "deleted", "lines").first()) == ("theirs",) * 3
    )


def test_null_ids_sort_first_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, "Title\na\nb\nc\nend"),
        (2, "Title\nx\ny\nz"),
        (2, "Title\nx\ny\nz"),
    ]
    deduped_rows = collect_sorted_by_id(
        delete_repeated_runs(table(spark, "documents", rows))
    )
    assert [row.text for row in deduped_rows] == [
        "a\nb\nc",
        "Title\nend",
        "Title\nx\ny\nz",
        "Title\nx\ny\nz",
    ]


def test_winnows_long_document_and_removes_duplicate_half(spark):
    half = "\n".join(f"line {i}" for i in range(20_000))
    docs = documents(spark, [f"{half}\n{half}"])
    assert fingerprints(docs, 3, 200).count() == pytest.approx(20_000, rel=0.05)
    assert collect_results(delete_repeated_runs(docs)) == [(half, 40_000, 20_000)]


def test_handles_empty_input(spark):
    assert delete_repeated_runs(documents(spark, [])).collect() == []
