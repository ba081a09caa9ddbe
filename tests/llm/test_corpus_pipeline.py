"""End-to-end pipeline tests on a small corpus with injected defects and edge-case rows."""

import corpus_pipeline
from ledgerhound.llm import mixing, piece_encoding, queries
from tests.llm.corpora import (
    collect_sorted_by_id,
    replace_random_words,
    prose,
    table,
    with_clashing_columns,
)


def write_corpus(spark, data_dir, rows, labels):
    with_clashing_columns(table(spark, "documents", rows)).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "labels", labels).coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_encoded_output_reflects_every_stage(
    spark, tokenizer_dir, tmp_path, monkeypatch
):
    clean = {
        doc_id: f"{prose(doc_id, 300)}\n{prose(doc_id + 1000)}" for doc_id in range(40)
    } | {40: prose(40, 30_000)}
    # Deliberately corrupted text that the classifier should reject.
    corrupted = {
        doc_id: prose(doc_id, 300).upper().replace(" ", "@@ ")
        for doc_id in range(100, 130)
    }
    duplicates = {
        200: clean[1],
        201: replace_random_words(prose(2, 300), 1, 1),
        202: replace_random_words(prose(2, 300), 1, 2),
    }
    duplicates[203] = f"{prose(203)}\n{prose(1003)}"
    rows = [
        *clean.items(),
        *corrupted.items(),
        *duplicates.items(),
        (5, clean[5]),
        (None, prose(204)),
        (205, None),
        (206, ""),
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *corrupted]]
    monkeypatch.setattr(queries, "RECIPE", mixing.MixtureConfig(corpus_share=2))

    encoded_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, labels))
    decoded = collect_sorted_by_id(
        piece_encoding.decode(encoded_df, piece_encoding.load_vocabulary())
    )
    retained_rows = [
        (None, prose(204)),
        *clean.items(),
        (201, duplicates[201]),
        (203, prose(203)),
    ]
    assert [(row.doc_id, row.text) for row in decoded] == [
        row for row in retained_rows for _ in range(2)
    ]


def test_every_stage_handles_empty_input(spark, tokenizer_dir, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [], [])
    docs = table(spark, "documents", [])
    results = [
        stage(spark, with_clashing_columns(docs), data_dir)
        for _, stage in corpus_pipeline.STAGES
    ]
    assert [result.count() for result in results] == [0] * 5
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
