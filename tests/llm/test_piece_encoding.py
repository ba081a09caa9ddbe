"""Test BPE merge dropout against SentencePiece, a naive reference encoder and exact round trips."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhound.llm import merge_dropout, piece_encoding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    table,
    with_clashing_columns,
)

PARTS = [
    "the",
    " ",
    "   ",
    "tion",
    "a" * 70,
    "ab" * 40,
    "\n",
    "é",
    "確認",
    "😀",
    "\U0001d11e",
    "<s>",
    "<0x41>",
    "==",
    "1",
]
TEXTS = st.lists(
    st.sampled_from(PARTS)
    | st.text(st.characters(codec="utf-8", exclude_characters="▁"), max_size=3)
)
BLOCKS = st.lists(TEXTS.map("".join), min_size=1, max_size=4)


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return sentencepiece.SentencePieceProcessor(
        f"{tokenizer_dir}/{piece_encoding.DEFAULT_MODEL}"
    )


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return piece_encoding.load_vocabulary()


def encoded(vocabulary, texts, dropout, key=-5):
    return merge_dropout.encode(
        vocabulary, pa.array(texts, pa.string()), np.full(len(texts), key), dropout
    )


def reference_bpe_encode(model, vocabulary, text, dropout, key=-5):
    """Repeatedly merge the highest-scoring pair that is not dropped, rescanning the full text after each merge."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    while True:
        candidates = []
        for i, ((position, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            if merged_id := model.piece_to_id(left + right):
                pair = vocabulary.find(
                    np.array([model.piece_to_id(left)]),
                    np.array([model.piece_to_id(right)]),
                )
                if not merge_dropout.is_dropped(
                    np.array([key + position]).view(np.uint64), pair, dropout
                ):
                    candidates.append((-model.get_score(merged_id), i))
        if not candidates:
            return [piece for _, piece in symbols]
        _, i = min(candidates)
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(BLOCKS)
def test_ids_match_sentencepiece_without_dropout(model, vocabulary, texts):
    assert encoded(vocabulary, texts, 0).to_pylist() == [
        model.encode(text) for text in texts
    ]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(BLOCKS, st.sampled_from([0.1, 0.5, 1]))
def test_round_trip_is_lossless_at_any_dropout_rate(model, vocabulary, texts, dropout):
    texts = [*texts, "a▁b ▁"]
    ids = encoded(vocabulary, texts, dropout)
    assert merge_dropout.decode(vocabulary, ids).to_pylist() == texts
    assert [model.decode(sequence) for sequence in ids.to_pylist()] == texts


@pytest.mark.parametrize("dropout", [0.1, 0.4])
def test_dropout_matches_reference_encoder(model, vocabulary, dropout):
    texts = [
        prose(1, 25),
        "  the   international  ",
        "a" * 64,
        "theorem" * 12,
        "",
        "=" * 90,
    ]
    pieces = [
        model.id_to_piece(ids)
        for ids in encoded(vocabulary, texts, dropout).to_pylist()
    ]
    assert pieces == [
        reference_bpe_encode(model, vocabulary, text, dropout) for text in texts
    ]


def test_segmentations_vary_with_seed_and_id_but_not_with_partitioning(
    spark, vocabulary
):
    docs = documents(spark, [prose(1)] * 3)

    def collect_token_ids(df, **kwargs):
        return [
            tuple(row.token_ids)
            for row in collect_sorted_by_id(
                piece_encoding.encode(df, vocabulary, **kwargs)
            )
        ]

    baseline = collect_token_ids(docs)
    assert baseline == collect_token_ids(docs.coalesce(1))
    assert len({*baseline, *collect_token_ids(docs, seed=1)}) == 6
    assert (
        len(collect_token_ids(docs, dropout=0)[0])
        < len(baseline[0])
        < len(collect_token_ids(docs, dropout=0.6)[0])
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 200_000)]),
        (None, prose(2)),
        (50, prose(3)),
        (50, prose(3)),
    ]
    encoded_df = piece_encoding.encode(
        with_clashing_columns(table(spark, "documents", rows)), vocabulary
    )
    decoded = collect_sorted_by_id(
        piece_encoding.decode(encoded_df.withColumnRenamed("text", "given"), vocabulary)
    )
    assert len(decoded) == len(rows) and decoded[-1] == decoded[-2]
    for row in decoded:
        assert (
            row.is_lossless
            and row.text == (row.given or "")
            and row.n_tokens == len(row.token_ids)
        )


def test_decode_handles_nulls_special_tokens_and_invalid_utf8(spark, model, vocabulary):
    sequences = [
        None,
        [],
        [model.bos_id(), *model.encode("hi"), None, model.eos_id()],
        [model.piece_to_id("<0xFF>")],
    ]
    decoded_df = piece_encoding.decode(
        table(spark, "doc_id long, token_ids array<int>", enumerate(sequences)),
        vocabulary,
    )
    assert [row.text for row in collect_sorted_by_id(decoded_df)] == [
        None,
        "",
        "hi",
        "\ufffd",
    ]


def test_handles_empty_input(spark, vocabulary):
    assert (
        piece_encoding.decode(
            piece_encoding.encode(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
