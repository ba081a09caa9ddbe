"""Round-trip test for subword tokenization of synthetic words."""

from itertools import pairwise

import pyarrow as pa

from ledgerhound.llm import texts, word_pieces
from tests.llm.corpora import EDGE_CASE_TEXTS, VOCABULARY, table


def test_word_pieces_round_trip_and_have_nonzero_counts(spark):
    word_counts_df = table(
        spark, "word string, count long", [("kalomi", 5), ("tura", 1), ("est", 9)]
    )
    keys, token_counts = word_pieces.select_pieces(
        word_counts_df, whole_words=pa.array(["est"])
    )
    piece_by_token = {
        token: key.to_bytes(4, "big")[: key & 3]
        for token, key in zip(word_pieces.TOKEN_OF_RANK, keys.tolist())
    }
    words = texts.split_words(
        pa.array(["kalomi kan est", *EDGE_CASE_TEXTS, *VOCABULARY])
    ).distinct
    tokens, offsets = word_pieces.split(words, keys)
    actual = [
        [piece_by_token[token] for token in tokens[start:end]]
        for start, end in pairwise(offsets)
    ]
    assert actual[:3] == [
        [b"kal", b"omi", b" "],
        [b"ka", b"n", b" "],
        [b"e", b"s", b"t", b" "],
    ]
    assert [b"".join(pieces).decode() for pieces in actual] == [
        f"{word} " for word in words.to_pylist()
    ]
    assert token_counts[tokens].all()
