"""Round-trip tests for chat formatting. All chat turns are synthetic."""

import hashlib
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerhound.llm import chat_audit, chat_format, chat_template
from ledgerhound.session import temporary_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, table, with_clashing_columns

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*chat_template.MARKERS, *"\\[<]/s>\n é", "INST]", "[\\"]),
    max_size=8,
).map("".join)
ROLES = st.sampled_from(list(chat_template.TURN_MARKERS)) | ADVERSARIAL_TEXTS


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return chat_format.load_tokenizer()


@pytest.fixture(scope="module")
def peer(tokenizer_dir):
    """Return a reference Hugging Face tokenizer that uses the same vocabulary and computes its own offsets."""
    pretrained = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    reference = Tokenizer(pretrained.model)
    reference.pre_tokenizer, reference.decoder = (
        pretrained.pre_tokenizer,
        pretrained.decoder,
    )
    reference.add_special_tokens(list(chat_template.MARKERS))
    return reference


def assert_same_encoding(tokenizer, reference_tokenizer, text):
    (ids, starts, ends), expected = tokenizer.encode(text), reference_tokenizer.encode(
        text, add_special_tokens=False
    )
    assert np.array_equal(ids, expected.ids)
    assert np.array_equal(np.column_stack([starts, ends]), expected.offsets)


def formatted(spark, tokenizer, rows, **kwargs):
    turns_df = with_clashing_columns(table(spark, "conversations", rows))
    result_df = chat_format.parse_formatted(
        chat_format.format_conversations(turns_df, tokenizer, **kwargs)
    )
    return {row.conv_id: row for row in result_df.collect()}


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(ROLES, ADVERSARIAL_TEXTS), max_size=4))
def test_template_round_trips_adversarial_texts_and_roles(turns):
    rendered, spans = chat_template.render(turns)
    assert chat_template.parse(rendered) == turns
    assert [
        (span.role, chat_template.unescape(rendered[span.start : span.end]))
        for span in spans
    ] == turns


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 4), min_size=1, max_size=12),
    st.lists(st.integers(0, 30), max_size=6).map(sorted),
)
def test_token_overlap_mask_matches_linear_scan(token_lengths, boundaries):
    ends = np.cumsum(token_lengths)
    spans = list(zip(boundaries[::2], boundaries[1::2]))
    expected = [
        any(max(start, low) < min(end, high) for low, high in spans)
        for start, end in zip(ends - token_lengths, ends)
    ]
    assert (
        chat_format.token_overlap_mask(ends - token_lengths, ends, spans).tolist()
        == expected
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*EDGE_CASE_TEXTS[2:-1], *" \n\t'sé7!\u2003𝄞", "'ll", "</s>", "[INST]"]
        ),
        min_size=1,
    )
)
def test_ids_and_offsets_match_reference_tokenizer(tokenizer, peer, fragments):
    assert_same_encoding(tokenizer, peer, "".join(fragments))


@pytest.mark.parametrize(
    ("character", "count"),
    [("\n", 1001), ("\n", 2002), ("\n", 1_100_001), ("x", 1_100_001)],
)
def test_encodes_long_single_character_run(tokenizer, peer, character, count):
    assert_same_encoding(tokenizer, peer, f"<s>{character * count}end")


def test_loss_mask_covers_exactly_the_assistant_text(spark, tokenizer, peer):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "<|endoftext|>",
        "ends in \\",
        "[",
        prose(1, 30_000),
    ]
    turns = [(role, text) for text in texts for role in ("user", "assistant")]
    [row] = formatted(
        spark, tokenizer, [(1, i, *turn) for i, turn in enumerate(turns)][::-1]
    ).values()
    assert [tuple(turn) for turn in row.turns] == [
        (role, text or "") for role, text in turns
    ]
    assert row.loss_text == "".join(text or "" for text in texts)
    assert peer.decode(row.token_ids, skip_special_tokens=False) == row.formatted
    loss_token_ids = [
        token_id for token_id, in_loss in zip(row.token_ids, row.loss_mask) if in_loss
    ]
    assert (
        chat_template.unescape(peer.decode(loss_token_ids, skip_special_tokens=False))
        == row.loss_text
    )
    assert not {
        peer.token_to_id(marker) for marker in (*chat_template.MARKERS, "<|endoftext|>")
    } & set(loss_token_ids)


def test_handles_nulls_ties_and_duplicate_rows(spark, tokenizer):
    rows = [
        (1, turn, "user", text)
        for turn, text in [(None, "last"), (0, "b"), (0, "a"), (0, "a")]
    ]
    rows += [(1, -1, None, None), (None, 0, "tool", "42"), (None, 1, "assistant", "")]
    actual = formatted(spark, tokenizer, rows, learn_to_stop=True)
    assert [tuple(turn) for turn in actual[1].turns] == [
        ("", ""),
        *(("user", text) for text in ("a", "a", "b", "last")),
    ]
    assert actual[None].formatted == "<s>[ROLE]tool[SAYS]42[/ROLE][REPLY]</s>"
    assert (actual[1].loss_text, actual[None].loss_text) == ("", "</s>")


def long_turns(seed):
    """Build ordered turns with index gaps, ties, duplicates, null indices and one turn over the part size limit."""
    turns = [
        (7 * i - 50, ("user", "assistant")[i % 2], prose(seed + i, 20))
        for i in range(200)
    ]
    turns += [
        (5000, "assistant", prose(seed, 2000)),
        *[(5001, "assistant", "</s>\\")] * 200,
    ]
    return turns + [
        (None, "tool", "the same long start of every text " + text)
        for text in sorted(EDGE_CASE_TEXTS[1:])
    ]


@pytest.fixture(scope="module")
def conversations():
    return {
        1: long_turns(1),
        None: long_turns(1000),
        2: [(0, "user", "Hi"), (1, "assistant", "Hello")],
    }


@pytest.fixture(scope="module")
def in_parts(spark, tokenizer, conversations, large_table_paths):
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = with_clashing_columns(table(spark, "conversations", rows))
    with large_table_paths(), temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parts_df = chat_format.format_conversations(
            turns_df, tokenizer, part_bytes=2000
        )
        return spark.createDataFrame(parts_df.toArrow())


def test_concatenated_parts_match_full_conversation_encoding(
    peer, conversations, in_parts
):
    rows = sorted(in_parts.collect(), key=lambda row: row.part)
    for conv_id, turns in conversations.items():
        parts = [row for row in rows if row.conv_id == conv_id]
        rendered, spans = chat_template.render(turn[1:] for turn in turns)
        expected = peer.encode(rendered, add_special_tokens=False)
        loss_offsets = {
            i
            for span in spans
            if span.role == "assistant"
            for i in range(span.start, span.end)
        }
        assert "".join(part.formatted for part in parts) == rendered
        assert list(chain(*(part.token_ids for part in parts))) == expected.ids
        assert list(chain(*(part.loss_mask for part in parts))) == [
            start in loss_offsets for start, _ in expected.offsets
        ]
        assert {part.is_whole for part in parts} == {conv_id == 2}


def test_parts_stay_under_size_limit_excluding_last_turn(in_parts):
    for part in in_parts.collect():
        assert (
            sum(
                len(turn.text.encode())
                for turn in chat_template.parse(part.formatted)[:-1]
            )
            < 2000
        )


def test_digests_cover_all_parts_of_a_conversation(conversations, in_parts):
    expected = set()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        rendered, _ = chat_template.render(turn[1:] for turn in turns)
        expected.add(
            (
                conv_id,
                len(turns),
                turns_digest,
                len(loss_text),
                loss_digest,
                len(rendered),
            )
        )
    actual = [tuple(row[:6]) for row in chat_audit.compute_digests(in_parts).collect()]
    assert len(actual) == len(expected) and set(actual) == expected


def test_handles_empty_input(spark, tokenizer):
    empty_df = chat_format.format_conversations(
        table(spark, "conversations", []), tokenizer
    )
    assert (
        chat_format.parse_formatted(empty_df).collect()
        == chat_audit.compute_digests(empty_df).collect()
        == []
    )
