"""Format conversations as token sequences with a loss mask for supervised fine-tuning.

Each conversation is rendered in full and encoded once, so its tokens match what a model sees at
inference. The mask is derived from token offsets: a binary search finds the first and last token
of each turn that contributes to the loss.

A conversation too large for one task is split at turn boundaries. No token crosses a turn boundary,
so concatenating the parts gives exactly the text, tokens and mask of the full conversation.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)

from ledgerhound.llm import arrays, blocks, chat_template
from ledgerhound.llm.offset_tokenizer import SPLIT_PATTERN, OffsetTokenizer
from ledgerhound.operators.joins import size_aware_join
from ledgerhound.operators.ranking import with_cumulative_weight
from ledgerhound.sources.scratch import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
# Roughly 250,000 tokens. Their ids, offsets and mask use several times as much memory as the text.
PART_BYTES = 1 << 20
# Fixed size added to each turn's role and text, which bounds the number of empty turns in a part.
TURN_OVERHEAD_BYTES = 16
PART_COLUMNS = ("conv_id", "part", "is_whole")
PER_TOKEN_COLUMNS = ("token_ids", "token_starts", "token_ends", "loss_mask")
FORMATTED_SCHEMA = (
    "conv_id long, part long, is_whole boolean, formatted string, token_ids array<int>, token_starts array<int>,"
    " token_ends array<int>, loss_mask array<boolean>"
)


def load_tokenizer(
    path: str | None = None, split_pattern: str = SPLIT_PATTERN
) -> OffsetTokenizer:
    """Load a tokenizer from a local BPE ranks file, by default `$TOKENIZER_DIR/byte_bpe_50k.tiktoken`.

    The chat template markers are its only special tokens, so no token crosses a turn boundary.
    The lookup tables are serialized with the tasks, so executors don't need the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return OffsetTokenizer.from_file(path, chat_template.MARKERS, split_pattern)


def format_conversations(
    turns: DataFrame,
    tokenizer: OffsetTokenizer,
    learn_to_stop: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render and tokenize turns (`conv_id`, `turn`, `role`, `text`) into one row per `conv_id`.

    Each row has the `formatted` text and four per-token arrays: `token_ids`, `token_starts` and
    `token_ends` (in code points), and `loss_mask`. The mask covers exactly the assistant's texts,
    plus the closing marker of each if `learn_to_stop` is set.

    Conversations of up to `part_bytes` have `is_whole` set. Larger ones are split into rows of about
    that size, with `part` ascending from 0 and offsets relative to each part's text. A turn is never
    split, so like a document it must fit in a task's memory.

    Turns are ordered by `turn` with nulls last, then by role and text; duplicates are kept. A null role
    or text is treated as empty, and rows with a null id form one conversation. Other columns are ignored.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    blocks.configure_arrow_batch_size(turns.sparkSession)
    sorted_entries = sort_array(collect_list("entry"))
    grouped_df = (
        _split_into_parts(turns, part_bytes)
        .groupBy(*PART_COLUMNS)
        .agg(sorted_entries.alias("turns"))
    )
    parts_df = grouped_df.select(
        *PART_COLUMNS,
        col("turns.role").alias("roles"),
        col("turns.text").alias("texts")
    )
    return parts_df.mapInArrow(
        partial(_format_batches, tokenizer, learn_to_stop), FORMATTED_SCHEMA
    )


def _entry_bytes() -> Column:
    return octet_length("entry.role") + octet_length("entry.text") + TURN_OVERHEAD_BYTES


def _split_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn to a part, returning `PART_COLUMNS` and an `entry` struct that sorts in turn order."""
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    entry = struct(isnull("turn").alias("is_unnumbered"), "turn", role, text)
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = struct(col("conv_id").cast("long").alias("conv_id"))
    entries_df = turns.select(
        conversation_key.alias("conversation"), entry.alias("entry")
    )
    sizes_df = entries_df.groupBy("conversation").agg(
        F.sum(_entry_bytes()).alias("bytes")
    )
    oversized = materialize(
        sizes_df.filter(col("bytes") > part_bytes), "long_conversations"
    )
    joined_df = size_aware_join(
        entries_df, oversized, ["conversation"], spread_by=["entry"]
    )
    is_whole = isnull("bytes")
    offsets_df = joined_df.filter(is_whole).withColumn("bytes_before", lit(0))
    if oversized.count:
        offsets_df = offsets_df.unionByName(
            _with_byte_offsets(joined_df.filter(~is_whole))
        )
    part = call_function("div", "bytes_before", lit(part_bytes))
    return offsets_df.select(
        "conversation.conv_id", part.alias("part"), is_whole.alias("is_whole"), "entry"
    )


def _with_byte_offsets(entries_df: DataFrame) -> DataFrame:
    """Add `bytes_before`, the cumulative size of the conversation's earlier entries, using range partitioning."""
    # Range bounds are collected to the driver, so they use only a text prefix. The sort compares the full text.
    range_keys = [
        "entry.is_unnumbered",
        "entry.turn",
        "entry.role",
        substring("entry.text", 1, 32),
    ]
    sorted_df = entries_df.repartitionByRange(
        "conversation", *range_keys
    ).sortWithinPartitions("conversation", "entry")
    order_columns = {
        "block": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(order_columns), "long_turns").rows
    cumulative_df = with_cumulative_weight(
        indexed_df, list(order_columns), _entry_bytes(), within=["conversation"]
    )
    return cumulative_df.select(
        *entries_df.columns, col("weight_before").alias("bytes_before")
    )


def _format_batches(
    tokenizer: OffsetTokenizer, learn_to_stop: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = partial(_encode_part, tokenizer, learn_to_stop)
    for batch in batches:
        _, text_offsets = arrays.from_binary(batch["texts"].flatten())
        sizes = np.diff(text_offsets[arrays.list_offsets(batch["texts"])])
        for row_slice in arrays.slice_by_size(sizes, blocks.BLOCK_BYTES):
            parts, roles, texts = (
                batch[name][row_slice].to_pylist()
                for name in ("part", "roles", "texts")
            )
            formatted, *per_token = zip(*map(encode, parts, map(zip, roles, texts)))
            offsets = arrays.lengths_to_offsets([len(ids) for ids in per_token[0]])
            list_arrays = [
                arrays.to_lists(np.concatenate(values), offsets) for values in per_token
            ]
            columns = [
                *(batch[name][row_slice] for name in PART_COLUMNS),
                pa.array(formatted),
                *list_arrays,
            ]
            yield pa.record_batch(
                columns, [*PART_COLUMNS, "formatted", *PER_TOKEN_COLUMNS]
            )


def _encode_part(
    tokenizer: OffsetTokenizer,
    learn_to_stop: bool,
    part: int,
    turns: Iterable[chat_template.Turn],
) -> tuple:
    formatted, spans = chat_template.render(turns, is_continuation=part > 0)
    ids, starts, ends = tokenizer.encode(formatted)
    assistant_spans = [span for span in spans if span.role == chat_template.ASSISTANT]
    loss_spans = [
        (span.start, span.closed if learn_to_stop else span.end)
        for span in assistant_spans
    ]
    return formatted, ids, starts, ends, token_overlap_mask(starts, ends, loss_spans)


def token_overlap_mask(
    starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of the tokens that overlap any span. Tokens must be sorted by offset."""
    span_starts, span_ends = (
        np.array([span for span in spans if span[0] < span[1]], np.int64)
        .reshape(-1, 2)
        .T
    )
    start_idx = np.searchsorted(ends, span_starts, "right")
    stop_idx = np.searchsorted(starts, span_ends, "left")
    mask = np.zeros(len(starts), bool)
    mask[arrays.concat_ranges(start_idx, stop_idx - start_idx)] = True
    return mask


def parse_formatted(formatted: DataFrame) -> DataFrame:
    """Parse the output of `format_conversations` for auditing.

    Adds `turns`, parsed from the formatted text, and `loss_text`, the unescaped text covered by the loss mask.
    """
    parse_udf = blocks.block_udf(
        _parse_block,
        "turns array<struct<role: string, text: string>>, loss_text string",
    )
    return formatted.withColumn(
        "read", parse_udf("formatted", *PER_TOKEN_COLUMNS[1:])
    ).select(*formatted.columns, "read.*")


def _parse_block(formatted: pa.Array, *per_token: pa.ListArray) -> pa.StructArray:
    rows = []
    for text, *token_lists in zip(formatted.to_pylist(), *per_token):
        starts, ends, mask = (
            token_list.values.to_numpy(zero_copy_only=False)
            for token_list in token_lists
        )
        mask_runs = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        loss_texts = [
            chat_template.unescape(text[starts[start_idx] : ends[stop_idx - 1]])
            for start_idx, stop_idx in mask_runs
        ]
        rows.append(
            {
                "turns": [turn._asdict() for turn in chat_template.parse(text)],
                "loss_text": "".join(loss_texts),
            }
        )
    turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
    return pa.array(
        rows, pa.struct({"turns": pa.list_(turn_type), "loss_text": pa.string()})
    )
