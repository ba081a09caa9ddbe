"""Digests of formatted conversations, used to validate training data against its source."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from ledgerhound.llm import chat_format
from ledgerhound.sources.scratch import materialize

COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "loss_text"}
COLUMNS = (
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
    "n_tokens",
)


def compute_digests(formatted_df: DataFrame) -> DataFrame:
    """Return one row of `COLUMNS` per conversation in the output of `chat_format.format_conversations`.

    `turns_sha256` hashes the role and text of every turn, each followed by a line feed, and
    `loss_sha256` hashes all text selected by the loss mask. Both inputs are parsed from the formatted text.

    Partial SHA-256 digests can't be merged, so the parts of a long conversation are parsed in parallel
    and then hashed incrementally in order. No task holds more than one batch of parts in memory.
    """
    transcript = array_join(
        transform("turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))),
        "",
    )
    parsed_df = chat_format.parse_formatted(formatted_df).withColumn(
        "transcript", transcript
    )
    count_exprs = (
        size("turns"),
        length("loss_text"),
        length("formatted"),
        size("token_ids"),
    )
    is_single_part = col("is_whole")
    metrics_df = parsed_df.select(
        "conv_id",
        "part",
        is_single_part,
        *(
            expr.cast("long").alias(name)
            for name, expr in zip(COUNT_COLUMNS, count_exprs)
        ),
        *(
            when(is_single_part, sha2(text_col, 256)).alias(name)
            for name, text_col in DIGEST_SOURCE_COLUMNS.items()
        ),
        *(
            when(~is_single_part, col(text_col)).alias(text_col)
            for text_col in DIGEST_SOURCE_COLUMNS.values()
        ),
    )
    materialized_df = materialize(metrics_df, "chat_parts").rows
    single_part_df = materialized_df.filter(is_single_part).select(*COLUMNS)
    multi_part_df = (
        materialized_df.filter(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.union(
        multi_part_df.mapInArrow(_digest_parts, single_part_df.schema)
    )


def _digest_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            name: pa.string() if name in DIGEST_SOURCE_COLUMNS else pa.int64()
            for name in COLUMNS
        }
    )
    for conv_id, parts in groupby(
        (part for batch in batches for part in batch.to_pylist()), itemgetter("conv_id")
    ):
        totals, hashers = Counter(), {
            name: hashlib.sha256() for name in DIGEST_SOURCE_COLUMNS
        }
        for part in parts:
            totals.update({name: part[name] for name in COUNT_COLUMNS})
            for name, text_col in DIGEST_SOURCE_COLUMNS.items():
                hashers[name].update(part[text_col].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **totals, **digests}], schema
        )
