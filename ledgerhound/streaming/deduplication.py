"""Streaming deduplication for exactly-once processing of an at-least-once payment feed.

No watermark is used, because an event-time watermark would drop late payments. Instead, every key
seen is retained in the state store, which is distributed across the executors' disks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_by_key(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key, however late its duplicates arrive. Filter beforehand to limit state size."""
    return _deduplicate_before_shuffle(stream, keys).dropDuplicates(keys)


def _deduplicate_before_shuffle(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Streaming `dropDuplicates` shuffles all rows for a key to one task, so a producer stuck in a retry
    loop would skew every micro-batch. Only the key columns are serialized to Python.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(*columns: pa.Array) -> pa.Array:
        row_indices = np.arange(len(columns[0]))
        indexed_keys = pa.table([row_indices, *columns], ["_row", *keys])
        first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        return pa.array(np.isin(row_indices, first_rows["_row_min"].to_numpy()))

    # The result depends on other rows in the Arrow batch, so Spark must not reorder this filter with others.
    return stream.filter(is_first_in_batch.asNondeterministic()(*keys))
