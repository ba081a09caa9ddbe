"""Materialize intermediate results to storage shared by all executors.

Results are stored under `spark.checkpoint.dir`, so they survive executor loss.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from ledgerhound.session import temporary_settings
from ledgerhound.sources import files

# Broadcast thresholds. Parquet can compress many rows into few bytes, so both limits apply.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 32 * 1024 * 1024

# Upstream shuffle files aren't read again after a write, so executors can free the disk space.
FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is valid until the application exits."""
    return f"{files.make_temporary_folder(spark, _get_shared_folder(spark), 'ledgerhound')}/{label}"


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame and the metrics collected while writing it."""

    rows: DataFrame
    count: int
    size_in_bytes: int
    figures: dict[str, Any]
    path: str

    @property
    def is_small(self) -> bool:
        """Whether the row count and size are within the broadcast thresholds."""
        return (
            self.count <= BROADCAST_MAX_ROWS
            and self.size_in_bytes <= BROADCAST_MAX_BYTES
        )

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, or unchanged for a shuffle join."""
        return broadcast(self.rows) if self.is_small else self.rows

    def keys_for_join(self, key: str) -> DataFrame:
        """Return the distinct values of `key`, with the same broadcast hint as `for_join`."""
        return replace(self, rows=self.rows.select(key).distinct()).for_join()


def materialize(rows: DataFrame, label: str, **figures: Column) -> Materialized:
    """Write a DataFrame to scratch space and read it back, truncating its lineage.

    `figures` are aggregate metrics computed in the same pass as the write.
    """
    return _write_and_measure(rows, new_scratch_path(rows.sparkSession, label), figures)


def read_union(parts: Sequence[Materialized]) -> DataFrame:
    """Read the union of one or more materialized results with the same schema in a single scan."""
    first_df = parts[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(part.path for part in parts)
    )


Store = Callable[..., Materialized]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a scoped `materialize` function whose output is deleted when the context exits."""
    with files.temporary_folder(
        spark, _get_shared_folder(spark), "ledgerhound"
    ) as folder:
        step_counter = count(1)
        yield lambda rows, label, **figures: _write_and_measure(
            rows, f"{folder}/{next(step_counter)}-{label}", figures
        )


def _write_and_measure(
    rows: DataFrame, path: str, figures: dict[str, Column]
) -> Materialized:
    spark = rows.sparkSession
    observation = Observation()
    metric_columns = [
        F.count("*").alias("row_count"),
        *(metric.alias(name) for name, metric in figures.items()),
    ]
    with temporary_settings(spark, FREE_SHUFFLE_FILES):
        rows.observe(observation, *metric_columns).write.parquet(
            path, compression="zstd"
        )
    metrics = observation.get
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    return Materialized(
        materialized_df,
        metrics.pop("row_count"),
        files.size_in_bytes(spark, path),
        metrics,
        path,
    )
