"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory loses the table if the job fails midway, and is impossible while the
job reads that directory. Instead, each write goes to a new directory and is committed by a small
JSON manifest, written last, that lists the directories in the new version:

    fact_transactions/write=w00000001-5f0c.../day=14/part-....parquet
    fact_transactions/retired/write=w00000002-9a41.../part-....parquet
    fact_transactions/_versions/00000002.json

Upserts are merge-on-read: they write only the new rows, plus tombstone keys under `retired`.
A table supports one writer at a time and any number of readers. Files are never deleted;
`unused_folders` lists what a retention job may remove.
"""

import bisect
import json
import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from ledgerhound.sources import files
from ledgerhound.sources.literals import create_literal_df

Marks = Mapping[str, Any]

COMPACT_BELOW_BYTES = 4 * 1024**3


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the empty table before the first write.

    `marks` holds commit metadata, such as the ID of the last micro-batch applied. It is committed
    atomically with the rows, so a restarted job can tell what has already been processed.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)
    rows_written: int = 0
    retired: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class StoredTable:
    """A table with a declared schema under `path`, optionally partitioned by one integer column.

    The first column is the key. Files within a partition are sorted by `sort_by`, so filters on those
    columns can skip most Parquet pages. `after_write` is called with the table after each commit.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    after_write: Callable[["StoredTable"], None] | None = None

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def retired_path(self) -> str:
        return f"{self.path}/retired"

    def version(self) -> Version:
        """Return the current version. Numbers are contiguous, so exponential search avoids a directory listing."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return (
            Version(
                **json.loads(files.read_text(self.spark, self._version_file(latest)))
            )
            if latest
            else Version()
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._read(self.version())

    def replace(
        self, rows: DataFrame, marks: Marks | None = None, check_key: bool = False
    ) -> Version:
        """Overwrite the table with `rows` and its commit metadata with `marks`.

        With `check_key`, duplicate keys raise a ValueError and leave the table unchanged.
        """
        return self._write(
            rows, Version(self.version().number), marks, check_key=check_key
        )

    def append(
        self, rows: DataFrame, marks: Marks | None = None, check_key: bool = False
    ) -> Version:
        return self._write(rows, self.version(), marks, check_key=check_key)

    def upsert(
        self, rows: DataFrame, delete_keys: DataFrame, marks: Marks | None = None
    ) -> Version:
        """Tombstone existing rows whose key is in `delete_keys` and append `rows`, without rewriting any files."""
        return self._write(rows, self.version(), marks, delete_keys)

    def compact(self, smaller_than: float = COMPACT_BELOW_BYTES) -> Version:
        """Compact small write directories into one, leaving large directories untouched."""
        base = self.version()
        small = [
            f
            for f in base.folders
            if files.size_in_bytes(self.spark, f"{self.path}/{f}") < smaller_than
        ]
        large = [folder for folder in base.folders if folder not in small]
        rows = self._read(replace(base, folders=small))
        retained = replace(base, folders=large, retired=base.retired if large else [])
        return self._write(
            rows if self.partition_by else rows.hint("rebalance"), retained
        )

    def fold_in_upserts(self) -> Version:
        """Rewrite the whole table without its tombstoned rows, so reads no longer need an anti join."""
        return self.compact(smaller_than=math.inf)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by earlier versions or failed writes. Call only while no write is running."""
        current = self.version()
        return [
            f"{parent}/{name}"
            for parent, referenced in (
                (self.path, current.folders),
                (self.retired_path, current.retired),
            )
            for name in files.list_names(self.spark, parent)
            if name.startswith("write=") and name not in referenced
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:08d}.json"

    def _scan(
        self, base_path: str, folders: list[str], schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders))

    def _read(self, version: Version) -> DataFrame:
        if not version.folders:
            return create_literal_df(self.spark, self.schema, [])
        rows = self._scan(self.path, version.folders, self.schema)
        if version.retired:
            keys = self._scan(self.retired_path, version.retired, self.schema[:1])
            rows = rows.join(
                keys,
                (rows[self.key] == keys[self.key]) & (rows["write"] < keys["write"]),
                "left_anti",
            )
        return rows.select(self.schema.names)

    def _write(
        self,
        rows: DataFrame,
        base: Version,
        marks: Marks | None = None,
        delete_keys: DataFrame | None = None,
        check_key: bool = False,
    ) -> Version:
        folder = f"write=w{base.number + 1:08d}-{uuid.uuid4().hex}"
        rows = rows.select(self.schema.names)
        if self.partition_by:
            # Rebalance so small partitions produce one file and large ones are split across tasks.
            rows = rows.hint("rebalance", self.partition_by).sortWithinPartitions(
                self.partition_by, *self.sort_by
            )
        row_count = _write_and_count(rows, f"{self.path}/{folder}", self.partition_by)
        folders = [*base.folders, folder] if row_count else base.folders
        retired = base.retired
        if delete_keys is not None and _write_and_count(
            delete_keys.select(self.key), f"{self.retired_path}/{folder}"
        ):
            retired = [*retired, folder]
        version = Version(
            base.number + 1,
            folders,
            {**base.marks, **(marks or {})},
            row_count,
            retired,
        )
        if (
            check_key
            and not self._read(version)
            .groupBy(self.key)
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            raise ValueError(f"Some rows for {self.path} have the same {self.key}")
        files.create_text(
            self.spark, self._version_file(version.number), json.dumps(asdict(version))
        )
        if self.after_write:
            self.after_write(self)
        return version


def _write_and_count(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> int:
    observation = Observation()
    rows.observe(observation, count("*").alias("rows")).write.parquet(
        path, partitionBy=partition_by
    )
    return observation.get["rows"]
