"""CSV I/O: read raw ledger lines with their positions, and round-trip the scored ledger losslessly."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    min_by,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from ledgerhound.sources import files
from ledgerhound.sources.scratch import materialize

ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with a folder of CSV files with headers. Nulls become empty fields, empty strings become ""."""
    rows.write.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_breaks_in_fields: bool = True,
) -> DataFrame:
    """Read the output of `write_csv`, failing if a header or value doesn't match the schema.

    With `line_breaks_in_fields`, each file is read by a single task, which suits the size-limited
    files from `write_csv`. Disable it to split a single large external file across tasks.
    """
    # Without a dedicated null marker, Spark also reads quoted empty strings as null.
    options = {
        "nullValue": "\0null\0",
        "multiLine": line_breaks_in_fields,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    dialect = _DIALECT if line_breaks_in_fields else {**_DIALECT, "lineSep": None}
    return spark.read.csv(files.require_path(spark, path), schema, **dialect, **options)


def scan_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each `line` from a folder, glob or list of files, with its `file_path`, `split` and `scan_order`.

    Large files are read in parallel splits. Spark may split them differently on a second scan if the
    cluster has been resized, so materialize the result before passing it to `assign_line_positions`.
    """
    if isinstance(paths, str):
        patterns = [files.require_path(spark, paths)]
    else:
        patterns = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    return spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("scan_order"),
        col("value").alias("line"),
    )


def get_first_lines(lines_df: DataFrame, condition: Column) -> DataFrame:
    """Return each file's first `line`, or null if it doesn't match `condition`. Only matching lines are shuffled."""
    masked_df = lines_df.filter(col("split") == 0).withColumn(
        "line", when(condition, col("line"))
    )
    first_occurrences_df = masked_df.groupBy("file_path", "line").agg(
        F.min("scan_order").alias("scan_order")
    )
    return first_occurrences_df.groupBy("file_path").agg(
        min_by("line", "scan_order").alias("line")
    )


def assign_line_positions(lines_df: DataFrame, file_no_offset: int = 0) -> DataFrame:
    """Add a `file_no`, ordered by path, and a 0-based line `position` to materialized `scan_lines` output."""
    # These windows process one row per split, which is no larger than the task list Spark already holds.
    preceding_line_count = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split")
    ) - col("size")
    splits_df = (
        lines_df.groupBy("file_path", "split")
        .agg(count("*").alias("size"), F.min("scan_order").alias("first"))
        .withColumn("shift", preceding_line_count - col("first"))
        .withColumn(
            "file_no",
            dense_rank().over(Window.orderBy("file_path")).cast("long")
            + file_no_offset,
        )
    )
    joined_df = lines_df.join(
        materialize(splits_df, "splits").for_join(), ["file_path", "split"]
    )
    position = (col("scan_order") + col("shift")).alias("position")
    return joined_df.select(
        "file_no", position, *lines_df.drop("split", "scan_order").columns
    )
