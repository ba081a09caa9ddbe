"""Read a ledger from its source files and quarantine malformed lines."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from ledgerhound import schemas
from ledgerhound.functions.features import zero_based_transaction_id
from ledgerhound.operators import parsing
from ledgerhound.operators.parsing import is_parsed
from ledgerhound.operators.ranking import assign_transaction_numbers
from ledgerhound.operators.scoring import conform_payments
from ledgerhound.sources import csv_files, files
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.table import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ParsedLines:
    """Materialized parse results: each data line's position, status and payment, or its raw text if malformed."""

    rows: DataFrame
    readable_count: int

    def ledger(self, row_offset: int = 0) -> DataFrame:
        """Return the valid lines as a ledger, numbered in file order starting after `row_offset`."""
        numbered = assign_transaction_numbers(
            self.rows.filter(is_parsed()).drop("file_path", "line", "status")
        )
        return numbered.withColumn("txn_no", col("txn_no") + row_offset).drop(
            "file_no", "position"
        )

    def unreadable(self) -> DataFrame:
        rejected = self.rows.filter(~is_parsed()).withColumnRenamed("status", "reason")
        return rejected.select(schemas.REJECTED_LINES.names).hint("rebalance")

    def quarantine(self, path: str | None) -> None:
        """Overwrite the table at `path` with the malformed lines, their positions and rejection reasons.

        Without a path, malformed lines raise an error so that payments are never silently dropped.
        """
        if path:
            version = StoredTable(
                self.rows.sparkSession, path, schemas.REJECTED_LINES
            ).replace(self.unreadable())
            log.info(
                "Read %d payments and set %d lines aside",
                self.readable_count,
                version.rows_written,
            )
        elif malformed_count := self.rows.filter(~is_parsed()).count():
            raise ValueError(
                f"{malformed_count} lines can't be read; give a quarantine path to set them aside"
            )


def _stage_parsed_lines(parsed: DataFrame) -> ParsedLines:
    pruned = parsed.withColumn("line", when(~is_parsed(), col("line")))
    staged = materialize(pruned, "parsed-lines", readable=count_if(is_parsed()))
    return ParsedLines(staged.rows, staged.figures["readable"])


def parse_lines(lines: DataFrame) -> ParsedLines:
    """Parse lines that already have `file_no` and `position` columns."""
    return _stage_parsed_lines(
        parsing.parse_ledger_lines(
            lines.withColumn("file_path", lit(None).cast("string"))
        )
    )


def parse_files(
    spark: SparkSession, paths: str | Sequence[str], file_offset: int = 0
) -> ParsedLines:
    """Parse a directory or list of files during the scan, using each file's own header."""
    lines = csv_files.scan_lines(spark, paths)
    headers = csv_files.get_first_lines(lines, parsing.may_be_header())
    staged = _stage_parsed_lines(
        parsing.parse_lines_with_headers(
            lines, headers, "file_path", ["split"], extra_columns=True
        )
    )
    data_lines = csv_files.assign_line_positions(staged.rows, file_offset).filter(
        parsing.is_data_line()
    )
    return ParsedLines(data_lines, staged.readable_count)


def read_ledger(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read the ledger from a file or directory, which must exist.

    Parquet files provide their own `txn_no` or `transaction_id`. Other files are read as CSV with a
    header, and their rows are numbered once, here. Files may have columns beyond the standard eleven.
    If some provide `transaction_id`, rows without one get the zero-based id used by the balance audit.
    """
    path = files.require_path(spark, path).rstrip("/")
    first_file = (
        path if path.endswith(".parquet") else files.get_first_file(spark, path)
    )
    if first_file.endswith(".parquet"):
        return conform_payments(spark.read.parquet(path))
    parsed = parse_files(spark, path)
    parsed.quarantine(quarantine_path)
    ledger = parsed.ledger()
    if "transaction_id" in ledger.columns:
        ledger = ledger.withColumn(
            "transaction_id", coalesce("transaction_id", zero_based_transaction_id())
        )
    return materialize(ledger, "ledger").rows
