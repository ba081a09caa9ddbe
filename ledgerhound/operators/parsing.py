"""Parse CSV ledger files with headers into typed payments, with a parse status for every line."""

import operator
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    array_sort,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    size,
    split,
    translate,
    when,
)

from ledgerhound import schemas
from ledgerhound.functions import csv_text
from ledgerhound.operators.joins import size_aware_join
from ledgerhound.sources.scratch import Materialized, materialize

OK = "ok"

_PARSED_COLUMNS = ("transaction_id", *schemas.PAYMENT_COLUMNS)
_NUMBER_PARSERS = {schemas.INT: csv_text.to_integer, schemas.MONEY: csv_text.to_money}


def is_parsed() -> Column:
    return col("status") == OK


def is_data_line() -> Column:
    """Match non-empty lines after the header. A null `line` matches: it was parsed and its text dropped."""
    return (col("position") != 0) & ~coalesce(col("line").isin("", "\r"), lit(False))


def may_be_header() -> Column:
    """Return a cheap prefilter that matches every valid header and very few payment lines."""
    return lower("line").contains(schemas.PAYMENT_COLUMNS[-1])


def parse_ledger_lines(lines_df: DataFrame) -> DataFrame:
    """Add `status` and the eleven payment columns to every non-empty data line.

    `lines_df` has `file_no`, `position` and `line`, in any order. A position is a line number or a
    byte offset; either way the file's header is at 0. The payment columns are null unless the
    status is ok. An invalid line gets the first status that applies:

    - bad_header: the file's header is missing or does not match the schema, ignoring case
    - bad_shape: the line has the wrong number of fields, or an unclosed or misplaced quote
    - bad_number: a numeric field cannot be parsed as its column's type
    """
    return parse_lines_with_headers(
        lines_df.filter(is_data_line()),
        lines_df.filter(col("position") == 0),
        "file_no",
        ["position"],
    )


def _parse_header_layouts(
    headers_df: DataFrame, file_key: str, extra_columns: bool
) -> Materialized:
    """Return the field count and one-based column positions for each file with a valid header."""
    # Lowercase only ASCII letters so that Unicode homoglyphs cannot pass validation.
    header_text = translate(
        csv_text.strip_carriage_return(col("line")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    header_names = split(header_text, ",")
    expected_names = lit(list(schemas.PAYMENT_COLUMNS))
    is_valid = header_names == expected_names
    if extra_columns:
        matched_names = F.filter(
            header_names, lambda name: name.isin(*schemas.PAYMENT_COLUMNS)
        )
        is_valid |= (array_sort(matched_names) == array_sort(expected_names)) & (
            size(header_names) > size(expected_names)
        )
    positions = [
        array_position(header_names, name).cast("int").alias(f"_at_{name}")
        for name in _PARSED_COLUMNS
    ]
    layouts_df = (
        headers_df.filter(is_valid)
        .select(file_key, size(header_names).alias("_width"), *positions)
        .distinct()
    )
    return materialize(
        layouts_df, "layouts", with_ids=count_if(col("_at_transaction_id") > 0)
    )


def parse_lines_with_headers(
    lines_df: DataFrame,
    headers_df: DataFrame,
    file_key: str,
    salt_columns: Sequence[str],
    extra_columns: bool = False,
) -> DataFrame:
    """Parse lines as in `parse_ledger_lines`, with each file's header `line` supplied separately.

    With `extra_columns`, a header may contain other columns besides the eleven payment columns. Of
    those, only `transaction_id` is read. Each header applies only to its own file.
    """
    line_text = csv_text.strip_carriage_return(col("line"))
    fields = col("_fields")
    layouts = _parse_header_layouts(headers_df, file_key, extra_columns)
    output_names = (
        _PARSED_COLUMNS if layouts.figures["with_ids"] else schemas.PAYMENT_COLUMNS
    )
    field_indices = {
        name: col(f"_at_{name}") - 1 if extra_columns else index
        for index, name in enumerate(output_names)
    }
    raw_columns = {
        f"_{name}": nullif(get(fields, index), lit(""))
        for name, index in field_indices.items()
    }
    numeric_columns = {
        field.name: _NUMBER_PARSERS[field.dataType](col(f"_{field.name}"))
        for field in schemas.PAYMENT
        if field.dataType in _NUMBER_PARSERS
    }
    parsed_df = (
        size_aware_join(lines_df, layouts, [file_key], salt_columns)
        .withColumn("_text", line_text)
        .withColumn("_fields", csv_text.split_fields(col("_text")))
        .withColumns(raw_columns)
        .withColumns(numeric_columns)
    )

    has_invalid_number = reduce(
        operator.or_, (isnotnull(f"_{name}") & isnull(name) for name in numeric_columns)
    )
    status = (
        when(isnull("_width"), "bad_header")
        .when(~array_size(fields).eqNullSafe(col("_width")), "bad_shape")
        .when(has_invalid_number, "bad_number")
        .otherwise(OK)
    )
    is_valid = is_parsed()
    output_columns = [
        when(is_valid, col(name if name in numeric_columns else f"_{name}")).alias(name)
        for name in output_names
    ]
    return parsed_df.withColumn("status", status).select(
        *lines_df.columns, "status", *output_columns
    )
