"""Test reading CSV ledger files. All malformed lines are synthetic test data."""

import csv
import gzip
import io
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from ledgerhound import schemas
from ledgerhound.operators import scoring
from ledgerhound.operators.parsing import parse_ledger_lines
from ledgerhound.plans.ledger_files import read_ledger
from ledgerhound.session import temporary_settings
from ledgerhound.sources.csv_files import (
    assign_line_positions,
    read_csv,
    scan_lines,
    write_csv,
)
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.table import StoredTable
from tests.builders import (
    EDGE_CASE_TEXTS,
    HEADER,
    csv_line,
    make_df,
    make_ledger_df,
    payment,
    make_positioned_lines,
)
from tests.comparing import assert_same_rows

VALID_LINE = csv_line(payment())
NAMES = st.text('",\\\r\t aé😀\u2028', max_size=6)
AMOUNTS = st.decimals(-(10**12), 10**12, places=3)


def parse(spark, files):
    lines_df = make_df(
        spark, schemas.LEDGER_LINES, make_positioned_lines(files)
    ).withColumnRenamed("byte_offset", "position")
    return parse_ledger_lines(lines_df).orderBy("file_no", "position").collect()


def read_field(spark, column, raw_values):
    """Parse each raw value as `column` in an otherwise valid line and map it to its result or error status."""
    lines = [csv_line(payment(**{column: "@"})).replace("@", raw) for raw in raw_values]
    rows = parse(spark, {1: [HEADER, *lines]})
    return {
        raw: row[column] if row.status == "ok" else row.status
        for raw, row in zip(raw_values, rows, strict=True)
    }


def test_parses_decimal_amounts(spark):
    valid_cases = {
        "": None,
        '""': None,
        '"12.5"': Decimal("12.50"),
        "+1.25E7": 12_500_000,
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999999999999999999999999999": 1,
        "5e-3": Decimal("0.01"),
        "1E-999999999": 0,
        "0E400": 0,
        "9999999999999.994": Decimal("9999999999999.99"),
    }
    invalid_cases = ["9999999999999.995", "1E13", "1E2147483647", "inf", "NaN"]
    invalid_cases += [" 1", "1 ", '"1,000"', "1.", ".5", "1d", "٣"]
    expected = valid_cases | dict.fromkeys(invalid_cases, "bad_number")
    assert read_field(spark, "amount", expected) == expected


def test_parses_integers(spark):
    expected = {"+007": 7, "-2147483648": -(2**31), "": None}
    expected |= dict.fromkeys(
        ["2147483648", "1.0", "1E2", "-", "yes", "1\t"], "bad_number"
    )
    assert read_field(spark, "step", expected) == expected


def test_parses_quoted_and_unquoted_strings(spark):
    long_field = 'a"",' * 50_000
    expected = {
        " a ": " a ",
        '"a, ""b"""': 'a, "b"',
        '""""': '"',
        f'"{long_field}"': 'a",' * 50_000,
    }
    expected |= dict.fromkeys(['"open', 'stray"', '"a"b', "one,more"], "bad_shape")
    assert read_field(spark, "nameorig", expected) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(NAMES, NAMES, AMOUNTS, st.booleans()), min_size=40, max_size=80)
)
def test_csv_writer_output_round_trips(spark, payments):
    lines, expected = [HEADER], []
    for sender, receiver, amount, quote_all in payments:
        row = payment(
            nameorig=sender,
            namedest=receiver,
            amount=f"{amount:E}" if quote_all else f"{amount:f}",
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        )
        writer.writerow(row[name] for name in schemas.PAYMENT_COLUMNS)
        lines.append(buffer.getvalue().removesuffix("\n"))
        expected.append(
            (
                "ok",
                sender or None,
                receiver or None,
                amount.quantize(Decimal("0.01"), ROUND_HALF_UP),
            )
        )
    assert [
        (row.status, row.nameorig, row.namedest, row.amount)
        for row in parse(spark, {1: lines})
    ] == expected


def test_handles_headers_and_line_endings(spark):
    files = {
        1: [
            HEADER.upper() + "\r",
            VALID_LINE + "\r",
            "",
            "\r",
            VALID_LINE + "\r\r",
            HEADER,
        ],
        2: [HEADER.replace("step,type", "type,step"), VALID_LINE, "cut"],
        3: [VALID_LINE, VALID_LINE],
        4: ["", HEADER],
    }
    statuses = [(row.file_no, row.status) for row in parse(spark, files)]
    assert statuses[:3] == [(1, "ok"), (1, "bad_number"), (1, "bad_number")]
    assert statuses[3:] == [
        (2, "bad_header"),
        (2, "bad_header"),
        (3, "bad_header"),
        (4, "bad_header"),
    ]


def test_line_positions_are_correct_across_file_splits(spark, tmp_path):
    files = {
        1: [
            HEADER,
            *(csv_line(payment(nameorig="é" * length)) for length in range(300)),
            "",
        ],
        2: [HEADER + "\r", "", VALID_LINE + "\r"],
        3: [HEADER, VALID_LINE, VALID_LINE],
    }
    contents = {
        file_no: "".join(line + "\n" for line in lines).encode()
        for file_no, lines in files.items()
    }
    (tmp_path / "a.csv").write_bytes(contents[1])
    (tmp_path / "b c.csv").write_bytes(contents[2])
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(contents[3]))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        lines = (
            assign_line_positions(
                materialize(scan_lines(spark, str(tmp_path)), "lines").rows
            )
            .drop("file_path")
            .collect()
        )
    assert_same_rows(
        lines,
        [
            (file_no, *line)
            for file_no, file_lines in files.items()
            for line in enumerate(file_lines)
        ],
    )


def test_malformed_lines_raise_unless_quarantined(spark, tmp_path):
    source_path = tmp_path / "ledger.csv"
    quarantine_path = str(tmp_path / "quarantine")
    source_path.write_text("\n".join([HEADER, "cut,short", VALID_LINE]))
    with pytest.raises(ValueError, match="quarantine"):
        read_ledger(spark, str(source_path))

    assert_same_rows(
        read_ledger(spark, str(source_path), quarantine_path),
        make_ledger_df(spark, [payment(1)]),
    )
    rejected_df = StoredTable(spark, quarantine_path, schemas.REJECTED_LINES).read()
    assert_same_rows(
        rejected_df, [(1, f"file:{source_path}", 1, "bad_shape", "cut,short")]
    )


def test_each_file_is_validated_against_its_own_header(spark, tmp_path):
    source_dir = tmp_path / "files"
    quarantine_path = str(tmp_path / "quarantine")
    source_dir.mkdir()
    (source_dir / "1.csv").write_text(
        f"branch,{HEADER}\nnorth,{VALID_LINE}\n\n{VALID_LINE}"
    )
    (source_dir / "2.csv").write_text(f"{HEADER}\n{VALID_LINE}")
    (source_dir / "3.csv").write_text(f"{VALID_LINE}\n{HEADER}\n{VALID_LINE}")
    assert_same_rows(
        read_ledger(spark, str(source_dir), quarantine_path),
        make_ledger_df(spark, [payment(1), payment(2)]),
    )
    rejected_df = (
        StoredTable(spark, quarantine_path, schemas.REJECTED_LINES)
        .read()
        .select("file_no", "position", "reason")
    )
    assert_same_rows(
        rejected_df, [(1, 3, "bad_shape"), (3, 1, "bad_header"), (3, 2, "bad_header")]
    )


def test_scored_csv_round_trips_special_characters(spark, tmp_path):
    names = [*EDGE_CASE_TEXTS, None, '"', '""', "\\", "\0", "\n", "null"]
    scored_df = scoring.score(
        make_ledger_df(
            spark,
            [payment(i, nameorig=name, type=name) for i, name in enumerate(names)],
        )
    )
    write_csv(scored_df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schemas.SCORED), scored_df)


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    scored_df = scoring.score(make_ledger_df(spark, [payment()]))
    write_csv(scored_df.withColumnRenamed("hour", "minute"), str(tmp_path))
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path), schemas.SCORED).collect()
