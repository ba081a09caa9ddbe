"""Test data builders. All payments, accounts, notes and replies are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerhound import schemas
from ledgerhound.operators import facts, scoring
from ledgerhound.sources.inputs import INPUT_SCHEMAS, input_path

HEADER = (
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,"
    "nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
)
NOON = datetime(2025, 4, 1, 12, tzinfo=timezone.utc)
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'a, "b"',
    "line\nbreak",
    "cr\r\nlf\r",
    "back\\slash",
    "#hash",
]
EDGE_CASE_TEXTS += ["Çé確認😀", "Ａ", "x" * 3000]


def payment(txn_no: int = 1, **overrides) -> dict:
    """Build a default purchase record with optional field overrides."""
    defaults = {
        "step": 1,
        "type": "PAYMENT",
        "amount": 10,
        "nameorig": "C1",
        "oldbalanceorg": 100,
        "newbalanceorig": 90,
        "namedest": "M1",
        "oldbalancedest": 0,
        "newbalancedest": 0,
        "isfraud": 0,
        "isflaggedfraud": 0,
    }
    return {"txn_no": txn_no, "sent_at": NOON, **defaults, **overrides}


def draining_transfer(txn_no: int = 1, **overrides) -> dict:
    """Build a transfer that empties the sender's account, giving a risk score of at least 60."""
    return payment(
        txn_no,
        **{"type": "TRANSFER", "newbalanceorig": 0, "namedest": "C2", **overrides},
    )


def edit(txn_no: int, update_seq: int, status: str | None, **overrides) -> dict:
    return {
        "txn_no": txn_no,
        "update_seq": update_seq,
        "investigation_status": status,
        **overrides,
    }


def brief_request(request_id: int, route: str, **overrides) -> dict:
    return {"request_id": request_id, "requested_at": NOON, "route": route, **overrides}


def reply_body(text) -> str:
    return json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]})


def csv_line(row: Mapping) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(format_field(row[name]) for name in schemas.PAYMENT_COLUMNS)


def make_positioned_lines(files: Mapping[int, Sequence[str]]) -> list[dict]:
    rows = []
    for file_no, lines in files.items():
        offset = 0
        for line in lines:
            rows.append({"file_no": file_no, "byte_offset": offset, "line": line})
            offset += len(line.encode()) + 1
    return rows


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    money_cols = {field.name for field in schema if field.dataType == schemas.MONEY}
    typed = [
        {
            k: Decimal(str(v)) if k in money_cols and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_ledger_df(spark: SparkSession, payments: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.LEDGER, payments)


def make_fact_df(spark: SparkSession, payments: Iterable[Mapping]) -> DataFrame:
    return facts.to_fact(scoring.score(make_ledger_df(spark, payments)))


def write_table(path: Path | str, schema: StructType, rows: Iterable[Mapping]) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_table(input_path(str(data_dir), name), schema, tables.get(name, []))
    return str(data_dir)


def make_edge_case_payment(rng: random.Random, txn_no: int) -> dict:
    """Generate a random payment from the rules' boundary values, with occasional nulls and one hot account."""
    amounts = [
        "-7.01",
        0,
        "0.01",
        "1.01",
        50000,
        "50000.01",
        "99999.99",
        100000,
        "440999.99",
        441000,
        1500000,
        10**12,
    ]
    accounts = (
        ["HOT"] * 30
        + EDGE_CASE_TEXTS
        + [f"C{number}" for number in range(45)]
        + ["c1", "TXN00000007"]
    )
    types = [
        *facts.STANDARD_TYPES * 2,
        *["TRANSFER", "CASH_OUT"] * 4,
        "transfer",
        "DEBIT ",
        "REFUND",
        "",
    ]
    row = payment(
        txn_no,
        step=rng.choice(
            [
                -25,
                -1,
                0,
                1,
                24,
                25,
                30,
                168,
                169,
                313,
                320,
                336,
                337,
                505,
                600,
                2**31 - 1,
                -(2**31),
            ]
        ),
        type=rng.choice(types),
        amount=rng.choice(amounts),
        nameorig=rng.choice(accounts + [f"ONCE{txn_no}"] * 15),
        oldbalanceorg=rng.choice(amounts),
        newbalanceorig=rng.choice([0, 0, 0, "0.01", "-0.02", 50000]),
        namedest=rng.choice(accounts + [f"ONCE{txn_no + 1}"] * 40),
        oldbalancedest=rng.choice(amounts),
        isfraud=rng.choice([0] * 8 + [1] * 3 + [2, -1]),
        isflaggedfraud=rng.choice([0] * 5 + [1, 7]),
    )
    if rng.random() < 0.1:
        row[rng.choice(schemas.PAYMENT_COLUMNS)] = None
    return row


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate dirty, edge-case data for all input tables while respecting their key constraints."""
    rng = random.Random(seed)
    txn_numbers = [*range(1, 500), 99_999_999, 100_000_000, 123_456_789_012]
    ledger = [make_edge_case_payment(rng, txn_no) for txn_no in txn_numbers]
    ledger += [{**row, "txn_no": row["txn_no"] + 1000} for row in ledger[:20]]
    feed = [make_edge_case_payment(rng, txn_no) for txn_no in range(400, 700)]

    statuses = [
        "Pending Review",
        "Pending Review",
        "pending review",
        "Approved",
        "Flagged ",
        None,
    ]
    updates = [
        edit(
            txn_no,
            update_seq,
            rng.choice(statuses),
            edit_step=rng.choice([None, 0, 2, 26, 400, 2**31 - 1]),
            analyst_notes=rng.choice([None, *EDGE_CASE_TEXTS]),
            recommendation=rng.choice([None, "Block"]),
        )
        for txn_no in rng.sample(range(1, 800), 250)
        for update_seq in rng.sample(range(-3, 9), rng.randint(1, 3))
    ]

    def make_lines(count: int) -> list[str]:
        lines = (
            csv_line(make_edge_case_payment(rng, txn_no)) for txn_no in range(count)
        )
        return [line for line in lines if "\n" not in line]

    malformed = ["", "\r", HEADER, "1,PAYMENT,5", '1,"PAYMENT,1,a,1,1,b,1,1,0,0']
    malformed += ["1,PAYMENT,inf,a,1,1,b,1,1,0,0", ",,,,,,,,,,"]
    files = {
        -4: [
            HEADER.upper(),
            *make_lines(60),
            *malformed,
            '"+2","TRANSFER",1.5E6,a,1.005,0,"",-1.005,1e-2,1,0',
        ],
        3: [line + "\r" for line in [HEADER, *make_lines(90)]],
        5: [HEADER.replace("type,amount", "amount,type"), *make_lines(5)],
        6: make_lines(5),
        10**15: [HEADER, *make_lines(40)],
    }

    payloads = [None, "", "null", "{}", " { } ", "[1]", '"a"', '{"a": 1', '{"a": 1} x']
    payloads += ['{"a": null}', '{"é": {"b": [1]}}']
    routes = [
        "investigate",
        "executive-summary",
        "customer-summary",
        "dashboard-insights",
        "Investigate",
    ]
    requests = [
        brief_request(
            request_id,
            rng.choice(routes),
            txn_no=rng.choice([None, 7, 7, 7, 900, rng.choice(txn_numbers)]),
            day_no=rng.choice([None, -1, 0, 1, 3, 14]),
            customer_id=rng.choice([None, "HOT", "HOT", "hot", *EDGE_CASE_TEXTS]),
            kpi_payload=rng.choice(payloads),
        )
        for request_id in range(300)
    ]
    bodies = [
        None,
        "",
        "<html>",
        '{"candidates": []}',
        reply_body(5),
        reply_body(None),
        reply_body("cut")[:-3],
    ]
    replies = [
        {
            "request_id": request_id,
            "elapsed_ms": rng.choice([0, 10, 10, 15000, 15001]),
            "http_status": rng.choice([None, 200, 200, 200, 399, 400, 503]),
            "reply_body": rng.choice(
                bodies + [reply_body(text) for text in EDGE_CASE_TEXTS]
            ),
        }
        for request_id in rng.sample(range(310), 280)
    ]
    legacy_attributes = {"risk_level": "Medium", "business_category": "Older"}
    types = [
        {"type": name, **legacy_attributes} for name in ("DEBIT", "REFUND", "payment")
    ]
    return {
        "ledger": ledger,
        "ledger_lines": rng.sample(
            make_positioned_lines(files), len(make_positioned_lines(files))
        ),
        "payment_feed": feed + rng.sample(feed, 60),
        "case_updates": updates + rng.sample(updates, 60),
        "brief_requests": requests,
        "model_replies": replies,
        "transaction_types": types,
    }
