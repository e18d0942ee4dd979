"""Generate a fuzzed copy of a sample dataset. All corruption is synthetic and for testing only.

Injects nulls, duplicates, edge-case strings, timestamp ties and key skew. Only the landing table
guarantees are preserved: required columns are non-null, and rows that share an ID are identical.
"""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from evenkeel.sources.schemas import LANDING_SCHEMAS
from tests.book import land

NON_NULLABLE_COLUMNS = {
    "broker_accounts": "account_id account_type",
    "run_requests": "request_id account_id requested_at is_test is_force",
    "allocation_sheets": "sheet_id account_id saved_at cells",
    "balance_pages": "call_id request_id phase fetched_at tr_id page_no ctx_area_nk100",
    "order_capacity": "call_id request_id call_kind ticker fetched_at",
    "order_responses": "call_id request_id ticker fetched_at",
    "oversea_pages": "call_id request_id exchange_code call_kind page_no fetched_at",
    "price_quotes": "quote_id ticker quoted_at",
    "trade_log": "account_id update_dt reg_date",
    "fill_notices": "notice_id account_id order_no ticker side noticed_at notice_kind",
    "market_calendar": "bass_dt",
    "exchange_markets": "market_name",
}
TABLES_WITHOUT_DUPLICATES = (
    "broker_accounts",
    "run_requests",
    "allocation_sheets",
    "market_calendar",
    "exchange_markets",
)

EDGE_CASE_NUMERIC_STRINGS = [
    "",
    " 7 ",
    "+12",
    "-3",
    "0",
    "-0",
    "12.0",
    "1e2",
    "1,200",
    "NaN",
    "0.2d",
    "1e999",
    "7\n",
    "９",
    "9" * 16,
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    " Padded ",
    'say "hi", \\',
    "two\nlines",
    "cr\r\nlf",
    "İÄ😀",
    "CASH",
    "null",
    "#",
]
EDGE_CASE_DOUBLES = [float("nan"), float("inf"), -1.0, 0.0]
EDGE_CASE_JSON_VALUES = [
    None,
    "",
    {},
    [],
    [None],
    [7, "x", []],
    {"pdno": 5930, "hldg_qty": 2, "evlu_amt": 140000},
]


def write_fuzzed_dataset(
    source_dir: Path, target_dir: Path, seed: int = 0, files_per_table: int = 3
) -> str:
    """Write a fuzzed copy of the dataset, shuffling each table's rows across multiple files."""
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        for name in LANDING_SCHEMAS
    }
    hot_account_id = rng.choice(tables["run_requests"])["account_id"]
    tables["price_quotes"].append(
        tables["price_quotes"][0] | {"quote_id": 0, "ticker": "CASH"}
    )
    for name, rows in tables.items():
        required_columns = NON_NULLABLE_COLUMNS[name].split()
        if name != "trade_log":
            rows = list({row[required_columns[0]]: row for row in rows}.values())
        for row in rows:
            for column, value in row.items():
                row[column] = _fuzz_value(
                    rng, column, value, may_be_null=column not in required_columns
                )
            if "account_id" in required_columns[1:] or name == "trade_log":
                row["account_id"] = (
                    hot_account_id if rng.random() < 1 / 3 else row["account_id"]
                )
        if name not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * (
                len(rows) // 3
            )
        rng.shuffle(rows)
        for file_index in range(files_per_table):
            land(target_dir, name, rows[file_index::files_per_table])
    return str(target_dir)


def _fuzz_value(rng: random.Random, column: str, value, may_be_null: bool):
    draw = rng.random()
    if isinstance(value, datetime):
        # Truncate to the half hour to create ties and land exactly on window boundaries and deadlines.
        return (
            value.replace(minute=value.minute // 30 * 30, second=0, microsecond=0)
            if draw < 0.5
            else value
        )
    if column == "cells":
        return _fuzz_grid(rng, value)
    if column == "app_amount":
        return 0 if draw < 0.2 else value
    if column == "payload" and draw > 0.85:
        return _fuzz_payload(rng, value)
    if column == "page_no" and draw < 0.03:
        return rng.choice([-1, 0, 2, 2**31 - 1])
    if column == "bass_dt" and draw < 0.02:
        return rng.choice([f"{value} ", f"{value[:4]}9{value[5:]}"])
    if not may_be_null or draw > 0.04:
        return value
    if draw > 0.02 and isinstance(value, str):
        return rng.choice(
            EDGE_CASE_NUMERIC_STRINGS if value.isdigit() else EDGE_CASE_STRINGS
        )
    if draw > 0.02 and isinstance(value, float):
        return rng.choice(EDGE_CASE_DOUBLES)
    if draw > 0.02 and type(value) is int:
        return rng.choice([-value, 0])
    return None


def _fuzz_grid(rng: random.Random, cells: list) -> list:
    if len(cells) < 2 or rng.random() < 0.6:
        return cells
    row = rng.choice(cells[1:])
    match rng.randrange(5):
        case 0:
            cells.append(rng.choice([None, [], list(row)]))
        case 1:
            cells[0].append(rng.choice(["weight", "memo", None, "a,\nb"]))
        case 2 if "ticker" in cells[0][: len(row)]:
            row[cells[0].index("ticker")] = "CASH"
        case _ if row:
            row[rng.randrange(len(row))] = rng.choice(
                [None, *EDGE_CASE_STRINGS, *EDGE_CASE_NUMERIC_STRINGS]
            )
    return cells


def _fuzz_payload(rng: random.Random, payload: str | None) -> str | None:
    try:
        body = json.loads(payload or "")
    except ValueError:
        return payload
    outputs = [body.get("output1"), body.get("output2")]
    records = [
        r
        for output in outputs
        for r in (output if isinstance(output, list) else [output])
        if r
    ]
    match rng.randrange(6):
        case 0:
            return rng.choice(
                [
                    f"{payload} x",
                    payload * 2,
                    f"[{payload}]",
                    f" \n{payload}\n",
                    f"{payload}]",
                ]
            )
        case 1:
            body[rng.choice(["output1", "output2"])] = rng.choice(EDGE_CASE_JSON_VALUES)
        case 2:
            body[rng.choice(["rt_cd", "ctx_area_nk100"])] = rng.choice(
                [0, None, "", " 0"]
            )
        case 3:
            body["deep"] = json.loads(
                '{"a":[[0,' * 5 + '{"b":0,"c":0.0,"d":" 00"}' + "]]}" * 5
            )
        case _ if records:
            record = rng.choice(records)
            record[rng.choice(list(record))] = rng.choice(
                [None, 12, 12.5, *EDGE_CASE_NUMERIC_STRINGS]
            )
    return json.dumps(body)
