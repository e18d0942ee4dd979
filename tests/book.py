"""Build small landing tables row by row. All accounts, amounts and API responses are synthetic."""

import itertools
import json
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.sources.schemas import LANDING_SCHEMAS

# Tuesday, 10:00 KST. All datetimes in tests are UTC.
NOW = datetime(2025, 7, 8, 1, 0)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(LANDING_SCHEMAS[table]))


def land(data_dir, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to a landing table."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write under a name that Spark ignores, then rename, so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema(table)), table_dir / f"_{file_name}"
    )
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def make_holding(ticker: str, quantity, price) -> dict:
    return {
        "pdno": ticker,
        "prdt_name": f"Fund {ticker}",
        "hldg_qty": str(quantity),
        "prpr": str(price),
        "evlu_amt": str(quantity * price),
    }


def summary(cash=0, stocks=0, **other) -> dict:
    defaults = {
        "dnca_tot_amt": cash,
        "nxdy_excc_amt": cash,
        "prvs_rcdl_excc_amt": cash,
        "scts_evlu_amt": stocks,
        "tot_evlu_amt": cash + stocks,
    }
    return {
        name: str(value)
        for name, value in (defaults | other).items()
        if value is not None
    }


class LandingDataBuilder:
    """Collects rows for the landing tables. Generated IDs increase in insertion order."""

    def __init__(self):
        self.rows = defaultdict(list)
        self._ids = itertools.count(1)
        for day in (date(2025, 6, 1) + n * DAY for n in range(61)):
            open_flag = "Y" if day.weekday() < 5 else "N"
            self.add(
                "market_calendar",
                bass_dt=f"{day:%Y%m%d}",
                opnd_yn=open_flag,
                sttl_day_yn=open_flag,
            )

    def add(self, table: str, **row) -> dict:
        self.rows[table].append(row)
        return row

    def call(self, table: str, request: int, **other) -> dict:
        return self.add(
            table,
            **{"call_id": next(self._ids), "request_id": request, "fetched_at": NOW}
            | other,
        )

    def account(self, account: int, code: str = "01", **other) -> None:
        row = {
            "account_type": "IRP" if code == "29" else "ISA",
            "account_number": f"{account:08d}-{code}",
        }
        self.add(
            "broker_accounts",
            **row | {"account_id": account, "user_id": account} | other,
        )

    def request(self, request: int, account: int, at: datetime = NOW, **other) -> None:
        row = {"request_id": request, "account_id": account, "requested_at": at}
        self.add("run_requests", **row | {"is_test": False, "is_force": False} | other)

    def sheet(self, account: int, cells, at: datetime = NOW - 30 * DAY) -> int:
        """Add an allocation sheet and return its ID. ``cells`` is a grid or a ticker-to-weight dict."""
        if isinstance(cells, dict):
            cells = [
                ["ticker", "weight"],
                *([ticker, str(weight)] for ticker, weight in cells.items()),
            ]
        sheet_id = next(self._ids)
        self.add(
            "allocation_sheets",
            sheet_id=sheet_id,
            account_id=account,
            saved_at=at,
            cells=cells,
        )
        return sheet_id

    def quote(
        self, ticker: str, price, at: datetime = NOW - 30 * DAY, rt_cd: str = "0"
    ) -> None:
        quote_id = next(self._ids)
        self.add(
            "price_quotes",
            quote_id=quote_id,
            ticker=ticker,
            quoted_at=at,
            rt_cd=rt_cd,
            stck_prpr=str(price),
        )

    def page(self, request: int, entries=(), figures=None, body=None, **other) -> dict:
        """Add a balance API call. Defaults to a successful single-page response."""
        payload = {
            "rt_cd": "0",
            "output1": entries,
            "output2": [figures or summary()],
        } | (body or {})
        row = {
            "phase": "before",
            "tr_id": "BALANCE",
            "page_no": 1,
            "ctx_area_nk100": "",
            "tr_cont": "D",
        }
        return self.call(
            "balance_pages",
            request,
            **row | {"http_status": 200, "payload": json.dumps(payload)} | other,
        )

    def capacity(
        self, request: int, kind: str, ticker: str = "000000", **amounts
    ) -> None:
        row = {"call_kind": kind, "ticker": ticker, "ord_dvsn": "01", "rt_cd": "0"}
        self.call(
            "order_capacity",
            request,
            **row | {name: str(value) for name, value in amounts.items()},
        )

    def response(
        self,
        request: int,
        ticker: str,
        rt_cd: str | None = "0",
        msg1: str | None = None,
    ) -> None:
        self.call("order_responses", request, ticker=ticker, rt_cd=rt_cd, msg1=msg1)

    def log(self, account: int, run: str | None, at: datetime, **other) -> None:
        kst_date = (at + timedelta(hours=9)).date()
        row = {
            "account_id": account,
            "run_id": run,
            "update_dt": at,
            "reg_date": kst_date,
        }
        self.add("trade_log", **row | other)

    def marker(
        self, account: int, run: str | None, at: datetime, status: str = "started"
    ) -> None:
        self.log(account, run, at, row_type="run_marker", run_status=status)

    def trade(self, account: int, at: datetime, ticker: str, **other) -> None:
        self.log(
            account,
            f"{at:%m%d%H%M%S}",
            at,
            **{"row_type": "trade", "ticker": ticker} | other,
        )

    def notice(self, order: int, at: datetime, kind: str = "filled", **other) -> None:
        row = {
            "notice_id": next(self._ids),
            "account_id": 1,
            "order_no": order,
            "ticker": "A",
            "side": "buy",
        }
        self.add(
            "fill_notices", **row | {"noticed_at": at, "notice_kind": kind} | other
        )

    def frame(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.createDataFrame(
            pa.Table.from_pylist(self.rows[table], arrow_schema(table))
        )

    def land(self, data_dir) -> str:
        """Flush the rows buffered since the last call, appending one file per table."""
        for table in LANDING_SCHEMAS:
            rows = self.rows.pop(table, [])
            if rows or not (Path(data_dir) / f"{table}.parquet").exists():
                land(data_dir, table, rows)
        return str(data_dir)
