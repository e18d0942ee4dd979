"""Quote lookup for small batches of requests that avoids scanning the full quote history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.allocations.sheets import parse_sheets
from evenkeel.functions import named
from evenkeel.functions.clock import DAY
from evenkeel.market.quotes import QUOTE_ORDER
from evenkeel.operators.pick import latest
from evenkeel.operators.reuse import broadcast_if_small
from evenkeel.sources.arrivals import ingest_new_files
from evenkeel.sources.landing import Landing
from evenkeel.sources.schemas import LANDING_SCHEMAS
from evenkeel.sources.tables import KeyedTable
from evenkeel.sources.workspace import Workspace


class QuoteBook:
    """Incrementally maintains the latest successful quote per ticker and day, ingesting each file once.

    A request is priced by either a same-day quote or the last quote of an earlier day. Files are
    ingested on arrival, including late-arriving data, so prices match those from a full table scan.
    """

    def __init__(self, landing: Landing, workspace: Workspace):
        self.landing = landing
        self.workspace = workspace
        self.last_of_day = KeyedTable(
            workspace.spark,
            workspace.path("daily_quotes"),
            f"{LANDING_SCHEMAS['price_quotes']}, day BIGINT",
            key=["ticker", "day"],
            newest=QUOTE_ORDER,
        )

    def quotes_for(self, requests: DataFrame, sheets: DataFrame) -> DataFrame:
        """Return a superset of the raw quotes needed to price the tickers in ``sheets`` for ``requests``."""
        ingest_new_files(
            self.landing, "price_quotes", self.workspace, "daily_quotes", self._take
        )
        first_day = (
            requests.agg(F.expr(_epoch_day_sql("min(requested_at)"))).first()[0] or 0
        )
        recent = self.landing["price_quotes"].filter(
            f"quoted_at >= timestamp_seconds({first_day * DAY})"
        )
        historical = self.last_of_day.read().filter(f"day < {first_day}").drop("day")
        tickers = (
            parse_sheets(sheets)
            .selectExpr("explode(lines.ticker) AS ticker")
            .distinct()
        )
        return recent.unionByName(historical).join(
            broadcast_if_small(tickers), "ticker", "left_semi"
        )

    def _take(self, quotes: DataFrame) -> None:
        successful = (
            quotes.filter("rt_cd = '0'")
            .select("*", *named(day=_epoch_day_sql("quoted_at")))
            .to(self.last_of_day.schema)
        )
        self.last_of_day.merge(latest(successful, ["ticker", "day"], QUOTE_ORDER))


def _epoch_day_sql(timestamp_expr: str) -> str:
    return f"floor(unix_seconds({timestamp_expr}) / {DAY})"
