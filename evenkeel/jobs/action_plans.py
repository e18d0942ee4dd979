"""Publish retirement account plans as text tables for their owners to trade manually."""

from pyspark.sql import DataFrame

from evenkeel.functions import named
from evenkeel.functions.formats import plain
from evenkeel.plans.lines import PLAN_COLUMNS
from evenkeel.sources.files import CSV
from evenkeel.sources.tables import KeyedTable
from evenkeel.sources.workspace import Workspace

CSV_COLUMN_EXPRS = {
    "line_no": "plan_order + 1",
    **{name: name for name in PLAN_COLUMNS if name != "plan_order"},
    "requested_at_micros": "unix_micros(requested_at)",
}


class ActionPlanStore:
    """CSV table of each account's current plan. All columns are strings, and nulls are stored as ''."""

    def __init__(self, workspace: Workspace):
        self.table = KeyedTable(
            workspace.spark,
            workspace.path("action_plans"),
            ", ".join(f"{name} STRING" for name in CSV_COLUMN_EXPRS),
            CSV,
            key=["account_id"],
            newest=["bigint(requested_at_micros)", "bigint(request_id)"],
        )

    def publish(self, plan: DataFrame) -> None:
        """Upsert the plans of the accounts in ``plan``, which must contain the lines of one request per account."""
        formatted_doubles = {
            name: plain(name) for name, dtype in plan.dtypes if dtype == "double"
        }
        string_exprs = {
            name: f"coalesce(string({formatted_doubles.get(name, expr)}), '')"
            for name, expr in CSV_COLUMN_EXPRS.items()
        }
        self.table.merge(plan.select(*named(**string_exprs)))

    def read(self) -> DataFrame:
        """Return the published plan lines as strings."""
        return self.table.read().fillna("")
