"""Trade log storage and row types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import named
from evenkeel.functions.clock import kst_date
from evenkeel.operators.columns import quoted
from evenkeel.sources.arrivals import ingest_new_files
from evenkeel.sources.landing import Landing
from evenkeel.sources.workspace import Workspace

# Legacy rows that predate run markers have a null row_type.
IS_KNOWN_TYPE = "(row_type IS NULL OR row_type IN ('run_marker', 'trade'))"
IS_START = "run_status = 'started'"
IS_FINISH = "(row_type = 'trade' OR run_status = 'completed')"

_RUN_COLUMNS = ("request_id", "account_id", "account_type", "requested_at")

# Derived deterministically from the request so that task and job retries produce the same ID.
RUN_ID = "md5(concat_ws('/', 'run', account_id, request_id, unix_micros(requested_at)))"


class TradeLog:
    """An append-only log, partitioned by KST date, with additive schema evolution.

    A run's rows are numbered by ``entry_no``: the start marker, the plan lines, then the completion
    marker. This lets a restarted job append only the missing rows.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.table = workspace.log_table()

    def read(self) -> DataFrame:
        return self.table.read()

    def own_rows(self) -> DataFrame:
        """Return the rows written by this job's runs, excluding imported history."""
        return self.read().filter("request_id IS NOT NULL")

    def adopt(self, history: DataFrame) -> None:
        """Import whole date partitions of an existing log with all columns. Reruns append only missing rows."""
        if self.table.exists():
            imported = (
                self.read()
                .filter("request_id IS NULL")
                .filter(_date_partition_filter(history))
            )
            with_new_columns = imported.unionByName(
                history.limit(0), allowMissingColumns=True
            )
            history = history.exceptAll(
                with_new_columns.select(*map(quoted, history.columns))
            )
        self.table.append(history)

    def adopt_landed(self, landing: Landing) -> None:
        """Import the partitions of the landed log that have received new files since the last import."""

        def import_batch(new_rows: DataFrame) -> None:
            landed_log = landing.spark.read.schema(new_rows.schema).parquet(
                landing.path("trade_log")
            )
            self.adopt(landed_log.filter(_date_partition_filter(new_rows)))

        ingest_new_files(
            landing, "trade_log", self.workspace, "trade_log", import_batch
        )

    def mark_started(self, runs: DataFrame, is_replay: bool = True) -> None:
        """Append start markers for ``runs`` before they place orders, so that crashes can be detected."""
        self.table.append_new(build_run_markers(runs, "started"), is_replay)

    def add_trades(self, results: DataFrame, is_replay: bool = True) -> None:
        """Append every plan line with its order, including lines that needed no order. New columns are preserved."""
        self.table.append_new(
            _add_run_metadata(results, row_type="'trade'", entry_no="plan_order + 1"),
            is_replay,
        )

    def mark_completed(self, runs: DataFrame, is_replay: bool = True) -> None:
        """Append each run's completion marker, the last of its ``rows_logged`` rows."""
        self.table.append_new(build_run_markers(runs, "completed"), is_replay)


def build_run_markers(runs: DataFrame, status: str) -> DataFrame:
    """Build a marker row for each run with the given ``status``, either ``started`` or ``completed``."""
    numbered = runs.select(
        *_RUN_COLUMNS,
        *named(entry_no="0" if status == "started" else "rows_logged - 1"),
    )
    return _add_run_metadata(
        numbered, row_type="'run_marker'", run_status=f"'{status}'"
    )


def _date_partition_filter(df: DataFrame) -> Column:
    return F.col("reg_date").isin(
        [day for (day,) in df.select("reg_date").distinct().collect()]
    )


def _add_run_metadata(df: DataFrame, **extra_columns: str) -> DataFrame:
    metadata = named(
        run_id=RUN_ID,
        update_dt="requested_at",
        reg_date=kst_date("requested_at"),
        **extra_columns,
    )
    return df.select("*", *metadata).drop("requested_at")


def compute_column_coverage(log: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Count non-null values per partition for each of ``columns``, which were added to the schema over time."""
    return log.groupBy("reg_date").agg(
        *named(
            total_rows="count(*)",
            **{f"with_{name}": f"count({name})" for name in columns},
        )
    )
