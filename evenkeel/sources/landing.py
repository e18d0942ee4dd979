"""Readers for the landing zone: accounts, allocation sheets, broker responses and the trade log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenkeel.functions import named
from evenkeel.functions.clock import kst_date
from evenkeel.session import apply_defaults
from evenkeel.sources.files import (
    exists,
    has_few_splits,
    is_file,
    join_path,
    empty_dataframe,
)
from evenkeel.sources.schemas import LANDING_SCHEMAS
from evenkeel.sources.workspace import Workspace

# Tables whose rows take far longer to parse than to read.
EXPENSIVE_TO_PARSE_TABLES = ("allocation_sheets", "balance_pages")
ROW_GROUP_BYTES = 128 << 20
# The job's log may also contain rows imported from the landed log; those have a null request_id.
_HAS_REQUEST_ID = "request_id IS NOT NULL"


class Landing:
    """Typed access to ``<folder>/<table>.parquet``, which is a Parquet file or a directory of them.

    ``landing["price_quotes"]`` reads a table in batch mode and ``landing.stream("price_quotes")``
    reads it as a stream. If set, ``files_per_batch`` limits the number of new files per micro-batch.

    ``log_dir`` is the workspace of a rebalancing job. If set, the trade log also includes that job's runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        files_per_batch: int | None = None,
        log_dir: str | None = None,
    ):
        self.spark = apply_defaults(spark)
        self.folder = folder
        self.files_per_batch = files_per_batch
        self._job_log = Workspace(spark, log_dir).log_table() if log_dir else None

    def __getitem__(self, table: str) -> DataFrame:
        """Read a landed table. Only the trade log may be missing, as it does not exist before the first run."""
        if self._is_missing_log(table):
            df = empty_dataframe(self.spark, LANDING_SCHEMAS[table])
        else:
            df = self._on_every_core(
                table,
                self.spark.read.schema(LANDING_SCHEMAS[table]).parquet(
                    self.path(table)
                ),
            )
        if table == "trade_log" and self._job_log:
            return df.union(
                self._job_log.read().filter(_HAS_REQUEST_ID).select(*df.columns)
            )
        return df

    def stream(self, table: str) -> DataFrame:
        """Read a landed table as a file stream."""
        if table != "trade_log" or not self._job_log:
            return self._stream_files(table)
        job_log_df = (
            self._job_log.stream()
            .filter(_HAS_REQUEST_ID)
            .select("*", *named(reg_date=kst_date("update_dt")))
        )
        job_log_df = job_log_df.select(
            *StructType.fromDDL(LANDING_SCHEMAS[table]).names
        )
        return (
            job_log_df
            if self._is_missing_log(table)
            else job_log_df.union(self._stream_files(table))
        )

    def read_files(self, table: str, files: list[str]) -> DataFrame:
        """Read the given files of a landed table, with its declared columns plus any extra ones in the files."""
        declared_schema = StructType.fromDDL(LANDING_SCHEMAS[table])
        options = (
            {}
            if is_file(self.spark, self.path(table))
            else {"basePath": self.path(table)}
        )
        inferred_schema = self.spark.read.load(
            files, "parquet", mergeSchema=True, **options
        ).schema
        extra_fields = [
            column
            for column in inferred_schema
            if column.name.lower() not in declared_schema.names
        ]
        return self.spark.read.load(
            files, "parquet", StructType([*declared_schema, *extra_fields]), **options
        )

    def path(self, table: str) -> str:
        return join_path(self.folder, f"{table}.parquet")

    def _is_missing_log(self, table: str) -> bool:
        return table == "trade_log" and not exists(self.spark, self.path(table))

    def _stream_files(self, table: str) -> DataFrame:
        reader = self.spark.readStream.schema(LANDING_SCHEMAS[table])
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        path = self.path(table)
        if is_file(self.spark, path):
            # The streaming file source rejects a single-file path but accepts a glob that matches it.
            path = join_path(self.folder, f"{{{table}.parquet}}")
        return self._on_every_core(table, reader.parquet(path))

    def _on_every_core(self, table: str, df: DataFrame) -> DataFrame:
        """Repartition an expensive-to-parse table if it is too small to give each core a row group."""
        cores = self.spark.sparkContext.defaultParallelism
        if table in EXPENSIVE_TO_PARSE_TABLES and has_few_splits(
            self.spark, self.path(table), cores, ROW_GROUP_BYTES
        ):
            return df.repartition(cores)
        return df
