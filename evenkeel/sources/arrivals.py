"""Incremental ingestion of landing tables by tracking which files a job has already processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from evenkeel.sources.files import exists
from evenkeel.sources.landing import Landing
from evenkeel.sources.tables import KeyedTable
from evenkeel.sources.workspace import Workspace

_FILE_SCHEMA = "path STRING, length BIGINT, modified BIGINT"


def ingest_new_files(
    landing: Landing,
    table: str,
    workspace: Workspace,
    target_name: str,
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Call ``process_batch`` with all rows and columns of the files added or modified since it last succeeded.

    ``target_name`` identifies the output that ``process_batch`` maintains. The callback is skipped if there
    are no such files. Delivery is at-least-once: files may be reprocessed after an interruption. Only the
    new files' metadata is collected to the driver.
    """
    spark = workspace.spark
    if not exists(spark, landing.path(table)):
        return
    processed_files = KeyedTable(
        spark, workspace.path("files_taken", target_name), _FILE_SCHEMA, key=["path"]
    )
    source_files = spark.read.load(landing.path(table), "binaryFile").selectExpr(
        "path", "length", "unix_micros(modificationTime) AS modified"
    )
    new_files = source_files.join(
        processed_files.read(), source_files.columns, "left_anti"
    ).collect()
    if new_files:
        process_batch(landing.read_files(table, [file.path for file in new_files]))
        processed_files.merge(
            spark.createDataFrame(new_files, _FILE_SCHEMA).coalesce(1)
        )
