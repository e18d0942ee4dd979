"""Checkpoint intermediate results so that they survive executor loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.session import default_setting, get_shared_dir

BROADCAST_ROWS = 1_000_000


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the cluster's shared directory and truncate the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_partitioned(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and preserve the partitioning, so a later join on the same key avoids a shuffle.

    Spark records the partitioning only for non-adaptive plans, so no join in ``rows`` may rely on AQE skew handling.
    """
    with default_setting(rows.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return checkpoint(rows)


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow join input and hint a broadcast join up to ``max_rows`` rows, else a sort-merge join."""
    checkpointed_df = checkpoint(rows)
    return (
        F.broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df.hint("merge")
    )
