"""Identify the model portfolios that account owners follow by clustering their target weights."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenkeel.functions import named
from evenkeel.operators.reuse import broadcast_if_small, checkpoint

# Mistyped tickers make the vocabulary grow with the number of accounts. Feature hashing bounds the size
# of the centroids that k-means broadcasts; means and distances are then computed on the unhashed tickers.
NUM_TICKER_FEATURES = 1 << 14
PORTFOLIOS_PER_TASK = 500_000
MIN_TASKS = 4


def cluster_accounts(
    sheets: DataFrame, num_clusters: int = 8, num_restarts: int = 2
) -> DataFrame:
    """Assign a ``cluster_id`` to each account in the parsed ``sheets`` (one sheet per account).

    k-means runs on the distinct portfolios, weighted by account count. They are partitioned and
    sorted by content and the seeds are fixed, so the clustering is deterministic.
    """
    holdings_sql = "transform(filter(lines, l -> l.weight != 0), l -> struct(l.ticker AS ticker, l.weight AS weight))"
    accounts = checkpoint(
        sheets.select(
            "account_id",
            *named(ticker_count="line_count", weights=f"sort_array({holdings_sql})"),
        )
    )
    portfolios = accounts.groupBy("weights").agg(*named(accounts="double(count(*))"))
    num_portfolios = portfolios.count()
    if min(num_portfolios, num_clusters) < 2:
        return accounts.withColumn("cluster_id", F.lit(0))
    num_partitions = MIN_TASKS + num_portfolios // PORTFOLIOS_PER_TASK
    train_df = checkpoint(
        _with_features(
            portfolios.repartition(num_partitions, "weights").sortWithinPartitions(
                "weights"
            )
        )
    )
    # The block solver fails when initialization finds fewer than k distinct centroids.
    k_means = KMeans(
        k=num_clusters, weightCol="accounts", predictionCol="cluster_id", solver="row"
    )
    best_model = min(
        (k_means.setSeed(seed).fit(train_df) for seed in range(num_restarts)),
        key=lambda model: float(f"{model.summary.trainingCost:.9g}"),
    )
    return checkpoint(best_model.transform(_with_features(accounts)).drop("features"))


def _with_features(portfolios: DataFrame) -> DataFrame:
    """Hash ``weights`` into a sparse ``features`` vector, built through JSON to avoid a Python UDF."""
    index_sql = f"pmod(hash(w.ticker), {NUM_TICKER_FEATURES})"
    vector_sql = f"""named_struct(
        'type', 0, 'size', {NUM_TICKER_FEATURES}, 'indices', slots,
        'values', transform(slots, s -> aggregate(weights, 0D, (sum, w) -> sum + IF({index_sql} = s, w.weight, 0))))"""
    parsed = F.from_json(
        F.expr(f"to_json(struct({vector_sql} AS v))"),
        StructType().add("v", VectorUDT()),
    )
    return (
        portfolios.select(
            "*",
            *named(
                slots=f"sort_array(array_distinct(transform(weights, w -> {index_sql})))"
            ),
        )
        .withColumn("features", parsed["v"])
        .drop("slots")
    )


def compute_mean_weights(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's model portfolio: the mean weight per ticker over all of its accounts."""
    cluster_sizes = assignments.groupBy("cluster_id").agg(*named(accounts="count(*)"))
    return (
        assignments.selectExpr("cluster_id", "inline(weights)")
        .groupBy("cluster_id", "ticker")
        .agg(*named(total="sum(weight)"))
        .join(F.broadcast(cluster_sizes), "cluster_id")
        .select(
            "cluster_id", "ticker", "accounts", *named(mean_weight="total / accounts")
        )
    )


def compute_distances_to_mean(
    assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute each account's squared distance to its cluster centroid, joining only on the tickers it holds.

    Uses ``|x - m|^2 = |m|^2 + sum(x * (x - 2m))``, where tickers that are not held add nothing to the sum.
    """
    squared_norms = centroids.groupBy("cluster_id").agg(
        *named(mean_length="sum(mean_weight * mean_weight)")
    )
    return (
        assignments.selectExpr(
            "account_id", "ticker_count", "cluster_id", "inline_outer(weights)"
        )
        .join(broadcast_if_small(centroids), ["cluster_id", "ticker"], "left")
        .groupBy("account_id", "ticker_count", "cluster_id")
        .agg(*named(own_terms="coalesce(sum(weight * (weight - 2 * mean_weight)), 0)"))
        .join(F.broadcast(squared_norms), "cluster_id", "left")
        .select(
            "account_id",
            "ticker_count",
            "cluster_id",
            *named(squared_distance="greatest(own_terms + mean_length, 0D)"),
        )
    )
