"""Model that predicts which orders the broker will reject."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import named
from evenkeel.functions.clock import kst_minute_of_day
from evenkeel.functions.numbers import finite_or_zero
from evenkeel.operators.reuse import checkpoint

MARKET_OPEN_MINUTE = 9 * 60

# Use only data available before an order is sent. Features are low-cardinality and roughly unit scale.
FEATURES = {
    "listing": "ticker",
    "side": "required_transaction",
    "before_open": f"double({kst_minute_of_day('update_dt')} < {MARKET_OPEN_MINUTE})",
    "side_at_capacity": "IF(requested_quantity >= enable_quantity, required_transaction, NULL)",
    "was_cut": "double((requested_quantity < required_quantity) IS TRUE)",
    "order_size": finite_or_zero(
        "rint(2 * log10(requested_quantity * current_price / 1e5)) / 2"
    ),
}

# Feature hashing keeps the model size fixed and handles tickers not seen in training.
NUM_HASHED_FEATURES = 1 << 14
# L2 regularization strength as a pseudo-count, so its effect shrinks as the training set grows.
PRIOR_COUNT = 1.0
MIN_REG_PARAM = 1e-7


def answered_orders(trade_log: DataFrame) -> DataFrame:
    """Return distinct sent orders that got a response, with the ``refused`` label and ``FEATURES``."""
    return (
        trade_log.filter("row_type = 'trade' AND ticker IS NOT NULL")
        .filter("requested_quantity > 0 AND is_success IS NOT NULL")
        .distinct()
        .select(
            "account_id",
            "update_dt",
            "ticker",
            *named(refused="NOT is_success", **FEATURES),
        )
    )


def fit_refusal_model(orders: DataFrame) -> PipelineModel:
    """Fit a logistic regression, or a constant-rate model if ``orders`` does not contain both classes.

    Identical examples are aggregated and weighted by their count. The history is therefore read
    once, and the solver iterates over a table whose size depends only on the number of tickers.
    """
    training_df = checkpoint(
        orders.groupBy(*FEATURES, *named(label="double(refused)")).agg(
            *named(examples="double(count(*))")
        )
    )
    num_examples, refusal_rate = training_df.agg(
        *named(
            total="sum(examples)",
            rate="coalesce(sum(label * examples) / sum(examples), 0)",
        )
    ).first()
    if refusal_rate in (0, 1):
        constant_model = SQLTransformer(
            statement=f"SELECT *, {refusal_rate}D AS refusal_chance FROM __THIS__"
        )
        return PipelineModel([constant_model])
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="examples",
        regParam=max(PRIOR_COUNT / num_examples, MIN_REG_PARAM),
        standardization=False,
        maxIter=40,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def score_refusals(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Score each order with the probability that the broker rejects it."""
    scored_df = model.transform(orders)
    if "probability" in scored_df.columns:
        scored_df = scored_df.withColumn(
            "refusal_chance", vector_to_array(F.col("probability"))[1]
        )
    return scored_df.select(
        "account_id", "update_dt", "ticker", "refused", "refusal_chance"
    )
