"""A weakly supervised quality classifier that needs no labeled data.

Overlapping labeling functions vote on every document. Expectation-maximization estimates their
accuracies from the vote pattern counts and converts each document's votes into the probability that
it is good. These probabilities are the soft labels for a logistic regression on hashed features,
which produces the final scores and also covers texts on which the labeling functions abstain.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.llm.documents import bounded_sample, null_to_empty, apply_text_udf
from evenkeel.llm.label_model import LabelModel, fit_label_model
from evenkeel.llm.text_profile import (
    NUM_FEATURES,
    LABELING_FUNCTIONS,
    TextProfile,
    extract_hashed_features,
    votes,
)

QUALITY_THRESHOLD = 0.5
_MIN_TRAINING_CHARS = 150
_MIN_LABEL_UNCERTAINTY = 1e-3
_TRAINING_PARTITIONS = 4


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the linear classifier trained on its soft labels."""

    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, text: bytes) -> float:
        """Return the predicted probability, shrunk toward the class prior for short texts, which carry little signal."""
        profile = TextProfile(text)
        if not profile.visible:
            return 0.0
        indices, values = extract_hashed_features(profile)
        probability = (
            1 + math.tanh((self.intercept + self.weights[indices] @ values) / 2)
        ) / 2
        confidence = min(1.0, profile.visible / _MIN_TRAINING_CHARS)
        return confidence * probability + (1 - confidence) * self.label_model.good_share


def fit_quality(docs: DataFrame, max_examples: int = 10_000) -> QualityModel:
    """Fit the label model on all ``docs`` and the classifier on a sample of at most ``max_examples``.

    One count per vote pattern is collected to the driver: at most ``3 ** len(LABELING_FUNCTIONS)``
    rows. If the input has no text, the resulting model keeps every non-blank text.
    """
    vote_pattern = apply_text_udf(
        lambda text: votes(TextProfile(text)), "text", "array<tinyint>"
    )
    pattern_counts = sorted(
        docs.select(vote_pattern.alias("votes")).groupBy("votes").count().collect()
    )
    patterns = np.array([row.votes for row in pattern_counts], np.int8).reshape(
        -1, len(LABELING_FUNCTIONS)
    )
    label_model = fit_label_model(
        patterns, np.array([row["count"] for row in pattern_counts], float)
    )

    schema = StructType().add("good", "double").add("features", VectorUDT())
    examples = (
        bounded_sample(docs, "doc_id", max_examples)
        .select(null_to_empty("text").cast("binary").alias("text"))
        .mapInArrow(
            partial(_generate_soft_labels, label_model, to_arrow_schema(schema)), schema
        )
        .repartition(_TRAINING_PARTITIONS)
        .persist()
    )
    try:
        if examples.count() == 0:
            return QualityModel(label_model, np.zeros(NUM_FEATURES), 0.0)
        weighted_df = examples.selectExpr(
            "features", "stack(2, 1D, good, 0D, 1 - good) AS (label, weight)"
        )
        classifier = LogisticRegression(
            weightCol="weight", regParam=2e-5, standardization=False, maxIter=30
        ).fit(weighted_df)
    finally:
        examples.unpersist()
    return QualityModel(
        label_model, classifier.coefficients.toArray(), classifier.intercept
    )


def quality(text: Column | str, model: QualityModel) -> Column:
    """Return a column with the probability that the text as a whole is good quality."""
    return apply_text_udf(model.score, text, "double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``kept`` (``score >= QUALITY_THRESHOLD``).

    Null, empty and blank texts score 0; short texts are not penalized for length alone. Rows with null
    or duplicate ids are scored independently. Other columns are ignored; empty input gives an empty result.
    """
    return docs.select("doc_id", quality("text", model).alias("score")).withColumn(
        "kept", F.col("score") >= QUALITY_THRESHOLD
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` keeps, preserving all columns and avoiding a shuffle."""
    return docs.where(quality("text", model) >= QUALITY_THRESHOLD)


def _generate_soft_labels(
    model: LabelModel, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_example(profile: TextProfile) -> dict:
        indices, values = extract_hashed_features(profile)
        unique_indices, inverse = np.unique(indices, return_inverse=True)
        summed_values = np.bincount(inverse, values)
        sparse_vector = {
            "type": 0,
            "size": NUM_FEATURES,
            "indices": unique_indices.astype(np.int32),
            "values": summed_values,
        }
        soft_label = np.clip(
            model.posterior(np.array(votes(profile))),
            _MIN_LABEL_UNCERTAINTY,
            1 - _MIN_LABEL_UNCERTAINTY,
        )
        return {"good": soft_label, "features": sparse_vector}

    for batch in batches:
        profiles = (TextProfile(text.as_py()) for text in batch["text"])
        yield pa.RecordBatch.from_pylist(
            [build_example(profile) for profile in profiles if profile.visible], schema
        )
