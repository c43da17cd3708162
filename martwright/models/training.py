"""Shared helpers for model training, persistence and scoring."""

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, log1p

from martwright.functions.dates import months_before
from martwright.staging import staged

HELD_OUT_MONTHS = 6
NUM_HASH_FEATURES = 1024


def training_cutoff(as_of: date) -> date:
    """Return the UTC date that splits earlier training data from later holdout data."""
    return months_before(as_of, HELD_OUT_MONTHS)


def save_and_reload(model: PipelineModel, output_dir: str, name: str) -> PipelineModel:
    """Save `model` as a new version under `models/<name>` and return the reloaded copy.

    Scoring with the reloaded copy guarantees that the scores come from the saved model.
    """
    path = f"{output_dir}/models/{name}/{uuid4().hex}"
    model.save(path)
    return PipelineModel.load(path)


def with_prior_rows(examples: DataFrame, labels: Sequence[float]) -> DataFrame:
    """Add one row with null features per label, so a model can be fitted on little or no data."""
    prior_rows = examples.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias("label")
    )
    return examples.unionByName(prior_rows, allowMissingColumns=True)


def fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit a logistic regression of `label` on hashed `feature_cols`.

    Feature hashing needs no vocabulary and handles null and unseen values. Identical examples are
    aggregated into weighted rows, so with coarse features each optimiser iteration scans few rows.
    """
    weighted_examples = (
        with_prior_rows(examples, [0.0, 1.0]).groupBy(*feature_cols, "label").count()
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        ),
        LogisticRegression(
            family="binomial", weightCol="count", regParam=0.002, tol=1e-5
        ),
    ]
    with staged(weighted_examples) as staged_examples:
        return Pipeline(stages=stages).fit(staged_examples)


def predicted_probability() -> Column:
    return vector_to_array(col("probability"))[1]


def safe_log1p(value: Column) -> Column:
    """Return ln(1 + value), treating null and negative values as 0."""
    return log1p(greatest(value, lit(0)))
