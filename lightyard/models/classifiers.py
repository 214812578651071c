"""Logistic regression models that detect faulty spectra and predict poll failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    lit,
    log,
    log1p,
    struct,
    zeroifnull,
)

from lightyard.feeds import WAVE_SHAPER
from lightyard.functions.outcomes import OK
from lightyard.functions.times import MINUTE, seconds_between
from lightyard.models import baselines
from lightyard.operators.availability import poll_outcomes
from lightyard.operators.history import SNAPSHOT_KEY
from lightyard.operators.series import Series, with_running_aggregates
from lightyard.storage import Folder

# The prior that smooths each device's failure rate, and its weight as a pseudocount of polls.
_PRIOR_FAILURE_RATE = 0.05
_PRIOR_POLLS = 10
# Time constant of the exponential decay applied to the previous poll's outcome.
_LOOKBACK_SECONDS = 5 * MINUTE


def _features(columns: Sequence[Column]) -> Column:
    return array(*(column.cast("double") for column in columns)).alias("features")


def fault_examples(
    inputs: DataFrame, slot_baselines: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return labeled snapshots with ``features`` measuring deviation from ``slot_baselines``."""
    latest_labels = baselines.latest_labels(labels)
    labeled_inputs = inputs.join(latest_labels, list(SNAPSHOT_KEY), "left_semi")
    return (
        baselines.deviation_features(labeled_inputs, slot_baselines)
        .join(latest_labels, list(SNAPSHOT_KEY))
        .select(
            *SNAPSHOT_KEY,
            "faulty",
            _features([log1p(name) for name in baselines.FEATURES]),
        )
    )


def poll_examples(responses: DataFrame) -> DataFrame:
    """Return each poll with a ``failed`` label and ``features`` from its device's earlier polls."""
    polls = poll_outcomes(responses).withColumn(
        "failed", (col("outcome") != OK).cast("int")
    )
    poll_counts = polls.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("n"), F.sum("failed").alias("n_failed")
    )
    failed_fraction = (col("n_failed") / col("n")).alias("share")
    running_stats = with_running_aggregates(
        poll_counts,
        Series.by_time(["device_id"], "polled_at"),
        {
            "polls": (F.sum, col("n")),
            "failures": (F.sum, col("n_failed")),
            "last": (F.max, struct("polled_at", failed_fraction)),
        },
    )
    failure_rate = (zeroifnull("failures") + _PRIOR_FAILURE_RATE * _PRIOR_POLLS) / (
        zeroifnull("polls") + _PRIOR_POLLS
    )
    gap_seconds = seconds_between(col("last.polled_at"), col("polled_at"))
    features = [
        zeroifnull(col("last.share") * exp(-gap_seconds / _LOOKBACK_SECONDS)),
        log(failure_rate / (1 - failure_rate)),
        col("kind") == WAVE_SHAPER.kind,
    ]
    return polls.join(running_stats, list(SNAPSHOT_KEY)).select(
        "response_id", *SNAPSHOT_KEY, "failed", _features(features)
    )


def train(examples: DataFrame, label_col: str, path: str) -> None:
    """Fit a logistic regression to the examples' ``features`` and save it to a new directory."""
    estimator = LogisticRegression(
        labelCol=label_col, family="binomial", regParam=1e-3, tol=1e-4
    )
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    with Folder(examples.sparkSession, path).drafted() as staging_dir:
        model.save(staging_dir.path)


def predict(examples: DataFrame, path: str) -> DataFrame:
    """Replace ``features`` with the ``probability`` predicted by the saved model.

    The probability is rounded because its last digits depend on summation order during training.
    """
    model = LogisticRegressionModel.load(path)
    scored = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    probability = F.round(vector_to_array("probability")[1], 6)
    return scored.select(
        *examples.drop("features").columns, probability.alias("probability")
    )


def train_and_predict(
    examples: DataFrame, label_col: str, cutoff: Column, path: str
) -> DataFrame:
    """Train on examples polled up to ``cutoff`` and score later ones (0.5 if no training data)."""
    train_examples = examples.filter(col("polled_at") <= cutoff)
    test_examples = examples.filter(col("polled_at") > cutoff)
    if train_examples.isEmpty():
        return test_examples.drop("features").withColumn("probability", lit(0.5))
    train(train_examples, label_col, path)
    return predict(test_examples, path)
