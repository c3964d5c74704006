"""Predict session bounces from the features of each session's entry event."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.per_key import last_per_key
from landfall.storage import materialize, short_lived_scratch

CATEGORICAL_COLUMNS = ("site_id", "device", "traffic_source")
# Deduplication keeps the row that sorts last by these columns for each entry event.
ENTRY_ORDER = (
    "ingested_at",
    "event_time",
    "is_bounce",
    *CATEGORICAL_COLUMNS,
    "load_ms",
)
NUM_FEATURES = 2**12
# L2 regularization strength, in units of training examples. Shrinks rare sites toward the mean.
L2_PENALTY = 10


def filter_labelled_entries(web_events: DataFrame) -> DataFrame:
    """Return session entry events with a non-null event time and label. Supports streaming."""
    entries = web_events.filter("is_entry").dropna(subset=["event_time", "is_bounce"])
    return entries.select("event_id", *ENTRY_ORDER)


def get_latest_entries(entries: DataFrame) -> DataFrame:
    return last_per_key(entries, ["event_id"], ENTRY_ORDER)


def _with_load_time_bucket(entries: DataFrame) -> DataFrame:
    """Add ``load_level`` (log2 of seconds, to the nearest 0.25) and its floor, ``load_band``."""
    log2_seconds = F.log2((F.greatest("load_ms", F.lit(0)) + 1.0) / 1000)
    load_level = F.when(F.col("load_ms").isNotNull(), F.round(log2_seconds * 4) / 4)
    return entries.withColumns(
        {"load_level": load_level, "load_band": F.floor(load_level)}
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add a hashed ``features`` vector.

    Feature hashing needs no vocabulary, so null or unseen values don't contribute to the score.
    """
    categorical_columns = [*CATEGORICAL_COLUMNS, "load_band"]
    hasher = FeatureHasher(
        numFeatures=NUM_FEATURES,
        inputCols=[*categorical_columns, "load_level"],
        categoricalCols=categorical_columns,
        outputCol="features",
    )
    return hasher.transform(df)


@short_lived_scratch()
def train_bounce_model(entries: DataFrame, path: str) -> None:
    """Fit a logistic regression model to deduplicated entry events and save it to ``path``.

    Entries with the same features and label are pre-aggregated, so training iterates over a small
    set of weighted rows.
    """
    label = F.col("is_bounce").cast("double").alias("label")
    weighted_examples = (
        _with_load_time_bucket(entries)
        .groupBy(*CATEGORICAL_COLUMNS, "load_level", "load_band", label)
        .count()
    )
    # Add one featureless example per class so the fit is defined even for single-class input.
    prior = entries.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    training_data = materialize(
        weighted_examples.unionByName(prior, allowMissingColumns=True)
    )
    total_weight = training_data.agg(F.sum("count")).first()[0]
    estimator = LogisticRegression(
        weightCol="count",
        regParam=L2_PENALTY / total_weight,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    estimator.fit(_with_features(training_data)).save(path)


def with_bounce_score(entries: DataFrame, path: str) -> DataFrame:
    """Add ``bounce_score``, a probability from the model at ``path``. Supports streaming."""
    predictions = LogisticRegressionModel.load(path).transform(
        _with_features(_with_load_time_bucket(entries))
    )
    # Round because the last digits depend on the floating-point summation order during training.
    score = F.round(vector_to_array(F.col("probability"))[1], 6)
    return predictions.select(*entries.columns, score.alias("bounce_score"))
