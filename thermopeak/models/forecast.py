"""Forecast a publisher's next window maximum from its previous three windows.

A single ridge regression is shared by all publishers. It learns how far a maximum reverts towards
the recent maxima and towards its own window's mean, which a spike greatly exceeds. The features and
label are differences, so the model generalizes across sensors at very different temperatures.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopeak.defaults import WINDOW_MS
from thermopeak.functions.times import window_start
from thermopeak.operators.maxima import with_lag_lead
from thermopeak.operators.repeats import deduplicate_messages

HISTORY_WINDOWS = 3
# A few spikes account for most of the squared error; strong regularization limits their influence.
RIDGE_PENALTY = 2.0


def build_forecast_features(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Compute ``previous_max``, ``actual_max`` and ``features`` for windows with a full history."""
    windows = (
        deduplicate_messages(readings)
        .groupBy("publisher_id", window_start("arrived_at", size_ms))
        .agg(F.max("reading").alias("actual_max"), F.avg("reading").alias("mean"))
    )
    lookback_ms = HISTORY_WINDOWS * size_ms
    lagged_maxima = {
        f"max_{n}": F.lag("actual_max", n) for n in range(1, HISTORY_WINDOWS + 1)
    }
    with_history = with_lag_lead(
        windows,
        ["publisher_id"],
        lookback_ms,
        oldest=F.lag("window_start_ms", HISTORY_WINDOWS),
        previous_mean=F.lag("mean"),
        **lagged_maxima,
    )
    previous_max = F.col("max_1")
    avg_max = sum(F.col(name) / HISTORY_WINDOWS for name in lagged_maxima)
    return with_history.filter(
        F.col("oldest") == F.col("window_start_ms") - lookback_ms
    ).select(
        "publisher_id",
        "window_start_ms",
        previous_max.alias("previous_max"),
        "actual_max",
        F.array(avg_max - previous_max, F.col("previous_mean") - previous_max).alias(
            "features"
        ),
    )


def train_forecast(features_df: DataFrame, model_path: str) -> None:
    """Fit and save the model. The input must be non-empty and ``model_path`` must not exist."""
    training = _vectorize_features(features_df).withColumn(
        "label", F.col("actual_max") - F.col("previous_max")
    )
    LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(training).save(
        model_path
    )


def predict_maxima(features_df: DataFrame, model_path: str | None) -> DataFrame:
    """Replace ``features`` with ``predicted_max``, using ``previous_max`` if there is no model."""
    if model_path is None:
        scored = features_df.withColumn("prediction", F.lit(0.0))
    else:
        scored = LinearRegressionModel.load(model_path).transform(
            _vectorize_features(features_df)
        )
    predicted = F.col("previous_max") + F.col("prediction")
    return scored.withColumn("predicted_max", predicted).drop("features", "prediction")


def _vectorize_features(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("features", array_to_vector(F.col("features")))
