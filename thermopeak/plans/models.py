"""Plans that model publisher temperatures. Predictive models hold out the latest day."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.models import anomalies, clusters, faults, forecast
from thermopeak.models.drift import fit_drift
from thermopeak.models.holdout import get_last_day_start
from thermopeak.models.level_shifts import find_steady_segments
from thermopeak.operators.maxima import window_max
from thermopeak.operators.readings import (
    filter_plausible_readings,
    extract_publisher_readings,
)
from thermopeak.session import materialize, resolve_work_folder
from thermopeak.sources.feeds import read_table
from thermopeak.sources.tables import overwrite_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_publisher_readings(read_table(spark, data_dir, "queue_messages"))


def _new_model_path(spark: SparkSession, work_dir: str | None) -> str:
    return f"{resolve_work_folder(spark, work_dir)}/model-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each publisher's maxima into steady segments to locate lasting level shifts."""
    return find_steady_segments(
        window_max(
            filter_plausible_readings(_load_readings(spark, data_dir)), ["publisher_id"]
        )
    )


def publisher_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each publisher's trend in degrees per day to detect sensor drift and failing cooling."""
    return fit_drift(filter_plausible_readings(_load_readings(spark, data_dir)))


def publisher_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group publishers into four clusters by level and variability to see which can share a limit."""
    profiles = clusters.build_publisher_profiles(
        filter_plausible_readings(_load_readings(spark, data_dir))
    )
    return clusters.cluster_profiles(profiles)


def window_anomalies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and store each publisher's baseline maximum, and flag anomalies on the latest day."""
    maxima = materialize(window_max(_load_readings(spark, data_dir), ["publisher_id"]))
    start_ms = F.col("window_start_ms")
    is_holdout = start_ms >= get_last_day_start(maxima, start_ms)
    baselines = anomalies.fit_baselines(maxima.filter(~is_holdout))
    stored_baselines = overwrite_table(
        baselines, f"{resolve_work_folder(spark, work_dir)}/baselines"
    )
    return anomalies.score_windows(maxima.filter(is_holdout), stored_baselines)


def next_max_forecast(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save a model to forecast the next five-second maximum, and score the latest day."""
    readings = filter_plausible_readings(_load_readings(spark, data_dir))
    is_holdout = F.col("window_start_ms") >= get_last_day_start(
        readings, F.unix_millis("arrived_at")
    )
    features = materialize(forecast.build_forecast_features(readings))
    training_data = features.filter(~is_holdout)
    model_path = None
    if not training_data.isEmpty():
        model_path = _new_model_path(spark, work_dir)
        forecast.train_forecast(training_data, model_path)
    return forecast.predict_maxima(features.filter(is_holdout), model_path)


def fault_classifier(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier on technician verdicts, and score the latest day's inspections."""
    inspections = read_table(spark, data_dir, "inspections")
    start_ms = F.unix_millis("from_ts")
    is_holdout = start_ms >= get_last_day_start(inspections, start_ms)
    features = materialize(
        faults.build_inspection_features(inspections, _load_readings(spark, data_dir))
    )
    model_path = _new_model_path(spark, work_dir)
    faults.train_classifier(features.filter(~is_holdout), model_path)
    predictions = faults.predict_verdicts(features.filter(is_holdout), model_path)
    return predictions.select("inspection_id", "readings", "verdict", "predicted")
