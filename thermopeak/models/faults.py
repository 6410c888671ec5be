"""Classify sensors as healthy, stuck, noisy or spiking, using technician verdicts as labels.

Features are based on steps, the absolute differences between consecutive readings. A stuck sensor
has none, a noisy one has many moderate steps and a spiking one has a few large steps. Steps are
independent of the absolute temperature and largely unaffected by slow drift.
"""

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopeak.functions.times import MICROS_PER_MS, MINUTE_MS
from thermopeak.operators.ordered import SUM, previous, scan, agg_cumulative
from thermopeak.session import materialize
from thermopeak.sources.files import Folder
from thermopeak.sources.schemas import MESSAGE_ORDER

HEALTHY_LABEL = "ok"

# Each feature is the fraction of steps exceeding one of these thresholds, in degrees.
STEP_SIZES = (0, 2, 4, 8, 16, 32)
# Steps across longer gaps are ignored because they do not reflect sensor health.
MAX_STEP_GAP_MS = MINUTE_MS
# Labels are noisy; L2 regularization limits overfitting on small training sets.
RIDGE_PENALTY = 0.01

# Timeline row types. Boundaries sort before readings, so intervals are half-open: [start, end).
_START, _END, _READING = range(3)

_LABELS_FILE = "verdicts.json"


def build_inspection_features(
    inspections: DataFrame, readings: DataFrame, min_readings: int = 10
) -> DataFrame:
    """Return inspections covering at least ``min_readings``, adding ``readings`` and ``features``.

    Counts for an interval are the cumulative counts at its end minus those at its start. This
    handles long or overlapping intervals without a range join to the readings.
    """
    boundaries = inspections.filter(F.col("to_ts") > F.col("from_ts")).select(
        "publisher_id",
        F.col("inspection_id").alias("id"),
        F.stack(F.lit(2), "from_ts", F.lit(_START), "to_ts", F.lit(_END)).alias(
            "at", "kind"
        ),
    )
    timeline = materialize(_compute_reading_deltas(readings)).unionByName(
        boundaries, allowMissingColumns=True
    )
    is_reading = F.col("kind") == _READING
    sign = F.when(F.col("kind") == _END, 1).otherwise(-1)

    step_conditions = {f"over_{size}": F.col("step") > size for size in STEP_SIZES}
    conditions = {"readings": is_reading, **step_conditions}
    running_counts = {
        name: agg_cumulative(SUM, cond.cast("long"))
        for name, cond in conditions.items()
    }
    totals = (
        scan(timeline, ["publisher_id"], ["at", "kind", "id"], **running_counts)
        .filter(~is_reading)
        .groupBy(F.col("id").alias("inspection_id"))
        .agg(*(F.sum(sign * F.zeroifnull(name)).alias(name) for name in conditions))
        .filter(F.col("readings") >= min_readings)
    )
    features = F.array(*(F.try_divide(name, "readings") for name in step_conditions))
    return inspections.join(totals, "inspection_id").select(
        *inspections.columns, "readings", array_to_vector(features).alias("features")
    )


def _compute_reading_deltas(readings: DataFrame) -> DataFrame:
    previous_row = previous(F.struct("arrived_at", "reading"))
    gap_micros = F.unix_micros("arrived_at") - F.unix_micros("last.arrived_at")
    step = F.abs(F.col("reading").cast("long") - F.col("last.reading"))
    return scan(readings, ["publisher_id"], MESSAGE_ORDER, last=previous_row).select(
        "publisher_id",
        F.col("message_id").alias("id"),
        F.col("arrived_at").alias("at"),
        F.lit(_READING).alias("kind"),
        F.when(gap_micros <= MAX_STEP_GAP_MS * MICROS_PER_MS, step).alias("step"),
    )


def train_classifier(features_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the labelled inspections and save it to a new path.

    Class weights are balanced so that common verdicts do not dominate rare faults.
    """
    labelled = features_df.filter(F.col("verdict").isNotNull())
    counts = dict(sorted(labelled.groupBy("verdict").count().collect()))
    verdicts = list(counts) or [HEALTHY_LABEL]
    if len(verdicts) > 1:
        label = (F.array_position(F.lit(verdicts), F.col("verdict")) - 1).cast("int")
        weights = F.lit([max(counts.values()) / count for count in counts.values()])
        training = labelled.select(
            "features", label.alias("label"), weights[label].alias("weight")
        )
        regression = LogisticRegression(
            regParam=RIDGE_PENALTY, maxIter=20, weightCol="weight"
        )
        regression.fit(training).save(f"{model_path}/regression")
    Folder(features_df.sparkSession, model_path).write_text(
        _LABELS_FILE, json.dumps(verdicts)
    )


def predict_verdicts(features_df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``predicted`` column with the saved model's verdict."""
    verdicts = json.loads(
        Folder(features_df.sparkSession, model_path).read_text(_LABELS_FILE)
    )
    if len(verdicts) == 1:
        return features_df.withColumn("predicted", F.lit(verdicts[0]))
    scored = LogisticRegressionModel.load(f"{model_path}/regression").transform(
        features_df
    )
    predicted = F.lit(verdicts)[F.col("prediction").cast("int")]
    return scored.select(*features_df.columns, predicted.alias("predicted"))
