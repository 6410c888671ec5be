"""Detect anomalous window maxima relative to each publisher's baseline.

The baseline is the median and the spread is the median absolute deviation (MAD). Both are robust
to outliers in the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_baselines(maxima: DataFrame, min_windows: int = 12) -> DataFrame:
    """Compute ``baseline`` and ``spread`` (minimum 1 degree) per publisher with enough history."""
    histogram = maxima.groupBy("publisher_id", "max_reading").count()
    baselines = (
        histogram.groupBy("publisher_id")
        .agg(
            F.percentile("max_reading", 0.5, F.col("count")).alias("baseline"),
            F.sum("count").alias("windows"),
        )
        .filter(F.col("windows") >= min_windows)
    )
    mad = F.percentile(
        F.abs(F.col("max_reading") - F.col("baseline")), 0.5, F.col("count")
    )
    return (
        histogram.join(baselines, "publisher_id")
        .groupBy("publisher_id", "baseline")
        .agg(F.greatest(mad, F.lit(1.0)).alias("spread"))
    )


def score_windows(
    maxima: DataFrame, baselines: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Add ``score`` and ``anomalous`` to the maxima of publishers that have a baseline."""
    score = (F.col("max_reading") - F.col("baseline")) / F.col("spread")
    return maxima.join(baselines, "publisher_id").withColumns(
        {"score": score, "anomalous": F.abs(score) > threshold}
    )
