"""Estimate drift by fitting a linear trend to each publisher's readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopeak.functions.times import DAY_MS, MICROS_PER_MS
from thermopeak.operators.repeats import deduplicate_messages


def fit_drift(readings: DataFrame, min_span_ms: int = DAY_MS) -> DataFrame:
    """Fit a least-squares trend for each publisher whose readings span at least ``min_span_ms``.

    Spark's regression aggregate merges centred moments, so it is numerically stable for large
    epoch timestamps and needs only one pass.
    """
    micros = F.unix_micros("arrived_at")
    has_variance = F.min("reading") < F.max("reading")
    slope = F.when(has_variance, F.regr_slope("reading", micros)).otherwise(0.0)
    last_offset_micros = F.max(micros) - F.avg(micros.cast("decimal(19, 0)"))
    return (
        deduplicate_messages(readings)
        .groupBy("publisher_id")
        .agg(
            F.count("*").alias("readings"),
            (slope * (DAY_MS * MICROS_PER_MS)).alias("degrees_per_day"),
            (F.avg("reading") + slope * last_offset_micros).alias("fitted_last"),
            (F.max(micros) - F.min(micros)).alias("span"),
        )
        .filter(F.col("span") >= min_span_ms * MICROS_PER_MS)
        .drop("span")
    )
