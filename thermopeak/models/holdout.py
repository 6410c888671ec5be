"""Time-based holdout that excludes the latest day from training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopeak.functions.times import DAY_MS, floor_to


def get_last_day_start(df: DataFrame, epoch_ms: Column) -> int:
    """Return the start of the latest UTC day in ``epoch_ms``, or 0 if ``df`` is empty."""
    return df.agg(F.max(floor_to(epoch_ms, DAY_MS))).first()[0] or 0
