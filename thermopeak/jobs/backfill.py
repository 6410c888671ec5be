"""Backfill window maxima and rollup tables from stored queue readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopeak.defaults import WINDOW_MS
from thermopeak.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from thermopeak.operators.maxima import window_max, with_window_end
from thermopeak.operators.series import roll_up, compute_window_totals
from thermopeak.sources.tables import overwrite_table

GRAINS_MS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}


def backfill_maxima(
    readings: DataFrame, path: str, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute the maximum of each window and overwrite the table at ``path``."""
    maxima = with_window_end(window_max(readings, size_ms=size_ms), size_ms)
    return overwrite_table(
        maxima.select("window_start_ms", "window_end_ms", "max_reading"), path
    )


def write_rollups(readings: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write one table per grain to ``output_dir``, each aggregated from the next finer grain."""
    mean = F.col("sum_window_max") / F.col("active_windows")
    source_df = compute_window_totals(readings)
    tables = {}
    for grain, period_ms in GRAINS_MS.items():
        rollup_df = roll_up(source_df, period_ms).withColumn("mean_window_max", mean)
        source_df = tables[grain] = overwrite_table(rollup_df, f"{output_dir}/{grain}")
    return tables
