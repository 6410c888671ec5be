"""Incremental daily load of topic readings into a sensor maxima table, with change history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopeak.defaults import TOPIC_WINDOW_MS
from thermopeak.functions.times import utc_day
from thermopeak.operators.maxima import window_max
from thermopeak.session import scratch_folder
from thermopeak.sources.tables import Log, Table, overwrite_table

MAXIMA_SCHEMA = "sensor_key STRING, window_start_ms BIGINT, max_reading INT"
HISTORY_SCHEMA = (
    "load_day DATE, sensor_key STRING, window_start_ms BIGINT, old_max INT, new_max INT"
)

_KEY_COLUMNS = ["sensor_key", "window_start_ms"]


def load_days(
    readings: DataFrame, output_dir: str, size_ms: int = TOPIC_WINDOW_MS
) -> DataFrame:
    """Load readings by UTC arrival date, oldest first, and return the full change history.

    Maintains ``output_dir/maxima`` and ``output_dir/history``. The last loaded day stays open: late
    readings for that day or earlier update its history. Readings that do not increase a maximum
    trigger no load, so it is safe to pass either the same input again or only new readings.
    """
    spark = readings.sparkSession
    maxima = Table(spark, f"{output_dir}/maxima", MAXIMA_SCHEMA)
    history = Log(spark, f"{output_dir}/history", HISTORY_SCHEMA)
    load_day = utc_day("arrived_at")
    if (latest_version := history.latest()) is not None:
        _apply_history(latest_version, maxima, history)
        load_day = F.greatest(
            load_day, F.date_from_unix_date(F.lit(history.note(latest_version)))
        )

    # Aggregate all days in one scan of the feed; each daily load then reads only its own partition.
    dated_readings = readings.withColumn("load_day", load_day)
    daily_maxima = window_max(
        dated_readings, ["load_day", "sensor_key"], size_ms, "record_ts"
    )
    increased_maxima = _find_increased_maxima(
        daily_maxima.withColumnRenamed("max_reading", "new_max"), maxima.read()
    )
    epoch_day = F.unix_date("load_day")
    with scratch_folder(spark) as staging_dir:
        staged_df = overwrite_table(
            increased_maxima.drop("old_max"), staging_dir, ["load_day"]
        )
        days = sorted(
            day for (day,) in staged_df.select(epoch_day).distinct().collect()
        )
        for version, day in enumerate(
            days, 0 if latest_version is None else latest_version + 1
        ):
            incoming_df = staged_df.filter(epoch_day == day)
            affected_windows = incoming_df.select("window_start_ms").distinct()
            existing_df = maxima.read().join(
                affected_windows, "window_start_ms", "left_semi"
            )
            history.append(
                version, _find_increased_maxima(incoming_df, existing_df), note=day
            )
            _apply_history(version, maxima, history)

    first_change = F.min(F.struct("new_max", "old_max"))
    changes = history.read().groupBy("load_day", *_KEY_COLUMNS)
    return changes.agg(
        first_change["old_max"].alias("old_max"), F.max("new_max").alias("new_max")
    )


def _find_increased_maxima(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return (
        incoming_df.join(
            existing_df.withColumnRenamed("max_reading", "old_max"),
            _KEY_COLUMNS,
            "left",
        )
        .filter(F.col("old_max").isNull() | (F.col("new_max") > F.col("old_max")))
        .select("load_day", *_KEY_COLUMNS, "old_max", "new_max")
    )


def _apply_history(version: int, maxima: Table, history: Log) -> None:
    """Upsert one history commit into the maxima table.

    The history acts as a write-ahead log, so an interrupted load can be completed from it.
    """
    updates = history.read([version]).withColumnRenamed("new_max", "max_reading")
    maxima.merge(version, updates, _KEY_COLUMNS, {"max_reading": F.max})
