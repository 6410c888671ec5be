"""Quarantine invalid input with a rejection reason and reprocess the rows that can be repaired."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.defaults import WINDOW_MS
from thermopeak.functions.payloads import (
    DATA_BODY,
    has_supported_body,
    message_payload,
    message_text,
    payload_fault,
    repair_reading,
)
from thermopeak.functions.times import window_start
from thermopeak.operators.maxima import window_max
from thermopeak.operators.readings import filter_valid_readings
from thermopeak.operators.repeats import deduplicate_rows
from thermopeak.session import materialize
from thermopeak.sources.tables import Table, overwrite_table

_ORIGIN_COLUMNS = ["feed", "partition_id", "source_id", "arrived_at"]
_BODY_COLUMNS = ["body_kind", "body_text", "body_bytes"]
_MAXIMA_SCHEMA = "window_start_ms BIGINT, max_reading INT, sent_max INT"
_REPAIRED_SCHEMA = "source_id BIGINT, arrived_at TIMESTAMP, reading INT"


def validate_messages(messages: DataFrame) -> DataFrame:
    """Validate queue messages, adding a rejection ``reason`` that is null for valid rows."""
    reason = F.when(has_supported_body(), payload_fault(message_payload())).otherwise(
        "unsupported"
    )
    origin_columns = {
        "feed": F.lit("queue"),
        "partition_id": F.lit(0).cast("long"),
        "source_id": F.col("message_id"),
    }
    return messages.withColumns(origin_columns).select(
        *_ORIGIN_COLUMNS, "publisher_id", *_BODY_COLUMNS, reason.alias("reason")
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Validate topic records and map them to the message layout, with the value as a data body."""
    timestamp_error = F.when(F.col("record_ts").isNull(), "untimed")
    return records.withColumns(
        {
            "feed": F.lit("topic"),
            "source_id": F.col("record_offset"),
            "body_kind": F.lit(DATA_BODY),
            "body_text": F.lit(None).cast("string"),
            "body_bytes": F.col("record_value"),
            "reason": F.coalesce(payload_fault(F.col("record_value")), timestamp_error),
        }
    ).select(*_ORIGIN_COLUMNS, "record_key", "record_ts", *_BODY_COLUMNS, "reason")


def write_accepted(validated_df: DataFrame, path: str) -> DataFrame:
    """Write deduplicated valid rows, replacing the body columns with the parsed ``reading``."""
    accepted_df = validated_df.filter(F.col("reason").isNull())
    readings = accepted_df.withColumn("reading", message_text().try_cast("int"))
    return overwrite_table(
        deduplicate_rows(readings.drop("reason", *_BODY_COLUMNS), "source_id"), path
    )


def write_rejected(validated_df: DataFrame, path: str) -> DataFrame:
    """Write deduplicated rejected rows with their original body and rejection reason."""
    return overwrite_table(_select_rejected(validated_df), path)


def _select_rejected(validated_df: DataFrame) -> DataFrame:
    rejected_df = validated_df.filter(F.col("reason").isNotNull()).distinct()
    return rejected_df.withColumn("payload_size", F.octet_length(message_payload()))


class RepairedMaxima:
    """Manage the ``maxima``, ``quarantine`` and ``repaired`` tables under one directory.

    A window's ``max_reading`` includes repaired readings and its ``sent_max`` excludes them. Every
    step is idempotent, so an interrupted step can be retried without data loss. A step with no new
    data writes nothing.
    """

    def __init__(self, spark: SparkSession, base_dir: str, size_ms: int = WINDOW_MS):
        self.maxima = Table(spark, f"{base_dir}/maxima", _MAXIMA_SCHEMA)
        self.quarantine = Table(spark, f"{base_dir}/quarantine")
        self._repaired = Table(spark, f"{base_dir}/repaired", _REPAIRED_SCHEMA)
        self._size_ms = size_ms

    def take_in(self, messages: DataFrame) -> None:
        """Merge one address's valid readings into the maxima and quarantine newly rejected rows."""
        window_maxima = window_max(
            filter_valid_readings(messages, message_text()), size_ms=self._size_ms
        )
        self._raise(
            window_maxima.withColumn("sent_max", F.col("max_reading")), "sent_max"
        )

        rejected_df = _select_rejected(validate_messages(messages))
        if self.quarantine.latest() is None:
            self.quarantine.replace(rejected_df)
            return
        quarantined_df = self.quarantine.read()
        seen_ids = quarantined_df.select("source_id").union(
            self._repaired.read().select("source_id")
        )
        new_rejected_df = materialize(
            rejected_df.join(seen_ids, "source_id", "left_anti")
        )
        if not new_rejected_df.isEmpty():
            self.quarantine.replace(quarantined_df.unionByName(new_rejected_df))

    def replay(self) -> None:
        """Repair padded and fractional payloads, merge them in, and remove them from quarantine."""
        quarantined_df = self.quarantine.read()
        reading = repair_reading(message_text())
        repaired_df = quarantined_df.filter(reading.isNotNull()).withColumn(
            "reading", reading
        )
        if repaired_df.isEmpty():
            return
        agg_funcs = {"arrived_at": F.max, "reading": F.max}
        self._repaired.merge(
            _next_version(self._repaired), repaired_df, ["source_id"], agg_funcs
        )
        window_maxima = window_max(repaired_df, size_ms=self._size_ms)
        self._raise(
            window_maxima.withColumn("sent_max", F.lit(None).cast("int")), "max_reading"
        )
        self.quarantine.replace(quarantined_df.filter(reading.isNull()))

    def corrections(self) -> DataFrame:
        """Return the windows whose maximum was created or increased by repaired readings."""
        by_window = self._repaired.read().groupBy(
            window_start("arrived_at", self._size_ms)
        )
        corrected_df = self.maxima.read().filter(
            ~F.col("max_reading").eqNullSafe(F.col("sent_max"))
        )
        return corrected_df.join(
            by_window.agg(F.count("*").alias("repaired")), "window_start_ms"
        ).select(
            "window_start_ms",
            F.col("sent_max").alias("old_max"),
            F.col("max_reading").alias("new_max"),
            "repaired",
        )

    def _raise(self, window_maxima: DataFrame, max_col: str) -> None:
        existing_df = self.maxima.read().select(
            "window_start_ms", F.col(max_col).alias("stored")
        )
        is_new_max = F.col("stored").isNull() | (F.col(max_col) > F.col("stored"))
        updates = materialize(
            window_maxima.join(existing_df, "window_start_ms", "left").filter(
                is_new_max
            )
        )
        if not updates.isEmpty():
            agg_funcs = {"max_reading": F.max, "sent_max": F.max}
            self.maxima.merge(
                _next_version(self.maxima), updates, ["window_start_ms"], agg_funcs
            )


def _next_version(table: Table) -> int:
    return max(table.numbers(), default=-1) + 1
