"""Queue archive maintenance: compact completed days and downsample expired days to window maxima.

Each run writes one atomic commit to ``<archive>/_upkeep``, containing the rewritten data for every
affected day and marking the replaced files as *retired*. An interrupted run therefore changes
nothing. Readers use :class:`Archive`, which skips retired files. Like every job in this project,
maintenance never deletes data written by another run; ``retired_files`` lists the files that a
retention policy can safely remove.
"""

import functools
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.defaults import WINDOW_MS
from thermopeak.functions.payloads import message_text, parse_reading
from thermopeak.operators.maxima import window_max
from thermopeak.operators.readings import filter_valid_readings
from thermopeak.operators.repeats import deduplicate_messages
from thermopeak.sources.files import Folder
from thermopeak.sources.schemas import SCHEMAS
from thermopeak.sources.tables import Log
from thermopeak.streaming.copies import read_archive

OPEN = "open"
COMPACTED = "compacted"
EXPIRED = "expired"

_PART_SCHEMAS = {
    "messages": SCHEMAS["queue_messages"],
    "maxima": "address STRING, window_start_ms BIGINT, max_reading INT",
    "retired": "address STRING, file STRING, rows BIGINT",
}
_KEY_COLUMNS = ["address", "utc_day"]
_PARTITION_COLUMNS = ["part", "utc_day"]


def _day_filter(days: Iterable[int]) -> Column:
    return F.unix_date("utc_day").isin(list(days))


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


class Archive:
    """A snapshot of an archive with all existing maintenance commits applied."""

    def __init__(self, spark: SparkSession, path: str, size_ms: int = WINDOW_MS):
        self._spark = spark
        self._path = path
        self._size_ms = size_ms
        self._runs = Log(spark, f"{path}/_upkeep")
        self._numbers = self._runs.numbers()
        metadata = self._runs.note() if self._numbers else []
        self._actions = {day: action for day, action, _ in metadata}
        self._stored_by = {day: version for day, _, version in metadata}

    def messages(self) -> DataFrame:
        """Return the retained messages with their ``utc_day``."""
        return self._landed().drop("file").unionByName(self._current("messages"))

    def maxima(self) -> DataFrame:
        """Return the window maxima retained for expired days."""
        return self._current("maxima")

    def retired_files(self) -> DataFrame:
        """Return the raw files that have been replaced and are no longer read."""
        return self._retired().select("file").distinct()

    def report(self) -> DataFrame:
        """Report the status, archived and retained row counts, and maximum per address and day."""
        one = F.lit(1)
        reading = parse_reading(message_text()).alias("max_reading")
        metric_dfs = [
            self._retired().select(*_KEY_COLUMNS, F.col("rows").alias("rows_before")),
            self._landed().select(*_KEY_COLUMNS, one.alias("rows_before")),
            self.messages().select(*_KEY_COLUMNS, one.alias("rows_after"), reading),
            self.maxima().select(
                *_KEY_COLUMNS, one.alias("maxima_kept"), "max_reading"
            ),
        ]
        action = F.coalesce(self._marked(COMPACTED), self._marked(EXPIRED), F.lit(OPEN))
        count_columns = ("rows_before", "rows_after", "maxima_kept")
        by_day = _union_by_name(metric_dfs).groupBy(
            *_KEY_COLUMNS, action.alias("action")
        )
        return by_day.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            F.max("max_reading").alias("max_reading"),
        )

    def tidy(self, retention_days: int) -> None:
        """Compact the ``retention_days`` days before the latest day and expire older days."""
        raw_df = self._landed()
        days_with_new_data = {
            day for (day,) in raw_df.select(F.unix_date("utc_day")).distinct().collect()
        }
        latest_day = max(days_with_new_data | self._actions.keys(), default=0)
        actions = {
            day: (
                EXPIRED
                if latest_day - day > retention_days
                else self._actions.get(day, COMPACTED)
            )
            for day in (days_with_new_data | self._actions.keys()) - {latest_day}
        }
        pending_days = {
            day
            for day in actions
            if day in days_with_new_data or actions[day] != self._actions[day]
        }
        if pending_days:
            version = len(self._numbers)
            version_by_day = self._stored_by | dict.fromkeys(pending_days, version)
            metadata = [
                [day, action, version_by_day[day]] for day, action in actions.items()
            ]
            rewritten_df = self._rewritten(
                _day_filter(pending_days),
                _day_filter(day for day in pending_days if actions[day] == EXPIRED),
            )
            self._runs.append(
                version,
                rewritten_df.hint("rebalance", *_PARTITION_COLUMNS),
                _PARTITION_COLUMNS,
                metadata,
            )

    def _rewritten(self, needs_rewrite: Column, is_expiring: Column) -> DataFrame:
        """Build the replacement rows for the selected days, each labelled with its ``part``."""
        messages = self.messages().filter(needs_rewrite)
        readings = filter_valid_readings(messages.filter(is_expiring), message_text())
        maxima = window_max(readings, _KEY_COLUMNS, self._size_ms).unionByName(
            self.maxima()
        )
        by_window = maxima.filter(is_expiring).groupBy(*_KEY_COLUMNS, "window_start_ms")
        by_file = self._landed().filter(needs_rewrite).groupBy(*_KEY_COLUMNS, "file")
        parts = {
            "messages": deduplicate_messages(messages.filter(~is_expiring)),
            "maxima": by_window.agg(F.max("max_reading").alias("max_reading")),
            "retired": by_file.agg(F.count("*").alias("rows")),
        }
        return _union_by_name(
            df.withColumn("part", F.lit(name)) for name, df in parts.items()
        )

    def _marked(self, action: str) -> Column:
        return F.when(
            _day_filter(
                day for day, day_action in self._actions.items() if day_action == action
            ),
            action,
        )

    @functools.cached_property
    def _live_files(self) -> list[str]:
        input_files = [
            (file,) for file in read_archive(self._spark, self._path).inputFiles()
        ]
        files_df = self._spark.createDataFrame(input_files, "path STRING").select(
            _relative_file_path("path")
        )
        return [file for (file,) in files_df.exceptAll(self.retired_files()).collect()]

    def _landed(self) -> DataFrame:
        """Read the raw files that are not retired, adding each row's source ``file``."""
        df = read_archive(self._spark, self._path).select(
            "*", _relative_file_path("_metadata.file_path")
        )
        return df.filter(F.col("file").isin(self._live_files))

    def _retired(self) -> DataFrame:
        return self._read(
            "retired", [f"commit={version}/part=retired" for version in self._numbers]
        )

    def _current(self, part: str) -> DataFrame:
        """Read ``part`` for each day from the latest commit that wrote that day."""
        partition_dirs = [
            f"commit={version}/part={part}/utc_day={date(1970, 1, 1) + timedelta(days=day)}"
            for day, version in self._stored_by.items()
        ]
        return self._read(part, partition_dirs)

    def _read(self, part: str, partition_dirs: list[str]) -> DataFrame:
        root = Folder(self._spark, self._runs.path)
        paths = [f"{root.path}/{name}" for name in partition_dirs if root.has(name)]
        reader = self._spark.read.schema(f"{_PART_SCHEMAS[part]}, utc_day DATE")
        df = (
            reader.option("basePath", root.path).parquet(*paths)
            if paths
            else reader.parquet()
        )
        return df.drop("commit", "part")


def _relative_file_path(path_col: str) -> Column:
    """Return the archive-relative path as ``file``, so it stays valid if the archive is moved."""
    return F.substring_index(path_col, "/", -3).alias("file")


def keep_up(
    spark: SparkSession, archive: str, retention_days: int = 2, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compact and expire an archive's daily partitions, then report its contents.

    The latest day is unchanged, and the preceding ``retention_days`` days are deduplicated to one
    row per message. Older days retain only the window maxima for each address. Nothing is written
    if there are no new messages.
    """
    Archive(spark, archive, size_ms).tidy(retention_days)
    return Archive(spark, archive).report()
