"""Track a stream's pending files and the earliest arrival time among them.

Spark processes files by modification time, which is unrelated to the arrival times of their rows.
A job that depends on arrival order must therefore not advance past the earliest pending row.
"""

import json
import re

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from thermopeak.sources.feeds import read_feed
from thermopeak.sources.files import Folder

MAX_NAMED_FILES = 10_000

# Spark formats URI scheme prefixes inconsistently, so strip them before comparing paths.
_URI_SCHEME_PATTERN = r"^[^:/]+:/+"


class Backlog:
    """Pending files under ``source``, for a stream that has this feed as its only source."""

    def __init__(self, spark: SparkSession, source: str, table: str, checkpoint: str):
        self._spark = spark
        self._source = source
        self._table = table
        self._file_log = Folder(spark, f"{checkpoint}/sources/0")
        self._answers = Folder(spark, f"{checkpoint}/waiting")
        self._own_answer = None
        self._taken: set[str] = set()
        self._taken_through = -1
        self._earliest: dict[str, int | None] = {}

    def earliest_arrival(self, batch_id: int) -> int | None:
        """Return the earliest ``arrived_at`` pending after this batch, in epoch microseconds.

        The result is persisted so that a retried batch is deterministic, even if more files have
        arrived since.
        """
        file_name = str(batch_id)
        if not self._answers.has(file_name):
            self._answers.write_text(file_name, json.dumps(self._look_ahead(batch_id)))
            if self._own_answer:
                self._answers.remove(self._own_answer)
            self._own_answer = file_name
        return json.loads(self._answers.read_text(file_name))

    def _look_ahead(self, batch_id: int) -> int | None:
        """Scan ``arrived_at`` in new pending files, or in all files if too many for an IN filter."""
        self._note_taken(batch_id)
        feed = read_feed(self._spark, self._source, self._table)
        pending_files = {
            re.sub(_URI_SCHEME_PATTERN, "", uri) for uri in feed.inputFiles()
        } - self._taken
        if unscanned_files := pending_files - self._earliest.keys():
            file_path = F.regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "")
            if len(unscanned_files) <= MAX_NAMED_FILES:
                feed = feed.filter(file_path.isin(list(unscanned_files)))
            earliest_by_file = feed.groupBy(file_path).agg(
                F.min(F.unix_micros("arrived_at"))
            )
            self._earliest.update(earliest_by_file.collect())
        self._earliest = {path: self._earliest.get(path) for path in pending_files}
        return min(
            (time for time in self._earliest.values() if time is not None), default=None
        )

    def _note_taken(self, batch_id: int) -> None:
        """Load consumed files from the checkpoint log. A compact file covers all prior batches."""
        for log_batch_id in range(batch_id, self._taken_through, -1):
            is_compacted = self._file_log.has(f"{log_batch_id}.compact")
            log_text = self._file_log.read_text(
                f"{log_batch_id}.compact" if is_compacted else str(log_batch_id)
            )
            _, *entries = log_text.split("\n")
            self._taken.update(
                re.sub(_URI_SCHEME_PATTERN, "", json.loads(entry)["path"])
                for entry in entries
            )
            if is_compacted:
                break
        self._taken_through = max(self._taken_through, batch_id)
