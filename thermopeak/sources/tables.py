"""Parquet outputs with atomic, idempotent writes that are safe to retry after a failure.

Each write is staged in a hidden directory and then renamed to ``commit=<number>``. Readers never
see a partial commit, and existing commit numbers are skipped. Jobs use their micro-batch or load
number as the commit number, so reapplying a batch is a no-op. Like Spark's own checkpoints, this
requires a file system with atomic renames and a single writer per output.
"""

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermopeak.functions.folds import Aggregate, build_aggregations
from thermopeak.sources.files import Folder

# Number of commits with the same merge count that are compacted into one.
COMPACTION_FAN_IN = 16

_COMMIT_PREFIX = "commit="
_SUMMARY_FILE = "_summary.json"
_SCHEMA_FILE = "_schema.json"


def _commit_name(number: int) -> str:
    return f"{_COMMIT_PREFIX}{number}"


class _Commits:
    """A directory of numbered commits, each with a small summary metadata file.

    Reading before the first commit raises an error, unless ``schema`` is given, in which case it
    returns an empty DataFrame.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def has(self, number: int) -> bool:
        """Return whether commit ``number`` exists."""
        return self._folder.has(_commit_name(number))

    def numbers(self) -> list[int]:
        """Return the existing commit numbers, oldest first."""
        names = [
            name for name in self._folder.names() if name.startswith(_COMMIT_PREFIX)
        ]
        return sorted(int(name.removeprefix(_COMMIT_PREFIX)) for name in names)

    def latest(self) -> int | None:
        """Return the latest commit number, or None if there are no commits."""
        return max(self.numbers(), default=None)

    def note(self, number: int | None = None):
        """Return the custom metadata stored with a commit, by default the latest."""
        return self._summary(number).get("note")

    def _summary(self, number: int | None) -> dict:
        number = self.latest() if number is None else number
        if number is None and self._schema:
            return {"schema": StructType.fromDDL(self._schema).jsonValue(), "parts": []}
        if number is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return json.loads(
            self._folder.read_text(f"{_commit_name(number)}/{_SUMMARY_FILE}")
        )

    def _stage(self, rows: DataFrame, partition_by: Sequence[str]) -> str:
        staging_dir = f"_staging/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/{staging_dir}")
        return staging_dir

    def _publish(
        self, staging_dir: str, number: int, schema: StructType, **summary
    ) -> None:
        summary_json = json.dumps({"schema": schema.jsonValue(), **summary})
        self._folder.write_text(f"{staging_dir}/{_SUMMARY_FILE}", summary_json)
        self._folder.rename(staging_dir, _commit_name(number))

    def _read(self, numbers: Sequence[int], summary: dict) -> DataFrame:
        return self._load(
            [f"{self.path}/{_commit_name(number)}" for number in numbers], summary
        )

    def _load(self, paths: Sequence[str], summary: dict) -> DataFrame:
        schema = StructType.fromJson(summary["schema"])
        if not paths:
            columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self._spark.range(0).select(*columns).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(schema.names)


class Log(_Commits):
    """An append-only output. Any Parquet reader or file stream can read its directory."""

    def append(
        self, number: int, rows: DataFrame, partition_by: Sequence[str] = (), note=None
    ) -> None:
        """Append ``rows`` as commit ``number``, unless that commit already exists."""
        if not self.has(number):
            self._publish(
                self._stage(rows, partition_by), number, rows.schema, note=note
            )
        if not self._folder.has(_SCHEMA_FILE):
            self._folder.write_text(
                _SCHEMA_FILE, json.dumps({"schema": rows.schema.jsonValue()})
            )

    def read(self, numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits. Defaults to all commits, which Spark lists in parallel."""
        if numbers is None and self._folder.has(_SCHEMA_FILE):
            return self._load(
                [self.path], json.loads(self._folder.read_text(_SCHEMA_FILE))
            )
        numbers = self.numbers() if numbers is None else numbers
        return self._read(numbers, self._summary(max(numbers, default=None)))


class Table(_Commits):
    """A mutable output whose latest commit lists the commits in the current snapshot.

    An instance deletes its own commits once the last two snapshots no longer reference them, so a
    long-running job does not accumulate versions. It never deletes commits from another run.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        super().__init__(spark, path, schema)
        self._own: set[int] = set()

    def read(self) -> DataFrame:
        """Read the table's current snapshot."""
        summary = self._summary(None)
        rows = self._read([number for number, _ in summary["parts"]], summary)
        if len(summary["parts"]) < 2:
            return rows
        folds = {
            column: getattr(F, func_name)
            for column, func_name in summary["folds"].items()
        }
        return rows.groupBy(*summary["keys"]).agg(*build_aggregations(folds))

    def includes(self, number: int) -> bool:
        """Return whether the table is at or past commit ``number``."""
        latest = self.latest()
        return latest is not None and latest >= number

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        number: int | None = None,
        note=None,
    ) -> "Table":
        """Overwrite the table with ``rows`` as commit ``number``, by default the next commit."""
        if number is None:
            number = max(self.numbers(), default=-1) + 1
        if not self.includes(number):
            staging_dir = self._stage(rows, partition_by)
            self._advance(staging_dir, number, rows.schema, [[number, 1]], note=note)
        return self

    def merge(
        self,
        number: int,
        rows: DataFrame,
        keys: Sequence[str],
        folds: Mapping[str, Aggregate],
    ) -> None:
        """Upsert ``rows`` by ``keys`` as commit ``number``, unless the table already includes it.

        ``folds`` maps each non-key column to the built-in aggregate that combines old and new
        values. A merge writes only its own keys, and commits are merged on read. The latest
        commits are periodically compacted, so that both the commit count and write amplification
        grow only logarithmically with the number of merges.
        """
        if self.includes(number):
            return
        parts, merge_count, rows = self._parts(), 1, rows.select(*keys, *folds)
        tail_size = COMPACTION_FAN_IN - 1
        while [count for _, count in parts[-tail_size:]] == [merge_count] * tail_size:
            commits_to_compact = [commit for commit, _ in parts[-tail_size:]]
            rows = rows.unionByName(self._read(commits_to_compact, self._summary(None)))
            parts, merge_count = parts[:-tail_size], merge_count * COMPACTION_FAN_IN
        merged = rows.groupBy(*keys).agg(*build_aggregations(folds))
        func_names = {column: func.__name__ for column, func in folds.items()}
        staging_dir, parts = self._stage(merged, ()), [*parts, [number, merge_count]]
        self._advance(
            staging_dir, number, merged.schema, parts, keys=list(keys), folds=func_names
        )

    def _parts(self) -> list[list[int]]:
        """Return the ``[commit number, merge count]`` pairs of the current snapshot."""
        latest = self.latest()
        return [] if latest is None else self._summary(latest)["parts"]

    def _advance(
        self,
        staging_dir: str,
        number: int,
        schema: StructType,
        parts: list[list[int]],
        **summary,
    ) -> None:
        referenced_commits = {commit for commit, _ in self._parts() + parts}
        self._publish(staging_dir, number, schema, parts=parts, **summary)
        for stale_commit in self._own - referenced_commits:
            self._folder.remove(_commit_name(stale_commit))
        self._own = (self._own & referenced_commits) | {number}


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    return Table(rows.sparkSession, path).replace(rows, partition_by).read()
