"""Helpers for building small inputs and comparing results."""

import contextlib
import json
import math
import os
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from thermopeak.plans.catalog import load_expected_sql, load_shared_ctes
from thermopeak.sources.schemas import SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)
START_MS = 1_704_067_200_000

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_SPEC_TYPE = pa.struct(
    {"store_and_forward": pa.bool_(), "multicast": pa.bool_(), "flavor": pa.string()}
)
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": _TIMESTAMP_TYPE,
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_message(
    message_id: int, seconds: float, payload, publisher=1, address="temperature"
) -> tuple:
    """Build a queue message row with a ``value`` body."""
    return (
        message_id,
        address,
        timestamp_at(seconds),
        publisher,
        "value",
        str(payload),
        None,
    )


def make_record(offset: int, seconds: float, payload, key=b"a", partition=0) -> tuple:
    """Build a topic record row with event time from ``seconds`` and arrival time from ``offset``."""
    value = str(payload).encode()
    return (
        offset,
        "kafka.temperature",
        partition,
        key,
        value,
        timestamp_at(seconds),
        timestamp_at(offset),
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def _to_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    if table_name == "addresses":
        schema = pa.schema({"address": pa.string(), "spec": _SPEC_TYPE})
    else:
        fields = (field.split() for field in SCHEMAS[table_name].split(","))
        schema = pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in fields})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_input_file(data_dir: Path, table_name: str, rows: Iterable[tuple]) -> str:
    """Append a Parquet file with an increasing mtime to a table and return the table directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / f".{file_index}"
    final_path = table_dir / f"{file_index:03}.parquet"
    pq.write_table(_to_arrow_table(table_name, rows), temp_path)
    os.utime(temp_path, (timestamp_at(file_index).timestamp(),) * 2)
    temp_path.rename(final_path)
    return str(table_dir)


def run_duckdb_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.register(
                table_name,
                (
                    pq.read_table(path)
                    if path.exists()
                    else _to_arrow_table(table_name, [])
                ),
            )
        return connection.sql(sql).to_arrow_table()


def select(data_dir: str | Path, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may use shared CTEs such as ``queue_readings``."""
    return _to_tuples(run_duckdb_sql(data_dir, f"{load_shared_ctes()} {query}"))


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(_TIMESTAMP_TYPE) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_rows(records: list[tuple]) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(records, key=non_float_sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC and nulls last."""
    return _sort_rows(_to_tuples(df.select(*columns or "*").toArrow()))


def assert_matches_sql(df: DataFrame, plan_name: str, data_dir: str | Path) -> int:
    """Assert that a DataFrame's schema and rows match the plan's SQL, and return the row count."""
    actual = df.toArrow()
    expected = run_duckdb_sql(data_dir, load_expected_sql()[plan_name])

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [(field.name, field.type.id) for field in table.schema]

    assert get_column_types(actual) == get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sort_rows(_to_tuples(actual)), _sort_rows(_to_tuples(expected))
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"
    return actual.num_rows


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-8, abs_tol=1e-8)
    return value == wanted


@contextlib.contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextlib.contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the block's task metrics from an event log."""
    folder.mkdir()
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    metrics = []
    uncompressed_conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        uncompressed_conf.set("spark.eventLog.rolling.enabled", "false"),
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "tasks").read_bytes().splitlines())
    metrics.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


def uncommit_last_batch(checkpoint_dir: str | Path) -> None:
    """Delete each stream's last commit to force a replay, simulating a crash just before commit."""
    commit_dirs = list(Path(checkpoint_dir).rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
