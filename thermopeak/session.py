"""Spark session setup and shared storage for intermediate data."""

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from thermopeak.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Performance and housekeeping settings only. No result depends on a session setting.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    app_name: str = "thermopeak", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = RECOMMENDED_SETTINGS | (settings or {})
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Falls back to a temporary folder only in local mode.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="thermopeak-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_work_folder(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return ``work_dir`` if given, otherwise a unique path under the shared folder."""
    return work_dir or f"{get_shared_folder(spark)}/{_unique_folder_name()}"


@contextlib.contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared folder, and delete it on exit."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    name = _unique_folder_name()
    try:
        yield f"{shared_folder.path}/{name}"
    finally:
        shared_folder.remove(name)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so it is not recomputed and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _unique_folder_name() -> str:
    return f"thermopeak-{uuid.uuid4().hex}"
