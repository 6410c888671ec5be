"""Batch and streaming readers for file-based feeds, and writers for partitioned output."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from thermopeak.functions.folders import folder_name
from thermopeak.sources.files import Folder
from thermopeak.sources.schemas import SCHEMAS
from thermopeak.sources.tables import overwrite_table

ADDRESS_FOLDER = "address_folder"
TOPIC_FOLDER = "topic_folder"

# By default Spark skips files more than a week older than the newest, such as restored files.
_UNLIMITED_FILE_AGE = "3650000d"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _load(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table: str,
) -> DataFrame:
    """Load a feed, using recursive file lookup unless it is partitioned by a schema column."""
    schema = StructType.fromDDL(SCHEMAS[table])
    recursive = set(schema.names).isdisjoint(Folder(spark, path).partition_columns())
    return (
        reader.schema(schema)
        .parquet(path, recursiveFileLookup=recursive)
        .select(schema.names)
    )


def read_feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``path`` with the declared schema of ``table``."""
    return _load(spark, spark.read, path, table)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_feed(spark, table_path(data_dir, table), table)


def stream_feed(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int | None = None,
    mb_per_core: int | None = None,
) -> DataFrame:
    """Stream the files under ``path``, oldest first, with the declared schema of ``table``.

    Micro-batch size is limited by ``files_per_batch`` if set, otherwise by ``mb_per_core``. With
    neither, a batch reads all pending files. Files are never skipped because of their age.
    """
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif mb_per_core:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * mb_per_core * 2**20)
    return _load(spark, reader, path, table)


def filter_by_address(messages: DataFrame, address: str) -> DataFrame:
    """Return the messages whose address exactly matches ``address``."""
    return messages.filter(F.col("address") == address)


def filter_by_topic(records: DataFrame, topic: str) -> DataFrame:
    """Return the records whose topic exactly matches ``topic``."""
    return records.filter(F.col("topic") == topic)


def with_address_folder(messages: DataFrame) -> DataFrame:
    """Add the column used to partition messages by address."""
    return messages.withColumn(ADDRESS_FOLDER, folder_name(F.col("address")))


def with_topic_folder(records: DataFrame) -> DataFrame:
    """Add the column used to partition records by topic."""
    return records.withColumn(TOPIC_FOLDER, folder_name(F.col("topic")))


def write_messages(messages: DataFrame, path: str) -> DataFrame:
    """Write messages partitioned by address and read them back."""
    return overwrite_table(with_address_folder(messages), path, [ADDRESS_FOLDER]).drop(
        ADDRESS_FOLDER
    )


def write_records(records: DataFrame, path: str) -> DataFrame:
    """Write records partitioned by topic and read them back."""
    return overwrite_table(with_topic_folder(records), path, [TOPIC_FOLDER]).drop(
        TOPIC_FOLDER
    )
