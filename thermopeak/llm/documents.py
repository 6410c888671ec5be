"""Helpers for reading documents, splitting their text, building document keys and looking up rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.sources.files import Folder

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_TABLE_BYTES = 64 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. A single small file is repartitioned to avoid running on one core."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_single_file = len(docs.inputFiles()) == 1
    if (
        is_single_file
        and Folder(spark, data_dir).size("documents.parquet") < _SMALL_TABLE_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_ngrams(tokens: Column, n: int) -> Column:
    """Return all ``n``-grams as space-joined strings. ``tokens`` must be cheap to evaluate."""
    starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - (n - 1), F.lit(0)))
    return F.transform(
        starts,
        lambda _, start: F.concat_ws(" ", *(tokens[start + i] for i in range(n))),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_key() -> Column:
    """Build a null-free key that is equal for rows with the same id and text.

    The key sorts by id, nulls last, and distinguishes different texts that share an id.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"),
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a :func:`document_key`."""
    return F.when(~key["unnamed"], key["id"])


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def lookup_documents(docs: DataFrame, selected: DataFrame, key: Column) -> DataFrame:
    """Join ``selected`` to ``docs`` on ``identity`` = ``key``, adding the full document as ``row``.

    Documents that share a key are deduplicated deterministically.
    """
    keyed_docs = docs.select(key.alias("identity"), F.struct("*").alias("row"))
    tiebreaker = F.col("row").dropFields("text").cast("string")
    deduplicated = keyed_docs.groupBy("identity").agg(
        F.min_by("row", tiebreaker).alias("row")
    )
    return deduplicated.join(selected, "identity")
