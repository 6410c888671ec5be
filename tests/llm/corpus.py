"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {"doc_id": pa.int64()} | dict.fromkeys(("text", "lang", "source"), pa.string())
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """identity row row_no size id variant bytes kept score own ids columns verdict queue lot
    position paragraph candidates n_words text_sha256 _salt _range""".split()

_SYLLABLES = "ka lo mi ne su ta ri vo pe du an el".split()
_FUNCTION_WORDS = "the of and to in".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate text that passes the quality rules and shares no long substring across seeds."""
    rng = random.Random(seed)
    return " ".join(
        (
            "".join(rng.choices(syllables, k=3))
            if position % 4
            else rng.choice(_FUNCTION_WORDS)
        )
        for position in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples; omitted fields are null."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"map('a', 1) AS {name}" for name in CONFLICTING_COLUMNS)
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "en", "a"),
    (1, generate_text(1, 60), "en", "a"),
    (1, generate_text(2, 60), None, "a"),
    (2, generate_text(1, 60), "en", None),
    (None, generate_text(1, 60), "en", "b"),
    (None, generate_text(3, 60), "de", "b"),
    (None, None, None, None),
    (3, None, "en", "b"),
    (4, "", "en", ""),
    (5, " \t\n\v\f\r", "en", "b"),
    (-(2**63), "één twee \U0001f600 \x00 漢字", "nl", "é"),
    (2**63 - 1, "x" * 3_000, "en", "b"),
    (6, generate_text(4, 30_000), "en", "b"),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, duplicate rows and IDs, blank and long texts, and conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last for order-independent comparison."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
