"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, mixing, tokenization.

Each stage consumes the previous stage's output. All but the last return ``documents`` rows with
every input column preserved, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from thermopeak.llm import bpe, exact_dedup, jaccard, mixing, quality
from thermopeak.llm.documents import read_documents
from thermopeak.llm.queries import MIX_CONFIG, load_vocabulary, with_token_digests
from thermopeak.llm.staging import staging
from thermopeak.session import resolve_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts."""
    return quality.filter_by_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. This also removes fully duplicated rows."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, n=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix and return it in order, with one row per use of a document."""
    return mixing.mix(docs, MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, with digests of the IDs and of the decoded text."""
    return with_token_digests(bpe.round_trip(docs, load_vocabulary())).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output.

    Tokens are written to ``output``, which must not exist yet and defaults to a new shared directory.
    """
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    output = resolve_work_folder(spark, output)
    with staging(spark) as materialize:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)
