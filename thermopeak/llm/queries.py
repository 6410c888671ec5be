"""Queries that run each operator with production settings on a data directory's ``documents``."""

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.llm import (
    bpe,
    exact_dedup,
    jaccard,
    language,
    licences,
    mixing,
    quality,
    substring_dedup,
    token_counts,
    toxicity,
)
from thermopeak.llm.documents import in_fold, read_documents
from thermopeak.llm.vocabulary import Vocabulary, read_vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
TOXICITY_THRESHOLD = 0.7
MIX_CONFIG = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return read_vocabulary(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def expected_sql(name: str) -> str:
    """Load the DuckDB reference SQL for the named query."""
    sql = (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
    return sql.replace("$stop_words", repr(quality.STOP_WORDS))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, symbol and repetition counts, and quality filter result."""
    results_df = quality.assess_quality(read_documents(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return removal counts and remaining-text digests."""
    deduped_df = substring_dedup.deduplicate_substrings(
        read_documents(spark, data_dir), min_bytes=100
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    round_trip_df = bpe.round_trip(
        read_documents(spark, data_dir), load_vocabulary(tokenizer_dir)
    )
    return with_token_digests(round_trip_df).drop("ids", "decoded")


def with_token_digests(round_trip_df: DataFrame) -> DataFrame:
    """Add the token count and SHA-256 digests of ``ids`` and ``decoded`` for auditing."""
    return round_trip_df.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), ","), 256
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licence family and confidence scores."""
    docs = read_documents(spark, data_dir)
    licences_df = licences.scan(docs, licences.train(docs))
    families = F.array_join(F.array_distinct(F.col("notices.licence")), ",")
    summary_cols = {"n_notices": F.size("notices").cast("long"), "families": families}
    return licences_df.withColumns(summary_cols).drop("notices")


def document_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_documents(spark, data_dir)
    counts = token_counts.count_tokens(docs, load_vocabulary(tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking texts with word trigram Jaccard similarity >= 0.9."""
    return jaccard.similarity_join(read_documents(spark, data_dir), n=3, threshold=0.9)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the documents from training.

    Training uses positive-unlabelled learning, with confirmed toxic documents as the positives.
    The other labels are used only to estimate the class prior.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    is_toxic = F.col("toxic") == 1
    prior = labels.agg(F.avg(is_toxic.cast("int"))).first()[0] or 0.0
    model = toxicity.train(docs.filter(~held_out), labels.filter(is_toxic), prior)
    scores = toxicity.score(docs, model)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    predictions = language.predict_language(
        docs, language.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    return mixing.allocate_tokens(read_documents(spark, data_dir), MIX_CONFIG)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify each group's canonical document."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))
