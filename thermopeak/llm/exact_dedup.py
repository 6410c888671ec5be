"""Exact deduplication: find candidates with counting quotient filters, then verify by comparing bytes.

Each partition counts its text fingerprints in one filter per shard of the fingerprint space, and the
filters are then merged by shard. A text whose fingerprint occurs once is guaranteed to be unique, so
only the remaining texts are grouped by their bytes. Regardless of how many duplicates a text has, it
takes one slot per filter and one row per task in that aggregation.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopeak.llm.arrays import run_offsets
from thermopeak.llm.documents import (
    WHITE_SPACE,
    lookup_documents,
    doc_id_from_key,
    document_key,
    sanitized_text,
)
from thermopeak.llm.quotient_filter import QuotientFilter
from thermopeak.llm.skew import salted_join
from thermopeak.session import materialize

FINGERPRINTS_PER_SHARD = 1_000_000


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 32) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the text
    without whitespace. Exactly one row per group is kept, even among identical rows: the longest
    in code points, with ties broken by lowest id, nulls last. Null, empty and blank texts form one
    group. ``fingerprint_bits`` (per shard) only affects how many false positives need verifying.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    return _mark_duplicates(docs, fingerprint_bits).drop("identity")


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 32) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    retained_keys = (
        _mark_duplicates(docs, fingerprint_bits).filter("kept").select("identity")
    )
    return lookup_documents(docs, retained_keys, document_key()).select("row.*")


def _text_without_whitespace() -> Column:
    return functools.reduce(
        lambda text, c: F.replace(text, F.lit(c)), WHITE_SPACE, sanitized_text()
    )


def _mark_duplicates(docs: DataFrame, bits: int) -> DataFrame:
    if not 1 <= bits <= 40:
        raise ValueError("A fingerprint has 1 to 40 bits.")
    digests = materialize(
        docs.select(
            document_key().alias("identity"),
            F.sha2(_text_without_whitespace(), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    groups = _verify_candidates(docs, _find_candidates(digests, bits))
    canonical = F.col("keeper")
    return salted_join(digests, groups, "text_sha256", "row_no", "left").select(
        doc_id_from_key(F.col("identity")).alias("doc_id"),
        doc_id_from_key(F.coalesce(canonical["identity"], "identity")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(canonical["row_no"] == F.col("row_no"), F.lit(True)).alias("kept"),
        "text_sha256",
        "identity",
    )


def _find_candidates(digests: DataFrame, bits: int) -> DataFrame:
    """Return the key and lowest ``row_no`` of each document whose fingerprint occurs more than once."""
    parallelism = digests.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, digests.count() // FINGERPRINTS_PER_SHARD)
    hash_prefix = F.conv(F.left("text_sha256", F.lit(15)), 16, 10).cast("long")
    fingerprinted = digests.withColumn("fingerprint", hash_prefix % (n_shards << bits))
    duplicate_fingerprints = (
        fingerprinted.select("fingerprint")
        .coalesce(n_shards)
        .mapInArrow(
            functools.partial(_build_filters, bits=bits), "shard long, filter binary"
        )
        .groupBy("shard")
        .applyInArrow(
            lambda filters: _find_duplicate_fingerprints(filters, bits),
            "fingerprint long",
        )
    )
    candidates = salted_join(
        fingerprinted, duplicate_fingerprints, "fingerprint", "row_no"
    )
    return candidates.groupBy("identity").agg(F.min("row_no").alias("row_no"))


def _build_filters(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Build a partition's quotient filters. The fingerprint bits above ``bits`` are the shard id."""
    while buffered := [
        batch["fingerprint"].to_numpy() for batch in itertools.islice(batches, 256)
    ]:
        shards, fingerprints = np.divmod(np.sort(np.concatenate(buffered)), 1 << bits)
        starts = run_offsets(shards)[:-1]
        filters = [
            QuotientFilter.build(
                shard_fingerprints, np.ones_like(shard_fingerprints), bits
            ).to_bytes()
            for shard_fingerprints in np.split(fingerprints, starts[1:])
        ]
        yield pa.record_batch({"shard": shards[starts], "filter": filters})


def _find_duplicate_fingerprints(filters: pa.Table, bits: int) -> pa.Table:
    partial_filters = map(QuotientFilter.from_bytes, filters["filter"].to_pylist())
    fingerprints, counts = QuotientFilter.merge(partial_filters, bits).items()
    return pa.table(
        {"fingerprint": filters["shard"][0].as_py() << bits | fingerprints[counts > 1]}
    )


def _verify_candidates(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Group candidates by whitespace-free text. Return each group's size and canonical row (``keeper``)."""
    texts = docs.select(document_key().alias("identity"), "text").join(
        candidates, "identity"
    )
    sort_key = F.struct(
        (-F.length(sanitized_text())).alias("shortness"), "identity", "row_no"
    )
    return (
        texts.select(
            _text_without_whitespace().alias("squeezed"), sort_key.alias("preference")
        )
        .groupBy("squeezed")
        .agg(F.min("preference").alias("keeper"), F.count("*").alias("group_size"))
        .select(F.sha2("squeezed", 256).alias("text_sha256"), "keeper", "group_size")
    )
