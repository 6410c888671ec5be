"""Count tokens without materializing token ids.

BPE merges run once per distinct pre-token to get its piece count. These counts are joined to each
document's pre-token frequencies and summed. The most frequent pre-tokens, which would be hot keys
in that join, use a map-side broadcast lookup; only the rest are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopeak.llm.arrays import (
    count_codes,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
)
from thermopeak.llm.bpe import SLICE_BYTES
from thermopeak.llm.documents import sanitized_text
from thermopeak.llm.skew import salted_join
from thermopeak.llm.staging import staging
from thermopeak.llm.vocabulary import Vocabulary
from thermopeak.session import materialize

MAX_COMMON_BYTES = 32


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, max_common: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row; null or empty text counts as 0.

    The token count equals the length of the BPE encoding. At most ``max_common`` pre-tokens of up
    to ``MAX_COMMON_BYTES`` are broadcast, which does not affect the result. Duplicate rows and rows
    with null ids are counted independently. Text is not truncated, other columns are ignored, and
    empty input gives empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    with staging(docs.sparkSession) as stage:
        lexicon = stage(_build_lexicon(texts, broadcast_vocab))
        partial_counts = _count_pretokens(
            texts, broadcast_vocab, _get_frequent_pretokens(lexicon, max_common)
        )
        partial_counts = stage(
            partial_counts.withColumn("row_no", F.monotonically_increasing_id())
        )
        rare_pretokens = partial_counts.select("row_no", F.inline("rare"))
        rare_counts = (
            salted_join(
                rare_pretokens,
                lexicon.select("pretoken", "n_pieces"),
                "pretoken",
                "row_no",
            )
            .groupBy("row_no")
            .agg(F.sum(F.col("frequency") * F.col("n_pieces")).alias("rare_tokens"))
        )
        n_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
        counts = partial_counts.join(rare_counts, "row_no", "left")
        return materialize(
            counts.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))
        )


def _build_lexicon(texts: DataFrame, broadcast_vocab: Broadcast) -> DataFrame:
    """Return each distinct ``pretoken`` with its corpus ``frequency`` and ``n_pieces``."""

    def extract_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            pretokens, _ = Vocabulary(*broadcast_vocab.value).split(batch["text"])
            counts = np.bincount(pretokens.indices.to_numpy())
            yield pa.record_batch(
                {"pretoken": pretokens.dictionary, "frequency": counts}
            )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Vocabulary(*broadcast_vocab.value).piece_counts(batch["pretoken"])
            yield batch.append_column("n_pieces", pa.array(counts))

    return (
        texts.select("text")
        .mapInArrow(extract_pretokens, "pretoken binary, frequency long")
        .groupBy("pretoken")
        .agg(F.sum("frequency").alias("frequency"))
        .mapInArrow(count_pieces, "pretoken binary, frequency long, n_pieces long")
    )


def _get_frequent_pretokens(lexicon: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` short pre-tokens, using a power-of-two frequency threshold."""
    candidates = lexicon.filter(F.length("pretoken") <= MAX_COMMON_BYTES)
    candidates = candidates.withColumn("power", F.floor(F.log2("frequency")))
    histogram = dict(candidates.groupBy("power").count().collect())
    top_buckets = [
        p for p in histogram if sum(n for q, n in histogram.items() if q >= p) <= limit
    ]
    return (
        candidates.filter(F.col("power").isin(top_buckets))
        .select("pretoken", "n_pieces")
        .toArrow()
    )


def _count_pretokens(
    texts: DataFrame, broadcast_vocab: Broadcast, common_pretokens: pa.Table
) -> DataFrame:
    """Per row, sum the pieces of ``common_pretokens`` and list the frequencies of the rest."""
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        common_pretokens.combine_chunks()
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = broadcast_lookup.value
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            pretokens, offsets = Vocabulary(*broadcast_vocab.value).split(batch["text"])
            codes, counts, offsets = count_codes(pretokens.indices.to_numpy(), offsets)
            lookup_indices = pc.index_in(pretokens.dictionary, lookup["pretoken"])
            piece_counts = (
                lookup["n_pieces"].take(lookup_indices).fill_null(0).to_numpy()[codes]
            )
            unmatched = np.flatnonzero(piece_counts == 0)
            rare_pretokens = pa.StructArray.from_arrays(
                [pretokens.dictionary.take(codes[unmatched]), counts[unmatched]],
                ["pretoken", "frequency"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "common_tokens": np.diff(
                        lengths_to_offsets(counts * piece_counts)[offsets]
                    ),
                    "rare": to_list_array(
                        rare_pretokens, np.searchsorted(unmatched, offsets)
                    ),
                }
            )

    return texts.mapInArrow(
        count_partition,
        "doc_id long, n_bytes long, common_tokens long,"
        " rare array<struct<pretoken: binary, frequency: long>>",
    )
