"""Exact substring deduplication that keeps first occurrences (based on Lee et al., 2022).

The suffix index reports prefix matches (``ties``), the only locations where a window can repeat.
Their windows are treated as duplicates unless they prove to be first occurrences (``cleared``).
Finding the first occurrence is a min aggregation, so duplicates are combined map-side before any
shuffle and need no join back.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopeak.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    slice_batches,
)
from thermopeak.llm.documents import let
from thermopeak.llm.skew import salted_join, shuffle_partitions
from thermopeak.llm.staging import Stage, staging
from thermopeak.llm.suffix_arrays import WindowConfig, first_occurrences
from thermopeak.llm.suffix_index import TEXT_BYTES_PER_SHARD, SuffixIndex
from thermopeak.session import materialize, scratch_folder

MAX_CONTEXTS_PER_HEAD = 2000

_DOCUMENT_KEY_COLUMNS = ["id", "variant"]
_WINDOWS_SCHEMA = "id long, variant long, start int, windows int"
_CONTEXTS_PER_GROUP = 100_000
_MATCHES_PER_SLICE = 2**18


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, batches: int = 4
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also starts earlier.

    "Earlier" means in a document with a smaller id, or at a lower offset in the same document.
    Substrings are matched against the original input, may overlap, and never span documents. The
    corpus is indexed in ``batches`` id ranges, which does not affect the result.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` as byte ranges ``[start, end)``, the
    ``kept`` bytes, and their decoded ``text``, with U+FFFD where a removal split a character. Rows
    with the same id and text count as one document and each receive its result. Different texts
    with the same id are ordered by hash, and null ids sort last. Null text is treated as empty,
    long text is not truncated, other columns are ignored, and empty input gives empty output.
    """
    spark, doc_id = docs.sparkSession, F.col("doc_id")
    quantiles = F.percentile_approx(doc_id, [k / batches for k in range(batches)])
    total_bytes, bounds = docs.agg(F.sum(F.octet_length("text")), quantiles).first()
    unique_ids = docs.agg(F.count("*") == F.count_distinct(doc_id)).first()[0]
    num_partitions = shuffle_partitions(spark)
    num_shards = num_partitions * max(
        1, round((total_bytes or 0) / TEXT_BYTES_PER_SHARD / num_partitions)
    )

    with staging(spark) as stage:
        with scratch_folder(spark) as folder:
            index = SuffixIndex(spark, folder, num_shards, min_bytes, unique_ids)
            for batch_filter in _id_range_filters((bounds or [])[1:]):
                index.add(docs.filter(batch_filter))
            matches = stage(_group_matches_by_document(index.ties()))
        return _remove_duplicate_spans(index, matches, docs, docs, stage)


def deduplicate_substrings_incremental(
    index: SuffixIndex, batch: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Add ``batch`` to a persistent index and deduplicate it as in :func:`deduplicate_substrings`.

    ``corpus`` must contain every indexed document, including the batch; only those that share an
    indexed prefix with the batch are compared. Ids must increase from batch to batch.
    """
    batch_id = index.add(batch)
    with staging(batch.sparkSession) as stage:
        return _remove_duplicate_spans(
            index,
            stage(_group_matches_by_document(index.ties(batch_id))),
            corpus,
            batch,
            stage,
        )


def _id_range_filters(bounds: list[int]) -> list[Column]:
    """Return predicates that split rows into id ranges at ``bounds``, with nulls in the last."""
    if not bounds:
        return [F.lit(True)]
    doc_id = F.col("doc_id")
    inner_filters = [
        (doc_id >= low) & (doc_id < high) for low, high in itertools.pairwise(bounds)
    ]
    return [
        doc_id < bounds[0],
        *inner_filters,
        (doc_id >= bounds[-1]) | doc_id.isNull(),
    ]


def _group_matches_by_document(matches: DataFrame) -> DataFrame:
    match = F.struct("start", F.col("windows").cast("int").alias("windows"), "lead")
    return matches.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set(match).alias("ties")
    )


def _remove_duplicate_spans(
    index: SuffixIndex,
    matches: DataFrame,
    corpus: DataFrame,
    docs: DataFrame,
    stage: Stage,
) -> DataFrame:
    contexts = stage(
        _distinct_contexts(
            matches.join(index.texts(corpus), _DOCUMENT_KEY_COLUMNS), index.shape
        )
    )
    first_windows = _find_first_windows(contexts, index.shape, stage).groupBy(
        _DOCUMENT_KEY_COLUMNS
    )
    first_windows = first_windows.agg(
        F.collect_list(F.struct("start", "windows")).alias("cleared")
    )
    spans = matches.join(first_windows, _DOCUMENT_KEY_COLUMNS, "left").mapInArrow(
        functools.partial(_compute_duplicate_spans, window=index.shape.window),
        "id long, variant long, spans array<struct<start: long, end: long>>",
    )
    return _strip_spans(
        index.texts(docs).join(materialize(spans), _DOCUMENT_KEY_COLUMNS, "left")
    )


def _distinct_contexts(texts: DataFrame, shape: WindowConfig) -> DataFrame:
    """Return the first occurrence of each *context*, the bytes covered by a match's windows."""

    def extract_contexts(text: Column) -> Column:
        def with_context(match: Column) -> Column:
            context = F.substring(
                text, match.start + 1, match.windows + (shape.window - 1)
            )
            return match.withField("context", context)

        return F.transform("ties", with_context)

    contexts = texts.select(
        *_DOCUMENT_KEY_COLUMNS, F.inline(let(F.col("bytes"), extract_contexts))
    )
    prefix = F.substring("context", F.col("lead") + 1, shape.head)
    return _earliest(contexts, "windows", "lead").withColumn(
        "head_hash", F.xxhash64(prefix)
    )


def _earliest(contexts: DataFrame, *carried: str) -> DataFrame:
    first = F.min(F.struct(*_DOCUMENT_KEY_COLUMNS, "start", *carried))
    return (
        contexts.groupBy("context")
        .agg(first.alias("first"))
        .select("context", "first.*")
    )


def _find_first_windows(
    contexts: DataFrame, shape: WindowConfig, stage: Stage
) -> DataFrame:
    """Return the runs of windows in the distinct contexts that are first occurrences.

    If a context has a unique prefix, all of its windows qualify. Most other prefixes have few
    enough contexts to compare in one task. Contexts of a hot prefix, such as the boundary of a
    common passage, are exploded into individual windows to spread the work across all tasks.
    """
    prefix_counts = (
        contexts.groupBy("head_hash")
        .agg(F.count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    prefix_counts = stage(prefix_counts)
    unique_prefix_df = contexts.join(prefix_counts, "head_hash", "left_anti")
    shared_prefix_df = stage(
        salted_join(contexts, prefix_counts, "head_hash", "context")
    )
    is_hot_prefix = F.col("rivals") > MAX_CONTEXTS_PER_HEAD

    num_partitions = shuffle_partitions(contexts.sparkSession)
    num_groups = max(
        4 * num_partitions, shared_prefix_df.count() // _CONTEXTS_PER_GROUP
    )
    compared_df = (
        shared_prefix_df.filter(~is_hot_prefix)
        .withColumn("group", F.pmod("head_hash", F.lit(num_groups)))
        .groupBy("group")
        .applyInArrow(lambda table: _compare_contexts(table, shape), _WINDOWS_SCHEMA)
    )

    window_offsets = F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    exploded_df = (
        shared_prefix_df.filter(is_hot_prefix)
        .withColumn("step", window_offsets)
        .withColumns(
            {
                "context": F.substring("context", F.col("step") + 1, shape.window),
                "start": F.col("start") + F.col("step"),
                "windows": F.lit(1),
            }
        )
    )
    other_dfs = (
        df.select(compared_df.columns)
        for df in (unique_prefix_df, _earliest(exploded_df, "windows"))
    )
    return functools.reduce(DataFrame.union, other_dfs, compared_df)


def _compare_contexts(contexts: pa.Table, shape: WindowConfig) -> pa.Table:
    ids, variants, starts, windows, suffix_offsets = (
        contexts[name].to_numpy()
        for name in (*_DOCUMENT_KEY_COLUMNS, "start", "windows", "lead")
    )
    data, offsets = flatten_bytes(contexts["context"].combine_chunks())
    order = np.lexsort((starts + suffix_offsets, variants, ids))
    is_first = first_occurrences(
        data, offsets[order], suffix_offsets[order], windows[order], shape
    )
    rows, edges = np.nonzero(np.diff(is_first, prepend=False, append=False))
    rows = order[rows[::2]]
    edges = edges.astype(np.int32)
    runs = {"start": starts[rows] + edges[::2], "windows": edges[1::2] - edges[::2]}
    return pa.table({"id": ids[rows], "variant": variants[rows], **runs})


def _compute_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the maximal byte ranges covered by matched windows that are not first occurrences.

    Each position stores its document index in the high 32 bits, so one sweep covers many documents.
    """
    for batch in slice_batches(batches, "ties", _MATCHES_PER_SLICE):
        (match_starts, match_ends), (first_starts, first_ends) = _runs_to_ranges(
            batch["ties"]
        ), _runs_to_ranges(batch["cleared"])
        starts = np.sort(np.concatenate([match_starts, first_ends]))
        ends = np.sort(np.concatenate([match_ends, first_starts]))
        is_duplicate = starts < ends
        starts, ends = _merge_ranges(
            starts[is_duplicate], ends[is_duplicate] + (window - 1)
        )
        spans = pa.StructArray.from_arrays(
            [starts % 2**32, ends % 2**32], ["start", "end"]
        )
        offsets = np.searchsorted(starts >> 32, np.arange(len(batch) + 1))
        yield batch.select(_DOCUMENT_KEY_COLUMNS).append_column(
            "spans", to_list_array(spans, offsets)
        )


def _runs_to_ranges(runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert each document's runs to the starts and ends of merged ranges of window positions."""
    doc_indices = parent_indices(
        lengths_to_offsets(runs.value_lengths().fill_null(0).to_numpy())
    )
    starts, windows = (
        runs.flatten().field(name).to_numpy() for name in ("start", "windows")
    )
    starts = doc_indices << 32 | starts
    return _merge_ranges(np.sort(starts), np.sort(starts + windows))


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges, given their sorted starts and sorted ends."""
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap[:-1]], ends[has_gap[1:]]


def _strip_spans(texts: DataFrame) -> DataFrame:
    spans = F.coalesce("spans", F.array())
    n_bytes = F.length("bytes").cast("long")

    def concat_retained_segments(text: Column) -> Column:
        def extract_segment(start: Column, span_index: Column) -> Column:
            end = F.coalesce(F.get(spans, span_index)["start"], F.length(text))
            return F.substring(text, start + 1, end - start).cast("string")

        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        return F.concat_ws("", F.transform(starts, extract_segment))

    retained_text = let(F.col("bytes"), concat_retained_segments)
    return texts.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        retained_text.cast("binary").alias("kept"),
        F.make_valid_utf8(retained_text).alias("text"),
    )
