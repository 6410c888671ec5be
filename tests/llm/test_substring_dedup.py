"""Test suffix-array substring deduplication against a brute-force sliding-window reference."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    create_edge_case_documents,
    generate_text,
)
from thermopeak.llm import substring_dedup, suffix_arrays
from thermopeak.llm.substring_dedup import (
    deduplicate_substrings_incremental,
    deduplicate_substrings,
)
from thermopeak.llm.suffix_index import SuffixIndex


def reference_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in in_order({row[:2] for row in rows}):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (doc_id, len(data), spans, retained_bytes)
    return in_order(results[row[:2]] for row in rows)


def collect_dedup_results(result_df) -> list[tuple]:
    rows = result_df.collect()
    return in_order(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def generate_overlapping_texts(seed: int, n_docs: int) -> list[tuple]:
    """Generate texts from overlapping substrings of one source, repeated patterns and unique text."""
    rng = random.Random(seed)
    source = generate_text(seed, 150).replace("a", "ä")

    def generate_fragment() -> str:
        start = rng.randrange(len(source))
        substring = source[start : start + rng.randint(60, 260)]
        repeated_pattern = "ab\0"[: rng.randint(1, 3)] * rng.randint(30, 120)
        return rng.choice(
            [substring, substring, repeated_pattern, generate_text(rng.random(), 12)]
        )

    return [
        (n, "".join(generate_fragment() for _ in range(rng.randint(0, 5))))
        for n in range(n_docs)
    ]


def test_duplicate_span_requires_at_least_100_bytes_within_one_document(spark):
    shared = generate_text(1, 40)[:100]
    texts = [
        shared[:50],
        shared[50:],
        f"<{shared}>",
        f"({shared[:99]})",
        f"[{shared}]",
        "z" * 101,
    ]
    actual = collect_dedup_results(
        deduplicate_substrings(
            documents(spark, enumerate(texts), partitions=1), batches=1
        )
    )
    assert [spans for _, _, spans, _ in actual] == [
        [],
        [],
        [],
        [],
        [(1, 101)],
        [(1, 101)],
    ]


@pytest.mark.parametrize("size, crowd", [(100, 2_000), (100, 2), (7, 5)])
def test_removed_spans_match_reference_on_all_code_paths(
    spark, monkeypatch, size, crowd
):
    monkeypatch.setattr(substring_dedup, "MAX_CONTEXTS_PER_HEAD", crowd)
    monkeypatch.setattr(suffix_arrays, "_WINDOWS_AT_ONCE", 777)
    rows = generate_overlapping_texts(size + crowd, 80)
    rows += rows[::7]
    assert collect_dedup_results(
        deduplicate_substrings(documents(spark, rows), size, batches=3)
    ) == reference_substring_dedup(rows, size)


def test_edge_case_rows_match_reference(spark):
    assert collect_dedup_results(
        deduplicate_substrings(create_edge_case_documents(spark))
    ) == reference_substring_dedup(EDGE_CASE_ROWS, 100)


def test_persistent_index_compacts_levels_and_finds_duplicates_across_them(
    spark, tmp_path
):
    rows = generate_overlapping_texts(3, 50)
    levels = []
    for start in range(0, 40, 10):
        index = SuffixIndex(spark, str(tmp_path), shards=3)
        index.add(documents(spark, rows[start : start + 10]))
        levels.append(index.levels)
    actual = deduplicate_substrings_incremental(
        index, documents(spark, rows[40:]), documents(spark, rows)
    )
    assert [*levels, index.levels] == [[0], [1], [0, 1], [2], [0, 2]]
    assert collect_dedup_results(actual) == reference_substring_dedup(rows, 100)[40:]
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(spark, str(tmp_path), shards=4)
