"""Tests for source mixing: token targets against a reference allocation, and weighted fair queuing."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    create_edge_case_documents,
    generate_text,
    split_words,
)
from thermopeak.llm.mixing import MixConfig, allocate_tokens, mix

MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
SOURCE_DOC_COUNTS = {"B": 5, "a": 300, "b": 100, "z": 130, "é": 120, None: 60}
ROWS = [
    (n, generate_text(n, 1 + n % 9), None, source)
    for n, source in enumerate(Counter(SOURCE_DOC_COUNTS).elements())
]


def count_words_by_source(rows) -> Counter:
    word_counts = Counter()
    for _, text, _, source in rows:
        word_counts[source] += len(split_words(text))
    return word_counts


def reference_targets(rows: list[tuple]) -> dict:
    word_counts = count_words_by_source(rows)
    weights = {
        s: MIX_CONFIG.weights[n % 3]
        for n, (s,) in enumerate(in_order(zip(word_counts)))
    }
    targets, budget = {}, 1.5 * word_counts.total()
    while True:
        shares = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        capped = {
            s: 2 * word_counts[s] for s in shares if shares[s] > 2 * word_counts[s]
        }
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())
        weights = {s: weight for s, weight in weights.items() if s not in capped}


def test_allocation_is_deterministic_and_within_one_document_of_target(spark):
    allocations = allocate_tokens(documents(spark, ROWS), MIX_CONFIG).collect()
    targets = reference_targets(ROWS)
    assert {row.source: row.target for row in allocations} == pytest.approx(targets)
    assert {
        row.source: row.source_size for row in allocations
    } == count_words_by_source(ROWS)
    for source, target in targets.items():
        source_rows = [row for row in allocations if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 9
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert all(
        row.taken == row.size * row.copies <= 2 * row.size for row in allocations
    )
    assert in_order(
        allocate_tokens(documents(spark, ROWS[::-1], 3), MIX_CONFIG).collect()
    ) == in_order(allocations)


def test_every_mix_prefix_respects_source_weights(spark):
    config = MixConfig({"a": 3, None: 1}, budget=0.25)
    word_counts = Counter()
    for row in mix(documents(spark, ROWS), config).collect():
        word_counts[row.source] += len(split_words(row.text))
        assert abs(word_counts["a"] / 3 - word_counts[None]) <= 9
    assert word_counts.keys() == {"a", None}
    assert 0 <= 0.25 * count_words_by_source(ROWS).total() - word_counts.total() < 9


def test_mix_matches_allocation_on_edge_cases(spark):
    docs = create_edge_case_documents(spark)
    allocations = allocate_tokens(docs, MIX_CONFIG).collect()
    mixed = mix(docs, MIX_CONFIG)
    assert len(allocations) == len(EDGE_CASE_ROWS)
    assert {row.source: row.target for row in allocations} == pytest.approx(
        reference_targets(EDGE_CASE_ROWS)
    )
    assert not any(row.copies for row in allocations if row.size == 0)
    assert mixed.dtypes == docs.dtypes
    expected = [
        (row.doc_id, row.source) for row in allocations for _ in range(row.copies)
    ]
    assert in_order(mixed.select("doc_id", "source").collect()) == in_order(expected)


@pytest.mark.parametrize(
    "wrong", [{"weights": []}, {"weights": [-1]}, {"weights": [1], "max_epochs": 0}]
)
def test_rejects_invalid_mix_config(wrong):
    with pytest.raises(ValueError):
        MixConfig(**wrong)
