"""Test quotient filters against ``Counter``, and exact deduplication against a brute-force reference."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    create_edge_case_documents,
    split_words,
)
from thermopeak.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from thermopeak.llm.quotient_filter import QuotientFilter


@settings(deadline=None)
@given(
    st.sampled_from([1, 6, 40]),
    st.lists(st.lists(st.integers(0, 2**40 - 1)), min_size=1),
)
def test_quotient_filter_merge_is_lossless(bits, partitions):
    partitions = [np.array(partition, np.int64) % 2**bits for partition in partitions]
    filters = [
        QuotientFilter.build(partition, np.full_like(partition, 200), bits)
        for partition in partitions
    ]
    deserialized = [
        QuotientFilter.from_bytes(quotient_filter.to_bytes())
        for quotient_filter in filters
    ]
    fingerprints, counts = QuotientFilter.merge(deserialized, bits).items()
    expected = Counter(np.concatenate(partitions).tolist())
    assert list(zip(fingerprints, counts / 200)) == sorted(expected.items())


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    return in_order(
        (
            doc_id,
            ranked[0][1],
            len(ranked),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ranked in zip(groups, map(in_order, groups.values()))
        for rank, (_, doc_id) in enumerate(ranked)
    )


@pytest.mark.parametrize("fingerprint_bits", [1, 32])
def test_fingerprint_collisions_do_not_affect_results(spark, fingerprint_bits):
    texts = [
        "a b",
        "ab",
        "a  b",
        "a\tb\n",
        "Ab",
        "a b",
        *map(str, range(60)),
        *["hot"] * 300,
    ]
    rows = list(enumerate(texts))
    actual = find_exact_duplicates(
        documents(spark, rows, partitions=3), fingerprint_bits
    )
    assert in_order(actual.collect()) == reference_exact_dedup(rows)


def test_keeps_one_row_per_duplicate_group_on_edge_cases(spark):
    docs = create_edge_case_documents(spark)
    expected = reference_exact_dedup(EDGE_CASE_ROWS)
    assert in_order(find_exact_duplicates(docs).collect()) == expected
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert in_order(deduplicated.select("doc_id").collect()) == [
        row[:1] for row in expected if row[3]
    ]
