"""Test the Jaccard similarity join against a brute-force all-pairs reference."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    create_edge_case_documents,
    generate_text,
)
from thermopeak.llm import jaccard
from thermopeak.llm.incidence import MatrixBlock, count_overlaps
from thermopeak.llm.jaccard import drop_near_duplicates, similarity_join

SETS = st.lists(
    st.frozensets(st.integers(-40, 40), min_size=1), min_size=1, max_size=30
)


def reference_similarity_join(
    rows: list[tuple], n: int, threshold: float
) -> list[tuple]:
    rows = in_order(row[:2] for row in rows)
    words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[start : start + n]) for start in range(max(len(w) - n + 1, bool(w)))}
        for w in words
    ]
    labels, link_counts = list(range(len(rows))), Counter()
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right):
            link_counts.update([i, j])
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return in_order(
        (rows[i][0], len(s), rows[labels[i]][0], link_counts[i])
        for i, s in enumerate(shingle_sets)
    )


def generate_near_duplicate_rows() -> list[tuple]:
    """Generate a near-duplicate cluster, an edit chain, growing prefixes, shared boilerplate and short texts."""
    rng = random.Random(2)

    def apply_edits(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(20)}"
        return " ".join(words)

    texts = [apply_edits(generate_text(1, 120), rng.randrange(4)) for _ in range(90)]
    texts += itertools.accumulate(
        range(30), lambda text, _: apply_edits(text, 1), initial=generate_text(2, 90)
    )
    texts += [generate_text(3, size) for size in range(20, 90, 4)]
    texts += [
        f"{generate_text(4, 50)} {generate_text(10 + size, size)}"
        for size in range(1, 25)
    ]
    texts += ["A b", "a\tB", "a b c", "É", "é", "a a a a a a a", "a a a a a"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None)
@given(SETS, SETS)
def test_block_product_counts_shared_columns(left_sets, right_sets):
    def make_block(sets) -> MatrixBlock:
        return MatrixBlock(
            pa.array(
                [{"row": 0, "copies": 1, "columns": list(columns)} for columns in sets]
            )
        )

    expected = [[len(left & right) for right in right_sets] for left in left_sets]
    assert (
        count_overlaps(make_block(left_sets), make_block(right_sets)).tolist()
        == expected
    )


@pytest.mark.parametrize("n, threshold, block_rows", [(3, 0.9, 8), (2, 0.5, 2048)])
def test_components_and_link_counts_match_reference(
    spark, monkeypatch, n, threshold, block_rows
):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", block_rows)
    threshold_boundary_rows = [
        (-1, generate_text(5, 12)),
        (-2, generate_text(5, 11)),
        (-3, generate_text(5, 10)),
    ]
    rows = generate_near_duplicate_rows() + threshold_boundary_rows
    actual = similarity_join(documents(spark, rows), n, threshold)
    assert in_order(actual.collect()) == reference_similarity_join(rows, n, threshold)


def test_block_pruning_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 32)
    deduplicated = drop_near_duplicates(
        documents(spark, generate_near_duplicate_rows())
    )
    expected = {
        component
        for _, _, component, _ in reference_similarity_join(
            generate_near_duplicate_rows(), 5, 0.8
        )
    }
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(expected)


@pytest.fixture
def tiles_multiplied(monkeypatch) -> list[int]:
    """Use a small block size and record the number of block pairs multiplied in each pass."""
    tile_counts = []
    original_multiply = jaccard._BlockSimilarityJoin._multiply

    def count_and_multiply(block_join, block_assignments, tiles):
        tile_counts.append(tiles.count())
        return original_multiply(block_join, block_assignments, tiles)

    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 16)
    monkeypatch.setattr(jaccard._BlockSimilarityJoin, "_multiply", count_and_multiply)
    return tile_counts


@pytest.mark.parametrize("edits, are_linked", [((1, 2), True), ((6, 8), False)])
def test_block_products_scale_linearly_with_cluster_size(
    spark, tiles_multiplied, edits, are_linked
):
    def make_variant(seed: int) -> str:
        words = generate_text(1, 300).split()
        for position in random.Random(seed).sample(range(3, 297, 3), edits[seed % 2]):
            words[position] = f"edit{seed}"
        return " ".join(words)

    def count_block_products(n_docs: int) -> int:
        tiles_multiplied.clear()
        actual = similarity_join(
            documents(spark, enumerate(map(make_variant, range(n_docs)))), 3, 0.9
        )
        expected = [
            (n, 0, n_docs - 1) if are_linked else (n, n, 0) for n in range(n_docs)
        ]
        assert (
            in_order(actual.select("doc_id", "component_id", "n_links").collect())
            == expected
        )
        return sum(tiles_multiplied)

    assert count_block_products(1200) < 5 * count_block_products(300)


def test_counts_each_link_once_across_cluster_core_and_periphery(spark, monkeypatch):
    rng, texts = random.Random(3), []
    for _ in range(250):
        words = generate_text(1, rng.randrange(190, 210)).split()
        for position in rng.sample(range(190), rng.randrange(5)):
            words[position] = f"edit{rng.randrange(3)}"
        texts += [" ".join(words)] * rng.choice([1, 1, 3])
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 16)
    actual = similarity_join(documents(spark, enumerate(texts)), 3, 0.9)
    assert in_order(actual.collect()) == reference_similarity_join(
        list(enumerate(texts)), 3, 0.9
    )


def test_links_edge_case_rows_except_null_or_blank_texts(spark):
    docs = create_edge_case_documents(spark)
    assert in_order(similarity_join(docs).collect()) == reference_similarity_join(
        EDGE_CASE_ROWS, 5, 0.8
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert deduplicated.count() == len(EDGE_CASE_ROWS) - 3
