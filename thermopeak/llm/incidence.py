"""Task-local block multiplication of the document-by-n-gram incidence matrix."""

import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from thermopeak.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    places,
    run_offsets,
)

EDGE_SCHEMA = "row long, neighbour long, links long"

# Dense multiplication is faster for columns that contribute to more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 32
_PRODUCTS_PER_BATCH = 2**21
_PARTY_ROWS, _PARTY_CELLS = 512, 2**17


class MatrixBlock:
    """A block of matrix rows, stored in compressed sparse column form."""

    def __init__(self, members: pa.StructArray):
        self.rows, self.copies = (
            members.field(name).to_numpy() for name in ("row", "copies")
        )
        self.sizes = (
            members.field("columns").value_lengths().to_numpy().astype(np.int64)
        )
        column_ids = members.field("columns").flatten().to_numpy()
        order = np.argsort(column_ids, kind="stable")
        self._cell_rows = parent_indices(lengths_to_offsets(self.sizes))[order]
        self._offsets = run_offsets(column_ids[order])
        self.columns, self.heights = column_ids[order[self._offsets[:-1]]], np.diff(
            self._offsets
        )

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        """Return the row indices of the nonzero entries in ``columns``, in column-major order."""
        row_counts = self.heights[columns]
        return self._cell_rows[
            np.repeat(self._offsets[columns], row_counts) + places(row_counts)
        ]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return ``columns`` as a dense matrix, with a dtype precise enough to sum them exactly."""
        dtype = np.float32 if len(columns) < 2**24 else np.float64
        matrix = np.zeros((len(self.rows), len(columns)), dtype)
        matrix[
            self.rows_in(columns),
            parent_indices(lengths_to_offsets(self.heights[columns])),
        ] = 1
        return matrix


def count_overlaps(left: MatrixBlock, right: MatrixBlock) -> np.ndarray:
    """Count the columns shared by each pair of rows, i.e. ``left`` times the transpose of ``right``."""
    positions = np.searchsorted(right.columns[:-1], left.columns)
    left_cols = np.flatnonzero(right.columns[positions] == left.columns)
    right_cols = positions[left_cols]
    n_products = left.heights[left_cols] * right.heights[right_cols]
    is_dense = n_products > _DENSITY_THRESHOLD * len(left.rows) * len(right.rows)
    counts = (
        left.dense(left_cols[is_dense]) @ right.dense(right_cols[is_dense]).T
    ).astype(np.int64)

    sparse_indices = np.flatnonzero(~is_dense)
    batch_offsets = run_offsets(
        np.cumsum(n_products[sparse_indices]) // _PRODUCTS_PER_BATCH
    )
    for start, end in itertools.pairwise(batch_offsets):
        left_batch = left_cols[sparse_indices[start:end]]
        right_batch = right_cols[sparse_indices[start:end]]
        repeated_right = np.repeat(right_batch, left.heights[left_batch])
        row_offsets = np.repeat(
            left.rows_in(left_batch) * len(right.rows), right.heights[repeated_right]
        )
        np.add.at(counts.reshape(-1), row_offsets + right.rows_in(repeated_right), 1)
    return counts


def meets_threshold(
    left: MatrixBlock, right: MatrixBlock, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the row pairs whose Jaccard index is at least ``threshold``."""
    numer, denom = threshold.as_integer_ratio()
    return (
        count_overlaps(left, right) * (numer + denom)
        >= numer * left.sizes[:, None] + numer * right.sizes
    )


def link_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Multiply each ``host`` block (build side) by itself and by the streamed blocks that follow it.

    Individual pairs are never emitted. Each output row has a count of matching documents (``links``)
    and a single ``neighbour``; these edges give the same connected components as the full set of
    pairs. Links within a host whose bundle is ``settled`` are already known and are skipped.
    """
    tiles = (
        tile
        for batch in batches
        for tile in zip(batch["host"].to_pylist(), batch["members"])
    )
    for block_key, block_tiles in itertools.groupby(tiles, key=lambda tile: tile[0]):
        blocks = (members.values for _, members in block_tiles)
        build_block = MatrixBlock(next(blocks))
        roots = np.arange(len(build_block.rows))
        link_counts = np.zeros_like(build_block.copies)
        if not block_key["bundle"]["settled"]:
            pairs = meets_threshold(build_block, build_block, threshold)
            roots = _union_roots(roots, pairs)
            link_counts = pairs @ build_block.copies - build_block.copies
        for stream_block in _coalesce_blocks(blocks):
            pairs = meets_threshold(stream_block, build_block, threshold)
            roots = _union_roots(roots, pairs)
            link_counts = link_counts + stream_block.copies @ pairs
            yield _to_edge_batch(
                stream_block.rows,
                build_block.rows[pairs.argmax(axis=1)],
                pairs @ build_block.copies,
            )
        yield _to_edge_batch(build_block.rows, build_block.rows[roots], link_counts)


def _coalesce_blocks(blocks: Iterator[pa.StructArray]) -> Iterator[MatrixBlock]:
    """Merge small blocks, since multiplying one row costs almost as much as multiplying many."""
    buffered, n_rows, n_cells = [], 0, 0
    for members in blocks:
        buffered.append(members)
        n_rows = n_rows + len(members)
        n_cells = n_cells + len(members.field("columns").flatten())
        if n_rows >= _PARTY_ROWS or n_cells >= _PARTY_CELLS:
            yield MatrixBlock(pa.concat_arrays(buffered))
            buffered, n_rows, n_cells = [], 0, 0
    if buffered:
        yield MatrixBlock(pa.concat_arrays(buffered))


def _union_roots(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Assign a common union-find root to all columns of ``pairs`` that are connected through a row."""
    roots, sentinel = roots.astype(np.int32), np.int32(len(roots))
    while True:
        row_min_roots = np.where(pairs, roots, sentinel).min(axis=1, keepdims=True)
        candidate_roots = np.where(pairs, row_min_roots, sentinel).min(axis=0)
        if (candidate_roots >= roots).all():
            return roots
        np.minimum.at(roots, roots.copy(), candidate_roots)
        while (roots != roots[roots]).any():
            roots = roots[roots]


def _to_edge_batch(
    rows: np.ndarray, neighbours: np.ndarray, link_counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"row": rows, "neighbour": neighbours, "links": link_counts}
    ).filter(link_counts > 0)
