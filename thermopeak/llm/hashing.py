"""Vectorized 64-bit hashing of the words or shingles in a batch of texts."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermopeak.llm.arrays import flatten_bytes, lengths_to_offsets, places
from thermopeak.llm.documents import WHITE_SPACE

# 2**64 divided by the golden ratio, and the multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_IS_NOT_SPACE = ~np.isin(np.arange(256), list(WHITE_SPACE.encode()))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def word_spans(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each run of ``is_word_byte`` bytes, and each text's word offset."""
    in_word = np.concatenate([[False], is_word_byte[data], [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return starts, ends - starts, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all the bytes of each span. Spans must not be empty."""
    n_chunks = (lengths + 7) // 8
    consumed = 8 * places(n_chunks)
    remaining = np.repeat(lengths, n_chunks) - consumed
    chunks = (
        sliding_uint64(data)[np.repeat(starts, n_chunks) + consumed]
        & BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(n_chunks)[:-1],
    )


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``n``-word shingle hashes in ascending order, and their offsets.

    ASCII letters are lowercased. A text with fewer than ``n`` words has one shingle of all its words.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, lengths, offsets = word_spans(data, offsets, _IS_NOT_SPACE)
    hashes = word_hashes = hash_spans(data, starts, lengths)
    word_counts = np.diff(offsets)
    positions = places(word_counts)
    remaining = np.repeat(word_counts, word_counts) - positions
    for step in range(1, n):
        hashes = np.where(
            remaining > step,
            hashes * GOLDEN_GAMMA + np.roll(word_hashes, -step),
            hashes,
        )

    hashes = mix64(hashes[(remaining >= n) | (positions == 0)]).view(np.int64)
    offsets = lengths_to_offsets(np.maximum(word_counts - (n - 1), word_counts > 0))
    for start, end in itertools.pairwise(offsets):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], np.searchsorted(np.flatnonzero(is_first), offsets)
