"""Task-local sparse suffix array operations: sample, sort, merge, scan, and extend matches.

A *window* is a substring of the minimum match length. Each window selects one suffix that starts
within it, based only on the window's own bytes (winnowing; Schleimer, Wilkerson and Aiken, 2003).
Equal windows therefore select suffixes with the same fixed-length prefix (``head``), so a suffix
array over only the selected suffixes misses no match. Adjacent windows usually select the same
suffix, which makes the array about thirty times smaller than a full one.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from thermopeak.llm.arrays import run_offsets
from thermopeak.llm.hashing import BYTE_MASKS, GOLDEN_GAMMA, hash_spans, sliding_uint64

# A suffix's location: its document key, the start of the first window that selected it, the number
# of windows that did, and the suffix's offset from that start.
LOCATION_FIELDS = [
    ("id", "<i8"),
    ("variant", "<i8"),
    ("start", "<i4"),
    ("windows", "<i2"),
    ("lead", "<i2"),
]
MATCH_DTYPE = np.dtype([("head_hash", "<i8"), *LOCATION_FIELDS])

_WINDOWS_AT_ONCE = 2**18


class WindowConfig(NamedTuple):
    """Byte lengths of a window and of the prefix (``head``) used as the suffix sort key."""

    window: int
    head: int

    @property
    def slack(self) -> int:
        """The number of window bytes outside the prefix."""
        return self.window - self.head

    @property
    def entry(self) -> np.dtype:
        """The dtype of a suffix array entry. ``tied`` flags entries already reported as matches."""
        return np.dtype([("head", f"S{self.head}"), *LOCATION_FIELDS, ("tied", "?")])


def sample_suffixes(
    data: np.ndarray, offsets: np.ndarray, shape: WindowConfig
) -> np.ndarray:
    """Return the suffix entries selected by winnowing, with ``id`` set to the text's index."""
    entry_chunks = [np.empty(0, shape.entry)]
    for chunk_start in range(0, len(data) - shape.window + 1, _WINDOWS_AT_ONCE):
        chunk = data[chunk_start : chunk_start + _WINDOWS_AT_ONCE + shape.window - 1]
        minimizers = _find_minimizer_positions(chunk, shape)
        bounds = np.concatenate([offsets, offsets - (shape.window - 1)]) - chunk_start
        runs = np.union1d(
            run_offsets(minimizers), bounds[(bounds > 0) & (bounds < len(minimizers))]
        )
        starts = runs[:-1]
        text_indices = np.searchsorted(offsets, chunk_start + starts, "right") - 1

        entries = np.zeros(len(starts), shape.entry)
        prefixes = np.ndarray(
            len(chunk) - shape.head + 1, f"S{shape.head}", chunk, strides=1
        )
        entries["head"], entries["lead"] = (
            prefixes[minimizers[starts]],
            minimizers[starts] - starts,
        )
        entries["id"], entries["start"] = (
            text_indices,
            chunk_start + starts - offsets[text_indices],
        )
        entries["windows"] = np.diff(runs)
        entry_chunks.append(
            entries[chunk_start + starts + shape.window <= offsets[text_indices + 1]]
        )
    return np.concatenate(entry_chunks)


def _find_minimizer_positions(data: np.ndarray, shape: WindowConfig) -> np.ndarray:
    """Locate each window's leftmost prefix whose leading bytes have the minimum hash."""
    leading_bytes = (
        sliding_uint64(data)[: len(data) - shape.head + 1]
        & BYTE_MASKS[min(shape.head, 8)]
    )
    ranks = leading_bytes * GOLDEN_GAMMA >> 32 << 32 | np.arange(
        len(leading_bytes), dtype=np.uint64
    )
    width = 1
    while width <= shape.slack:
        step = min(width, shape.slack + 1 - width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width = width + step
    return ranks.astype(np.int32)


def merge(arrays: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a merged suffix array, deduplicated by prefix, and the newly found matches.

    The sort detects presorted runs, so sorted inputs are merged without a full re-sort.
    """
    entries = np.concatenate(arrays)
    entries = entries.take(np.argsort(entries["head"], kind="stable"))
    runs = run_offsets(entries["head"])
    run_lengths = np.diff(runs)
    matches = _mark_new_matches(
        entries, np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
    )
    return entries.take(runs[:-1]), matches


def find_matches(new: np.ndarray, old: np.ndarray) -> np.ndarray:
    """Find prefix matches between two suffix arrays by searching ``new`` for each ``old`` entry."""
    prefixes = np.ascontiguousarray(new["head"])
    positions = np.searchsorted(prefixes, old["head"])
    in_bounds = np.flatnonzero(positions < len(new))
    hits = in_bounds[prefixes[positions[in_bounds]] == old["head"][in_bounds]]
    return np.concatenate(
        [_mark_new_matches(new, positions[hits]), _mark_new_matches(old, hits)]
    )


def _mark_new_matches(entries: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Flag the entries at ``indices`` in place and return matches for those not already flagged."""
    unreported = entries.take(indices[~entries["tied"][indices]])
    entries["tied"][indices] = True
    matches = np.empty(len(unreported), MATCH_DTYPE)
    matches["head_hash"] = hash_prefixes(unreported).view(np.int64)
    for name, _ in LOCATION_FIELDS:
        matches[name] = unreported[name]
    return matches


def hash_prefixes(entries: np.ndarray) -> np.ndarray:
    """Hash each entry's prefix."""
    data = np.frombuffer(entries["head"].tobytes(), np.uint8)
    width = entries["head"].itemsize
    return hash_spans(
        data, np.arange(0, len(data), width), np.full(len(entries), width)
    )


def pack(records: np.ndarray) -> bytes:
    """Serialize entries or matches to a compressed columnar buffer."""
    fields = b"".join(records[name].tobytes() for name in records.dtype.names)
    return len(records).to_bytes(4) + pa.compress(fields, "zstd", asbytes=True)


def unpack(packed: bytes, kind: np.dtype) -> np.ndarray:
    """Deserialize the output of :func:`pack` into records of dtype ``kind``."""
    records = np.empty(int.from_bytes(packed[:4]), kind)
    fields = pa.decompress(packed[4:], records.nbytes, "zstd")
    for name, (field_dtype, offset) in kind.fields.items():
        records[name] = np.frombuffer(
            fields, field_dtype, len(records), offset * len(records)
        )
    return records


def first_occurrences(
    data: np.ndarray,
    starts: np.ndarray,
    suffix_offsets: np.ndarray,
    windows: np.ndarray,
    shape: WindowConfig,
) -> np.ndarray:
    """For matched suffixes in corpus order, flag the windows that no earlier suffix shares.

    ``starts`` gives the position in ``data`` of each suffix's first window. Suffixes are sorted by
    a full window of bytes, and separately by their preceding bytes in reverse. Two windows are
    equal if the longest common prefixes (LCPs) in both directions reach the window boundaries.
    """
    anchors = starts + suffix_offsets + shape.window
    padded = np.pad(data, shape.window)
    window_view = np.lib.stride_tricks.sliding_window_view(padded, shape.window)
    forward_rank, forward_lcp = _ranks_and_common_prefixes(window_view[anchors])
    preceding = window_view[anchors - shape.window, ::-1]
    backward_rank, backward_lcp = _ranks_and_common_prefixes(preceding)

    is_first = np.zeros((len(starts), shape.slack + 1), bool)
    for lookback in range(shape.slack + 1):
        candidates = np.flatnonzero(
            (suffix_offsets >= lookback) & (suffix_offsets - lookback < windows)
        )
        forward_group = np.cumsum(forward_lcp < shape.window - lookback)[
            forward_rank[candidates]
        ]
        backward_group = np.cumsum(backward_lcp < lookback)[backward_rank[candidates]]
        first_indices = candidates[
            np.unique(forward_group << 32 | backward_group, return_index=True)[1]
        ]
        is_first[first_indices, suffix_offsets[first_indices] - lookback] = True
    return is_first


def _ranks_and_common_prefixes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse suffix array and the LCP array for rows of bytes."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0])
    mismatches = rows[order] != rows[np.roll(order, 1)]
    return np.argsort(order), np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]
    )
