"""A counting quotient filter with bulk build and merge (based on Pandey et al., 2017)."""

import io
from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from thermopeak.llm.arrays import run_offsets

_MAX_LOAD_FACTOR = 0.95


class QuotientFilter(NamedTuple):
    """A multiset of fingerprints of up to 63 bits.

    A fingerprint's high bits (the quotient) select its home slot; only the remainder is stored.
    Remainders with the same quotient form a sorted run that starts at the home slot, or directly
    after any earlier runs that overlap it. The n-th set bit in ``occupied`` corresponds to the n-th
    set bit in ``run_ends``, so all fingerprints can be recovered in sorted order and filters can be
    merged and resized losslessly.
    """

    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> Self:
        """Build the smallest filter for ``bits``-wide fingerprints, summing duplicates' counts."""
        order = np.argsort(fingerprints, kind="stable")
        starts = run_offsets(fingerprints[order])[:-1]
        fingerprints = fingerprints[order[starts]]
        counts = np.add.reduceat(counts[order], starts)

        quotient_bits = min(
            bits, int(len(fingerprints) / _MAX_LOAD_FACTOR).bit_length()
        )
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        mask = (1 << remainder_bits) - 1
        rank = np.arange(len(fingerprints))
        slots = np.maximum.accumulate(quotients - rank) + rank
        n_slots = slots.max(initial=-1) + 1

        occupied, run_ends = np.zeros((2, n_slots), bool)
        occupied[quotients] = True
        run_ends[slots[run_offsets(quotients)[1:] - 1]] = True
        remainders = np.zeros(n_slots, np.min_scalar_type(mask))
        remainders[slots] = fingerprints & mask
        counters = np.zeros(n_slots, np.min_scalar_type(counts.max(initial=0)))
        counters[slots] = counts
        return cls(
            remainder_bits,
            *map(np.packbits, (occupied, run_ends)),
            remainders,
            counters,
        )

    @classmethod
    def merge(cls, filters: Iterable[Self], bits: int) -> Self:
        """Merge filters into one, summing the counts of matching fingerprints."""
        fingerprints, counts = zip(*(qf.items() for qf in filters))
        return cls.build(np.concatenate(fingerprints), np.concatenate(counts), bits)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        slots = np.flatnonzero(self.counts)
        run_idx = np.searchsorted(np.flatnonzero(np.unpackbits(self.run_ends)), slots)
        quotients = np.flatnonzero(np.unpackbits(self.occupied))[run_idx]
        fingerprints = quotients << self.remainder_bits | self.remainders[slots].astype(
            np.int64
        )
        return fingerprints, self.counts[slots].astype(np.int64)

    def to_bytes(self) -> bytes:
        """Serialize the filter for a shuffle."""
        widths = bytes(
            [self.remainder_bits, self.remainders.itemsize, self.counts.itemsize]
        )
        return b"".join(
            [widths, len(self.counts).to_bytes(4), *(a.tobytes() for a in self[1:])]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a filter produced by :meth:`to_bytes`."""
        read = io.BytesIO(data).read
        (remainder_bits, *widths), n_slots = read(3), int.from_bytes(read(4))
        bitmaps = [np.frombuffer(read((n_slots + 7) // 8), np.uint8) for _ in range(2)]
        slot_arrays = [
            np.frombuffer(read(n_slots * width), f"u{width}") for width in widths
        ]
        return cls(remainder_bits, *bitmaps, *slot_arrays)
