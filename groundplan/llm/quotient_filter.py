"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017) over 64-bit fingerprints, built in bulk.

A fingerprint's high bits, the quotient, determine its home slot, and only the remainder is stored. Remainders with the
same quotient form a sorted run, shifted right by preceding runs. A count above one uses an extra slot.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from groundplan.functions.arrow import counts_to_offsets
from groundplan.llm.batches import find_run_starts

_MAX_LOAD = 0.95


class CountingQuotientFilter(NamedTuple):
    """A slot array with bit vectors marking occupied home slots, run ends, and counters for the preceding slot."""

    quotient_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    ends_run: np.ndarray
    is_counter: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> CountingQuotientFilter:
        """Build a filter that counts the given unsigned fingerprints."""
        return cls.from_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> CountingQuotientFilter:
        """Build a filter from distinct fingerprints in ascending order and their counts."""
        widths = 1 + (counts > 1)
        quotient_bits = max(1, int(widths.sum() / _MAX_LOAD).bit_length())
        home_slots = (fingerprints >> (64 - quotient_bits)).astype(np.int64)
        offsets = counts_to_offsets(widths)[:-1]
        positions = offsets + np.maximum.accumulate(home_slots - offsets)

        size = int((positions + widths).max(initial=1 << quotient_bits))
        slots, (occupied, ends_run, is_counter) = np.zeros(size, np.uint64), np.zeros(
            (3, size), bool
        )
        slots[positions] = fingerprints & ((1 << (64 - quotient_bits)) - 1)
        counter_slots = positions[counts > 1] + 1
        slots[counter_slots], is_counter[counter_slots] = counts[counts > 1], True
        occupied[home_slots] = True
        ends_run[(positions + widths - 1)[np.diff(home_slots, append=-1) != 0]] = True
        return cls(quotient_bits, slots, occupied, ends_run, is_counter)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted fingerprints and their counts. The n-th occupied home slot maps to the n-th run end."""
        home_slots = np.flatnonzero(self.occupied)
        run_ends = np.flatnonzero(self.ends_run)
        positions = np.flatnonzero(~self.is_counter[: run_ends.max(initial=-1) + 1])
        quotients = home_slots[np.searchsorted(run_ends, positions)]
        positions, quotients = (
            positions[positions >= quotients],
            quotients[positions >= quotients],
        )
        counts = np.ones(len(positions), np.int64)
        counts[np.append(self.is_counter, False)[positions + 1]] = self.slots[
            self.is_counter
        ]
        return (quotients.astype(np.uint64) << (64 - self.quotient_bits)) | self.slots[
            positions
        ], counts

    @classmethod
    def merged(
        cls, filters: Iterable[CountingQuotientFilter]
    ) -> CountingQuotientFilter:
        """Merge filters of any size. Resizing is lossless, as bits only move from the remainder to the quotient."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        starts = find_run_starts(fingerprints[order])
        return cls.from_sorted(
            fingerprints[order[starts]], np.add.reduceat(counts[order], starts)
        )

    def to_bytes(self) -> bytes:
        """Serialize a header, the three bit vectors, and each slot in the fewest whole bytes that fit a remainder."""
        header = np.array([self.quotient_bits, len(self.slots)], "<u8")
        flags = np.packbits([self.occupied, self.ends_run, self.is_counter])
        slots = (
            self.slots.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : 8 - self.quotient_bits // 8]
        )
        return header.tobytes() + flags.tobytes() + slots.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        quotient_bits, size = np.frombuffer(data, "<u8", 2).tolist()
        body = np.frombuffer(data, np.uint8, offset=16)
        slot_bytes = 8 - quotient_bits // 8
        slots = np.zeros((size, 8), np.uint8)
        slots[:, :slot_bytes] = body[-size * slot_bytes :].reshape(size, slot_bytes)
        flags = np.unpackbits(body, count=3 * size).view(bool).reshape(3, size)
        return cls(quotient_bits, slots.view("<u8").ravel(), *flags)
