"""A filter of bounded size for hashes that are stored in the shared folder."""

from __future__ import annotations

import numpy as np

from chatpulse.llm.store import read_column

#: The filter has up to 32 bits per hash, but no more than 256 MB.
MOST_FILTER_BITS = 31


class HashFilter:
    """Tells all stored hashes, and few others, from their first bits."""

    def __init__(self, files: tuple[str, ...], column: str, count: int):
        bits = min(max(3, (16 * count).bit_length()), MOST_FILTER_BITS)
        self.shift = np.uint64(64 - bits)
        self.bits = np.zeros(1 << (bits - 3), dtype=np.uint8)
        for file in files:
            place = read_column((file,), column).view(np.uint64) >> self.shift
            for bit in range(8):
                self.bits[place[place & np.uint64(7) == bit] >> np.uint64(3)] |= np.uint8(1 << bit)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> self.shift
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


_held: dict[tuple[str, ...], HashFilter] = {}


def held(files: tuple[str, ...], column: str, count: int) -> HashFilter:
    """The filter of the hashes in ``files``, kept by this worker from task to task until it needs another."""
    if files not in _held:
        _held.clear()
        _held[files] = HashFilter(files, column, count)
    return _held[files]
