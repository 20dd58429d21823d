"""Splitting Arrow text columns into hashed words without Python strings.

Words are maximal runs of word bytes in the UTF-8 text.  Every separator used
in this package is an ASCII character, so splitting bytes equals splitting
characters.  A word's hash is a polynomial over a random value per byte,
finished by a mixing step; runs of words combine the same way.  Hashes depend
on the words alone and are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 14
BATCH_BYTES = 8 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
_draw = np.random.Generator(np.random.PCG64(20240229))
BYTE_VALUES = _draw.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LONGEST_POWER = 1 << 12
POWERS = np.multiply.accumulate(np.full(LONGEST_POWER, BASE, dtype=np.uint64))


def word_bytes(separators: list[tuple[int, int]]) -> np.ndarray:
    """Which byte values belong to words, given inclusive separator ranges."""
    keep = np.ones(256, dtype=bool)
    for first, last in separators:
        keep[first:last + 1] = False
    return keep


#: Words end at the six ASCII white-space characters.
SPACED = word_bytes([(0x20, 0x20), (0x09, 0x0D)])
#: Words are ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = word_bytes([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


class Words(NamedTuple):
    """All words of a batch of texts, in text order."""

    first: np.ndarray   # per text, the index of its first word; one more entry ends the last text
    start: np.ndarray   # per word, its first byte in ``data``
    end: np.ndarray     # per word, the byte after its last
    hash: np.ndarray    # per word, 64 bits
    data: np.ndarray    # UTF-8 bytes of all texts

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and UTF-8 bytes of a text column; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def portions(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        offsets, _ = text_buffers(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
        del batch, offsets


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def words_of(texts: pa.Array, keep: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Split and hash a column of texts.

    Bytes are hashed in slices, so the working memory beyond one number per
    word stays fixed however long a text is.
    """
    offsets, data = text_buffers(texts)
    if lower:
        data = lower_ascii(data)
    inside = keep[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    limits = offsets[:-1]
    limits = limits[limits < len(data)]
    opens[limits] = inside[limits]
    start = np.flatnonzero(opens)
    closes = inside
    cut = np.append(opens[1:], True)
    cut[:-1] |= ~inside[1:]
    end = np.flatnonzero(closes & cut) + 1
    return Words(np.searchsorted(start, offsets), start, end, hash_spans(data, start, end), data)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash byte spans that follow each other."""
    hashes = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + SLICE_BYTES, side="right")))
        hashes[at:to] = _hash_slice(data, start[at:to], end[at:to])
        at = to
    return hashes


def _hash_slice(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    lengths = end - start
    if lengths.max() > LONGEST_POWER:
        return np.concatenate([_hash_long(data, s, e) if e - s > LONGEST_POWER
                               else _hash_slice(data, np.array([s]), np.array([e]))
                               for s, e in zip(start, end)])
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    taken = BYTE_VALUES[data[np.repeat(start, lengths) + place]] * POWERS[place]
    return mixed(np.add.reduceat(taken, firsts) + lengths.astype(np.uint64))


def _hash_long(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """A word beyond the table of powers is hashed as a run of shorter ones."""
    cuts = np.arange(start, end, LONGEST_POWER)
    parts = np.concatenate([_hash_slice(data, np.array([c]), np.array([min(c + LONGEST_POWER, end)])) for c in cuts])
    return mixed(np.array([joined(parts)], dtype=np.uint64))


def joined(hashes: np.ndarray) -> np.uint64:
    """One hash for a whole sequence of word hashes."""
    total = np.array([len(hashes)], dtype=np.uint64)
    for at in range(0, len(hashes), LONGEST_POWER):
        part = hashes[at:at + LONGEST_POWER]
        total = mixed(total + (part * POWERS[:len(part)]).sum(dtype=np.uint64))
    return total[0]


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words, by first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total += hashes[i:i + n] * POWERS[i]
    return mixed(total)
