"""Fingerprints of texts by their least probable passages, comparable bit by bit.

Every window of 32 bytes has an entropy.  How often each entropy occurs in the
whole corpus tells how improbable a window is; the rarest ones around are a
text's features, so an edit changes only the features near it.  Features go
into a chain of Bloom filters, a new one whenever one is full.  Two texts are
as alike as the filters of the shorter chain and their best matches in the
other: common bits beyond those expected by chance.

Equal texts have equal fingerprints.  A text without a usable window counts as
one feature itself; null and empty texts have an empty fingerprint.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.store import map_arrow
from chatpulse.llm.words import mixed, portions, text_buffers

WINDOW = 32
#: A feature is the rarest window in at least ``POPULAR`` of the ``NEIGHBOURS`` spans of so many windows that hold it.
NEIGHBOURS = 64
POPULAR = 16
LEVELS = 200
#: Windows below this share of the greatest entropy are runs of few characters, which tell little about a text.
LEAST_ENTROPY = 0.5
UNUSABLE = 255
FILTER_BITS = 2048
FILTER_FEATURES = 96
FEATURE_BITS = 8
SLICE = 1 << 16
#: Bytes of text that are fingerprinted together, one text at least.
PORTION_BYTES = 2 << 20

_counts = np.arange(WINDOW + 2)
_weights = np.rint(_counts * np.log2(np.maximum(_counts, 1)) * (1 << 16)).astype(np.int32)
#: What one more occurrence of a byte adds to a window's sum of ``n * log2(n)``.
_STEPS = np.diff(_weights)
_MOST = int(_weights[WINDOW])


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of every window of ``data``, by first byte, in ``LEVELS`` steps."""
    before, behind = np.zeros((2, len(data)), dtype=np.uint8)
    for lag in range(1, WINDOW + 1):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        behind[:len(same)] += same
    change = _STEPS[before]
    change[WINDOW:] -= _STEPS[behind[:-WINDOW]]
    total = np.cumsum(change, dtype=np.int32)[WINDOW - 1:]
    return ((_MOST - total).astype(np.int64) * (LEVELS - 1) // _MOST).astype(np.uint8)


class Padded:
    """Texts side by side, with room between them, so that no window or span sees two."""

    def __init__(self, texts: pa.Array):
        offsets, data = text_buffers(texts)
        sizes = np.diff(offsets)
        self.start = offsets[:-1] + NEIGHBOURS * np.arange(1, len(texts) + 1)
        self.end = self.start + sizes
        self.data = np.zeros(len(data) + NEIGHBOURS * (len(texts) + 1) + WINDOW, dtype=np.uint8)
        self.usable = np.zeros(len(self.data), dtype=bool)
        for at, end, first in zip(self.start.tolist(), self.end.tolist(), offsets.tolist()):
            self.data[at:end] = data[first:first + end - at]
            self.usable[at:max(at, end - WINDOW + 1)] = True

    def slices(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Place, entropy levels and usable windows of slices; each reaches one span into the next."""
        for at in range(0, len(self.data) - WINDOW, SLICE):
            levels = entropy_levels(self.data[at:at + SLICE + NEIGHBOURS + WINDOW - 2])
            usable = self.usable[at:at + len(levels)] & (levels >= LEAST_ENTROPY * LEVELS)
            yield at, levels, usable


def rarity_ranks(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The rank of every entropy level, rarest first, over all windows of all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, dtype=np.int64)
        for batch in portions(batches, text_col, PORTION_BYTES):
            for _, levels, usable in Padded(batch.column(text_col)).slices():
                total += np.bincount(levels[:SLICE][usable[:SLICE]], minlength=LEVELS)
        yield pa.record_batch([pa.array(np.arange(LEVELS)), pa.array(total)], ["level", "windows"])

    found = map_arrow(docs.select(text_col), counted, "level long, windows long").groupBy("level").agg(F.sum("windows").alias("n"))
    windows = np.zeros(LEVELS, dtype=np.int64)
    for row in found.collect():
        windows[row["level"]] = row["n"]
    ranks = np.empty(LEVELS, dtype=np.int32)
    ranks[np.argsort(windows, kind="stable")] = np.arange(LEVELS)
    return ranks


def _popular(texts: Padded, ranks: np.ndarray) -> np.ndarray:
    """First bytes of the windows that are features."""
    places, spans = [], []
    for at, levels, usable in texts.slices():
        key = np.where(usable, ranks[levels], UNUSABLE).astype(np.int32) << 17 | np.arange(len(levels), dtype=np.int32)
        reach = 1
        while reach < NEIGHBOURS:
            key = np.minimum(key[:-reach], key[reach:])
            reach *= 2
        runs = np.flatnonzero(np.diff(key, prepend=-1))
        kept = key[runs] >> 17 != UNUSABLE
        places.append(at + (key[runs] & 0x1FFFF)[kept].astype(np.int64))
        spans.append(np.diff(runs, append=len(key))[kept])
    place, span = np.concatenate(places), np.concatenate(spans)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return place[first][np.add.reduceat(span, first) >= POPULAR] if len(first) else place


def _hashes(texts: Padded, places: np.ndarray) -> np.ndarray:
    windows = texts.data[places[:, None] + np.arange(WINDOW)].view("<u8")
    found = np.zeros(len(places), dtype=np.uint64)
    for column in windows.T:
        found = mixed(found + column + np.uint64(1))
    return found


def fingerprints_of(texts: pa.Array, ranks: np.ndarray) -> list[str]:
    """The fingerprint of each text: its filters' bits in base64."""
    padded = Padded(texts)
    places = _popular(padded, ranks)
    owner, hashes = np.searchsorted(padded.start, places, side="right") - 1, _hashes(padded, places)
    bare = np.setdiff1d(np.flatnonzero(padded.end > padded.start), owner)
    own = [hashlib.blake2b(padded.data[padded.start[i]:padded.end[i]], digest_size=8).digest() for i in bare]
    owner = np.concatenate([owner, bare])
    hashes = np.concatenate([hashes, np.frombuffer(b"".join(own), dtype="<u8")])
    order = np.lexsort((hashes, owner))
    again = (np.diff(owner[order], prepend=-1) == 0) & (np.diff(hashes[order], prepend=np.uint64(0)) == 0)
    kept = np.sort(order[~again])
    kept = kept[np.argsort(owner[kept], kind="stable")]
    owner, hashes = owner[kept], hashes[kept]
    features = np.bincount(owner, minlength=len(texts))
    filters = -(-features // FILTER_FEATURES)
    last = np.cumsum(filters)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(features) - features, features)
    bits = np.zeros((int(filters.sum()), FILTER_BITS), dtype=bool)
    into = (last - filters)[owner] + place // FILTER_FEATURES
    step = hashes >> np.uint64(32) | np.uint64(1)
    for i in range(FEATURE_BITS):
        bits[into, (hashes + np.uint64(i) * step) % np.uint64(FILTER_BITS)] = True
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[end - n:end]).decode() for end, n in zip(last.tolist(), filters.tolist())]


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1; empty ones are alike only to each other."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    short, long = sorted((np.frombuffer(base64.b64decode(text), dtype="<u8").reshape(-1, FILTER_BITS // 64) for text in (one, other)), key=len)
    sizes = np.bitwise_count(long).sum(1, dtype=np.int64)
    found, back = [], np.zeros(len(long))
    for bits in short:
        size = int(np.bitwise_count(bits).sum())
        chance = size * sizes / FILTER_BITS
        alike = (np.bitwise_count(bits & long).sum(1) - chance) / (np.minimum(size, sizes) - chance)
        found.append(alike.max())
        back = np.maximum(back, alike)
    if len(short) == len(long):
        found.extend(back)
    return float(np.clip(found, 0, 1).mean())


def with_fingerprints(df: DataFrame, columns: dict[str, str], ranks: np.ndarray) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each one's name to the new name."""
    texts = list(columns)

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, texts[0], PORTION_BYTES):
            several = pa.chunked_array([batch.column(name).fill_null("") for name in texts]).combine_chunks().dictionary_encode()
            once = portions(iter([pa.record_batch([several.dictionary], ["text"])]), "text", PORTION_BYTES)
            found = pa.array([made for part in once for made in fingerprints_of(part.column("text"), ranks)], pa.string()).take(several.indices)
            made = {columns[name]: found.slice(i * batch.num_rows, batch.num_rows) for i, name in enumerate(texts)}
            kept = {name: batch.column(name) for name in batch.schema.names if name not in columns}
            yield pa.RecordBatch.from_pydict(kept | made)

    kept = [f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema if field.name not in columns]
    return map_arrow(df, replaced, ", ".join(kept + [f"`{name}` string" for name in columns.values()]))


def with_likeness(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a column for each of ``pairs``: how alike two fingerprint columns are."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, (one, other) in pairs.items():
                found = list(map(likeness, batch.column(one).to_pylist(), batch.column(other).to_pylist()))
                batch = batch.append_column(name, pa.array(found, pa.float64()))
            yield batch

    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema]
    return map_arrow(df, added, ", ".join(fields + [f"`{name}` double" for name in pairs]))
