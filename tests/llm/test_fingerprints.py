"""Fingerprints against a plain model, on made-up texts with short, long, repeated, null and empty ones."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chatpulse.llm import fingerprints as fp

RANDOM = random.Random(2)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnopqrstuvwxyzé ", k=RANDOM.randrange(3, 9))) for _ in range(2000)]


def prose(words, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


LONG = prose(25_000, 1)
TEXTS = [prose(300, 2), prose(40, 3), LONG, "", None, "short", "-" * 500, prose(300, 2), "é" * 40, prose(7, 4), "x" + LONG]


def level(window: bytes) -> int:
    total = sum(int(fp._weights[n]) for n in Counter(window).values())
    return (fp._MOST - total) * (fp.LEVELS - 1) // fp._MOST


def features(text: str, ranks) -> list[int]:
    """First bytes of the rarest windows, found span by span."""
    data = text.encode()
    levels = [level(data[i:i + fp.WINDOW]) for i in range(len(data) - fp.WINDOW + 1)]
    rank = {i: int(ranks[x]) for i, x in enumerate(levels) if x >= fp.LEAST_ENTROPY * fp.LEVELS}
    wins = Counter()
    for first in range(1 - fp.NEIGHBOURS, len(levels)):
        span = [(rank[i], i) for i in range(first, first + fp.NEIGHBOURS) if i in rank]
        if span:
            wins[min(span)[1]] += 1
    return sorted(i for i, n in wins.items() if n >= fp.POPULAR)


def test_levels_follow_entropy():
    data = TEXTS[0].encode()
    for i, found in enumerate(fp.entropy_levels(np.frombuffer(data, dtype=np.uint8))):
        counts = Counter(data[i:i + fp.WINDOW]).values()
        entropy = -sum(n / fp.WINDOW * math.log2(n / fp.WINDOW) for n in counts)
        assert found == level(data[i:i + fp.WINDOW]) and abs(found - entropy / 5 * (fp.LEVELS - 1)) < 1.01


def test_features_are_the_rarest_windows_across_slices():
    ranks = np.random.default_rng(1).permutation(fp.LEVELS).astype(np.int32)
    padded = fp.Padded(pa.array(TEXTS))
    places = fp._popular(padded, ranks)
    for i, text in enumerate(TEXTS):
        own = places[(places >= padded.start[i]) & (places < padded.end[i])] - padded.start[i]
        assert own.tolist() == features(text or "", ranks)


def test_fingerprints_depend_on_the_text_alone(spark):
    rows = [(i, text, text, "clash") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, level string").repartition(3)
    ranks = fp.rarity_ranks(docs)
    windows = Counter()
    for text in TEXTS:
        data = (text or "").encode()
        windows.update(x for i in range(len(data) - fp.WINDOW + 1) if (x := level(data[i:i + fp.WINDOW])) >= fp.LEAST_ENTROPY * fp.LEVELS)
    assert [windows[x] for x in np.argsort(ranks)] == sorted(windows[x] for x in range(fp.LEVELS))
    found = fp.with_likeness(fp.with_fingerprints(docs, {"text": "a", "other": "b"}, ranks), {"same": ("a", "b")}).collect()
    for row in found:
        assert row["a"] == row["b"] == fp.fingerprints_of(pa.array([TEXTS[row["doc_id"]]]), ranks)[0]
        assert row["same"] == 1 and row["level"] == "clash" and bool(row["a"]) == bool(TEXTS[row["doc_id"]])


@pytest.mark.parametrize("words", [150, 5000])
def test_likeness_falls_with_the_replaced_share(words):
    ranks = np.arange(fp.LEVELS, dtype=np.int32)
    text, other = prose(words, 5), prose(words, 6)
    edited = [text[:len(text) * share // 4] + other[len(other) * share // 4:] for share in (4, 3, 2, 1, 0)]
    made = fp.fingerprints_of(pa.array(edited), ranks)
    found = [fp.likeness(made[0], one) for one in made]
    assert found[0] == 1 and found == sorted(found, reverse=True) and found[2] > 0.3 and found[4] < 0.15
    assert found == [fp.likeness(one, made[0]) for one in made]
    assert fp.likeness("", "") == 1 and fp.likeness(made[0], "") == 0


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fp.with_fingerprints(docs, {"text": "a"}, fp.rarity_ranks(docs)).count() == 0
