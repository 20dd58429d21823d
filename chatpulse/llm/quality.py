"""Hierarchical empirical-Bayes quality scores.

A document's own evidence is the log-odds of a classifier on its style.  Sites
add to it: the mean quality of a host is shrunk towards that of the corpus,
and the mean of a path towards that of its host, the more so the fewer
documents there are.  The final score moves the document's log-odds by as much
as its path's mean differs from the corpus mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.store import map_arrow, stored
from chatpulse.llm.words import SPACED, portions, runs, text_buffers, words_of

#: The classifier is fitted on at most this many labelled documents.
LABELLED_DOCS = 20_000
#: Text that is measured at a time; the working memory is many times as large.
PORTION_BYTES = 2 << 20
_BYTE_CLASSES = [
    [*range(65, 91)], [*range(48, 58)], [10], [ord("|")], [ord(x) for x in "%&*#$^~<>={}[]\\_@+/"],
    [ord(x) for x in "!?"], [ord(x) for x in ".,;:'\"()-"], [*range(0, 9), *range(14, 32), 127],
]
_byte_class = np.zeros(256, dtype=np.int64)
for _number, _values in enumerate(_BYTE_CLASSES, 1):
    _byte_class[_values] = _number


def _per_text(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive entries of ``first``."""
    total = np.append(0, np.cumsum(values))
    return total[first[1:]] - total[first[:-1]]


def style_features(texts: pa.Array) -> np.ndarray:
    """One row per text: character classes, word lengths and repetition, as shares of the text."""
    words = words_of(texts, SPACED, lower=False)
    counts = words.counts()
    n = np.maximum(counts, 1)
    offsets, _ = text_buffers(texts)
    size = np.maximum(np.diff(offsets), 1)
    kinds = _byte_class[words.data]
    columns = [_per_text(offsets, kinds == k) / size for k in range(1, len(_BYTE_CLASSES) + 1)]
    columns.append(_per_text(words.first, words.end - words.start) / n / 10)
    same = np.append(False, words.hash[1:] == words.hash[:-1]) if len(words.hash) else np.zeros(0, dtype=bool)
    same[words.first[:-1][counts > 0]] = False
    columns.append(_per_text(words.first, same) / n)
    owner = np.repeat(np.arange(len(counts)), counts)
    for length in (1, 4):
        within = np.flatnonzero(np.arange(len(owner)) + length <= words.first[owner + 1])
        hashes = runs(words.hash, length)[within]
        order = np.lexsort((hashes, owner[within]))
        again = np.zeros(len(owner), dtype=bool)
        again[within[order[1:]]] = (np.diff(hashes[order]) == 0) & (np.diff(owner[within][order]) == 0)
        columns.append(_per_text(words.first, again) / n)
    columns.append(np.log1p(counts) / 10)
    x = np.stack(columns, axis=1)
    return np.concatenate([x, np.sqrt(x)], axis=1)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression with the intercept last, by Newton's method."""
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = np.column_stack([(x - centre) / spread, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    penalty = np.append(np.full(x.shape[1], ridge), 1e-3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        curve = (z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty)
        w -= np.linalg.solve(curve, z.T @ (p - y) + penalty * w)
    slope = w[:-1] / spread
    return np.append(slope, w[-1] - slope @ centre)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame) -> float:
    """How many documents a prior counts for: the between-group variance that sampling doesn't explain, by moments.

    ``groups`` has ``n`` documents of mean ``mean`` around a prior ``prior``.
    """
    v = groups.agg(F.sum("n").alias("n"), F.count("*").alias("k"),
                   F.sum(F.col("n") * F.pow(F.col("mean") - F.col("prior"), 2)).alias("between"),
                   F.sum(F.col("n") * F.col("prior") * (1 - F.col("prior"))).alias("noise")).first()
    if not v["n"]:
        return 1.0
    noise = v["noise"] / v["n"]
    excess = (v["between"] - noise * v["k"]) / v["n"]
    return float(np.clip(noise / max(excess, 1e-9), 1.0, 1e6))


def _shrunk(groups: DataFrame, name: str) -> DataFrame:
    """Posterior mean of each group between its own mean and its prior."""
    strength = _strength(groups)
    return groups.withColumn(name, (F.col("n") * F.col("mean") + strength * F.col("prior")) / (F.col("n") + strength))


def quality_scores(docs: DataFrame, labels: DataFrame, host: Column, path: Column,
                   id_col: str = "doc_id", text_col: str = "text", row_key: Column | None = None) -> DataFrame:
    """Per document: its evidence, its host's and path's means, and the score from 0 to 1.

    ``row_key`` tells rows with equal ids apart; unless given, it is the hash of id and text.

    ``labels`` has ``id_col`` and ``quality`` (1 is good).  Null hosts and
    paths are groups of their own.  Null texts count as empty.  Without labels
    of both kinds the evidence is zero everywhere, and every score is 0.5.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, size=PORTION_BYTES):
            x = style_features(batch.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("id", "row_key", "host", "path")],
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))],
                names=["id", "row_key", "host", "path", "style"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), (F.xxhash64(id_col, text_col) if row_key is None else row_key).alias("row_key"), F.xxhash64(host).alias("host"), F.xxhash64(host, path).alias("path"),
                       F.col(text_col).alias("text"))
    styles = stored(map_arrow(rows, measure, "id long, row_key long, host long, path long, style array<float>"), "styles")
    known = (labels.where(F.col("quality").isNotNull()).groupBy(F.col(id_col).cast("long").alias("id"))
             .agg(F.max("quality").alias("quality")))
    # Ids are chosen first, so that no task sends more features than the sample has.
    chosen = known.orderBy(F.xxhash64("id")).limit(LABELLED_DOCS)
    sample = styles.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "style").limit(LABELLED_DOCS).select("style", "quality").collect()
    y = np.array([row.quality for row in sample], dtype=float)
    width = 2 * (len(_BYTE_CLASSES) + 5)
    weights = fit_logistic(np.array([row.style for row in sample]), y) if 0 < y.sum() < len(y) else np.zeros(width + 1)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("style").flatten().to_numpy().reshape(-1, width)
            evidence = np.clip(x @ weights[:-1] + weights[-1], -12, 12)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(evidence)], names=["id", "row_key", "host", "path", "evidence"])

    judged = map_arrow(styles, judge, "id long, row_key long, host long, path long, evidence double")
    paths = stored(judged.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.avg(1 / (1 + F.exp(-F.col("evidence")))).alias("mean")), "paths")
    overall = paths.agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n")).first()[0] or 0.5
    hosts = _shrunk(paths.groupBy("host").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"), F.sum("n").alias("n"))
                    .withColumn("prior", F.lit(overall)), "host_quality").select("host", "host_quality")
    sites = _shrunk(paths.join(hosts, "host").withColumn("prior", F.col("host_quality")), "path_quality")
    sites = stored(sites.select("path", "host_quality", "path_quality"), "site-quality")
    moved = F.col("evidence") + _logit(F.col("path_quality")) - _logit(F.lit(overall))
    return judged.join(sites, "path").select(F.col("id").alias(id_col), "row_key", "evidence", "host_quality", "path_quality",
                                             (1 / (1 + F.exp(-moved))).alias("score"))
