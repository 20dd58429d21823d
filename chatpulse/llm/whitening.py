"""Whitening of embeddings: centred, turned to their main directions and scaled to unit variance there.

The directions are eigenvectors of the covariance matrix, found by
Chebyshev-filtered subspace iteration.  The matrix is never formed: one pass
over the stored vectors multiplies it with a narrow block of directions.
A Chebyshev polynomial of the matrix, built up by its three-term recurrence,
damps everything below the block's smallest eigenvalue estimate.  Then the
block is made orthogonal and solved within itself (Rayleigh-Ritz), until the
wanted directions' residuals are as small as double precision allows.

Vectors come as whole numbers: ``id`` and ``weights``, as ``whole_weights``
makes them, all of one length.  Empty ones take no part.  Repeated vectors
count once in means and covariances.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.store import map_arrow, stored

BLOCK_ROWS = 4096
#: Directions carried along beyond the wanted ones, so that the damped part of the spectrum lies well below them.
SPARE = 20
#: Degree of the polynomial between two Rayleigh-Ritz steps.
DEGREE = 12
#: Residual of an eigenpair, as a share of the largest eigenvalue, that counts as exact.
TOLERANCE = 1e-13
MOST_ROUNDS = 100


class Whitening(NamedTuple):
    """What turns a vector into independent components of unit variance."""

    n: int                   # distinct vectors behind the fit
    sums: np.ndarray         # per dimension, exact
    directions: np.ndarray   # a unit column per component
    variances: np.ndarray    # per component, falling
    explained: np.ndarray    # their shares of the total variance


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column as rows; all lists must have one length."""
    lengths = np.unique(np.diff(column.offsets.to_numpy()))
    if len(lengths) > 1:
        raise ValueError(f"vectors have different lengths: {lengths.tolist()}")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            rows = _matrix(batch.column(0).slice(at, BLOCK_ROWS))
            yield pa.record_batch([pa.array([rows.shape[1]]), pa.array([rows.astype("<i8").tobytes()])], ["width", "rows"])


def _summed(blocks: DataFrame, part, kind: str) -> np.ndarray:
    """The sum of ``part(rows)`` over all blocks of vectors: added up by task, then by place."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for width, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = part(np.frombuffer(rows.as_buffer(), dtype="<i8").reshape(-1, width))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    found = map_arrow(blocks, sums, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return found["value"].to_numpy()[np.argsort(found["place"].to_numpy())]


def _leading(times, width: int, wanted: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues and their eigenvectors of a positive semidefinite matrix, given its product ``times(block)``."""
    size = min(width, wanted + SPARE)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, size)))[0]
    best = np.inf
    for _ in range(MOST_ROUNDS):
        image = times(basis)
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = np.linalg.norm(image - basis * values, axis=0)[:wanted].max() / max(values[0], np.finfo(float).tiny)
        if residual <= TOLERANCE or size == width or best / 2 < residual < 1e-11:
            return values[:wanted], basis[:, :wanted]
        best = min(best, residual)
        half = max(values[-1], values[0] * 1e-6) / 2
        before, now = basis, image / half - basis
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (times(now) / half - now) - before
        basis = np.linalg.qr(now)[0]
    raise ArithmeticError(f"directions were not found in {MOST_ROUNDS} rounds; the residual is {best:.1e}")


def fit_whitening(vectors: DataFrame, components: int = 4, seed: int = 0) -> tuple[Whitening, float] | None:
    """Fit on the distinct ``weights`` of ``vectors``; also the largest entry by which the whitened covariance misses the identity.

    Components without variance are left out, so there may be fewer than
    asked for.  Without vectors there is no fit.
    """
    blocks = stored(map_arrow(vectors.where("size(weights) > 0").select("weights").distinct(), _packed, "width long, rows binary"), "distinct-vectors")
    counts = _summed(blocks, lambda x: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]), "long")
    if not len(counts):
        return None
    n, sums, squares = int(counts[0]), *np.split(counts[1:], 2)
    mean = sums / n
    total = sum(n * int(q) - int(s) ** 2 for q, s in zip(squares, sums)) / n ** 2

    def times(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)
        return _summed(blocks, product, "double").reshape(block.shape) / n

    if total == 0:
        values, directions = np.zeros(0), np.zeros((len(sums), 0))
    else:
        values, directions = _leading(times, len(sums), min(components, len(sums)), seed)
    varied = values > total * 1e-12
    values, directions = values[varied], directions[:, varied]
    fit = Whitening(n, sums, directions, values, values / total if total else values)
    if not len(values):
        return fit, 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        white = whitened(fit, x)
        return np.vstack([white.T @ white, white.sum(0)])

    found = _summed(blocks, moments, "double").reshape(-1, len(values)) / n
    return fit, float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(values))).max())


def whitened(fit: Whitening, x: np.ndarray) -> np.ndarray:
    """Rows of ``x`` in whitened components."""
    return (x - fit.sums / fit.n) @ fit.directions / np.sqrt(fit.variances)


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``(id, component, deviation, whitened)`` for every vector and component.

    ``deviation`` is the exact sum over dimensions of ``(n * x - sum)`` squared,
    as far as it fits 64 bits.
    """
    width = len(fit.variances)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            deviation = ((fit.n * x - fit.sums) ** 2).sum(1)
            yield pa.record_batch([batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), width))),
                                   pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                                   pa.array(np.repeat(deviation, width)), pa.array(whitened(fit, x).ravel())],
                                  ["id", "component", "deviation", "whitened"])

    return map_arrow(vectors.where("size(weights) > 0").select("id", "weights"), rows,
                     f"id {vectors.schema['id'].dataType.simpleString()}, component int, deviation long, whitened double")
