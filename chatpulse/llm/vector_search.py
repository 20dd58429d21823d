"""Exact top-k search by inner product, one term at a time.

Vectors are rows of integer weights, one term per dimension.  Candidates are
kept as blocks of postings: per term, the rows that have it and their weights.
For a block of queries, each term scatters its weighted postings into a dense
array of scores; the best rows of the block are then selected by partition,
and the blocks' selections are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.store import map_arrow, stored

CANDIDATE_ROWS = 4096
QUERY_ROWS = 512
QUERIES_AT_ONCE = 16
#: Beyond this many blocks, a partition holds several.
MOST_PARTITIONS = 20_000
SCORES = "query_id long, vec_id long, score long"


def whole_weights(vectors: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and integer ``weights``: each component times ``scale``, rounded down.

    Vectors that are null or hold a null, infinite or undefined component are
    left out.
    """
    x = F.col(vector_col).cast("array<double>")
    usable: Column = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return (vectors.where(F.col(vector_col).isNotNull() & usable)
            .select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("weights")))


def _blocks(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """Pack vectors into blocks of up to ``rows``; a shorter vector is zero beyond its end.

    Partitions follow from the number of vectors, so blocks are full whatever the session's shuffle settings are:
    every block of candidates adds its own best rows to each query's merge.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                weights = part.column("weights")
                n = weights.value_lengths().to_numpy()
                matrix = np.zeros((len(n), max(int(n.max()), 1)), dtype=np.int64)
                matrix[np.arange(matrix.shape[1]) < n[:, None]] = weights.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("id").to_numpy()], pa.list_(pa.int64())), pa.array([matrix.shape[1]], pa.int32()), pa.array([matrix.T.tobytes()])],
                    names=[f"{prefix}_ids", f"{prefix}_terms", f"{prefix}_weights"])

    spread = vectors.repartition(min(vectors.count() // rows + 1, MOST_PARTITIONS))
    return map_arrow(spread, pack, f"{prefix}_ids array<long>, {prefix}_terms int, {prefix}_weights binary")


def scores_by_term(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of every query (columns of terms by queries) for every candidate (terms by candidates).

    A few queries at a time share a small array of scores that stays in the
    processor's cache, in 32 bits if no sum can exceed them.
    """
    most = max(1, len(queries)) * int(np.abs(queries).max(initial=0)) * int(np.abs(candidates).max(initial=0))
    kind = np.int32 if most < np.iinfo(np.int32).max else np.int64
    queries, candidates = queries.astype(kind), candidates.astype(kind)
    scores = np.zeros((queries.shape[1], candidates.shape[1]), dtype=kind)
    for at in range(0, len(scores), QUERIES_AT_ONCE):
        part = scores[at:at + QUERIES_AT_ONCE]
        weighted = np.empty_like(part)
        for query_weights, postings in zip(queries[:, at:at + QUERIES_AT_ONCE], candidates):
            asking = np.flatnonzero(query_weights)
            if len(asking) == len(query_weights):
                np.multiply(query_weights[:, None], postings, out=weighted)
                part += weighted
            elif len(asking):
                part[asking] += query_weights[asking, None] * postings
    return scores


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` best scores, ties to smaller ids."""
    if scores.shape[1] <= k:
        return np.indices(scores.shape).reshape(2, -1)
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
    row, col = np.nonzero(scores >= least)
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], col[rank < k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best other vectors of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``id`` and ``weights``.  Rows with the query's own id are
    no candidates, nor are rows without an id; ties go to smaller ids.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                value = {name: batch.column(i)[r] for i, name in enumerate(batch.schema.names)}
                ids = {p: value[f"{p}_ids"].values.to_numpy() for p in ("query", "vector")}
                matrix = {p: np.frombuffer(value[f"{p}_weights"].as_buffer(), dtype=np.int64)
                          .reshape(value[f"{p}_terms"].as_py(), -1) for p in ids}
                scores = scores_by_term(matrix["query"], matrix["vector"])
                own = np.nonzero(np.isin(ids["query"], ids["vector"]))[0]
                lowest = np.iinfo(scores.dtype).min + 1
                for q in own:
                    scores[q, ids["vector"] == ids["query"][q]] = lowest
                row, col = best_of(scores, ids["vector"], k)
                taken = scores[row, col] != lowest
                row, col = row[taken], col[taken]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids["query"][row]), pa.array(ids["vector"][col]), pa.array(scores[row, col].astype(np.int64))],
                    names=["query_id", "vec_id", "score"])

    asked = stored(_blocks(queries.where("id is not null"), QUERY_ROWS, "query"), "query-blocks")
    held = stored(_blocks(vectors.where("id is not null"), CANDIDATE_ROWS, "vector"), "vector-blocks")
    ranked = map_arrow(held.crossJoin(asked), search, SCORES).withColumn(
        "rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
