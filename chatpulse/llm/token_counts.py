"""Count the tokens of every text without encoding it as a whole."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.pieces import Tokenizing, broadcast_tokenizing
from chatpulse.llm.store import map_arrow
from chatpulse.llm.words import portions


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` per row.

    Vocabulary strings proven to encode alone as one token are counted
    directly; only other pieces go through the tokenizer's merges, once per
    worker.  Special strings inside texts count as the tokenizer's defaults
    have it.  Null and empty texts have no bytes and no tokens.
    """
    encoder = broadcast_tokenizing(docs.sparkSession, Tokenizing(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            lengths = encoder().lengths(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(lengths, pa.int64())],
                                             names=[id_col, "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    return map_arrow(rows, count, f"`{id_col}` long, n_bytes long, n_tokens long")
