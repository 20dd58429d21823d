"""Token-id files with one small compressed frame per document.

A data set is a folder with two Parquet tables.  ``dictionary`` has one row:
the zstandard dictionary shared by all frames, its hash, and the bytes per id.
``blocks`` has runs of documents in ascending id order.  Each block carries
the dictionary's hash, the document ids, the frames joined into one payload,
and an offset index, so that a short document is read by slicing out and
decompressing its own frame alone.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.pieces import Tokenizing, broadcast_tokenizing, encoder_for
from chatpulse.llm.store import map_arrow, stored
from chatpulse.llm.words import portions

#: The dictionary is trained on this many documents, and on a run of this many ids of each.
DICTIONARY_DOCS = 1_000
DICTIONARY_IDS = 2_000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
BLOCKS = ("block string, dictionary_hash string, doc_ids array<long>, counts array<long>, offsets array<long>, "
          "first_id long, tie long, n_ids long, payload binary")


def dictionary_sample(docs: DataFrame) -> DataFrame:
    """A piece from anywhere in each of some documents, chosen by hash over the whole table.

    Hashes alone tell which documents are chosen, so no other text is moved.
    Of rows with equal ids, one at most is chosen.
    """
    longest = 8 * DICTIONARY_IDS
    hashed = docs.where("text <> ''").select(F.xxhash64("id").alias("chosen"), "text")
    lowest = [row.chosen for row in hashed.select("chosen").orderBy("chosen").limit(DICTIONARY_DOCS).collect()]
    start = F.pmod("chosen", F.greatest(F.length("text") - longest, F.lit(0)) + 1) + 1
    return (hashed.where(F.col("chosen") <= (lowest[-1] if lowest else None))
            .select("chosen", F.col("text").substr(start.cast("int"), F.lit(longest)).alias("piece"))
            .groupBy("chosen").agg(F.min("piece").alias("piece")).select("piece"))


def train_dictionary(docs: DataFrame, tokenizing: Tokenizing, end_id: int, width: int) -> bytes:
    """Train the shared dictionary on a bounded sample of documents.

    Where the sample is too small to train on, the sample's own ids serve as
    the dictionary's content.
    """
    texts = pa.array([row[0] for row in dictionary_sample(docs).collect()], pa.string())
    ids, first = encoder_for(tokenizing).encode(texts)
    arrays = [np.append(ids[a:b][:DICTIONARY_IDS], end_id).astype(f"<u{width}").tobytes()
              for a, b in zip(first[:-1], first[1:])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b"".join(arrays)[:DICTIONARY_BYTES] or bytes(8)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents and write them under ``path`` in ascending id order.

    Null ids come first; rows with equal ids are ordered by their text's hash.
    A null or empty text is its end id alone.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    tokenizing = Tokenizing(tokenizer)
    width = 2 if max(tokenizing.vocabulary, end_id + 1) <= 1 << 16 else 4
    dictionary = train_dictionary(rows, tokenizing, end_id, width)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, width, bytearray(dictionary))], "hash string, width int, bytes binary").write.parquet(
        f"{path}/dictionary")
    encoder, shared = broadcast_tokenizing(spark, tokenizing), spark.sparkContext.broadcast(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(shared.value), write_content_size=True)
        for batch in portions(batches):
            ids, first = encoder().encode(batch.column("text"))
            frames = [compressor.compress(np.append(ids[a:b], end_id).astype(f"<u{width}").tobytes())
                      for a, b in zip(first[:-1], first[1:])]
            counts = np.diff(first) + 1
            offsets = np.append(0, np.cumsum([len(f) for f in frames]))
            doc_ids = batch.column("id").to_pylist()
            yield pa.RecordBatch.from_arrays([
                pa.array([uuid.uuid4().hex]), pa.array([digest]), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
                pa.array([offsets], pa.list_(pa.int64())), pa.array([doc_ids[0]], pa.int64()),
                pa.array([batch.column("tie")[0].as_py()], pa.int64()), pa.array([int(counts.sum())], pa.int64()),
                pa.array([b"".join(frames)]),
            ], names=["block", "dictionary_hash", "doc_ids", "counts", "offsets", "first_id", "tie", "n_ids", "payload"])

    ordered = (rows.withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("id", "tie").sortWithinPartitions("id", "tie"))
    map_arrow(ordered, write, BLOCKS).write.parquet(f"{path}/blocks")


def _frames(spark: SparkSession, path: str):
    """A function for workers that yields a block's documents as arrays of ids."""
    digest, width, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast(bytes(dictionary))

    def read(block_hash: str, payload: memoryview, offsets: np.ndarray) -> Iterator[np.ndarray]:
        if block_hash != digest:
            raise ValueError(f"block was written with dictionary {block_hash}, not {digest}")
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.value))
        for a, b in zip(offsets[:-1], offsets[1:]):
            yield np.frombuffer(decompressor.decompress(payload[a:b]), dtype=f"<u{width}").astype("<u4")

    return read


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of a few documents, decompressing only their frames."""
    read = _frames(spark, path)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = next(read(row["hash"], memoryview(row["frame"]), np.array([0, len(row["frame"])])))
                yield pa.RecordBatch.from_arrays([pa.array([row["doc_id"]], pa.int64()), pa.array([ids], pa.list_(pa.int64()))],
                                                 names=["doc_id", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").where(F.arrays_overlap("doc_ids", F.lit(doc_ids).cast("array<long>")))
    entry = F.explode(F.arrays_zip("doc_ids", "offsets", F.slice("offsets", 2, F.size("doc_ids")).alias("ends")))
    found = blocks.select("dictionary_hash", "payload", entry.alias("e")).where(F.col("e.doc_ids").isin(doc_ids))
    frame = F.expr("substring(payload, cast(e.offsets + 1 as int), cast(e.ends - e.offsets as int))")
    frames = found.select(F.col("e.doc_ids").alias("doc_id"), F.col("dictionary_hash").alias("hash"), frame.alias("frame"))
    return map_arrow(frames, pick, "doc_id long, ids array<long>")


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read every document back: where its ids start in the data set, how many there are, and their checksum."""
    read = _frames(spark, path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                value = {name: batch.column(i)[r] for i, name in enumerate(batch.schema.names)}
                ids = list(read(value["dictionary_hash"].as_py(), memoryview(value["payload"].as_buffer()),
                                value["offsets"].values.to_numpy()))
                counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
                checks = np.fromiter((zlib.crc32(x.tobytes()) for x in ids), dtype=np.int64, count=len(ids))
                start = value["block_start"].as_py() + np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays([value["doc_ids"].values, pa.array(start), pa.array(counts), pa.array(checks)],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.parquet(f"{path}/blocks")
    starts = stored(blocks.select("block", F.expr(
        "sum(n_ids) over (order by first_id, tie, block rows between unbounded preceding and current row) - n_ids"
    ).alias("block_start")), "block-starts")
    placed = blocks.join(starts, "block").select("dictionary_hash", "doc_ids", "offsets", "payload", "block_start")
    return map_arrow(placed, digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
