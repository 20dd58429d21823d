"""Find benchmark passages in training documents with a positional index.

The index is split by document: each stored segment holds the sorted terms of
about two megabytes of text and, per term, the positions where it occurs.  A
phrase is looked up from its rarest term in the segment; the term's positions,
moved back by its offset in the phrase, are the possible starts, and every
further term keeps only the starts that its own positions confirm.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  Null and empty texts have no words and match nothing.  Rows are
told apart by their place in the index, so null or repeated ids are reported
row by row.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.store import map_arrow, stored
from chatpulse.llm.words import ALPHANUMERIC, portions, words_of

SEGMENTS = ("segment string, doc_ids array<long>, first_words array<long>, "
            "terms binary, first_postings binary, positions binary")
PHRASES = "item_ids array<string>, owners binary, sizes binary, terms binary, width int"
MATCHES = "segment string, place int, item_id string, words array<int>"
#: Text in one segment of the index.  A file has few segments, as Spark reads all of them into memory at once.
SEGMENT_BYTES = 2 << 20
FILE_SEGMENTS = 8
#: Item text in one block of phrases.  Each word starts a phrase, so a block is some fourteen times as large.
BLOCK_BYTES = 1 << 19


def _id_text(df: DataFrame, id_col: str, text_col: str, id_type: str) -> DataFrame:
    return df.select(F.col(id_col).cast(id_type).alias("id"), F.col(text_col).alias("text"))


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the positional postings of all documents and return the segments."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, size=SEGMENT_BYTES):
            words = words_of(batch.column("text"), ALPHANUMERIC, lower=True)
            order = np.argsort(words.hash, kind="stable")
            terms, first = np.unique(words.hash[order], return_index=True)
            yield pa.RecordBatch.from_arrays([
                pa.array([uuid.uuid4().hex]), pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())),
                pa.array([words.first], pa.list_(pa.int64())), pa.array([terms.tobytes()]),
                pa.array([np.append(first, len(order)).astype("<u4").tobytes()]),
                pa.array([order.astype("<u4").tobytes()]),
            ], names=["segment", "doc_ids", "first_words", "terms", "first_postings", "positions"])

    return stored(map_arrow(_id_text(docs, id_col, text_col, "long"), build, SEGMENTS), "token-index", FILE_SEGMENTS)


def phrases_of(items: DataFrame, length: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """All runs of ``length`` words of each item, packed into blocks.

    A shorter item that has words is one phrase.  Items without an id are
    searched for, too; they mark words but are not named in results.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, size=BLOCK_BYTES):
            words = words_of(batch.column("text"), ALPHANUMERIC, lower=True)
            counts = words.counts()
            sizes = np.minimum(counts, length)
            phrases = np.where(counts > 0, counts - sizes + 1, 0)
            owners = np.repeat(np.arange(len(counts)), phrases)
            starts = words.first[owners] + np.arange(len(owners)) - np.repeat(np.cumsum(phrases) - phrases, phrases)
            places = np.minimum(starts[:, None] + np.arange(length), max(len(words.hash) - 1, 0))
            terms = words.hash[places] if len(owners) else np.zeros((0, length), dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([
                pa.array([batch.column("id").to_pylist()], pa.list_(pa.string())),
                pa.array([owners.astype("<i4").tobytes()]), pa.array([sizes[owners].astype("<i4").tobytes()]),
                pa.array([terms.tobytes()]), pa.array([length], pa.int32()),
            ], names=["item_ids", "owners", "sizes", "terms", "width"])

    return stored(map_arrow(_id_text(items, id_col, text_col, "string"), pack, PHRASES), "phrases")


def locate(first_words: np.ndarray, terms: np.ndarray, first_postings: np.ndarray, positions: np.ndarray,
           wanted: np.ndarray, sizes: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Phrase numbers and start positions of all occurrences in one segment.

    With ``slop``, the words after the rarest may each stand up to that many
    places from where the phrase has them.
    """
    if not len(terms) or not len(wanted):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    used = np.arange(wanted.shape[1]) < sizes[:, None]
    term = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    present = (terms[term] == wanted) | ~used
    counts = np.where(used, first_postings[term + 1] - first_postings[term], np.iinfo(np.int64).max)
    alive = np.flatnonzero(present.all(axis=1))
    by_rarity = np.argsort(counts[alive], axis=1, kind="stable")
    rarest = by_rarity[:, 0]
    lists = term[alive, rarest]
    n = first_postings[lists + 1] - first_postings[lists]
    row = np.repeat(np.arange(len(alive)), n)
    at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + first_postings[lists][row]
    start = positions[at].astype(np.int64) - rarest[row]
    phrase = alive[row]
    doc = np.searchsorted(first_words, positions[at], side="right") - 1
    inside = (start >= first_words[doc]) & (start + sizes[phrase] <= first_words[doc + 1])
    row, start, phrase, doc = row[inside], start[inside], phrase[inside], doc[inside]
    term_at = np.empty(len(positions), dtype=np.int64)
    term_at[positions] = np.repeat(np.arange(len(terms)), np.diff(first_postings))
    for k in range(1, wanted.shape[1]):
        offset = by_rarity[row, k]
        found = ~used[phrase, offset]
        for shift in range(-slop, slop + 1):
            place = np.clip(start + offset + shift, first_words[doc], first_words[doc + 1] - 1)
            found |= term_at[place] == term[phrase, offset]
        row, start, phrase, doc = row[found], start[found], phrase[found], doc[found]
    return phrase, start


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Per document and item, the document's words inside any occurrence.

    Every block of phrases meets every segment once; ``words`` are positions
    in the document, ascending.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                value = {name: batch.column(i)[r] for i, name in enumerate(batch.schema.names)}
                raw = lambda name, kind: np.frombuffer(value[name].as_buffer(), dtype=kind)
                first_words = value["first_words"].values.to_numpy()
                sizes, owners = raw("sizes", "<i4").astype(np.int64), raw("owners", "<i4")
                phrase, start = locate(
                    first_words, raw("terms", np.uint64), raw("first_postings", "<u4").astype(np.int64),
                    raw("positions", "<u4"), raw("wanted", np.uint64).reshape(-1, value["width"].as_py()), sizes, slop)
                if not len(phrase):
                    continue
                n = sizes[phrase]
                words = np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                hits = np.unique(np.stack([np.repeat(owners[phrase], n), words], axis=1), axis=0)
                doc = np.searchsorted(first_words, hits[:, 1], side="right") - 1
                new = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(hits[:, 0]) != 0)))
                items = value["item_ids"].as_py()
                place = (hits[:, 1] - first_words[doc]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([value["segment"].as_py()] * len(new)), pa.array(doc[new], pa.int32()),
                    pa.array([items[i] for i in hits[new, 0]], pa.string()),
                    pa.ListArray.from_arrays(pa.array(np.append(new, len(hits)), pa.int32()), pa.array(place)),
                ], names=["segment", "place", "item_id", "words"])

    blocks = phrases.withColumnRenamed("terms", "wanted")
    return map_arrow(index.drop("doc_ids").crossJoin(blocks), search, MATCHES)


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10, slop: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its words, the words inside benchmark phrases, and the items found."""
    index = index_documents(docs, id_col, text_col)
    found = (find_phrases(index, phrases_of(benchmark, length), slop)
             .groupBy("segment", "place")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("words")))).cast("long").alias("n_hit"),
                  F.array_sort(F.collect_set("item_id")).alias("items")))
    rows = (index.select("segment", F.posexplode("doc_ids").alias("place", id_col), "first_words")
            .select("segment", "place", id_col,
                    (F.col("first_words")[F.col("place") + 1] - F.col("first_words")[F.col("place")]).alias("n_words")))
    return (rows.join(found, ["segment", "place"], "left")
            .select(id_col, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
