"""Remove passages that an earlier document already has, with phrase automata.

First, recurring passages are confirmed: runs of words are compared by hash,
but only around anchors that several documents share.  A filter of bounded
size tells which anchors those are; it may let a few others pass, which cost
some rows and change nothing.  A run's phrase is the beginning of its anchor,
so equal runs have equal phrases, and runs that overlap mostly share theirs.

Each document is then given the runs and phrases that one with a smaller id
has, too.  The phrases of a few documents at a time are compiled into
Aho-Corasick automata, and what these find is confirmed by the runs' hashes.
So all texts are read three times, however much of them recurs.

Anchors stay in the shared folder, where each task reads them file by file.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.llm.hash_filter import held
from chatpulse.llm.store import map_arrow, stored
from chatpulse.llm.words import BASE, SPACED, Words, mixed, portions, runs, words_of

ANCHOR_WORDS = 5
#: Anchors that one file holds, and phrases that one automaton does.
SHARD_ANCHORS = 2_000_000
SHARD_PHRASES = 500_000
#: A phrase is the first words of an anchor, told by 16 bits each.
PHRASE_WORDS = 3


class Runs:
    """The runs of ``length`` words of a batch of texts; ``start`` lists those that lie within one text with an id."""

    def __init__(self, batch: pa.RecordBatch, length: int):
        words = words_of(batch.column("text"), SPACED)
        ids = batch.column("id")
        self.texts, self.words, self.hash = words, words.hash, runs(words.hash, length)
        self.owner = np.repeat(np.arange(len(ids)), words.counts())
        self.id = ids.fill_null(0).to_numpy()[self.owner]
        places = np.arange(len(self.hash))
        whole = places + length <= words.first[self.owner[places] + 1]
        self.whole = whole & ids.is_valid().to_numpy(zero_copy_only=False)[self.owner[places]]
        self.start = np.flatnonzero(self.whole)


def anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each run's anchor, the smallest hash among the short runs inside it, and the word where it begins."""
    short = runs(words, ANCHOR_WORDS)
    n = max(len(words) - length + 1, 0)
    value, place = short[:n].copy(), np.arange(n)
    for k in range(1, length - ANCHOR_WORDS + 1):
        less = np.flatnonzero(short[k:k + n] < value)
        value[less], place[less] = short[less + k], less + k
    return value, place


def repeated_runs(rows: DataFrame, length: int) -> DataFrame:
    """Per ``id``: its ``runs`` that a smaller id has, too, and the ``phrases`` that these runs' anchors begin with."""

    def anchor_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = Runs(batch, length)
            anchor, owner = anchors(found.words, length)[0][found.start], found.owner[found.start]
            new = np.append(True, (np.diff(anchor) != 0) | (np.diff(owner) != 0))[:len(anchor)]
            yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64)), pa.array(found.id[found.start[new]])], names=["run", "id"])

    shared = stored(map_arrow(rows, anchor_ids, "run long, id long").groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .where("first < last").select("run"), "shared-anchors", SHARD_ANCHORS)
    files, count = tuple(shared.inputFiles()), shared.count()

    def run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = held(files, "run", count)
        for batch in portions(batches):
            found = Runs(batch, length)
            anchor, place = (x[found.start] for x in anchors(found.words, length))
            near = wanted.passes(anchor)
            start = found.start[near]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.hash[start].view(np.int64)), pa.array(found.id[start]),
                 pa.array(phrases_at(found.words, place[near]).astype(np.int64))], names=["run", "id", "phrase"])

    return (map_arrow(rows, run_ids, "run long, id long, phrase long").withColumn("first", F.min("id").over(Window.partitionBy("run")))
            .where("first < id").select("id", F.col("id").alias("spread"), "run", "phrase").repartition("id", "spread")
            .groupBy("id", "spread").agg(F.collect_list("run").alias("runs"), F.collect_set("phrase").alias("phrases")))


def phrases_at(words: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The phrases that begin at the given words, as numbers."""
    short = words >> np.uint64(48)
    return reduce(lambda phrase, k: phrase << np.uint64(16) | short[place + k], range(1, PHRASE_WORDS), short[place])


def symbols(words: np.ndarray) -> str:
    """Two letters per word."""
    return (words >> np.uint64(48)).astype(">u2").tobytes().decode("latin-1")


def compiled(phrases: np.ndarray) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in phrases.view(np.uint64).tolist():
        automaton.add_word(phrase.to_bytes(2 * PHRASE_WORDS).decode("latin-1"))
    automaton.make_automaton()
    return automaton


def located(words: np.ndarray, automaton: ahocorasick.Automaton, length: int) -> np.ndarray:
    """The starts of all runs whose anchor begins with a phrase that the automaton finds."""
    if not len(automaton) or len(words) < length:
        return np.zeros(0, dtype=np.int64)
    ends = np.fromiter((end for end, _ in automaton.iter(symbols(words))), dtype=np.int64) + 1
    begins = np.zeros(len(words), dtype=bool)
    begins[ends[ends % 2 == 0] // 2 - PHRASE_WORDS] = True
    return np.flatnonzero(begins[anchors(words, length)[1]])


def repeated_starts(found: Runs, repeated: pa.Array, phrases: pa.Array, length: int) -> np.ndarray:
    """The starts of each text's ``repeated`` runs, whose anchors begin with ``phrases``."""
    sizes = repeated.fill_null([]).value_lengths().to_numpy()
    searched = np.flatnonzero((sizes > 0)[found.owner])
    known = np.unique(phrases.flatten().to_numpy())
    starts = [searched[located(found.words[searched], compiled(known[i:i + SHARD_PHRASES]), length)] for i in range(0, len(known), SHARD_PHRASES)]
    start = np.unique(np.concatenate([searched[:0], *starts]))
    start = start[found.whole[start]]

    def in_text(run: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return mixed(run + BASE * owner.astype(np.uint64))

    confirmed = in_text(repeated.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(sizes)), sizes))
    return start[np.isin(in_text(found.hash[start], found.owner[start]), confirmed)]


def joined_words(words: Words, stays: np.ndarray) -> pa.Array:
    """Each text's words that stay, joined by one space."""
    upto = np.append(0, np.cumsum(stays))[words.first]
    start, end = words.start[stays], words.end[stays]
    followed = np.ones(len(start), dtype=bool)
    followed[upto[1:][np.diff(upto) > 0] - 1] = False
    data, change = words.data.copy(), np.zeros(len(words.data) + 1, dtype=np.int8)
    data[end[followed]] = ord(" ")
    change[start] += 1
    change[end + followed] -= 1
    offsets = np.append(0, np.cumsum(end + followed - start))[upto]
    kept = data[np.cumsum(change[:-1], dtype=np.int8).view(bool)]
    return pa.LargeStringArray.from_buffers(len(upto) - 1, pa.py_buffer(offsets), pa.py_buffer(kept)).cast(pa.string())


def without_repeats(docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by spaces.

    A word goes if it lies in a run of ``length`` words that also occurs in a
    document with a smaller id.  Rows without an id keep all words and take
    none from others; rows with equal ids don't affect each other.  A null
    text has no words.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = Runs(batch, length)
            start = repeated_starts(found, batch.column("runs"), batch.column("phrases"), length)
            change = np.zeros(len(found.words) + 1, dtype=np.int64)
            change[start] += 1
            change[start + length] -= 1
            stays, first = np.cumsum(change)[:-1] == 0, found.texts.first
            total = np.append(0, np.cumsum(~stays))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found.texts.counts()), pa.array(np.diff(total[first])), joined_words(found.texts, stays)],
                names=[id_col, "n_words", "n_removed", "kept"])

    # Rows without an id have no runs to join; their texts spread them over the tasks.
    spread = rows.withColumn("spread", F.coalesce("id", F.xxhash64("text")))
    return map_arrow(spread.join(repeated_runs(rows, length), ["id", "spread"], "left").select("id", "text", "runs", "phrases"), cut,
                     f"`{id_col}` long, n_words long, n_removed long, kept string")
