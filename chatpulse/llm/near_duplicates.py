"""Group documents whose word shingles overlap, by an exact Jaccard join.

Texts with equal words are one text from the start.  Most texts have no
similar one, and a fixed part of all possible shingles shows that: if a text
has more shingles there that no other text has than a similar text may lack,
it has none.  Only the other texts have all their shingles shuffled.

These are ordered from rare to frequent; two similar texts must share one
within their first few, their prefixes, so only texts that meet there are
compared.  Length and position of the shared shingle rule out most pairs, a
coarse comparison of the sorted rest rules out more, and what is left is
counted once per pair.

A prefix shingle that many texts share would still give all their pairs.  So
each such list first compares its texts with one centre, the one with the
fewest shingles of its own.  That joins groups of near copies, and afterwards
only texts that are still in different groups are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.llm.components import components
from chatpulse.llm.hash_filter import held
from chatpulse.llm.store import map_arrow, stored
from chatpulse.llm.words import SPACED, joined, portions, runs, words_of


#: Shingles are told apart by 48 bits, which shuffle in fewer bytes than 64.  Two sets of a thousand shingles
#: have a false one in common once in 300 million comparisons.
SHINGLE_BITS = np.uint64(48)
#: The first shingles are as many in a hundred as a similar text may lack, and these on top.  More of them leave fewer
#: texts for the full comparison.
SPARE_PERCENT = 10
#: Keys that one file holds.
FILE_KEYS = 2_000_000


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Per text, a key of its word sequence and the set of its shingles.

    A text with fewer words than ``length`` is one shingle; one without words
    has none.
    """
    words = words_of(texts, SPACED, lower=True)
    keys, sets = np.zeros(len(texts), dtype=np.uint64), []
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        keys[i] = joined(words.hash[a:b])
        shingles = runs(words.hash[a:b], length) if b - a >= length else keys[i:i + 1] if b > a else keys[:0]
        sets.append(np.unique(shingles >> (np.uint64(64) - SHINGLE_BITS)))
    return keys, sets


def text_keys(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``key`` and ``n_shingles`` per row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            keys, sets = shingle_sets(batch.column("text"), length)
            yield pa.RecordBatch.from_arrays([batch.column("id"), _signed(keys), pa.array([len(s) for s in sets], pa.int64())],
                                             names=["id", "key", "n_shingles"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_arrow(rows, measure, "id long, key long, n_shingles long")


def distinct_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Keys and shingle sets of the texts with words; one of equal texts."""
    seen: set[int] = set()
    for batch in portions(batches):
        keys, sets = shingle_sets(batch.column("text"), length)
        new = [i for i, key in enumerate(keys.tolist()) if len(sets[i]) and not (key in seen or seen.add(key))]
        if new:
            yield keys[new], [sets[i] for i in new]


def shingle_rows(keys: np.ndarray, sets: list[np.ndarray], number: np.ndarray, name: str) -> pa.RecordBatch:
    """A row per shingle, with its text's key and number."""
    n = [len(s) for s in sets]
    return pa.RecordBatch.from_arrays(
        [_signed(np.concatenate(sets)), _signed(np.repeat(keys, n)), pa.array(np.repeat(number.astype(np.int32), n))],
        names=["shingle", "key", name])


def first_shingles(sets: list[np.ndarray], percent: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each set's part among the first of all possible shingles, and how many of that a text with a similar one shares."""
    end = np.uint64((1 << int(SHINGLE_BITS)) * min(100, 100 - percent + SPARE_PERCENT) // 100)
    parts = [s[:np.searchsorted(s, end)] for s in sets]
    return parts, np.array([len(part) - len(s) * (100 - percent) // 100 for part, s in zip(parts, sets)])


def accompanied(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The ``key`` of every text that shares enough of its first shingles with others.

    Short texts that need not share any of those may be missing.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in distinct_texts(batches, length):
            parts, least = first_shingles(sets, percent)
            yield shingle_rows(keys, parts, least, "least")

    # Equal texts from several tasks count as one.
    same = Window.partitionBy("shingle").orderBy("key")
    everywhere = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (map_arrow(texts, spread, "shingle long, key long, least int")
            .select("key", "least", F.lag("key").over(same).alias("before"), F.first("key").over(everywhere).alias("first"),
                    F.last("key").over(everywhere).alias("last"))
            .where("first <> last and (before is null or before <> key)")
            .groupBy("key", "least").count().where("count >= least").select("key"))


def shared_shingles(docs: DataFrame, length: int, percent: int, text_col: str) -> DataFrame:
    """The texts that could have a similar one: ``key``, ``n``, and their shared shingles from rare to frequent."""
    texts = docs.select(F.col(text_col).alias("text"))
    possible = stored(accompanied(texts, length, percent), "accompanied-texts", FILE_KEYS)
    files, count = tuple(possible.inputFiles()), possible.count()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = held(files, "key", count)
        for keys, sets in distinct_texts(batches, length):
            chosen = np.flatnonzero(wanted.passes(keys) | (first_shingles(sets, percent)[1] <= 0))
            if len(chosen):
                sets = [sets[i] for i in chosen]
                yield shingle_rows(keys[chosen], sets, np.array([len(s) for s in sets]), "n")

    rows = map_arrow(texts, spread, "shingle long, key long, n int")
    shared = (rows.withColumn("texts", F.expr("cast(count(*) over (partition by shingle) as int)")).where("texts > 1"))
    return (shared.repartition("key").groupBy("key", "n")
            .agg(F.array_sort(F.collect_set(F.struct("texts", "shingle"))).getField("shingle").alias("shingles"))
            .where(100 * F.size("shingles") >= percent * F.col("n")))


def similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            x_ends, y_ends = (column[c].offsets.to_numpy() for c in ("x", "y"))
            x_all, y_all = (column[c].values.to_numpy() for c in ("x", "y"))
            least = -(-percent * (column["nx"].to_numpy().astype(np.int64) + column["ny"].to_numpy()) // (100 + percent))
            for i in range(batch.num_rows):
                x, y = np.sort(x_all[x_ends[i]:x_ends[i + 1]]), np.sort(y_all[y_ends[i]:y_ends[i + 1]])
                if may_overlap(x, y, least[i]):
                    keep[i] = len(np.intersect1d(x, y, assume_unique=True)) >= least[i]
            yield pa.RecordBatch.from_arrays([column["a"].filter(pa.array(keep)), column["b"].filter(pa.array(keep))], names=["a", "b"])

    sides = [texts.select(F.col("key").alias(k), F.col("n").alias(f"n{s}"), F.col("shingles").alias(s)) for k, s in (("a", "x"), ("b", "y"))]
    return map_arrow(pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "nx", "ny", "x", "y"), verify, "a long, b long")


def may_overlap(x: np.ndarray, y: np.ndarray, least: int, parts: int = 16) -> bool:
    """Cut both sorted sets at the same values; they can't share more than the smaller part between two cuts."""
    cuts = y[np.arange(1, parts) * len(y) // parts]
    sizes = [np.diff(np.concatenate([[0], np.searchsorted(s, cuts), [len(s)]])) for s in (x, y)]
    return np.minimum(*sizes).sum() >= least


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 75, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``, the smallest id that links reach, for every row.

    Two documents are linked if their sets of ``length``-word shingles share
    at least ``percent`` in a hundred of their union.  Null texts and texts
    without words are linked with nothing.  Null ids are never the smallest.
    """
    texts = stored(shared_shingles(docs, length, percent, text_col), "shared-shingles")
    own = F.col("n") - F.size("shingles")
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - own
    postings = stored(texts.select("key", "n", own.alias("own"), F.posexplode(F.slice("shingles", F.lit(1), prefix.cast("int"))).alias("at", "shingle"))
                      .select("shingle", "key", "n", (F.col("own") + F.col("at")).alias("place"), (F.col("own") / F.col("n")).alias("alone")),
                      "postings")
    centres = (postings.groupBy("shingle").agg(F.count("*").alias("members"), F.min(F.struct("alone", "key", "n", "place")).alias("c"))
               .where("members > 1").select("shingle", F.col("c.key").alias("key2"), F.col("c.n").alias("n2"), F.col("c.place").alias("place2")))
    possible = F.expr(f"100 * least(n, n2) >= {percent} * greatest(n, n2) and "
                      f"{100 + percent} * least(n - place, n2 - place2) >= {percent} * (n + n2)")
    pair = [F.least("key", "key2").alias("a"), F.greatest("key", "key2").alias("b")]
    first = stored(similar(postings.join(centres, "shingle").where("key <> key2").where(possible).select(*pair).distinct(),
                           texts, percent), "links")
    groups = components(first).withColumnRenamed("node", "key")
    grouped = stored(postings.join(groups, "key", "left").withColumn("root", F.coalesce("root", "key")), "grouped-postings")
    inner = centres.join(groups.withColumnRenamed("key", "key2"), "key2", "left").select(
        "shingle", F.coalesce("root", "key2").alias("centre_root"))
    apart = grouped.join(inner, "shingle").where("root <> centre_root").drop("centre_root", "alone")
    others = grouped.select("shingle", *[F.col(c).alias(f"{c}2") for c in ("key", "n", "place", "root")])
    second = similar(apart.join(others, "shingle").where("root <> root2").where(possible).select(*pair).distinct(), texts, percent)
    roots = components(first.union(second)).withColumnRenamed("node", "key")
    members = text_keys(docs, length, id_col, text_col).join(stored(roots, "roots"), "key", "left").withColumn(
        "root", F.coalesce("root", "key"))
    members = stored(members.select("id", "n_shingles", "root"), "members")
    smallest = stored(members.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("smallest"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "smallest")
    return members.join(smallest, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("smallest", "id")).otherwise(F.col("id")).alias("component_id"))
