"""Mix sources to target weights, with exact quotas for every output shard.

The documents of a source, in seeded random order, are one stream of words.
What the mix takes of a source is the beginning of its stream, run through
again where the target exceeds the source.  That part is cut into blocks.

A splitting tree hands the blocks out: the root holds every source's number of
blocks, and each node draws from the multivariate hypergeometric distribution
how many of each source go to its left half of the shards.  A leaf knows its
exact quotas and where they begin, so shards draw disjoint runs of each
source's permuted blocks without seeing each other, then shuffle them locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.store import map_arrow, stored

BLOCK_WORDS = 1024
SHARDS = 8
#: numpy's sampler takes populations below a billion; blocks grow where there would be more.
MOST_BLOCKS = 500_000_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; none in a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Split ``total`` by weight so that none gets over ``most`` times its size; excess goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n > 0]
    left = min(total, most * sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * unit
            left -= targets[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def shard_quotas(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many blocks of each source a shard gets, and where its run begins in each source's order."""
    low, high, begin, quotas = 0, shards, np.zeros_like(quotas), quotas.copy()
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        share = int(quotas.sum()) * (middle - low) // (high - low)
        left = rng.multivariate_hypergeometric(quotas, share, method="marginals")
        if shard < middle:
            quotas, high = left, middle
        else:
            quotas, begin, low = quotas - left, begin + left, middle
    return quotas, begin


def permuted(places: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A seeded permutation of 0 to ``size`` - 1 at the given places, by a Feistel network that walks out of the rest."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), places.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            key = np.uint64((seed * 4 + turn) * 2654435761 % (1 << 61))
            mix = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mix ^ (mix >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)) & mask
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def source_sizes(docs: DataFrame, source_col: str = "source", words: Column | None = None) -> list[tuple[str | None, int]]:
    """Each source and its words, by code point, null last.  A mix has one weight per source, so the list is short."""
    words = word_count(F.col("text")) if words is None else words
    rows = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(words).alias("size")).collect()
    return sorted(((r["source"], r["size"]) for r in rows), key=lambda r: (r[0] is None, r[0] or ""))


def mix(docs: DataFrame, sizes: dict[str | None, int], targets: dict[str | None, float], seed: int = 0,
        whole: bool = False, untaken: bool = False, shards: int = SHARDS, source_col: str = "source",
        words: Column | None = None) -> DataFrame:
    """The mix's pieces: all columns of ``docs``, and ``mix_shard``, ``mix_slot``, ``mix_word`` and ``mix_words``.

    ``sizes`` and ``targets`` count words per source; a target is at most a
    few times its size.  A piece is a run of a document's words; read in order
    of slot within a shard they are the training text.  ``mix_begin`` and
    ``mix_size`` are the document's place in its source and its words.  Input
    columns of these names are replaced.  Documents without words are never
    taken.  With ``untaken``, what isn't taken of documents with words is
    listed, too, with no shard.  With ``whole``, documents aren't cut: one is
    taken if its middle is, and targets are met to within half a document.

    ``words`` counts a document's words, those of its ``text`` by default.
    Every row is moved several times, so give ids and counts rather than long
    texts.  A source's order follows from the seed and the rows.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_begin", "mix_size", "mix_shard", "mix_slot", "mix_word", "mix_words")
    names = [s for s in sizes if targets.get(s, 0) >= 0.5]
    wanted = np.array([round(targets[s]) for s in names], dtype=np.int64)
    block = max(BLOCK_WORDS, int(wanted.sum()) // MOST_BLOCKS)
    quotas = -(-wanted // block)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                counts, begin = shard_quotas(quotas, shards, shard, seed)
                slots = np.random.default_rng([seed, shard]).permutation(int(counts.sum()))
                for i in np.flatnonzero(counts):
                    blocks = permuted(begin[i] + np.arange(counts[i]), int(quotas[i]), seed + int(i))
                    mine, slots = slots[:counts[i]], slots[counts[i]:]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(blocks), i, dtype=np.int32)), pa.array(blocks),
                         pa.array(np.full(len(blocks), shard)), pa.array(mine)],
                        names=["number", "block", "mix_shard", "mix_slot"])

    draws = stored(map_arrow(spark.range(0, shards, 1, shards), draw, "number int, block long, mix_shard long, mix_slot long"), "drawn-blocks")
    plan = F.broadcast(spark.createDataFrame(
        [(s, i, int(sizes[s]), int(wanted[i])) for i, s in enumerate(names)], "name string, number int, size long, wanted long"))
    buckets = math.isqrt(docs.count()) + 1
    simple = [F.col(f"`{f.name}`") for f in docs.schema.fields if f.dataType.typeName() not in ("map", "variant")]
    rows = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source_col).alias("source"),
                        (word_count(F.col("text")) if words is None else words).alias("words"),
                        F.xxhash64(F.lit(seed), *simple).alias("key"))
            .where("words > 0").withColumn("bucket", F.pmod("key", F.lit(buckets)))
            .join(plan, F.col("source").eqNullSafe(F.col("name"))))
    begins = stored(rows.groupBy("number", "bucket", "size", "wanted").agg(F.sum("words").alias("words")).selectExpr(
        "*", "sum(words) over (partition by number order by bucket) - words as bucket_begin"), "bucket-begins")
    # Each bucket's blocks are looked up here, so that whole rows needn't be shuffled to the blocks.
    passes = stored(
        begins.withColumn("pass", F.explode(F.expr("sequence(0L, (wanted - 1) div size)")))
        .withColumn("block", F.explode(F.expr(f"sequence((bucket_begin + pass * size) div {block}, "
                                              f"(bucket_begin + words - 1 + pass * size) div {block})")))
        .join(draws, ["number", "block"], "left").groupBy("number", "bucket", "bucket_begin", "pass")
        .agg(F.array_sort(F.collect_list(F.struct("block", "mix_shard", "mix_slot"))).alias("drawn")), "bucket-blocks")
    runs = (rows.withColumn("before", F.expr("sum(words) over (partition by number, bucket order by key "
                                             "rows between unbounded preceding and current row) - words"))
            .join(passes, ["number", "bucket"]).withColumn("mix_begin", F.col("bucket_begin") + F.col("before"))
            .withColumn("from", F.expr("mix_begin + pass * size")))
    if whole:
        pieces = (runs.withColumn("middle", F.expr("from + words div 2"))
                  .withColumn("block", F.expr(f"if(middle < wanted, middle div {block}, null)"))
                  .withColumn("mix_word", F.lit(0).cast("long")).withColumn("mix_words", F.col("words")))
    else:
        covered = f"if(from < wanted, sequence(from div {block}, (to - 1) div {block}), null)"
        pieces = (runs.withColumn("to", F.expr("least(from + words, wanted)"))
                  .withColumn("block", F.explode_outer(F.expr(covered)))
                  .withColumn("mix_word", F.expr(f"greatest(from, block * {block}) - from"))
                  .withColumn("mix_words", F.expr(f"least(to, (block + 1) * {block}) - from - mix_word")))
    drawn = pieces.withColumn("drawn", F.expr("get(drawn, int(block - drawn[0].block))"))
    return (drawn if untaken else drawn.where("drawn.mix_shard is not null")).select(
        "row.*", "mix_begin", F.col("words").alias("mix_size"), "drawn.mix_shard", "drawn.mix_slot", "mix_word",
        F.expr("if(drawn.mix_shard is null, 0L, mix_words)").alias("mix_words"))
