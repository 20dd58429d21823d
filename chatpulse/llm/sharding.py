"""Shuffle and shard a corpus that is far larger than memory, in two passes.

The first pass scatters rows by a seeded hash into buckets of a bounded size.
The second shuffles each bucket in memory (Spark's ``shuffle`` is a
Fisher-Yates permutation) and writes it.  The buckets in a row are one random
order of the whole corpus, which is cut into shards of equal row counts.
Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.store import fresh_folder, stored

#: Bytes of text a bucket holds on average; a task keeps a few buckets in memory.
BUCKET_BYTES = 16 << 20


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0, text_col: str = "text",
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All columns of ``docs`` with ``shard`` and ``slot``, written once below the shared folder.

    Shards have equal row counts but for one row, and slots run from 0 without
    gaps.  Input columns of those names are replaced.  The order follows from
    the rows and the seed, however the input is partitioned.  Rows equal in
    every simple column share a bucket.  A null text counts as empty.
    """
    docs = docs.drop("shard", "slot")
    keys = [F.col(f"`{f.name}`") for f in docs.schema.fields if f.dataType.typeName() not in ("map", "variant")]
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64)).first()[0] or 0
    buckets = int(size // bucket_bytes) + 1
    placed = docs.select(F.xxhash64(F.lit(seed), *keys).alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).select(
        F.pmod("key", F.lit(buckets)).alias("bucket"), F.struct("key", "row").alias("row"))
    counts = placed.groupBy("bucket").agg(F.count("*").alias("rows"))
    begins = stored(counts.selectExpr(
        "bucket", "sum(rows) over (order by bucket) - rows as begin", "sum(rows) over () as total"), "bucket-begins")
    gathered = placed.repartition(buckets, "bucket").groupBy("bucket").agg(F.collect_list("row").alias("rows"))
    by_key = F.array_sort(F.transform("rows", lambda row, at: F.struct(row["key"].alias("key"), at.alias("at"))))
    mixed = (gathered.sortWithinPartitions("bucket").select("bucket", "rows", F.shuffle(by_key, seed).alias("order"))
             .select("bucket", F.posexplode(F.transform("order", lambda place: F.get("rows", place["at"])["row"])).alias("at", "row")))
    sharded = (mixed.join(begins, "bucket").withColumn("shard", F.expr(f"(begin + at) * {shards} div total").cast("int"))
               .select("row.*", "shard", F.expr(f"begin + at - (shard * total + {shards - 1}) div {shards}").alias("slot")))
    path = fresh_folder(docs.sparkSession, "shards")
    sharded.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path).select(*sharded.columns)
