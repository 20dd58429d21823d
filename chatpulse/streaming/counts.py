"""Tables of running counts: a log by micro-batch that can be compacted while counting goes on.

A micro-batch writes the new count of every key it touches, and the latest
micro-batch wins per key.  Superseded rows pile up, so ``compact`` writes the
current rows of a day once more and gives up the old ones.  Each day has two
folders, ``slot=0`` and ``slot=1``, of which one counts:

1. the unused folder is emptied, whatever a stopped run left there;
2. the day's current counts are written to it;
3. one appended file switches all compacted days over;
4. the folders that counted before are emptied.

A stop before step 3 leaves the old folder in charge, a stop after it the new
one.  Both give the same counts, and the next run finishes the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.sources.sinks import clustered, read_stored

FOLDERS = ["dt", "slot", "hours", "batch_id"]
SWITCHES = T.StructType([T.StructField("dt", T.StringType()), T.StructField("slot", T.IntegerType()),
                         T.StructField("switched", T.LongType())])


def counts_schema(entity: str, sketch: bool = False) -> T.StructType:
    fields = [T.StructField("minutes", T.IntegerType()), T.StructField(entity, T.StringType()),
              T.StructField("count", T.LongType())]
    if sketch:
        fields.append(T.StructField("sketch", T.BinaryType()))
    fields += [T.StructField("dt", T.StringType()), T.StructField("slot", T.IntegerType()),
               T.StructField("hours", T.IntegerType()), T.StructField("batch_id", T.LongType())]
    return T.StructType(fields)


def _switches(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, f"{path}_slots", SWITCHES)


def slot_in_use(spark: SparkSession, path: str) -> Column:
    """The slot that counts for a row's ``dt``; literals only, so a scan skips the other folders."""
    latest = _switches(spark, path).groupBy("dt").agg(F.max_by("slot", "switched").alias("slot"))
    return F.col("dt").isin([r["dt"] for r in latest.where("slot = 1").collect()]).cast("int")


def read_counts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All versions of the counts that are in use; ``latest_per_key`` picks the current ones."""
    return read_stored(spark, path, schema).where(F.col("slot") == slot_in_use(spark, path))


def latest_per_key(log: DataFrame, keys, value_cols) -> DataFrame:
    """Per key, the values written by the highest batch id."""
    return (log.groupBy(*keys)
            .agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols]))


def write_batch_log(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Store one micro-batch's counts; the same micro-batch run again replaces them."""
    rows = df.withColumn("slot", slot_in_use(df.sparkSession, path)).select(*schema.fieldNames())
    (clustered(rows, FOLDERS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*FOLDERS).parquet(path))


def empty_unused_slots(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Remove the rows of folders that don't count."""
    unused = read_stored(spark, path, schema).where(F.col("slot") != slot_in_use(spark, path))
    nothing = spark.createDataFrame([], schema).drop("dt", "slot")
    for day in unused.select("dt", "slot").distinct().collect():
        (nothing.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("hours", "batch_id").parquet(f"{path}/dt={day['dt']}/slot={day['slot']}"))


def switch_slots(spark: SparkSession, path: str, days: list[str]) -> None:
    """Let the other folder of each day count from now on."""
    switched = (_switches(spark, path).agg(F.max("switched")).first()[0] or 0) + 1
    (spark.createDataFrame([(day,) for day in days], "dt string")
     .select("dt", (1 - slot_in_use(spark, path)).alias("slot"), F.lit(switched).cast("long").alias("switched"))
     .coalesce(1).write.mode("append").parquet(f"{path}_slots"))


def compact(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> None:
    """Store every key once, with its current value.

    Run it when no micro-batch is under way, or from within micro-batch
    ``before``, which then rewrites its own rows.  Earlier micro-batches are
    committed and never run again, so their versions aren't needed any more.
    Only days that hold more than one version of an hour are rewritten.
    """
    empty_unused_slots(spark, path, schema)
    log = read_counts(spark, path, schema)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    versions = log.groupBy("dt", "hours").agg(F.count_distinct("batch_id").alias("n"), F.max("batch_id").alias("last"))
    crowded = versions.groupBy("dt").agg(F.max("n").alias("n"), F.max("last").alias("last")).where("n > 1").collect()
    if not crowded:
        return
    days, last = [r["dt"] for r in crowded], max(r["last"] for r in crowded)
    values = [name for name in schema.fieldNames() if name in ("count", "sketch")]
    keys = [name for name in schema.fieldNames() if name not in (*values, "slot", "batch_id")]
    merged = (latest_per_key(log.where(F.col("dt").isin(days)), keys, values)
              .withColumn("slot", 1 - slot_in_use(spark, path)).withColumn("batch_id", F.lit(last).cast("long")))
    (merged.select(*schema.fieldNames()).hint("rebalance", "dt", "hours").write.mode("append")
     .partitionBy(*FOLDERS).parquet(path))
    switch_slots(spark, path, days)
    empty_unused_slots(spark, path, schema)
