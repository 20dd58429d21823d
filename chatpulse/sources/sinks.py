"""Writers for stored tables and published records.

* ``overwrite_partitions`` replaces exactly the partitions present in the
  written frame (dynamic partition overwrite), so a rerun of one slice
  replaces that slice and leaves every other one alone.
* ``overwrite_bucket`` replaces one partition even where nothing is left of it,
  and ``overwrite_table`` replaces a whole partitioned table.
* ``append_new_keys`` appends only rows whose key is not stored yet, so a
  response landed twice or a rerun over stored input adds nothing.
* ``publish_records`` sends keyless records to a Kafka topic when a Kafka
  connector is on the class path, or writes them to a folder with the same
  columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_stored(spark: SparkSession, path: str, schema: T.StructType,
                fmt: str = "parquet", side_by_side: Sequence[str] = ()) -> DataFrame:
    """A stored table with its declared schema, or an empty frame if absent.

    Spark runs one listing job after the other for folders with many folders
    below them.  With ``side_by_side``, the table's first partition columns,
    one job lists all their folders.
    """
    reader = spark.read.format(fmt).schema(schema)
    if side_by_side:
        reader = reader.option("basePath", path)
    try:
        return reader.load("/".join([path, *(f"{name}=*" for name in side_by_side)]))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Hash-cluster rows by partition columns before a partitioned write.

    Each partition folder then receives one file rather than one per task;
    the task count stays at the session's shuffle partitions.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                         fmt: str = "parquet") -> None:
    """Write ``df`` replacing only the partitions it contains.

    Rows are first hash-clustered by the partition columns into the
    session's shuffle-partition count (kept as is, so writers stay parallel),
    so each partition folder receives one file instead of one per task.
    """
    (clustered(df, partition_by).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(path))


def overwrite_bucket(df: DataFrame, path: str, bucket: dict[str, object], fmt: str = "parquet") -> None:
    """Replace the rows of one partition by ``df``, also by none.

    ``bucket`` gives the partition columns' values in folder order.  Spark
    splits a large partition over as many tasks as it needs.
    """
    folder = "/".join([path, *(f"{name}={quote(str(value), safe=' ')}" for name, value in bucket.items())])
    df.drop(*bucket).hint("rebalance").write.format(fmt).mode("overwrite").save(folder)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Replace the whole table at ``path``, so that partitions without new rows go, too."""
    (clustered(df, partition_by).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*partition_by).save(path))


def overwrite_sorted(df: DataFrame, path: str, partition_by: str, order: Sequence[str], fmt: str = "parquet") -> None:
    """Replace the whole table at ``path``; within a partition, rows lie in ``order``.

    A reader of few values of the first ``order`` column skips the other
    files and row groups by their statistics, without a folder per value.
    """
    (df.repartitionByRange(partition_by, *order).sortWithinPartitions(partition_by, *order).write.format(fmt)
     .mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_by).save(path))


def append_new_keys(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str],
                    schema: T.StructType, fmt: str = "parquet") -> None:
    """Append rows of ``df`` whose ``keys`` are not stored at ``path`` yet.

    The key columns include the partition columns' source, so the anti join
    reads only partitions the new rows touch (dynamic partition pruning).
    """
    spark = df.sparkSession
    fresh = df.dropDuplicates(list(keys))
    stored = read_stored(spark, path, schema, fmt)
    touched = fresh.select(*partition_by).distinct()
    existing = stored.join(touched, list(partition_by), "left_semi").select(*keys)
    new_rows = fresh.join(existing, list(keys), "left_anti").select(*schema.fieldNames())
    (clustered(new_rows, partition_by).write.format(fmt).mode("append")
     .partitionBy(*partition_by).save(path))


def publish_records(records: DataFrame, *, path: str | None = None, fmt: str = "parquet",
                    options: dict | None = None) -> None:
    """Publish keyless ``value`` records (plus any extra columns when written to files).

    ``fmt='kafka'`` needs ``options`` with ``kafka.bootstrap.servers`` and
    ``topic``; the ``value`` column is sent with no key.  Any other format
    writes one run's records to ``path``, replacing that run's earlier
    output so a rerun publishes the same set.
    """
    if fmt == "kafka":
        records.select("value").write.format("kafka").options(**(options or {})).save()
        return
    if path is None:
        raise ValueError("path is required unless publishing to Kafka")
    records.write.format(fmt).options(**(options or {})).mode("overwrite").save(path)
