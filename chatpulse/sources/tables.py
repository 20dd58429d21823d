"""Readers for the landed tables.

A table lives at ``{root}/{name}.parquet`` (a file or a folder of files).
Reads always use the declared schema; column pruning and filters reach the
Parquet scan because every operator is a plain projection/filter on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Load a named table with its declared schema (any Spark batch format)."""
    reader = spark.read.format(fmt).options(**(options or {}))
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(root, name))


def chat_topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_topic")


def chat_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_log")


def stream_polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stream_polls")


def live_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "live_snapshots")
