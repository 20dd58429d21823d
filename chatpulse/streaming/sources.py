"""Streaming sources of chat topic records.

Production reads the message topic with Spark's Kafka source; offline and in
tests the same columns are read from a landing folder of Parquet files with
the file stream source.  Both yield ``(offset, partition, timestamp, value,
topic)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.sources.schemas import CHAT_TOPIC

TOPIC = "chat_messages"


def kafka_chat_stream(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
                      options: dict | None = None) -> DataFrame:
    """Subscribe to the chat topic from the latest offsets (or ``startingOffsets``)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "latest")
              .options(**(options or {})))
    return reader.load().select(
        F.col("offset").cast("long"), F.col("partition").cast("int"),
        F.col("timestamp"), F.col("value"), F.col("topic"))


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                fmt: str = "parquet", schema: T.StructType = CHAT_TOPIC) -> DataFrame:
    """Chat records, or rows of another ``schema``, landed as files under ``path`` (a folder, or one local file)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(os.path.abspath(path))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
