"""Intermediate tables in the folder that driver and executors share, and Arrow functions on executors."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

import chatpulse

from chatpulse.session import checkpoint_root


#: Bytes of rows that Spark hands to a worker at a time.  A task holds several copies of them, in the JVM and in Python.
HANDED_BYTES = 4 << 20


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder path below the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` and read it back; with ``file_rows``, no file has more rows than that.

    The written table cuts the lineage, survives the loss of executors, and
    lets the planner broadcast it by its true size.  Long texts reach Arrow
    functions in small batches meanwhile.
    """
    path, conf, setting = fresh_folder(df.sparkSession, name), df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = conf.get(setting)
    conf.set(setting, HANDED_BYTES)
    try:
        df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    finally:
        conf.set(setting, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_column(files: tuple[str, ...], column: str) -> np.ndarray:
    """A column without nulls of files in the shared folder, read by the process that needs it."""
    parts = [np.zeros(0, dtype=np.int64)]
    for file in files:
        system, path = pyarrow.fs.FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
        with system.open_input_file(path) as opened:
            parts.append(pq.read_table(opened, columns=[column])[column].to_numpy())
    return np.concatenate(parts)


_supplied: set[str] = set()


def supply_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _supplied:
        package = os.path.dirname(os.path.abspath(chatpulse.__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="chatpulse-"), "chatpulse")
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _supplied.add(context.applicationId)


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``df.mapInArrow`` for functions of this package."""
    supply_package(df.sparkSession)
    return df.mapInArrow(function, schema)
