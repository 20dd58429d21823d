"""Dropping single rows from a table in files without moving the others.

A row is known by its file and its place there.  The numbers of unwanted rows
are stored in order, so the task that reads a file finds those of its rows in
a few of the stored parts.  Only row numbers go to Python, and texts are
neither shuffled nor sorted.
"""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.store import read_column, stored, supply_package

#: A number has 9 hexadecimal digits for the file and this many bits for the place in it.
PLACE_BITS = 26
PART_ROWS = 1 << 20


def with_row_numbers(docs: DataFrame, name: str) -> DataFrame:
    """``docs``, as read from files, with a distinct number per row that only depends on the files."""
    files = set(docs.inputFiles())
    salt = next(str(i) for i in count() if len({hashlib.md5(f"{i}{file}".encode()).hexdigest()[:9] for file in files}) == len(files))
    file = F.conv(F.substring(F.md5(F.concat(F.lit(salt), F.col("_metadata.file_path")).cast("binary")), 1, 9), 16, 10).cast("long")
    return docs.select("*", (F.shiftleft(file, PLACE_BITS) + F.col("_metadata.row_index")).alias(name))


def without_rows(docs: DataFrame, numbers: DataFrame) -> DataFrame:
    """``docs``, as read from files, without the rows that the only column of ``numbers`` lists."""
    name = "_row"
    while name in docs.columns:
        name += "_"
    listed = numbers.toDF("row").where("row is not null").distinct().repartitionByRange("row").sortWithinPartitions("row")
    table = stored(listed, "unwanted-rows", PART_ROWS)
    parts = sorted(map(tuple, table.groupBy(F.col("_metadata.file_path")).agg(F.min("row"), F.max("row")).collect()))

    held: dict[str, np.ndarray] = {}

    def wanted(rows: pd.Series) -> pd.Series:
        near = [file for file, first, last in parts if len(rows) and first <= rows.max() and last >= rows.min()]
        for file in [*held, *near]:
            if file not in near:
                del held[file]
            elif file not in held:
                held[file] = read_column((file,), "row")
        return ~rows.isin(np.concatenate([np.zeros(0, dtype=np.int64), *held.values()]))

    supply_package(docs.sparkSession)
    return with_row_numbers(docs, name).where(F.pandas_udf(wanted, "boolean")(name)).drop(name)
