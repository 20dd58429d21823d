"""Turn raw documents into shuffled training shards.

Five stages follow each other.  Each is written as Parquet before the next one
reads it, so a lost executor or a restart costs one stage at most.

Rows are told apart by their place in the files that a stage reads, so null and
repeated ids are handled row by row, and dropping rows moves no text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.file_rows import with_row_numbers, without_rows
from chatpulse.llm.mixing import mix, word_count
from chatpulse.llm.near_duplicates import near_duplicates
from chatpulse.llm.phrase_index import contamination
from chatpulse.llm.quality import quality_scores
from chatpulse.llm.queries import source_targets
from chatpulse.llm.sharding import shuffled_shards
from chatpulse.llm.store import stored
from chatpulse.sources.tables import read_table

SHARDS = 8
#: Name of the column that numbers a stage's rows.
ROW = "row_number_in_files"


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier, with its site priors, rejects."""
    scores = quality_scores(with_row_numbers(docs, ROW), read_table(spark, root, "labels"), host=F.col("source"), path=F.col("lang"),
                            row_key=F.col(ROW))
    return without_rows(docs, scores.where("score < 0.5").select("row_key"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates.  Documents without words are no duplicates."""
    found = near_duplicates(with_row_numbers(docs.select("text"), ROW), id_col=ROW)
    return without_rows(docs, found.where(F.col(ROW) != F.col("component_id")).select(ROW))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = contamination(with_row_numbers(docs.select("text"), ROW), read_table(spark, root, "benchmark"), id_col=ROW)
    return without_rows(docs, found.where("n_hit > 0").select(ROW))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take whole documents by their sources' target weights; some come twice, others not at all."""
    sizes, targets = source_targets(docs, word_count(F.col("text")))
    return mix(docs, sizes, targets, whole=True, shards=SHARDS).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Shuffle everything into shards of equal row counts."""
    return shuffled_shards(docs, SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
