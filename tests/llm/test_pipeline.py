"""The pipeline's row-dropping stages on made-up documents with repeated, null and empty rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chatpulse.llm.file_rows import with_row_numbers, without_rows
from chatpulse.llm.mixing import source_sizes, word_count
from chatpulse.llm.queries import source_targets

COLUMNS = "doc_id long, text string, lang string, source string, _row string, row string"


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    def write(rows):
        path = str(tmp_path_factory.mktemp("docs"))
        spark.createDataFrame([(*row, "clash", "clash") for row in rows], COLUMNS).repartition(3).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    return write


def words(start, n):
    return " ".join(f"word{start + i}" for i in range(n))


ROWS = [(1, words(0, 60), "en", "a"), (1, words(0, 60), "en", "a"), (None, words(0, 60) + " more", None, None), (2, words(500, 60), "en", "b"),
        (None, None, None, None), (None, None, None, None), (3, "", "en", "a"), (4, words(900, 12), "de", "b")]


def test_only_listed_rows_go(spark, written):
    docs = written(ROWS)
    numbered = with_row_numbers(docs, "n")
    assert numbered.select("n").distinct().count() == len(ROWS)
    for unwanted in ("doc_id = 1", "text is null", "true", "false"):
        left = without_rows(docs, numbered.where(unwanted).select("n"))
        assert left.columns == docs.columns
        assert sorted(map(repr, left.collect())) == sorted(map(repr, docs.where(f"not coalesce({unwanted}, false)").collect()))


def test_one_of_each_group_stays(spark, written):
    docs = written(ROWS)
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert left.where(F.col("text").startswith("word0 ")).count() == 1
    assert left.count() == len(ROWS) - 2


def test_contaminated_documents_go(spark, written, tmp_path):
    spark.createDataFrame([("q1", words(905, 10)), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.keep_uncontaminated(spark, written(ROWS), str(tmp_path))
    assert left.count() == len(ROWS) and left.where("doc_id = 4").count() == 1
    spark.createDataFrame([("q1", words(902, 10)), ("q2", None)], "item_id string, text string").write.mode("overwrite").parquet(
        f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.keep_uncontaminated(spark, written(ROWS), str(tmp_path))
    assert left.count() == len(ROWS) - 1 and left.where("doc_id = 4").count() == 0


def test_sources_are_mixed_by_whole_documents(spark, written):
    docs = written([(i, words(i, 20), "en", "abc"[i % 3] if i else None) for i in range(300)] + ROWS)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.exceptAll(docs.union(docs)).count() == 0
    sizes, targets = source_targets(docs, word_count(F.col("text")))
    for source, size in source_sizes(mixed):
        assert abs(size - targets[source]) <= 60
    assert mixed.where("text = '' or text is null").count() == 0


def test_empty_documents(spark, written, tmp_path):
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    written([])
    docs = written(ROWS).where("false")
    for _, stage in corpus_pipeline.STAGES:
        path = f"{tmp_path}/{stage.__name__}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.count() == 0
