"""Ready-made runs of the corpus operators over a folder of tables.

Each function takes ``(spark, root)`` and reads whole tables below ``root``.
Results carry ids, counts and checksums; the operators behind them return
texts, spans and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.mixing import mix, share_out, source_sizes, word_count
from chatpulse.llm.near_duplicates import near_duplicates
from chatpulse.llm.phrase_index import contamination
from chatpulse.llm.pieces import tokenizer_path
from chatpulse.llm.quality import quality_scores
from chatpulse.llm.repeated_phrases import without_repeats
from chatpulse.llm.sharding import shuffled_shards
from chatpulse.llm.store import fresh_folder, stored
from chatpulse.llm.token_counts import token_counts
from chatpulse.llm.token_files import read_digests, write_token_files
from chatpulse.llm.toxicity import fit_and_score
from chatpulse.llm.vector_search import top_k, whole_weights
from chatpulse.llm.whitening import fit_whitening, whiten
from chatpulse.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of ten benchmark words, and how many of their words those cover."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), length=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_id_files(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 1) -> DataFrame:
    """Write all documents as token ids, read the files back, and list each document's place and checksum."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_path(tokenizer), end_id)
    return read_digests(spark, path)


def token_counts_by_document(spark: SparkSession, root: str, tokenizer: str = "byte_bpe_50k.json",
                             limit: int = 512) -> DataFrame:
    """Tokens per document, and whether they exceed a context of ``limit``."""
    counts = token_counts(read_table(spark, root, "documents"), tokenizer_path(tokenizer))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def nearest_vectors(spark: SparkSession, root: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` best matches of every vector whose id is divisible by ``every``, among all vectors."""
    weights = whole_weights(read_table(spark, root, "embeddings"), scale=64)
    return top_k(weights, weights.where(F.col("id") % every == 0), k)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with its source as host and its language within the source as path."""
    scores = quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                            host=F.col("source"), path=F.col("lang"))
    return scores.drop("row_key").withColumn("kept", F.col("score") >= 0.5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one fifth of the ids is held out of training."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    _, scores = fit_and_score(docs, labels.where(~held_out))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_targets(docs: DataFrame, words: Column) -> tuple[dict[str | None, int], dict[str | None, float]]:
    """Words per source, and targets of one and a half times all words, weighted 5, 2, 1 and so on by source name."""
    sizes = source_sizes(docs, words=words)
    targets = share_out([n for _, n in sizes], [(5, 2, 1)[i % 3] for i in range(len(sizes))], 1.5 * sum(n for _, n in sizes))
    return dict(sizes), {s: t for (s, _), t in zip(sizes, targets)}


def source_mix(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes, in all and for each output shard."""
    docs = stored(read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "word-counts")
    sizes, targets = source_targets(docs, F.col("size"))
    by_shard = F.array(*[F.sum(F.when(F.col("mix_shard") == shard, F.col("mix_words")).otherwise(0)) for shard in range(shards)])
    taken = (mix(docs, sizes, targets, untaken=True, shards=shards, words=F.col("size")).groupBy("doc_id", "source", "size", "mix_begin")
             .agg(F.sum("mix_words").alias("taken"), by_shard.alias("taken_by_shard")).drop("mix_begin"))
    wordless = docs.where("size = 0").select("doc_id", "source", "size", F.lit(0).cast("long").alias("taken"),
                                             F.array_repeat(F.lit(0).cast("long"), shards).alias("taken_by_shard"))
    plan = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "name string, source_size long, target double")
    return (taken.unionByName(wordless).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", "taken", "taken_by_shard"))


def shuffled_documents(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Shuffle all documents into shards of equal row counts, and list each one's place and checksum."""
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(read_table(spark, root, "documents"), shards).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document, linked at three quarters of shared five-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), length=5, percent=75)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document when runs of thirteen words that an earlier document has are removed."""
    return without_repeats(read_table(spark, root, "documents"), length=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, root: str, components: int = 4) -> DataFrame:
    """Every embedding in the main components of all distinct ones, scaled to unit variance."""
    vectors = whole_weights(read_table(spark, root, "embeddings"), scale=256)
    fitted = fit_whitening(vectors, components)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    fit, error = fitted
    shares = F.array(*[F.lit(float(share)) for share in fit.explained])
    return whiten(vectors, fit).select(
        F.col("id").alias("vec_id"), "component", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).cast("double").alias("explained"), F.lit(error).alias("identity_error"))
