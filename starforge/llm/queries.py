"""Ready-to-run corpus queries over a folder of Parquet tables.

Each function takes the session and the folder. Tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import byte_bpe, centroids, decontamination, language, licenses, line_templates, near_duplicates, periodic_runs
from starforge.llm import quality, sharding, suffix_repeats, token_counts, top_k

TOKEN_LIMIT = 2048
GOOD = 0.7
SHARDS = 24
DIMENSIONS = 64


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed the context length."""
    counted = token_counts.token_prefixes(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document at a similarity of 0.85, and whether it is one to keep, as all without an id are."""
    groups = near_duplicates.near_duplicates(table(spark, data_dir, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and template matches of each document."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest integer inner product for every fiftieth vector."""
    vectors = top_k.quantised(table(spark, data_dir, "embeddings"))
    return top_k.top_k(vectors.where(F.col("id") % 50 == 0), vectors, 5)


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """A model of the labels outside the held-out fold."""
    learned = table(spark, data_dir, "labels").where(~quality.in_fold("doc_id", 4, 2))
    return quality.fit_quality(table(spark, data_dir, "documents"), learned)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, and whether it is good enough to keep."""
    scored = quality.score_quality(table(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scored.select("doc_id", quality.in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document."""
    docs = table(spark, data_dir, "documents")
    found = language.detect_language(docs, language.fit_language(docs.where(~quality.in_fold("doc_id", 3, 1))))
    return found.select("doc_id", quality.in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document among 24 shards, by a law on its key alone."""
    placed = sharding.assign_shards(table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def documents_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines of recurring templates, and how many lines went."""
    return line_templates.drop_recurring_lines(table(spark, data_dir, "documents")).select("doc_id", "n_dropped", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with their places and edits."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, its longest run, and digests of all runs and of the text without repetitions."""
    found = periodic_runs.collapse_runs(docs)
    # The longest run, of equally long ones that with the smallest start, then period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shorter"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    found = found.select("*", longest.alias("longest"), F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("").alias("listed"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.shorter")).alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document an earlier one holds, and a digest of the rest."""
    found = suffix_repeats.remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 16 centroids to each embedding after three rounds, with the inertia and a digest of the centroid."""
    vectors = top_k.quantised(table(spark, data_dir, "embeddings").where(F.size("embedding") == DIMENSIONS), DIMENSIONS)
    found = centroids.cluster_vectors(vectors, 16, 3)
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
