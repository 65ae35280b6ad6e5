"""Corpus preparation: from raw documents to token ids.

Each stage takes the session, the documents that the stage before kept, and the folder of tables. `run` writes what a
stage returns as Parquet and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import byte_bpe, decontamination, line_templates, near_duplicates, quality, queries
from starforge.session import run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of good quality; the rest go."""
    return quality.keep_good(docs, queries.quality_model(spark, data_dir), queries.GOOD)


def drop_template_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines of recurring templates. A document that had no other lines goes.

    Near copies keep the lines that only they share: the next stage compares them whole.
    """
    kept = line_templates.drop_recurring_lines(docs, keep_near_copies=True).where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id, and all documents with a null id.

    Of rows with equal id and text, one stays.
    """
    kept = near_duplicates.near_duplicates(docs).where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("__rows")).checkpoint()
    single = docs.join(kept.where("__rows = 1"), "doc_id", "left_semi").select(docs.columns)
    repeated = docs.join(kept.where("__rows > 1"), "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated).unionByName(docs.where(F.col("doc_id").isNull()))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, queries.table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, as packed little-endian 32-bit integers."""
    return byte_bpe.encode(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_documents),
    ("line templates", drop_template_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    folder = run_folder(spark, "corpus")
    docs = queries.table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
