"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes ``(spark, documents, tables_dir)`` and returns the documents
it keeps, with their columns; the last one returns token ids.  ``run`` writes
every stage's result as Parquet in the session's shared folder and reads it
again, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import bpe_codec, decontamination, near_duplicates, quality, substring_dedup
from marketframe.session import new_work_dir


def apply_quality_rules(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.drop_low_quality(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each_class(documents)


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 20 words that occur earlier in the corpus."""
    return substring_dedup.remove_repeated_passages(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], bpe_codec.VOCABULARY)
    encoded = bpe_codec.encode_texts(documents.select("doc_id", "text"), vocabulary)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
