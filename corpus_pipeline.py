"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept and, but for the last, returns
documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.llm import mixing, near_duplicates, packing, quality, substrings
from vestis.llm.queries import LANGUAGE_SHARES, tokenizer_file
from vestis.session import new_run_dir


def keep_good_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.score_quality(docs).where(F.col("quality_score") >= 0.5).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    grouped = near_duplicates.near_duplicates(docs)
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    return first.dropDuplicates(["class_key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once."""
    cut = substrings.remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents until the languages reach their shares; every document stays at least once."""
    labelled = docs.select("text", F.col("lang").alias("domain"))
    mixed = mixing.mix_documents(docs, labelled, LANGUAGE_SHARES, least=1.0, most=4.0)
    return mixing.repeat_by_rate(mixed).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    return packing.pack_documents(docs.select("doc_id", "text"), tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_prose),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("language mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return STAGES[-1][1](spark, docs, folder)
