"""Corpus queries over a folder of tables: ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.llm import (hard_negatives, language_model, mixing, near_duplicates, nearest, packing, periodic_runs, quality,
                        quality_rules, substrings, toxicity, url_templates, warc)
from vestis.session import new_run_dir

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's url, by host rules or else by templates learned
    from the quality labels of the documents that the urls number."""
    pages = _table(spark, folder, "pages")
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("good"))
    number = F.expr("try_cast(regexp_extract(url, '/([0-9]+)', 1) AS BIGINT)")
    labelled = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", "good")
    return url_templates.judge_urls(pages, labelled, URL_RULES)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur twice in the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return substrings.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def base_rules_fail() -> Column:
    """Too short, or more than half its words in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes all quality rules."""
    measured = quality_rules.text_measures(_table(spark, folder, "documents").select("doc_id", "text"))
    rules = quality_rules.order_rules(measured, quality_rules.standard_rules())
    return (quality_rules.apply_rules(measured.withColumn("base_failed", base_rules_fail()), rules, ~F.col("base_failed"))
            .select("doc_id", *quality_rules.MEASURES, "base_failed",
                    (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's learned quality score and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return (quality.score_quality(docs).withColumn("kept", F.col("quality_score") >= 0.5)
            .select("doc_id", F.col("quality_score").alias("score"), "kept"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labelled documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Drawn by id, so that only the texts to learn from move.
    drawn = quality.sample_rows(labels.where("toxic IS NOT NULL"), toxicity.MOST_TEXTS, "doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, docs.join(F.broadcast(drawn), "doc_id"))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates and how many others are that similar to it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs).select("doc_id", "class_id", "n_links")


LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that the languages' tokens reach their shares."""
    docs = _table(spark, folder, "documents")
    labelled = docs.select("text", F.col("lang").alias("domain"))
    return (mixing.mix_documents(docs.select("doc_id", "text"), labelled, LANGUAGE_SHARES, keep_text=False)
            .select("doc_id", "n_words", "membership", "rate"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability under models of four fifths of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return language_model.score_texts(docs, ~held_out, tokenizer_file()).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its longest run, and digests of all
    runs and of the text without their repetitions."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
                    F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
                    F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
                    F.sha2("collapsed_text", 256).alias("collapsed_sha256")))


def hard_negatives_of_every_fiftieth(vectors: DataFrame) -> DataFrame:
    """Hard negatives for the first five positives of every fiftieth vector."""
    return hard_negatives.mine_negatives(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as written to web archives and read back: its payload's size and
    digest, and which response stands for it if it repeats one."""
    archives = new_run_dir(spark, "web-archives")
    index = warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_records(index, archives, keep_payload=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
