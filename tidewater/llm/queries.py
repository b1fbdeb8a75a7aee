"""The subpackage's operators over whole tables stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (collocations, decontamination, exact_dedup, language, line_cleaning, manifest, mixing, personal_data, quality,
                           simhash, substring_dedup, token_counts)
from tidewater.session import run_dir
from tidewater.sources.tables import read_table

#: Documents that score less are of low quality.
GOOD_SCORE = 0.7
#: Shares of the languages in a mix, by tokens.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash fingerprint."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 or more words that occur elsewhere."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text; of each, the one with the largest id stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def _held_out() -> Column:
    """Rows that no model learns from: a fixed quarter of the ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def token_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer, limit=512)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model of the labelled ones that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(~_held_out()).select(F.col("doc_id").alias("id"), "text", "lang"))
    return (language.identify_languages(docs, model)
            .select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "spans"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A quality model of the labelled documents that aren't held out. Only their ids are sampled from ``labels``, so the texts
    needn't be shuffled to meet them."""
    known = labels.where(~_held_out()).where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    return quality.fit_quality(docs.select("doc_id", "text"), known)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, read_table(spark, data_dir, "labels"))
    return (quality.with_quality(docs, model)
            .select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                    F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0).alias("predicted")))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of given language shares takes each document of each source."""
    docs = read_table(spark, data_dir, "documents")
    labelled = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("domain"))
    return mixing.mix_documents(docs, labelled, LANGUAGE_TARGETS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    return personal_data.find_personal_data(docs, personal_data.fit_tagger(docs))


def rule_checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules once lines that aren't prose are gone, with what the rules counted."""
    return line_cleaning.clean_documents(read_table(spark, data_dir, "documents")).drop("clean_text")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words keep company most."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return (collocations.top_collocations(docs, top=2000, min_count=30, longest=4)
            .withColumnsRenamed({"count": "a", "first_count": "l", "rest_count": "r", "total_words": "n"}))


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document checked against a manifest of the table, after the capitals of a third of the texts were lost."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "manifest")
    text, others = F.col("text"), [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    leaf = manifest.row_hash(*others, text)
    manifest.build_manifest(docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("group"), leaf.alias("leaf"),
                                        F.when(changed, manifest.row_hash(*others, lower)).otherwise(leaf).alias("now")), folder)
    return (manifest.check_leaves(spark, folder).withColumn("proof_sha256", F.sha2("proof", 256))
            .select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"))
