"""Queries that run the corpus operators with production settings on the tables in a folder.

The folder contains `documents`, `labels`, `benchmark`, `pages` and `embeddings`, each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
)

from chronomart.llm.decontamination import BenchmarkIndex, find_contamination
from chronomart.llm.embedding_dedup import CosineSearch, group_similar_vectors
from chronomart.llm.language import fit_language_model, identify_language
from chronomart.llm.mixing import MixConfig, plan_mix
from chronomart.llm.quality import QualityModel, fit_quality_model, score_quality
from chronomart.llm.sharding import ShardTree, assign_shards
from chronomart.llm.simhash import SimHash, group_near_duplicates
from chronomart.llm.texts import utf8
from chronomart.llm.token_counts import count_tokens
from chronomart.llm.token_files import read_token_files, write_token_files
from chronomart.llm.tokenizing import tokenizer_file
from chronomart.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from chronomart.sources.scratch import new_scratch_path

TOKENIZER, END_ID = "byte_bpe_50k.json", 2
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
MIX = MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)
NUM_SHARDS = 8
WINDOW_WORDS = 10
COSINE_SEARCH = CosineSearch(threshold=0.9)
SIMHASH = SimHash(shingle_words=4, radius=4, seed=42)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to Simple-8b token files, read them back, and return each document's offset and checksum."""
    return write_and_checksum_tokens(
        read_table(spark, folder, "documents"), new_scratch_path(spark, "tokens")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Decide whether to keep each page using the URL rules, falling back to its host's link graph score."""
    return classify_urls(read_table(spark, folder, "pages"), URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_table(spark, folder, "documents"), MIX)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, and its shard assignment if one more shard were added."""
    size = length(utf8("text")).cast("bigint") + 1
    checksum = crc32(utf8("text"))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        size.alias("size"),
        checksum.alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(docs, ShardTree.regular(NUM_SHARDS))
    return sharded.withColumn(
        "grown_shard", ShardTree.regular(NUM_SHARDS + 1).shard_of("doc_id")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    docs = read_table(spark, folder, "documents")
    return count_tokens(docs, tokenizer_file(SENTENCEPIECE_MODEL)).select(
        "doc_id", "n_tokens"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and a digest of the matching item ids."""
    return find_contamination(
        read_table(spark, folder, "documents"), build_benchmark_index(spark, folder)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to its near-duplicate group."""
    return group_similar_vectors(read_table(spark, folder, "embeddings"), COSINE_SEARCH)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, build_quality_model(docs, folder))
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    grouped = group_near_duplicates(read_table(spark, folder, "documents"), SIMHASH)
    return grouped.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def build_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    return fit_quality_model(
        docs,
        read_table(docs.sparkSession, folder, "labels").filter(~_is_quality_holdout()),
    )


def build_benchmark_index(spark: SparkSession, folder: str) -> BenchmarkIndex:
    return BenchmarkIndex(read_table(spark, folder, "benchmark"), WINDOW_WORDS)


def write_and_checksum_tokens(docs: DataFrame, path: str) -> DataFrame:
    write_token_files(docs, path, tokenizer_file(TOKENIZER), END_ID)
    stored = read_token_files(docs.sparkSession, path)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def _is_quality_holdout() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(utf8("doc_id")) % of == fold
