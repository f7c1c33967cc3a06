"""Corpus jobs: one function per job, taking a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retailstar.llm import (
    chat,
    decontamination,
    exact_copies,
    licenses,
    mixing,
    quality,
    ranking,
    repeats,
    sharding,
    similar_texts,
    token_store,
    urls,
    whitening,
)
from retailstar.sources.erp import read_table

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation once, at its full length, rendered for training."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into packed files and read back each one's place, length and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_store.stored_tokens(read_table(spark, data_dir, "documents"), tokenizer)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document declares and how freely it may be used."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, alike in language, source and size."""
    return sharding.shard_manifest(read_table(spark, data_dir, "documents"), 40)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's url is allowed, and the rule that decided."""
    return urls.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document, sources weighted 3, 1, 2."""
    return mixing.taken_words(read_table(spark, data_dir, "documents"), [3, 1, 2], share=1.5, max_epochs=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and where."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that have at least 75% of their five-word n-grams in common."""
    return similar_texts.group_similar_texts(read_table(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple counts and perplexity of every document, and whether it is good enough to keep."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without passages of 50 bytes or more that earlier documents have."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's 32 largest components, without correlation and of equal spread."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return ranking.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def marked_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document, the first one with an equal text."""
    return exact_copies.mark_copies(read_table(spark, data_dir, "documents"))
