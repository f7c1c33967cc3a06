"""Turn raw documents into sharded training data: each stage works on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.llm.decontamination import without_leaks
from retailstar.llm.mixing import mixed_documents
from retailstar.llm.quality import good_documents
from retailstar.llm.sharding import sharded_documents
from retailstar.llm.similar_texts import one_of_each_group
from retailstar.sources.erp import read_table
from retailstar.sources.storage import new_workspace


def reject_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves or are unlikely in their language."""
    return good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near weights of 3, 1, 2 and so on."""
    return mixed_documents(docs, [3, 1, 2], share=1.5, max_epochs=2)


def cut_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents to 40 shards, alike in language, source and size; adds ``shard`` and ``slot``."""
    return sharded_documents(docs, 40)


STAGES = [
    ("quality", reject_poor_texts),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mix", mix_by_source),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each stage's result is stored before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
