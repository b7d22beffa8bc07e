"""Turn raw documents into a training corpus: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, root)``, where ``root`` holds the tables ``documents``, ``labels`` and
``benchmark``, and returns the documents for the next one with all their columns. The last stage adds
the shard of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.llm import common, decontamination, mixing, near_duplicates, quality, sharding
from fareflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, root, "labels"))


def keep_one_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the words."""
    return mixing.mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document a shard of near equal size."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_each),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``. Each stage's result is stored before the next one."""
    docs = common.read_documents(spark, root)
    for _, stage in STAGES:
        docs = common.stored(stage(spark, docs, root), "corpus")
    return docs
