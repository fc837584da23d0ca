"""From raw documents to training shards, in five stages.

    python corpus_pipeline.py <folder of tables> <folder for the result>

Each stage takes what its predecessor kept, and all but the last return the
columns of documents.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import contamination, mixing, shards, simhash, toxicity
from lendspark.llm.queries import MIXTURE, N_SHARDS, domain_labels, table
from lendspark.llm.scratch import saved


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go."""
    model = toxicity.train(docs, table(spark, sf_dir, "labels"), "toxic")
    return toxicity.without_toxic(docs, model)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the least id stays."""
    return simhash.one_of_each_group(docs, shingle=4, radius=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return contamination.without_items(docs, table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are left out or repeated so that good and poor text meet their weights."""
    rates = mixing.form_rates(docs, domain_labels(table(spark, sf_dir, "labels")), MIXTURE, anchor="good")
    return mixing.mixed(docs, rates)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document gets its shard."""
    return shards.with_shard(docs, N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("domain mixing", mix_domains),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    run(session, sys.argv[1]).write.partitionBy("shard").parquet(sys.argv[2])
