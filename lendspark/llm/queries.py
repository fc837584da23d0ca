"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import contamination, dialogue, exact, mixing, overlap, periods, repeats, shards, simhash, toxicity

N_SHARDS = 40
#: Wanted shares of tokens by kind of document.
MIXTURE = {"good": 0.98, "poor": 0.02}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 40 shards of nearly equal bytes, equal texts together."""
    placed = shards.shard_list(table(spark, folder, "documents"), N_SHARDS)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal documents stays; the first half of the id range is the history that the rest is looked up in."""
    docs = table(spark, folder, "documents")
    first, last = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    found = exact.duplicates(docs, F.col("id") <= ((first or 0) + (last or 0)) // 2)
    return found.withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 50-byte strings that an earlier one has."""
    return repeats.without_repeats(table(spark, folder, "documents"), length=50).withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of 4-word shingles, and groups linked at 4 differing bits or fewer."""
    found = simhash.near_groups(table(spark, folder, "documents"), shingle=4, radius=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    found = overlap.similar_groups(table(spark, folder, "documents"), shingle=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it is more likely toxic than not."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs, table(spark, folder, "labels"), "toxic")
    return toxicity.with_severity(docs, model).select(F.col("id").alias("doc_id"), "severity", (F.col("chance") >= 0.5).alias("toxic"))


def domain_labels(labels: DataFrame) -> DataFrame:
    """(id, domain) from the judgements of quality."""
    domain = F.when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select(F.col("doc_id").alias("id"), domain.alias("domain")).where("domain is not null")


def domain_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mixture takes each document, with its chances for each domain."""
    docs = table(spark, folder, "documents")
    rates = mixing.form_rates(docs, domain_labels(table(spark, folder, "labels")), MIXTURE, anchor="good")
    chances = [F.col("mix.chances")[i].alias(f"{domain}_chance") for i, domain in enumerate(MIXTURE)]
    return mixing.with_copies(docs.select("doc_id", "text", "lang"), rates).select(
        "doc_id", "mix.tokens", *chances, "mix.rate", "mix.copies")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, and which."""
    return contamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def word_runs(docs: DataFrame) -> DataFrame:
    """Repeating stretches of every document: their number, the longest, and digests of all runs and of the text without them."""
    found = periods.with_runs(docs, times=4, least=6)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"), "longest.length",
        (-F.col("longest.col3")).alias("period"), F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def dialogue_faults(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conversations`` (conv_id), also of those without turns."""
    report, repaired = dialogue.repaired(turns)
    texts = repaired.groupBy("conversation").agg(F.max_by("sha256", "place").alias("sha256"))
    known = conversations.select("conv_id").distinct().withColumnRenamed("conv_id", "conversation")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return known.join(report, "conversation", "left").join(texts, "conversation", "left").select(
        F.col("conversation").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
