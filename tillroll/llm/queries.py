"""Corpus jobs over a folder of tables: each reads `documents` or `embeddings` and returns rows for each of its rows.

The operators return texts, spans and pieces; these jobs condense them to counts
and digests, which is what a run is compared and monitored by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, line_dedup, mixing, passage_dedup, quality, secrets, sharding, surrogates
from tillroll.llm import vector_links, whitening
from tillroll.llm import near_duplicates as near


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that at least three documents share, dropped from all but one: counts and the kept text's digest."""
    kept = line_dedup.drop_shared_lines(_documents(spark, base_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of each document among near duplicates, and the one document of it that stays."""
    return near.near_duplicates(_documents(spark, base_dir))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that repeat a passage of the benchmark, and a digest of the items concerned."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return decontaminate.find_benchmark_text(_documents(spark, base_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed because a passage of 35 words occurs again, and the kept text's digest."""
    kept = passage_dedup.drop_repeated_passages(_documents(spark, base_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return mixing.mix_sources(_documents(spark, base_dir)).select("doc_id", "size", "source_size", "target", "taken")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of each document, and whether it passes the base rules and the outlier test of its source."""
    return quality.quality_verdicts(_documents(spark, base_dir))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of each document, with the size and checksum that a reader verifies."""
    dealt = sharding.shard_documents(_documents(spark, base_dir), shards=16)
    return dealt.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, base_dir: str, key: str = "surrogates") -> DataFrame:
    """Texts with personal data replaced by surrogates; set a secret key for data that leaves the house."""
    return surrogates.replace_personal_data(_documents(spark, base_dir), key)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: counts by rule, and all spans as text."""
    docs = _documents(spark, base_dir)
    detector = secrets.train_detector(secrets.rule_labelled_findings(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in secrets.KINDS[:3]]
    ruled = F.filter("spans", lambda s: s["kind"] != "model")
    found = secrets.find_secrets(docs, detector)
    return found.select("doc_id", *counts, F.sha2(listed(ruled), 256).alias("base_sha256"), listed("spans").alias("spans"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector along the four main components of all, at unit variance; null deviations are beyond a long."""
    found = whitening.whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"), components=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def linked_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates of each vector among those of its label, and the one vector of each component that stays."""
    return vector_links.link_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
