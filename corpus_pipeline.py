"""From raw documents to training shards, stage by stage.

Each stage takes the documents that the one before it kept and returns documents; the
last adds shards. Every stage is written before the next begins, so a lost executor or
a later failure costs one stage at most. Stages tell rows apart by numbers of their
own, so a doc_id may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontaminate import drop_benchmark_text
from tillroll.llm.mixing import cut_pieces, mix_sources
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.quality import quality_verdicts
from tillroll.llm.scratch import ROW, Scratch, dropped_at_end
from tillroll.llm.sharding import shard_documents


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The numbered rows whose number is in the column kept_row."""
    return rows.join(kept, F.col(ROW) == F.col("kept_row"), "left_semi").drop(ROW)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers of their language and source."""
    rows = Scratch(spark, "good-quality").number_rows(docs)
    verdicts = quality_verdicts(rows.withColumn("doc_id", F.col(ROW)))
    return _only(rows, verdicts.where("kept").select(F.col("doc_id").alias("kept_row")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose word shingles are similar by 80 % or more.

    It is the one with the smallest doc_id, null last; of repeated rows one stays.
    """
    rows = Scratch(spark, "one-of-similar").number_rows(docs)
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), percent=80)
    groups = groups.select(F.col("doc_id").alias("of_row"), "component_id")
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.col(ROW).alias("row"))
    places = rows.select(ROW, place.alias("place")).join(groups, F.col(ROW) == F.col("of_row"))
    first = places.groupBy("component_id").agg(F.min("place").alias("first"))
    return _only(rows, first.select(F.col("first.row").alias("kept_row")))


def drop_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return drop_benchmark_text(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take words of each source to its target; a document may come twice, or in part."""
    rows = Scratch(spark, "mix-rows").number_rows(docs)
    pieces = cut_pieces(rows, mix_sources(rows, keep=[ROW]), on=ROW).drop(ROW)
    return pieces.withColumn("n_chars", F.length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Deal the mix to shards of equal bytes."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in `base_dir`."""
    scratch, docs = Scratch(spark, "pipeline"), spark.read.parquet(f"{base_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        with dropped_at_end():
            docs = scratch.save(f"stage-{i}", stage(spark, docs, base_dir))
        scratch.drop(f"stage-{i - 1}")
    return docs
