"""From collected documents to training shards: filter, deduplicate, decontaminate, mix and shard.

``run(spark, source_dir)`` applies the stages in order to the ``documents`` table of a folder that also
holds ``labels`` and ``benchmark``.  Each stage's result is written before the next one reads it, so a
lost executor costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinora.llm.decontamination import remove_leaks
from kinora.llm.mixing import mixed
from kinora.llm.near_dedup import near_duplicates
from kinora.llm.quality import quality
from kinora.llm.repeats import without_ids, without_repeated_rows
from kinora.llm.sharding import into_shards
from kinora.session import small_batches, stage


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that read like the trusted ones of their language."""
    scores = stage(quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet")), "quality")
    return without_ids(docs, scores.where("NOT kept").select("doc_id"))


def keep_distinct(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Of a row that is repeated as a whole, one stays."""
    with small_batches(spark):
        groups = stage(near_duplicates(docs), "near_duplicates")
    return without_repeated_rows(without_ids(docs, groups.where("NOT kept").select("doc_id")))


def decontaminate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of benchmark items, dropped where little else is left."""
    return remove_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The sources at their target weights: those that run out early start over."""
    return mixed(docs)


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with their shard and slot; every shard holds the mixture."""
    return into_shards(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sharded training documents made from the tables of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
