"""Training shards that all hold the sources in the proportions of the whole corpus.

Proportional stratified interleaving: the rows of each source are put in a seeded random order, a
row's fractional rank is its place in that order divided by the size of the source, and all rows
sorted by fractional rank are cut into equal runs.  Any run then takes the same fraction of every
source, give or take one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinora.operators.sequence import number_rows
from kinora.session import stage

# Bytes that a row takes in a shard besides its text.
ROW_OVERHEAD = 8


def shard_plan(docs: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """The shard and slot of every row; no text is moved.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law ("rows": shards differ by
    one row at most), shard (0 to shards - 1), slot (0, 1, ... within a shard), grown_shard (always
    null: only laws that depend on keys alone have one) and source.  A null text has no bytes; rows
    without source form a source of their own; repeated rows each get a slot.  An empty table gives
    an empty plan.  Columns other than doc_id, source and text are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", "source", (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    # Rows alike in all these columns are interchangeable, so this order is total in effect.
    shuffled = [F.xxhash64("doc_id", "text_crc32", F.lit(seed)), "doc_id", "text_crc32", "size"]
    ranked = stage(number_rows(rows, ["source", *shuffled], "place"), "source_ranks")
    sources = ranked.groupBy("source").agg(
        (F.min("place") - 1).alias("before"), F.count("*").alias("rows_of_source")) \
        .withColumnRenamed("source", "of_source")
    fractional = (F.col("place") - F.col("before") - 0.5) / F.col("rows_of_source")
    spread = ranked.join(stage(sources, "source_sizes"),
                         F.col("source").eqNullSafe(F.col("of_source"))) \
        .withColumn("fraction", fractional).drop("place", "before", "rows_of_source", "of_source")
    ordered = stage(number_rows(spread, ["fraction", "source", *shuffled], "place"), "shard_order")
    total = max(ordered.count(), 1)
    # Shard s holds the places from ceil(s * total / shards) on.
    return ordered.withColumn("shard", F.expr(f"int((place - 1) * {shards} div {total})")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.expr(f"place - 1 - (bigint(shard) * {total} + {shards - 1}) div {shards}").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "source")


def into_shards(docs: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """``docs`` with the columns shard and slot of ``shard_plan`` added (replacing any so named).

    Rows with one doc_id get the slots that the plan has for it, in the order of their checksums.
    """
    plan = shard_plan(docs, shards, seed).groupBy(F.col("doc_id").alias("_plan_id")).agg(
        F.sort_array(F.collect_list(F.struct("text_crc32", "shard", "slot"))).alias("_places"))
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    same = Window.partitionBy("doc_id").orderBy(checksum)
    placed = docs.join(plan, F.col("doc_id").eqNullSafe(F.col("_plan_id"))) \
        .withColumn("_place", F.element_at("_places", F.row_number().over(same)))
    return placed.select(*kept, "_place.shard", "_place.slot")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard plan of the ``documents`` table of ``source_dir``, in 24 shards."""
    return shard_plan(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("source")
