"""Exact deduplication of whole texts by two-pass Bloom filtering.

The first pass over the text hashes collects the filter cells that several rows share.  The second
passes every row straight through whose hash is certain to be alone; only the others, mostly true
copies, are shuffled by hash and grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.repeats import hit_cells, may_hit
from kinora.session import stage

# The same result in DuckDB, over a view named documents without repeated rows.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(docs: DataFrame, filter_bits: int = 25) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size (rows in the group), kept
    and text_sha256.  Texts are equal when identical; a null text counts as empty.  Rows that repeat
    both doc_id and text are one document: they come back as one row and all count in group_size.
    Rows without doc_id stay only where nothing else in their group has one.  An empty table gives
    an empty result.  Columns other than doc_id and text are not read.
    """
    digests = stage(docs.select(
        "doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")), "digests")
    key = F.xxhash64("digest")
    cells = hit_cells(digests.select(key.alias("key")), filter_bits)
    marked = digests.withColumn("shared", may_hit(key, cells))

    alone = marked.where(~F.col("shared")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        "digest")
    # One row for each document and digest, then one for each digest: both combine before they
    # shuffle. The groups are staged so that a digest with very many documents can be split.
    copies = marked.where("shared").groupBy("digest", "doc_id").agg(F.count("*").alias("n"))
    copies = stage(copies, "possible_copies")
    groups = stage(copies.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size")), "copy_groups")
    grouped = copies.join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest")
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact copies in the ``documents`` table of ``source_dir``."""
    return exact_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
