"""Positional numbering and running totals without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.  Here the rows
are range-partitioned on the ordering and sorted inside each range; each row's position in
its range comes from ``monotonically_increasing_id`` (partition index in the high bits,
position in the low 33), and is shifted by the totals of the earlier ranges.  The per-range
totals have one row per partition, so broadcasting them is bounded by the partition count,
not by the data.

The range-partitioned rows are staged once in the shared checkpoint folder before their
totals are taken.  Range bounds are sampled from the input, and an input that comes out of a
shuffle has no fixed order, so running the range exchange twice (once for the rows, once
for the totals) could place a row in different ranges; reading one staged copy cannot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinora.functions._cols import col
from kinora.session import stage

# monotonically_increasing_id keeps the row's position in its partition in the low 33 bits.
_POSITION_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order_by: Sequence, partitions: int | None) -> DataFrame:
    """Rows with ``_pid`` (their range, in order) and ``_local`` (1-based position in it),
    staged once."""
    order = [col(o) for o in order_by]
    placed = df.repartitionByRange(_partitions(df, partitions), *order) \
               .sortWithinPartitions(*order) \
               .withColumn("_mid", F.monotonically_increasing_id())
    staged = stage(placed, "ranged_rows")
    return staged.withColumns({
        "_pid": F.shiftright("_mid", _POSITION_BITS),
        "_local": F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1) + 1}).drop("_mid")


def _offsets(ranged: DataFrame, measure) -> DataFrame:
    totals = ranged.groupBy("_pid").agg(measure.alias("_t"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(totals.select(
        "_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off")))


def number_rows(df: DataFrame, order_by: Sequence, name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n in ``order_by`` order (which must be total)."""
    ranged = _ranged(df, order_by, partitions)
    out = ranged.join(_offsets(ranged, F.count(F.lit(1))), "_pid")
    return out.withColumn(name, (F.col("_local") + F.col("_off")).cast("bigint")) \
              .drop("_pid", "_local", "_off")


def running_total(df: DataFrame, order_by: Sequence, value: str, name: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value`` over this row and every earlier row."""
    ranged = _ranged(df, order_by, partitions)
    w = Window.partitionBy("_pid").orderBy("_local") \
              .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_sum", F.sum(value).over(w))
    out = local.join(_offsets(ranged, F.sum(value)), "_pid")
    return out.withColumn(name, (F.col("_sum") + F.col("_off")).cast("bigint")) \
              .drop("_pid", "_local", "_sum", "_off")
