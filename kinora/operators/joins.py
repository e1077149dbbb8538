"""Equi-joins of the consolidation: lookups, referential filters and two-pass matching.

No join here has an OR or range condition, so every one runs as a hash or sort-merge join
(or a broadcast when adaptive execution sees a small side); none is a nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup_join(df: DataFrame, dim: DataFrame, on: str, cols: Sequence[str]) -> DataFrame:
    """All rows of ``df`` plus ``cols`` of the dimension row whose key matches (left join)."""
    return df.join(dim.select(on, *cols), on, "left").select(*df.columns, *cols)


def _parent_keys(parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL parent keys.

    The distinct is combined map-side, so a parent key repeated across a third of the rows
    reaches the join as one row per input task, and its hash partitioning is reused by the
    join: a semi or anti join cannot split a skewed right side, so it must arrive reduced.
    """
    return parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()) \
                 .distinct()


def keep_referenced(child: DataFrame, parent: DataFrame, child_key: str,
                    parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose key exists in ``parent`` (semi join; no fan-out)."""
    keys = _parent_keys(parent, parent_key or child_key)
    return child.join(keys, child[child_key] == keys["_pk"], "left_semi")


def find_orphans(child: DataFrame, parent: DataFrame, child_key: str,
                 parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose key has no parent (anti join; NULL keys are orphans too)."""
    keys = _parent_keys(parent, parent_key or child_key)
    return child.join(keys, child[child_key] == keys["_pk"], "left_anti")


def flag_known(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
               flag: str) -> DataFrame:
    """All rows of ``child`` with ``flag``: whether the parent has their key (no for NULL)."""
    keys = _parent_keys(parent, parent_key)
    return child.join(keys, child[child_key] == keys["_pk"], "left") \
                .withColumn(flag, F.col("_pk").isNotNull()).drop("_pk")


def pending_work(todo: DataFrame, done: DataFrame, key: str,
                 done_key: str | None = None) -> DataFrame:
    """Non-NULL keys of ``todo`` absent from ``done``; duplicates in ``todo`` stay."""
    return find_orphans(todo.where(F.col(key).isNotNull()), done, key, done_key)


def match_with_fallback(left: DataFrame, index: DataFrame, strict_key: str, loose_key: str,
                        index_key: str, payload: Sequence[str]) -> DataFrame:
    """Two-pass match: ``strict_key`` first, then ``loose_key`` for rows still unmatched.

    Every matching index row yields a row (fan-out is kept); unmatched rows keep one row with NULL
    payload and ``match_pass``.  A NULL or empty key matches nothing.

    Each row offers both keys to one join with the index, and the better pass among its hits wins.  The
    offers of a row meet again by its own values, so repeated rows are matched as often as they occur.
    A key that is missing is replaced by one that no index row has, another for each row, so that such
    rows do not gather in one partition.
    """
    idx = index.select(F.col(index_key).alias("_ik"), *payload)
    row = F.xxhash64(*left.columns).cast("string")

    def offer(number: int, key: str) -> Column:
        usable = F.when(F.col(key) != "", F.col(key))
        return F.struct(F.lit(number).alias("_pass"), F.coalesce(usable, F.concat(F.lit("\0"), row)).alias("_key"))

    offers = left.select("*", F.inline(F.array(offer(1, strict_key), offer(2, loose_key))))
    joined = offers.join(idx, F.col("_key") == F.col("_ik"), "left")
    best = F.min(F.when(F.col("_ik").isNotNull(), F.col("_pass"))).over(Window.partitionBy(*left.columns))
    hit = F.col("_ik").isNotNull()
    return joined.withColumn("_best", best) \
        .where(F.when(F.col("_best").isNull(), F.col("_pass") == 1).otherwise(hit & (F.col("_pass") == F.col("_best")))) \
        .withColumn("match_pass", F.when(F.col("_best") == 1, "strict").when(F.col("_best") == 2, "fallback")) \
        .drop("_pass", "_key", "_ik", "_best")


def optional_lookup(df: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """All rows of ``df`` with the other columns of the dimension row that has their ``on`` (left join).

    For references that are often NULL: rows without one are spread over the partitions by their
    values, instead of meeting in the one that NULL belongs to.
    """
    spread = F.coalesce(F.col(on).cast("string"), F.concat(F.lit("\0"), F.xxhash64(*df.columns).cast("string")))
    others = [c for c in dim.columns if c != on]
    keyed = dim.where(F.col(on).isNotNull()).select(F.col(on).cast("string").alias("_on"), *others)
    return df.withColumn("_spread", spread).join(keyed, F.col("_spread") == F.col("_on"), "left") \
             .drop("_spread", "_on")
