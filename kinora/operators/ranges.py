"""Date-range bisection: split a release-date span into ranges whose pages stay under a
page limit, place records in their range and paginate them.

The only pass over the big table is one ``groupBy(day)``.  Everything after works on the
day histogram, whose size is bounded by the span (at most one row per day), never by the
data.  Each day's path down the bisection tree is computed by a fold over the tree levels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora.operators.sequence import number_rows, running_total


def _levels(n_days: int) -> int:
    depth = 0
    while (1 << depth) < n_days:
        depth += 1
    return depth


def split_ranges(days: DataFrame, date_col: str, span_start: str, span_end: str,
                 page_size: int = 20, max_pages: int = 490) -> DataFrame:
    """Leaves of the bisection of [span_start, span_end] over ``days`` (one row per item,
    its date in ``date_col``; items outside the span are ignored).

    A range with more than ``max_pages`` pages and more than one day splits into
    [lo, mid] and [mid + 1, hi] with mid = lo + (hi - lo) div 2.  A single day over the
    limit is a leaf flagged ``oversized``.  Empty leaves are kept.
    """
    start = dt.date.fromisoformat(span_start)
    end = dt.date.fromisoformat(span_end)
    n = (end - start).days + 1
    limit = page_size * max_pages
    d0 = F.to_date(F.lit(span_start))
    hist = days.select(F.datediff(F.col(date_col), d0).alias("x")) \
        .where((F.col("x") >= 0) & (F.col("x") < n)) \
        .groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    # Every tree node containing a day, (level, lo, hi) as day offsets: a fold over the tree
    # levels walks down the bisection from the root, one step per level.
    def node(level, lo, hi):
        return F.struct(level.alias("level"), lo.alias("lo"), hi.alias("hi"))

    root_node = node(F.lit(0), F.lit(0), F.lit(n - 1))

    def step(acc, level):
        lo, hi = acc["lo"], acc["hi"]
        mid = lo + F.floor((hi - lo) / 2).cast("int")
        left = F.col("x") <= mid
        nlo = F.when(left, lo).otherwise(mid + 1)
        nhi = F.when(left, mid).otherwise(hi)
        return F.struct(nlo.alias("lo"), nhi.alias("hi"),
                        F.concat(acc["path"], F.array(node(level, nlo, nhi))).alias("path"))

    walk = F.aggregate(F.sequence(F.lit(1), F.lit(max(_levels(n), 1))),
                       F.struct(F.lit(0).alias("lo"), F.lit(n - 1).alias("hi"),
                                F.array(root_node).alias("path")), step)
    counts = hist.select(F.explode(walk["path"]).alias("node"), "c") \
        .groupBy("node.level", "node.lo", "node.hi").agg(F.sum("c").alias("items"))
    splits = counts.where((F.col("items") > limit) & (F.col("lo") < F.col("hi")))
    mid = F.col("lo") + F.floor((F.col("hi") - F.col("lo")) / 2).cast("int")
    children = splits.select((F.col("level") + 1).alias("level"), F.col("lo"), mid.alias("hi")) \
        .unionByName(splits.select((F.col("level") + 1).alias("level"),
                                   (mid + 1).alias("lo"), F.col("hi")))
    root = days.sparkSession.range(1).select(
        F.lit(0).alias("level"), F.lit(0).alias("lo"), F.lit(n - 1).alias("hi"))
    candidates = children.unionByName(root)
    cand = candidates.join(counts, ["level", "lo", "hi"], "left") \
        .withColumn("items", F.coalesce("items", F.lit(0)).cast("bigint"))
    is_split = (F.col("items") > limit) & (F.col("lo") < F.col("hi"))
    leaves = cand.where(~is_split)
    pages = F.ceil(F.col("items") / F.lit(page_size)).cast("bigint")
    return leaves.select(F.date_add(d0, F.col("lo").cast("int")).alias("range_start"),
                         F.date_add(d0, F.col("hi").cast("int")).alias("range_end"),
                         "items", pages.alias("pages"),
                         (pages > max_pages).alias("oversized"))


def with_totals(leaves: DataFrame) -> DataFrame:
    """Leaves with the running total of items by range start."""
    return running_total(leaves.select("range_start", "range_end", "items"), ["range_start"],
                         "items", "running_total")


def leaf_of_day(leaves: DataFrame) -> DataFrame:
    """One row per day of the span with the start of its leaf (bounded by the span length)."""
    return leaves.select("range_start",
                         F.explode(F.sequence("range_start", "range_end")).alias("_day"))


def paginate(items: DataFrame, date_col: str, leaves: DataFrame, order_by: list,
             page_size: int = 20) -> DataFrame:
    """Place items in their leaf and number them within it; page and leaf page total.

    Ranks come from one distributed global numbering in (leaf, order) order, shifted by
    the number of items in earlier leaves, so an oversized leaf is never one task.
    """
    days = F.broadcast(leaf_of_day(leaves))
    placed = items.join(days, F.col(date_col) == F.col("_day")).drop("_day")
    totals = with_totals(leaves).select(
        "range_start", (F.col("running_total") - F.col("items")).alias("_before"),
        F.col("items").alias("_leaf_items"))
    ranked = number_rows(placed, ["range_start", *order_by], "_g")
    out = ranked.join(F.broadcast(totals), "range_start")
    rn = F.col("_g") - F.col("_before")
    return out.withColumn("page", (F.floor((rn - 1) / page_size) + 1).cast("int")) \
              .withColumn("total_pages", F.ceil(F.col("_leaf_items") / page_size).cast("int")) \
              .drop("_g", "_before", "_leaf_items")
