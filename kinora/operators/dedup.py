"""Deduplication and survivorship.

"Keep the first row per key" is written as an aggregation, not a window: the best row is
the minimum of a struct whose leading fields are the ordering.  Spark combines it map-side,
so a key holding a third of all rows is reduced in every input task before the shuffle,
instead of landing whole in one window task.  NULL keys compare equal, as in ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinora.functions._cols import col


def _order_exprs(order_by: Sequence) -> list[Column]:
    return [col(o).alias(f"_o{i}") for i, o in enumerate(order_by)]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence, count: str | None = None,
               sums: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the first by ``order_by`` (ascending, NULLs first).

    ``order_by`` must be a total order for the result to be deterministic.  ``count`` names a column
    to add: the number of rows that have the key.  The columns ``sums`` are added up over these rows.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in [*keys, *sums]]
    packed = F.struct(*_order_exprs(order_by), F.struct(*others).alias("_row"))
    counted = [F.sum(c).alias(c) for c in sums] + ([F.count("*").alias(count)] if count else [])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"), *counted)
    return best.select(*keys, "_best._row.*", *sums, *([count] if count else [])) \
               .select(*df.columns, *([count] if count else []))


def keep_first_non_null(df: DataFrame, key: str, order_by: Sequence) -> DataFrame:
    """Keep-first on non-NULL keys; every NULL-key row survives.

    Rows without a key are grouped by their other values instead, which spreads them over the
    partitions, and come back as often as they were there.  So one aggregation serves both kinds and
    the input is evaluated once.
    """
    itself = F.when(F.col(key).isNull(), F.struct(*[c for c in df.columns if c != key]))
    first = keep_first(df.withColumn("_itself", itself), [key, "_itself"], order_by, count="_rows")
    times = F.when(F.col(key).isNull(), F.col("_rows").cast("int")).otherwise(1)
    return first.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times))).select(*df.columns)


def keep_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary row per key (``dropDuplicates``), combined map-side."""
    return df.dropDuplicates(list(keys))


def first_seen(df: DataFrame, value: str, order_by: Sequence) -> DataFrame:
    """Distinct values of ``value`` with the smallest ``order_by`` struct at which each
    appears, in column ``_first``."""
    return df.groupBy(value).agg(F.min(F.struct(*_order_exprs(order_by))).alias("_first"))
