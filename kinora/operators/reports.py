"""Audit reports: dedup counts, rule hits, match statistics and table counts.

Each report is one aggregation pass (``count_if`` per rule) followed by an ``unpivot``;
no report runs one job per rule or collects keys to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows before, distinct keys after (NULL equal to NULL), and rows removed."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").cast("bigint").alias("rows_before"),
                      F.count(F.lit(1)).cast("bigint").alias("rows_after")) \
        .select(F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
                "rows_after",
                (F.coalesce("rows_before", F.lit(0)) - F.col("rows_after")).cast("bigint")
                .alias("rows_removed"))


def rule_hits(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per rule with the number of rows its condition hits, in one pass."""
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint").alias(f"_r{i}")
                   for i, (_, cond) in enumerate(rules)])
    stack = ", ".join(f"'{name}', _r{i}" for i, (name, _) in enumerate(rules))
    return agg.select(F.expr(f"stack({len(rules)}, {stack}) as (rule, hits)"))
