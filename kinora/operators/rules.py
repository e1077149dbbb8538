"""Row and column rules of the cleaners, as DataFrame -> DataFrame steps.

Each rule is a narrow transformation (no shuffle); a cleaner is a sequence of them, and
Catalyst fuses the sequence into one projection and one filter per stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _check_columns(df: DataFrame, names: Sequence[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")


def project(df: DataFrame, keep: Sequence[str] | None = None,
            rename: Mapping[str, str] | None = None,
            drop: Sequence[str] = ()) -> DataFrame:
    """Keep, rename and drop columns; an unknown column is an error (``drop`` and
    ``withColumnsRenamed`` would silently ignore it)."""
    _check_columns(df, list(keep or []) + list(rename or {}) + list(drop))
    out = df.select(*keep) if keep is not None else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out.drop(*drop) if drop else out


def reorder_columns(df: DataFrame, priority: Sequence[str]) -> DataFrame:
    """Priority columns first, the rest in their original order."""
    first = [c for c in priority if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


def require_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any mandatory column is NULL."""
    return df.dropna(how="any", subset=list(cols))


def drop_empty_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where all listed columns are NULL."""
    return df.dropna(how="all", subset=list(cols))


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Keep rows whose value is one of ``values`` (NULL is dropped)."""
    return df.where(F.col(col).isin(*values))


def filter_substrings(df: DataFrame, col: str, include: Sequence[str] = (),
                      exclude: Sequence[str] = ()) -> DataFrame:
    """Keep non-NULL values containing every ``include`` and none of ``exclude``
    (case-sensitive)."""
    cond = F.col(col).isNotNull()
    for s in include:
        cond = cond & F.col(col).contains(s)
    for s in exclude:
        cond = cond & ~F.col(col).contains(s)
    return df.where(cond)


def fill_from(df: DataFrame, col: str, fallback: Column | str) -> DataFrame:
    """Fill NULLs of ``col`` from another column or expression."""
    fb = F.col(fallback) if isinstance(fallback, str) else fallback
    return df.withColumn(col, F.coalesce(F.col(col), fb))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenation by column name that keeps duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
