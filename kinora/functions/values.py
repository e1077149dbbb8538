"""Number and date expressions.  Every conversion is total: bad input gives NULL, never an
error, which matters because ANSI mode makes ``cast`` raise on dirty text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinora.functions._cols import col
from kinora.functions.text import strip

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(c) -> Column:
    """A ``yyyy-MM-dd`` text as a date; any other form, or an impossible day, gives NULL."""
    return F.when(col(c).rlike(ISO_DATE), F.try_to_date(col(c), "yyyy-MM-dd"))


def iso_year(c) -> Column:
    """Year of a strict ``yyyy-MM-dd`` text, else NULL."""
    return F.year(parse_iso_date(c))


def nan_to_null(c) -> Column:
    """NaN becomes NULL so that it cannot pass a range comparison."""
    return F.when(~F.isnan(col(c)), col(c))


def to_double(c) -> Column:
    """Number from text or number; NaN and non-numeric text give NULL."""
    return nan_to_null(strip(col(c).cast("string")).try_cast("double"))


def to_long(c) -> Column:
    """Whole number from text or number; ``7.0`` is accepted, ``7.5`` is truncated."""
    t = strip(col(c).cast("string"))
    d = nan_to_null(t.try_cast("double"))
    return F.coalesce(t.try_cast("bigint"), d.try_cast("bigint"))


def to_int(c) -> Column:
    return to_long(c).try_cast("int")


def to_decimal(c, precision: int, scale: int) -> Column:
    """Fixed-scale decimal rounded half up; a value that does not fit gives NULL."""
    return nan_to_null(col(c).cast("double")).try_cast(f"decimal({precision},{scale})")


def zero_to_null(c) -> Column:
    """Zero means unknown."""
    return F.when(col(c) != F.lit(0), col(c))


def implausible_to_null(c, lo, hi) -> Column:
    """Values strictly between ``lo`` and ``hi`` become NULL (an open interval)."""
    return F.when((col(c) > F.lit(lo)) & (col(c) < F.lit(hi)), F.lit(None)).otherwise(col(c))


def clip_score(c, lo: int = 0, hi: int = 100) -> Column:
    """Clamp to [lo, hi] and truncate to an integer; NULL stays NULL and 0 stays 0."""
    v = nan_to_null(col(c))
    return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(lo)), F.lit(hi))).cast("int")


def date_midpoint(lo, hi) -> Column:
    """The middle day of an inclusive range, rounded down."""
    return F.date_add(col(lo), F.floor(F.datediff(col(hi), col(lo)) / 2).cast("int"))


def null_count(*cols) -> Column:
    """Number of NULL cells among ``cols`` in a row."""
    total = F.lit(0)
    for c in cols:
        total = total + col(c).isNull().cast("int")
    return total


def year_from_url(c) -> Column:
    """A trailing ``_dddd`` of a URL as a year, with no range check; NULL when absent."""
    return F.nullif(F.regexp_extract(col(c), r"_(\d{4})$", 1), F.lit("")).try_cast("int")
