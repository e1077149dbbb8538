"""Text column expressions.

Python's ``str.strip``/``split`` treat every Unicode white-space character (and the ASCII
separators \\x1c-\\x1f) as blank, while Spark's ``trim`` only removes spaces.  The
patterns below use Java's Unicode classes so that stripping behaves like Python's.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinora.functions._cols import col

# Unicode white space plus the ASCII information separators, as Python counts them.
WS_CLASS = r"[\s\x1c-\x1f]"
_STRIP = r"(?U)^" + WS_CLASS + r"+|" + WS_CLASS + r"+$"
_WS_RUN = r"(?U)" + WS_CLASS + r"+"


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip``)."""
    return F.regexp_replace(col(c), _STRIP, "")


def is_blank(c) -> Column:
    """True when the text is NULL, empty or only white space."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def empty_to_null(c) -> Column:
    """``""`` becomes NULL; other text is unchanged."""
    return F.nullif(col(c), F.lit(""))


def flatten_newlines(c) -> Column:
    """Each CR/LF run becomes one space, then the text is stripped; ``""`` becomes NULL."""
    return empty_to_null(strip(F.regexp_replace(col(c), r"[\r\n]+", " ")))


def collapse_whitespace(c) -> Column:
    """Every white-space run becomes one space, then the text is stripped."""
    return strip(F.regexp_replace(col(c), _WS_RUN, " "))


def clean_text(c) -> Column:
    """Page text on one line: emphasis tags go, the closing one leaving a space, and every run of
    white space becomes one space; NULL gives ``""``."""
    text = F.regexp_replace(F.coalesce(col(c), F.lit("")), "<em>", "")
    return collapse_whitespace(F.regexp_replace(text, "</em>", " "))


def trim_truncate(c, n: int) -> Column:
    """Strip, then keep the first ``n`` characters (code points); NULL stays NULL."""
    return F.substring(strip(c), 1, n)


def normalize_list(c) -> Column:
    """Comma list: split, strip each item, drop empty items, join with ``", "``.

    Order and repeats are kept; a list of only empty items gives ``""``; NULL stays NULL.
    """
    items = F.transform(F.split(col(c), ","), lambda x: strip(x))
    return F.array_join(F.filter(items, lambda x: x != F.lit("")), ", ")


def url_tail(c, marker: str = "/m/") -> Column:
    """The text after the last occurrence of ``marker``."""
    return F.substring_index(col(c), marker, -1)


def prefix_url(c, base: str) -> Column:
    """``base`` followed by the path; ``""`` when the path is NULL or empty."""
    return F.when(F.coalesce(col(c), F.lit("")) != F.lit(""),
                  F.concat(F.lit(base), col(c))).otherwise(F.lit(""))


def sentinels_to_null(c, tokens=("NOT_FOUND", "", "N/A")) -> Column:
    """Whole-cell sentinel tokens become NULL."""
    return F.when(~col(c).isin(*tokens), col(c))
