"""List-valued column expressions: quoted-list parsing, code decoding and JSON list text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinora.functions._cols import col


def parse_quoted_list(c) -> Column:
    """All double-quoted items of a list text; if there are none, all single-quoted ones.

    Unquoted text such as ``[A, B]`` gives an empty list; NULL stays NULL.
    """
    double = F.regexp_extract_all(col(c), F.lit(r'"([^"]*)"'), 1)
    single = F.regexp_extract_all(col(c), F.lit(r"'([^']*)'"), 1)
    return F.when(F.size(double) > 0, double).otherwise(single)


def decode_codes(codes, lookup: Column) -> Column:
    """Array of codes to array of names through a map column; an unknown code becomes its
    decimal text; a NULL array becomes empty."""
    arr = F.coalesce(col(codes), F.array().cast("array<int>"))
    return F.transform(arr, lambda x: F.coalesce(F.try_element_at(lookup, x), x.cast("string")))


def to_json_list(items) -> Column:
    """JSON array text with ``", "`` between items and non-ASCII left unescaped.

    Each item is encoded as a JSON string by Spark's own encoder (``to_json`` of a one-item
    array with its brackets removed), so escaping follows the JSON rules exactly.
    """
    enc = F.transform(col(items), lambda x: F.regexp_extract(F.to_json(F.array(x)), r"(?s)^\[(.*)\]$", 1))
    return F.concat(F.lit("["), F.array_join(enc, ", "), F.lit("]"))
