"""Field extraction from raw review-page HTML, as column expressions.

Every field is extracted independently, so a malformed score blob does not blank the title
or the consensus.  All work is JVM-side regex and JSON parsing except for the consensus, whose
nested tags and entities are read in an Arrow-batched UDF.
"""

from __future__ import annotations

import html as _html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from kinora.functions._cols import col
from kinora.functions.text import clean_text, collapse_whitespace

SCORECARD_SCHEMA = ("array<struct<criticsScore: struct<score: string>, "
                    "audienceScore: struct<score: string>>>")
YEAR_MIN, YEAR_MAX = 1890, 2030


def scorecard_json(html, marker: str = "mediaScorecard") -> Column:
    """Text of the first ``<script data-json="<marker>">`` element."""
    return F.regexp_extract(
        col(html), r'(?s)<script[^>]*data-json="' + marker + r'"[^>]*>(.*?)</script>', 1)


def scorecard_scores(html) -> tuple[Column, Column]:
    """(critics, audience) scores as text; ``""`` when absent, null or the JSON is invalid.

    Invalid JSON yields no partial values: both scores come from one parse.  The text is read as the
    only element of an array, so that anything behind it makes it invalid too.
    """
    listed = F.from_json(F.concat(F.lit("["), scorecard_json(html), F.lit("]")), SCORECARD_SCHEMA,
                         {"allowSingleQuotes": "false"})
    parsed = F.when(F.size(listed) == 1, listed[0])
    critics = F.coalesce(parsed["criticsScore"]["score"], F.lit(""))
    audience = F.coalesce(parsed["audienceScore"]["score"], F.lit(""))
    return critics, audience


_PART = re.compile(r"<(/?)(div|p)(?=[\s/>])[^>]*>", re.I)
_TAG = re.compile(r"<[^>]*>")


def _first_paragraph(section: str) -> str:
    """Text of the first paragraph of a section that begins behind its opening ``<div>`` tag.

    The paragraph may lie in a nested ``<div>``; one that isn't closed ends with the section.
    """
    depth, start = 1, None
    for part in _PART.finditer(section):
        closing, name = part[1], part[2].lower()
        if name == "div":
            depth += -1 if closing else 1
        elif not closing and start is None:
            start = part.end()
        if start is not None and closing and name == "p" or not depth:
            return "" if start is None else _html.unescape(_TAG.sub("", section[start:part.start()]))
    return "" if start is None else _html.unescape(_TAG.sub("", section[start:]))


@pandas_udf(StringType())
def first_paragraph(sections: pd.Series) -> pd.Series:
    return sections.map(_first_paragraph, na_action="ignore")


_COMMENT = r"(?s)<!--.*?-->"
# What may stand in a tag before an attribute: its other attributes, whose quoted values are skipped whole.
_ATTRIBUTES = r"""(?=[\s/])(?:[^'">]*(?:"[^"]*"|'[^']*'))*?[^'">]*"""


def section_text(html, container_id: str = "critics-consensus") -> Column:
    """First paragraph of ``<div id=container_id>``: tags removed, entities decoded, white space
    collapsed.  Only the page from that tag to the next ``</p>`` leaves the JVM.

    The id must be the tag's own attribute: neither another one that ends in ``id``, nor text within
    a value or a comment.
    """
    tag = r"(?i:<div" + _ATTRIBUTES + r"[\s/]id\s*=\s*)(?:\"" + container_id + "\"|'" + container_id + r"')" \
        + _ATTRIBUTES.replace(r"(?=[\s/])", r"(?=[\s/>])") + ">"
    section = F.regexp_extract(F.regexp_replace(col(html), _COMMENT, ""),
                               "(?s)" + tag + "(.*?(?:</p>|$))", 1)
    return clean_text(first_paragraph(F.when(section != "", section)))


def tag_text(html, tag: str = "rt-text", slot: str = "title") -> Column:
    """First ``<tag slot="...">`` content on one line, entities kept, then page-text cleaned."""
    raw = F.regexp_extract(
        col(html), r'(?d)<' + tag + r'[^>]*slot="' + slot + r'"[^>]*>(.*?)</' + tag + '>', 1)
    return clean_text(raw)


def first_year(html, tag: str = "rt-text", slot: str = "metadata-prop",
               lo: int = YEAR_MIN, hi: int = YEAR_MAX) -> Column:
    """From each ``<tag slot=...>`` in order, inner tags removed, take its first four-digit
    run; the first one within [lo, hi] wins; ``""`` if none."""
    props = F.regexp_extract_all(
        col(html), F.lit(r'(?s)<' + tag + r'[^>]*slot="' + slot + r'"[^>]*>(.*?)</' + tag + '>'), 1)
    years = F.transform(props, lambda p: F.regexp_extract(
        F.regexp_replace(p, r"(?U)\s*<[^>]*>\s*", ""), r"(\d{4})", 1))
    ok = F.filter(years, lambda y: (y != F.lit("")) & y.cast("int").between(lo, hi))
    return F.coalesce(F.try_element_at(ok, F.lit(1)), F.lit(""))


def page_fields(html, status) -> dict[str, Column]:
    """All five page fields; every field is ``""`` unless status is 200 and html is present."""
    ok = (col(status) == F.lit(200)) & col(html).isNotNull()
    critics, audience = scorecard_scores(html)
    fields = {
        "title": tag_text(html),
        "year": first_year(html),
        "rt_tomatometer": critics,
        "rt_audience_score": audience,
        "rt_critics_consensus": section_text(html),
    }
    return {k: F.when(ok, v).otherwise(F.lit("")) for k, v in fields.items()}


__all__ = ["page_fields", "scorecard_scores", "section_text", "tag_text", "first_year",
           "collapse_whitespace"]
