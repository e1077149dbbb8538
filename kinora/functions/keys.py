"""Slugs and business keys.

The business key of a film, ``id_tertiaire``, is ``<slug of the title>_<release year>``.
It lets records from sources that share no identifier meet: review pages carry only a
title and a year.

Letters are folded with a translation table derived from the Unicode decompositions (a rule,
not a hand list), plus the letters that have none: Latin letters to ASCII, those of other
scripts to their letter without accents.  Accents written as characters of their own are
deleted, so both spellings of an accented letter agree.  Titles that still hold letters of
other scripts cannot be romanised here; their key begins with a hash of the folded title, so
that different titles don't share a key, even where a table keeps only the first characters.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinora.functions._cols import col
from kinora.functions.text import is_blank, strip

# Letters without a Unicode decomposition and their ASCII spelling.
MULTI_LETTER_FOLDS = {"ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
                      "þ": "th", "Þ": "TH", "ẞ": "SS"}
SINGLE_LETTER_FOLDS = {"ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D",
                       "ð": "d", "Ð": "D", "ı": "i", "ς": "σ"}
# Apostrophes are deleted rather than turned into a separator: straight, curly, backtick.
APOSTROPHES = "'’`"

# Code point ranges of the Latin letter blocks whose decompositions give the fold table.
_LATIN_BLOCKS = ((0x00C0, 0x0250), (0x1E00, 0x1F00))
# Greek and Cyrillic, whose accented letters decompose to the same marks.
_ACCENTED_BLOCKS = ((0x0370, 0x0530), (0x1F00, 0x2000))
_MARKS = "".join(map(chr, range(0x0300, 0x0370)))


@lru_cache(maxsize=1)
def latin_fold_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: each decomposable letter to its base; accents that
    stand alone come last and have no counterpart, which deletes them."""
    src, dst = [], []
    for lo, hi in _LATIN_BLOCKS:
        for cp in range(lo, hi):
            ch = chr(cp)
            if not ch.isalpha() or ch in MULTI_LETTER_FOLDS:
                continue
            base = "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 128)
            if len(base) == 1 and base.isalpha():
                src.append(ch)
                dst.append(base)
    for lo, hi in _ACCENTED_BLOCKS:
        for ch in map(chr, range(lo, hi)):
            base, *marks = unicodedata.normalize("NFD", ch)
            if marks and base.isalpha() and all(m in _MARKS for m in marks):
                src.append(ch)
                dst.append(SINGLE_LETTER_FOLDS.get(base, base))
    for k, v in SINGLE_LETTER_FOLDS.items():
        if k not in src:
            src.append(k)
            dst.append(v)
    return "".join(src) + _MARKS, "".join(dst)


def fold_latin(c) -> Column:
    """Fold Latin letters to ASCII: accents dropped, ligatures spelt out."""
    out = col(c)
    for k, v in MULTI_LETTER_FOLDS.items():
        out = F.replace(out, F.lit(k), F.lit(v))
    src, dst = latin_fold_table()
    return F.translate(out, src, dst)


def has_foreign_letters(folded) -> Column:
    """True when folded text still holds a letter outside a-z/A-Z."""
    return col(folded).rlike(r"[\p{L}&&[^A-Za-z]]")


def _ascii_slug(folded_lower: Column) -> Column:
    t = F.translate(folded_lower, APOSTROPHES, "")
    return F.btrim(F.regexp_replace(t, r"[^a-z0-9]+", "_"), F.lit("_"))


def slugify(c) -> Column:
    """Title slug: fold to ASCII, lower-case, delete apostrophes, replace each run of other
    characters with ``_``, trim ``_``.  Titles with non-Latin letters begin with ``u`` and the
    SHA-256 hash of their folded, lower-cased, stripped text."""
    # Lower-casing first lets letters meet whose capitals fold differently.
    folded = F.lower(fold_latin(F.lower(col(c))))
    base = _ascii_slug(folded)
    tag = F.concat(F.lit("u"), F.sha2(strip(folded), 256))
    return F.when(has_foreign_letters(folded),
                  F.concat_ws("_", tag, F.nullif(base, F.lit("")))).otherwise(base)


def title_key(c) -> Column:
    """What two spellings of one title share: their slug or, where it says too little because it is empty
    or the title holds non-Latin letters, the stripped title itself."""
    slug = slugify(c)
    exact = has_foreign_letters(F.lower(fold_latin(F.lower(col(c))))) | (slug == "")
    return F.when(exact, F.concat(F.lit("="), strip(c))).otherwise(slug)


def url_slug(c) -> Column:
    """Index-side slug of a URL tail: lower-case, non-alphanumeric runs to ``_``, trimmed."""
    return F.btrim(F.regexp_replace(F.lower(col(c)), r"[^a-z0-9]+", "_"), F.lit("_"))


def business_key(title, year) -> Column:
    """``slug_year``; NULL when the title is NULL or blank or the year is NULL or <= 0."""
    y = col(year).cast("bigint") if not isinstance(year, int) else F.lit(year)
    valid = ~is_blank(title) & y.isNotNull() & (y > 0)
    return F.when(valid, F.concat(slugify(title), F.lit("_"), y.cast("string")))


def match_key(slug, date_text) -> Column:
    """Slug, ``_`` and the first four characters of the date text; NULL propagates."""
    return F.concat(col(slug), F.lit("_"), F.substring(col(date_text), 1, 4))
