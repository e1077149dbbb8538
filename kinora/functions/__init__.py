"""Column expressions used by the catalogue jobs; all run JVM-side except entity decoding."""

from kinora.functions.keys import business_key, fold_latin, match_key, slugify, title_key, url_slug
from kinora.functions.lists import decode_codes, parse_quoted_list, to_json_list
from kinora.functions.text import (clean_text, collapse_whitespace, empty_to_null,
                                   flatten_newlines, is_blank, normalize_list, prefix_url,
                                   sentinels_to_null, strip, trim_truncate, url_tail)
from kinora.functions.values import (clip_score, date_midpoint, implausible_to_null,
                                     iso_year, nan_to_null, null_count, parse_iso_date,
                                     to_decimal, to_double, to_int, to_long, year_from_url,
                                     zero_to_null)

__all__ = [
    "business_key", "fold_latin", "match_key", "slugify", "title_key", "url_slug",
    "decode_codes", "parse_quoted_list", "to_json_list",
    "clean_text", "collapse_whitespace", "empty_to_null", "flatten_newlines", "is_blank",
    "normalize_list", "prefix_url", "sentinels_to_null", "strip", "trim_truncate", "url_tail",
    "clip_score", "date_midpoint", "implausible_to_null", "iso_year", "nan_to_null",
    "null_count", "parse_iso_date", "to_decimal", "to_double", "to_int", "to_long",
    "year_from_url", "zero_to_null",
]
