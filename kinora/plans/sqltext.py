"""DuckDB SQL expression text mirroring the column functions, for reference SQL of the jobs.

Each helper takes SQL expression text and returns SQL expression text.  The reference SQL
of a job states its result independently of the Spark plan, so tests can compare the two.
"""

from __future__ import annotations

from kinora.functions.keys import MULTI_LETTER_FOLDS, SINGLE_LETTER_FOLDS

# Python's white space: \t \n \v \f \r, \x1c-\x1f, space, and the Unicode spaces.
WS = (r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
      r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


# White space as Java's Unicode \s counts it (without the ASCII information separators).
WS_UNICODE = (r"[\t\n\x{0b}\x{0c}\r\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
              r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _newlines(x: str) -> str:
    return f"regexp_replace({x}, '[\\r\\n]+', ' ', 'g')"


def flatten(x: str) -> str:
    return f"nullif({strip(_newlines(x))}, '')"


def clean_text(x: str) -> str:
    """Page text on one line, without emphasis tags; the closing one leaves a space."""
    text = f"replace(replace(coalesce({x}, ''), '<em>', ''), '</em>', ' ')"
    return strip(f"regexp_replace({text}, '{WS}+', ' ', 'g')")


def empty_to_null(x: str) -> str:
    return f"nullif({x}, '')"


def trim_truncate(x: str, n: int) -> str:
    return f"substr({strip(x)}, 1, {n})"


def fold(x: str) -> str:
    out = x
    for k, v in {**MULTI_LETTER_FOLDS, **SINGLE_LETTER_FOLDS}.items():
        out = f"replace({out}, {q(k)}, {q(v)})"
    return f"strip_accents({out})"


def slug(x: str) -> str:
    f = f"lower({fold(f'lower({x})')})"
    no_apos = f"replace(replace(replace({f}, '''', ''), '’', ''), '`', '')"
    base = f"trim(regexp_replace({no_apos}, '[^a-z0-9]+', '_', 'g'), '_')"
    foreign = f"regexp_matches(regexp_replace({f}, '[A-Za-z]', '', 'g'), '\\p{{L}}')"
    tag = f"'u' || sha256({strip(f)})"
    return f"(CASE WHEN {foreign} THEN concat_ws('_', {tag}, nullif({base}, '')) ELSE {base} END)"


def url_slug(x: str) -> str:
    return f"trim(regexp_replace(lower({x}), '[^a-z0-9]+', '_', 'g'), '_')"


def iso_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def iso_year(x: str) -> str:
    return f"year({iso_date(x)})"


def business_key(title: str, year: str) -> str:
    return (f"(CASE WHEN {title} IS NOT NULL AND {strip(title)} <> '' AND {year} IS NOT NULL "
            f"AND {year} > 0 THEN {slug(title)} || '_' || CAST(CAST({year} AS BIGINT) AS VARCHAR) END)")


def zero_to_null(x: str) -> str:
    return f"(CASE WHEN {x} <> 0 THEN {x} END)"


def implausible_to_null(x: str, lo: int, hi: int) -> str:
    return f"(CASE WHEN {x} > {lo} AND {x} < {hi} THEN NULL ELSE {x} END)"


def to_decimal(x: str, p: int, s: int) -> str:
    """Half-up rounding of the shortest decimal text of a double, as Spark does."""
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL({p},{s}))"


# Result elements of the API pages with their 1-based position.
API_ELEMENTS = ("SELECT page_id, unnest(generate_series(1, len(results)))::INT AS position, "
                "unnest(results) AS r FROM api_pages")
