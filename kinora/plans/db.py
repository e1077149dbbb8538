"""Operational database extract: movies with their director, cleaning and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora import functions as K
from kinora.operators.joins import find_orphans, lookup_join
from kinora.operators.reports import rule_hits
from kinora.plans import sqltext as S

DB_TEXT_COLUMNS = ["title", "original_title", "release_date", "overview", "tagline", "name"]
DB_ZERO_COLUMNS = ["budget", "revenue", "vote_average", "vote_count"]
CLEAN_DB_COLUMNS = ["uid", "title", "original_title", "release_date", "budget", "revenue",
                    "popularity", "vote_average", "vote_count", "overview", "tagline",
                    "director_id", "name", "id_tertiaire"]


def extract_db_catalogue(movies: DataFrame, directors: DataFrame) -> DataFrame:
    """Every movie row with its director's name (NULL when unknown)."""
    return lookup_join(movies, directors, "director_id", ["name"])


def clean_db_catalogue(extract: DataFrame, keep_row_id: bool = False) -> DataFrame:
    """``""`` to NULL (other text untouched), implausible budgets and zeros to NULL, add the key.

    ``keep_row_id`` keeps ``id``, the extract order, for builders that need it.
    """
    out = extract.withColumns({c: K.empty_to_null(c) for c in DB_TEXT_COLUMNS})
    out = out.withColumn("budget", K.implausible_to_null("budget", *BUDGET_IMPLAUSIBLE))
    out = out.withColumns({c: K.zero_to_null(c) for c in DB_ZERO_COLUMNS})
    out = out.withColumn("id_tertiaire", K.business_key("title", K.iso_year("release_date")))
    cols = (["id"] if keep_row_id else []) + CLEAN_DB_COLUMNS
    return out.select(*cols)


BUDGET_IMPLAUSIBLE = (0, 1000)


def db_cleaning_audit(extract: DataFrame) -> DataFrame:
    """Values or rows each database cleaning rule hits, each counted after the rules before
    it: implausible_budget (strictly between 0 and 1000), zero_budget, zero_revenue,
    zero_vote_average, zero_vote_count, then missing_key (rows left without a business key).
    """
    lo, hi = BUDGET_IMPLAUSIBLE
    b = F.col("budget")
    nulled = K.implausible_to_null("budget", lo, hi)
    key = K.business_key(K.empty_to_null("title"), K.iso_year(K.empty_to_null("release_date")))
    rules = [("implausible_budget", (b > lo) & (b < hi)), ("zero_budget", nulled == 0)]
    rules += [(f"zero_{c}", F.col(c) == 0) for c in DB_ZERO_COLUMNS[1:]]
    rules += [("missing_key", key.isNull())]
    return rule_hits(extract, rules)


def director_orphans(movies: DataFrame, directors: DataFrame) -> DataFrame:
    """Movies whose non-NULL director id has no director row."""
    return find_orphans(movies.where(F.col("director_id").isNotNull()), directors,
                        "director_id").select("id", "uid", "director_id")


# Reference SQL (DuckDB, tables as views under their names) ---------------------------------
EXTRACT_DB_CATALOGUE_SQL = """
SELECT m.*, d.name FROM db_movies m LEFT JOIN db_directors d USING (director_id)
"""

CLEAN_DB_CATALOGUE_SQL = f"""
WITH e AS ({EXTRACT_DB_CATALOGUE_SQL}),
t AS (SELECT uid, nullif(title, '') AS title, nullif(original_title, '') AS original_title,
             nullif(release_date, '') AS release_date,
             {S.zero_to_null(S.implausible_to_null('budget', 0, 1000))} AS budget,
             {S.zero_to_null('revenue')} AS revenue, popularity,
             {S.zero_to_null('vote_average')} AS vote_average,
             {S.zero_to_null('vote_count')} AS vote_count,
             nullif(overview, '') AS overview, nullif(tagline, '') AS tagline, director_id,
             nullif(name, '') AS name FROM e)
SELECT *, {S.business_key('title', S.iso_year('release_date'))} AS id_tertiaire FROM t
"""

DIRECTOR_ORPHANS_SQL = """
SELECT id, uid, director_id FROM db_movies m
WHERE director_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM db_directors d WHERE d.director_id = m.director_id)
"""

BUILD_DIRECTORS_SQL = f"""
WITH e AS (SELECT m.id, m.director_id, d.name FROM db_movies m
           LEFT JOIN db_directors d USING (director_id) WHERE m.director_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY director_id ORDER BY id) AS rn FROM e)
SELECT director_id, {S.trim_truncate('nullif(name, \'\')', 50)} AS name FROM r WHERE rn = 1
"""

DB_CLEANING_AUDIT_SQL = f"""
WITH e AS ({EXTRACT_DB_CATALOGUE_SQL})
SELECT 'implausible_budget' AS rule, CAST(count(*) FILTER (WHERE budget > 0 AND budget < 1000)
       AS BIGINT) AS hits FROM e
UNION ALL SELECT 'zero_budget', CAST(count(*) FILTER (WHERE budget = 0) AS BIGINT) FROM e
UNION ALL SELECT 'zero_revenue', CAST(count(*) FILTER (WHERE revenue = 0) AS BIGINT) FROM e
UNION ALL SELECT 'zero_vote_average', CAST(count(*) FILTER (WHERE vote_average = 0) AS BIGINT)
          FROM e
UNION ALL SELECT 'zero_vote_count', CAST(count(*) FILTER (WHERE vote_count = 0) AS BIGINT) FROM e
UNION ALL SELECT 'missing_key', CAST(count(*) FILTER (WHERE {S.business_key("nullif(title, '')",
          S.iso_year("nullif(release_date, '')"))} IS NULL) AS BIGINT) FROM e
"""
