"""Bulk catalogue file: cleaning, vote cross-check, audit and dedup.

The file is a supplement: it never decides which films exist, so cleaning drops no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora import functions as K
from kinora.operators.dedup import keep_any
from kinora.operators.reports import dedup_report, rule_hits
from kinora.operators.rules import project
from kinora.plans import sqltext as S

FILE_TEXT_COLUMNS = ["id", "title", "original_title", "original_language", "status",
                     "release_date", "tagline", "adult", "collection_name"]
FILE_ZERO_COLUMNS = ["budget", "revenue", "vote_average", "vote_count", "runtime"]
BUDGET_IMPLAUSIBLE = (0, 1000)
CLEAN_FILE_COLUMNS = ["row_index", "id", "title", "original_title", "original_language",
                      "status", "release_date", "vote_average", "vote_count", "popularity",
                      "budget", "revenue", "runtime", "tagline", "collection_id",
                      "collection_name", "id_tertiaire"]


def null_zero_values(df: DataFrame) -> DataFrame:
    """Implausible budgets (0 < b < 1000), then zeros in the zero-means-unknown columns."""
    lo, hi = BUDGET_IMPLAUSIBLE
    out = df.withColumn("budget", K.implausible_to_null("budget", lo, hi))
    return out.withColumns({c: K.zero_to_null(c) for c in FILE_ZERO_COLUMNS})


def clean_file_catalogue(raw: DataFrame) -> DataFrame:
    """Flatten and strip text, drop ``adult``, null implausible and zero values, add the key."""
    text = raw.withColumns({c: K.flatten_newlines(c) for c in FILE_TEXT_COLUMNS})
    out = project(null_zero_values(text), drop=["adult"])
    out = out.withColumn("id_tertiaire", K.business_key("title", K.iso_year("release_date")))
    return out.select(*CLEAN_FILE_COLUMNS)


def _mismatch_rules(df: DataFrame):
    va, vc = F.col("vote_average"), F.col("vote_count")
    return [("rating_without_count", va.isNotNull() & vc.isNull()),
            ("count_without_rating", va.isNull() & vc.isNotNull())]


def vote_mismatches(raw: DataFrame) -> DataFrame:
    """Rows with a rating but no vote count and the reverse, after zero-nulling; counted only."""
    z = raw.select(K.zero_to_null("vote_average").alias("vote_average"),
                   K.zero_to_null("vote_count").alias("vote_count"))
    rules = _mismatch_rules(z)
    return z.agg(*[F.count_if(c).cast("bigint").alias(n) for n, c in rules])


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Values or rows each cleaning rule hits, each counted after the rules before it."""
    lo, hi = BUDGET_IMPLAUSIBLE
    staged = raw.withColumn("_b0", F.col("budget")) \
        .withColumn("budget", K.implausible_to_null("budget", lo, hi))
    for c in FILE_ZERO_COLUMNS:
        staged = staged.withColumn(f"_{c}_before_zero", F.col(c)) \
                       .withColumn(c, K.zero_to_null(c))
    staged = staged.withColumn(
        "_key", K.business_key(K.flatten_newlines("title"),
                               K.iso_year(K.flatten_newlines("release_date"))))
    rules = [("implausible_budget", (F.col("_b0") > lo) & (F.col("_b0") < hi))]
    rules += [(f"zero_{c}", F.col(f"_{c}_before_zero") == 0) for c in FILE_ZERO_COLUMNS]
    rules += _mismatch_rules(staged)
    rules += [("missing_key", F.col("_key").isNull())]
    return rule_hits(staged, rules)


def dedup_file(raw: DataFrame) -> DataFrame:
    """One row per exact (title, release_date); the survivor is arbitrary."""
    return keep_any(raw, ["title", "release_date"]).select("title", "release_date", "row_index")


def file_dedup_report(raw: DataFrame) -> DataFrame:
    return dedup_report(raw, ["title", "release_date"])


# Reference SQL (DuckDB, tables as views under their names) ---------------------------------
_FILE_CLEAN_TEXT = {c: S.flatten(c) for c in FILE_TEXT_COLUMNS}
_FILE_BUDGET = S.implausible_to_null("budget", *BUDGET_IMPLAUSIBLE)

CLEAN_FILE_CATALOGUE_SQL = f"""
WITH t AS (
  SELECT row_index, {', '.join(f'{v} AS {k}' for k, v in _FILE_CLEAN_TEXT.items() if k != 'adult')},
         {S.zero_to_null('vote_average')} AS vote_average,
         {S.zero_to_null('vote_count')} AS vote_count, popularity,
         {S.zero_to_null(_FILE_BUDGET)} AS budget, {S.zero_to_null('revenue')} AS revenue,
         {S.zero_to_null('runtime')} AS runtime, collection_id
  FROM file_movies)
SELECT row_index, id, title, original_title, original_language, status, release_date,
       vote_average, vote_count, popularity, budget, revenue, runtime, tagline, collection_id,
       collection_name, {S.business_key('title', S.iso_year('release_date'))} AS id_tertiaire
FROM t
"""

VOTE_MISMATCHES_SQL = """
SELECT CAST(count(*) FILTER (WHERE nullif(vote_average, 0) IS NOT NULL
                              AND nullif(vote_count, 0) IS NULL) AS BIGINT) AS rating_without_count,
       CAST(count(*) FILTER (WHERE nullif(vote_average, 0) IS NULL
                              AND nullif(vote_count, 0) IS NOT NULL) AS BIGINT) AS count_without_rating
FROM file_movies
"""

FILE_CLEANING_AUDIT_SQL = f"""
WITH c AS ({CLEAN_FILE_CATALOGUE_SQL}),
h AS (SELECT
  count(*) FILTER (WHERE f.budget > 0 AND f.budget < 1000) AS implausible_budget,
  count(*) FILTER (WHERE f.budget = 0) AS zero_budget,
  count(*) FILTER (WHERE f.revenue = 0) AS zero_revenue,
  count(*) FILTER (WHERE f.vote_average = 0) AS zero_vote_average,
  count(*) FILTER (WHERE f.vote_count = 0) AS zero_vote_count,
  count(*) FILTER (WHERE f.runtime = 0) AS zero_runtime,
  count(*) FILTER (WHERE c.vote_average IS NOT NULL AND c.vote_count IS NULL) AS rating_without_count,
  count(*) FILTER (WHERE c.vote_average IS NULL AND c.vote_count IS NOT NULL) AS count_without_rating,
  count(*) FILTER (WHERE c.id_tertiaire IS NULL) AS missing_key
  FROM file_movies f JOIN c USING (row_index))
SELECT rule, CAST(hits AS BIGINT) AS hits FROM h
UNPIVOT (hits FOR rule IN (implausible_budget, zero_budget, zero_revenue, zero_vote_average,
                           zero_vote_count, zero_runtime, rating_without_count,
                           count_without_rating, missing_key))
"""

FILE_DEDUP_REPORT_SQL = """
WITH g AS (SELECT count(*) AS n FROM file_movies GROUP BY title, release_date)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_before, CAST(count(*) AS BIGINT) AS rows_after,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS rows_removed FROM g
"""
