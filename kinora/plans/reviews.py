"""Review site: URL index, two-pass matching, page extraction and review-record cleaning.

The matched catalogue id is not carried to the pages: a score re-attaches to a film
through the business key rebuilt from the page's own title and year.  That second match
keeps a wrong fallback match (a remake, say) from giving its score to the wrong film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora import functions as K
from kinora.functions.html import page_fields
from kinora.operators.dedup import keep_first
from kinora.operators.joins import match_with_fallback, pending_work
from kinora.operators.rules import drop_empty_rows, filter_substrings
from kinora.plans import sqltext as S
from kinora.plans.api import CLEAN_API_CATALOGUE_SQL

FILM_PATH = "/m/"
EXCLUDED_PATHS = ("/pictures", "/reviews")
PAGE_FIELDS = ["title", "year", "rt_tomatometer", "rt_audience_score", "rt_critics_consensus"]


def build_url_index(locs: DataFrame) -> DataFrame:
    """Film-page URLs of the sitemap, one row per distinct URL, with the tail after ``/m/``."""
    films = filter_substrings(locs, "loc", include=[FILM_PATH], exclude=EXCLUDED_PATHS)
    return films.select(F.col("loc").alias("url_rotten")).distinct() \
               .select("url_rotten", K.url_tail("url_rotten", FILM_PATH).alias("titre_extrait"))


def stale_review_pages(locs: DataFrame, pages: DataFrame) -> DataFrame:
    """Indexed URLs to fetch again: ``failed`` if no fetch brought a page, else ``changed`` if the
    sitemap names a later change than the last good fetch.  URLs never fetched are not listed.

    Both tables are reduced to one row per URL before they meet, combined map-side.
    """
    good = (F.col("status") == 200) & F.col("html").isNotNull()
    fetched = pages.groupBy(F.col("url").alias("url_rotten")).agg(
        F.max(F.when(good, F.col("fetched_at"))).alias("last_good_fetch"))
    listed = locs.groupBy(F.col("loc").alias("url_rotten")).agg(
        F.max("lastmod").alias("last_modified"))
    reason = F.when(F.col("last_good_fetch").isNull(), F.lit("failed")) \
              .when(F.col("last_modified") > F.col("last_good_fetch"), F.lit("changed"))
    return build_url_index(locs).select("url_rotten").join(fetched, "url_rotten") \
        .join(listed, "url_rotten") \
        .select("url_rotten", reason.alias("reason"), "last_good_fetch", "last_modified") \
        .where(F.col("reason").isNotNull())


def matchable_index(index: DataFrame) -> DataFrame:
    """Index rows usable for matching (no ``/`` left in the tail) with their slug."""
    return index.where(~F.col("titre_extrait").contains("/")) \
                .withColumn("index_slug", K.url_slug("titre_extrait"))


def match_review_urls(clean: DataFrame, index: DataFrame) -> DataFrame:
    """Catalogue films matched to review URLs: by ``slug_year`` first, then by slug alone for
    films with no strict match.  Fan-out is kept; unmatched films keep one NULL row.

    The catalogue key ``id_tertiaire`` rides along for later consistency checks.
    """
    films = clean.select("tmdb_id", "title", "release_date", "id_tertiaire", "page_id",
                         "position") \
        .withColumn("_slug", K.slugify("title")) \
        .withColumn("_strict", K.match_key("_slug", "release_date")) \
        .withColumn("_strict", F.when(F.col("_slug") != "", F.col("_strict")))
    idx = matchable_index(index).select("index_slug", "url_rotten")
    matched = match_with_fallback(films, idx, "_strict", "_slug", "index_slug", ["url_rotten"])
    return matched.drop("_slug", "_strict")


def match_columns(matched: DataFrame) -> DataFrame:
    return matched.select("tmdb_id", "title", "release_date", "url_rotten", "match_pass")


def match_stats(clean: DataFrame, matched: DataFrame) -> DataFrame:
    """Films in, rows matched by pass, rows unmatched and percent matched (can exceed 100)."""
    total = clean.agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    m = matched.agg(
        F.count_if(F.col("url_rotten").isNotNull()).cast("bigint").alias("matched"),
        F.count_if(F.col("match_pass") == "strict").cast("bigint").alias("strict"),
        F.count_if(F.col("match_pass") == "fallback").cast("bigint").alias("fallback"),
        F.count_if(F.col("url_rotten").isNull()).cast("bigint").alias("unmatched"))
    both = total.unionByName(m, allowMissingColumns=True)
    merged = both.agg(*[F.max(c).alias(c) for c in
                        ["total", "matched", "strict", "fallback", "unmatched"]])
    pct = F.round(F.try_divide(F.col("matched") * F.lit(100.0), F.col("total")), 1)
    return merged.select("total", "matched", "strict", "fallback", "unmatched",
                         F.when(F.col("total") > 0, pct).alias("pct_matched"))


def index_slug_fanout(index: DataFrame) -> DataFrame:
    """Non-empty index slugs held by more than one URL."""
    return matchable_index(index).where(F.col("index_slug") != "") \
        .groupBy("index_slug").agg(F.countDistinct("url_rotten").alias("urls")) \
        .where(F.col("urls") > 1)


def extract_review_pages(pages: DataFrame) -> DataFrame:
    """Title, year, two scores and the consensus of every fetched page; ``""`` when missing.

    A narrow projection: no shuffle, one pass over the HTML.
    """
    fields = page_fields("html", "status")
    return pages.select("fetch_id", F.col("url").alias("url_rotten"), "status",
                        *[fields[f].alias(f) for f in PAGE_FIELDS])


def latest_page_fetch(pages: DataFrame) -> DataFrame:
    """Per URL: fetch count, successful fetches and the latest fetch (ties to higher id)."""
    g = pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.coalesce(F.col("status") == 200, F.lit(False))).cast("bigint")
        .alias("ok_fetches"),
        F.max(F.struct("fetched_at", "fetch_id", "status")).alias("_last"))
    return g.select("url", "fetches", "ok_fetches",
                    F.col("_last.fetch_id").alias("last_fetch_id"),
                    F.col("_last.status").alias("last_status"),
                    F.col("_last.fetched_at").alias("last_fetched_at"))


def pending_page_fetches(matched: DataFrame, pages: DataFrame) -> DataFrame:
    """Matched URLs never fetched (a failed fetch counts as done); repeats stay."""
    return pending_work(matched, pages.select("url"), "url_rotten", "url") \
        .select("tmdb_id", "title", "url_rotten")


def first_record_per_url(extracted: DataFrame) -> DataFrame:
    """One record per URL: the one of its lowest fetch id."""
    return keep_first(extracted, ["url_rotten"], ["fetch_id"])


def _typed_records(records: DataFrame) -> DataFrame:
    typed = records.withColumns({f: K.empty_to_null(f) for f in PAGE_FIELDS})
    return typed.withColumns({
        "year": K.to_int("year"),
        "rt_tomatometer": K.to_double("rt_tomatometer"),
        "rt_audience_score": K.to_double("rt_audience_score")})


def _surviving_reviews(records: DataFrame) -> DataFrame:
    """Typed records, the first of each URL and then of each (title, year), with the recovered year and key.

    ``_rows`` and ``_urls`` are how many records and URLs one stands for.  ``_empty`` marks records with
    neither title nor year, which never replace others.
    """
    typed = _typed_records(records).select("fetch_id", "url_rotten", *PAGE_FIELDS) \
        .withColumn("_empty", F.col("title").isNull() & F.col("year").isNull())
    by_url = keep_first(typed, ["url_rotten", "_empty"], ["fetch_id"], count="_rows")
    kept = keep_first(by_url, ["title", "year", "_empty"], ["fetch_id"], count="_urls", sums=["_rows"])
    url_year = K.year_from_url("url_rotten")
    return kept.withColumn("_year_from_url", F.col("year").isNull() & url_year.isNotNull()) \
        .withColumn("year", F.coalesce("year", url_year)) \
        .withColumn("id_tertiaire", K.business_key("title", "year"))


CLEAN_REVIEW_COLUMNS = ["fetch_id", "url_rotten", "title", "year", "rt_tomatometer",
                        "rt_audience_score", "rt_critics_consensus", "id_tertiaire"]


def clean_review_records(records: DataFrame) -> DataFrame:
    """Drop empty records, keep the first per URL then per (title, year), only then recover
    missing years from the URL, and add the business key."""
    return _surviving_reviews(records).where(~F.col("_empty")).select(*CLEAN_REVIEW_COLUMNS)


def review_cleaning_audit(records: DataFrame) -> DataFrame:
    """Rows each cleaning rule removed or changed, at its point in the sequence; one pass over the records."""
    kept = ~F.col("_empty")
    counts = _surviving_reviews(records).agg(
        F.sum(F.when(~kept, F.col("_rows"))).alias("empty_rows"),
        F.sum(F.when(kept, F.col("_rows") - F.col("_urls"))).alias("duplicate_url"),
        F.sum(F.when(kept, F.col("_urls") - 1)).alias("duplicate_title_year"),
        F.count_if(kept & F.col("_year_from_url")).alias("year_from_url"),
        F.count_if(kept & F.col("id_tertiaire").isNull()).alias("missing_key"))
    return counts.unpivot([], counts.columns, "rule", "hits").withColumn("hits", F.coalesce("hits", F.lit(0)))


def review_key_mismatches(matched: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """URL matches whose page describes another film than the matched catalogue film."""
    pairs = matched.where(F.col("url_rotten").isNotNull()).select(
        "tmdb_id", "url_rotten", "match_pass", F.col("id_tertiaire").alias("film_key"))
    pages = clean_reviews.select("url_rotten", F.col("id_tertiaire").alias("page_key"))
    joined = pairs.join(pages, "url_rotten")
    differ = ~F.coalesce(F.col("film_key") == F.col("page_key"), F.lit(False))
    return joined.where(differ).select("tmdb_id", "url_rotten", "match_pass", "film_key",
                                       "page_key")


# Reference SQL (DuckDB, tables as views under their names) ---------------------------------
BUILD_URL_INDEX_SQL = """
SELECT DISTINCT loc AS url_rotten, regexp_extract(loc, '.*/m/(.*)$', 1) AS titre_extrait
FROM sitemap_locs
WHERE loc IS NOT NULL AND contains(loc, '/m/') AND NOT contains(loc, '/pictures')
  AND NOT contains(loc, '/reviews')
"""

INDEX_SLUG_FANOUT_SQL = f"""
WITH i AS ({BUILD_URL_INDEX_SQL})
SELECT {S.url_slug('titre_extrait')} AS index_slug, count(DISTINCT url_rotten) AS urls
FROM i WHERE NOT contains(titre_extrait, '/') AND {S.url_slug('titre_extrait')} <> ''
GROUP BY 1 HAVING count(DISTINCT url_rotten) > 1
"""

LATEST_PAGE_FETCH_SQL = """
SELECT url, count(*) AS fetches, count(*) FILTER (WHERE status = 200) AS ok_fetches,
       arg_max(fetch_id, (fetched_at, fetch_id)) AS last_fetch_id,
       arg_max_null(status, (fetched_at, fetch_id)) AS last_status,
       max(fetched_at) AS last_fetched_at
FROM review_pages GROUP BY url
"""

_MATCH_INDEX = f"""
SELECT url_rotten, {S.url_slug('titre_extrait')} AS index_slug
FROM ({BUILD_URL_INDEX_SQL}) WHERE NOT contains(titre_extrait, '/')
"""


def _match_sql(clean_sql: str, film_key: bool = False) -> str:
    key = ", id_tertiaire" if film_key else ""
    return f"""
WITH f AS (SELECT tmdb_id, title, release_date, page_id, position{key}, {S.slug('title')} AS slug
           FROM ({clean_sql})),
i AS ({_MATCH_INDEX}),
s AS (SELECT f.*, i.url_rotten FROM f JOIN i
        ON i.index_slug = f.slug || '_' || substr(f.release_date, 1, 4)
      WHERE f.slug <> '' AND f.release_date IS NOT NULL),
n AS (SELECT * FROM f WHERE NOT EXISTS
        (SELECT 1 FROM s WHERE s.page_id = f.page_id AND s.position = f.position)),
fb AS (SELECT n.*, i.url_rotten FROM n JOIN i ON i.index_slug = n.slug WHERE n.slug <> ''),
z AS (SELECT * FROM n WHERE NOT EXISTS
        (SELECT 1 FROM fb WHERE fb.page_id = n.page_id AND fb.position = n.position))
SELECT tmdb_id, title, release_date{key}, url_rotten, 'strict' AS match_pass FROM s
UNION ALL SELECT tmdb_id, title, release_date{key}, url_rotten, 'fallback' FROM fb
UNION ALL SELECT tmdb_id, title, release_date{key}, NULL, NULL FROM z
"""

MATCH_REVIEW_URLS_SQL = _match_sql(CLEAN_API_CATALOGUE_SQL)

REVIEW_MATCH_STATS_SQL = f"""
WITH m AS ({MATCH_REVIEW_URLS_SQL}), t AS (SELECT count(*) AS total FROM ({CLEAN_API_CATALOGUE_SQL}))
SELECT CAST(t.total AS BIGINT) AS total,
       CAST(count(m.url_rotten) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE m.match_pass = 'strict') AS BIGINT) AS strict,
       CAST(count(*) FILTER (WHERE m.match_pass = 'fallback') AS BIGINT) AS fallback,
       CAST(count(*) FILTER (WHERE m.url_rotten IS NULL) AS BIGINT) AS unmatched,
       CASE WHEN t.total > 0 THEN round(100.0 * count(m.url_rotten) / t.total, 1) END
         AS pct_matched
FROM m, t GROUP BY t.total
"""

PENDING_PAGE_FETCHES_SQL = f"""
SELECT tmdb_id, title, url_rotten FROM ({MATCH_REVIEW_URLS_SQL}) m
WHERE url_rotten IS NOT NULL AND NOT EXISTS (SELECT 1 FROM review_pages p WHERE p.url = m.url_rotten)
"""

# Page title and year as the page extraction defines them (the consensus is not needed).
_PAGE_OK = "status = 200 AND html IS NOT NULL"
_PAGE_TITLE = S.clean_text(
    """regexp_extract(html, '<rt-text[^>]*slot="title"[^>]*>(.*?)</rt-text>', 1)""")
_PAGE_YEAR = (
    """coalesce(list_filter(list_transform(regexp_extract_all(html, """
    """'(?s)<rt-text[^>]*slot="metadata-prop"[^>]*>(.*?)</rt-text>', 1), """
    f"""lambda p: regexp_extract(regexp_replace(p, '{S.WS_UNICODE}*<[^>]*>{S.WS_UNICODE}*', '', 'g'), """
    """'([0-9]{4})', 1)), lambda y: TRY_CAST(y AS INTEGER) BETWEEN 1890 AND 2030)[1], '')""")
_URL_YEAR = "TRY_CAST(nullif(regexp_extract(url_rotten, '_([0-9]{4})$', 1), '') AS INTEGER)"

# Every stage of the review cleaning, as a WITH list ending in ``keyed``.
_REVIEW_STAGES = f"""
WITH p AS (SELECT fetch_id, url AS url_rotten,
                  CASE WHEN {_PAGE_OK} THEN {_PAGE_TITLE} ELSE '' END AS title,
                  CASE WHEN {_PAGE_OK} THEN {_PAGE_YEAR} ELSE '' END AS year
           FROM review_pages),
first AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY url_rotten ORDER BY fetch_id) = 1),
typed AS (SELECT fetch_id, url_rotten, nullif(title, '') AS title,
                 TRY_CAST(nullif(year, '') AS INTEGER) AS year FROM first),
non_empty AS (SELECT * FROM typed WHERE title IS NOT NULL OR year IS NOT NULL),
by_url AS (SELECT * FROM non_empty
           QUALIFY row_number() OVER (PARTITION BY url_rotten ORDER BY fetch_id) = 1),
by_title_year AS (SELECT * FROM by_url
                  QUALIFY row_number() OVER (PARTITION BY title, year ORDER BY fetch_id) = 1),
filled AS (SELECT fetch_id, url_rotten, title, year IS NULL AND {_URL_YEAR} IS NOT NULL AS from_url,
                  coalesce(year, {_URL_YEAR}) AS year FROM by_title_year),
keyed AS (SELECT *, {S.business_key('title', 'year')} AS id_tertiaire FROM filled)
"""

REVIEW_CLEANING_AUDIT_SQL = f"""{_REVIEW_STAGES}
SELECT 'empty_rows' AS rule,
       CAST((SELECT count(*) FROM typed) - (SELECT count(*) FROM non_empty) AS BIGINT) AS hits
UNION ALL SELECT 'duplicate_url',
       CAST((SELECT count(*) FROM non_empty) - (SELECT count(*) FROM by_url) AS BIGINT)
UNION ALL SELECT 'duplicate_title_year',
       CAST((SELECT count(*) FROM by_url) - (SELECT count(*) FROM by_title_year) AS BIGINT)
UNION ALL SELECT 'year_from_url', CAST((SELECT count(*) FROM keyed WHERE from_url) AS BIGINT)
UNION ALL SELECT 'missing_key',
       CAST((SELECT count(*) FROM keyed WHERE id_tertiaire IS NULL) AS BIGINT)
"""

REVIEW_KEY_MISMATCHES_SQL = f"""{_REVIEW_STAGES},
m AS ({_match_sql(CLEAN_API_CATALOGUE_SQL, film_key=True)})
SELECT m.tmdb_id, m.url_rotten, m.match_pass, m.id_tertiaire AS film_key,
       k.id_tertiaire AS page_key
FROM m JOIN keyed k USING (url_rotten)
WHERE m.id_tertiaire IS NULL OR k.id_tertiaire IS NULL OR m.id_tertiaire <> k.id_tertiaire
"""
