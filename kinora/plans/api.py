"""Catalogue API: landed pages to flat records, and the cleaned catalogue.

The API is the primary source: its cleaned records decide which films exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinora import functions as K
from kinora.operators.dedup import keep_any, keep_first
from kinora.operators.reports import dedup_report
from kinora.operators.rules import require_values
from kinora.plans import sqltext as S

POSTER_BASE = "https://img.pstr.test/p/w500"
# Expected pages of a range are generated this many at a time, one block per task at most.
PAGE_BLOCK = 10_000

RECORD_COLUMNS = ["page_id", "position", "tmdb_id", "title", "overview", "release_date",
                  "vote_average", "vote_count", "popularity", "poster_url", "genres"]


def result_elements(pages: DataFrame, *fields: str) -> DataFrame:
    """One row per element of ``results`` with its page id and 1-based position.

    Only the named fields (all, if none is named) are read from the pages.  A page whose results
    are NULL or empty adds nothing; repeated elements stay.
    """
    results = F.arrays_zip(*(F.col(f"results.{f}").alias(f) for f in fields)) if fields \
        else F.col("results")
    return pages.select("page_id", F.posexplode(results).alias("_pos", "r")) \
                .select("page_id", (F.col("_pos") + 1).cast("int").alias("position"), "r.*")


def genre_names(elements: DataFrame, codes: DataFrame, keys: Sequence[str] = ("page_id", "position"),
                scope: Sequence[str] = ()) -> DataFrame:
    """Add ``_names``: the names of each record's codes in order; a code without name stays.

    ``keys`` identify a record; codes are looked up within equal values of ``scope``."""
    keys, scope = list(keys), list(scope)
    exploded = elements.select(*keys, *scope, F.posexplode("genre_ids").alias("_gpos", "_code"))
    named = exploded.join(codes.withColumnRenamed("genre_id", "_code"), [*scope, "_code"], "left") \
        .select(*keys,
                F.struct("_gpos", F.coalesce("name", F.col("_code").cast("string")).alias("n"))
                .alias("_g"))
    lists = named.groupBy(*keys) \
        .agg(F.transform(F.array_sort(F.collect_list("_g")), lambda g: g["n"]).alias("_names"))
    return elements.join(lists, keys, "left") \
        .withColumn("_names", F.coalesce("_names", F.array().cast("array<string>")))


def flatten_api_pages(pages: DataFrame, codes: DataFrame,
                      poster_base: str = POSTER_BASE) -> DataFrame:
    """Flat API records with genre names (JSON list text) and full poster URLs."""
    elements = result_elements(pages)
    return genre_names(elements, codes).select(
        "page_id", "position", F.col("id").alias("tmdb_id"), "title", "overview",
        "release_date", "vote_average", "vote_count", "popularity",
        K.prefix_url("poster_path", poster_base).alias("poster_url"),
        K.to_json_list("_names").alias("genres"))


def business_keys(pages: DataFrame) -> DataFrame:
    """The ``slug_year`` key of every API result element."""
    el = result_elements(pages, "title", "release_date")
    return el.select("page_id", "position",
                     K.business_key("title", K.iso_year("release_date")).alias("id_tertiaire"))


def plain_records(pages: DataFrame, *fields: str) -> DataFrame:
    """Result elements under the column names of the flat records, with the named fields only."""
    return result_elements(pages, *fields).withColumnRenamed("id", "tmdb_id")


def undated_records(records: DataFrame) -> DataFrame:
    """Records whose release date is NULL or ``""`` (white space is a date, just a bad one)."""
    return records.where(F.col("release_date").isNull() | (F.col("release_date") == "")) \
                  .select("page_id", "position", "tmdb_id", "title")


def filter_catalogue(pages: DataFrame, genre_id: int = 211, date_from: str = "1900-01-01",
                     date_to: str = "2026-12-31") -> DataFrame:
    """Result elements of one genre whose ISO release date lies in an inclusive window."""
    el = result_elements(pages, "id", "title", "release_date", "genre_ids")
    d = K.parse_iso_date("release_date")
    keep = (F.array_contains("genre_ids", F.lit(genre_id))
            & (d >= F.to_date(F.lit(date_from))) & (d <= F.to_date(F.lit(date_to))))
    return el.where(F.coalesce(keep, F.lit(False))) \
             .select("page_id", "position", F.col("id").alias("tmdb_id"), "title", "release_date")


def dedup_records(records: DataFrame) -> DataFrame:
    """One record per exact (title, release_date); the survivor is arbitrary."""
    return keep_any(records, ["title", "release_date"]).select("title", "release_date", "tmdb_id")


def records_dedup_report(records: DataFrame) -> DataFrame:
    return dedup_report(records, ["title", "release_date"])


# Columns of the cleaned catalogue; all but the order columns count towards completeness.
CLEAN_COLUMNS = ["page_id", "position", "tmdb_id", "imdb_id_fetched", "id_tertiaire", "title",
                 "overview", "release_date", "vote_average", "vote_count", "popularity",
                 "poster_url", "genres"]
COMPLETENESS_COLUMNS = CLEAN_COLUMNS[2:]


def clean_api_catalogue(records: DataFrame, resolved: DataFrame) -> DataFrame:
    """Cleaned catalogue, one row per (title, release_date).

    ``records`` are the flat API records, ``resolved`` has (tmdb_id, imdb_id_fetched) with one
    row per id.  Text is flattened and stripped, titles are required, zero rating and
    popularity mean unknown, and the most complete record of each (title, date) survives,
    ties going to the earliest page and position.  Column ``null_count`` keeps the
    completeness for builders that order by it.
    """
    joined = records.join(resolved.select("tmdb_id", "imdb_id_fetched"), "tmdb_id", "left")
    text_cols = ["title", "overview", "release_date", "poster_url", "genres", "imdb_id_fetched"]
    cleaned = require_values(joined.withColumns({c: K.flatten_newlines(c) for c in text_cols}),
                             ["title"]) \
        .withColumns({"vote_average": K.zero_to_null("vote_average"),
                      "popularity": K.zero_to_null("popularity")}) \
        .withColumn("id_tertiaire", K.business_key("title", K.iso_year("release_date")))
    cleaned = cleaned.withColumn("null_count", K.null_count(*COMPLETENESS_COLUMNS)) \
                     .select(*CLEAN_COLUMNS, "null_count")
    return keep_first(cleaned, ["title", "release_date"], ["null_count", "page_id", "position"])


def api_cleaning_audit(records: DataFrame) -> DataFrame:
    """Rows or values each catalogue cleaning rule hits, each counted after the rules before it.

    Rules in order: missing_title (rows dropped for a NULL title after flattening),
    zero_vote_average and zero_popularity (values nulled), duplicate_title_date (rows removed
    by keeping the most complete record per title and date) and missing_key (kept records
    without a business key).  One pass: the rows are grouped once on the dedup key, combined
    map-side, and every count is taken from the groups.
    """
    flat = records.select(K.flatten_newlines("title").alias("title"),
                          K.flatten_newlines("release_date").alias("release_date"),
                          "vote_average", "popularity")
    groups = flat.groupBy("title", "release_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("vote_average") == 0).alias("_zva"),
        F.count_if(F.col("popularity") == 0).alias("_zpop"))
    titled = F.col("title").isNotNull()
    key = K.business_key("title", K.iso_year("release_date"))

    def total(c: str, cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0))

    agg = groups.agg(
        total("_n", ~titled).alias("missing_title"),
        total("_zva", titled).alias("zero_vote_average"),
        total("_zpop", titled).alias("zero_popularity"),
        (total("_n", titled) - F.count_if(titled)).alias("duplicate_title_date"),
        F.count_if(titled & key.isNull()).alias("missing_key"))
    rules = ["missing_title", "zero_vote_average", "zero_popularity", "duplicate_title_date",
             "missing_key"]
    stack = ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in rules)
    return agg.select(F.expr(f"stack({len(rules)}, {stack}) as (rule, hits)"))


def duplicate_business_keys(clean: DataFrame) -> DataFrame:
    """Keys carried by more than one distinct film, which the film build collapses."""
    return clean.where(F.col("id_tertiaire").isNotNull()).groupBy("id_tertiaire") \
        .agg(F.countDistinct("tmdb_id").alias("films"), F.count(F.lit(1)).alias("rows")) \
        .where(F.col("films") > 1)


def missing_pages(pages: DataFrame) -> DataFrame:
    """Expected pages (1..max total_pages of each requested range, NULL ranges compared as
    equal) that have no landed row (``absent``) or only NULL or empty results (``failed``).

    Expected pages are generated in blocks of PAGE_BLOCK spread over the tasks, so a range
    with a huge page count (the undated pages, say) is not generated by one task.
    """
    keys = ["range_start", "range_end"]
    groups = pages.groupBy(*keys).agg(F.max("total_pages").alias("_max"))
    last_block = ((F.col("_max") - 1) / PAGE_BLOCK).cast("int")
    blocks = groups.where(F.col("_max") >= 1).select(
        *keys, "_max", F.explode(F.sequence(F.lit(0), last_block)).alias("_b"))
    first = F.col("_b") * PAGE_BLOCK + 1
    last = F.least((F.col("_b") + 1) * PAGE_BLOCK, F.col("_max"))
    # A named number of partitions: adaptive execution would merge these few small rows into one task.
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    expected = blocks.repartition(tasks, *keys, "_b").select(
        *keys, F.explode(F.sequence(first, last)).alias("page"))
    landed = pages.groupBy(*keys, "page").agg(
        F.max(F.coalesce(F.size("results") > 0, F.lit(False))).alias("_ok"))
    l = landed.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("page").alias("_page"),
                      "_ok")
    cond = (F.col("range_start").eqNullSafe(F.col("_range_start"))
            & F.col("range_end").eqNullSafe(F.col("_range_end"))
            & (F.col("page") == F.col("_page")))
    joined = expected.join(l, cond, "left")
    reason = F.when(F.col("_page").isNull(), F.lit("absent")) \
              .when(~F.col("_ok"), F.lit("failed"))
    return joined.select(*keys, "page", reason.alias("reason")).where(F.col("reason").isNotNull())


# Reference SQL (DuckDB, tables as views under their names) ---------------------------------

_GENRE_MAP = "(SELECT map_from_entries(list(struct_pack(k := genre_id, v := name))) FROM genre_codes)"

API_RECORDS_SQL = f"""
WITH el AS ({S.API_ELEMENTS}), m AS (SELECT {_GENRE_MAP} AS m)
SELECT page_id, position, r.id AS tmdb_id, r.title, r.overview, r.release_date, r.vote_average,
       r.vote_count, r.popularity,
       CASE WHEN coalesce(r.poster_path, '') <> '' THEN '{POSTER_BASE}' || r.poster_path
            ELSE '' END AS poster_url,
       '[' || coalesce(array_to_string(list_transform(coalesce(r.genre_ids, []),
              lambda x: to_json(coalesce(m.m[x], CAST(x AS VARCHAR)))), ', '), '') || ']' AS genres
FROM el, m
"""

BUSINESS_KEYS_SQL = f"""
WITH el AS ({S.API_ELEMENTS})
SELECT page_id, position, {S.business_key('r.title', S.iso_year('r.release_date'))} AS id_tertiaire
FROM el
"""

UNDATED_RECORDS_SQL = f"""
WITH el AS ({S.API_ELEMENTS})
SELECT page_id, position, r.id AS tmdb_id, r.title FROM el
WHERE r.release_date IS NULL OR r.release_date = ''
"""

GENRE_WINDOW_SQL = f"""
WITH el AS ({S.API_ELEMENTS})
SELECT page_id, position, r.id AS tmdb_id, r.title, r.release_date FROM el
WHERE list_contains(r.genre_ids, 211)
  AND {S.iso_date('r.release_date')} BETWEEN DATE '1900-01-01' AND DATE '2026-12-31'
"""

RECORDS_DEDUP_REPORT_SQL = f"""
WITH el AS ({S.API_ELEMENTS}),
g AS (SELECT count(*) AS n FROM el GROUP BY r.title, r.release_date)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_before, CAST(count(*) AS BIGINT) AS rows_after,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS rows_removed FROM g
"""

_RESOLVED = """
SELECT c.tmdb_id,
       CASE WHEN f.tmdb_id IS NOT NULL THEN coalesce(nullif(f.imdb_id, ''), 'NOT_FOUND') END
         AS imdb_id_fetched
FROM (SELECT DISTINCT r.id AS tmdb_id FROM ({el}) WHERE r.id IS NOT NULL) c
LEFT JOIN (SELECT tmdb_id, arg_min_null(imdb_id, (responded_at, response_id)) AS imdb_id
           FROM id_responses WHERE status = 200 GROUP BY tmdb_id) f USING (tmdb_id)
""".format(el=S.API_ELEMENTS)

_CLEANED = f"""
SELECT page_id, position, r.id AS tmdb_id, res.imdb_id_fetched AS imdb_id_fetched_raw,
       {S.flatten('r.title')} AS title, {S.flatten('r.overview')} AS overview,
       {S.flatten('r.release_date')} AS release_date,
       {S.zero_to_null('r.vote_average')} AS vote_average, r.vote_count,
       {S.zero_to_null('r.popularity')} AS popularity,
       {S.flatten("CASE WHEN coalesce(r.poster_path, '') <> '' THEN '" + POSTER_BASE + "' || r.poster_path ELSE '' END")} AS poster_url,
       {S.flatten("'[' || coalesce(array_to_string(list_transform(coalesce(r.genre_ids, []), lambda x: to_json(coalesce(m.m[x], CAST(x AS VARCHAR)))), ', '), '') || ']'")} AS genres
FROM ({S.API_ELEMENTS}) el CROSS JOIN (SELECT {_GENRE_MAP} AS m) m
LEFT JOIN ({_RESOLVED}) res ON res.tmdb_id = el.r.id
"""

CLEAN_API_CATALOGUE_NC_SQL = f"""
WITH c AS (
  SELECT page_id, position, tmdb_id, {S.flatten('imdb_id_fetched_raw')} AS imdb_id_fetched,
         title, overview, release_date, vote_average, vote_count, popularity, poster_url, genres
  FROM ({_CLEANED}) WHERE title IS NOT NULL),
k AS (SELECT *, {S.business_key('title', S.iso_year('release_date'))} AS id_tertiaire FROM c),
n AS (SELECT *, (CAST(tmdb_id IS NULL AS INT) + CAST(imdb_id_fetched IS NULL AS INT)
        + CAST(id_tertiaire IS NULL AS INT) + CAST(title IS NULL AS INT)
        + CAST(overview IS NULL AS INT) + CAST(release_date IS NULL AS INT)
        + CAST(vote_average IS NULL AS INT) + CAST(vote_count IS NULL AS INT)
        + CAST(popularity IS NULL AS INT) + CAST(poster_url IS NULL AS INT)
        + CAST(genres IS NULL AS INT)) AS nc FROM k),
r AS (SELECT *, row_number() OVER (PARTITION BY title, release_date
        ORDER BY nc, page_id, position) AS rn FROM n)
SELECT page_id, position, tmdb_id, imdb_id_fetched, id_tertiaire, title, overview, release_date,
       vote_average, vote_count, popularity, poster_url, genres, nc
FROM r WHERE rn = 1
"""

CLEAN_API_CATALOGUE_SQL = f"""
SELECT page_id, position, tmdb_id, imdb_id_fetched, id_tertiaire, title, overview, release_date,
       vote_average, vote_count, popularity, poster_url, genres
FROM ({CLEAN_API_CATALOGUE_NC_SQL})
"""

DUPLICATE_BUSINESS_KEYS_SQL = f"""
SELECT id_tertiaire, count(DISTINCT tmdb_id) AS films, count(*) AS rows
FROM ({CLEAN_API_CATALOGUE_SQL}) WHERE id_tertiaire IS NOT NULL
GROUP BY id_tertiaire HAVING count(DISTINCT tmdb_id) > 1
"""

MISSING_PAGES_SQL = """
WITH g AS (SELECT range_start, range_end, max(total_pages) AS mx FROM api_pages
           GROUP BY range_start, range_end),
e AS (SELECT range_start, range_end, unnest(generate_series(1, mx)) AS page FROM g WHERE mx >= 1),
l AS (SELECT range_start, range_end, page, bool_or(coalesce(len(results) > 0, false)) AS ok
      FROM api_pages GROUP BY range_start, range_end, page)
SELECT e.range_start, e.range_end, CAST(e.page AS INT) AS page,
       CASE WHEN l.page IS NULL THEN 'absent' ELSE 'failed' END AS reason
FROM e LEFT JOIN l ON e.range_start IS NOT DISTINCT FROM l.range_start
  AND e.range_end IS NOT DISTINCT FROM l.range_end AND e.page = l.page
WHERE l.page IS NULL OR NOT l.ok
"""

API_CLEANING_AUDIT_SQL = f"""
WITH f AS (SELECT {S.flatten('r.title')} AS title, {S.flatten('r.release_date')} AS release_date,
                  r.vote_average, r.popularity FROM ({S.API_ELEMENTS})),
t AS (SELECT * FROM f WHERE title IS NOT NULL),
g AS (SELECT DISTINCT title, release_date FROM t)
SELECT 'missing_title' AS rule, CAST((SELECT count(*) FROM f WHERE title IS NULL) AS BIGINT) AS hits
UNION ALL SELECT 'zero_vote_average', CAST((SELECT count(*) FROM t WHERE vote_average = 0) AS BIGINT)
UNION ALL SELECT 'zero_popularity', CAST((SELECT count(*) FROM t WHERE popularity = 0) AS BIGINT)
UNION ALL SELECT 'duplicate_title_date',
                 CAST((SELECT count(*) FROM t) - (SELECT count(*) FROM g) AS BIGINT)
UNION ALL SELECT 'missing_key', CAST((SELECT count(*) FROM g
          WHERE {S.business_key('title', S.iso_year('release_date'))} IS NULL) AS BIGINT)
"""
