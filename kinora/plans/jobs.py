"""The catalogue jobs: one function of ``(spark, source_dir)`` per job, returning its result.

``source_dir`` is a folder holding the landed tables (``<name>.parquet``).  Jobs that
publish a table write it to the shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora import functions as K
from kinora.operators import ranges
from kinora.plans import (api, db, disagreements, files, gaps, ids, quotes, ratings, repairs, responses,
                          reviews, sitemaps, warehouse, withdrawals)
from kinora.plans import sqltext as S
from kinora.plans.api import CLEAN_COLUMNS
from kinora.plans.context import Run
from kinora.session import stage, staging_path


# API catalogue ------------------------------------------------------------------------
def api_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed API pages as flat film records, written as a table."""
    r = Run(spark, source_dir)
    return stage(r.api_records, "api_records")


def business_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slug_year business key of every API record."""
    return api.business_keys(Run(spark, source_dir).src.api_pages)


def undated_api_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """API records without a release date, for a separate undated extraction pass."""
    return api.undated_records(api.plain_records(
        Run(spark, source_dir).src.api_pages, "id", "title", "release_date"))


def filter_api_catalogue(spark: SparkSession, source_dir: str, genre_id: int = 211,
                         date_from: str = "1900-01-01", date_to: str = "2026-12-31") -> DataFrame:
    """API records of one genre within an inclusive release-date window."""
    return api.filter_catalogue(Run(spark, source_dir).src.api_pages, genre_id, date_from,
                                date_to)


def dedup_api_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One API record per exact (title, release_date)."""
    return api.dedup_records(api.plain_records(
        Run(spark, source_dir).src.api_pages, "id", "title", "release_date"))


def api_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after deduplicating API records on (title, release_date)."""
    return api.records_dedup_report(api.plain_records(
        Run(spark, source_dir).src.api_pages, "title", "release_date"))


def clean_api_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned API catalogue, staged as a table."""
    return Run(spark, source_dir).clean_api.select(*CLEAN_COLUMNS)


def api_cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows or values each catalogue cleaning rule hits, at its point in the sequence."""
    return api.api_cleaning_audit(api.plain_records(
        Run(spark, source_dir).src.api_pages, "title", "release_date", "vote_average", "popularity"))


def duplicate_business_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys shared by different catalogue films."""
    return api.duplicate_business_keys(Run(spark, source_dir).clean_api)


def land_api_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw API responses as flat film records, written as a table; the requests without a good
    response are written beside it, to be asked again."""
    raw = Run(spark, source_dir).src.api_responses
    stage(responses.failed_requests(raw), "failed_api_requests")
    return stage(responses.land_responses(raw), "landed_api_responses")


def genre_code_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every genre code with its latest name, and how many films use it."""
    return responses.genre_code_lookup(Run(spark, source_dir).src.api_responses)


def film_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each film's catalogue record over the crawls."""
    return responses.film_history(responses.land_responses(Run(spark, source_dir).src.api_responses))


def withdrawn_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films gone from the latest crawl: withdrawn, or unclear because a request for them failed."""
    return withdrawals.withdrawn_films(Run(spark, source_dir).src.api_responses)


# External ids ---------------------------------------------------------------------------
def resolve_external_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each catalogue film's external id from the lookup log."""
    return Run(spark, source_dir).resolved_ids.drop("last_status")


def retry_id_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue films whose external id must be looked up again."""
    return ids.retry_id_lookups(Run(spark, source_dir).resolved_ids)


def recover_external_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """External ids found by title and year where the lookup found none.  The catalogue with these ids,
    which the ratings join reads, is written as a table."""
    r = Run(spark, source_dir)
    recovered = stage(gaps.recover_external_ids(r.clean_api, r.resolved_ids, r.src.title_basics),
                      "recovered_ids")
    stage(gaps.with_recovered_ids(r.clean_api, recovered), "catalogue_with_recovered_ids")
    return recovered


def resolution_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup successes per batch of 100 responses and cumulatively."""
    return ids.resolution_progress(Run(spark, source_dir).src.id_responses)


# Bulk file --------------------------------------------------------------------------------
def clean_file_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned bulk catalogue file."""
    return Run(spark, source_dir).clean_file


def file_vote_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk-file rows with a rating but no vote count, and the reverse."""
    return files.vote_mismatches(Run(spark, source_dir).src.file_movies)


def file_cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values each bulk-file cleaning rule changed."""
    return files.cleaning_audit(Run(spark, source_dir).src.file_movies)


def dedup_file_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """One bulk-file row per exact (title, release_date)."""
    return files.dedup_file(Run(spark, source_dir).src.file_movies)


def file_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after deduplicating the bulk file."""
    return files.file_dedup_report(Run(spark, source_dir).src.file_movies)


# Database -----------------------------------------------------------------------------------
def extract_db_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The database's movies with their director's name."""
    return Run(spark, source_dir).db_extract


def clean_db_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned database extract."""
    return Run(spark, source_dir).clean_db.drop("id")


def db_cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values or rows each database cleaning rule hits, at its point in the sequence."""
    return db.db_cleaning_audit(Run(spark, source_dir).db_extract)


def director_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Database movies whose director id has no director row."""
    s = Run(spark, source_dir).src
    return db.director_orphans(s.db_movies, s.db_directors)


# Rating dumps -------------------------------------------------------------------------
def ratings_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolved catalogue films with rating-site title data and ratings, written as Parquet."""
    return stage(Run(spark, source_dir).ratings_joined, "ratings_join")


def clean_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned rating records."""
    return Run(spark, source_dir).clean_ratings


def ratings_cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each rating cleaning rule hits, at its point in the sequence."""
    return ratings.ratings_cleaning_audit(Run(spark, source_dir).ratings_joined)


def preview_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten rows of the ratings join by (tmdb_id, tconst)."""
    joined = Run(spark, source_dir).ratings_joined
    return ratings.preview(joined, ["tmdb_id", "tconst", "title"]) \
        .select("tconst", "title", "tmdb_id", "averageRating", "numVotes")


def resolved_id_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolved external ids unknown to the title dump."""
    r = Run(spark, source_dir)
    return ratings.resolved_id_orphans(r.clean_api, r.src.title_basics)


# Review site ---------------------------------------------------------------------------
def build_url_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review-site film URL index, written as a table."""
    return stage(Run(spark, source_dir).url_index, "url_index")


def sitemap_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """URL entries of the downloaded sitemap files.  The film URL index made of them and the list of
    unreadable files are written as tables."""
    parsed = stage(sitemaps.latest_sitemaps(Run(spark, source_dir).src.sitemap_xml), "parsed_sitemaps")
    entries = stage(sitemaps.sitemap_entries(parsed), "sitemap_entries")
    stage(reviews.build_url_index(entries), "sitemap_url_index")
    stage(sitemaps.unreadable_sitemaps(parsed), "unreadable_sitemaps")
    return entries


def stale_review_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review pages to fetch again: never fetched well, or changed since."""
    s = Run(spark, source_dir).src
    return reviews.stale_review_pages(s.sitemap_locs, s.review_pages)


def match_review_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue films matched to review URLs, written for the page crawler."""
    r = Run(spark, source_dir)
    return stage(reviews.match_columns(r.matches), "review_matches")


def review_match_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many catalogue films found a review URL, by pass."""
    r = Run(spark, source_dir)
    return reviews.match_stats(r.clean_api, r.matches)


def index_slug_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index slugs shared by several review URLs."""
    return reviews.index_slug_fanout(Run(spark, source_dir).url_index)


def pending_page_fetches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched review URLs not fetched yet."""
    r = Run(spark, source_dir)
    return reviews.pending_page_fetches(r.matches, r.src.review_pages)


def extract_review_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title, year, scores and consensus of every fetched review page."""
    return reviews.extract_review_pages(Run(spark, source_dir).src.review_pages)


def latest_page_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fetched review URL's fetch count and latest fetch."""
    return reviews.latest_page_fetch(Run(spark, source_dir).src.review_pages)


def clean_review_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned review records."""
    return Run(spark, source_dir).clean_reviews


def review_cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each review cleaning rule removed or changed."""
    return reviews.review_cleaning_audit(Run(spark, source_dir).page_records)


def review_key_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """URL matches whose page describes another film."""
    r = Run(spark, source_dir)
    r.prefetch("clean_api", "page_records")
    return reviews.review_key_mismatches(r.matches, r.clean_reviews)


# Builders ---------------------------------------------------------------------------------
def build_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """The consolidated film table, written as Parquet."""
    return Run(spark, source_dir).films


def build_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """The collection dimension."""
    return Run(spark, source_dir).collections


def build_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The director dimension."""
    return Run(spark, source_dir).directors


def build_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """The genre dimension numbered by first appearance."""
    return Run(spark, source_dir).genres


def build_film_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """The film-to-genre bridge."""
    return Run(spark, source_dir).film_genres


def build_tmdb_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """API score rows."""
    return Run(spark, source_dir).tmdb_scores


def build_imdb_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating-site score rows."""
    return Run(spark, source_dir).imdb_scores


def build_rt_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review-site score rows."""
    return Run(spark, source_dir).rt_scores


def orphan_imdb_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating-site scores whose external id matches no built film."""
    from kinora.operators.joins import find_orphans
    r = Run(spark, source_dir)
    return find_orphans(r.imdb_scores, r.films, "tconst", "imdb_id").select("tconst", "title")


def orphan_rt_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores whose business key matches no built film."""
    from kinora.operators.joins import find_orphans
    r = Run(spark, source_dir)
    r.prefetch("clean_api", "page_records")
    return find_orphans(r.rt_scores, r.films, "id_tertiaire").select("id_tertiaire",
                                                                      "url_rotten")



def source_disagreements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films for which the sources state different titles, dates, budgets or revenues."""
    r = Run(spark, source_dir)
    return disagreements.source_disagreements(r.clean_api, r.clean_file, r.clean_db)


def fill_film_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that built films lack and the other sources agree on.  The film table with these values is
    written beside them."""
    r = Run(spark, source_dir)
    filled = stage(gaps.fill_film_gaps(r.films, r.clean_file, r.clean_db, r.src.title_basics), "film_gaps")
    stage(gaps.with_gaps_filled(r.films, filled), "films_with_gaps_filled")
    return filled


def film_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critics' reviews quoted on the review pages, with the film that each page describes."""
    r = Run(spark, source_dir)
    return quotes.film_reviews(stage(quotes.quoted_reviews(r.src.review_pages), "quoted_reviews"), r.films)


# Warehouse -----------------------------------------------------------------------------------
def check_warehouse_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constraint violations of every built batch before loading."""
    return warehouse.check_warehouse_constraints(Run(spark, source_dir))


def _loaded(spark: SparkSession, source_dir: str):
    run = Run(spark, source_dir)
    wh = warehouse.fresh_warehouse(spark)
    report = warehouse.load_warehouse(run, wh)
    return run, wh, report


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the eight built tables into an empty warehouse; one report row per table."""
    return _loaded(spark, source_dir)[2]


def load_warehouse_with_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the eight built tables, bad rows set aside; one report row per table."""
    return repairs.load_warehouse_with_repairs(Run(spark, source_dir), warehouse.fresh_warehouse(spark))


def sequel_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each film of a collection did against the one before it, over the repaired warehouse."""
    wh = warehouse.fresh_warehouse(spark)
    repairs.load_warehouse_with_repairs(Run(spark, source_dir), wh)
    return repairs.sequel_report(wh)


def genre_score_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each audience scores each genre, decade by decade, over the repaired warehouse."""
    wh = warehouse.fresh_warehouse(spark)
    repairs.load_warehouse_with_repairs(Run(spark, source_dir), wh)
    return repairs.genre_score_report(wh)


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the warehouse tables after loading."""
    return warehouse.table_counts(_loaded(spark, source_dir)[1])


def film_entity_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loaded film with its director, collection, genres and scores."""
    view = warehouse.film_entity_view(_loaded(spark, source_dir)[1])
    return view.select(*warehouse.ENTITY_COLUMNS)


def film_source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded films by which score sources reached them."""
    return warehouse.film_source_coverage(
        warehouse.film_entity_view(_loaded(spark, source_dir)[1]))


def propagate_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deletes of nameless directors and pre-1930 films through the reference rules."""
    return warehouse.propagate_deletes(_loaded(spark, source_dir)[1])


def incremental_film_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """A later film batch inserted into a film table holding the even ids."""
    return warehouse.incremental_film_load(Run(spark, source_dir))


def insert_genre_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre pairs added only for films that have none yet."""
    return warehouse.insert_genre_pairs(Run(spark, source_dir))


def score_surrogate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """New score rows numbered above the stored ones."""
    return warehouse.score_surrogate_ids(Run(spark, source_dir))


def export_films_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The film table exported as CSV (and Parquet) and read back; the export folder is a
    fresh one of this run, overwritten as a whole."""
    films = Run(spark, source_dir).films
    base = staging_path(spark, "films_export")
    return warehouse.export_films_csv(films, f"{base}/csv", f"{base}/parquet", mode="overwrite")


# Date ranges -----------------------------------------------------------------------------------
def _dated_items(spark: SparkSession, source_dir: str) -> DataFrame:
    el = api.result_elements(Run(spark, source_dir).src.api_pages, "id", "release_date")
    return el.select("page_id", "position", F.col("id").alias("tmdb_id"), "release_date",
                     K.parse_iso_date("release_date").alias("_date")) \
             .where(F.col("_date").isNotNull())


SPAN = ("1900-01-01", "2026-12-31")

# Reference SQL of the range jobs: the bisection as a recursive query over the day histogram.
DATE_RANGES_SQL = f"""
WITH RECURSIVE h AS (
  SELECT {S.iso_date('r.release_date')} AS d, count(*) AS c FROM ({S.API_ELEMENTS})
  WHERE {S.iso_date('r.release_date')} IS NOT NULL GROUP BY 1),
t(lo, hi) AS (
  SELECT DATE '{SPAN[0]}', DATE '{SPAN[1]}'
  UNION ALL
  SELECT unnest([t.lo, CAST(t.lo + CAST((t.hi - t.lo) // 2 AS INT) + 1 AS DATE)]),
         unnest([CAST(t.lo + CAST((t.hi - t.lo) // 2 AS INT) AS DATE), t.hi])
  FROM t WHERE t.lo < t.hi
    AND (SELECT coalesce(sum(c), 0) FROM h WHERE h.d BETWEEN t.lo AND t.hi) > 20 * 490),
n AS (SELECT lo, hi, (SELECT coalesce(sum(c), 0) FROM h WHERE h.d BETWEEN t.lo AND t.hi) AS items
      FROM t)
SELECT lo AS range_start, hi AS range_end, CAST(items AS BIGINT) AS items,
       CAST(ceil(items / 20) AS BIGINT) AS pages, ceil(items / 20) > 490 AS oversized
FROM n WHERE NOT (items > 20 * 490 AND lo < hi)
"""

RANGE_TOTALS_SQL = f"""
SELECT range_start, range_end, items,
       CAST(sum(items) OVER (ORDER BY range_start) AS BIGINT) AS running_total
FROM ({DATE_RANGES_SQL})
"""


PAGINATE_CATALOGUE_SQL = f"""
WITH leaves AS ({DATE_RANGES_SQL}),
items AS (SELECT page_id, position, r.id AS tmdb_id, r.release_date,
                 {S.iso_date('r.release_date')} AS d
          FROM ({S.API_ELEMENTS}) WHERE {S.iso_date('r.release_date')} IS NOT NULL),
ranked AS (
  SELECT i.page_id, i.position, i.tmdb_id, l.range_start, l.items AS leaf_items,
         row_number() OVER (PARTITION BY l.range_start
                            ORDER BY i.release_date, i.tmdb_id NULLS FIRST, i.page_id,
                                     i.position) AS rn
  FROM items i JOIN leaves l ON i.d BETWEEN l.range_start AND l.range_end)
SELECT page_id, position, tmdb_id, range_start, CAST((rn - 1) // 20 + 1 AS INT) AS page,
       CAST(ceil(leaf_items / 20) AS INT) AS total_pages
FROM ranked
"""


def split_date_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Release-date ranges whose catalogue pages stay under the page limit."""
    return ranges.split_ranges(_dated_items(spark, source_dir), "_date", *SPAN)


def range_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue records per split date range with a running total."""
    return ranges.with_totals(stage(split_date_ranges(spark, source_dir), "date_ranges"))


def paginate_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dated catalogue record's page within its split date range."""
    items = _dated_items(spark, source_dir)
    leaves = stage(ranges.split_ranges(items, "_date", *SPAN), "date_ranges")
    paged = ranges.paginate(items, "_date", leaves,
                            ["release_date", "tmdb_id", "page_id", "position"])
    return paged.select("page_id", "position", "tmdb_id", "range_start", "page", "total_pages")


def missing_api_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed API pages that failed or are absent, to be requested again."""
    return api.missing_pages(Run(spark, source_dir).src.api_pages)


__all__ = [n for n, v in list(globals().items())
           if callable(v) and getattr(v, "__module__", "") == __name__ and not n.startswith("_")]
