"""Landed source tables, read with declared schemas.

Each source lands as a Parquet table named after it inside a source folder.  Declaring the
schema keeps the plan stable (no inference job) and makes a drifting source fail loudly at
the scan instead of deep inside a job.  Only the columns a job selects are read: Parquet
column pruning and filter pushdown apply to every reader here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

API_RESULT = ("struct<id: bigint, title: string, overview: string, release_date: string, "
              "vote_average: double, vote_count: bigint, popularity: double, "
              "poster_path: string, genre_ids: array<int>>")

SCHEMAS: dict[str, str] = {
    # Landed pages of the catalogue API: one row per requested page.
    "api_pages": ("page_id bigint, range_start date, range_end date, page int, "
                  "total_pages int, total_results int, fetched_at timestamp, "
                  f"results array<{API_RESULT}>"),
    # Code lookup for the API's genre ids.
    "genre_codes": "genre_id int, name string",
    # One row per external-id lookup attempt.
    "id_responses": ("response_id bigint, tmdb_id bigint, status int, imdb_id string, "
                     "responded_at timestamp"),
    # The bulk catalogue file.
    "file_movies": ("row_index bigint, id string, title string, original_title string, "
                    "original_language string, status string, release_date string, "
                    "vote_average double, vote_count double, popularity double, budget bigint, "
                    "revenue bigint, runtime double, tagline string, adult string, "
                    "collection_id bigint, collection_name string"),
    # Movie and director tables of the operational database.
    "db_movies": ("id bigint, uid bigint, title string, original_title string, "
                  "release_date string, budget bigint, revenue bigint, popularity double, "
                  "vote_average double, vote_count bigint, overview string, tagline string, "
                  "director_id bigint"),
    "db_directors": "director_id bigint, name string",
    # Title and rating dumps of the rating site.
    "title_basics": ("tconst string, titleType string, primaryTitle string, "
                     "originalTitle string, isAdult int, startYear int, runtimeMinutes int, "
                     "genres string"),
    "title_ratings": "tconst string, averageRating double, numVotes bigint",
    # Review site: sitemap entries and the page fetch log.
    "sitemap_locs": "sitemap_file string, loc string, lastmod timestamp",
    "review_pages": "fetch_id bigint, url string, status int, fetched_at timestamp, html string",
    # Raw answers as downloaded, failures and retries included.
    "sitemap_xml": ("download_id bigint, sitemap_file string, status int, fetched_at timestamp, "
                    "body string"),
    "api_responses": ("response_id bigint, request_id bigint, crawl int, endpoint string, "
                      "date_from date, date_to date, page int, status int, fetched_at timestamp, "
                      "body string"),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Sources:
    """Lazy accessors for the landed tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)
