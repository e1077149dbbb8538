"""One run of the catalogue pipeline over a source folder.

Intermediate tables used by several jobs (the cleaned API catalogue feeds the film build,
the genre tables, the score tables and the review matching) are built once per run and
staged in the shared checkpoint folder, so later steps read them back instead of
recomputing the plan, and a lost executor costs a re-read, not a recomputation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.plans import api, builders, db, files, ids, ratings, reviews
from kinora.session import run_concurrently, stage
from kinora.sources.tables import Sources


# The order of the cleaned catalogue: the most complete records first, then as landed.
CATALOGUE_ORDER = ("null_count", "page_id", "position")


class Run:
    """Lazily built, memoised tables of one pipeline run over ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, staged: bool = True):
        self.spark = spark
        self.src = Sources(spark, source_dir)
        self.staged = staged

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        return stage(df, name) if self.staged else df

    # API catalogue -------------------------------------------------------------------
    @cached_property
    def api_records(self) -> DataFrame:
        return api.flatten_api_pages(self.src.api_pages, self.src.genre_codes)

    @cached_property
    def resolved_ids(self) -> DataFrame:
        return ids.resolve_external_ids(self.src.api_pages, self.src.id_responses)

    @cached_property
    def clean_api(self) -> DataFrame:
        """Cleaned catalogue with its ``null_count`` order column; staged."""
        return self._stage(api.clean_api_catalogue(self.api_records, self.resolved_ids),
                           "clean_api_catalogue")

    # Bulk file and database -----------------------------------------------------------
    @cached_property
    def clean_file(self) -> DataFrame:
        return files.clean_file_catalogue(self.src.file_movies)

    @cached_property
    def db_extract(self) -> DataFrame:
        return db.extract_db_catalogue(self.src.db_movies, self.src.db_directors)

    @cached_property
    def clean_db(self) -> DataFrame:
        """Cleaned database extract, keeping the row id as extract order."""
        return db.clean_db_catalogue(self.db_extract, keep_row_id=True)

    # Rating dumps ------------------------------------------------------------------
    @cached_property
    def ratings_joined(self) -> DataFrame:
        return ratings.ratings_join(self.clean_api, self.src.title_basics,
                                    self.src.title_ratings)

    @cached_property
    def clean_ratings(self) -> DataFrame:
        return ratings.clean_ratings(self.ratings_joined)

    # Review site ------------------------------------------------------------------------
    @cached_property
    def url_index(self) -> DataFrame:
        return reviews.build_url_index(self.src.sitemap_locs)

    @cached_property
    def matches(self) -> DataFrame:
        return reviews.match_review_urls(self.clean_api, self.url_index)

    @cached_property
    def page_records(self) -> DataFrame:
        """One extracted record per URL, the one of its first fetch; staged, since the HTML
        extraction is the most expensive step of the review jobs."""
        return self._stage(reviews.first_record_per_url(
            reviews.extract_review_pages(self.src.review_pages)), "page_records")

    @cached_property
    def clean_reviews(self) -> DataFrame:
        return reviews.clean_review_records(self.page_records)

    # Built warehouse tables ------------------------------------------------------------
    @cached_property
    def films_ordered(self) -> DataFrame:
        return self._stage(builders.build_films_ordered(self.clean_api, self.clean_file,
                                                        self.clean_db), "films")

    @cached_property
    def films(self) -> DataFrame:
        return self.films_ordered.select(*builders.FILM_COLUMNS)

    @cached_property
    def collections(self) -> DataFrame:
        return builders.build_collections(self.clean_file)

    @cached_property
    def directors(self) -> DataFrame:
        return builders.build_directors(self.clean_db)

    @cached_property
    def genres(self) -> DataFrame:
        return self._stage(builders.build_genres(self.clean_api), "genres")

    @cached_property
    def film_genres(self) -> DataFrame:
        return builders.build_film_genres(self.clean_api, self.genres)

    @cached_property
    def tmdb_scores(self) -> DataFrame:
        return builders.build_tmdb_scores(self.clean_api)

    @cached_property
    def imdb_scores(self) -> DataFrame:
        return builders.build_imdb_scores(self.clean_ratings)

    @cached_property
    def tmdb_scores_to_load(self) -> DataFrame:
        """API scores with their catalogue order and the values before rounding."""
        return builders.build_tmdb_scores(self.clean_api, [
            *CATALOGUE_ORDER, F.col("vote_average").alias("raw_vote_average"),
            F.col("popularity").alias("raw_popularity")])

    @cached_property
    def imdb_scores_to_load(self) -> DataFrame:
        """Rating-site scores with their catalogue order and the rating before rounding."""
        joined = ratings.ratings_join(self.clean_api, self.src.title_basics,
                                      self.src.title_ratings, carry=CATALOGUE_ORDER)
        return builders.build_imdb_scores(ratings.clean_ratings(joined, CATALOGUE_ORDER), [
            *CATALOGUE_ORDER, F.col("averageRating").alias("raw_average_rating")])

    @cached_property
    def rt_scores(self) -> DataFrame:
        return builders.build_rt_scores(self.clean_reviews)

    @cached_property
    def rt_scores_to_load(self) -> DataFrame:
        """Review scores with their fetch order."""
        return builders.build_rt_scores(self.clean_reviews, ["fetch_id"])

    def prefetch(self, *names: str) -> None:
        """Build the named tables side by side; staged ones are written now, concurrently.

        The names must not depend on each other (films and genres both read the cleaned
        catalogue, so that one is prefetched first)."""
        run_concurrently([lambda n=n: getattr(self, n) for n in names])

    def stage_shared(self) -> None:
        """Stage the intermediates that several tables share, independent ones concurrently:
        the cleaned catalogue and the page records first, then the films and genres that
        both read the catalogue.  Each is staged once; later reads hit the staged copy."""
        self.prefetch("clean_api", "page_records")
        self.prefetch("films_ordered", "genres")

    def built_tables(self) -> dict[str, DataFrame]:
        """The eight warehouse batches by table name."""
        return {
            "collections": self.collections,
            "realisateurs": self.directors,
            "films": self.films,
            "genres": self.genres,
            "film_genres": self.film_genres,
            "score_imdb": self.imdb_scores,
            "score_rt": self.rt_scores,
            "score_tmdb": self.tmdb_scores,
        }
