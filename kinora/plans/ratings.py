"""Rating-site dumps: the ratings join, its cleaning, preview and unknown ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora import functions as K
from kinora.operators.dedup import keep_any
from kinora.operators.joins import find_orphans
from kinora.operators.reports import rule_hits
from kinora.operators.rules import fill_from, filter_in, require_values
from kinora.plans.api import CLEAN_API_CATALOGUE_SQL
from kinora.plans.ids import NOT_FOUND

FILM_TYPES = ("movie", "tvMovie")
RATINGS_COLUMNS = ["tconst", "title", "tmdb_id", "titleType", "primaryTitle", "genres",
                   "averageRating", "numVotes"]


def resolved_films(clean: DataFrame) -> DataFrame:
    """Catalogue rows with a usable external id (neither NULL nor NOT_FOUND)."""
    return clean.where(F.col("imdb_id_fetched").isNotNull()
                       & (F.col("imdb_id_fetched") != NOT_FOUND))


def ratings_join(clean: DataFrame, basics: DataFrame, ratings: DataFrame,
                 title_types=FILM_TYPES, carry: Sequence[str] = ()) -> DataFrame:
    """Every resolved catalogue film with its title data (film types only) and rating.

    Each dump keeps one row per tconst before joining, so a repeated dump row cannot
    multiply a film; a film whose id is of another type keeps its rating with NULL basics.
    ``carry`` names catalogue columns to keep beside the result's.
    """
    films = resolved_films(clean).select(F.col("imdb_id_fetched").alias("tconst"),
                                         "title", "tmdb_id", *carry)
    b = keep_any(filter_in(basics, "titleType", title_types)
                 .select("tconst", "titleType", "primaryTitle", "genres"), ["tconst"])
    r = keep_any(ratings.select("tconst", "averageRating", "numVotes"), ["tconst"])
    return films.join(b, "tconst", "left").join(r, "tconst", "left").select(*RATINGS_COLUMNS, *carry)


def clean_ratings(joined: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flatten and strip text, require titles, fill the site title, normalise genre lists."""
    text = ["tconst", "title", "titleType", "primaryTitle", "genres"]
    out = require_values(joined.withColumns({c: K.flatten_newlines(c) for c in text}), ["title"])
    out = fill_from(out, "primaryTitle", "title")
    return out.withColumn("genres", K.normalize_list("genres")).select(*RATINGS_COLUMNS, *carry)


def ratings_cleaning_audit(joined: DataFrame) -> DataFrame:
    """Rows each rating cleaning rule hits, each counted after the rules before it:
    missing_title (rows dropped for a NULL title after flattening), primary_title_filled
    (site titles taken from the catalogue title) and genres_normalised (genre lists whose
    text changes when split, stripped and rejoined)."""
    title = K.flatten_newlines("title")
    primary = K.flatten_newlines("primaryTitle")
    genres = K.flatten_newlines("genres")
    kept = title.isNotNull()
    rules = [("missing_title", ~kept),
             ("primary_title_filled", kept & primary.isNull()),
             ("genres_normalised", kept & (K.normalize_list(genres) != genres))]
    return rule_hits(joined, rules)


def preview(df: DataFrame, order_by, n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a distributed top-k, not a global sort)."""
    return df.orderBy(*order_by).limit(n)


def resolved_id_orphans(clean: DataFrame, basics: DataFrame) -> DataFrame:
    """Resolved ids that no title of the dump carries, whatever its type."""
    return find_orphans(resolved_films(clean), basics, "imdb_id_fetched", "tconst") \
        .select("tmdb_id", "imdb_id_fetched")


# Reference SQL (DuckDB, tables as views under their names) ---------------------------------
RESOLVED_ID_ORPHANS_SQL = f"""
SELECT tmdb_id, imdb_id_fetched FROM ({CLEAN_API_CATALOGUE_SQL}) c
WHERE imdb_id_fetched IS NOT NULL AND imdb_id_fetched <> '{NOT_FOUND}'
  AND NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = c.imdb_id_fetched)
"""
