"""Warehouse builders: the consolidated film record, dimensions, the genre bridge and the
three score tables.  Widths in parentheses below are "strip, then the first n characters"."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora import functions as K
from kinora.operators.dedup import first_seen, keep_first, keep_first_non_null
from kinora.operators.rules import drop_empty_rows, require_values
from kinora.operators.sequence import number_rows
from kinora.plans import sqltext as S
from kinora.plans.api import CLEAN_API_CATALOGUE_NC_SQL
from kinora.plans.files import CLEAN_FILE_CATALOGUE_SQL

FILM_COLUMNS = ["tmdb_id", "director_id", "id_collection", "imdb_id", "id_tertiaire", "title",
                "original_title", "original_language", "release_date", "status", "runtime",
                "overview", "tagline", "poster_path", "budget", "revenue"]
FILM_TEXT_COLUMNS = ["imdb_id", "id_tertiaire", "title", "original_title", "original_language",
                     "status", "overview", "tagline", "poster_path"]
# Build order of film rows: catalogue completeness, page, position, file row.
FILM_ORDER = ["_nc", "_page", "_pos", "_row"]


def whole_number(c) -> F.Column:
    """An integer from text such as ``" 550 "`` or ``"550.0"``; NULL when not a whole number."""
    t = K.strip(F.col(c) if isinstance(c, str) else c)
    d = K.nan_to_null(t.try_cast("double"))
    return F.coalesce(t.try_cast("bigint"),
                      F.when(d == F.floor(d), d.try_cast("bigint")))


def build_films_ordered(clean_api: DataFrame, clean_file: DataFrame,
                        clean_db: DataFrame) -> DataFrame:
    """The consolidated film record plus its build-order columns ``_nc, _page, _pos, _row``.

    The API decides which films exist; each column comes from exactly one source, with no
    coalescing across sources.  Every bulk-file row of a film yields a film row.  Rows
    sharing a business key collapse to the first in build order; NULL-key rows all stay.
    """
    api = clean_api.where(F.col("tmdb_id").isNotNull()).select(
        "tmdb_id",
        K.trim_truncate("imdb_id_fetched", 10).alias("imdb_id"),
        K.trim_truncate("id_tertiaire", 255).alias("id_tertiaire"),
        K.trim_truncate("title", 200).alias("title"),
        K.parse_iso_date("release_date").alias("release_date"),
        "overview",
        K.trim_truncate("poster_url", 65).alias("poster_path"),
        F.col("null_count").alias("_nc"), F.col("page_id").alias("_page"),
        F.col("position").alias("_pos"))
    file = clean_file.select(
        whole_number("id").alias("_fid"),
        F.col("collection_id").alias("id_collection"),
        K.trim_truncate("original_title", 200).alias("original_title"),
        K.trim_truncate("original_language", 2).alias("original_language"),
        K.trim_truncate("status", 15).alias("status"),
        F.col("runtime").try_cast("smallint").alias("runtime"),
        K.trim_truncate("tagline", 260).alias("tagline"),
        "budget", "revenue", F.col("row_index").alias("_row")) \
        .where(F.col("_fid").isNotNull())
    db = keep_first(clean_db.select("id", "uid", "director_id"), ["uid"], ["id"]) \
        .select(F.col("uid").alias("_uid"), "director_id")
    films = api.join(file, api["tmdb_id"] == file["_fid"], "left") \
               .join(db, F.col("tmdb_id") == F.col("_uid"), "left")
    films = films.withColumns({c: K.sentinels_to_null(c) for c in FILM_TEXT_COLUMNS}) \
                 .where(F.col("title").isNotNull())
    films = films.select(*FILM_COLUMNS, *FILM_ORDER)
    return keep_first_non_null(films, "id_tertiaire", FILM_ORDER)


def build_films(clean_api: DataFrame, clean_file: DataFrame, clean_db: DataFrame) -> DataFrame:
    return build_films_ordered(clean_api, clean_file, clean_db).select(*FILM_COLUMNS)


def build_collections(clean_file: DataFrame) -> DataFrame:
    """First row per collection id by file row; name (60)."""
    rows = clean_file.where(F.col("collection_id").isNotNull()) \
        .select("collection_id", "collection_name", "row_index")
    return keep_first(rows, ["collection_id"], ["row_index"]).select(
        F.col("collection_id").alias("tmdb_collection_id"),
        K.trim_truncate("collection_name", 60).alias("collection_name"))


def build_directors(clean_db: DataFrame) -> DataFrame:
    """Directors referenced by some movie: first row per director id in extract order;
    name (50)."""
    rows = clean_db.where(F.col("director_id").isNotNull()).select("director_id", "name", "id")
    return keep_first(rows, ["director_id"], ["id"]).select(
        "director_id", K.trim_truncate("name", 50).alias("name"))


def genre_items(clean_api: DataFrame) -> DataFrame:
    """One row per parsed genre name of each catalogue row, with its reading order."""
    items = clean_api.select(
        "tmdb_id", "null_count", "page_id", "position",
        F.posexplode(K.parse_quoted_list("genres")).alias("item_pos", "_item"))
    return items.withColumn("genre_name", F.substring(K.strip("_item"), 1, 50)) \
                .where(F.col("genre_name") != "").drop("_item")


def build_genres(clean_api: DataFrame) -> DataFrame:
    """Distinct genre names numbered 1..n by first appearance in the catalogue's reading
    order (fewest NULLs, page, position, then left to right in each list)."""
    seen = first_seen(genre_items(clean_api), "genre_name",
                      ["null_count", "page_id", "position", "item_pos"])
    numbered = number_rows(seen, ["_first"], "id_genre")
    return numbered.select(F.col("id_genre").cast("int"), "genre_name")


def build_film_genres(clean_api: DataFrame, genres: DataFrame) -> DataFrame:
    """(tmdb_id, id_genre) for every parsed item of a film; repeats are kept."""
    items = genre_items(clean_api).where(F.col("tmdb_id").isNotNull())
    return items.join(genres, "genre_name").select("tmdb_id", "id_genre")


def build_tmdb_scores(clean_api: DataFrame, carry: Sequence = ()) -> DataFrame:
    """API scores where any metric is present; decimals rounded half up, overflow NULL.

    ``carry`` adds columns of the catalogue for the loader."""
    rows = clean_api.where(F.col("tmdb_id").isNotNull() & (
        F.col("vote_average").isNotNull() | F.col("vote_count").isNotNull()
        | F.col("popularity").isNotNull()))
    return rows.select("tmdb_id",
                       K.to_decimal("vote_average", 3, 1).alias("vote_average"),
                       F.col("vote_count").try_cast("int").alias("vote_count"),
                       K.to_decimal("popularity", 10, 4).alias("popularity"), *carry)


def build_imdb_scores(clean_ratings: DataFrame, carry: Sequence = ()) -> DataFrame:
    """Rating-site scores where the rating or the vote count is present; ``carry`` as above."""
    rows = drop_empty_rows(clean_ratings, ["averageRating", "numVotes"])
    return rows.select(K.trim_truncate("tconst", 10).alias("tconst"),
                       K.trim_truncate("title", 150).alias("title"),
                       K.to_decimal("averageRating", 3, 1).alias("average_rating"),
                       F.col("numVotes").try_cast("int").alias("num_votes"), *carry)


def build_rt_scores(clean_reviews: DataFrame, carry: Sequence = ()) -> DataFrame:
    """Review scores where a score or the consensus is present, clamped to 0..100; first
    row per business key by fetch order.  ``carry`` may name ``fetch_id``, the batch order."""
    rows = drop_empty_rows(clean_reviews, ["rt_tomatometer", "rt_audience_score",
                                           "rt_critics_consensus"])
    rows = rows.select(
        K.trim_truncate("id_tertiaire", 200).alias("id_tertiaire"),
        K.trim_truncate("url_rotten", 120).alias("url_rotten"),
        K.clip_score("rt_tomatometer").alias("rt_tomatometer"),
        K.clip_score("rt_audience_score").alias("rt_audience_score"),
        K.trim_truncate("rt_critics_consensus", 285).alias("rt_critics_consensus"),
        "fetch_id")
    kept = keep_first(require_values(rows, ["id_tertiaire"]), ["id_tertiaire"], ["fetch_id"])
    return kept if "fetch_id" in carry else kept.drop("fetch_id")


# Reference SQL (DuckDB, tables as views under their names) ---------------------------------
BUILD_COLLECTIONS_SQL = f"""
WITH r AS (SELECT collection_id, collection_name,
                  row_number() OVER (PARTITION BY collection_id ORDER BY row_index) AS rn
           FROM file_movies WHERE collection_id IS NOT NULL)
SELECT collection_id AS tmdb_collection_id,
       {S.trim_truncate(S.flatten('collection_name'), 60)} AS collection_name
FROM r WHERE rn = 1
"""


def _clean_api_with_order() -> str:
    return CLEAN_API_CATALOGUE_NC_SQL


def _file_clean() -> str:
    return CLEAN_FILE_CATALOGUE_SQL


_WHOLE_ID = ("coalesce(TRY_CAST({s} AS BIGINT), CASE WHEN TRY_CAST({s} AS DOUBLE) = "
             "floor(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST(TRY_CAST({s} AS DOUBLE) AS BIGINT) END)")


def _sentinel(x: str) -> str:
    return f"(CASE WHEN {x} NOT IN ('NOT_FOUND', '', 'N/A') THEN {x} END)"


BUILD_FILMS_SQL = f"""
WITH c AS ({_clean_api_with_order()}),
api AS (SELECT tmdb_id, {S.trim_truncate('imdb_id_fetched', 10)} AS imdb_id,
               {S.trim_truncate('id_tertiaire', 255)} AS id_tertiaire,
               {S.trim_truncate('title', 200)} AS title,
               {S.iso_date('release_date')} AS release_date, overview,
               {S.trim_truncate('poster_url', 65)} AS poster_path, nc, page_id, position
        FROM c WHERE tmdb_id IS NOT NULL),
fc AS ({_file_clean()}),
f AS (SELECT {_WHOLE_ID.format(s=S.strip('id'))} AS fid, collection_id AS id_collection,
             {S.trim_truncate('original_title', 200)} AS original_title,
             {S.trim_truncate('original_language', 2)} AS original_language,
             {S.trim_truncate('status', 15)} AS status,
             TRY_CAST(trunc(runtime) AS SMALLINT) AS runtime,
             {S.trim_truncate('tagline', 260)} AS tagline, budget, revenue, row_index
      FROM fc),
d AS (SELECT uid, director_id FROM (SELECT uid, director_id,
        row_number() OVER (PARTITION BY uid ORDER BY id) AS rn FROM db_movies) WHERE rn = 1),
j AS (SELECT api.tmdb_id, d.director_id, f.id_collection,
             {_sentinel('api.imdb_id')} AS imdb_id, {_sentinel('api.id_tertiaire')} AS id_tertiaire,
             {_sentinel('api.title')} AS title, {_sentinel('f.original_title')} AS original_title,
             {_sentinel('f.original_language')} AS original_language, api.release_date,
             {_sentinel('f.status')} AS status, f.runtime, {_sentinel('api.overview')} AS overview,
             {_sentinel('f.tagline')} AS tagline, {_sentinel('api.poster_path')} AS poster_path,
             f.budget, f.revenue, api.nc, api.page_id, api.position, f.row_index
      FROM api LEFT JOIN f ON f.fid = api.tmdb_id LEFT JOIN d ON d.uid = api.tmdb_id),
r AS (SELECT *, row_number() OVER (PARTITION BY id_tertiaire
        ORDER BY nc, page_id, position, row_index NULLS FIRST) AS rn
      FROM j WHERE title IS NOT NULL)
SELECT * EXCLUDE (rn) FROM r WHERE id_tertiaire IS NULL OR rn = 1
"""

# Built films with their build order (nc, page_id, position, row_index).
BUILD_FILMS_ORDERED_SQL = BUILD_FILMS_SQL

BUILD_FILMS_SQL = f"""
SELECT tmdb_id, director_id, id_collection, imdb_id, id_tertiaire, title, original_title,
       original_language, release_date, status, runtime, overview, tagline, poster_path, budget,
       revenue
FROM ({BUILD_FILMS_ORDERED_SQL})
"""

_GENRE_ITEMS = f"""
WITH c AS ({_clean_api_with_order()}),
l AS (SELECT tmdb_id, nc, page_id, position,
             CASE WHEN len(regexp_extract_all(genres, '"([^"]*)"', 1)) > 0
                  THEN regexp_extract_all(genres, '"([^"]*)"', 1)
                  ELSE regexp_extract_all(genres, '''([^'']*)''', 1) END AS items
      FROM c WHERE genres IS NOT NULL),
u AS (SELECT tmdb_id, nc, page_id, position, unnest(items) AS item,
             unnest(generate_series(1, len(items))) AS item_pos FROM l)
SELECT tmdb_id, nc, page_id, position, item_pos, substr({S.strip('item')}, 1, 50) AS genre_name
FROM u WHERE {S.strip('item')} <> ''
"""

BUILD_GENRES_SQL = f"""
WITH i AS ({_GENRE_ITEMS}),
f AS (SELECT genre_name, min((nc, page_id, position, item_pos)) AS first FROM i GROUP BY genre_name)
SELECT CAST(row_number() OVER (ORDER BY first) AS INT) AS id_genre, genre_name FROM f
"""

BUILD_FILM_GENRES_SQL = f"""
WITH i AS ({_GENRE_ITEMS}), g AS ({BUILD_GENRES_SQL})
SELECT i.tmdb_id, g.id_genre FROM i JOIN g USING (genre_name) WHERE i.tmdb_id IS NOT NULL
"""

BUILD_TMDB_SCORES_SQL = f"""
SELECT tmdb_id, {S.to_decimal('vote_average', 3, 1)} AS vote_average,
       TRY_CAST(vote_count AS INT) AS vote_count, {S.to_decimal('popularity', 10, 4)} AS popularity
FROM ({_clean_api_with_order()})
WHERE tmdb_id IS NOT NULL
  AND (vote_average IS NOT NULL OR vote_count IS NOT NULL OR popularity IS NOT NULL)
"""
