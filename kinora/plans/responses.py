"""Raw catalogue API responses: film records as the cleaning jobs read them, and each film's history.

A request may have failed, been repeated, or brought a broken body.  Only its latest good answer counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinora import functions as K
from kinora.plans.api import POSTER_BASE, genre_names

LANDED_COLUMNS = ["request_id", "position", "crawl", "tmdb_id", "title", "overview", "release_date",
                  "vote_average", "vote_count", "popularity", "poster_url", "genres"]
FILM_FIELDS = {"id": "bigint", "title": "string", "overview": "string", "release_date": "string",
               "vote_average": "double", "vote_count": "bigint", "popularity": "double",
               "poster_path": "string", "genre_ids": "array<int>"}
VERSIONED = ["title", "release_date", "overview", "poster_url"]


def _listed(array_name: str, fields: dict[str, str]) -> Column:
    """The objects in one array of a JSON body; NULL unless the body is one valid JSON object that has
    the array.  The body is read as the only element of a list, so text behind it makes it invalid."""
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    only = F.try_variant_get(whole, "$[1]", "variant").isNull()
    items = F.when(only, F.try_variant_get(whole, f"$[0].{array_name}", "array<variant>"))
    return F.transform(items, lambda v: F.struct(*[
        F.try_variant_get(v, f"$.{name}", kind).alias(name) for name, kind in fields.items()]))


def _good(responses: DataFrame, endpoint: str, array_name: str, fields: dict[str, str]) -> DataFrame:
    return responses.where((F.col("endpoint") == endpoint) & (F.col("status") == 200)) \
        .select("request_id", "response_id", "crawl", "fetched_at",
                _listed(array_name, fields).alias("items")).where(F.col("items").isNotNull())


def listed_films(responses: DataFrame) -> DataFrame:
    """All film responses; ``items`` has the films of a good one and is NULL otherwise."""
    fields = {"id": "bigint", "title": "string", "release_date": "string"}
    return responses.where(F.col("endpoint") == "films").select(
        "request_id", "response_id", "crawl", "fetched_at", "date_from", "date_to", "page",
        F.when(F.col("status") == 200, _listed("results", fields)).alias("items"))


def _latest(good: DataFrame, *keys: str) -> DataFrame:
    return good.groupBy(*keys).agg(F.max_by("items", F.struct("fetched_at", "response_id"))
                                   .alias("items"))


def genre_codes_by_crawl(responses: DataFrame) -> DataFrame:
    """(crawl, genre_id, name) of each crawl's latest good genre list."""
    good = _good(responses, "genres", "genres", {"id": "int", "name": "string"})
    complete = (F.size("items") > 0) & F.forall(
        "items", lambda g: g["id"].isNotNull() & g["name"].isNotNull())
    rows = _latest(good.where(complete), "crawl") \
        .select("crawl", F.posexplode("items").alias("_pos", "g"))
    return rows.groupBy("crawl", F.col("g.id").alias("genre_id")) \
        .agg(F.min_by("g.name", "_pos").alias("name"))


def genre_code_lookup(responses: DataFrame) -> DataFrame:
    """Genre codes with their name in the latest list that has it, and the number of films that use them.

    All good responses count, superseded ones too.  A code that no list names has a NULL name, so that
    missing names can be asked for.
    """
    listed = _good(responses, "genres", "genres", {"id": "int", "name": "string"}) \
        .select("fetched_at", "response_id", F.posexplode("items").alias("_pos", "g")) \
        .select(F.col("g.id").alias("genre_id"), "g.name", F.struct(
            "fetched_at", "response_id", -F.col("_pos")).alias("_at")).where("genre_id IS NOT NULL AND name IS NOT NULL")
    names = listed.groupBy("genre_id").agg(F.max_by("name", "_at").alias("name"))
    used = _good(responses, "films", "results", {"id": "bigint", "genre_ids": "array<int>"}) \
        .select(F.explode("items").alias("r")).select("r.id", F.explode("r.genre_ids").alias("genre_id")) \
        .where("genre_id IS NOT NULL").distinct().groupBy("genre_id").agg(F.count("id").alias("films"))
    return names.join(used, "genre_id", "full").select("genre_id", "name", F.coalesce("films", F.lit(0)).alias("films"))


def land_responses(responses: DataFrame, poster_base: str = POSTER_BASE) -> DataFrame:
    """One row per film of the latest good response of every request."""
    latest = _latest(_good(responses, "films", "results", FILM_FIELDS), "request_id", "crawl")
    films = latest.select("request_id", "crawl", F.posexplode("items").alias("_pos", "r")) \
        .select("request_id", "crawl", (F.col("_pos") + 1).cast("int").alias("position"), "r.*")
    named = genre_names(films, genre_codes_by_crawl(responses), ["request_id", "position"], ["crawl"])
    return named.withColumn("tmdb_id", F.col("id")) \
        .withColumn("poster_url", K.prefix_url("poster_path", poster_base)) \
        .withColumn("genres", K.to_json_list("_names")).select(*LANDED_COLUMNS)


def as_api_records(landed: DataFrame) -> DataFrame:
    """Landed records under the column names that the catalogue cleaning reads."""
    return landed.withColumnRenamed("request_id", "page_id").drop("crawl")


def failed_requests(responses: DataFrame) -> DataFrame:
    """Film requests without any good response, with the number of attempts and the last status."""
    films = responses.where(F.col("endpoint") == "films")
    done = _good(responses, "films", "results", {"id": "bigint"}).select("request_id").distinct()
    attempts = films.groupBy("request_id").agg(
        F.first("crawl").alias("crawl"), F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status"))
    return attempts.join(done, "request_id", "left_anti")


def film_history(landed: DataFrame) -> DataFrame:
    """Every version of a film's title, date, overview and poster, with the crawls that showed it.

    A film has at most one row per crawl once repeats are dropped, so the windows over a film stay
    as small as the number of crawls.
    """
    first = landed.where(F.col("tmdb_id").isNotNull()).groupBy("tmdb_id", "crawl").agg(
        F.min_by(F.struct(*VERSIONED), F.struct("request_id", "position")).alias("v"))
    by_crawl = Window.partitionBy("tmdb_id").orderBy("crawl")
    starts = F.lag("crawl").over(by_crawl).isNull() | ~F.col("v").eqNullSafe(F.lag("v").over(by_crawl))
    versions = first.withColumn("_starts", starts.cast("int")) \
        .withColumn("version", F.sum("_starts").over(by_crawl).cast("int")) \
        .groupBy("tmdb_id", "version").agg(F.min("crawl").alias("valid_from"),
                                           F.max("crawl").alias("last_seen"), F.first("v").alias("v"))
    following = F.lead("valid_from").over(Window.partitionBy("tmdb_id").orderBy("version"))
    return versions.select("tmdb_id", "version", "valid_from", following.alias("valid_to"), "last_seen",
                           *[F.col(f"v.{c}").alias(c) for c in VERSIONED])
