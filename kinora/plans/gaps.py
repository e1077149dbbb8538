"""Values and external ids that the film table lacks, found in the other sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinora import functions as K
from kinora.operators.joins import find_orphans, keep_referenced
from kinora.operators.rules import filter_in
from kinora.plans.disagreements import file_film_id
from kinora.plans.ids import NOT_FOUND
from kinora.plans.ratings import FILM_TYPES, resolved_films

TEXT_FIELDS = ("tagline", "overview", "original_title")
NUMBER_FIELDS = ("budget", "revenue", "runtime")
GAP_FIELDS = ("release_date", *TEXT_FIELDS, *NUMBER_FIELDS)


def _value(field: str, column: str | None = None) -> Column:
    """A field's value as text; NULL where the cell states none."""
    cell = F.col(column or field)
    if field in NUMBER_FIELDS:
        return K.zero_to_null(K.to_long(cell)).cast("string")
    text = K.strip(cell.cast("string"))
    return K.parse_iso_date(text).cast("string") if field == "release_date" else K.sentinels_to_null(text)


def _statements(rows: DataFrame, source: str, film: Column, fields: dict[str, str]) -> DataFrame:
    """(tmdb_id, field, value, source) of every value in ``fields``, a map from field to column."""
    stated = F.array(*[F.struct(F.lit(f).alias("field"), _value(f, c).alias("value"))
                       for f, c in fields.items()])
    return rows.select(film.alias("tmdb_id"), F.explode(F.filter(stated, lambda s: s["value"].isNotNull()))
                       .alias("s")).select("tmdb_id", "s.*", F.lit(source).alias("source")) \
        .where(F.col("tmdb_id").isNotNull())


def film_gaps(films: DataFrame) -> DataFrame:
    """(tmdb_id, field) of the fields that no row of a film states."""
    stated = films.groupBy("tmdb_id").agg(*[F.max(_value(f)).alias(f) for f in GAP_FIELDS])
    missing = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in GAP_FIELDS]))
    return stated.select("tmdb_id", F.explode(missing).alias("field"))


def fill_film_gaps(films: DataFrame, clean_file: DataFrame, clean_db: DataFrame,
                   basics: DataFrame) -> DataFrame:
    """One row per gap that other sources fill: the value on which all their rows agree.

    ``sources`` names the sources that state it.  Statements are reduced map-side, so a film repeated
    over many rows costs no more than one row per input task.
    """
    same = lambda *fields: dict(zip(fields, fields))
    file = _statements(clean_file, "file", file_film_id("id"), same(
        "release_date", "tagline", "budget", "revenue", "original_title", "runtime"))
    database = _statements(clean_db, "database", F.col("uid"), same(
        "release_date", "tagline", "budget", "revenue", "original_title", "overview"))
    titles = filter_in(basics, "titleType", FILM_TYPES) \
        .select("tconst", "originalTitle", "runtimeMinutes").distinct() \
        .join(films.select("tmdb_id", F.col("imdb_id").alias("tconst")).distinct(), "tconst")
    dump = _statements(titles, "dump", F.col("tmdb_id"),
                       {"original_title": "originalTitle", "runtime": "runtimeMinutes"})
    found = file.unionByName(database).unionByName(dump).groupBy("tmdb_id", "field").agg(
        F.min("value").alias("value"), F.max("value").alias("_other"),
        F.sort_array(F.collect_set("source")).alias("sources"))
    return found.where(F.col("value") == F.col("_other")).drop("_other") \
        .join(film_gaps(films), ["tmdb_id", "field"], "left_semi")


def with_gaps_filled(films: DataFrame, filled: DataFrame) -> DataFrame:
    """The film table with the values of ``fill_film_gaps``; a number too large for its column stays out."""
    types = {f: films.schema[f].dataType.simpleString() for f in GAP_FIELDS}
    values = filled.groupBy(F.col("tmdb_id").alias("_film")).agg(*[
        F.max(F.when(F.col("field") == f, F.col("value"))).try_cast(kind).alias(f"_{f}")
        for f, kind in types.items()])
    joined = films.join(values, films["tmdb_id"] == F.col("_film"), "left")
    return joined.withColumns({f: F.coalesce(F.col(f"_{f}"), F.col(f)) for f in GAP_FIELDS}) \
        .select(*films.columns)


def _offers(rows: DataFrame, name: str, year: Column, *titles: str) -> DataFrame:
    """(name, key, several): the distinct year and title keys of each ``name``, and whether it has more
    than one."""
    # A NULL title or year makes the whole key NULL.
    keys = F.array_compact(F.array(*[F.concat(year.cast("string"), F.lit(" "), K.title_key(t)) for t in titles]))
    offers = rows.select(name, F.explode(keys).alias("key")) \
        .groupBy(name).agg(F.collect_set("key").alias("keys"))
    return offers.select(name, F.explode("keys").alias("key"), (F.size("keys") > 1).alias("several"))


def recover_external_ids(clean: DataFrame, resolved: DataFrame, basics: DataFrame) -> DataFrame:
    """External ids of films whose lookup failed or found nothing, by title and year of release.

    One row per film with ``candidates``, the number of titles that match.  ``tconst`` is its only
    candidate, NULL if there are more or another film has the same one.  Ids that films already have are
    no candidates.

    Films and titles do not meet in pairs: each title key is reduced to counts and bounds first, so a
    name that thousands of them share costs one row.  Only films and titles with several keys are paired,
    to count a title once that matches a film in two ways.
    """
    unresolved = resolved.where(F.coalesce(F.col("imdb_id_fetched") == NOT_FOUND, F.lit(True)))
    films = _offers(keep_referenced(clean, unresolved, "tmdb_id"), "tmdb_id",
                    K.iso_year("release_date"), "title")
    free = find_orphans(filter_in(basics, "titleType", FILM_TYPES), resolved_films(resolved),
                        "tconst", "imdb_id_fetched")
    titles = _offers(free, "tconst", F.col("startYear"), "primaryTitle", "originalTitle")

    by_key = titles.groupBy("key").agg(
        F.count("*").alias("n"), F.count_if(~F.col("several")).alias("n_single"),
        F.min("tconst").alias("first"), F.max("tconst").alias("last"))
    matched = films.join(by_key, "key").groupBy("tmdb_id").agg(
        F.sum(F.when(F.col("several"), F.col("n_single")).otherwise(F.col("n"))).alias("n"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    twice = films.where("several").join(titles.where("several").select("key", "tconst"), "key") \
        .groupBy("tmdb_id").agg(F.countDistinct("tconst").alias("more"))

    takers = films.groupBy("key").agg(F.min("tmdb_id").alias("one"), F.max("tmdb_id").alias("other"))
    exclusive = titles.join(takers, "key").groupBy("tconst").agg(
        F.min("one").alias("tmdb_id"), F.max("other").alias("other")) \
        .where(F.col("tmdb_id") == F.col("other")).select("tconst", "tmdb_id")
    only = F.when(F.col("first") == F.col("last"), F.col("first"))
    return matched.join(twice, "tmdb_id", "left").select(
        "tmdb_id", only.alias("tconst"), (F.col("n") + F.coalesce("more", F.lit(0))).alias("candidates")) \
        .join(exclusive.withColumn("_free", F.lit(True)), ["tmdb_id", "tconst"], "left") \
        .select("tmdb_id", F.when(F.col("_free"), F.col("tconst")).alias("tconst"), "candidates")


def with_recovered_ids(clean: DataFrame, recovered: DataFrame) -> DataFrame:
    """The cleaned catalogue with recovered ids in place of missing ones, as the ratings join reads it."""
    ids = recovered.where("tconst IS NOT NULL").select(F.col("tmdb_id").alias("_film"), "tconst")
    return clean.join(ids, clean["tmdb_id"] == F.col("_film"), "left") \
        .withColumn("imdb_id_fetched", F.coalesce("tconst", "imdb_id_fetched")).select(*clean.columns)
