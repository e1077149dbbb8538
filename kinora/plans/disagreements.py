"""Where the catalogue API, the bulk file and the database contradict each other about a film."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinora import functions as K
from kinora.operators.joins import keep_referenced


def file_film_id(c) -> Column:
    """The catalogue id in a bulk-file id text: "7" names film 7, "007" does not."""
    text = K.strip(c)
    number = text.try_cast("bigint")
    return F.when(number.cast("string") == text, number)


def _statements(rows: DataFrame, source: str, film: Column) -> DataFrame:
    """Distinct (tmdb_id, source, field, value) of one source; NULL and ``""`` state nothing."""
    values = {"title": F.lower(K.strip("title")),
              "release_date": K.parse_iso_date("release_date").cast("string")}
    values |= {c: F.col(c).cast("string") for c in ("budget", "revenue") if c in rows.columns}
    stated = F.array(*[F.struct(F.lit(f).alias("field"), v.alias("value")) for f, v in values.items()])
    return rows.select(film.alias("tmdb_id"), F.lit(source).alias("source"),
                       F.explode(stated).alias("s")).select("tmdb_id", "source", "s.*") \
        .where(F.col("tmdb_id").isNotNull() & (F.col("value") != "")).distinct()


def source_disagreements(clean_api: DataFrame, clean_file: DataFrame, clean_db: DataFrame) -> DataFrame:
    """One row per catalogue film and field with more than one value over all rows of all sources.

    Each source is reduced to its distinct values per film before the sources meet, so a film repeated
    over many rows costs only as much as its differing values.
    """
    others = _statements(clean_file, "file", file_film_id("id")) \
        .unionByName(_statements(clean_db, "db", F.col("uid")))
    stated = _statements(clean_api, "api", F.col("tmdb_id")) \
        .unionByName(keep_referenced(others, clean_api, "tmdb_id"))
    values = [F.sort_array(F.collect_set(F.when(F.col("source") == s, F.col("value"))))
              .alias(f"{s}_values") for s in ("api", "file", "db")]
    return stated.groupBy("tmdb_id", "field") \
        .agg(*values, F.min("value").alias("_low"), F.max("value").alias("_high")) \
        .where(F.col("_low") != F.col("_high")).drop("_low", "_high")
