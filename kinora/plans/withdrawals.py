"""Films that the catalogue has withdrawn, told from those that a failed request may hide.

A crawl asks for date windows page by page, and a window's pages list films by ascending release date.
So the pages around a failed one bound the dates that it can hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinora import functions as K
from kinora.operators.sequence import running_total
from kinora.plans.responses import listed_films

WINDOW = ["date_from", "date_to"]


def last_shown(shown: DataFrame) -> DataFrame:
    """(tmdb_id, title, release_date, last_crawl) of every film, from its latest response in that crawl."""
    films = shown.select("crawl", "fetched_at", "response_id", F.posexplode("items").alias("_pos", "r")) \
        .where("r.id IS NOT NULL")
    at = F.struct("crawl", "fetched_at", "response_id", -F.col("_pos"))
    return films.groupBy(F.col("r.id").alias("tmdb_id")).agg(
        F.max_by(F.struct("r.title", "r.release_date"), at).alias("f"), F.max("crawl").alias("last_crawl")) \
        .select("tmdb_id", "f.*", "last_crawl")


def crawled_pages(responses: DataFrame) -> DataFrame:
    """Per window and page: whether a request for it ``failed`` for good, and the release dates between
    which (``low``, ``high``) its films must lie; NULL where nothing bounds them."""
    days = F.filter(F.transform("items", lambda r: K.parse_iso_date(r["release_date"])),
                    lambda d: d.isNotNull())
    requests = responses.groupBy("request_id").agg(
        *[F.max(c).alias(c) for c in (*WINDOW, "page")], F.max(F.col("items").isNotNull()).alias("good"),
        F.min(F.array_min(days)).alias("first"), F.max(F.array_max(days)).alias("last"))
    pages = requests.groupBy(*WINDOW, "page").agg(
        F.max(~F.col("good")).alias("failed"), F.min("first").alias("first"), F.max("last").alias("last"))
    # A page without a number is neither before nor behind another.
    numbered = F.col("page").isNotNull()
    by_page = Window.partitionBy(*WINDOW, numbered).orderBy("page")
    return pages.select(
        *WINDOW, "failed",
        F.when(numbered, F.max("last").over(by_page.rowsBetween(Window.unboundedPreceding, -1))).alias("low"),
        F.when(numbered, F.min("first").over(by_page.rowsBetween(1, Window.unboundedFollowing))).alias("high"))


def _steps(spans: DataFrame, name: str) -> DataFrame:
    """(day, name): +1 where a span of ``first`` to ``last`` begins, -1 on the day after it."""
    ends = F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias(name)),
                   F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias(name)))
    return spans.where("first <= last").select(F.explode(ends).alias("e")).select("e.*")


def withdrawn_films(responses: DataFrame) -> DataFrame:
    """Films that an earlier crawl shows and the latest doesn't, ``withdrawn`` or ``unclear``.

    A film is unclear if no window of the latest crawl includes its date, or a request that never
    succeeded could hold it.  Films without a valid date belong to the window without dates.

    Dates and windows do not meet in a range join: running totals over the days on which windows begin
    and end tell how many are open on each film's day.
    """
    films = listed_films(responses)
    latest = films.agg(F.max("crawl")).first()[0]
    gone = last_shown(films.where("items IS NOT NULL")).where(F.col("last_crawl") < F.lit(latest)) \
        .withColumn("day", K.parse_iso_date("release_date"))
    pages = crawled_pages(films.where(F.col("crawl") == F.lit(latest)))

    windows = _steps(pages.select(F.col("date_from").alias("first"), F.col("date_to").alias("last"))
                     .distinct(), "windows")
    holes = _steps(pages.where("failed AND date_from IS NOT NULL AND date_to IS NOT NULL").select(
        F.greatest("date_from", "low").alias("first"), F.least("date_to", "high").alias("last")), "holes")
    days = windows.unionByName(holes, allowMissingColumns=True) \
        .unionByName(gone.select("day").where("day IS NOT NULL"), allowMissingColumns=True) \
        .groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("windows", "holes")])
    for count in ("windows", "holes"):
        days = running_total(days, ["day"], count, f"open_{count}")
    dated = gone.where("day IS NOT NULL").join(days, "day") \
        .withColumn("clear", (F.col("open_windows") > 0) & (F.col("open_holes") == 0))

    undated = pages.where("date_from IS NULL AND date_to IS NULL").agg(F.max("failed")).first()[0]
    others = gone.where("day IS NULL").withColumn("clear", F.lit(undated is False))
    return dated.select(*others.columns).unionByName(others).select(
        "tmdb_id", "title", "release_date", "last_crawl",
        F.when(F.col("clear"), "withdrawn").otherwise("unclear").alias("status"))
