"""Ratings, reviews and scores on small inputs made up for the test, with the values worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from kinora.operators.joins import find_orphans
from kinora.operators.rules import reorder_columns, union_all
from kinora.plans import api, ratings, responses, reviews
from kinora.plans.builders import build_imdb_scores, build_rt_scores
from kinora.sources.files import read_code_lookup
from kinora.sources.tables import SCHEMAS


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect() if columns else df.collect()), key=str)


def test_ratings_of_films_and_other_titles(spark):
    clean = spark.createDataFrame(
        [(1, "tt1", "Film"), (2, "tt2", "A series"), (3, "NOT_FOUND", "Lost"), (4, None, "New"), (5, "tt5", "\r\n")],
        "tmdb_id bigint, imdb_id_fetched string, title string")
    basics = spark.createDataFrame(
        [("tt1", "movie", None, "Drama,, War ")] * 2 + [("tt2", "tvSeries", "Series", "Drama"), ("tt5", "tvMovie", "x", None)],
        "tconst string, titleType string, primaryTitle string, genres string")
    votes = spark.createDataFrame([("tt1", 7.25, 0), ("tt1", 7.25, 0), ("tt2", 6.0, 3)],
                                  "tconst string, averageRating double, numVotes bigint")
    joined = ratings.ratings_join(clean, basics, votes)
    assert rows(joined) == [("tt1", "Film", 1, "movie", None, "Drama,, War ", 7.25, 0),
                            ("tt2", "A series", 2, None, None, None, 6.0, 3),
                            ("tt5", "\r\n", 5, "tvMovie", "x", None, None, None)]
    cleaned = ratings.clean_ratings(joined)
    assert rows(cleaned, "tconst", "primaryTitle", "genres") == [("tt1", "Film", "Drama, War"), ("tt2", "A series", None)]
    scores = build_imdb_scores(cleaned)
    assert [(r[0], str(r[2]), r[3]) for r in rows(scores)] == [("tt1", "7.3", 0), ("tt2", "6.0", 3)]
    films = spark.createDataFrame([("tt1",), (None,)], "imdb_id string")
    assert rows(find_orphans(scores, films, "tconst", "imdb_id"), "tconst") == [("tt2",)]
    assert [r.tconst for r in ratings.preview(joined, ["tmdb_id"], 2).collect()] == ["tt1", "tt2"]


def test_review_records_to_scores(spark):
    records = spark.createDataFrame(
        [(1, "u/m/a_1999", "A", "", "150", "40", ""), (2, "u/m/b", "A", "", "90", "", ""),
         (3, "u/m/c", "C", "2001", "", "", ""), (4, "u/m/d", "", "", "5", "5", "x"),
         (5, "u/m/e", "E", "2002", "55", "", "Good")],
        "fetch_id bigint, url_rotten string, title string, year string, rt_tomatometer string, "
        "rt_audience_score string, rt_critics_consensus string")
    cleaned = reviews.clean_review_records(records)
    assert rows(cleaned, "fetch_id", "year", "id_tertiaire") == [
        (1, 1999, "a_1999"), (3, 2001, "c_2001"), (5, 2002, "e_2002")]
    assert dict(map(tuple, reviews.review_cleaning_audit(records).collect())) == {
        "empty_rows": 1, "duplicate_url": 0, "duplicate_title_year": 1, "year_from_url": 1, "missing_key": 0}
    assert rows(build_rt_scores(cleaned)) == [("a_1999", "u/m/a_1999", 100, 40, None), ("e_2002", "u/m/e", 55, None, "Good")]


def test_one_record_of_each_title_and_date(spark):
    records = spark.createDataFrame([(1, "A", "2000"), (2, "A", "2000"), (3, "A", None), (4, "A", None), (5, None, None)],
                                    "tmdb_id bigint, title string, release_date string")
    got = api.dedup_records(records).collect()
    assert sorted((r.title or "", r.release_date or "") for r in got) == [("", ""), ("A", ""), ("A", "2000")]


def test_genre_codes_of_raw_responses(spark):
    def body(**content):
        return json.dumps(content)

    at = dt.datetime(2025, 3, 1)
    answers = [
        ("genres", 200, at, body(genres=[{"id": 1, "name": "War"}, {"id": 2, "name": "Old"}, {"id": 9}])),
        ("genres", 200, at + dt.timedelta(1), body(genres=[{"id": 2, "name": "New"}, {"id": 2, "name": "Twice"}])),
        ("genres", 200, at + dt.timedelta(2), '{"genres": [{"id": 1, "na'),
        ("films", 200, at, body(results=[{"id": 5, "genre_ids": [1, 1, 7]}, {"id": 6, "genre_ids": None}, {"id": 8}])),
        ("films", 200, at, body(results=[{"id": 5, "genre_ids": [1, None]}, {"id": 6, "genre_ids": [1]}])),
        ("films", 500, at, body(results=[{"id": 7, "genre_ids": [2]}]))]
    table = spark.createDataFrame(
        [(i, i, 1, kind, None, None, None, status, when, text) for i, (kind, status, when, text) in enumerate(answers)],
        SCHEMAS["api_responses"])
    assert rows(responses.genre_code_lookup(table)) == [(1, "War", 2), (2, "New", 0), (7, None, 1)]
    no_lists = table.where("endpoint = 'films'")
    assert rows(responses.genre_code_lookup(no_lists)) == [(1, None, 2), (7, None, 1)]
    folder = tempfile.mkdtemp(prefix="codes-")
    spark.createDataFrame([(answers[1][3],)], "value string").write.text(f"{folder}/codes")
    assert rows(read_code_lookup(spark, f"{folder}/codes")) == [(2, "New"), (2, "Twice")]
    assert rows(read_code_lookup(spark, f"{folder}/none")) == []


class _Tables:
    def __init__(self, tables):
        self.table = tables.__getitem__


def test_column_order_and_union(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    ordered = reorder_columns(df, ["c", "missing", "a"])
    assert ordered.columns == ["c", "a", "b"]
    assert rows(union_all(df, ordered, df)) == [(1, 2, 3)] * 3
