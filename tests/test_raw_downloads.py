"""Raw API responses and sitemap files to records, film histories, stale pages and disagreements.

All responses, pages and films here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from kinora.plans import reviews
from kinora.plans.api import clean_api_catalogue
from kinora.plans.disagreements import source_disagreements
from kinora.plans.responses import as_api_records, failed_requests, film_history, land_responses
from kinora.plans.sitemaps import latest_sitemaps, sitemap_entries, unreadable_sitemaps
from kinora.sources.tables import SCHEMAS


def day(n, **more):
    return dt.datetime(2025, 1, n, **more)


def response(n, request, crawl, body, endpoint="films", status=200):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return n, request, crawl, endpoint, None, None, None, status, day(n), text


def test_only_the_latest_good_response_counts(spark):
    film = {"id": 7, "title": "Café \"Sol\"", "vote_average": 6, "genre_ids": [2, 1], "poster_path": "/p.jpg"}
    rows = spark.createDataFrame([
        response(1, 1, 1, {"results": [{"id": 1}]}),
        response(2, 1, 1, {"results": [film, {"id": 8, "title": None}, film]}),
        response(3, 1, 1, '{"results": [{"id": 9}'),                 # broken off
        response(4, 1, 1, '{"results": [{"id": 9}]} and more'),      # text behind the object
        response(5, 1, 1, {"results": [{"id": 9}]}, status=500),
        response(6, 2, 1, {"error": "busy"}), response(7, 2, 1, None, status=None),
        response(8, 3, 2, {"results": [film]}), response(9, 4, 2, {"results": []}),
        response(10, 5, 1, {"genres": [{"id": 1, "name": "War"}]}, "genres"),
        response(11, 5, 1, {"genres": []}, "genres"),
    ], SCHEMAS["api_responses"])
    landed = land_responses(rows)
    got = {(r.request_id, r.position): r for r in landed.collect()}
    assert sorted(got) == [(1, 1), (1, 2), (1, 3), (3, 1)]
    first, second = got[1, 1], got[1, 2]
    assert (first.tmdb_id, first.title, first.vote_average, first.genres) == (7, 'Café "Sol"', 6.0, '["2", "War"]')
    assert first.poster_url.endswith("/p.jpg") and first.overview is None
    assert (second.title, second.poster_url, second.genres) == (None, "", "[]")
    assert got[3, 1].genres == '["2", "1"]'      # the second crawl has no genre list
    assert [(r.request_id, r.attempts) for r in failed_requests(rows).collect()] == [(2, 2)]
    resolved = spark.createDataFrame([(7, "tt7")], "tmdb_id bigint, imdb_id_fetched string")
    assert [r.tmdb_id for r in clean_api_catalogue(as_api_records(landed), resolved).collect()] == [7]


def test_a_return_to_earlier_values_is_a_new_version(spark):
    seen = [(1, 1, 1, "A"), (1, 2, 1, "ignored"), (2, 1, 2, "B"), (4, 1, 4, "B"), (5, 1, 5, "A"), (6, 1, 6, None)]
    landed = spark.createDataFrame([(r, p, c, 7, t, None, None, "") for r, p, c, t in seen],
                                   "request_id bigint, position int, crawl int, tmdb_id bigint, title string, "
                                   "release_date string, overview string, poster_url string")
    got = sorted(tuple(r)[1:6] for r in film_history(landed).collect())
    assert got == [(1, 1, 2, 1, "A"), (2, 2, 5, 4, "B"), (3, 5, 6, 5, "A"), (4, 6, None, 6, None)]


def test_sitemaps_are_read_as_xml(spark):
    good = """<?xml version="1.0" encoding="UTF-8"?>
    <s:urlset xmlns:s="urn:s" xmlns:i="urn:i"><!-- <s:url><s:loc>no</s:loc></s:url> -->
      <s:url><i:image><i:loc>picture</i:loc></i:image><s:loc><![CDATA[https://r/m/a?x&y]]></s:loc>
        <s:lastmod>2025-03-01</s:lastmod></s:url>
      <s:url><s:loc>https://r/m/b&amp;c</s:loc><s:lastmod>2025-03-01T01:30:00+02:00</s:lastmod></s:url>
      <s:url><s:loc/><s:lastmod>soon</s:lastmod></s:url></s:urlset>"""
    bodies = [(1, "a", 200, day(1), "<urlset/>"), (2, "a", 200, day(2), good), (3, "a", 500, day(3), "error"),
              (4, "b", 200, day(1), good), (5, "b", 200, day(2), "<urlset><url><loc>x & y</loc></url></urlset>"),
              (6, "c", 200, day(1), "<html></html>"), (7, "d", 200, day(1), None), (8, "e", 404, day(1), good)]
    parsed = latest_sitemaps(spark.createDataFrame(bodies, SCHEMAS["sitemap_xml"]))
    got = sorted((r.sitemap_file, r.position, r.loc, r.lastmod) for r in sitemap_entries(parsed).collect())
    assert got == [("a", 1, "https://r/m/a?x&y", dt.datetime(2025, 3, 1)),
                   ("a", 2, "https://r/m/b&c", dt.datetime(2025, 2, 28, 23, 30)), ("a", 3, None, None)]
    assert sorted(r.sitemap_file for r in unreadable_sitemaps(parsed).collect()) == ["b", "c", "d"]
    assert reviews.build_url_index(sitemap_entries(parsed)).count() == 2


def test_stale_pages(spark):
    locs = spark.createDataFrame([("s", f"https://r/m/{n}", t) for n, t in [
        ("failed", None), ("changed", day(3)), ("changed", day(9)), ("same", day(5)), ("undated", None),
        ("never", day(9))]], SCHEMAS["sitemap_locs"])
    pages = spark.createDataFrame([(i, f"https://r/m/{n}", s, day(5), h) for i, (n, s, h) in enumerate([
        ("failed", 500, "x"), ("failed", 200, None), ("changed", 200, "x"), ("same", 200, "x"),
        ("undated", 200, "x")])], SCHEMAS["review_pages"])
    got = {(r.url_rotten[12:], r.reason, r.last_good_fetch, r.last_modified)
           for r in reviews.stale_review_pages(locs, pages).collect()}
    assert got == {("failed", "failed", None, None), ("changed", "changed", day(5), day(9))}


def test_disagreements_cover_all_rows_of_all_sources(spark):
    catalogue = spark.createDataFrame([(1, "One", "2000-01-01"), (1, " ONE ", "2000"), (2, "Two", None)],
                                      "tmdb_id bigint, title string, release_date string")
    columns = "title string, release_date string, budget bigint, revenue bigint"
    file = spark.createDataFrame([(" 1 ", "one", "2000-01-02", 10, None), ("2", "", None, 5, 9),
                                  ("02", "Other", None, 6, 9)], f"id string, {columns}")
    db = spark.createDataFrame([(1, "Uno", None, 10, 3), (2, None, None, None, 10), (3, "x", None, 1, 1),
                                (3, "y", None, 1, 1)], f"uid bigint, {columns}")
    got = {tuple(r[:2]): tuple(r[2:]) for r in source_disagreements(catalogue, file, db).collect()}
    assert got == {(1, "title"): (["one"], ["one"], ["uno"]),
                   (1, "release_date"): (["2000-01-01"], ["2000-01-02"], []),
                   (2, "revenue"): ([], ["9"], ["10"])}
