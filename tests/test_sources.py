"""Sources and sinks by exact round trip through a fresh folder."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from kinora.sources.files import read_api_pages, read_csv, read_sitemaps, read_tsv, write_csv


def test_read_csv_binds_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame([("x", "7.0", "5")], "b string, a string, c string")
    write_csv(df, folder, mode="overwrite")
    got = read_csv(spark, folder, "a double, b string").collect()
    assert [tuple(r) for r in got] == [(7.0, "x")]


def test_read_tsv_dump(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    with open(os.path.join(folder, "basics.tsv"), "w", encoding="utf-8") as f:
        f.write("tconst\ttitleType\tprimaryTitle\tgenres\n")
        f.write('tt1\tmovie\tOne "quoted word\tHeist,Noir\n')
        f.write("tt2\tshort\t\\N\t\\N\n")
    got = read_tsv(spark, folder, "tconst string, primaryTitle string, genres string").collect()
    assert sorted(tuple(r) for r in got) == [("tt1", 'One "quoted word', "Heist,Noir"),
                                             ("tt2", None, None)]


def test_sitemaps_skip_corrupt_and_missing_files(spark):
    folder = tempfile.mkdtemp(prefix="sitemaps-")
    # Sitemap files made up for the test; the second one is deliberately broken off.
    entry = "<url><loc>{}</loc><priority>0.4</priority></url>"
    places = ["https://films.test/m/salt_ferry_1987", "https://films.test/tv/nine_doors",
              "https://films.test/m/salt_ferry_1987"]
    with open(os.path.join(folder, "first.xml"), "w") as f:
        f.write('<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">'
                + "".join(map(entry.format, places)) + "</urlset>")
    with open(os.path.join(folder, "second.xml"), "w") as f:
        f.write("<urlset><url><loc>https://films.test/m/lo")
    assert sorted(r.loc for r in read_sitemaps(spark, f"{folder}/*.xml").collect()) == sorted(places)
    assert read_sitemaps(spark, f"{folder}/none/*.xml").count() == 0


def test_api_pages_json(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    # API pages made up for the test: two films, a page without results and a corrupt line.
    films = [{"id": 811, "title": "Nine Doors", "genre_ids": [4]}, {"id": 812, "title": None}]
    with open(os.path.join(folder, "pages.json"), "w") as f:
        f.write(json.dumps({"page": 3, "total_pages": 9, "results": films}) + "\n")
        f.write(json.dumps({"page": 4, "total_pages": 9, "results": []}) + "\n<busy>\n")
    got = sorted((r.id, r.title, r.genre_ids) for r in read_api_pages(spark, folder).collect())
    assert got == [(811, "Nine Doors", [4]), (812, None, None)]


def test_writers_keep_an_existing_folder_unless_asked(spark):
    from kinora.sources.files import write_parquet
    folder = tempfile.mkdtemp(prefix="keep-")
    marker = os.path.join(folder, "keep.txt")
    with open(marker, "w") as f:
        f.write("made by the test")
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    for writer in (write_csv, write_parquet):
        with pytest.raises(Exception):
            writer(df, folder)
        assert os.path.exists(marker)
    write_parquet(df, os.path.join(folder, "new"))
    assert spark.read.parquet(os.path.join(folder, "new")).count() == 1


def test_csv_keeps_texts_that_look_like_null(spark, tmp_path):
    texts = ["\\N", "\\\\N", "\\", "\\Name", "", None]
    write_csv(spark.createDataFrame(list(enumerate(texts)), "i int, t string"), str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), "i int, t string").orderBy("i").collect()
    assert [r.t for r in back] == texts


def test_staged_tables_go_with_their_run(spark):
    import os

    from kinora.session import stage, temporary_stages
    kept = stage(spark.range(3), "kept")
    paths = []
    with temporary_stages(spark):
        paths += stage(spark.range(5), "temporary").inputFiles()
        assert all(os.path.exists(p.removeprefix("file://")) for p in paths)
    assert paths and not any(os.path.exists(p.removeprefix("file://")) for p in paths)
    assert kept.count() == 3
