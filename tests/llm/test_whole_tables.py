"""Results over a whole documents table against plain versions without Spark, and the ways for large groups."""

from __future__ import annotations

import collections
import hashlib
import re
import zlib

import duckdb
import pytest

from kinora.llm import near_dedup, suffix_dedup
from kinora.llm.decontamination import benchmark_leaks
from kinora.llm.personal_data import personal_data
from kinora.llm.sharding import shard_documents
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def table(name, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{data_dir('sf0.001')}/{name}.parquet'").fetchall()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_leaks_equal_a_search_for_every_window(spark):
    windows = collections.defaultdict(set)
    for item, text in table("benchmark", "item_id, text"):
        ws = words(text)
        for i in range(max(1, len(ws) - 9) if ws else 0):
            windows[tuple(ws[i:i + 10])].add(str(item))
    sizes = {len(w) for w in windows}
    want = []
    for doc, text in table("documents", "doc_id, text"):
        ws, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(ws) - size + 1):
                found = windows.get(tuple(ws[i:i + size]))
                if found:
                    hit.update(range(i, i + size))
                    items |= found
        want.append((doc, len(ws), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)))
    assert sorted(map(tuple, benchmark_leaks(spark, data_dir("sf0.001")).collect())) == sorted(want)
    assert any(w[5] for w in want)


def test_sizes_and_checksums_of_the_shard_plan(spark):
    want = {doc: (len((text or "").encode()) + 8, zlib.crc32((text or "").encode()))
            for doc, text in table("documents", "doc_id, text")}
    got = shard_documents(spark, data_dir("sf0.001")).collect()
    assert len(got) == len(want) and {r.doc_id: (r.size, r.text_crc32) for r in got} == want


def valid(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_personal_data_equals_the_four_patterns(spark):
    # Numbers and addresses made up for the test.
    odd = [None, "", "4111 1111 1111 1111 and 4111-1111-1111-1112, 41111111111111111111", "+49 (30) 1234-567 8. +1 2",
           "a@b.c@d.e @x.y a@b 1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.255", "é+4930123456789x 😀 a.b%c@d-e.f.g. ٣٣٣"]
    rows = table("documents", "doc_id, text") + [(-i, t) for i, t in enumerate(odd, 1)]
    want = []
    for doc, text in rows:
        spans = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items())
                 for m in re.finditer(p, text or "") if valid(kind, m[0])]
        counts = collections.Counter(k for _, k, _ in spans)
        listed = ",".join(f"{list(PATTERNS)[k]}:{a}:{b}" for a, k, b in sorted(spans))
        want.append((doc, *(counts[k] for k in range(4)), sha256(listed)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = personal_data(docs).select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert all(sum(w[k] for w in want) > 2 for k in range(1, 5))


@pytest.mark.parametrize("module, limits, name", [
    (near_dedup, {"_BLOCK_SETS": 3, "_BLOCK_SHINGLES": 200}, "near_duplicates"),
    (suffix_dedup, {"_GROUP": 1}, "without_repeats")])
def test_blocks_of_large_groups_change_no_result(spark, monkeypatch, module, limits, name):
    base = [f"w{i}" for i in range(120)]
    # A family of texts that differ in one word each, and texts that share a long passage.
    texts = [" ".join([*base[:i], "x", *base[i + 1:]]) for i in range(0, 120, 8)]
    texts += [f"{i} " * 30 + " ".join(base[i:i + 70]) for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    whole = sorted(map(tuple, getattr(module, name)(docs).collect()))
    for limit, value in limits.items():
        monkeypatch.setattr(module, limit, value)
    assert sorted(map(tuple, getattr(module, name)(docs).collect())) == whole
