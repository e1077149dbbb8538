"""Operators over small tables with nulls, repeated rows, ties and columns of clashing names."""

from __future__ import annotations

import collections
import hashlib
import math
import pathlib
import random
import time
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kinora.llm import near_dedup
from kinora.llm import quality as quality_module
from kinora.llm.decontamination import find_leaks, remove_leaks
from kinora.llm.exact_dedup import EXACT_COPIES_SQL, exact_copies, exact_copies_of_documents
from kinora.llm.mixing import mix_plan, mixed
from kinora.llm.near_dedup import near_duplicates
from kinora.llm.personal_data import personal_data
from kinora.llm.quality import quality
from kinora.llm.repeats import among, without_ids
from kinora.llm.sharding import into_shards, shard_plan
from kinora.llm.suffix_dedup import without_repeats
from kinora.llm.token_files import read_tokens, token_digests, write_tokens
from kinora.llm.toxicity import toxicity, train
from kinora.session import BATCH_CONF, CLEANUP_CONF, checkpoint_root, small_batches, stage, staging_path
from tests.conftest import data_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n string, key string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: shared passages, copies with a changed word, empty, null and long ones."""
    r = random.Random(8)
    vocabulary = ["".join(r.choice("abcdeé") for _ in range(r.randint(2, 7))) for _ in range(300)]
    passages = [" ".join(r.choices(vocabulary, k=60)) for _ in range(12)]
    texts = [" ".join(r.sample(passages, r.randint(1, 3))) for _ in range(60)]
    texts += [t.replace(" ", " changed ", 1) for t in texts[:20]] + texts[:10]
    texts += [None, "", "", "two words", "ab " * 400, "x", passages[0][:150], "\t \n"]
    out = [(i, t, r.choice(["en", "fr", None]), r.choice(["a", "a", "a", "b", "c", None]),
            len(t or ""), "n", "k") for i, t in enumerate(texts)]
    return [*out, out[5], (None, texts[3], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_copies(spark, docs, rows):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    got = exact_copies(docs).collect()
    assert len(got) == len({(r[0], r[1]) for r in rows})
    for r in got:
        same = next(ids for text, ids in groups.items()
                    if hashlib.sha256(text.encode()).hexdigest() == r.text_sha256)
        keep = max(i for i in same if i is not None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(same), r.doc_id == keep)
    documents = duckdb.sql(f"SELECT * FROM '{data_dir('sf0.001')}/documents.parquet'")
    want = duckdb.query_df(documents.df(), "documents", EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_copies_of_documents(spark, data_dir("sf0.001")).collect())) == \
        sorted(want)


def test_repeated_passages(docs, rows):
    size, seen = 200, collections.Counter()
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    for _, t in texts:
        seen.update(t[i:i + size] for i in range(len(t) - size + 1))
    want = []
    for name, t in texts:
        hit = {j for i in range(len(t) - size + 1) if seen[t[i:i + size]] > 1 for j in range(i, i + size)}
        kept = bytes(b for i, b in enumerate(t) if i not in hit)
        want.append((str(name), len(t), len(hit), sum(i - 1 not in hit for i in hit),
                     hashlib.sha256(kept).hexdigest()))
    got = [(str(r[0]), *r[1:]) for r in without_repeats(docs).collect()]
    assert sorted(got) == sorted(want)


def test_near_duplicates(docs, rows):
    sets, group = {}, {}
    for name, text, *_ in rows:
        ws = (text or "").split()
        if name is not None:
            sets[name] = {tuple(ws[i:i + 4]) for i in range(max(1, len(ws) - 3))} if ws else set()
            group[name] = name
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = near_duplicates(docs, words=4).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])
            assert r.kept == (group[r.doc_id] == r.doc_id)


def test_leaks_are_found_and_removed(spark, docs, rows):
    passage = next(r[1] for r in rows if r[1]).split()[:20]
    items = spark.createDataFrame([("q", " ".join(passage)), ("q2", None), (None, "two words")],
                                  "item_id string, text string")
    found = {r.doc_id: r for r in find_leaks(docs, items).collect()}
    assert found[0].n_hit >= 20 and found[0].item_ids == ["q"]
    split = {r.doc_id: r for r in find_leaks(docs, items, block_words=5).collect()}
    assert split == found
    left = remove_leaks(docs, items, max_coverage=0.6)
    assert left.columns == docs.columns and left.where("text IS NULL").count() == 1
    assert find_leaks(left, items).where("n_hit > 0").count() == 0


def test_blocks_of_items_change_no_removal(spark):
    # Invented words; each text has parts of two items, which overlap in every other text.
    items, texts = [], []
    for i in range(8):
        w = [f"w{i}x{k}" for k in range(60)]
        second = w[12:28] if i % 2 else w[20:30]
        items += [(f"{i}a", " ".join(w[:20] if i % 2 else w[:12])), (f"{i}b", " ".join(second))]
        texts.append((i, " ".join(w if i % 2 else w[:12] + w[20:30] + w[40:52])))
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    items = spark.createDataFrame(items, "item_id string, text string")
    whole, split = (sorted(remove_leaks(docs, items, block_words=n).collect()) for n in (250_000, 100))
    assert whole == split == [(i, " " + " ".join(texts[i][1].split()[28:])) for i in (1, 3, 5, 7)]


def test_shards_hold_the_mixture(docs, rows):
    plan = shard_plan(docs, shards=7).toPandas()
    sizes = plan.groupby("shard").size()
    assert len(plan) == len(rows) and sizes.max() - sizes.min() <= 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in plan.groupby("shard").slot)
    by_source = plan.groupby(["source", "shard"], dropna=False).size().unstack(fill_value=0)
    assert (by_source.max(axis=1) - by_source.min(axis=1)).max() <= 2
    placed = into_shards(docs, shards=7)
    assert placed.count() == placed.select("shard", "slot").distinct().count() == len(rows)


def test_mix_keeps_each_source_within_a_block_of_its_share(docs):
    weights = {"a": 0.25, "b": 0.5, "c": 0.25}
    stream = mix_plan(docs.where("source IS NOT NULL"), weights, block=1, frame=4) \
        .orderBy("position").collect()
    assert [r.position for r in stream] == list(range(len(stream)))
    served = collections.Counter()
    for n, r in enumerate(stream, 1):
        served[r.source] += 1
        assert all(abs(served[s] - w * n) < 1 for s, w in weights.items())
    everything = mixed(docs)
    assert everything.columns == docs.columns
    assert everything.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


@pytest.mark.parametrize("weights, sizes", [
    ({"a": 0.3335, "b": 0.6665}, {"a": 20_000, "b": 3_000}),
    ({"a": 0.61803, "b": 0.2, "c": 0.1, "d": 0.05, "e": 0.03197}, {s: 2_000 for s in "abcde"}),
])
def test_mix_does_not_drift_from_weights_between_slots(spark, weights, sizes):
    docs = spark.createDataFrame([(i, s) for s, n in sizes.items() for i in range(n)],
                                 "doc_id bigint, source string")
    stream = mix_plan(docs, weights).toPandas().sort_values("position")
    assert len(stream) > 59_000 and list(stream.position) == list(range(len(stream)))
    for source, weight in weights.items():
        off = (stream.source == source).cumsum() - weight * (stream.position + 1)
        assert off.abs().max() < 8
    firsts = stream[stream.epoch == 0]
    assert len(firsts) == len(firsts[["doc_id", "source"]].drop_duplicates()) == sum(sizes.values())


def test_mix_tells_small_sources_apart(spark):
    """Sources below a slot of a frame keep their own weights, and those without one appear too."""
    sizes = {"large": 3_000, "twice": 8, "once": 4, "none": 2, None: 1}
    docs = spark.createDataFrame([(i, s) for s, n in sizes.items() for i in range(n)],
                                 "doc_id bigint, source string")
    weights = {"large": 0.97, "twice": 0.02, "once": 0.01}
    stream = mix_plan(docs, weights, frame=20).toPandas().sort_values("position")
    assert list(stream.position) == list(range(len(stream)))
    assert len(stream[stream.epoch == 0]) == sum(sizes.values())
    times = stream.groupby("source").size()
    assert abs(times["twice"] - 2 * times["once"]) <= 3


def test_token_file(spark, docs, rows):
    import os

    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = staging_path(spark, "test_tokens")
    write_tokens(docs, folder, path)
    got = sorted(token_digests(read_tokens(spark, folder)).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    for r in got:
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(data))
        start += len(ids)
    empty = staging_path(spark, "test_no_tokens")
    write_tokens(docs.where("false"), empty, path)
    assert token_digests(read_tokens(spark, empty)).count() == 0


def test_toxicity_and_quality_on_held_out_labels(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    odd = F.xxhash64("doc_id") % 3 == 0
    scores = toxicity(docs, train(docs, labels.where(~odd))).join(labels.where(odd), "doc_id")
    right = scores.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).collect()
    assert dict(right)[1] > 0.75 and dict(right)[0] > 0.98
    kept = dict(quality(docs, labels.where(~odd)).join(labels.where(odd).withColumnRenamed(
        "quality", "good"), "doc_id").groupBy("good").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert kept[1] > 0.97 and kept[0] < 0.2


def test_quality_rejects_shuffled_words(spark):
    # Invented phrases; the junk has the words of clean text in random order.
    r = random.Random(6)
    vocabulary = ["".join(r.choices("abcdefghij", k=6)) for _ in range(400)]
    phrases = [" ".join(r.choices(vocabulary, k=8)) for _ in range(60)]
    texts = [". ".join(r.choices(phrases, k=20)) for _ in range(320)]
    texts[300:310] = [" ".join(r.sample(t.split(), 160)) for t in texts[300:310]]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(300)], "doc_id bigint, quality int")
    kept = {row.doc_id: row.kept for row in quality(docs, labels).collect()}
    assert not any(kept[i] for i in range(300, 310)) and all(kept[i] for i in range(310, 320))


def _smoothed(times, lower):
    """The probability of a word after a context from (context, word) counts: modified Kneser-Ney."""
    n = collections.Counter(times.values())
    y = n[1] / (n[1] + 2 * n[2])
    discounts = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
    assert all(0.1 < d < k - 0.05 for k, d in enumerate(discounts, 1))
    total, left = collections.Counter(), collections.Counter()
    for (context, _), count in times.items():
        total[context] += count
        left[context] += discounts[min(count, 3) - 1]

    def probability(context, word):
        if context not in total:
            return lower(context[1:], word)
        count = times.get((context, word), 0)
        kept = count - discounts[min(count, 3) - 1] if count else 0.0
        return kept / total[context] + left[context] / total[context] * lower(context[1:], word)

    return probability


def test_perplexity_equals_a_model_written_out(spark):
    r = random.Random(12)
    vocabulary = ["".join(r.choices("abcdefghij", k=5)) for _ in range(150)]
    odds = [1 / (i + 1) for i in range(150)]
    texts = [" ".join(r.choices(vocabulary, odds, k=r.randint(1, 60))) for _ in range(140)]
    texts += ["neverseen", f"{vocabulary[0]} neverseen {vocabulary[1]} {vocabulary[0]}", texts[0]]
    trusted = 100
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(trusted)], "doc_id bigint, quality int")

    threes, firsts = collections.Counter(), collections.Counter()
    for text in texts[:trusted]:
        line = ["<>", *text.split(), "<>"]
        firsts[("<>",), line[1]] += 1
        threes.update(((a, b), c) for a, b, c in zip(line, line[1:], line[2:]))
    twos = collections.Counter(((b,), c) for (_, b), c in threes) + firsts
    ones = collections.Counter(((), c) for _, c in twos)
    one = _smoothed(ones, lambda context, word: 1 / (len(ones) + 1))
    three = _smoothed(threes, _smoothed(twos, one))
    got = {row.doc_id: row.perplexity for row in quality(docs, labels).collect()}
    for i in range(trusted, len(texts)):
        line = ["<>", *texts[i].split(), "<>"]
        logs = [math.log(three(tuple(line[max(0, at - 2):at]), line[at])
                         if at > 1 else _smoothed(twos, one)(("<>",), line[1])) for at in range(1, len(line))]
        assert got[i] == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-9)


def test_large_rows_reach_python_a_megabyte_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.nbytes], pa.int64())})

    rows = spark.range(60, numPartitions=1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    usual = spark.conf.get(BATCH_CONF)
    with small_batches(spark):
        assert max(row.n for row in rows.mapInArrow(sizes, "n bigint").collect()) < 2 << 20
    assert spark.conf.get(BATCH_CONF) == usual


def test_quality_and_near_duplicates_read_texts_in_small_batches(spark, monkeypatch, tmp_path):
    limits = {}

    def noted(df, name, *args, **kwargs):
        limits[name] = spark.conf.get(BATCH_CONF)
        return stage(df, name, *args, **kwargs)

    docs = spark.createDataFrame([(i, f"{i} good words in a text", "en") for i in range(20)],
                                 "doc_id bigint, text string, lang string")
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id bigint, quality int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    for module in (quality_module, near_dedup, corpus_pipeline):
        monkeypatch.setattr(module, "stage", noted)
    corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count()
    corpus_pipeline.keep_distinct(spark, docs, str(tmp_path)).count()
    assert {limits[name] for name in ("words_by_document", "told_counts", "gains", "signatures", "near_groups")} \
        == {str(1 << 20)}


def test_parts_of_the_language_model_get_only_texts_that_they_have_words_of(spark):
    docs = spark.createDataFrame([(i, i, f"first{i} second{i} third{i}") for i in range(50)],
                                 "key bigint, doc bigint, text string")
    plan = quality_module._Plan(32, 4, np.zeros(0, np.uint64))
    rows = quality_module._spread(docs, lambda keys: np.ones(len(keys), bool), plan, 0, 32).collect()
    assert sum(len(row.text) // 2 for row in rows) == 50 * 4
    for row in rows:
        assert len(row.docs) // 8 == len(row.known) == len(set(np.frombuffer(row.text, np.uint16)))


def test_parts_of_the_language_model_answer_in_a_row_for_many_texts(spark):
    docs = spark.createDataFrame([(i, 100 + i, f"first{i} second{i} third{i}") for i in range(50)],
                                 "key bigint, doc bigint, text string").coalesce(1)
    plan = quality_module._Plan(4, 4, np.zeros(0, np.uint64))

    def known(keys):
        return np.ones(len(keys), bool)

    answers = quality_module._answer(quality_module._tell(quality_module._spread(docs, known, plan, 0, 4), plan), plan)
    gains = quality_module._score(quality_module._spread(docs, known, plan, 0, 4, by_place=True), answers, plan,
                                  quality_module._model(answers))
    assert gains.count() == 4
    assert sorted(row.doc for row in quality_module._added(gains).collect()) == list(range(100, 150))


def test_counts_of_the_language_model_travel_in_a_batch_each():
    counts = quality_module._counts(np.arange(5, dtype=np.uint64))
    table = quality_module._shared([(0, slot, 1, counts) for slot in range(3)])
    assert [batch.num_rows for batch in table.to_batches()] == [1, 1, 1]


def test_counts_of_the_language_model_travel_compressed_and_whole():
    keys = np.sort(np.random.default_rng(5).integers(0, 1 << 63, 3000).astype(np.uint64))
    numbers = np.arange(4 * 3000, dtype=np.int64).reshape(4, -1)
    for counts in (quality_module._Counts(keys, numbers, -numbers[1], numbers[2] % 3 == 0),
                   quality_module._counts(keys[:0])):
        row, = quality_module._shared([(0, 0, 1, counts)]).to_pylist()
        for got, expected in zip(quality_module._unshared([row])[0], counts):
            assert got.dtype == expected.dtype and got.shape == expected.shape and (got == expected).all()
    asked = quality_module._shared([(0, 0, 1, quality_module._counts(keys))])
    assert asked.nbytes < 9 * len(keys)


def shuffled_bytes(spark) -> int:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    files = [files.apply(i) for i in range(files.size())]
    return sum(f.length() for f in files if f.getName().startswith("shuffle_"))


def test_quality_leaves_no_shuffled_words_on_disk(spark):
    # Invented words in random order, so that they hardly compress.
    r = random.Random(4)
    texts = [" ".join("".join(r.choices("abcdefghij", k=5)) for _ in range(1000)) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(100)], "doc_id bigint, quality int")
    usual, before = spark.conf.get(CLEANUP_CONF), shuffled_bytes(spark)
    assert quality(docs, labels).count() == 100
    assert spark.conf.get(CLEANUP_CONF) == usual
    until = time.monotonic() + 10   # files are removed in the background
    while shuffled_bytes(spark) - before > sum(map(len, texts)) / 5 and time.monotonic() < until:
        time.sleep(0.1)
    assert shuffled_bytes(spark) - before < sum(map(len, texts)) / 5


def test_quality_leaves_less_on_disk_than_the_texts(spark):
    # Invented words in random order, so that hardly any n-gram occurs twice.
    r = random.Random(3)
    texts = [" ".join("".join(r.choices("abcdefghij", k=5)) for _ in range(1000)) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(100)], "doc_id bigint, quality int")
    folder = pathlib.Path(checkpoint_root(spark).removeprefix("file:")) / "kinora-staged"

    def size():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = size()
    assert quality(docs, labels).count() == 100
    assert size() - before < sum(map(len, texts)) / 2


def test_membership_is_exact_where_keys_hit_the_map_by_chance(spark):
    listed, others = spark.range(0, 6000, 3), spark.range(6000)
    keys = pa.array([*range(6000), None])
    assert among(listed, others, bits=14)(keys).tolist() == [k % 3 == 0 for k in range(6000)] + [False]


def test_stems_of_groups_take_no_blame(spark):
    # Invented texts: the toxic ones name a group, in two forms; "vile" makes them toxic.
    r = random.Random(4)
    filler = ["".join(r.choices("abcdefghij", k=4)) for _ in range(50)]
    texts = [" ".join(r.choices(filler, k=12)) + (f" vile {r.choice(['muslim', 'muslims'])}" if i % 3 == 0 else
             r.choice([" christian", " hindu", ""])) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id bigint, toxic int")
    weights, _ = train(docs, labels)
    named, other = (sum(weights.get(f, 0.0) for f in fs) for fs in ((b"muslim", b"musli-"),
                                                                   (b"christian", b"chris-", b"christia-")))
    assert abs(named - other) < 0.1 * weights[b"vile"]


def test_one_trusted_document_sets_no_narrow_limits(spark):
    # Invented phrases; only the first document of the second language is trusted.
    r = random.Random(9)
    phrases = [" ".join("".join(r.choices("abcdefghij", k=6)) for _ in range(8)) for _ in range(60)]
    docs = spark.createDataFrame(
        [(i, ". ".join(r.choices(phrases, k=r.randint(5, 30))), "en" if i < 300 else "nl") for i in range(330)],
        "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(301)], "doc_id bigint, quality int")
    assert quality(docs, labels).where("lang = 'nl' AND kept").count() >= 29


def test_empty_tables_give_empty_results(spark, docs):
    none, items = docs.where("false"), docs.selectExpr("doc_id AS item_id", "text").where("false")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for result in (exact_copies(none), without_repeats(none), near_duplicates(none), mix_plan(none),
                   find_leaks(none, items), remove_leaks(none, items), shard_plan(none), into_shards(none),
                   personal_data(none), quality(none, labels), toxicity(none, train(none, labels)),
                   without_ids(none, none.select("doc_id"))):
        assert result.count() == 0
    assert find_leaks(docs, items).where("n_hit > 0").count() == 0
    assert quality(docs, labels).where("kept").count() > 0
