"""Removal of repeated passages by sorting the suffixes that may begin one.

A passage is repeated if its ``length`` bytes also start anywhere else.  Sorting every suffix of a
corpus would move it many times over, so suffixes are first narrowed down: the smallest hashed
32-gram of a window travels with the window wherever it is repeated.  Windows next to each other
mostly share it and form a run.  Runs whose gram occurs once are done, and runs that are equal as a
whole are settled by counting.  Only for different runs with the same gram the suffixes are sorted, by
deep-shallow sorting: a multikey sort to a shallow depth, then blind tries for what is still equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kinora.llm.components import whole_groups
from kinora.llm.repeats import hit_cells, may_hit
from kinora.session import stage

_GRAM = 32
_SHALLOW = 24
# Bytes handled at once, suffixes sorted at once, and runs of one gram that one task gets.
_CHUNK, _SUFFIXES, _GROUP = 1 << 20, 2_000_000, 200_000


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each place on, by doubling."""
    hashes = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    factor, width = 0xD6E8FEB86659FD93, 1
    while width < _GRAM:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    hashes ^= hashes >> np.uint64(29)
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``width`` values from each place on."""
    out, have = hashes, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest gram, first window and number of windows of each run of a text.

    Where a run's gram turns up again inside it, the text may repeat itself there.  Such a run is cut in
    two, so that its gram counts as repeated.
    """
    found = []
    for at in range(0, len(text) - length + 1, _CHUNK):
        part = np.frombuffer(text, np.uint8)[at:at + _CHUNK + length - 1]
        grams = _gram_hashes(part)
        smallest = _smallest(grams, length - _GRAM + 1)
        first = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
        count = np.diff(first, append=len(smallest))
        again = np.cumsum(grams[length - _GRAM:] == smallest)
        periodic = again[first + count - 1] > again[first]
        first = np.sort(np.concatenate([first, (first + count // 2)[periodic]]))
        found.append((smallest[first], first + at, np.diff(first, append=len(smallest))))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_suffixes(text: np.ndarray, starts: np.ndarray, classes: np.ndarray,
                      length: int) -> np.ndarray:
    """Which suffixes agree in ``length`` bytes with another one of their class.

    ``text`` must go on for 8 bytes behind the last suffix.  The suffixes are sorted by class and by
    their first bytes, eight at a time, down to the shallow depth.  The groups that remain have long
    common prefixes; each gets a blind trie, built level by level for all groups at once: the trie
    skips to the first byte in which a group differs and branches there.
    """
    words = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    order = np.argsort(classes, kind="stable")
    group = classes[order]
    for depth in range(0, _SHALLOW, 8):
        key = words[starts[order] + depth].astype(np.uint64)
        within = np.lexsort((key, group))
        order, key, group = order[within], key[within], group[within]
        new = np.append(True, (group[1:] != group[:-1]) | (key[1:] != key[:-1]))[:len(order)]
        group = np.cumsum(new)
        order, group = _together(order, group)
    repeated = np.zeros(len(starts), bool)
    depth = np.full(len(order), _SHALLOW)
    while len(order):
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        leader = np.repeat(starts[order[first]], np.diff(first, append=len(order)))
        own, skip = starts[order], np.full(len(order), length)
        alike = np.arange(len(order))
        at = depth.copy()
        while len(alike):
            mine, theirs = words[own[alike] + at[alike]], words[leader[alike] + at[alike]]
            differs = np.flatnonzero(mine != theirs)
            if len(differs):
                gap = (mine[differs] ^ theirs[differs]).astype(np.uint64)
                equal = (64 - np.frexp(gap.astype(np.float64))[1]) // 8
                skip[alike[differs]] = at[alike[differs]] + np.maximum(equal, 0)
            at[alike] += 8
            alike = alike[(mine == theirs) & (at[alike] < length)]
        branch = np.minimum.reduceat(np.minimum(skip, length), first)
        branch = np.repeat(branch, np.diff(first, append=len(order)))
        done = branch >= length
        repeated[order[done]] = True
        order, group, branch, own = order[~done], group[~done], branch[~done], own[~done]
        byte = text[own + branch]
        within = np.lexsort((byte, group))
        order, group, byte, branch = (x[within] for x in (order, group, byte, branch))
        new = np.append(True, (group[1:] != group[:-1]) | (byte[1:] != byte[:-1]))[:len(order)]
        group, depth = np.cumsum(new), branch
        order, group, depth = _together(order, group, depth)
    return repeated


def _together(order: np.ndarray, group: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, ...]:
    """Drop suffixes that are alone in their group."""
    keep = np.bincount(group, minlength=1)[group] > 1
    return tuple(x[keep] for x in (order, group, *more))


def _find_runs(docs: DataFrame, length: int) -> DataFrame:
    """gram, content (hash of the run's bytes), doc (row of ``docs``), first and windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                grams, firsts, windows, contents, owners = [], [], [], [], []
                for row, text in enumerate(batch.column(1)[at:at + 500].to_pylist(), at):
                    text = text.encode()
                    gram, first, count = runs(text, length)
                    grams.append(gram)
                    firsts.append(first)
                    windows.append(count)
                    contents += [xxh3_64_intdigest(text[a:b]) for a, b in
                                 zip(first.tolist(), (first + count + length - 1).tolist())]
                    owners.append(np.full(len(gram), row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(grams).view(np.int64)),
                     pa.array(np.array(contents, np.uint64).view(np.int64)),
                     batch.column(0).take(pa.array(np.concatenate(owners))),
                     pa.array(np.concatenate(firsts)), pa.array(np.concatenate(windows))],
                    ["gram", "content", "doc", "first", "windows"])

    return docs.select("doc", "text").where(F.octet_length("text") >= length).mapInArrow(
        find, "gram bigint, content bigint, doc bigint, first bigint, windows bigint")


def _cut_runs(length: int):
    """Task function: the bytes of the listed runs of each text, dealt to buckets.

    Runs of a very common gram are dealt window by window, by their content: equal ones meet.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, listed in zip(*(c.to_pylist() for c in batch.columns)):
                text = text.encode()
                for run in listed:
                    first, end = run["first"], run["first"] + run["windows"]
                    if run["common"]:
                        for at in range(first, end):
                            window = text[at:at + length]
                            bucket = xxh3_64_intdigest(window) - (1 << 63)
                            rows.append((bucket, doc, at, run["alone"], window))
                    else:
                        rows.append((run["gram"], doc, first, run["alone"], text[first:end + length - 1]))
                    if len(rows) >= 5000:
                        yield _batch(rows)
                        rows = []
            if rows:
                yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          ["bucket", "doc", "first", "alone", "bytes"])

    return cut


def _sort_runs(length: int):
    """Task function: the repeated passages in the runs of each bucket, as doc, first, end."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            parts = table.column(4).combine_chunks()
            sizes = np.diff(np.frombuffer(parts.buffers()[1], np.int32)[
                parts.offset:parts.offset + len(parts) + 1])
            text = np.frombuffer(b"".join([*parts.to_pylist(), bytes(8)]), np.uint8)
            windows = sizes.astype(np.int64) - length + 1
            row = np.repeat(np.arange(len(windows)), windows)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            starts = np.repeat(np.cumsum(sizes) - sizes, windows) + inside
            _, classes = np.unique(table.column(0).to_numpy(), return_inverse=True)
            repeated = np.zeros(len(row), bool)
            # Equal suffixes have equal first bytes: a large table is sorted in so many parts.
            share = -(-len(row) // _SUFFIXES)
            deal = (text[starts].astype(np.int64) * 31 + text[starts + length // 2]) % max(share, 1)
            for k in range(share):
                some = np.flatnonzero(deal == k)
                repeated[some] = repeated_suffixes(text, starts[some], classes[row[some]], length)
            repeated &= table.column(3).to_numpy()[row]
            hits = np.flatnonzero(repeated)
            if not len(hits):
                continue
            new = np.append(True, (np.diff(hits) > 1) | (np.diff(row[hits]) > 0))
            a, b = hits[new], hits[np.append(new[1:], True)]
            first = table.column(2).to_numpy()[row[a]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(table.column(1).to_numpy()[row[a]]), pa.array(first + inside[a]),
                 pa.array(first + inside[b] + length)], ["doc", "first", "end"])

    return sort


def repeated_passages(docs: DataFrame, length: int = 200, filter_bits: int = 26) -> DataFrame:
    """doc, first and end (in bytes) of passages of ``docs`` (doc, text) that are repeated.

    Every byte of a repeated passage is in one of the rows; rows may overlap.
    """
    found = stage(_find_runs(docs, length), "passage_runs")
    shared = found.where(may_hit("gram", hit_cells(found.select("gram"), filter_bits)))
    contents = stage(shared.groupBy("gram", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "first", "windows")).alias("run")),
        "run_contents")
    equal = shared.join(stage(contents.where("n > 1").select("gram", "content"), "equal_runs"),
                        ["gram", "content"]).select(
        "doc", "first", (F.col("first") + F.col("windows") + length - 1).alias("end"))
    varied = stage(contents.groupBy("gram").agg(F.count("*").alias("variants"))
                   .where("variants > 1"), "varied_grams")
    listed = stage(contents.join(varied, "gram").groupBy("run.doc").agg(F.collect_list(F.struct(
        "gram", "run.first", "run.windows", (F.col("n") == 1).alias("alone"),
        (F.col("variants") > _GROUP).alias("common"))).alias("runs")), "listed_runs")
    near = docs.where(may_hit("doc", hit_cells(listed.select("doc"), times=1)))
    pieces = near.join(listed, "doc").select("doc", "text", "runs").mapInArrow(
        _cut_runs(length), "bucket bigint, doc bigint, first bigint, alone boolean, bytes binary")
    different = pieces.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _sort_runs(length), "doc bigint, first bigint, end bigint")
    return equal.unionByName(different)


def _cut_text(text: str, spans: list[list[int]] | None) -> tuple[int, int, int, str]:
    source = text.encode()
    kept, at, removed, count = hashlib.sha256(), 0, 0, 0
    for first, end in sorted(spans or ()):
        if first > at or not count:
            kept.update(source[at:first])
            count += 1
            at = first
        removed += max(0, end - at)
        at = max(at, end)
    kept.update(source[at:])
    return len(source), removed, count, kept.hexdigest()


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """What is left of every document once all repeated passages of ``length`` bytes are removed.

    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept_sha256 (of the remaining
    bytes).  All occurrences go, within one document too; passages never cross documents.  Null texts
    are empty; texts shorter than ``length`` bytes stay whole; a row repeated as a whole loses its text
    like any other copy.  An empty table gives an empty result.  Columns other than doc_id and text are
    not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("doc_id", "text"))
    spans = stage(repeated_passages(texts, length).groupBy("doc").agg(
        F.collect_set(F.array("first", "end")).alias("spans")), "repeated_spans")
    hit = may_hit("doc", hit_cells(spans.select("doc"), times=1))
    marked = texts.withColumn("hit", hit)
    # Texts without any repeated passage need not meet the spans.
    cut = marked.where("hit").join(spans, "doc", "left").select("doc_id", "text", "spans").unionByName(
        marked.where("NOT hit").select("doc_id", "text",
                                       F.lit(None).cast("array<array<bigint>>").alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_cut_text(t, s) for t, s in zip(batch.column(1).to_pylist(),
                                                    batch.column(2).to_pylist())]
            n, removed, count, digest = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (n, removed, count)),
                 pa.array(digest, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return cut.mapInArrow(remove, f"doc_id {id_type}, n_bytes bigint, n_removed bigint,"
                                  " n_spans bigint, kept_sha256 string")


def deduplicate_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` of ``source_dir`` without passages of 200 bytes that occur elsewhere."""
    return without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
