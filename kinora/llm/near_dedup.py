"""Near-duplicate groups by an inverted join of MinHash signatures, confirmed on full shingle sets.

Documents with equal shingle sets count as one.  Each set gets a signature, and is posted under its
coordinate-value pairs.  Signatures of sets that are similar enough agree in a minimum number of
coordinates, so they share one of their rarest pairs: each set is posted under its rarest pairs only
(prefix), and the long lists of frequent pairs are skipped.  Within a list, agreeing coordinates are
counted.  What this links loosely is then compared on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kinora.llm.components import connected_components, whole_groups
from kinora.llm.repeats import hit_cells, may_hit
from kinora.session import stage

COORDINATES = 40
# Signatures of sets with a similarity of 0.8 agree in fewer coordinates once in a million pairs.
MIN_AGREEING = 19
# Largest block of a list, or of a group, that one task holds against another.
_BLOCK_SETS, _BLOCK_SHINGLES = 4000, 4_000_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_random = np.random.default_rng(11)
_FLIPS, _FACTORS = _random.integers(0, 2 ** 63, (2, COORDINATES), np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of all words, where there are fewer."""
    found = (text or "").encode().translate(_LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(size, len(found))
    mixed = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = _mix(mixed + hashes[i:i + len(mixed)])
    return np.unique(mixed)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and signature of each document."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, size) for t in batch.column(1).to_pylist()]
            counts = np.array([len(s) for s in sets], np.int64)
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                    for s in sets]
            table = np.zeros((len(sets), COORDINATES), np.int32)
            full = np.flatnonzero(counts)
            if len(full):
                flat = np.concatenate(sets)
                starts = (np.cumsum(counts) - counts)[full]
                for i, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS)):
                    hashed = ((flat ^ flip) * factor >> np.uint64(32)).astype(np.uint32)
                    table[full, i] = np.minimum.reduceat(hashed, starts).view(np.int32)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(sets) + 1) * COORDINATES, pa.int32()), pa.array(table.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(keys, pa.binary()), lists],
                ["doc_id", "n_shingles", "set_key", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {id_type}, n_shingles bigint, set_key binary, signature array<int>")


def _postings(sets: DataFrame) -> DataFrame:
    """bucket, node, signature: each set under its rarest coordinate-value pairs that others share.

    A list longer than a block is dealt to blocks, and every two blocks share a bucket.
    """
    pairs = sets.select("node", F.posexplode("signature").alias("i", "value")).select(
        "node", (F.shiftleft(F.col("i").cast("bigint"), 32)
                 + F.col("value").cast("bigint") + (1 << 31)).alias("pair"))
    lengths = stage(pairs.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1"), "list_lengths")
    shared = pairs.join(lengths, "pair").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("shared"))
    # Pairs that no other set has are the rarest: they use up places of the prefix.
    places = COORDINATES - MIN_AGREEING + 1 - (COORDINATES - F.size("shared"))
    posted = shared.where(places > 0).select("node", F.explode(F.slice("shared", 1, places)).alias("s"))
    blocks = F.ceil(F.col("s.n") / _BLOCK_SETS)
    own = F.pmod(F.xxhash64("node"), blocks)
    return posted.select("node", "s.pair", own.alias("own"),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other")) \
        .join(sets.select("node", "signature"), "node") \
        .select(F.xxhash64("pair", F.least("own", "other"), F.greatest("own", "other"))
                .alias("bucket"), "node", "signature")


def _spanning(count: int, linked) -> tuple[list[int], list[int]]:
    """Edges that join all that ``linked(u, rest)``, a mask over ``rest``, links step by step."""
    a, b = [], []
    rest = np.arange(count)
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            u = queue.pop()
            mask = linked(u, rest)
            found = rest[mask]
            a += [u] * len(found)
            b += found.tolist()
            queue += found.tolist()
            rest = rest[~mask]
    return a, b


def _edges(nodes: pa.ChunkedArray, a: list[int], b: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [nodes.take(pa.array(x, pa.int64())).combine_chunks() for x in (a, b)], ["a", "b"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between sets of a bucket whose signatures agree in enough coordinates."""
    for table in whole_groups(batches):
        keys = table.column(0).to_numpy()
        signs = table.column(2).combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
        sizes = np.diff(starts, append=len(keys))
        a, b = [], []
        # Most buckets hold a few sets: row i meets row i + 1 of all of them at once, and so on.
        small = np.repeat(sizes <= 8, sizes)
        for lag in range(1, min(8, len(keys))):
            first = np.flatnonzero((keys[lag:] == keys[:-lag]) & small[lag:])
            first = first[(signs[first] == signs[first + lag]).sum(axis=1) >= MIN_AGREEING]
            a += first.tolist()
            b += (first + lag).tolist()
        for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
            own = signs[start:start + size]
            x, y = _spanning(size, lambda u, rest: (own[rest] == own[u]).sum(axis=1) >= MIN_AGREEING)
            a += [start + i for i in x]
            b += [start + i for i in y]
        yield _edges(table.column(1), a, b)


def _similar(percent: int, size: int):
    """Task function: edges between texts of a group whose shingle sets are similar enough."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            keys = table.column(0).to_numpy()
            starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
            a, b = [], []
            for start, end in zip(starts, np.append(starts[1:], len(keys))):
                sets = [shingles(t.as_py(), size) for t in table.column(2)[start:end]]
                counts = np.array([len(s) for s in sets], np.int64)
                _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
                bounds = np.append(0, np.cumsum(counts))
                marked = np.zeros(numbers.max(initial=0) + 1, bool)

                def linked(u: int, rest: np.ndarray) -> np.ndarray:
                    own = numbers[bounds[u]:bounds[u + 1]]
                    marked[own] = True
                    hits = np.append(0, np.cumsum(marked[numbers]))
                    marked[own] = False
                    common = hits[bounds[rest + 1]] - hits[bounds[rest]]
                    return 100 * common >= percent * (counts[u] + counts[rest] - common)

                x, y = _spanning(len(sets), linked)
                a += [start + i for i in x]
                b += [start + i for i in y]
            yield _edges(table.column(1), a, b)

    return link


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    A document's set holds its distinct runs of ``words`` lower-cased words, or all its words as one
    run where it has fewer.  Two documents are linked if the sets' intersection is at least
    ``percent`` (80 or more) per cent of their union.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead to, its own
    included) and kept (whether that is its own).  Null and empty texts have no shingles and no
    links, nor have rows without doc_id, which are kept.  Rows that repeat a doc_id are linked as one.
    An empty table gives an empty result.  Columns other than doc_id and text are not read.
    """
    if percent < 80:
        raise ValueError("signatures are sized for similarities of 80 per cent or more")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stage(_signatures(docs, words), "signatures")
    sets = stage(signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"),
        F.first("n_shingles").alias("n_shingles")), "shingle_sets")
    edge = f"a {id_type}, b {id_type}"
    loose = connected_components(
        _postings(sets).repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_agreeing, edge), "loose_groups")

    # Loose groups are small but for large families of copies, which are compared block by block.
    members = stage(loose.join(sets.select("node", "n_shingles"), "node"), "loose_members")
    weights = stage(members.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / _BLOCK_SHINGLES), F.ceil(F.count("*") / _BLOCK_SETS))
        .alias("blocks")), "loose_blocks")
    own = F.pmod(F.xxhash64("node"), "blocks")
    dealt = members.join(weights, "component").withColumn("own", own).select(
        "node", F.explode(F.transform(
            F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
            lambda other: F.xxhash64("component", F.least("own", other), F.greatest("own", other))))
        .alias("bucket"))
    near = docs.select("doc_id", "text").where(
        may_hit(F.xxhash64("doc_id"), hit_cells(members.select(F.xxhash64("node")), times=1)))
    edges = near.join(dealt, F.col("doc_id") == F.col("node")).select("bucket", "node", "text") \
        .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_similar(percent, words), edge)
    groups = stage(connected_components(edges, "near_groups"), "near_groups")

    of_set = stage(sets.join(groups, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component")), "set_groups")
    return signed.join(of_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
        .alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` of ``source_dir``, on runs of four words."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), words=4)
