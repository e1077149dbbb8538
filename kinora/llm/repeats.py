"""A fixed-size filter that tells which keys may occur in a table, or occur more than once.

Every task counts its own keys into a Bloom filter whose cells saturate at two.  The tasks'
filters are merged cell by cell, and the cells that two or more keys have hit form a bit map of
fixed size, whatever the number of rows.  A key of which some cell was hit only once is certain
to be alone; any other key may be repeated.  More keys than the filter was sized for make it less
selective, never wrong.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from kinora.session import stage

# Cells of one merge row: 8 KB for each of its two planes.
_SEGMENT = 1 << 16
# Odd multipliers, one for each cell that a key hits.
_HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def _cells(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    keys = keys.astype(np.uint64, copy=False)
    return [((keys ^ (keys >> np.uint64(31))) * np.uint64(m)) >> np.uint64(64 - bits)
            for m in _HASHES]


def _planes(once: np.ndarray, twice: np.ndarray, segment: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "segment": pa.array([segment], pa.int32()),
        "once": pa.array([once.tobytes()], pa.binary()),
        "twice": pa.array([twice.tobytes()], pa.binary())})


def hit_cells(keys: DataFrame, bits: int = 25, times: int = 2) -> bytes:
    """The bit map of cells hit by ``times`` (1 or 2) or more rows of ``keys``, one bigint column.

    Its size is ``2 ** bits`` bits (4 MB by default), which bounds what is sent to the driver and
    from there to the tasks.  Null keys are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint8)
        for batch in batches:
            for cells in _cells(batch.column(0).drop_null().to_numpy(zero_copy_only=False), bits):
                cell, n = np.unique(cells, return_counts=True)
                counts[cell] = np.minimum(counts[cell] + np.minimum(n, 2), 2)
        for segment, part in enumerate(counts.reshape(-1, min(_SEGMENT, 1 << bits))):
            if part.any():
                yield _planes(np.packbits(part > 0), np.packbits(part > 1), segment)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for segment, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                if segment in merged:
                    seen = merged[segment]
                    merged[segment] = [seen[0] | a, seen[1] | b | (seen[0] & a)]
                else:
                    merged[segment] = [a, b]
        for segment, (once, twice) in merged.items():
            wanted = once if times == 1 else twice
            if wanted.any():
                yield _planes(np.zeros(0, np.uint8), wanted, segment)

    schema = "segment int, once binary, twice binary"
    merged = keys.mapInArrow(count, schema).repartition("segment").mapInArrow(merge, schema)
    out = np.zeros((1 << bits) // 8, np.uint8)
    for row in merged.select("segment", "twice").toLocalIterator():
        part = np.frombuffer(row["twice"], np.uint8)
        out[row["segment"] * len(part):][:len(part)] = part
    return out.tobytes()


def _hit(keys: pa.Array, cells: bytes) -> np.ndarray:
    bits, bitmap = (len(cells) * 8).bit_length() - 1, np.frombuffer(cells, np.uint8)
    out = np.ones(len(keys), bool)
    for cell in _cells(keys.fill_null(0).to_numpy(zero_copy_only=False), bits):
        out &= (bitmap[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7))).astype(np.uint8)
                & 1).astype(bool)
    return out


def may_hit(key, cells: bytes):
    """Column: whether the bigint ``key`` may be among the keys that ``cells`` was made from.

    True for all of them and, as long as the map is sparse, for very few others.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(cells)

    @F.arrow_udf(BooleanType())
    def test(keys: pa.Array) -> pa.Array:
        return pa.array(_hit(keys, shared.value))

    return test(key)


def among(listed: DataFrame, others: DataFrame, bits: int = 25) -> Callable[[pa.Array], np.ndarray]:
    """A function for tasks that tells which bigint keys are in ``listed``.

    It is certain for all keys in ``listed`` or ``others``, tables of one bigint column that may share keys.
    Keys that hit the map of ``listed`` by chance get a map of their own, and so on until none is left, so
    that no row has to be shuffled to be told.
    """
    listed, others = listed.toDF("_key"), others.toDF("_key")
    cells = hit_cells(listed, bits, times=1)
    wrong = stage(others.where("_key IS NOT NULL").where(may_hit(F.col("_key"), cells)).distinct().join(
        listed, "_key", "left_anti"), "wrongly_hit")
    besides = None if wrong.isEmpty() else among(wrong, listed, bits)
    shared = listed.sparkSession.sparkContext.broadcast(cells)

    def test(keys: pa.Array) -> np.ndarray:
        found = _hit(keys, shared.value) & keys.is_valid().to_numpy(zero_copy_only=False)
        return found & ~besides(keys) if besides else found

    return test


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``dropped``, a table of one column of doc_ids.

    Only rows that may be dropped meet the list; all others pass without a shuffle.  Rows without
    doc_id stay.
    """
    listed = stage(dropped.toDF("_dropped").where("_dropped IS NOT NULL").distinct(), "dropped_ids")
    key = F.xxhash64("doc_id")
    marked = docs.withColumn("_listed", may_hit(
        key, hit_cells(listed.select(F.xxhash64("_dropped").alias("key")), times=1)))
    near = marked.where("_listed").join(listed, F.col("doc_id") == F.col("_dropped"), "left_anti")
    return marked.where("NOT _listed").unionByName(near).select(*docs.columns)


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with each row that is repeated as a whole only once.

    Only rows whose hash may occur twice are shuffled; all others pass.
    """
    key = F.xxhash64(*docs.columns)
    marked = docs.withColumn("_twice", may_hit(key, hit_cells(docs.select(key.alias("key")))))
    return marked.where("NOT _twice").unionByName(marked.where("_twice").dropDuplicates()) \
        .select(*docs.columns)
