"""Token files: documents as token ids in patched frame-of-reference blocks.

A file is a Parquet dataset that Spark writes and reads wherever the cluster stores data.  Each of its
rows is a segment of whole documents, in ascending doc_id order.  The ids of a segment are cut into
blocks of 1024.  A block keeps its minimum and, for every id, the difference to it in so many bits as
a percentile of the differences needs; the few that need more are patched from exception lists.  The
index of block starts allows single blocks to be unpacked.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinora.llm.tokens import TextEncoder
from kinora.session import staging_path

BLOCK = 1024
_LANES = BLOCK // 64
_SEGMENT = 1 << 18
# Texts encoded at once.
_TEXTS = 1000

# Binary columns hold little-endian numbers: u4 for ids, places and starts, u1 for widths.
SCHEMA = ("part int, part_start bigint, doc_ids array<{id}>, doc_tokens array<bigint>,"
          " minima binary, widths binary, block_starts binary, packed binary,"
          " exception_places binary, exceptions binary")


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """(blocks, 64, lanes) values of ``width`` bits as (blocks, width, lanes) 64-bit words."""
    out = np.zeros((len(values), width, _LANES), np.uint64)
    for row in range(64 if width else 0):
        word, shift = divmod(row * width, 64)
        out[:, word] |= values[:, row] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= values[:, row] >> np.uint64(64 - shift)
    return out


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(words), 64, _LANES), np.uint64)
    mask = np.uint64((1 << width) - 1)
    for row in range(64 if width else 0):
        word, shift = divmod(row * width, 64)
        out[:, row] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            out[:, row] |= words[:, word + 1] << np.uint64(64 - shift)
    return out & mask


def pack_ids(ids: np.ndarray, percentile: float = 0.98) -> dict[str, bytes]:
    """The binary columns of a segment for an array of unsigned 32-bit ids."""
    blocks = -(-len(ids) // BLOCK)
    # The last block is filled with its last id, which readers cut off.
    padded = np.pad(ids, (0, blocks * BLOCK - len(ids)), mode="edge") if len(ids) else ids
    table = padded.reshape(blocks, BLOCK)
    minima = table.min(axis=1) if blocks else table.reshape(0)
    above = table - minima[:, None]
    rank = min(BLOCK - 1, int(percentile * BLOCK))
    wanted = np.partition(above, rank, axis=1)[:, rank]
    widths = np.frexp(wanted.astype(np.float64))[1].astype(np.uint8)
    over = (above >> np.minimum(widths, 31)[:, None]) >> (widths == 32)[:, None]
    places = np.flatnonzero(over)
    starts = np.cumsum(widths.astype(np.int64) * _LANES * 8)
    packed = np.zeros(int(starts[-1]) if blocks else 0, np.uint8)
    starts -= widths.astype(np.int64) * _LANES * 8
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        size = int(width) * _LANES * 8
        low = above[chosen].astype(np.uint64) & np.uint64((1 << int(width)) - 1)
        words = _pack(low.reshape(-1, 64, _LANES), int(width))
        packed[starts[chosen][:, None] + np.arange(size)] = \
            words.astype("<u8").reshape(len(chosen), -1).view(np.uint8)
    return {"minima": minima.astype("<u4").tobytes(), "widths": widths.tobytes(),
            "block_starts": starts.astype("<u4").tobytes(), "packed": packed.tobytes(),
            "exception_places": places.astype("<u4").tobytes(),
            "exceptions": above.reshape(-1)[places].astype("<u4").tobytes()}


def unpack_ids(segment: dict[str, bytes], count: int) -> np.ndarray:
    """The ``count`` ids that ``pack_ids`` has packed."""
    minima = np.frombuffer(segment["minima"], "<u4")
    widths = np.frombuffer(segment["widths"], np.uint8)
    starts = np.frombuffer(segment["block_starts"], "<u4").astype(np.int64)
    packed = np.frombuffer(segment["packed"], np.uint8)
    above = np.zeros((len(minima), BLOCK), np.uint32)
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        size = int(width) * _LANES * 8
        raw = packed[starts[chosen][:, None] + np.arange(size)]
        words = raw.view("<u8").reshape(len(chosen), int(width), _LANES)
        above[chosen] = _unpack(words, int(width)).reshape(len(chosen), BLOCK)
    flat = above.reshape(-1)
    flat[np.frombuffer(segment["exception_places"], "<u4")] = \
        np.frombuffer(segment["exceptions"], "<u4")
    return (above + minima[:, None]).reshape(-1)[:count]


_encoders: dict[tuple[int, int], TextEncoder] = {}


def _encoder(definition: str, end_id: int) -> TextEncoder:
    """The encoder of this worker, which keeps its memory of words from task to task."""
    key = (hash(definition), end_id)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition, end_id)
    return _encoders[key]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` and write the ids to a new token file at ``path``.

    ``tokenizer`` is the JSON file of a tokenizers tokenizer.  ``end_id`` follows each document.  A
    null text is empty; rows with the same doc_id, or none, follow one another.  The rows are
    distributed by doc_id over ``spark.sql.shuffle.partitions`` parts; only one batch of texts and one
    segment of ids are in a task's memory at a time.  An empty table gives a file without documents.
    Columns other than doc_id and text are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value, end_id)
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, counts, held, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            row = {"part": part, "part_start": before, "doc_ids": doc_ids, "doc_tokens": counts,
                   **pack_ids(np.concatenate(held))}
            return pa.RecordBatch.from_pylist([row], schema=target)

        target = None
        for batch in batches:
            if target is None:
                target = pa.schema([
                    ("part", pa.int32()), ("part_start", pa.int64()),
                    ("doc_ids", pa.list_(batch.schema.field(0).type)),
                    ("doc_tokens", pa.list_(pa.int64())),
                    *((name, pa.binary()) for name in (
                        "minima", "widths", "block_starts", "packed", "exception_places",
                        "exceptions"))])
            names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for at in range(0, len(names), _TEXTS):
                ids, n = encoder.encode([t or "" for t in texts[at:at + _TEXTS]])
                doc_ids += names[at:at + _TEXTS]
                counts += n.tolist()
                held.append(ids)
                size += len(ids)
                if size >= _SEGMENT:
                    yield segment()
                    before += size
                    doc_ids, counts, held, size = [], [], [], 0
        if doc_ids:
            yield segment()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id") \
        .sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, schema).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a token file, each with ``start``: the ids of all segments before it."""
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(
        F.sum(F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part, as many as the partitions that wrote the file.
    offsets = F.broadcast(parts.select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    return segments.join(offsets, "part").withColumn(
        "start", F.col("part_start") + F.col("_before")).drop("_before", "part_start")


def token_digests(segments: DataFrame) -> DataFrame:
    """Every document of a token file by unpacking it: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is that of the document's ids as
    little-endian unsigned 32-bit numbers, the end id included.
    """
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()
    names = ["minima", "widths", "block_starts", "packed", "exception_places", "exceptions"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                counts = np.array(batch["doc_tokens"][i].as_py(), np.int64)
                ids = unpack_ids({n: batch[n][i].as_py() for n in names}, int(counts.sum()))
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(ends - counts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][i].values, pa.array(batch["start"][i].as_py() + ends - counts),
                     pa.array(counts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.select("doc_ids", "doc_tokens", "start", *names).mapInArrow(
        digest, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenize_documents(spark: SparkSession, source_dir: str,
                       tokenizer: str | None = None) -> DataFrame:
    """Write the ``documents`` of ``source_dir`` as a token file and return its digests as read back.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = staging_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), path, tokenizer)
    return token_digests(read_tokens(spark, path))
