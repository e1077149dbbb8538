"""Nearest neighbours by cosine: a neighbour graph built by NN-descent, and greedy searches in it.

The graph gives every vector some near ones.  It starts with the nearest in cells that random
hyperplanes cut.  Then neighbours of neighbours are compared, joined by Spark through the neighbour
that they share, until hardly any list improves.  A search keeps a beam of the nearest vectors seen and
looks up the neighbours of those that it has not been to, until there are none.  Equal vectors are one
node of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kinora.llm.components import whole_groups
from kinora.session import stage

# Rows of a cell, and of the neighbours that are compared with each other at once.
_CELL, _MEETING = 1024, 64
# Tables of cells, each cut by other hyperplanes.
_TABLES = 16
# The graph is done when a smaller part of it is new after a round.
_SETTLED = 0.05
_EDGE = "node bigint, neighbour bigint, score float"


def _usable(vectors: DataFrame, keep: int) -> DataFrame:
    """node, vector and ids: each different vector, named by its smallest id, with its ``keep`` smallest."""
    finite = vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector")) \
        .where("id IS NOT NULL AND exists(vector, x -> x <> 0)"
               " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))").distinct()
    lengths = finite.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length")
    usual = lengths.first()
    ranked = finite.where(F.size("vector") == (usual["length"] if usual else 0)).withColumn(
        "rank", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("rank") <= keep)
    return stage(ranked.groupBy("vector").agg(
        F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids")), "vector_nodes")


def _matrix(lists: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(lists), -1)


@F.arrow_udf(DoubleType())
def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    """The cosine of two vectors of equal length, in double precision."""
    if not len(a):
        return pa.array([], pa.float64())
    x, y = _matrix(a), _matrix(b)
    return pa.array((x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))))


def _directions(packed: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors from bytes that keep a vector's direction."""
    rows = np.frombuffer(b"".join(packed.to_pylist()), np.int8).reshape(len(packed), -1).astype(np.float32)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _packed(nodes: DataFrame) -> DataFrame:
    """node, packed (the vector's direction in a byte a component) and cells, one of each table."""
    bits = max(0, (nodes.count() // _CELL).bit_length())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column(1))
            rows /= abs(rows).max(axis=1, keepdims=True)
            planes = np.random.default_rng(5).standard_normal((rows.shape[1], _TABLES * bits))
            sides = (rows @ planes > 0).reshape(len(rows), _TABLES, bits)
            cells = sides @ (1 << np.arange(bits, dtype=np.int64))
            yield pa.RecordBatch.from_pydict({
                "node": batch.column(0),
                "packed": pa.array([r.tobytes() for r in np.rint(rows * 127).astype(np.int8)], pa.binary()),
                "cells": pa.array(cells.tolist(), pa.list_(pa.int64()))})

    return stage(nodes.select("node", "vector").mapInArrow(
        pack, "node bigint, packed binary, cells array<bigint>"), "packed_vectors")


def _compare(keep: int):
    """Task function: edges between the rows of a group (group, node, packed, least, fresh).

    Of each row's edges that beat its ``least`` score, and have a fresh end, the ``keep`` best.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            groups, nodes = table.column(0).to_numpy(), table.column(1).to_numpy()
            least, fresh = table.column(3).to_numpy(), table.column(4).to_numpy()
            rows = _directions(table.column(2))
            starts = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1))
            found = []
            for start, end in zip(starts, np.append(starts[1:], len(groups))):
                own = rows[start:end]
                scores = own @ own.T
                np.fill_diagonal(scores, -2)
                scores[~(fresh[start:end, None] | fresh[None, start:end])] = -2
                if len(own) > keep:
                    bound = np.partition(scores, -keep, axis=1)[:, -keep]
                    a, b = np.nonzero((scores > least[start:end, None]) & (scores >= bound[:, None]))
                else:
                    a, b = np.nonzero(scores > least[start:end, None])
                found.append((nodes[start + a], nodes[start + b], scores[a, b]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in zip(*found)], ["node", "neighbour", "score"])

    return compare


def _edges(grouped: DataFrame, keep: int) -> DataFrame:
    return grouped.repartition("group").sortWithinPartitions("group").mapInArrow(_compare(keep), _EDGE)


def _dealt(rows: DataFrame, key: list[str], size: int, salt: int) -> DataFrame:
    """``rows`` with ``group``: those with an equal ``key``, dealt to several groups beyond ``size`` rows."""
    counts = rows.groupBy(*key).agg(F.ceil(F.count("*") / size).alias("parts"))
    return rows.join(counts, key).withColumn("group", F.xxhash64(
        *key, F.pmod(F.xxhash64("node", F.lit(salt)), "parts")))


def _best(edges: DataFrame, by: str, keep: int) -> DataFrame:
    order = Window.partitionBy(by).orderBy(F.desc("score"), "neighbour")
    return edges.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).drop("rank")


def build_graph(nodes: DataFrame, degree: int = 32, rounds: int = 12) -> DataFrame:
    """node, neighbour and score: up to ``degree`` near vectors of each of ``nodes`` (node, vector)."""
    packed = _packed(nodes)
    cells = packed.select("node", "packed", F.posexplode("cells").alias("table", "cell"))
    first = _edges(_dealt(cells, ["table", "cell"], 2 * _CELL, 0).select(
        "group", "node", "packed", F.lit(-1.5).cast("float").alias("least"), F.lit(True).alias("fresh")), degree)
    graph = stage(_best(first.distinct(), "node", degree).withColumn("fresh", F.lit(True)), "neighbour_graph")
    for salt in range(1, rounds + 1):
        # A node's neighbours, and those that have it as theirs, meet there.  A hub's visitors are dealt
        # to several groups, in another way in each round.
        least = graph.groupBy("node").agg(F.when(F.count("*") == degree, F.min("score"))
                                          .otherwise(-1.5).cast("float").alias("least"))
        visitors = graph.select("node", F.col("neighbour").alias("host"), "fresh").unionByName(
            graph.select(F.col("neighbour").alias("node"), F.col("node").alias("host"), "fresh")) \
            .groupBy("node", "host").agg(F.max("fresh").alias("fresh"))
        met = _dealt(visitors, ["host"], _MEETING, salt).join(packed.join(least, "node"), "node").select(
            "group", "node", "packed", "least", "fresh")
        found = _edges(met, degree).withColumn("fresh", F.lit(True))
        graph = stage(_best(graph.withColumn("fresh", F.lit(False)).unionByName(found)
                            .groupBy("node", "neighbour").agg(F.max("score").alias("score"),
                                                              F.min("fresh").alias("fresh")),
                            "node", degree), "neighbour_graph")
        if (graph.agg(F.avg(F.col("fresh").cast("int"))).first()[0] or 0) < _SETTLED:
            break
    return graph.drop("fresh")


def search_graph(graph: DataFrame, nodes: DataFrame, queries: DataFrame, beam: int = 96) -> DataFrame:
    """query, neighbour and score: the nearest vectors that searches from each of ``queries`` (query) find.

    Queries are nodes of the graph, and begin at their own neighbours.
    """
    vectors = nodes.select("node", "vector")
    wanted = stage(queries.join(vectors, F.col("query") == F.col("node")).select(
        "query", F.col("vector").alias("wanted")), "wanted_vectors")
    links = graph.select("node", "neighbour")
    seen = queries.select("query", F.col("query").alias("neighbour"), F.lit(2.0).alias("score"),
                          F.lit(False).alias("visited"))
    while True:
        ahead = seen.where("NOT visited").select("query", F.col("neighbour").alias("node")) \
            .join(links, "node").select("query", "neighbour").distinct() \
            .join(seen.select("query", "neighbour"), ["query", "neighbour"], "left_anti")
        scored = ahead.join(vectors, F.col("neighbour") == F.col("node")).join(wanted, "query").select(
            "query", "neighbour", cosine("wanted", "vector").alias("score"), F.lit(False).alias("visited"))
        seen = stage(_best(seen.withColumn("visited", F.lit(True)).unionByName(scored), "query", beam + 1),
                     "search_beams")
        if seen.where("NOT visited").isEmpty():
            return seen.where("query <> neighbour").drop("visited")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, degree: int = 32, beam: int = 96) -> DataFrame:
    """The ``k`` vectors with the largest cosine that graph searches find for each query.

    ``vectors`` has vec_id and embedding; ``queries`` has the vec_id of those to search for.  Vectors that
    are null or zero, have null, infinite or NaN components, or another length than most take no part, as
    query or as result.  Nor have rows without vec_id.  Rows that repeat an id and vector count once.

    Returns query_id, rank (from 1), vec_id and score, nearest first and ties by vec_id.  A query never
    finds its own id, and finds fewer than ``k`` only where there are fewer.  An empty table gives an
    empty result.
    """
    nodes = _usable(vectors, k + 1)
    ids = vectors.select(F.col("vec_id").cast("bigint").alias("query_id"), F.col("embedding").alias("vector")) \
        .join(queries.select(F.col("vec_id").cast("bigint").alias("query_id")).distinct(), "query_id")
    asked = stage(ids.distinct().join(nodes.select("vector", "node"), "vector").select(
        "query_id", F.col("node").alias("query")), "searched_nodes")
    graph = build_graph(nodes, degree)
    found = search_graph(graph, nodes, asked.select("query").distinct(), beam).select("query", "neighbour", "score")
    # Vectors equal to the query's are nearest of all.
    own = asked.select("query").distinct().select("query", F.col("query").alias("neighbour"), F.lit(2.0).alias("score"))
    near = _best(found.unionByName(own), "query", k + 1)
    vector = nodes.select("node", "vector")
    pairs = asked.join(near, "query").join(nodes, F.col("neighbour") == F.col("node")) \
        .select("query_id", "query", F.explode("ids").alias("vec_id"), "vector").where("query_id <> vec_id") \
        .join(vector.select(F.col("node").alias("query"), F.col("vector").alias("wanted")), "query") \
        .select("query_id", "vec_id", cosine("wanted", "vector").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest of the ``embeddings`` of ``source_dir`` for every fiftieth of them."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0").select("vec_id"))
