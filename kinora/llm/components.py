"""Connected components of large graphs, and helpers for tasks that read whole groups of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora.session import stage


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of complete groups from batches sorted by their first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cut = int(np.flatnonzero(keys == keys[-1])[0])
        if held and held[-1].column(0)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """node and component (the smallest node it can reach) of every node of ``edges`` (a, b).

    Alternates two rounds until nothing changes: every node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself.  Each round keeps at most as many edges as
    before, and a hub with very many neighbours is handled as so many rows, never as one list.
    """

    def oriented(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                            F.least("a", "b").alias("b")).distinct()

    edges = stage(oriented(edges), name)
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stage(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least")), name)
        wide = stage(oriented(both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("least").alias("b"))), name)
        least = stage(wide.groupBy("a").agg(F.min("b").alias("least")), name)
        edges = stage(oriented(wide.join(least, "a").select(F.col("b").alias("a"),
                                                            F.col("least").alias("b"))
                               .unionByName(least.toDF("a", "b"))), name)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
