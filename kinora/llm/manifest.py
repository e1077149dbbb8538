"""A Merkle manifest: one digest for a whole dataset, and proofs that single documents belong to it.

Every document is a leaf.  Runs of three consecutive digests are hashed into their parent until each
source has one digest, and the sources' digests likewise until one root is left.  What is stored is a
content-addressed graph: records that give the children of a digest.  A leaf's *address* is the way
to it from the root: the base-3 digits of its source's rank, then those of its own rank in the source.
To prove leaves, their requests descend from the root along these digits, one lookup of digests for
each level.  Requests with the same first digits descend as one, so a level has no more rows than
nodes, and no node has more than three children, however large a source is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinora.operators.sequence import number_rows
from kinora.session import stage

FANOUT = 3
_DIGEST = 32   # bytes
_PATH = "array<struct<before: binary, after: binary>>"


def hex_text(digest: Column | str) -> Column:
    """A binary digest as lowercase hex."""
    return F.lower(F.hex(digest))


def row_digest(*columns: Column | str) -> Column:
    """The binary SHA-256 of a row: each value as its UTF-8 byte count, a colon and itself; null as -."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts)), 256))


def _parent(children: Column) -> Column:
    """The digest of a run of digests, which are hashed as hex text."""
    return F.unhex(F.sha2(hex_text(children), 256))


def _joined(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part))


def _digits(rank: Column, count: Column) -> Column:
    """The digits of a rank, as many as the last of ``count`` ranks has; none where it is the only one."""
    width = F.when(count > 1, F.length(F.conv((count - 1).cast("string"), 10, FANOUT))).otherwise(0)
    return F.lpad(F.conv(rank.cast("string"), 10, FANOUT), width, "0")


def _addressed(leaves: DataFrame) -> tuple[DataFrame, int]:
    """``leaves`` with their address, and how many of its digits are the source's."""
    ranked = stage(number_rows(leaves, ["source", "doc_id", "leaf"], "place"), "ranked_leaves")
    sources = stage(ranked.groupBy(F.col("source").alias("_source")).agg(
        F.min("place").alias("first"), F.count("*").alias("n")), "manifest_sources")
    count = sources.count()
    sources = stage(number_rows(sources, ["first"], "rank").withColumn(
        "trunk", _digits(F.col("rank") - 1, F.lit(count))), "ranked_sources")
    placed = ranked.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "address", F.concat("trunk", _digits(F.col("place") - F.col("first"), F.col("n"))))
    trunk = sources.agg(F.max(F.length("trunk"))).first()[0]
    return stage(placed.select(*leaves.columns, "address"), "addressed_leaves"), trunk or 0


def _build(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """The records of each level from the root on: digest and children, which lie in one string."""
    levels, built = [], None
    for level in reversed(range(depth)):
        nodes = leaves.where(F.length("address") == level + 1).select("address", F.col("leaf").alias("digest"))
        if built is not None:
            nodes = nodes.unionByName(built.select("address", "digest"))
        runs = nodes.groupBy(F.substring("address", 1, level).alias("address")).agg(
            F.sort_array(F.collect_list(F.struct(F.substring("address", -1, 1), "digest"))).alias("run"))
        children = _joined(F.transform("run", lambda child: child["digest"]))
        built = stage(runs.select("address", children.alias("children"))
                      .withColumn("digest", _parent(F.col("children"))), "manifest_nodes")
        levels.append(built)
    return levels[::-1]


def _descended(requests: DataFrame, parents: DataFrame) -> DataFrame:
    """``requests`` with the ``digest`` at their address, and the ``path`` to it from the root."""
    above = parents.select(F.col("address").alias("_above"), "children", "path", "subroot")
    at = F.substring("address", -1, 1).cast("int") * _DIGEST
    return requests.join(above, F.expr("left(address, length(address) - 1)") == F.col("_above"), "left") \
        .withColumn("digest", F.substring("children", at + 1, F.lit(_DIGEST))) \
        .withColumn("path", F.concat("path", F.array(F.struct(
            F.substring("children", F.lit(1), at).alias("before"),
            F.substring("children", at + 1 + _DIGEST, F.octet_length("children")).alias("after"))))) \
        .drop("_above", "children")


def prove(leaves: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Proofs that the rows of ``leaves`` belong to the dataset that they make up.

    ``leaves`` has source, doc_id and leaf, the row's binary digest (see ``row_digest``), and may have
    more columns.  Leaves are in the order of source, then doc_id, nulls first.  Rows repeated as a whole
    are leaves of their own with equal digests.

    Returns the columns of ``leaves`` for rows that meet ``wanted`` (by default all) with subroot (the
    digest of the source), root and path: for each run of digests from the leaf to the root, the ones
    ``before`` and ``after`` the one that leads to the leaf.  An empty table gives an empty result; a
    single leaf is its own root, with an empty path.
    """
    placed, trunk = _addressed(leaves)
    depth = placed.agg(F.max(F.length("address"))).first()[0] or 0
    requests = placed if wanted is None else placed.where(wanted)
    if not depth:
        return requests.drop("address").withColumns(
            {"subroot": F.col("leaf"), "root": F.col("leaf"), "path": F.array().cast(_PATH)})
    levels = _build(placed, depth)
    root = F.lit(bytes(levels[0].first()["digest"]))
    subroot = root if not trunk else F.lit(None).cast("binary")
    located = levels[0].select("address", "digest").withColumns({"path": F.array().cast(_PATH), "subroot": subroot})
    parents = []
    for level, nodes in enumerate(levels):
        if level:
            prefixes = requests.where(F.length("address") > level).select(
                F.substring("address", 1, level).alias("address")).distinct()
            located = _descended(prefixes, parents[-1])
            if level == trunk:
                located = located.withColumn("subroot", F.col("digest"))
        # Equal subtrees have equal digests, and one record serves them all.
        records = nodes.groupBy("digest").agg(F.first("children").alias("children"))
        parents.append(stage(located.join(records, "digest").select(
            "address", "children", "path", "subroot"), "manifest_paths"))
    # A source with a single document has that one's digest.
    return _descended(requests, reduce(DataFrame.unionByName, parents)) \
        .withColumns({"subroot": F.coalesce("subroot", "leaf"), "root": root, "path": F.reverse("path")}) \
        .drop("address", "digest")


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf and its path lead to: another one than the dataset's if either was changed."""
    return F.aggregate(path, leaf, lambda digest, run: _parent(F.concat(run["before"], digest, run["after"])))


def path_digest(path: Column | str) -> Column:
    """Lowercase hex SHA-256 of the digests of a path, so that proofs can be compared at a glance."""
    return F.sha2(hex_text(_joined(F.transform(path, lambda run: F.concat(run["before"], run["after"])))), 256)
