"""Mixing sources to target weights with a Pfair schedule, in DataFrame functions only.

The documents of a source form a queue of pieces, each half a block.  Served in its share s of f slots,
its piece j may enter the stream from slot floor(j * f / s) on and must have entered it by slot
ceil((j + 1) * f / s).  Serving the eligible piece with the earliest deadline in every slot keeps each
source within one piece of an even pace.

The stream is scheduled in frames of f slots, side by side.  A source's slots in a frame are what its
exact weight, summed from the beginning of the stream and rounded, gains over the frame.  So at the
bounds of frames it is less than a piece off its target too, and the two halves make less than one block
at any point of a stream of any length.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.operators.sequence import number_rows
from kinora.session import stage

# How many slots each lane has had before slot t: the rounded bounds of its part of [0, 1], so that all
# lanes together have t. The small term keeps sums of weights such as 0.1 on the whole numbers they meet.
_SLOTS_BEFORE = """
transform(sequence(1, size(bounds) - 1), lane ->
  CAST(floor(bounds[lane] * {t} + 1e-6) - floor(bounds[lane - 1] * {t} + 1e-6) AS bigint))
"""

# Earliest deadline first over the slots of one frame: ``slots`` holds each lane's slots, ``before`` the
# slots it had in earlier frames. The state is each lane's count of served pieces and the line so far.
_FRAME_SCHEDULE = """
aggregate(
  sequence(0L, frame - 1),
  named_struct('served', transform(slots, s -> 0L), 'line', cast(array() AS array<struct<lane: int, piece: bigint>>)),
  (state, slot) -> transform(
    array(array_min(transform(state.served, (j, lane) ->
      if(j < slots[lane] AND j * frame div slots[lane] <= slot,
         named_struct('deadline', ((j + 1) * frame + slots[lane] - 1) div slots[lane],
                      'lane', lane),
         NULL))).lane),
    next -> named_struct(
      'served', transform(state.served, (j, lane) -> if(lane = next, j + 1, j)),
      'line', concat(state.line, array(named_struct(
        'lane', next, 'piece', before[next] + state.served[next])))))[0],
  state -> state.line)
"""

# Numbers that one row unfolds to at a time.
_RUN = 10_000


def _source_shares(sizes: DataFrame, weights: Mapping[str, float] | None, flatten: float,
                   frame: int) -> DataFrame:
    """Add ``share``, a source's part of the stream; sources without weight split one slot a frame."""
    if weights is None:
        share = F.pow(F.col("n").cast("double"), F.lit(flatten))
    else:
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col("source") == name, F.lit(float(weight))).otherwise(share)
    sizes = sizes.withColumn("share", share)
    total, without = sizes.agg(F.sum("share"), F.sum(F.when(F.col("share") <= 0, F.col("n")))).first()
    if without:
        slot = total / frame if total else 1.0
        sizes = sizes.withColumn("share", F.when(F.col("share") > 0, F.col("share")).otherwise(
            F.col("n") * (slot / without)))
        total = (total or 0.0) + slot
    return sizes.withColumn("share", F.col("share") / (total or 1.0))


def _small_line(small: DataFrame, rows: int) -> DataFrame:
    """The common queue of the ``small`` sources for a stream of ``rows``: rank, number, n and turn.

    Each source's turns 0, 1, ... are due at even distances by its exact weight.
    """
    turns = small.withColumn("_end", F.ceil(F.col("share") * rows) + 1) \
        .withColumn("_from", F.explode(F.expr(f"sequence(0L, _end - 1, {_RUN}L)"))) \
        .withColumn("turn", F.explode(F.expr(f"sequence(_from, least(_from + {_RUN}, _end) - 1)"))) \
        .select("number", "n", "turn", ((F.col("turn") + 0.5) / F.col("share")).alias("due"))
    return number_rows(turns, ["due", "number", "turn"], "rank") \
        .select((F.col("rank") - 1).alias("rank"), "number", "n", "turn")


def _stream(sources: DataFrame, piece: int, frame: int) -> DataFrame:
    """position, number, n and turn: which source is served at every place, and for which time."""
    spark = sources.sparkSession
    # A lane of its own takes a slot in every frame, so there are no more of them than slots.
    large = sources.where(F.col("share") * frame >= 1 - 1e-9).orderBy("number").collect()
    small = sources.where(F.col("share") * frame < 1 - 1e-9)
    count, share, longest = small.agg(
        F.count("*"), F.sum("share"), F.max(F.col("n") / F.col("share"))).first()
    bounds = [0.0, share or 0.0]
    for source in large:
        bounds.append(bounds[-1] + source.share)
    bounds[-1] = 1.0
    # Frames after which every document has appeared, whichever way the slots are rounded.
    frames = max([ceil((s.n / piece + 2) / (s.share * frame)) for s in large]
                 + [ceil(((share * longest + count) / piece + 2) / (share * frame)) if count else 0])
    served = spark.range(frames).select(
        "id", F.lit(frame).cast("bigint").alias("frame"), F.array(*map(F.lit, bounds)).alias("bounds")) \
        .withColumn("before", F.expr(_SLOTS_BEFORE.format(t="(id * frame)"))) \
        .withColumn("after", F.expr(_SLOTS_BEFORE.format(t="((id + 1) * frame)"))) \
        .withColumn("slots", F.expr("transform(after, (a, lane) -> a - before[lane])")) \
        .select("id", F.posexplode(F.expr(_FRAME_SCHEDULE)).alias("slot", "served")) \
        .select((F.col("id") * frame + F.col("slot")).alias("slot"), "served.*")
    places = stage(served, "mix_schedule").withColumn("_in", F.explode(F.sequence(F.lit(0), F.lit(piece - 1)))) \
        .select("lane", (F.col("slot") * piece + F.col("_in")).alias("position"),
                (F.col("piece") * piece + F.col("_in")).alias("rank"))

    def of_lane(field: str):
        return F.array(*(F.lit(s[field]) for s in large))[F.col("lane") - 1].cast("bigint").alias(field)

    streams = []
    if large:
        streams.append(places.where("lane > 0").select(
            "position", of_lane("number"), of_lane("n"), F.col("rank").alias("turn")))
    if count:
        streams.append(places.where("lane = 0").join(_small_line(small, frames * frame * piece), "rank")
                       .select("position", "number", "n", "turn"))
    return streams[0] if len(streams) == 1 else streams[0].unionByName(streams[1])


def mix_plan(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.8,
             block: int = 8, frame: int = 1000, seed: int = 29) -> DataFrame:
    """The places of every document in a stream that holds the sources at their target weights.

    ``weights`` gives the target weight of each source.  By default it is the source's number of
    documents to the power ``flatten``, which gives small sources a somewhat larger part.  Sources
    without a weight split one slot of each frame by their sizes.  The stream ends where every document
    has appeared; sources that run out earlier start over, so no document is dropped and the weights
    hold to the end.  The default weights lengthen the stream to at most (number of sources) **
    (1 - flatten) times the documents, and a frame.

    At every point of the stream a source is less than ``block`` rows (an even number) off its exact
    target; blocks of one row keep to this if the weights make whole slots of a frame.  Sources
    with less than a slot a frame take turns in one lane by their exact weights: they don't drift either,
    but where many of them are due together some come more than a block late.

    Returns doc_id, source, epoch (0 for a document's first appearance) and position (0, 1, ...).
    Documents are in a seeded random order within their source.  Rows that repeat both doc_id and
    source are one document; a null source is a source of its own, a null doc_id an id like others.
    An empty table gives an empty stream.  Other columns are not read.
    """
    keys = stage(docs.select("doc_id", "source").distinct(), "mix_keys")
    sizes = stage(keys.groupBy("source").agg(F.count("*").alias("n")), "mix_sizes")
    if sizes.isEmpty():
        return keys.select("doc_id", "source", F.lit(0).cast("bigint").alias("epoch"),
                           F.lit(0).cast("bigint").alias("position"))
    sources = stage(number_rows(_source_shares(sizes, weights, flatten, frame), ["source"], "number"),
                    "mix_sources")
    queued = keys.join(sources.select(F.col("source").alias("_source"), "number"),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ranked = stage(number_rows(
        queued, ["number", F.xxhash64("doc_id", "source", F.lit(seed)), "doc_id"], "place"), "mix_ranks")
    first = ranked.groupBy("number").agg(F.min("place").alias("first"))
    ranked = ranked.join(first, "number").select(
        "doc_id", "source", "number", (F.col("place") - F.col("first")).alias("place"))
    stream = stage(_stream(sources, max(1, block // 2), frame), "mix_stream")
    last = stream.where("turn < n").agg(F.max("position")).first()[0]
    return stream.where(F.col("position") <= last) \
        .select("position", "number", F.expr("turn div n").alias("epoch"), F.expr("turn % n").alias("place")) \
        .join(ranked, ["number", "place"]).select("doc_id", "source", "epoch", "position")


def mixed(docs: DataFrame, **plan) -> DataFrame:
    """The rows of ``docs`` in the order of the stream of ``mix_plan``, as often as they appear in it.

    The order holds within partitions and from one to the next, so written files hold the mixture.
    """
    places = mix_plan(docs, **plan).select(
        F.col("doc_id").alias("_mix_id"), F.col("source").alias("_mix_source"),
        F.col("position").alias("_mix_position"))
    return docs.join(places, F.col("doc_id").eqNullSafe(F.col("_mix_id"))
                     & F.col("source").eqNullSafe(F.col("_mix_source"))) \
        .repartitionByRange("_mix_position").sortWithinPartitions("_mix_position") \
        .select(*docs.columns)


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mixed stream of the ``documents`` table of ``source_dir``, at the default weights."""
    return mix_plan(spark.read.parquet(f"{source_dir}/documents.parquet"))
