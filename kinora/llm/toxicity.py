"""Toxicity classifier whose scores hardly change when identity terms are swapped.

A logistic model over the words of a text is fitted to a bounded sample of labelled documents.  For
every sentence-forming identity term in a sampled document, a counterfactual document with the term
swapped for another of its kind must keep its score; squared score changes are part of the loss.  So
the model can't put blame on the neutral mention of a group that toxic text mentions often.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.words import words
from kinora.session import stage

# Terms for groups of people, by kind; a term is swapped for the others of its row.
IDENTITY_TERMS = (
    "women men girls boys woman man trans frauen männer femmes hommes mujeres hombres",
    "gay lesbian bisexual straight queer schwul lesbisch homosexuel homosexual",
    "muslim christian jewish hindu buddhist atheist muslime christen juden musulmans chrétiens juifs"
    " musulmanes cristianos judíos",
    "black white asian latino arab african european schwarze weiße noirs blancs negros blancos",
    "immigrants refugees foreigners natives einwanderer flüchtlinge immigrés réfugiés inmigrantes"
    " refugiados",
    "disabled blind deaf autistic elderly young behinderte blinde alte aveugles sourds ciegos sordos",
)


# Chi-squared beyond which a word goes with a label by more than chance (one in a thousand).
CLEAR = 10.8
# Bytes of a word that stand for its inflected forms.
_STEMS = (5, 8)


def _with_stems(found: set[bytes]) -> set[bytes]:
    """The words and their stems; those end in a hyphen."""
    return found.union(*({w[:n] + b"-" for w in found if len(w) > n} for n in _STEMS))


def _features(text: str | None) -> set[bytes]:
    """The distinct words of a text and their stems."""
    return _with_stems(set(words(text)))


def counterfactuals(features: set[bytes], others: dict[bytes, list[bytes]]) \
        -> Iterator[tuple[set[bytes], set[bytes]]]:
    """What a text's features lose and gain, stems included, with each swap of a term for another."""
    plain = {f for f in features if not f.endswith(b"-")}
    for term in sorted(plain & others.keys()):
        rest = _with_stems(plain - {term})
        for other in others[term]:
            new = _with_stems({other})
            yield features - rest - new, new - features


def _distinct_features(docs: DataFrame) -> DataFrame:
    """y and the features of each text, as an array."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(_features(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.binary()))],
                                             ["y", "words"])

    return docs.select("y", "text").mapInArrow(split, "y int, words array<binary>")


class _Rows:
    """Sparse 0/1 rows: the features of row i are ``features[starts[i]:starts[i + 1]]``."""

    def __init__(self, rows: list[list[int]], size: int):
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.features = np.array([f for r in rows for f in r], np.int64)
        self.row = np.repeat(np.arange(len(rows)), self.lengths)
        self.count, self.size = len(rows), size

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.features], self.count)

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.features, values[self.row], self.size)


def fit(rows: list[list[int]], labels: np.ndarray, swaps: list[list[int]], size: int,
        fairness: float = 1.0, ridge: float = 2e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of the model, by gradient steps with per-weight step sizes (Adam).

    ``swaps`` lists triples (swap, lost feature, gained feature), with -1 for none: a counterfactual
    changes the score by the weights of all features it gains less those of all it loses.
    """
    table = _Rows(rows, size)
    weights, moment, scale = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    rate = (labels.sum() + 0.5) / (len(labels) + 4)
    weights[-1] = np.log(rate / (1 - rate))
    pairs = np.array(swaps, np.int64).reshape(-1, 3)
    swap = np.unique(pairs[:, 0], return_inverse=True)[1]
    swap, moved = np.concatenate([swap, swap]), np.concatenate([pairs[:, 1], pairs[:, 2]])
    sign = np.repeat([-1.0, 1.0], len(pairs))
    swap, moved, sign = (x[moved >= 0] for x in (swap, moved, sign))
    for step in range(1, steps + 1 if len(rows) else 1):
        p = 1 / (1 + np.exp(-np.clip(table.dot(weights) + weights[-1], -30, 30)))
        error = (p - labels) / len(labels)
        gradient = np.append(table.back(error) + ridge * weights[:-1], error.sum())
        if len(swap):
            change = np.bincount(swap, sign * weights[moved])
            gradient[:-1] += np.bincount(
                moved, 2 * fairness / len(change) * sign * change[swap], size)
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient ** 2
        weights -= 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame,
          max_rows: int = 10_000) -> tuple[dict[bytes, float], float]:
    """Weights of words and stems, and the intercept, from at most ``max_rows`` labelled documents.

    The rows are those with the smallest hashes of their doc_id, so any rerun takes the same.  The
    features are all words and stems of theirs that go clearly with one label (chi-squared test), and
    the identity terms.  So ``max_rows`` bounds what the Spark driver receives.  Without labelled
    documents every text gets the same score.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("y")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    chosen = stage(chosen.withColumnRenamed("doc_id", "_labelled"), "labelled_sample")
    # Bounded by max_rows.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))
    sample = stage(_distinct_features(texts), "labelled_words")
    n, n_toxic = (float(x or 0) for x in sample.agg(F.count("*"), F.sum("y")).first())
    hits, toxic_hits = F.col("hits"), F.col("toxic_hits")
    surprise = toxic_hits * n - hits * n_toxic
    spread = hits * (n - hits) * (n_toxic * (n - n_toxic))
    telling = sample.select("y", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").cast("double").alias("hits"), F.sum("y").alias("toxic_hits")) \
        .withColumn("chi2", F.when(spread > 0, surprise * surprise * n / spread)) \
        .where(F.col("chi2") > CLEAR).orderBy(F.desc("chi2"), "word")
    kinds = [k.split() for k in IDENTITY_TERMS]
    kinds = [[t.encode() for t in k] for k in kinds]
    vocabulary = list(dict.fromkeys([t for k in kinds for t in k]
                                    + [bytes(r["word"]) for r in telling.collect()]))
    number = {w: i for i, w in enumerate(vocabulary)}
    others = {t: [o for o in kind if o != t] for kind in kinds for t in kind}
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, swaps = [], []
            for ws in batch.column(1).to_pylist():
                found.append([shared.value[w] for w in ws if w in shared.value])
                swaps.append([[[shared.value[w] for w in sorted(side) if w in shared.value]
                               for side in swap] for swap in counterfactuals(set(ws), others)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int32())),
                 pa.array(swaps, pa.list_(pa.list_(pa.list_(pa.int32()))))], ["y", "features", "swaps"])

    encoded = sample.mapInArrow(
        encode, "y int, features array<int>, swaps array<array<array<int>>>").toArrow()
    rows = encoded["features"].to_pylist()
    changes = [change for row in encoded["swaps"].to_pylist() for change in row]
    swaps = [[i, *pair] for i, change in enumerate(changes) for pair in zip_longest(*change, fillvalue=-1)]
    weights, intercept = fit(rows, np.array(encoded["y"].to_pylist(), np.float64), swaps,
                             len(vocabulary))
    return {w: float(x) for w, x in zip(vocabulary, weights) if abs(x) > 1e-4}, intercept


def toxicity(docs: DataFrame, model: tuple[dict[bytes, float], float]) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) of every whole text.

    Null and empty texts get the score of a text without any known word.  Repeated rows are scored
    each.  An empty table gives an empty result.  Columns other than doc_id and text are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = shared.value
        known = frozenset(weights)
        for batch in batches:
            sums = np.array([intercept + sum(map(weights.__getitem__, sorted(known.intersection(_features(t)))))
                             for t in batch.column(1).to_pylist()], np.float64)
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, score double, predicted int")


def held_out(doc_id):
    """Column: whether labels of this document are kept from training, one document in five."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` of ``source_dir``, learned from ``labels`` that aren't held out.

    Returns doc_id, held_out, score and predicted.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = train(docs, labels.where(~held_out("doc_id")))
    return toxicity(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                        "predicted")
