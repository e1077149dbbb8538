"""Removal of benchmark passages from training text with a generalised suffix automaton.

The automaton of all benchmark items tells for every word of a document how long a passage of some
item ends there.  Passages of ``window`` words or more, and whole items that are shorter, are leaks.
Before a document is streamed through the automaton, a test on evenly spaced word groups, one of
which any leak must contain whole, lets most clean documents pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.words import BLANKED, words
from kinora.session import stage

_WORD = re.compile(rb"[^ ]+")


class ItemAutomaton:
    """Suffix automaton over the words of several items, with the items that each leak shows."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = 10):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, ws) for name, ws in items if ws]
        for _, ws in items:
            last = 0
            for word in ws:
                last = self._extend(last, word)
        self.whole: dict[int, int] = {}   # state -> length of the short item that ends in it
        for _, ws in items:
            if len(ws) < window:
                self.whole[self._walk(ws)] = len(ws)
        self.names: dict[tuple[int, int], set[str | None]] = {}
        for name, ws in items:
            for _, _, key in self._leaks(ws):
                if key[1] == window or len(ws) == key[1]:
                    self.names.setdefault(key, set()).add(name)
        shortest = min([window, *(len(ws) for _, ws in items)])
        self.gram = (shortest + 1) // 2
        self.step = shortest - self.gram + 1
        self.grams = {g for _, ws in items for g in zip(*(ws[i:] for i in range(self.gram)))}

    def _extend(self, last: int, word: bytes) -> int:
        nxt, link, length = self.next, self.link, self.length
        if word in nxt[last]:
            known = nxt[last][word]
            if length[known] == length[last] + 1:
                return known
            return self._clone(last, word, known)
        state = len(nxt)
        nxt.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in nxt[at]:
            nxt[at][word] = state
            at = link[at]
        if at >= 0:
            known = nxt[at][word]
            link[state] = known if length[known] == length[at] + 1 else self._clone(at, word, known)
        return state

    def _clone(self, at: int, word: bytes, known: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[known]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[known])
        self.link[known] = copy
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _walk(self, ws: list[bytes]) -> int:
        return reduce(lambda state, word: self.next[state][word], ws, 0)

    def _leaks(self, ws: list[bytes]) -> Iterator[tuple[int, int, tuple[int, int]]]:
        """First word, last word and (state, length) of each leak, by its last word."""
        nxt, link, length, window, whole = self.next, self.link, self.length, self.window, self.whole
        state = matched = 0
        for i, word in enumerate(ws):
            while state and word not in nxt[state]:
                state = link[state]
                matched = length[state]
            if word not in nxt[state]:
                continue
            state = nxt[state][word]
            matched += 1
            at = state
            if matched >= window:
                while length[link[at]] >= window:
                    at = link[at]
                yield i - matched + 1, i, (at, window)
            while at > 0:
                short = whole.get(at)
                if short and short <= matched:
                    yield i - short + 1, i, (at, short)
                at = link[at]

    def find(self, ws: list[bytes]) -> tuple[list[list[int]], set[str | None]]:
        """The maximal runs of leaked words as [first, end), and the items they come from."""
        step = self.step
        if self.grams.isdisjoint(zip(*(ws[i::step] for i in range(self.gram)))):
            return [], set()
        leaks = list(self._leaks(ws))
        spans: list[list[int]] = []
        for first, last, _ in sorted(leaks):
            if spans and first <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], last + 1)
            else:
                spans.append([first, last + 1])
        return spans, set().union(*(self.names.get(key, ()) for _, _, key in leaks))


def _automata(benchmark: DataFrame, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    """One automaton for each block of the items; a block has about ``block_words`` words."""
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (6 * block_words)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block)
        yield ItemAutomaton([(r["name"], words(r["text"])) for r in part.toLocalIterator()], window)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10,
               block_words: int = 250_000) -> DataFrame:
    """The benchmark passages that each document holds.

    Returns doc_id, n_words, n_hit (words inside leaks), and item_ids (as strings, sorted; items
    without an id leak but are not listed).  Null and empty texts have no words; items without words
    are never found; items with one id count as one.  Rows that repeat both doc_id and text come
    back as one row.  The items are handled in blocks of bounded size, each of which is sent to all
    tasks and held against every document.  Columns other than those named are not read.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = []
    for automaton in _automata(benchmark, window, block_words):
        shared = context.broadcast(automaton)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for text in batch.column(2).to_pylist():
                    ws = words(text)
                    spans, names = shared.value.find(ws)
                    rows.append((len(ws), spans, sorted(n for n in names if n is not None)))
                n, spans, names = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(n, pa.int64()),
                     pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                     pa.array(names, pa.list_(pa.string()))],
                    ["doc_id", "text_key", "n_words", "spans", "item_ids"])

        found.append(texts.mapInArrow(scan, f"doc_id {id_type}, text_key bigint, n_words bigint,"
                                            " spans array<array<bigint>>, item_ids array<string>"))
    merged = reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_key").agg(
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
    # Spans of several blocks may overlap; each adds its words beyond the furthest end so far.
    n_hit = F.expr("aggregate(spans, named_struct('n', 0L, 'end', 0L), (a, s) -> named_struct("
                   "'n', a.n + greatest(0L, s[1] - greatest(s[0], a.end)),"
                   " 'end', greatest(a.end, s[1])), a -> a.n)")
    return merged.select("doc_id", "n_words", n_hit.alias("n_hit"), "item_ids")


def _finder(shared):
    """UDF: the spans of a text's leaks, after those that are known already."""

    @F.arrow_udf("array<array<bigint>>")
    def found(texts: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([spans + shared.value.find(words(text))[0] for text, spans in
                         zip(texts.to_pylist(), known.to_pylist())], pa.list_(pa.list_(pa.int64())))

    return found.asNondeterministic()


def _cleaned(text: str | None, spans: list[list[int]], max_coverage: float) -> str | None:
    """The text without the spans, which may overlap, or null where they cover too much of it."""
    if not spans:
        return text
    source = text.encode()
    places = [m.span() for m in _WORD.finditer(source.translate(BLANKED))]
    at, done, leaked, kept = 0, 0, 0, []
    for first, end in sorted(spans):
        if end <= done:
            continue
        if first > done or not leaked:
            kept.append(source[at:places[first][0]])
        leaked += end - max(first, done)
        at, done = places[end - 1][1], end
    if leaked > max_coverage * len(places):
        return None
    return b"".join([*kept, source[at:]]).decode()


def _cleaner(max_coverage: float):
    """UDF: ``_cleaned`` for columns."""

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_cleaned(t, s, max_coverage) for t, s in
                         zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    # Spark would evaluate a deterministic function again in the filter on its result.
    return cleaned.asNondeterministic()


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                 max_coverage: float = 0.5, block_words: int = 250_000) -> DataFrame:
    """``docs`` without the leaked passages; n_chars, where there is one, follows the text.

    Documents of which more than ``max_coverage`` of the words are leaked are dropped whole.  The
    columns and all other rows stay as they are, null texts included.  The leaks of all blocks of items
    are sought in the original text and cut together, so the size of a block changes no result.
    """
    context, columns = docs.sparkSession.sparkContext, docs.columns
    docs = docs.withColumn("_spans", F.expr("cast(array() AS array<array<bigint>>)"))
    for block, automaton in enumerate(_automata(benchmark, window, block_words)):
        docs = stage(docs, "leaked_spans") if block else docs
        docs = docs.withColumn("_spans", _finder(context.broadcast(automaton))("text", "_spans"))
    docs = docs.withColumn("_clean", _cleaner(max_coverage)("text", "_spans")) \
        .where(F.col("text").isNull() | F.col("_clean").isNotNull())
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.when(
            F.col("text") == F.col("_clean"), F.col("n_chars")).otherwise(
                F.char_length("_clean").cast(docs.schema["n_chars"].dataType)))
    return docs.withColumn("text", F.col("_clean")).select(*columns)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaks of the ``benchmark`` table of ``source_dir`` into its ``documents``.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the comma-joined item ids) and
    contaminated.
    """
    found = find_leaks(spark.read.parquet(f"{source_dir}/documents.parquet"),
                       spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
