"""Quality filter: how surprising a text is to a language model of trusted text.

The model is an interpolated trigram model with modified Kneser-Ney smoothing over words as they are
written; runs of punctuation are words too.  It has every n-gram of the trusted documents, so it grows
with them and is never in one place.  Every word of every text goes, with the word before and the word
after it, to the part of its own hash.  There the trusted texts' words make that part of the model, and
all texts' words are looked up in it at once.  The parts are built in several shares, one after the
other, so that only a share of the words is on disk at a time; each share reads the texts again.

A text's perplexity is held against quantiles of its language: junk, shuffled words and markup surprise
the model, and what repeats well-known phrases only is too easy for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinora.llm.repeats import among
from kinora.session import dropped_shuffles, small_batches, stage, temporary_stages

# What a byte is part of: 0 blanks, 1 words, 2 punctuation, 3 the bound of a text (never in UTF-8).
_BOUND = b"\xff"
_KINDS = bytes(0 if c <= 32 else 3 if c == 255 else 1 if c > 127 or chr(c).isalnum() else 2
               for c in range(256))
# Masks for the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Longer words are hashed one by one.
_LONG = 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_TURN = 21
# Bytes and number of texts that are hashed at once; longer texts are by themselves.
_CHUNK = 1 << 20
_TEXTS = 1 << 16
# Shares of the words that are on disk one after the other.
_SHARES = 6
# Words in a part at most, but for words that are frequent themselves.
_PART = 3 << 17
# Parts for each group of what the parts tell each other.
_PARTS_A_SLOT = 16
# Words that are looked up at once.
_LOOKUPS = 1 << 16
# Trusted documents from which on a language's own quantiles count more than the general ones: with
# fewer, the outer quantiles are hardly more than the least and the greatest value.
_FIRM = 200


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return keys ^ (keys >> np.uint64(29))


def _hashes(texts: list[bytes]) -> np.ndarray:
    """The 48-bit hash of every word of the texts in turn, with that of a bound before and after each."""
    raw = _BOUND.join([b"", *texts, bytes(_LONG)])
    kinds = np.frombuffer(raw.translate(_KINDS), np.uint8)
    turns = np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == 3)) + 1
    first = np.concatenate([[0], turns[:-1]])
    real = kinds[first] > 0
    first, size = first[real], (turns - first)[real]
    eights = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    found = _mixed((eights[first] & _FIRST_BYTES[np.minimum(size, 8)]) + size.astype(np.uint64) * _ODD)
    for start in range(8, _LONG, 8):
        more = np.flatnonzero(size > start)
        found[more] = _mixed(found[more] * _ODD + (
            eights[first[more] + start] & _FIRST_BYTES[np.minimum(size[more] - start, 8)]))
    for i in np.flatnonzero(size > _LONG):
        word = hashlib.blake2b(raw[first[i]:first[i] + size[i]], digest_size=8)
        found[i] = int.from_bytes(word.digest(), "little")
    return found >> np.uint64(16)


_EDGE = _hashes([])[0]


def _joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of an n-gram from the key of its first words and its last word."""
    return (before << np.uint64(_TURN) | before >> np.uint64(64 - _TURN)) ^ word


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """For every word and the beginning of every text: the text's place, and the word before, itself and
    the word after.

    Where only the beginning of the text comes before, it is itself the middle one, and the first is 0.
    """
    texts, at = texts.cast(pa.binary()), 0
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    while at < len(texts):
        start, before = at, ends[at - 1] if at else 0
        at = min(int(np.searchsorted(ends, before + _CHUNK)) + 1, start + _TEXTS, len(texts))
        part = [text or b"" for text in texts.slice(start, at - start).to_pylist()]
        found = _hashes(part)
        edge = found == _EDGE
        text = start + np.cumsum(edge)[:-1] - 1
        a, b, c = np.append(np.zeros(1, np.uint64), found[:-2]), found[:-1], found[1:]
        a = np.where(edge[:-1], np.uint64(0), a)
        real = ~(edge[:-1] & edge[1:])   # texts without words have no n-grams
        yield text[real], a[real], b[real], c[real]


# Tells which keys are those of trusted documents.
Known = Callable[[pa.Array], np.ndarray]


class _Plan(NamedTuple):
    """How words are spread: over how many parts, and which words are too frequent for one part.

    What the parts tell each other is added up in ``slots`` groups.  The words of trusted texts are on disk
    in ``trusted_shares`` shares.
    """

    parts: int
    slots: int
    frequent: np.ndarray
    trusted_shares: int = 1

    def is_frequent(self, words: np.ndarray) -> np.ndarray:
        found, ends = np.zeros(len(words), bool), np.zeros(1 << 16, bool)
        if len(self.frequent):
            # Few other words end in the same two bytes as a frequent one.
            ends[self.frequent & np.uint64(0xFFFF)] = True
            near = np.flatnonzero(ends[words & np.uint64(0xFFFF)])
            at = np.minimum(np.searchsorted(self.frequent, words[near]), len(self.frequent) - 1)
            found[near] = self.frequent[at] == words[near]
        return found

    def order(self, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        """A number below 2 ** 32 that tells the part of a word; frequent ones go by the next word too."""
        keys, frequent = b.copy(), np.flatnonzero(self.is_frequent(b))
        keys[frequent] = _joined(b[frequent], c[frequent])
        return _mixed(keys * _ODD) >> np.uint64(32)

    def part(self, order: np.ndarray) -> np.ndarray:
        return (order * np.uint64(self.parts) >> np.uint64(32)).astype(np.int64)


def _narrow(words: np.ndarray) -> np.ndarray:
    return words.view(np.uint8).reshape(-1, 8)[:, :6]


def _wide(data: bytes) -> np.ndarray:
    words = np.zeros((len(data) // 6, 8), np.uint8)
    words[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return words.view(np.uint64).ravel()


_SPREAD = "part int, a binary, b binary, c binary, text binary, docs binary, known binary, chunk bigint, whole binary"
# What parts tell each other of ``_Counts``. Kinds: 0 words, 1 and 2 contexts of one and two words that
# end in a frequent word, 3 how many trigrams and bigrams there are one to four times.
_SHARED = "kind int, slot int, part int, size int, keys binary, sums binary, text binary, several binary"

# What a part adds to the texts of a chunk.
_GAINS = "chunk bigint, places binary, gains binary, whole binary"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _spread(docs: DataFrame, is_known: Known, plan: _Plan, low: int, high: int,
            only_known: bool = False, by_place: bool = False) -> DataFrame:
    """The words of ``docs`` that belong to the parts from ``low`` to below ``high``.

    A row has those of some texts for one part, packed.  These texts are a chunk; one of its rows has them
    all in ``whole``.  With ``by_place``, ``docs`` has only their places there, which are shorter."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            known = is_known(batch.column(0))
            if only_known:
                batch, known = batch.filter(pa.array(known)), known[known]
            docs = batch.column(1).to_numpy()
            for text, a, b, c in _chunks(batch.column(2)):
                order = plan.order(b, c)
                part = plan.part(order)
                mine = np.flatnonzero((part >= low) & (part < high))
                mine = mine[np.argsort(order[mine])]   # equal words side by side compress well
                bounds = np.searchsorted(part[mine], np.arange(low, high + 1))
                full = np.flatnonzero(np.diff(bounds))
                if not len(full):
                    continue
                # Each part gets only the texts that it has words of.
                pairs, place = np.unique(part[mine] * _TEXTS + text[mine] - text[0], return_inverse=True)
                firsts = np.searchsorted(pairs, np.arange(low, high + 1) * _TEXTS)
                places = pairs % _TEXTS
                texts = places + text[0]
                whole, chunk = docs[text[0]:text[-1] + 1].tobytes(), chunk + 1
                words = [*(_narrow(x[mine]) for x in (a, b, c)),
                         (place - firsts[part[mine] - low]).astype(np.uint16)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(full + low, pa.int32()),
                    *(pa.array([x[bounds[i]:bounds[i + 1]].tobytes() for i in full], pa.binary()) for x in words),
                    *(pa.array([x[firsts[i]:firsts[i + 1]].tobytes() for i in full], pa.binary())
                      for x in (places.astype(np.uint16) if by_place else docs[texts], known[texts])),
                    pa.array([chunk] * len(full), pa.int64()),
                    pa.array([whole] + [None] * (len(full) - 1), pa.binary())],
                    _names(_SPREAD))

    return docs.select("key", "doc", "text").mapInArrow(spread, _SPREAD)


def _gathered(table: pa.Table) -> tuple[np.ndarray, ...]:
    """a, b, c and the number of the text for every word of one part; known of the texts."""
    a, b, c = (_wide(b"".join(table[name].to_pylist())) for name in "abc")
    texts, known = table["text"].to_pylist(), table["known"].to_pylist()
    starts = np.cumsum([0, *map(len, known)], dtype=np.int32)[:-1]
    text = np.frombuffer(b"".join(texts), np.uint16) + np.repeat(starts, [len(t) // 2 for t in texts])
    return a, b, c, text, np.frombuffer(b"".join(known), bool)


class _Counts(NamedTuple):
    """What is counted for each of some keys.

    For contexts, the four rows of ``sums`` are the sum of their n-grams' counts, and how many of these are
    1, 2 and more.  ``text`` is one of the texts with the key; ``several`` tells whether there are others.
    """

    keys: np.ndarray
    sums: np.ndarray
    text: np.ndarray
    several: np.ndarray

    def where(self, chosen: np.ndarray) -> _Counts:
        return _Counts(*(x[..., chosen] for x in self))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each of ``keys`` in the sorted ones, and whether it is there at all."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        # In their order, neighbours are found near each other, which is several times as fast.
        order, at = np.argsort(keys), np.empty(len(keys), np.int64)
        at[order] = np.minimum(np.searchsorted(self.keys, keys[order]), len(self.keys) - 1)
        return at, self.keys[at] == keys


def _counts(keys: np.ndarray, sums: np.ndarray | None = None) -> _Counts:
    return _Counts(keys, np.zeros((4, len(keys)), np.int64) if sums is None else sums,
                   np.zeros(len(keys), np.int64), np.zeros(len(keys), bool))


def _together(counts: list[_Counts]) -> _Counts:
    return _Counts(*(np.concatenate(x, axis=-1) for x in zip(_counts(np.zeros(0, np.uint64)), *counts)))


def _summed(counts: _Counts) -> tuple[_Counts, np.ndarray]:
    """Equal keys added up, in the order of the keys, and where one of each was."""
    order = np.argsort(counts.keys)
    keys, sums, text, several = counts.where(order)
    if not len(keys):
        return counts, order
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    least = np.minimum.reduceat(text, start)
    return _Counts(keys[start], np.add.reduceat(sums, start, axis=1), least, np.logical_or.reduceat(
        several, start) | (least != np.maximum.reduceat(text, start))), order[start]


def _classes(times: np.ndarray) -> np.ndarray:
    return np.stack([times, times == 1, times == 2, times > 2]).astype(np.int64)


def _once_to_four_times(times: np.ndarray) -> np.ndarray:
    return np.array([np.count_nonzero(times == k) for k in (1, 2, 3, 4)], np.int64)


class _Grams(NamedTuple):
    """The n-grams and contexts of trusted texts in one part, with their words.

    The first of a bigram's sums is the number of different words before it.  At the beginning of a text,
    where none comes before, it is its occurrences.
    """

    threes: _Counts
    a: np.ndarray
    b: np.ndarray
    c: np.ndarray
    twos: _Counts
    two_b: np.ndarray
    two_c: np.ndarray
    after_two: _Counts
    last: np.ndarray
    after_one: _Counts


def _grams(a: np.ndarray, b: np.ndarray, c: np.ndarray, text: np.ndarray) -> _Grams:
    """Count the words of trusted texts in one part."""
    threes, at = _summed(_Counts(_joined(_joined(a, b), c), np.ones((1, len(a)), np.int64), text,
                                 np.zeros(len(a), bool)))
    a, b, c, n = a[at], b[at], c[at], threes.sums[0]
    twos, at = _summed(threes._replace(keys=_joined(b, c), sums=np.where(b == _EDGE, n, 1)[None]))
    inner = a != 0
    after_two, last = _summed(threes._replace(keys=_joined(a, b), sums=_classes(n)).where(inner))
    after_one, _ = _summed(twos._replace(keys=b[at], sums=_classes(twos.sums[0])))
    return _Grams(threes, a, b, c, twos, b[at], c[at], after_two, b[inner][last], after_one)


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed, all first bytes before all second ones and so on, as most numbers are small."""
    return pa.compress(numbers.reshape(-1, 1).view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd"), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).reshape(size)


def _shared(rows: list[tuple[int, int, int, _Counts]]) -> pa.Table:
    """The rows as a table with a batch for each, so that none of its batches is large."""
    schema = pa.schema(list(zip(_names(_SHARED), [pa.int32()] * 4 + [pa.binary()] * 4)))
    return pa.Table.from_batches([pa.RecordBatch.from_pylist([dict(zip(schema.names, (
        kind, slot, part, len(counts.keys), *map(_packed, counts))))], schema) for kind, slot, part, counts in rows],
        schema)


def _unshared(rows: list) -> list[_Counts]:
    return [_Counts(_unpacked(r["keys"], r["size"], np.uint64),
                    _unpacked(r["sums"], 4 * r["size"], np.int64).reshape(4, r["size"]),
                    _unpacked(r["text"], r["size"], np.int64), _unpacked(r["several"], r["size"], np.bool_))
            for r in rows]


def _tell(words: DataFrame, plan: _Plan) -> DataFrame:
    """What the parts of trusted words must tell and ask each other: who asks, tells zeros.

    Every part asks for its words, and for the contexts that are spread over several parts."""

    def tell(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        a, b, c, text, _ = _gathered(table)
        docs = np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64)
        grams = _grams(a, b, c, text)
        sizes = np.stack([_once_to_four_times(x) for x in (
            grams.threes.sums[0][grams.a != 0], grams.twos.sums[0])], axis=1)
        ones = np.zeros((4, len(grams.two_c)), np.int64)
        ones[0] = 1
        frequent = grams.after_one.where(plan.is_frequent(grams.after_one.keys))
        told = [
            _together([_counts(grams.two_c, ones), _counts(grams.after_one.keys)]),
            frequent._replace(text=docs[frequent.text]),
            _together([_counts(x.keys, x.sums) for x in [grams.after_two.where(plan.is_frequent(grams.last))]]
                      + [_counts(grams.twos.keys[plan.is_frequent(grams.two_c)])])]
        rows = [(3, 0, part, _counts(np.zeros(2, np.uint64), sizes))]
        for kind, counts in enumerate(told):
            counts, _ = _summed(counts)
            slot = (_mixed(counts.keys) >> np.uint64(32)) * np.uint64(plan.slots) >> np.uint64(32)
            order = np.argsort(slot, kind="stable")
            counts, bounds = counts.where(order), np.searchsorted(slot[order], np.arange(plan.slots + 1))
            rows += [(kind, i, part, counts.where(slice(bounds[i], bounds[i + 1])))
                     for i in np.flatnonzero(np.diff(bounds)).tolist()]
        return _shared(rows)

    return words.groupBy("part").applyInArrow(tell, _SHARED)


def _answer(told: DataFrame, plan: _Plan) -> DataFrame:
    """The sums over all parts, for each part that has told or asked; those for all parts have part -1."""

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        kind, slot, counts = rows[0]["kind"], rows[0]["slot"], _unshared(rows)
        if kind == 3:
            return _shared([(3, 0, -1, _counts(np.zeros(2, np.uint64), sum(c.sums for c in counts)))])
        total, _ = _summed(_together(counts))
        out = [(kind, slot, -1, total.where(plan.is_frequent(total.keys)))] if kind < 2 else []
        if kind == 0:
            times = total.sums[0]
            sizes = np.stack([_once_to_four_times(times), [times.sum(), len(times), 0, 0]], axis=1)
            out.append((4, slot, -1, _counts(np.zeros(2, np.uint64), sizes)))
        if kind != 1:
            out += [(kind, slot, row["part"], total.where(total.find(asked.keys)[0]))
                    for row, asked in zip(rows, counts)]
        return _shared(out)

    return told.groupBy("kind", "slot").applyInArrow(answer, _SHARED)


def _discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What n-grams that occur once, twice and more often leave to others."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    # Counts that hardly occur say nothing about discounts; then a usual one is taken.
    return np.array([min(k - 0.05, max(0.1, k - (k + 1) * y * b / a)) if a and b else 0.5 * k
                     for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))])


class _Model(NamedTuple):
    """What all parts of the model share: discounts by order, and the total count of words.

    ``unknown`` is the probability of a word that no trusted text has.  ``words`` and ``after`` are the
    counts of frequent words, and of what follows them.
    """

    discounts: list[np.ndarray]
    total: float
    unknown: float
    words: _Counts
    after: _Counts

    def kept(self, times: np.ndarray, order: int) -> np.ndarray:
        return times - self.discounts[order - 1][np.minimum(times, 3) - 1]

    def backoff(self, contexts: _Counts, order: int) -> np.ndarray:
        """The weight that contexts leave to the next lower order; 1 where nothing follows."""
        total = contexts.sums[0]
        return np.where(total > 0, self.discounts[order - 1] @ contexts.sums[1:] / np.maximum(total, 1), 1.0)


def _model(answers: DataFrame) -> _Model:
    rows = answers.where("part = -1").collect()
    of = {kind: _unshared([r for r in rows if r["kind"] == kind]) for kind in (0, 1, 3, 4)}
    threes, twos = sum((c.sums for c in of[3]), np.zeros((4, 2), np.int64)).T.tolist()
    ones, (total, size, _, _) = sum((c.sums for c in of[4]), np.zeros((4, 2), np.int64)).T.tolist()
    first = _discounts(*ones)
    left = first @ [ones[0], ones[1], size - ones[0] - ones[1]] / total if total else 1.0
    return _Model([first, _discounts(*twos), _discounts(*threes)], total or 1, left / (size + 1),
                  _summed(_together(of[0]))[0], _summed(_together(of[1]))[0])


def _score(words: DataFrame, answers: DataFrame, plan: _Plan, model: _Model) -> DataFrame:
    """What the words of each part add to the log-probability of each text, packed by chunk.

    The logarithm of a text's probability is a sum over its n-grams of one to three words: of how much
    likelier each makes its last word than the shorter n-gram does, and of what it leaves to words that
    never follow it.  For trusted texts only n-grams that others have too count.
    """

    def score(table: pa.Table, answered: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.schema(list(zip(_names(_GAINS), [pa.int64()] + [pa.binary()] * 3))).empty_table()
        a, b, c, text, known = _gathered(table)
        trusted = known[text]
        grams = _grams(*(x[trusted] for x in (a, b, c, text)))
        ones, apart = (_together(_unshared(answered.filter(pc.field("kind") == kind).to_pylist()))
                       for kind in (0, 2))
        ones, after_one = (_summed(_together([own.where(~plan.is_frequent(own.keys)), frequent]))[0]
                           for own, frequent in ((ones, model.words), (grams.after_one, model.after)))
        after_two = grams.after_two.where(~plan.is_frequent(grams.last))
        contexts, _ = _summed(_together([after_two, apart]))

        def p1(words: np.ndarray) -> np.ndarray:
            return model.kept(ones.sums[0][ones.find(words)[0]], 1) / model.total + model.unknown

        left_by_one, left_by_two = model.backoff(after_one, 2), model.backoff(contexts, 3)
        at, _ = after_one.find(grams.two_b)
        share, rest = model.kept(grams.twos.sums[0], 2) / after_one.sums[0][at], left_by_one[at] * p1(grams.two_c)
        # Where the second word is frequent, what follows the two is counted elsewhere.
        at, there = contexts.find(grams.twos.keys)
        there &= plan.is_frequent(grams.two_c)
        of_twos = np.log1p(share / rest) + np.log(_picked(left_by_two, at, there, 1.0))
        p2 = (share + rest)[grams.twos.find(_joined(grams.b, grams.c))[0]]
        at, there = contexts.find(_joined(grams.a, grams.b))
        of_threes = np.log1p(_picked(1 / np.maximum(contexts.sums[0], 1), at, there, 0.0) * model.kept(
            grams.threes.sums[0], 3) / (_picked(left_by_two, at, there, 1.0) * p2))

        tables = [(after_one, np.log(p1(after_one.keys) / model.unknown * left_by_one)),
                  (after_two, np.log(model.backoff(after_two, 3))), (grams.twos, of_twos), (grams.threes, of_threes)]
        gain = np.zeros(len(a))
        for start in range(0, len(a), _LOOKUPS):
            some = slice(start, start + _LOOKUPS)
            pair = _joined(a[some], b[some])
            for (counts, gains), keys in zip(tables, (
                    b[some], pair, _joined(b[some], c[some]), _joined(pair, c[some]))):
                at, there = counts.find(keys)
                there &= ~trusted[some] | _picked(counts.several, at, there, False)
                gain[some] += _picked(gains, at, there, 0.0)
        ends = np.cumsum(pc.binary_length(table["known"]).to_numpy())
        gains = [x.tobytes() for x in np.split(np.bincount(text, gain, len(known)), ends[:-1])]
        return pa.table([table["chunk"], table["docs"], pa.array(gains, pa.binary()), table["whole"]], _names(_GAINS))

    return words.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, _GAINS)


def _added(gains: DataFrame) -> DataFrame:
    """doc and gain: what all the parts add to each text."""

    def add(table: pa.Table) -> pa.Table:
        places, gains, whole = (b"".join(table[name].drop_null().to_pylist()) for name in ("places", "gains", "whole"))
        docs = np.frombuffer(whole, np.int64)
        return pa.table({"doc": docs, "gain": np.bincount(
            np.frombuffer(places, np.uint16), np.frombuffer(gains, np.float64), len(docs))})

    return gains.groupBy("chunk").applyInArrow(add, "doc bigint, gain double")


def _picked(values: np.ndarray, at: np.ndarray, there: np.ndarray, other: float) -> np.ndarray:
    """The values at the places ``at``, and ``other`` where there is none."""
    return np.where(there, values[at], other) if len(values) else np.full(len(at), other)


def _count_words(docs: DataFrame, is_known: Known) -> DataFrame:
    """doc, doc_id, lang, known and n_words of each of ``docs``, and in some rows the words that are often
    in the texts around it."""
    id_type, lang_type = (docs.schema[c].dataType.simpleString() for c in ("doc_id", "lang"))
    often_type = pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, often = np.zeros(batch.num_rows, np.int64), []
            for text, _, b, c in _chunks(batch.column(4)):
                sizes += np.bincount(text[c != _EDGE], minlength=len(sizes))
                words, n = np.unique(b, return_counts=True)
                often += [{"word": int(words[i]), "n": int(n[i])} for i in np.flatnonzero(n * 2000 > len(b))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:4], pa.array(is_known(batch.column(0))), pa.array(sizes), pa.array([often, *[None] * (len(sizes) - 1)][:len(sizes)],
                                                               often_type)],
                ["doc", "doc_id", "lang", "known", "n_words", "often"])

    return docs.select("key", "doc", "doc_id", "lang", "text").mapInArrow(
        count, f"doc bigint, doc_id {id_type}, lang {lang_type}, known boolean, n_words bigint, "
               "often array<struct<word: bigint, n: bigint>>")


def _planned(rows: DataFrame) -> _Plan:
    """Parts of a size that a task can hold, and the words that would fill more than half of one."""
    size = F.col("n_words") + 1
    total, trusted = (n or 0 for n in rows.agg(F.sum(size), F.sum(F.when(F.col("known"), size))).first())
    parts = max(_SHARES * rows.sparkSession.sparkContext.defaultParallelism, total // _PART + 1)
    frequent = rows.select(F.inline("often")).groupBy("word").agg(F.sum("n").alias("n")) \
        .where(F.col("n") > total / (2 * parts)).collect()
    # As many shares of trusted words as make them no larger than those of all words.
    return _Plan(parts, parts // _PARTS_A_SLOT + 1, np.sort(np.array([r["word"] for r in frequent], np.uint64)),
                 max(1, -(-trusted * _SHARES // max(total, 1))))


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """doc_id, lang, n_words, perplexity (null for texts without words) and trusted.

    The model knows the texts of the ``trusted`` ids by heart.  So that they compare with others, what
    only the text itself has taught the model doesn't count for them.
    """
    key = F.col("doc_id").cast("bigint")
    is_known = among(trusted, docs.select(key))
    docs = docs.select(key.alias("key"), F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "lang", "text")
    rows = stage(_count_words(docs, is_known), "words_by_document")
    plan = _planned(rows)

    def shares(n: int) -> Iterator[tuple[int, int]]:
        return ((i * plan.parts // n, (i + 1) * plan.parts // n) for i in range(n))

    with temporary_stages(docs.sparkSession):
        told = [stage(_tell(_spread(docs, is_known, plan, *share, only_known=True), plan), "told_counts")
                for share in shares(plan.trusted_shares)]
        answers = stage(_answer(reduce(DataFrame.unionByName, told), plan), "counts", outer=True)
    model = _model(answers)
    gains = [stage(_added(_score(_spread(docs, is_known, plan, low, high, by_place=True),
                                 answers.where(F.col("part").between(low, high - 1)), plan, model)), "gains")
             for low, high in shares(_SHARES)]
    gains = reduce(DataFrame.unionByName, gains).groupBy("doc").agg(F.sum("gain").alias("gain"))
    # Rows repeated as a whole have added up.
    return rows.withColumn("rows", F.count("*").over(Window.partitionBy("doc"))).join(gains, "doc", "left").select(
        "doc_id", "lang", "n_words", F.when(F.col("n_words") > 0, F.exp(
            -F.lit(float(np.log(model.unknown))) - F.coalesce("gain", F.lit(0.0)) / F.col("rows")
            / (F.col("n_words") + 1))).alias("perplexity"), F.col("known").alias("trusted"))


def quality(docs: DataFrame, labels: DataFrame, low: float = 0.002, high: float = 0.995,
            slack: float = 1.05) -> DataFrame:
    """Every document's perplexity under a model of the trusted documents, and whether it passes.

    Trusted are documents with ``quality`` 1 in ``labels``.  A document passes if its perplexity is
    between the ``low`` and ``high`` quantiles of its language's trusted documents, widened by the
    factor ``slack``.  The fewer those documents are, the more the quantiles of all trusted documents
    count instead, widened to fit the language's median too.  Languages without trusted documents, and
    null ones, take the quantiles of all.

    Returns doc_id, lang, n_words, perplexity, least, most and kept.  Null and empty texts have no
    perplexity and do not pass.  Without any trusted document every other text passes.  Repeated rows
    come back as often as they occur.  An empty table gives an empty result.  Other columns are not read.
    """
    trusted = stage(labels.where(F.col("quality") == 1).select(
        F.col("doc_id").cast("bigint").alias("trusted_id")).distinct(), "trusted_ids")
    spark = docs.sparkSession
    with temporary_stages(spark), small_batches(spark), dropped_shuffles(spark):
        scores = stage(perplexities(docs, trusted), "perplexities", outer=True)
    of_trusted = scores.where("trusted AND perplexity IS NOT NULL")
    limits = F.percentile_approx("perplexity", [low, 0.5, high], 10_000).alias("limits")
    least, middle, most = of_trusted.agg(limits).first()[0] or [0.0, 1.0, float("inf")]
    own, firm = F.col("limits"), F.col("n") / (F.col("n") + _FIRM)
    shift = own[1] / middle
    # Staged, so that Spark sees how few languages there are and need not shuffle the scores.
    by_language = stage(of_trusted.groupBy(F.col("lang").alias("_lang")).agg(
        limits, F.count("*").alias("n")).select(
            "_lang", (F.pow(own[0], firm) * F.pow(least * F.least(F.lit(1.0), shift), 1 - firm)).alias("least"),
            (F.pow(own[2], firm) * F.pow(most * F.greatest(F.lit(1.0), shift), 1 - firm)).alias("most")),
        "limits")
    return scores.join(by_language, F.col("lang") == F.col("_lang"), "left") \
        .withColumn("least", F.coalesce("least", F.lit(least)) / slack) \
        .withColumn("most", F.coalesce("most", F.lit(most)) * slack) \
        .select("doc_id", "lang", "n_words", "perplexity", "least", "most",
                F.coalesce(F.col("perplexity").between(F.col("least"), F.col("most")), F.lit(False))
                .alias("kept"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of ``documents`` of ``source_dir``, trusting what its ``labels`` call good."""
    return quality(spark.read.parquet(f"{source_dir}/documents.parquet"),
                   spark.read.parquet(f"{source_dir}/labels.parquet"))
