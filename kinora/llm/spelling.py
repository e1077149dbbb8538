"""Groups spelling variants: rare words that are one letter away from a much more frequent one.

Words are arranged in a trie by how often they have the letters of one group after another.  A word
that differs by one letter has at most one letter more in one group and one fewer in another, so a
depth-first search that may spend one surplus and one deficit on its way meets all such words; what it
finds is compared letter by letter.  One changed letter leaves a word's beginning or its end as it was,
so each trie holds only words that begin, or end, alike, and Spark searches all of them side by side.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora.session import stage

# Letter groups, a level of the trie each; letters that are not listed are in the last one.
_GROUPS = ["e", "n", "t", "a", "i", "o", "h", "r", "s", "u", "l", "c", "d", "fv", "gj", "b", "mw", "kqz",
           "yx", "p"]
_LEVEL = np.array([next((i for i, g in enumerate(_GROUPS) if chr(c) in g), len(_GROUPS))
                   for c in range(256)])
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Words of one trie; where more begin or end alike, they are dealt to several, and each is searched.
_TRIE = 20_000
# Pairs that are compared by all their counts at once, without going down further.
_PAIRS = 1 << 17
# Letters at the beginning and end of words that are compared for many pairs at once.
_SEEN = 16


def count_words(docs: DataFrame, least_letters: int) -> DataFrame:
    """word and n: how often each word of Latin letters occurs, with A-Z as lower case."""
    pattern = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0).drop_null().to_pylist():
                found.update(pattern.findall(text.encode().translate(_LOWER).decode()))
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    return docs.select("text").mapInArrow(count, "word string, n bigint") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def _letter_counts(words: list[bytes]) -> np.ndarray:
    """How many letters of each group each word has; 255 stands for more, too."""
    levels = len(_GROUPS) + 1
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    places = np.repeat(np.arange(len(words)) * levels, sizes) + _LEVEL[np.frombuffer(b"".join(words), np.uint8)]
    return np.minimum(np.bincount(places, minlength=len(words) * levels), 255) \
        .reshape(-1, levels).astype(np.int16)


def _search(searched: np.ndarray, members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of two tables of counts that differ by one surplus and one deficit at most."""
    order = np.lexsort(members.T[::-1])
    members = members[order]
    # Counts differ by one in up to two groups if the squares of the differences add up to two or less.
    a, b = searched.astype(np.float32), members.astype(np.float32)
    a_squares, b_squares = (a * a).sum(axis=1), (b * b).sum(axis=1)
    everyone = np.arange(len(searched))
    unspent = np.zeros(len(searched), bool)
    nodes = [(0, len(members), 0, everyone, unspent, unspent)]
    while nodes:
        first, end, level, rows, more, fewer = nodes.pop()
        if (end - first) * len(rows) <= _PAIRS or level == members.shape[1]:
            step = max(1, _PAIRS // (end - first))
            for at in range(0, len(rows), step):
                some = rows[at:at + step]
                change = a_squares[some, None] + b_squares[first:end] - 2 * (a[some] @ b[first:end].T)
                x, y = np.nonzero(change <= 2)
                yield some[x], order[first + y]
            continue
        counts = members[first:end, level]
        starts = np.flatnonzero(np.diff(counts, prepend=-1))
        for start, stop in zip(starts, np.append(starts[1:], len(counts))):
            change = counts[start] - searched[rows, level]
            near = (abs(change) <= 1) & ~((change > 0) & more) & ~((change < 0) & fewer)
            if near.any():
                nodes.append((first + start, first + stop, level + 1, rows[near],
                              (more | (change > 0))[near], (fewer | (change < 0))[near]))


def _equal_ahead(letters: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters of two rows of ``letters`` are equal before the first that differ."""
    equal = letters[a] == letters[b]
    return np.where(equal.all(axis=1), letters.shape[1], equal.argmin(axis=1))


def _first_letters(words: list[bytes]) -> np.ndarray:
    return np.array(words, f"S{_SEEN}").view(np.uint8).reshape(len(words), _SEEN)


def _one_letter_apart(a: bytes, b: bytes) -> bool:
    same = len(commonprefix((a, b)))
    return a != b and a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _near_words(side: int):
    """Task function: the pairs of near words among those that begin, or end, alike."""

    def near(trie: pa.Table) -> pa.Table:
        words = [w.encode("latin-1") for w in trie["word"].to_pylist()]
        members = np.flatnonzero(trie["member"].to_numpy())
        counts = _letter_counts(words)
        ahead, behind = _first_letters(words), _first_letters([w[:-_SEEN - 1:-1] for w in words])
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins_alike = trie["end"][0].as_py() == 0
        a, b = [], []
        for x, y in _search(counts, counts[members]):
            y = members[y]
            equal = _equal_ahead(ahead, x, y) + _equal_ahead(behind, x, y)
            likely = equal >= np.minimum(np.minimum(sizes[x], sizes[y]) - 1, _SEEN)
            for i, j in zip(x[likely].tolist(), y[likely].tolist()):
                # Words that also begin alike are found where those are.
                if _one_letter_apart(words[i], words[j]) and (
                        begins_alike or words[i][:side] != words[j][:side]):
                    a.append(i)
                    b.append(j)
        first, second = pa.array(a, pa.int64()), pa.array(b, pa.int64())
        return pa.table({"word": trie["word"].take(first), "near": trie["word"].take(second),
                         "near_n": trie["n"].take(second)})

    return near


def near_words(words: DataFrame, least_letters: int, trie_words: int = _TRIE) -> DataFrame:
    """word, near and near_n for every two of ``words`` (word, n) that differ by exactly one letter.

    All words have at least ``least_letters`` letters, three or more.
    """
    side = (least_letters - 1) // 2
    placed = words.select("word", "n", F.posexplode(F.array(
        F.substring("word", 1, side), F.substring("word", -side, side))).alias("end", "letters"))
    sizes = placed.groupBy("end", "letters").agg(F.ceil(F.count("*") / trie_words).alias("tries"))
    own = F.pmod(F.xxhash64("word"), "tries")
    dealt = placed.join(sizes, ["end", "letters"]).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tries") - 1)).alias("trie"),
        own.alias("own")).withColumn("member", F.col("own") == F.col("trie"))
    return dealt.select("end", "letters", "trie", "word", "n", "member") \
        .groupBy("end", "letters", "trie").applyInArrow(
            _near_words(side), "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """_word and root, the last form that the forms of a word lead to.  Each halves what is left."""
    roots = forms.select(F.col("word").alias("_word"), F.col("form").alias("root"))
    while True:
        roots = stage(roots, "spelling_roots")
        onward = roots.select(F.col("_word").alias("root"), F.col("root").alias("_next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(onward, "root", "left").select("_word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2,
                      times: int = 10, trie_words: int = _TRIE) -> DataFrame:
    """The words of ``docs`` with the usual form of those that look like a misspelling.

    Words are runs of Latin letters, A-Z in lower case, with ``least_letters`` or more that occur
    ``least_count`` times or more.  Near words differ by one letter that is added, missing or another.
    A word's form is its most frequent near word (of equal ones the first in order of code points) if
    that occurs at least ``times`` (2 or more) as often.

    Returns word, n, n_near, form, form_n and root, where the forms end.  Words without a form have null
    there and are their own root.  Null texts have no words; repeated rows count each time.  An empty
    table gives an empty result.  Columns other than text are not read.
    """
    words = stage(count_words(docs, least_letters).where(F.col("n") >= least_count), "words")
    best = near_words(words, least_letters, trie_words).groupBy(F.col("word").alias("_word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best.col1") >= times * F.col("n")
    formed = stage(words.join(best, F.col("word") == F.col("_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.col1")).alias("form_n")), "word_forms")
    return formed.join(_roots(formed.where("form IS NOT NULL")), F.col("word") == F.col("_word"), "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
