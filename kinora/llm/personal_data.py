"""Detection of personal data, disguised or plain, with spans in the original text.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found in the text as it is.
Then transducers rewrite disguises (look-alike letters, digits of other scripts, invisible
characters, spelled digits, "(at)" and "dot"), the same patterns run over the rewritten text, and
every match that a rewriting took part in is mapped back to the characters it came from.
"""

from __future__ import annotations

import hashlib
import re
import sys
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinora.llm.words import words

KINDS = ("email", "ip", "card", "phone")

# A match can only begin before the first digit of a run, so the look-behinds and possessive
# repeats change no match; they keep long runs of digits from being tried at every digit.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Letters of other scripts that look like the Latin letter beside them.
_LOOKALIKES = {
    # Cyrillic
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T",
    "Х": "X",
    # Greek
    "α": "a", "ι": "i", "ν": "v", "ο": "o", "ρ": "p", "Α": "A", "Β": "B", "Ε": "E", "Η": "H", "Ι": "I",
    "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Χ": "X",
}
_PLAIN = {ord(a): b for a, b in _LOOKALIKES.items()}
_PLAIN |= {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}   # full-width ASCII
_PLAIN |= {c: str(unicodedata.decimal(chr(c))) for c in range(128, sys.maxunicode + 1)
           if unicodedata.category(chr(c)) == "Nd"}
_DISGUISED = re.compile("[" + "".join(re.escape(chr(c)) for c in _PLAIN) + "]")
_INVISIBLE = re.compile("[­​-‍⁠﻿]+")

# The digits from zero in English, French, German and Spanish, then words for some that have two.
_DIGITS_BY_LANGUAGE = (
    "zero one two three four five six seven eight nine", "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun", "cero uno dos tres cuatro cinco seis siete ocho nueve")
_DIGIT_WORDS = {word: str(i) for line in _DIGITS_BY_LANGUAGE for i, word in enumerate(line.split())}
_DIGIT_WORDS |= {"oh": "0", "zwo": "2", "une": "1"}
_DIGIT = "(?:" + "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True)) + ")"
# Four spelled digits or more in a row; fewer are likely to be prose.
_SPELLED = re.compile(rf"(?<!\w){_DIGIT}(?:[ ,.-]{{1,3}}{_DIGIT}){{3,}}(?!\w)", re.I)
_SPELLED_DIGIT = re.compile(_DIGIT, re.I)
_PLUS = re.compile(r"\b(?:plus|más|mas)[ -]{1,3}$", re.I)

# Words for the signs of an address, in the same languages.
_SIGNS = {"at": "@", "arobase": "@", "arrobase": "@", "ät": "@", "klammeraffe": "@", "arroba": "@",
          "dot": ".", "point": ".", "punkt": ".", "punto": "."}
_AT, _DOT = ("(?:" + "|".join(w for w, sign in _SIGNS.items() if sign == s) + ")" for s in "@.")
_BRACKETED = re.compile(rf"[\[({{<][ ]{{0,3}}({_AT}|{_DOT})[ ]{{0,3}}[\])}}>]", re.I)
# What belongs together in speech: "at one point" is English prose.
_SPOKEN_SIGNS = (("at", "dot"), ("arr?obase", "point"), ("(?:at|ät|klammeraffe)", "punkt"), ("arroba", "punto"))
# "name at host dot com".  Endings that are not listed count only where a sentence or clause ends, or
# prose would match.
_ENDING = (r"(?:(?:com|org|net|edu|gov|info|biz|io|co|eu|uk|us|de|fr|es|test|example|invalid)(?!\w)"
           r"|[a-z]{2,18}(?=\s*(?:[.,;:!?)\n]|\Z)))")
_SPOKEN = re.compile("|".join(
    rf"(?<![\w.%+-])(?:[\w%+-]{{1,64}} {dot} ){{0,4}}[\w.%+-]{{1,64}} {at} (?:[\w-]{{1,63}}(?: {dot} |\.)){{1,5}}{_ENDING}"
    for at, dot in _SPOKEN_SIGNS), re.I)
_SPOKEN_SIGN = re.compile(rf" ({_AT}|{_DOT}) ", re.I)
_DOT_CUES = frozenset(w.encode() for w, sign in _SIGNS.items() if sign == ".")
_CUES = _DOT_CUES | {w.encode() for w in _DIGIT_WORDS}

Span = tuple[int, int, int]   # start, kind as its place in KINDS, end


def _luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(double)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """What the four patterns find in the text as it stands, sorted."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(end, at + 1))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _latin(text: str) -> bool:
    """Whether the text has Latin-1 characters only, none of which is a disguise."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _rewritings(text: str) -> list[tuple[int, int, str]]:
    """Disguises of more than one character: start, end and what to read in their place."""
    edits = []
    if "­" in text or not _latin(text):
        edits += [(*m.span(), "") for m in _INVISIBLE.finditer(text)]
    if any(bracket in text for bracket in "[({<"):
        for m in _BRACKETED.finditer(text):
            start, end = m.span()
            start -= text[start - 1:start] == " "
            end += text[end:end + 1] == " "
            edits.append((start, end, _SIGNS[m[1].lower()]))
    cues = _CUES.intersection(words(text))
    if cues & _DOT_CUES:
        for address in _SPOKEN.finditer(text):
            edits += [(*m.span(), _SIGNS[m[1].lower()])
                      for m in _SPOKEN_SIGN.finditer(text, *address.span())]
    for run in _SPELLED.finditer(text) if cues - _DOT_CUES else ():
        at = run.start()
        plus = _PLUS.search(text[max(0, at - 8):at])
        if plus:
            edits.append((at - len(plus[0]), at, "+"))
        for m in _SPELLED_DIGIT.finditer(text, *run.span()):
            edits.append((at, m.end(), _DIGIT_WORDS[m[0].lower()]))
            at = m.end()
    edits.sort()
    return [e for i, e in enumerate(edits) if not i or e[0] >= edits[i - 1][1]]


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """What the patterns find only once disguises are rewritten, apart from the ``plain`` spans."""
    read = text
    if not _latin(text) and _DISGUISED.search(text):
        read = text.translate(_PLAIN)   # character by character: places stay
    edits = _rewritings(read)
    if read is text and not edits:
        return []
    # Pieces of the rewritten text: where each begins in it and in the source.
    pieces, starts, sources, at, length = [], [], [], 0, 0
    for k, (first, end, new) in enumerate([*edits, (len(read), len(read), "")]):
        for piece, source in ((read[at:first], at), (new, -1 - k)):
            if piece:
                pieces.append(piece)
                starts.append(length)
                sources.append(source)
                length += len(piece)
        at = end
    firsts = [first for first, _, _ in edits]

    def place(i: int, last: bool) -> int:
        """The source character that character i of the rewritten text came from."""
        k = bisect_right(starts, i) - 1
        if sources[k] >= 0:
            return sources[k] + i - starts[k]
        first, end, _ = edits[-1 - sources[k]]
        return end - 1 if last else first

    found = []
    for start, kind, end in plain_spans("".join(pieces)):
        a, b = place(start, False), place(end - 1, True) + 1
        changed = read[a:b] != text[a:b] or bisect_left(firsts, a) < bisect_left(firsts, b)
        k = bisect_left(plain, (b,))
        if changed and not any(q > a for _, _, q in plain[max(0, k - len(KINDS)):k]):
            found.append((a, kind, b))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every document, with places in code points.

    Returns doc_id, n_email, n_ip, n_card, n_phone (spans of the plain patterns), base_sha256 (of the
    plain spans, written kind:start:end by start and joined with commas) and spans (all spans,
    disguised ones included, written likewise).  Null and empty texts have none; repeated rows are
    answered each.  Columns other than doc_id and text are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [], [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                plain = plain_spans(text)
                kinds = Counter(kind for _, kind, _ in plain)
                counts.append([kinds[k] for k in range(len(KINDS))])
                digests.append(hashlib.sha256(_joined(plain).encode()).hexdigest())
                spans.append(_joined(plain + disguised_spans(text, plain)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([c[k] for c in counts], pa.int64())
                                    for k in range(len(KINDS))),
                 pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        detect, f"doc_id {id_type}, " + ", ".join(f"n_{k} bigint" for k in KINDS)
        + ", base_sha256 string, spans string")


def personal_data_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data in the ``documents`` table of ``source_dir``."""
    return personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
