"""Text functions against plain versions of their rules, on texts made up for the test."""

from __future__ import annotations

import os
import random
import re

import numpy as np
from tokenizers import Tokenizer

from kinora.llm.decontamination import ItemAutomaton
from kinora.llm.personal_data import KINDS, disguised_spans, plain_spans
from kinora.llm.suffix_dedup import repeated_suffixes
from kinora.llm.token_files import pack_ids, unpack_ids
from kinora.llm.tokens import TextEncoder
from kinora.llm.toxicity import fit
from kinora.llm.words import words


def test_automaton_finds_every_window():
    r = random.Random(3)

    def text(most, letters):
        return " ".join(r.choice(letters) for _ in range(r.randint(0, most)))

    for _ in range(800):
        window, letters = r.choice([2, 3, 5, 10]), "abcdef"[:r.choice([2, 3, 6])]
        items = {str(i): words(text(14, letters)) for i in range(r.randint(0, 4))}
        doc = words(text(40, letters))
        hit, names = set(), set()
        for name, item in items.items():
            size = min(window, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else ()
            for i in range(len(doc) - size + 1 if item else 0):
                if tuple(doc[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(name)
        spans, found = ItemAutomaton(list(items.items()), window).find(doc)
        assert {i for a, b in spans for i in range(a, b)} == hit
        assert found == names


def test_plain_patterns_match_leftmost_without_overlap():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    r = random.Random(5)
    for _ in range(20_000):
        text = "".join(r.choice(r.choice(["012345", "a.@-", "+ ()", "@b. ", "12."]))
                       for _ in range(r.randint(0, 50)))
        want = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        want += [(m.start(), 1, m.end()) for m in address.finditer(text)
                 if all(int(x) < 256 for x in m[0].split("."))]
        assert [s for s in plain_spans(text) if s[1] < 2] == sorted(want)
    # A card number that passes the check, one that doesn't, and a phone number; all invented.
    text = "4111 1111 1111 1111, 4111 1111 1111 1112, +44 (0)20 7946 0123"
    assert [(KINDS[k], text[a:b]) for a, k, b in plain_spans(text)] == [
        ("card", "4111 1111 1111 1111"), ("phone", "+44 (0)20 7946 0123")]


def test_disguises_map_back_to_the_source():
    # Invented addresses and numbers.
    for text, kind, found in [
            ("mail ann (at) films [dot] test now", "email", "ann (at) films [dot] test"),
            ("ask ann dot lee at films dot test", "email", "ann dot lee at films dot test"),
            ("write to ana at films dot it", "email", "ana at films dot it"),
            ("ana arroba films punto test", "email", "ana arroba films punto test"),
            ("écris à ana arobase films point fr", "email", "ana arobase films point fr"),
            ("ana (ät) films [punkt] de", "email", "ana (ät) films [punkt] de"),
            ("plus vier neun null eins sieben fünf zwei drei sechs acht", "phone",
             "plus vier neun null eins sieben fünf zwei drei sechs acht"),
            ("аnn@films.test", "email", "аnn@films.test"),
            ("from １０.0.0.7 on", "ip", "１０.0.0.7"),
            ("plus four four two zero seven nine four six zero one", "phone",
             "plus four four two zero seven nine four six zero one")]:
        spans = disguised_spans(text, [])
        assert [(KINDS[k], text[a:b]) for a, k, b in spans] == [(kind, found)], text
    for clean in ("look at the dot on it", "we arrive at one point today.", "one two three",
                  "été à la plage", ""):
        assert disguised_spans(clean, []) == []


def test_words_encode_like_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    whole = Tokenizer.from_str(definition)
    encoder, r = TextEncoder(definition, end_id=0), random.Random(2)
    pieces = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "a", "b.", "'s", "é", "12", "<|endoftext|>", " the"]
    for _ in range(20):
        texts = ["".join(r.choice(pieces) for _ in range(r.randint(0, 14))) for _ in range(300)]
        ids, counts = encoder.encode(texts)
        for text, part in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
            assert part.tolist() == [*whole.encode(text, add_special_tokens=False).ids, 0], repr(text)


def test_packed_ids_round_trip():
    r = np.random.default_rng(1)
    for n in (0, 1, 1023, 1024, 1025, 70_000):
        for high in (1, 2, 300, 50_257, 2 ** 32 - 1):
            ids = r.integers(0, high, n, np.uint32)
            ids[::997] = 2 ** 32 - 1
            assert (unpack_ids(pack_ids(ids), n) == ids).all()


def test_suffix_sort_finds_equal_suffixes():
    r = np.random.default_rng(4)
    for size in (2, 3, 200):
        text = np.append(r.integers(0, size, 900, np.uint8), np.zeros(8, np.uint8))
        text[500:800] = text[100:400]
        starts = np.arange(700)
        classes = starts % 2
        seen = [(c, text[s:s + 120].tobytes()) for s, c in zip(starts, classes)]
        want = [seen.count(x) > 1 for x in seen]
        assert repeated_suffixes(text, starts, classes, 120).tolist() == want
    none = np.zeros(0, np.int64)
    assert not len(repeated_suffixes(np.zeros(8, np.uint8), none, none, 120))


def test_swapped_terms_get_the_same_weight():
    # Term 1 occurs in toxic texts only, its counterpart 2 in none; word 0 makes them toxic.
    rows, labels = [[0, 1]] * 40 + [[2]] * 40 + [[3]] * 40, np.repeat([1.0, 0.0, 0.0], 40)
    swaps = [[i, f, 3 - f] for i, row in enumerate(rows) for f in row if f in (1, 2)]
    plain, _ = fit(rows, labels, swaps, 4, fairness=0.0)
    fair, _ = fit(rows, labels, swaps, 4, fairness=10.0)
    assert abs(fair[1] - fair[2]) < 0.1 * abs(plain[1] - plain[2]) and fair[0] > 1
