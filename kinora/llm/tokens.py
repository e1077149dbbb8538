"""Fast tokenisation of whole texts: every distinct word is encoded once and remembered."""

from __future__ import annotations

import json
import re

import numpy as np
from tokenizers import Tokenizer

# White space in which the tokens of a word or line break depend on what follows.
# It begins with one class of characters, which is searched for much faster than several beginnings.
_LOOSE = re.compile(r"\s(?:(?<= )(?:\s|\Z)|(?<=\n)(?:\s(?:\s|\Z)|[^\S\n ])|(?<=[^\S\n ])\n)")
# The memory starts afresh beyond so many words or characters.
_MAX_WORDS, _MAX_CHARS = 1_000_000, 48_000_000


class _Numbers(dict):
    """Numbers new keys in the order in which they are first looked up, and lists them in ``new``."""

    def __init__(self, *args):
        super().__init__(*args)
        self.new: list = []

    def __missing__(self, key):
        self[key] = number = len(self)
        self.new.append(key)
        return number


class TextEncoder:
    """Encodes texts with a tokenizer of the tokenizers library, ending each with ``end_id``.

    Byte-level tokenizers cut text before every single space and around line breaks, so their texts are encoded word by
    word from memory; with others, and where runs of white space or added tokens spelled out in a
    text matter, whole texts are encoded.
    """

    def __init__(self, definition: str, end_id: int = 0):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        self.added = [token["content"] for token in spec.get("added_tokens") or []]
        cut = spec.get("pre_tokenizer") or {}
        self.by_word = (spec.get("normalizer") is None and cut.get("type") == "ByteLevel"
                        and cut.get("use_regex", True) and not cut.get("add_prefix_space"))
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        # Keys: a word after a space as itself, one after a line break with the break, the first word
        # or a whole text as a 1-tuple, and None for the end of a text.
        self.numbers = _Numbers({None: 0})
        self.first = np.zeros(1, np.int64)
        self.length = np.ones(1, np.int64)
        self.ids = np.array([self.end_id], np.uint32)
        self.chars = 0

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: list) -> None:
        """Encode new keys and put their ids behind those known."""
        # Line breaks begin a key, if a key has any.
        plain = [i for i, k in enumerate(keys) if k.__class__ is str and k and not k[-1].isspace()]
        words = [i for i in plain if keys[i][0] != "\n"]
        lines = [i for i in plain if keys[i][0] == "\n"]
        rest = sorted(set(range(len(keys))).difference(plain))
        order, lengths, parts = [], [], [self.ids]
        # A line break is an id of its own, before a space or a letter: it tells the keys of a long
        # text apart. It belongs to the keys that begin with one.
        for chosen, before in ((words, "\n "), (lines, "")):
            groups = [chosen[at:at + 100] for at in range(0, len(chosen), 100)]
            texts = [before + before.join([keys[i] for i in g]) for g in groups]
            for group, ids in zip(groups, self._plain(texts)):
                breaks = ids == ids[0]
                if np.count_nonzero(breaks) != len(group):
                    rest += group
                    continue
                order += group
                length = np.diff(np.flatnonzero(breaks), append=len(ids))
                lengths.append(length - 1 if before else length)
                parts.append(ids[~breaks] if before else ids)
        single = self._plain([k[0] if isinstance(k, tuple) else k if k[:1] == "\n" else " " + k
                              for k in (keys[i] for i in rest)])
        length = np.empty(len(keys), np.int64)
        first = np.empty(len(keys), np.int64)
        order += rest
        known = np.concatenate([*lengths, np.fromiter(map(len, single), np.int64, len(single))])
        length[order] = known
        first[order] = len(self.ids) + np.cumsum(known) - known
        self.first = np.concatenate([self.first, first])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([*parts, *single])
        self.chars += sum(map(len, keys)) + sum(len(keys[i][0]) for i in rest if keys[i])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each, the end included."""
        if len(self.numbers) > _MAX_WORDS or self.chars > _MAX_CHARS:
            self._forget()
        keys, counts = [], []
        for text in texts:
            if self.by_word and not _LOOSE.search(text) and not any(t in text for t in self.added):
                parts = text.replace("\n", " \n").split(" ")
                parts[0] = (parts[0],)
            else:
                parts = [(text,)]
            parts.append(None)
            keys += parts
            counts.append(len(parts))
        codes = np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))
        if self.numbers.new:
            self._learn(self.numbers.new)
            self.numbers.new = []
        length = self.length[codes]
        ends = np.cumsum(length)
        places = np.arange(ends[-1] if len(ends) else 0)
        places += np.repeat(self.first[codes] - (ends - length), length)
        if not counts:
            return self.ids[:0], np.zeros(0, np.int64)
        starts = np.cumsum(counts) - counts
        return self.ids[places], np.add.reduceat(length, starts)
