"""Token ids of texts by way of their distinct words.

A tokenizer that drops white space gives every blank-separated word the same ids
wherever it stands. A worker process therefore encodes each distinct word once
and looks all other occurrences up, in numpy, for whole batches of texts. The table is
for tokenizers that also ignore case and never join letters or digits with marks, so
that "Word," needs no entry besides "word" and ",".
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np

# A full stop or comma at a word's end that follows anything but a letter or digit, and
# so may belong to a longer run of marks. Two-byte letters are those of Latin-1.
_IN_RUN = re.compile(rb"(?<![a-z0-9])(?<!\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])[.,] ")

# Bytes of text that are split into words at a time.
PORTION_BYTES = 1_000_000

# Words a worker remembers, and their bytes; the table starts again when it is full.
MAX_WORDS = 800_000
MAX_BYTES = 50_000_000


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The values of the named runs, one run after another."""
    counts = sizes[runs]
    before = np.cumsum(counts) - counts
    return values[np.repeat(starts[runs] - before, counts) + np.arange(counts.sum())]


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for; ``fresh`` lists the latest."""

    def __init__(self):
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number


def words_of(text: bytes) -> list[bytes]:
    """The parts of a text that are encoded one by one."""
    if b"<|" in text:  # special tokens are told by their case
        return text.split()
    text = text.lower()  # A-Z
    if not _IN_RUN.search(text):
        text = text.replace(b". ", b" . ").replace(b", ", b" , ")
    # bytes.split() cuts at ASCII white space only, which never lies inside a token.
    return text.split()


def portions(texts: list[bytes], most: int = PORTION_BYTES) -> Iterator[tuple[list[bytes], list[int]]]:
    """The texts in groups of about ``most`` bytes, and which text each part is of.

    Longer texts are cut at a blank, where no token is lost; one without blanks stays whole.
    """
    parts, owners, held = [], [], 0
    for n, text in enumerate(texts):
        start = 0
        while True:
            end = text.find(b" ", start + most) if len(text) - start > most else -1
            part = text[start:] if end < 0 else text[start:end]
            parts.append(part)
            owners.append(n)
            held += len(part)
            if held >= most:
                yield parts, owners
                parts, owners, held = [], [], 0
            if end < 0:
                break
            start = end
    if parts:
        yield parts, owners


class WordTable:
    """Ids of whole texts from ``encode_words(words) -> (ids, ids per word)``."""

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_words: int = MAX_WORDS):
        self._encode_words = encode_words
        self._max_words = max_words
        self._clear()

    def _clear(self) -> None:
        self._numbers = _Numbers()
        self._held = 0
        self._ids = np.zeros(0, np.int32)
        self._sizes = np.zeros(0, np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids of each text."""
        found, total = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for parts, owners in portions(texts):
            ids, counts = self._encode(parts)
            found.append(ids)
            np.add.at(total, owners, counts)
        return np.concatenate(found), total

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._numbers) > self._max_words or self._held > MAX_BYTES:
            self._clear()
        words = [words_of(text) for text in texts]
        per_text = np.fromiter(map(len, words), np.int64, len(words))
        number = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(words)),
                             np.int64, int(per_text.sum()))
        del words
        if self._numbers.fresh:
            self._held += sum(map(len, self._numbers.fresh))
            fresh = [w.decode("utf-8", "replace") for w in self._numbers.fresh]
            self._numbers.fresh.clear()
            ids, counts = self._encode_words(fresh)
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
            self._sizes = np.concatenate([self._sizes, counts])
        flat = take_runs(self._ids, np.cumsum(self._sizes) - self._sizes, self._sizes, number)
        before = np.concatenate([[0], np.cumsum(self._sizes[number])])
        return flat, np.diff(before[np.cumsum(per_text)], prepend=0)
