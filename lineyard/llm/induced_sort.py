"""Suffix sorting by induction with queues on disk.

Only the suffixes at the bottom of a descent (LMS positions) are sorted as such. All
others follow: a suffix is its first letter and a shorter suffix, so that reading the
sorted ones in order and queueing each predecessor under its letter sorts those too.
There is one queue per letter; queues are written to and read from an unnamed temporary
file, batch by batch.
"""

from __future__ import annotations

import tempfile

import numpy as np

from lineyard.llm.hashing import Slices


class LetterQueues:
    """First-in, first-out queues of positions, one per letter, kept in a file."""

    def __init__(self, letters: int):
        self._file = tempfile.TemporaryFile(prefix="suffixes-")
        self._at: list[list[tuple[int, int]]] = [[] for _ in range(letters)]
        self._end = 0

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self._file.close()

    def put(self, letters: np.ndarray, positions: np.ndarray) -> None:
        """Append each position to the queue of its letter, in the order given."""
        if not len(positions):
            return
        order = np.argsort(letters, kind="stable")
        letters = letters[order]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(letters)) + 1, [len(letters)]])
        self._file.seek(self._end)
        self._file.write(positions[order].astype(np.int32).data)
        for letter, a, b in zip(letters[cuts[:-1]].tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
            self._at[letter].append((self._end + 4 * a, b - a))
        self._end += 4 * len(positions)

    def take(self, letter: int) -> np.ndarray:
        """All positions that wait under a letter; they are gone afterwards."""
        parts, self._at[letter] = self._at[letter], []
        out = np.empty(sum(n for _, n in parts), np.int32)
        filled = 0
        for at, n in parts:
            self._file.seek(at)
            filled += self._file.readinto(out[filled:filled + n]) // 4
        return out


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS ones in order."""
    letters = int(text.max()) + 1

    def sweep(order, first: list[np.ndarray], wanted: bool) -> list[np.ndarray]:
        """Per letter the suffixes of one kind, in the order in which they are reached."""
        reached = [np.zeros(0, np.int32)] * letters
        with LetterQueues(letters) as queues:
            for letter in order:
                found = []
                while len(batch := queues.take(letter)):  # a run of one letter takes a turn per letter
                    found.append(batch)
                    before = batch[batch > 0] - 1
                    before = before[rising[before] == wanted]
                    queues.put(text[before], before)
                reached[letter] = np.concatenate(found) if found else reached[letter]
                before = first[letter][first[letter] > 0] - 1
                before = before[rising[before] == wanted]
                queues.put(text[before], before)
        return reached

    by_letter = np.split(seeds, np.searchsorted(text[seeds], np.arange(1, letters)))
    falling = sweep(range(letters), by_letter, False)
    climbing = sweep(range(letters - 1, -1, -1), [f[::-1] for f in falling], True)
    last = np.array([len(text) - 1], np.int32)  # the end mark: reached from nowhere
    return np.concatenate([last, *(part for f, c in zip(falling, climbing) for part in (f, c[::-1]))])


def _by_doubling(names: np.ndarray, depth: int) -> np.ndarray:
    """The order of the suffixes of ``names`` by their first ``depth`` names or more."""
    rank, step = names.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        step *= 2
        if step >= depth or new[-1] == len(new) - 1 or step >= len(rank):
            return order


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text``, sorted by their first ``depth`` letters at least.

    ``text`` holds small whole numbers and ends in a 0 that stands nowhere else.
    """
    n = len(text)
    if n < 3:
        return np.arange(n - 1, -1, -1)
    step = np.diff(text.astype(np.int32))
    change = np.minimum.accumulate(np.where(step != 0, np.arange(n - 1), n)[::-1])[::-1]
    rising = np.append(step[change] > 0, True)
    lms = (np.flatnonzero(rising[1:] & ~rising[:-1]) + 1).astype(np.int32)
    rough = _induce(text, rising, lms[np.argsort(text[lms], kind="stable")])
    is_lms = np.zeros(n, bool)
    is_lms[lms] = True
    rough = rough[is_lms[rough]]  # now by the stretch up to the next LMS position
    end = np.zeros(n, np.int64)
    end[lms] = np.append(lms[1:] + 1, n)
    stretch = Slices(text)(rough, end[rough]) ^ (end[rough] - rough).astype(np.uint64)
    name = np.zeros(n, np.int64)
    name[rough] = np.concatenate([[0], np.cumsum(stretch[1:] != stretch[:-1])])
    # A stretch has two letters or more besides the one it shares with the next.
    return _induce(text, rising, lms[_by_doubling(name[lms], depth // 2 + 2)])
