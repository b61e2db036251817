"""Ids of texts from the ids of their pieces, where each distinct piece is encoded once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa

MOST_PIECES = 1_000_000
MOST_CHARACTERS = 32_000_000
CHARACTERS_AT_ONCE = 1_000_000


class PieceIds:
    """Remembers the ids of pieces; forgets all of them when there are too many.

    Python workers live on from job to job, so that only the latest one in use remembers anything.
    """

    latest: PieceIds | None = None

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[list[int]]],
                 most: int = MOST_PIECES):
        self.split, self.encode, self.most = split, encode, most
        self._forget()

    def _forget(self) -> None:
        # A piece gets the next place when it is first looked up.
        self.places: defaultdict[str, int] = defaultdict(count().__next__)
        self.characters = 0
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _learn(self) -> None:
        """Encode the pieces that have a place but no ids yet: the latest ones."""
        new = list(islice(reversed(self.places), len(self.places) - len(self.starts) + 1))[::-1]
        self.characters += sum(map(len, new))
        rows = self.encode(new)
        ends = self.starts[-1] + np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows)))
        self.starts = np.concatenate([self.starts, ends])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(rows), np.int32)])

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in turn, and how many each text has."""
        if PieceIds.latest not in (None, self):
            PieceIds.latest._forget()
        PieceIds.latest = self
        if len(self.places) > self.most or self.characters > MOST_CHARACTERS:
            self._forget()
        rows = [self.split(t) for t in texts]
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(rows)), np.int64)
        self._learn()
        first, lengths = self.starts[places], self.starts[places + 1] - self.starts[places]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(first - before[:-1], lengths) + np.arange(before[-1])]
        ends = before[np.cumsum([0, *map(len, rows)])]
        return ids, np.diff(ends)


def _portions(texts: pa.Array) -> Iterator[list[str]]:
    held, characters = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        characters += len(held[-1])
        if characters > CHARACTERS_AT_ONCE:
            yield held
            held, characters = [], 0
    yield held


def id_lists(texts: pa.Array, pieces: PieceIds, end: int | None = None) -> pa.Array:
    """The ids of each text as a list column, with ``end`` behind each if given; null is an empty text."""
    ids, counts = zip(*[pieces.encode_texts(portion) for portion in _portions(texts)])
    ids, ends = np.concatenate(ids), np.cumsum(np.concatenate([[0], *counts]))
    if end is not None:
        ids, ends = np.insert(ids, ends[1:], end), ends + np.arange(len(ends))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
