"""A priority queue that writes sorted runs to disk when it grows too large."""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator
from typing import IO, Any

#: Entries that the queue keeps in memory.
IN_MEMORY = 200_000
#: Sorted runs on disk that are merged into one when reached.
MOST_RUNS = 16


class SpillQueue:
    """Entries come out in ascending order, whatever their number.

    Half of a full heap, the larger entries, goes to a temporary file in order; such runs
    are read back entry by entry. The files belong to one task and end with it, and a
    task that is run again makes its own.
    """

    def __init__(self, in_memory: int = IN_MEMORY):
        self.in_memory = in_memory
        self.heap: list[tuple] = []
        # The next entry of each run, its number, and the rest of the run.
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self.made = 0

    def push(self, entry: tuple) -> None:
        """Add an entry; entries must be comparable with each other."""
        heapq.heappush(self.heap, entry)
        if len(self.heap) > self.in_memory:
            self.heap.sort()
            half = len(self.heap) // 2
            self._spill(iter(self.heap[half:]))
            del self.heap[half:]
            if len(self.runs) > MOST_RUNS:
                runs, self.runs = self.runs, []
                self._spill(heapq.merge(*(self._whole(run) for run in runs)))

    def peek(self) -> tuple | None:
        """The least entry, or None if the queue is empty."""
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            return self.runs[0][0]
        return self.heap[0] if self.heap else None

    def pop(self) -> tuple:
        """Take out the least entry."""
        if not self.runs or (self.heap and self.heap[0] <= self.runs[0][0]):
            return heapq.heappop(self.heap)
        entry, number, rest = heapq.heappop(self.runs)
        self._enter(number, rest)
        return entry

    def _spill(self, entries: Iterator[tuple]) -> None:
        file = tempfile.TemporaryFile()
        for entry in entries:
            pickle.dump(entry, file)
        file.seek(0)
        self.made += 1
        self._enter(self.made, _stored(file))

    def _enter(self, number: int, run: Iterator[tuple]) -> None:
        following = next(run, None)
        if following is not None:
            heapq.heappush(self.runs, (following, number, run))

    @staticmethod
    def _whole(run: tuple[tuple, int, Iterator[tuple]]) -> Iterator[tuple]:
        yield run[0]
        yield from run[2]


def _stored(file: IO[bytes]) -> Iterator[Any]:
    with file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return
