"""A bucket priority queue for small integer ranks. Finding the minimum rank takes a few bitwise operations."""

import numpy as np

_WORD_BITS = 64


class BucketQueue:
    """One bucket of positions per rank, indexed by a hierarchical bitmap.

    A leaf bit is set when its bucket is non-empty, and a higher-level bit is set when its child word is non-zero.
    Following the lowest set bit at each level, starting from the root, gives the minimum rank.
    """

    def __init__(self, size: int):
        self._ranks = size
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = -(-size // _WORD_BITS)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to its rank's bucket. Ranks above the queue's range are treated as infinite and skipped."""
        order = ranks.argsort(kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(
            np.concatenate((ranks[:1] >= 0, ranks[1:] != ranks[:-1]))
        ).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank in self._buckets:
                self._buckets[rank].append(positions[start:stop])
            elif rank < self._ranks:
                self._buckets[rank] = [positions[start:stop]]
                self._mark(rank)

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the minimum rank and its positions, which are in no particular order."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _mark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
