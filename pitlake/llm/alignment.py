"""Banded local sequence alignment (Smith and Waterman, 1981)."""

from collections.abc import Hashable, Sequence
from typing import NamedTuple

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """A local alignment in which ``matched`` template words match words in ``text[start:end]``."""

    score: int
    matched: int
    start: int
    end: int


def compute_banded_alignment(
    template: Sequence[Hashable],
    text: Sequence[Hashable],
    min_offset: int,
    max_offset: int,
) -> Alignment:
    """Return the best alignment pairing template word i only with text words i + ``min_offset`` to i + ``max_offset``.

    Runs in O(template length * band width), independent of the text length.
    """
    empty_cell = (0, 0, 0)
    best, prev_row = Alignment(0, 0, 0, 0), {}
    for index, word in enumerate(template):
        # Maps each text position to the (score, matches, start) of the best alignment ending there.
        row: dict[int, tuple[int, int, int]] = {}
        for position in range(
            max(index + min_offset, 0), min(index + max_offset + 1, len(text))
        ):
            score, matched, start = prev_row.get(position - 1, (0, 0, position))
            is_match = word == text[position]
            cell = (
                score + (MATCH if is_match else MISMATCH),
                matched + is_match,
                start,
            )
            score, matched, start = max(
                prev_row.get(position, empty_cell), row.get(position - 1, empty_cell)
            )
            cell = max(cell, (score + GAP, matched, start))
            if cell[0] > 0:
                row[position] = cell
                if cell[:2] > best[:2]:
                    best = Alignment(*cell, position + 1)
        prev_row = row
    return best
