"""Words and word sequences as 64-bit hashes, computed for a batch of texts at a time inside a task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class HashedWords(NamedTuple):
    """The words of several texts end to end. Those of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def iter_text_chunks(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Cut a batch into runs of whole texts, so that working memory follows ``max_bytes`` or the longest text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = max_bytes + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_words(
    texts: pa.Array, hasher: Callable[[pa.Array], np.ndarray] = hash_strings
) -> HashedWords:
    """Split at ASCII white space and hash each distinct word once. A null text has no words."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    pieces = split.values.dictionary_encode()
    hashes = hasher(pieces.dictionary)
    # White space at either end of a text leaves an empty piece.
    empty = np.flatnonzero(pc.binary_length(split.values).to_numpy() == 0)
    offsets = split.offsets.to_numpy()
    return HashedWords(
        hashes[np.delete(pieces.indices.to_numpy(), empty)],
        offsets - np.searchsorted(empty, offsets),
    )


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values."""
    return _sliding_reduce(hashes, length, _combine_hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` consecutive values."""
    return _sliding_reduce(values, width, np.minimum)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed
