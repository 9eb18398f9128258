"""License scanning: an inverted index of winnowed template fingerprints finds candidates, and alignment verifies them.

Every word trigram of a document is looked up in the index, so any run of ``_GRAM + _WIDTH - 1`` template words is
detected, as is a complete occurrence of a shorter template. Hits on nearby diagonals form a band, within which the
template and text are aligned word by word. The index is as small as the templates and is serialized with the tasks, so
no shuffle is needed.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pitlake.llm.alignment import Alignment, compute_banded_alignment
from pitlake.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from pitlake.llm.words import hash_ngrams, hash_words, iter_text_chunks

_GRAM, _WIDTH = 3, 3
# Measured in words: how far an alignment may deviate from its index hits, and the longest insertion or deletion it spans.
_MARGIN, _MAX_DRIFT = 4, 48


class LicenseMatch(NamedTuple):
    license: str
    kind: str
    coverage: float
    start: int
    end: int


_MATCHES_TYPE = pa.list_(
    pa.struct(
        zip(
            LicenseMatch._fields,
            [pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64()],
        )
    )
)


class LicenseIndex:
    """An index for finding text spans that contain at least ``min_coverage`` of a template's words, in order.

    Case, punctuation and line breaks are ignored. Templates shorter than ``min_fuzzy_words`` words must match in full,
    because changing a single word in a short notice can identify a different license.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
        min_coverage: float = 0.6,
        min_fuzzy_words: int = 20,
    ):
        words = hash_words(
            _normalize_texts(
                pa.array([template.text for template in templates], pa.string())
            )
        )
        self._templates = list(templates)
        self._words = []
        self._needed = []
        self._postings: dict[int, list[tuple[int, int]]] = {}
        for template_id, hashes in enumerate(
            np.split(words.hashes, words.bounds[1:-1])
        ):
            if len(hashes) < _GRAM:
                raise ValueError(
                    f"there must be a template, and each needs at least {_GRAM} words"
                )
            self._words.append(hashes.tolist())
            self._needed.append(
                len(hashes) * (1 if len(hashes) < min_fuzzy_words else min_coverage)
            )
            ngrams = hash_ngrams(hashes, _GRAM)
            for position in _winnow(ngrams):
                self._postings.setdefault(int(ngrams[position]), []).append(
                    (template_id, position)
                )
        self._fingerprints = pa.array(self._postings, pa.uint64())

    def matches(self, text: Column | str) -> Column:
        """Return an array of ``LicenseMatch`` structs in text order, with half-open spans in code points.

        Null text has no matches. When matches overlap, the one with the best alignment score is reported. Ties go to
        the shorter template, then the earlier one.
        """
        return F.arrow_udf(
            lambda texts: self.match_batch(texts), from_arrow_type(_MATCHES_TYPE)
        )(text)

    def match_batch(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [
                matches
                for chunk in iter_text_chunks(texts)
                for matches in self._match_portion(texts[chunk])
            ],
            _MATCHES_TYPE,
        )

    def _match_portion(self, texts: pa.Array) -> Iterator[list[LicenseMatch]]:
        normalized_texts = _normalize_texts(texts)
        hashes, bounds = hash_words(normalized_texts)
        ngrams = hash_ngrams(hashes, _GRAM)
        hits = np.flatnonzero(
            pc.is_in(ngrams, self._fingerprints).to_numpy(zero_copy_only=False)
        )
        hit_rows = np.searchsorted(bounds, hits, "right") - 1
        diagonals: dict[int, dict[int, set[int]]] = defaultdict(
            lambda: defaultdict(set)
        )
        for row, position, ngram in zip(
            hit_rows.tolist(), (hits - bounds[hit_rows]).tolist(), ngrams[hits].tolist()
        ):
            for template_id, template_position in self._postings[ngram]:
                diagonals[row][template_id].add(position - template_position)
        for row in range(len(texts)):
            alignments = row in diagonals and self._align(
                hashes[bounds[row] : bounds[row + 1]].tolist(), diagonals[row]
            )
            yield (
                self._locate(alignments, normalized_texts[row].as_py())
                if alignments
                else []
            )

    def _align(
        self, words: list[int], diagonals_by_template: dict[int, set[int]]
    ) -> list[tuple[int, Alignment]]:
        candidates = []
        for template_id, diagonals in diagonals_by_template.items():
            template = self._words[template_id]
            # Keep the band narrower than the template length so that it never contains two occurrences.
            margin, drift = (
                min(limit, (len(template) - 1) // 4) for limit in (_MARGIN, _MAX_DRIFT)
            )
            for low, high in _iter_diagonal_bands(sorted(diagonals), drift):
                alignment = compute_banded_alignment(
                    template, words, low - margin, high + margin
                )
                if alignment.matched >= self._needed[template_id]:
                    candidates.append((template_id, alignment))

        def sort_key(candidate: tuple[int, Alignment]) -> tuple:
            template_id, alignment = candidate
            return (
                -alignment.score,
                len(self._words[template_id]),
                template_id,
                alignment.start,
            )

        is_covered = np.zeros(len(words), bool)
        selected = []
        for template_id, alignment in sorted(candidates, key=sort_key):
            if not is_covered[alignment.start : alignment.end].any():
                is_covered[alignment.start : alignment.end] = True
                selected.append((template_id, alignment))
        return selected

    def _locate(
        self, alignments: list[tuple[int, Alignment]], normalized_text: str
    ) -> list[LicenseMatch]:
        spans = [word.span() for word in re.finditer(r"\S+", normalized_text)]
        return [
            LicenseMatch(
                *self._templates[template_id][:2],
                matched / len(self._words[template_id]),
                spans[start][0],
                spans[end - 1][1],
            )
            for template_id, (_, matched, start, end) in sorted(
                alignments, key=lambda item: item[1].start
            )
        ]


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Return each ``doc_id`` with its license ``matches``, using ``COMMON_LICENSES`` by default."""
    return docs.select(
        "doc_id", (index or LicenseIndex()).matches("text").alias("matches")
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace punctuation and symbols with spaces, preserving code point offsets."""
    return pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pN\s]", " "))


def _winnow(ngrams: np.ndarray) -> list[int]:
    windows = sliding_window_view(ngrams, min(_WIDTH, len(ngrams)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows))).tolist()


def _iter_diagonal_bands(diagonals: list[int], drift: int) -> Iterator[tuple[int, int]]:
    """Yield overlapping ranges of sorted diagonals so that any two at most ``drift`` apart share a range."""
    start = 0
    while start < len(diagonals):
        low = diagonals[start]
        yield low, diagonals[bisect_right(diagonals, low + 2 * drift) - 1]
        start = bisect_right(diagonals, low + drift)
