"""Tests that compare winnowing-based decontamination with a brute-force n-gram search."""

import re
from collections import Counter

import pytest

from pitlake.llm.decontamination import drop_contaminated, find_contamination, winnow
from pitlake.session import session_settings
from tests.comparing import rows_of
from tests.llm.corpora import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_words,
    generate_text,
)

BENCHMARK_TEXT = generate_text(30, "item")
BENCHMARK_ITEMS = [
    (2, BENCHMARK_TEXT),
    (10, f"{generate_text(5, 1)} {BENCHMARK_TEXT[:120]}"),
    (2, BENCHMARK_TEXT),
    (3, "One!"),
    (4, "same ROW"),
    (5, generate_text(7, "seven")),
    (6, "la " * 12),
    (7, " ".join(generate_words(80, "few letters", vocabulary=2))),
    (8, None),
    (9, "?!"),
    (11, "école straße"),
    (None, generate_text(12, "no id")),
]
DOCS = [
    *EDGE_CASE_ROWS,
    (1, BENCHMARK_TEXT.upper().replace(" ", ",\n")),
    (2, f"{generate_text(20, 2)} {generate_text(7, 'seven')}"),
    (3, "la " * 40),
    (4, "la " * 9),
    (5, f"{generate_text(100_000, 3)} {BENCHMARK_TEXT}"),
    (6, generate_text(12, "no id")),
    (None, BENCHMARK_TEXT),
    *(
        (100 + start, " ".join(["x", *BENCHMARK_TEXT.split()[start : start + 10], "y"]))
        for start in range(23)
    ),
    *(
        (200 + seed, " ".join(generate_words(40, seed, vocabulary=2)))
        for seed in range(30)
    ),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_overlaps_brute_force(
    text: str | None, items: list[tuple]
) -> tuple[int, frozenset, tuple]:
    ids_by_ngram = {}
    for item_id, words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        for start in range(max(len(words) - 9, bool(words))):
            ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if item_ids := ids_by_ngram.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return (
        len(words),
        frozenset(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "items, settings",
    [
        (BENCHMARK_ITEMS, {}),
        ([*BENCHMARK_ITEMS[:3], *BENCHMARK_ITEMS[6:10]], NO_BROADCAST_SETTINGS),
        ([], {}),
    ],
)
def test_spans_and_item_ids_match_brute_force_search(spark, items, settings):
    with session_settings(spark, settings):
        rows = find_contamination(
            make_documents_df(spark, DOCS), make_benchmark_df(spark, items)
        ).collect()
    matched_positions = [
        frozenset(position for span in row.spans for position in range(*span))
        for row in rows
    ]
    assert [row.n_hit for row in rows] == list(map(len, matched_positions))
    actual = Counter(
        (row.doc_id, row.n_words, positions, tuple(row.item_ids))
        for row, positions in zip(rows, matched_positions)
    )
    assert actual == Counter(
        (doc_id, *find_overlaps_brute_force(text, items)) for doc_id, text in DOCS
    )


def test_drop_contaminated_keeps_clean_rows_unchanged(spark):
    docs_df = make_documents_df(spark, DOCS)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS[:5]))
    assert clean_df.columns == docs_df.columns
    expected = Counter(
        row
        for row in DOCS
        if not find_overlaps_brute_force(row[1], BENCHMARK_ITEMS[:5])[1]
    )
    assert rows_of(clean_df, "doc_id", "text") == expected


def test_empty_corpus_returns_no_rows(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS[:1])
        ).collect()
        == []
    )


def test_winnowing_has_expected_density_and_covers_every_window(spark):
    words_df = spark.createDataFrame(
        [(generate_words(5000, 0),)], "words array<string>"
    )
    positions = sorted(
        row.position
        for row in winnow(words_df, gram=5, width=6).select("position").collect()
    )
    assert len(positions) == pytest.approx(5000 * 2 / 7, rel=0.05)
    assert {
        current - previous
        for previous, current in zip([-1, *positions], [*positions, 4996])
    } == {1, 2, 3, 4, 5, 6}
