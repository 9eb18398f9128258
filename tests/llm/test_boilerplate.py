"""Tests for line-level boilerplate removal, using handwritten pages."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitlake.llm.boilerplate import drop_boilerplate, strip_boilerplate
from pitlake.session import session_settings
from tests.comparing import rows_of
from tests.llm.corpora import NO_BROADCAST_SETTINGS, EDGE_CASE_ROWS, make_documents_df

SCHEMA = "doc_id bigint, text string, source string"
LONG_PAGE_LINES = [f"line {number}" for number in range(30_000)]

# Each row is (doc_id, text, host, expected text, expected line count, expected removed line count),
# given a ratio threshold of 0.5 and a minimum of three pages.
PAGES = [
    (1, "Menu\nfirst\n\nHalf", "a", "first\n\nHalf", 3, 1),
    (2, " Menu\t\r\nsecond\nMenu\n\nHalf", "a", "second\n\nHalf", 4, 2),
    (3, "Menu\n", "a", "", 1, 1),
    (None, "Half\nMenu", "a", "Half", 2, 1),
    (
        5,
        "\nMenu\n".join(LONG_PAGE_LINES),
        "a",
        "\n".join(LONG_PAGE_LINES),
        59_999,
        29_999,
    ),
    (6, None, "a", None, 0, 0),
    (3, "Menu\n", "b", "Menu\n", 1, 0),
    (8, "echo\necho\necho\nMenu", "b", "echo\necho\necho\nMenu", 4, 0),
    (9, "Footer\nninth", None, "ninth", 2, 1),
    (9, "Footer\nninth", None, "ninth", 2, 1),
    (10, "tenth\nFooter", None, "tenth", 2, 1),
    (11, "", None, "", 0, 0),
]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_SETTINGS])
def test_removes_line_only_from_hosts_where_it_exceeds_ratio(spark, settings):
    with session_settings(spark, settings):
        stripped_df = strip_boilerplate(
            make_documents_df(spark, (page[:3] for page in PAGES), SCHEMA),
            F.col("source"),
            0.5,
            3,
        )
        assert rows_of(stripped_df) == Counter((page[0], *page[2:]) for page in PAGES)


def test_drop_boilerplate_preserves_columns_and_drops_only_emptied_pages(spark):
    docs_df = make_documents_df(spark, (page[:3] for page in PAGES), SCHEMA)
    filtered_df = drop_boilerplate(docs_df, F.col("source"), 0.5, 3)
    assert filtered_df.columns == docs_df.columns
    expected = Counter(
        (page[0], page[3], "extra") for page in PAGES if page is not PAGES[2]
    )
    assert rows_of(filtered_df, "doc_id", "text", "n_removed") == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_are_unchanged(spark, rows):
    assert rows_of(
        strip_boilerplate(make_documents_df(spark, rows), F.col("host")),
        "doc_id",
        "text",
    ) == Counter(rows)
