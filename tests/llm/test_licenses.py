"""Tests for license scanning on synthetic texts, and for banded alignment against full Smith-Waterman."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitlake.llm.alignment import GAP, MATCH, MISMATCH, compute_banded_alignment
from pitlake.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from pitlake.llm.licenses import LicenseIndex, scan_licenses
from pitlake.llm.queries import license_scan
from tests.comparing import get_final_plan, rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
    load_sample_texts,
)

MIT = COMMON_LICENSES[0].text.strip()
LICENSE_INDEX = LicenseIndex()


def scan(text: str) -> list[dict]:
    return LICENSE_INDEX.match_batch(pa.array([text])).to_pylist()[0]


@settings(max_examples=200)
@given(template=st.text("abc", max_size=12), text=st.text("abc", max_size=20))
def test_wide_band_score_matches_full_alignment(template, text):
    scores = [[0] * (len(text) + 1) for _ in range(len(template) + 1)]
    for i, a in enumerate(template):
        for j, b in enumerate(text):
            diagonal_score = scores[i][j] + (MATCH if a == b else MISMATCH)
            scores[i + 1][j + 1] = max(
                0, diagonal_score, scores[i][j + 1] + GAP, scores[i + 1][j] + GAP
            )
    assert compute_banded_alignment(
        template, text, -len(template), len(text)
    ).score == max(map(max, scores))


@pytest.mark.parametrize(
    "template", COMMON_LICENSES, ids=lambda template: template.license
)
def test_each_template_matches_only_its_own_license_with_correct_offsets(template):
    prefix = f"Ünï 🏁 {generate_text(50, 1)} -- "
    body = template.text.strip().rstrip("./")
    (match,) = scan(f"{prefix}{body}. {generate_text(50, 2)}")
    assert tuple(match.values()) == (
        template.license,
        template.kind,
        1.0,
        len(prefix),
        len(prefix + body),
    )


def test_scan_ignores_comment_markers_case_and_curly_quotes():
    commented_text = "\n".join(
        f" * {line}" for line in MIT.upper().replace('"', "“").splitlines()
    )
    assert [
        (match["license"], match["coverage"]) for match in scan(commented_text)
    ] == [("MIT", 1.0)]


def test_coverage_decreases_with_substitutions_and_deletions_but_not_insertions():
    words = MIT.split()
    assert (
        scan(" ".join([*words[:70], generate_text(25, 3), *words[70:]]))[0]["coverage"]
        == 1
    )
    assert scan(" ".join(words[:70] + words[100:]))[0]["coverage"] == pytest.approx(
        1 - 30 / len(words), abs=0.01
    )
    assert scan(replace_random_words(MIT, 16, 4))[0]["coverage"] == pytest.approx(
        0.9, abs=0.02
    )
    assert scan(" ".join(words[:40])) == []


def test_short_notice_requires_full_match():
    assert scan("Released under the Zlib License. Some rights reserved.") == []


def test_reports_every_occurrence_in_long_text():
    text = f"All rights reserved. All rights reserved.\n{MIT}\n{MIT} {generate_text(300_000, 5)} Licensed under CC BY 4.0"
    reserved_id = "LicenseRef-All-Rights-Reserved"
    assert [match["license"] for match in scan(text)] == [
        reserved_id,
        reserved_id,
        "MIT",
        "MIT",
        "CC-BY-4.0",
    ]


def test_matches_do_not_span_rows():
    assert LICENSE_INDEX.match_batch(
        pa.array(["all rights", None, "reserved"])
    ).to_pylist() == [[], [], []]


def test_rejects_template_below_minimum_length():
    with pytest.raises(ValueError, match="at least 3 words"):
        LicenseIndex([LicenseTemplate("X", "notice", "two words")])


def test_edge_case_rows_have_no_matches(spark):
    scanned_df = scan_licenses(make_documents_df(spark, EDGE_CASE_ROWS)).selectExpr(
        "doc_id", "size(matches)"
    )
    assert rows_of(scanned_df) == Counter((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS)
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_report_matches_substring_search_without_shuffle(spark, sample_dir):
    texts = load_sample_texts(spark, sample_dir).items()
    report_df = license_scan(spark, sample_dir)
    expected = Counter(
        (doc_id, *match)
        for doc_id, text in texts
        for match in [
            (template.license, text.index(template.text))
            for template in COMMON_LICENSES
            if template.text in text
        ]
        or [(None, None)]
    )
    assert rows_of(report_df, "doc_id", "license", "start") == expected
    assert "Exchange" not in get_final_plan(report_df)
