"""Tests for the algebraic properties of the multiset fingerprint."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitlake.llm.fingerprints import (
    NUM_LANES,
    compare_texts,
    delete,
    compute_fingerprint,
    add_fingerprints,
    estimate_similarity,
    to_hex,
)
from tests.comparing import get_final_plan, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text


def fingerprint_paragraphs(*paragraphs: str):
    return compute_fingerprint(F.lit("\n".join(paragraphs)))


def values(spark, *columns) -> tuple:
    return tuple(
        spark.range(1)
        .select(*(column.alias(f"c{i}") for i, column in enumerate(columns)))
        .first()
    )


def test_fingerprint_ignores_order_and_blank_lines_but_not_duplicates(spark):
    texts = "abc", "cab", ["", "a\r", "", "b", "c", ""], "aabc", "abC"
    base, shuffled, with_blanks, with_duplicate, changed = values(
        spark, *(fingerprint_paragraphs(*paragraphs) for paragraphs in texts)
    )
    assert base == shuffled == with_blanks
    assert len({tuple(base), tuple(with_duplicate), tuple(changed)}) == 3


def test_incremental_updates_match_recomputed_fingerprint(spark):
    updated, recomputed, empty = values(
        spark,
        delete(
            add_fingerprints(
                fingerprint_paragraphs("a", "b"), fingerprint_paragraphs("c", "a")
            ),
            fingerprint_paragraphs("b"),
        ),
        fingerprint_paragraphs("a", "a", "c"),
        delete(fingerprint_paragraphs("a"), fingerprint_paragraphs("a")),
    )
    assert updated == recomputed
    assert empty == [0] * NUM_LANES


def test_lane_overflow_wraps_and_is_reversible(spark):
    max_lanes = F.array_repeat(F.lit(2**31 - 1).cast("bigint"), NUM_LANES)
    doubled = add_fingerprints(max_lanes, max_lanes)
    wrapped, restored, hex_digest = values(
        spark,
        doubled,
        delete(
            add_fingerprints(max_lanes, fingerprint_paragraphs("a")),
            fingerprint_paragraphs("a"),
        ),
        to_hex(doubled),
    )
    assert (wrapped, restored, hex_digest) == (
        [-2] * NUM_LANES,
        [2**31 - 1] * NUM_LANES,
        "fffffffe" * NUM_LANES,
    )


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    def make_text(pair_id: int, start: int) -> str:
        return "\n".join(
            generate_text(3, (pair_id, paragraph_id))
            for paragraph_id in range(start, start + 20)
        )

    rows = [
        (num_shared / 20, make_text(pair_id, 0), make_text(pair_id, 20 - num_shared))
        for num_shared in (0, 10, 15, 20)
        for pair_id in range(30)
    ]
    pairs_df = spark.createDataFrame(rows, "share double, a string, b string")
    for shared_fraction, mean_similarity in (
        pairs_df.groupBy("share")
        .agg(
            F.avg(
                estimate_similarity(compute_fingerprint("a"), compute_fingerprint("b"))
            )
        )
        .collect()
    ):
        assert mean_similarity == pytest.approx(
            shared_fraction, abs=0 if shared_fraction == 1 else 0.08
        )


def test_fingerprint_includes_last_paragraph_of_long_text(spark):
    long_text = "\n".join(map(str, range(50_000)))
    df = spark.createDataFrame([(long_text, long_text + "\nend")], "a string, b string")
    assert df.select(
        delete(compute_fingerprint("b"), compute_fingerprint("a"))
        == fingerprint_paragraphs("end")
    ).first()[0]


def test_compare_texts_handles_edge_cases_without_python_udf_or_shuffle(spark):
    compared_df = compare_texts(make_documents_df(spark, EDGE_CASE_ROWS), itself="text")
    assert rows_of(compared_df, "doc_id", "row", "near_itself") == Counter(
        (row[0], "extra", 1.0) for row in EDGE_CASE_ROWS
    )
    fingerprint_by_text = dict(rows_of(compared_df, "text", "fingerprint").keys())
    assert fingerprint_by_text[None] == fingerprint_by_text[""] == "0" * 8 * NUM_LANES
    assert len(set(fingerprint_by_text.values())) == len(fingerprint_by_text) - 1
    assert not any(
        operator in get_final_plan(compared_df) for operator in ("Python", "Exchange")
    )
    assert compare_texts(make_documents_df(spark, [])).collect() == []
