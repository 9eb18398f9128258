"""Tests for the Hamming join and near-duplicate grouping against a brute-force pairwise comparison."""

from collections import Counter
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pytest

from pitlake.llm.hamming import MultiIndex
from pitlake.llm.linking import OversizedGroups, find_linked_components
from pitlake.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    compute_minhash,
)
from pitlake.scratch import materialize
from pitlake.session import session_settings
from tests.comparing import rows_of
from tests.llm.corpora import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_words,
    generate_text,
)

EDGE = generate_words(104, "edge")
CHAIN = generate_words(200, "chain")
LONG = generate_text(60_000, "long")
CROWD = generate_text(150, "crowd")
DOCS = [
    *EDGE_CASE_ROWS,
    # Docs 1 and 2 share 80 of 100 shingles, a Jaccard similarity of exactly 0.8. Docs 3 and 4 have 0.79.
    (1, " ".join(EDGE)),
    (2, "\n".join(EDGE[:84]).upper()),
    (3, " ".join(reversed(EDGE))),
    (4, " ".join(reversed(EDGE[:83]))),
    (5, LONG),
    (6, replace_random_words(LONG, 500, 6)),
    (7, "ONE"),
    (8, "École"),
    (9, "école"),
    (None, " ".join(EDGE)),
    *((50 - step, " ".join(CHAIN[8 * step : 8 * step + 100])) for step in range(10)),
    *((100 + i, replace_random_words(CROWD, i % 6, i)) for i in range(70)),
]


def find_connected_components(
    num_nodes: int, is_linked: Callable[[int, int], bool]
) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for a, b in combinations(range(num_nodes), 2):
        if components[a] is not components[b] and is_linked(a, b):
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def compare_all_pairs(rows: list[tuple]) -> tuple[list[set], list[set[int]]]:
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    return shingle_sets, find_connected_components(
        len(rows),
        lambda a, b: 0
        < 80 * len(shingle_sets[a] | shingle_sets[b])
        <= 100 * len(shingle_sets[a] & shingle_sets[b]),
    )


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(chunks=5, chunk_symbols=7, chunk_errors=2)]
)
def test_hamming_join_finds_exactly_the_pairs_within_radius(spark, index):
    rng, signatures = np.random.default_rng(0), []
    for distance in [index.radius, index.radius + 1] * 40:
        # Spread the mismatches evenly across the chunks, which is the worst case.
        chunks = rng.permuted(
            rng.permutation(np.arange(index.symbols).reshape(index.chunks, -1)), axis=1
        )
        signatures.append(rng.integers(256, size=index.symbols, dtype=np.uint8))
        signatures.append(signatures[-1].copy())
        signatures[-1][chunks.T.reshape(-1)[:distance]] ^= 0x81
    rows = [(node, signature.tobytes()) for node, signature in enumerate(signatures)]
    actual_df = index.neighbourhoods(
        materialize(spark.createDataFrame(rows, "node bigint, signature binary"))
    )
    groups = find_connected_components(
        len(rows), lambda a, b: (signatures[a] != signatures[b]).sum() <= index.radius
    )
    assert dict(actual_df.collect()) == {
        node: min(group) for node, group in enumerate(groups) if len(group) > 1
    }
    assert sum(len(group) > 1 for group in groups) == 80


def test_components_span_long_chains_and_tiles_of_oversized_groups(spark):
    def make_consecutive_matcher(positions):
        return (
            lambda member, candidates: np.abs(
                np.take(positions, candidates) - positions[member]
            )
            == 1
        )

    # Node IDs are shuffled relative to chain position. Three long chains use pairs; one uses an oversized group.
    nodes = np.random.default_rng(0).permutation(400).tolist()
    pairs = [
        (position, nodes[position + offset])
        for position in range(300)
        if position % 100 != 99
        for offset in (0, 1)
    ]
    oversized_df = materialize(
        spark.createDataFrame(
            [(node, 1, -1) for node in nodes[299:]], ["node", "weight", "home"]
        )
    )
    oversized_groups = OversizedGroups(
        oversized_df, lambda df: df.selectExpr("*", "home AS group")
    )
    payloads_df = materialize(
        spark.createDataFrame(zip(nodes, range(400)), ["node", "payload"])
    )
    components_df = find_linked_components(
        spark.createDataFrame(pairs, ["group", "node"]),
        oversized_groups,
        payloads_df,
        make_consecutive_matcher,
        10,
    )
    assert rows_of(components_df) == {
        (node, min(component)): 1
        for component in np.split(nodes, [100, 200])
        for node in component
    }


def test_skips_small_groups_already_connected_by_oversized_group(spark):
    def make_matcher_failing_on_pairs(payloads):
        assert len(payloads) > 2
        return lambda member, candidates: np.ones(len(candidates), bool)

    oversized_df = materialize(
        spark.range(30).selectExpr("id AS node", "1 AS weight", "-1L AS home")
    )
    oversized_groups = OversizedGroups(
        oversized_df, lambda df: df.selectExpr("*", "home AS group")
    )
    already_connected = [(node // 2, node) for node in range(30)]
    small_groups_df = spark.createDataFrame(
        [*already_connected, (99, 29), (99, 30), (99, 31)], ["group", "node"]
    )
    payloads_df = materialize(spark.range(32).selectExpr("id AS node", "id AS payload"))
    components_df = find_linked_components(
        small_groups_df,
        oversized_groups,
        payloads_df,
        make_matcher_failing_on_pairs,
        10,
    )
    assert rows_of(components_df) == {(node, 0): 1 for node in range(32)}


def test_signature_distances_are_binomial():
    rng = np.random.default_rng(0)
    multipliers = rng.integers(1 << 32, size=192, dtype=np.uint32) | 1
    distances = []
    for shingles in rng.integers(1 << 63, size=(3000, 100), dtype=np.uint64):
        first, second = compute_minhash(shingles[:90], multipliers), compute_minhash(
            shingles[10:], multipliers
        )
        distances.append(sum(a != b for a, b in zip(first, second)))
    assert np.mean(distances) == pytest.approx(192 * 0.2, rel=0.02)
    assert np.var(distances) == pytest.approx(192 * 0.2 * 0.8, rel=0.1)


@pytest.mark.parametrize(
    "settings, sizes",
    [
        ({}, {}),
        (
            NO_BROADCAST_SETTINGS,
            {"index": MultiIndex(block_rows=12), "block_shingles": 1200},
        ),
    ],
)
def test_groups_match_brute_force_regardless_of_tile_size(spark, settings, sizes):
    expected = Counter()
    for (doc_id, _), shingles, group in zip(DOCS, *compare_all_pairs(DOCS)):
        min_doc_id = min({DOCS[member][0] for member in group} - {None}, default=None)
        expected[
            doc_id,
            len(shingles),
            min_doc_id,
            doc_id is not None and doc_id == min_doc_id,
        ] += 1
    with session_settings(spark, settings):
        assert (
            rows_of(group_near_duplicates(make_documents_df(spark, DOCS), **sizes))
            == expected
        )
    assert {(2, 80, 1, False), (4, 79, 4, True), (50, 96, 41, False)} <= expected.keys()


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = make_documents_df(spark, DOCS)
    groups = set(map(frozenset, compare_all_pairs(DOCS)[1]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_rows = (
        min(
            (DOCS[member] for member in group), key=lambda row: (row[0] is None, row[0])
        )
        for group in groups
    )
    assert rows_of(deduplicated_df, "doc_id", "text") == Counter(expected_rows)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []
