"""Tests that latest state and history depend only on the set of changes, regardless of batching, order or replay."""

from collections import Counter
from datetime import date
from functools import partial
from itertools import groupby
from operator import call

from hypothesis import given
from hypothesis import strategies as st

from pitlake.operators.change_capture import (
    ChangeOrdering,
    get_valid_changes,
    build_scd2_history,
    get_current_versions,
    get_latest_state,
    get_rejected_changes,
    get_versions_as_of,
)
from pitlake.session import map_concurrently
from pitlake.sources.tables import TableSpec
from pitlake.sources.zones import Lakehouse
from pitlake.streaming.flows import merge_history, merge_latest
from tests.comparing import rows_of

COLUMNS = "id string, day date, load int, colour string"
CHANGE_ORDER = ChangeOrdering(("id",), "day", ("load",))
LATEST_SPEC = TableSpec("latest", "Made-up states", COLUMNS, period_of="day")
HISTORY_SPEC = TableSpec(
    "history",
    "Made-up versions",
    f"{COLUMNS}, __start_at date, __end_at date",
    period_of="day",
)

DAYS = [
    date(2023, 12, 30),
    date(2023, 12, 31),
    *(date(2024, 1, day) for day in range(1, 4)),
]
CHANGE_STRATEGY = st.tuples(
    st.sampled_from(["a", "A", "b", None]),
    st.sampled_from([*DAYS, None]),
    st.integers(1, 2),
    st.sampled_from(["red", "blue", None]),
)


def compute_expected_states(changes: list[tuple]) -> list[tuple]:
    """Return the latest valid change per (id, day), sorted by id and day. Ties on load are broken by colour."""
    valid_changes = [change for change in changes if None not in change[:2]]
    return list(
        {
            change[:2]: change
            for change in sorted(valid_changes, key=lambda c: (*c[:3], c[3] or ""))
        }.values()
    )


def with_validity_intervals(states: list[tuple]) -> Counter:
    next_states = [*states[1:], (None, None)]
    return Counter(
        (*state, state[1], next_state[1] if next_state[0] == state[0] else None)
        for state, next_state in zip(states, next_states)
    )


@given(
    st.lists(st.lists(CHANGE_STRATEGY, min_size=4, max_size=12), min_size=2, max_size=2)
)
def test_merges_are_idempotent_and_independent_of_batching(spark, batches):
    zone = Lakehouse.temporary(spark).curated
    for batch in [*batches, batches[0]]:
        changes_df = spark.createDataFrame(batch, COLUMNS).coalesce(1).cache()
        merge_by_spec = {LATEST_SPEC: merge_latest, HISTORY_SPEC: merge_history}
        map_concurrently(
            spark,
            call,
            [
                partial(merge_by_spec[spec], zone.table(spec), changes_df, CHANGE_ORDER)
                for spec in merge_by_spec
            ],
        )

    expected_states = compute_expected_states(sum(batches, []))
    assert rows_of(zone.read(HISTORY_SPEC)) == with_validity_intervals(expected_states)
    assert rows_of(zone.read(LATEST_SPEC)) == Counter(
        {state[0]: state for state in expected_states}.values()
    )
    assert rows_of(
        get_current_versions(zone.read(HISTORY_SPEC)), *LATEST_SPEC.schema.names
    ) == rows_of(zone.read(LATEST_SPEC))


@given(st.lists(CHANGE_STRATEGY, min_size=20, max_size=40))
def test_scd2_history_keeps_first_of_consecutive_unchanged_rows(spark, changes):
    expected_versions = [
        next(group)
        for _, group in groupby(
            compute_expected_states(changes), lambda state: (state[0], state[3])
        )
    ]
    assert rows_of(
        build_scd2_history(
            spark.createDataFrame(changes, COLUMNS), CHANGE_ORDER, ["colour"]
        )
    ) == with_validity_intervals(expected_versions)


def test_each_change_is_valid_or_has_one_rejection_reason(spark):
    rows = [
        (None, None, 1, "a"),
        (None, DAYS[0], 1, "b"),
        ("", None, 1, "c"),
        ("", DAYS[0], None, "d"),
    ]
    changes_df = spark.createDataFrame(rows, COLUMNS)
    reasons = dict(
        get_rejected_changes(changes_df, CHANGE_ORDER)
        .select("colour", "reason")
        .collect()
    )
    assert reasons == {"a": "null_key", "b": "null_key", "c": "null_sequence"}
    assert rows_of(get_valid_changes(changes_df, CHANGE_ORDER), "colour") == {("d",): 1}


def test_unselected_column_still_breaks_ties(spark):
    rows = [("a", DAYS[0], 1, "red", 1), ("a", DAYS[0], 1, "blue", 2)]
    changes_df = spark.createDataFrame(rows, f"{COLUMNS}, size int")
    assert rows_of(get_latest_state(changes_df, CHANGE_ORDER, keep=["size"])) == {
        ("a", 1): 1
    }


def test_validity_interval_is_start_inclusive_and_end_exclusive(spark):
    versions = [("a", "red", DAYS[1], DAYS[2]), ("a", "blue", DAYS[3], None)]
    history_df = spark.createDataFrame(
        versions, "id string, colour string, __start_at date, __end_at date"
    )
    lookups_df = spark.createDataFrame(
        [(key, day) for key in "aab" for day in [*DAYS, None]], "id string, day date"
    )
    matched_df = get_versions_as_of(lookups_df, history_df, ["id"], "day")
    assert rows_of(matched_df, "day", "colour") == {
        (DAYS[1], "red"): 1,
        (DAYS[3], "blue"): 1,
        (DAYS[4], "blue"): 1,
    }
