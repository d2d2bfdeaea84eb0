"""Tests for satellites: worked examples, and option combinations checked against a row-by-row reference model."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from strongroom import LatestState, Satellite
from strongroom.operators.satellites import flag_consecutive_duplicates
from tests.satellite_model import Row, simulate_load
from tests.support import (
    ARRIVAL_DDL,
    to_multiset,
    day,
    create_df,
    load_batches,
    get_operator_tree,
)

DDL = f"k string, driving string, v string, event timestamp_ntz, {ARRIVAL_DDL}"
BASIC_SATELLITE = Satellite(key=["k"], payload=["v"])


def create_versions_df(spark, **days_by_payload):
    """Create a single-key DataFrame from a mapping of payload values to load days."""
    rows = [
        Row("k", "d", v, day(day_no), day(day_no), 0)
        for v, days in days_by_payload.items()
        for day_no in days
    ]
    return create_df(spark, DDL, rows)


def test_only_changes_are_stored_and_versioned(spark):
    result_df = load_batches(
        replace(BASIC_SATELLITE, versioned=True),
        create_versions_df(spark, A=[1, 2, 4], B=[3]),
    )
    expected = [("A", day(1), 1), ("B", day(3), 2), ("A", day(4), 3)]
    assert to_multiset(
        result_df, "v", "dss_start_datetime", "dss_version"
    ) == to_multiset(expected)


def test_row_dropped_by_tiebreak_does_not_mask_later_change(spark):
    rows = [
        Row("k", "d", v, day(1), day(load_day), seq)
        for v, load_day, seq in [("A", 1, 1), ("B", 1, 2), ("B", 2, 1)]
    ]
    assert to_multiset(
        BASIC_SATELLITE.view(create_df(spark, DDL, rows)), "v", "dss_load_datetime"
    ) == to_multiset([("A", day(1)), ("B", day(2))])


def test_late_arriving_record_is_kept_if_changed_in_event_time_order(spark):
    rows = [
        Row("k", "d", v, day(event_day), day(load_day), 0)
        for v, load_day, event_day in [("A", 1, 1), ("B", 2, 3), ("B", 3, 2)]
    ]
    assert BASIC_SATELLITE.view(create_df(spark, DDL, rows)).count() == 2
    assert (
        replace(BASIC_SATELLITE, event_time="event")
        .view(create_df(spark, DDL, rows))
        .count()
        == 3
    )


@pytest.mark.parametrize("versioned", [False, True])
def test_load_is_idempotent_and_uses_one_shuffle(spark, versioned):
    satellite = replace(BASIC_SATELLITE, versioned=versioned)
    df = create_versions_df(spark, A=[1, 2, 4, 5], B=[3])
    changes_df = satellite.changes(load_batches(satellite, df), df).rows
    assert get_operator_tree(changes_df).count("Exchange") == 1
    assert changes_df.count() == 0


@pytest.mark.parametrize("versioned", [False, True], ids=["unversioned", "versioned"])
@pytest.mark.parametrize(
    "options",
    [
        {},
        {"compare_stored": False},
        {"condense": False},
        {"event_time": "event"},
        {"event_time": "event", "driving_key": ["driving"]},
    ],
    ids=lambda options: "-".join(options) or "default",
)
def test_overlapping_loads_match_reference_model(either, options, versioned):
    satellite = replace(BASIC_SATELLITE, versioned=versioned, **options)
    rng = random.Random(11)

    def generate_batch(days, sequence_numbers):
        rows = []
        for seq in sequence_numbers:
            key = rng.choice(["a1", "a1", "a1", "a2", "b1", f"c{seq % 7}"])
            event_time = day(rng.randrange(1, 25))
            rows.append(
                Row(
                    key,
                    key[0],
                    rng.choice(["x", "x", "y", None]),
                    event_time,
                    day(rng.choice(days)),
                    seq,
                )
            )
        return rows + rows[:9]

    batches = [
        generate_batch(range(1, 25), range(70)),
        generate_batch(range(15, 40), range(70, 140)),
    ]
    stored_rows = []
    for rows in batches:
        stored_rows += simulate_load(satellite, stored_rows, rows)
    result_df = load_batches(
        satellite, *(create_df(either, DDL, rows) for rows in batches)
    )

    expected, version_counts = [], Counter()
    for row in stored_rows:
        version_counts[row.k] += 1
        expected.append(
            (row.k, row.v, row.load, version_counts[row.k] if versioned else None)
        )
    assert to_multiset(
        result_df, "k", "v", "dss_load_datetime", "dss_version" if versioned else "NULL"
    ) == to_multiset(expected)


def test_compaction_flags_duplicates_loaded_without_compare_stored(spark):
    stored_df = load_batches(
        replace(BASIC_SATELLITE, compare_stored=False),
        create_versions_df(spark, A=[1]),
        create_versions_df(spark, A=[2], B=[3]),
    )
    actual = to_multiset(
        flag_consecutive_duplicates(stored_df, ["k"]),
        "dss_load_datetime",
        "is_repeat",
        "dss_version",
    )
    assert actual == to_multiset(
        [(day(1), False, 1), (day(2), True, None), (day(3), False, 2)]
    )


def test_latest_state_applies_corrections_and_ignores_stale_events(spark):
    state = LatestState(key=["k"], payload=["v"], order=["event", "dss_load_datetime"])
    records = [("first", 5, 5), ("corrected", 5, 6), ("old", 4, 7)]
    batches = (
        create_df(spark, DDL, [Row("k", "d", v, day(event_day), day(load_day), 0)])
        for v, event_day, load_day in records
    )
    assert to_multiset(load_batches(state, *batches), "v") == to_multiset(
        [("corrected",)]
    )


def test_driving_key_requires_event_time():
    with pytest.raises(ValueError, match="needs an event time"):
        replace(BASIC_SATELLITE, driving_key=["driving"])
