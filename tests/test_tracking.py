"""Compare record tracking with a reference model that applies one extract at a time."""

import random

import pytest

from strongroom import Presence, RecordTracking
from tests.support import to_multiset, day, create_df, load_batches

DDL = "k string, is_full int, dss_load_datetime timestamp_ntz"


@pytest.fixture(scope="module")
def extracts():
    rng = random.Random(2)
    return [
        (key, rng.choice([1, 0, None]) if load_day % 3 == 0 else 0, day(load_day))
        for load_day in range(1, 30)
        for key in rng.choices("aaabcdefg", k=4)
    ]


@pytest.fixture(scope="module")
def turns(extracts):
    active_keys, transitions = set(), []
    for time in sorted({time for _, _, time in extracts}):
        keys = {key for key, _, load_time in extracts if load_time == time}
        is_full = any(flag == 1 for _, flag, load_time in extracts if load_time == time)
        deleted_keys = active_keys - keys if is_full else set()
        transitions += [(key, time, 1, int(is_full)) for key in keys - active_keys] + [
            (key, time, 0, 1) for key in deleted_keys
        ]
        active_keys = (active_keys | keys) - deleted_keys
    return transitions


def generate_cumulative_batches(spark, extracts):
    return (
        create_df(spark, DDL, [row for row in extracts if row[2] <= day(end_day)])
        for end_day in (10, 11, 30)
    )


def test_record_tracking_matches_reference_model(either, extracts, turns):
    assert to_multiset(
        load_batches(
            RecordTracking(key=["k"]), *generate_cumulative_batches(either, extracts)
        )
    ) == to_multiset(turns)


def test_presence_matches_reference_model(spark, extracts, turns):
    expected = []
    for key, (time, is_active) in {
        key: (time, is_active) for key, time, is_active, _ in turns
    }.items():
        last_seen = max(
            load_time for extract_key, _, load_time in extracts if extract_key == key
        )
        expected.append(
            (
                key,
                is_active,
                time,
                last_seen,
                sum(transition[0] == key and not transition[2] for transition in turns),
            )
        )
    assert to_multiset(
        load_batches(Presence(key=["k"]), *generate_cumulative_batches(spark, extracts))
    ) == to_multiset(expected)
