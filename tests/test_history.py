"""Tests for SCD Type 2 history: a single pass over all batches must match applying them sequentially."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from strongroom import MAX_TIME, MIN_TIME, History
from strongroom.functions.times import TICK
from strongroom.operators.checks import count_history_violations
from strongroom.operators.history import (
    get_current_versions,
    filter_new_history_rows,
    get_pending_batches,
)
from tests.support import ARRIVAL_DDL, to_multiset, day, create_df, load_batches

DDL = f"k string, v string, {ARRIVAL_DDL}"
HISTORY = History(key=["k"], payload=["v"], tracked=["v"])
VERSION_COLUMNS = (
    "k",
    "v",
    "dss_start_datetime",
    "dss_end_datetime",
    "dss_current_flag",
    "dss_version",
)


def build_reference_history(rows):
    history, current_by_key = [], {}
    for batch_time in sorted({load_time for _, _, load_time, _ in rows}):
        batch = {
            key: value
            for key, value, load_time, _ in sorted(rows, key=lambda row: row[3])
            if load_time == batch_time
        }
        for key, value in batch.items():
            previous = current_by_key.get(key)
            if previous and previous[1] == value:
                continue
            if previous:
                previous[3:5] = batch_time - TICK, "N"
            current_by_key[key] = [
                key,
                value,
                batch_time if previous else MIN_TIME,
                MAX_TIME,
                "Y",
                previous[5] + 1 if previous else 1,
            ]
            history.append(current_by_key[key])
    return history


@pytest.mark.parametrize(
    "cuts", [(0, 99), (0, 10, 25, 99)], ids=["one load", "three loads"]
)
def test_loads_match_applying_batches_sequentially(either, cuts):
    rng = random.Random(5)
    keys = ["hot"] * 5 + list("abcdefgh")
    rows = [
        (
            rng.choice(keys),
            rng.choice(["x", "x", "", None]),
            day(rng.randrange(1, 40)),
            seq,
        )
        for seq in range(200)
    ]
    batches = (
        [row for row in rows + rows[:20] if day(low) < row[2] <= day(high)]
        for low, high in zip(cuts, cuts[1:])
    )
    assert to_multiset(
        load_batches(HISTORY, *(create_df(either, DDL, batch) for batch in batches)),
        *VERSION_COLUMNS,
    ) == to_multiset(build_reference_history(rows))


@pytest.fixture
def rows(spark):
    return create_df(
        spark,
        DDL,
        [
            ("k", value, day(day_of_year), 0)
            for day_of_year, value in enumerate("AABAA", start=1)
        ],
    )


def test_load_writes_only_closed_and_inserted_versions(spark, rows):
    stored_df = load_batches(
        HISTORY, rows.union(create_df(spark, DDL, [("absent", "A", day(1), 0)]))
    )
    changes = HISTORY.changes(
        stored_df,
        create_df(spark, DDL, [("k", "C", day(8), 0), ("k", "D", day(9), 0)]),
        day(102),
    )
    assert to_multiset(
        changes.rows,
        "dss_version",
        "dss_action",
        "dss_create_datetime",
        "dss_update_datetime",
    ) == to_multiset(
        [
            (3, "close", day(101), day(102)),
            (4, "insert", day(102), day(102)),
            (5, "insert", day(102), day(102)),
        ]
    )
    counts = changes.rows.agg(*changes.counts()).first()
    assert (counts.inserted, counts.closed) == (2, 2)


def test_replayed_rows_and_rows_before_watermark_are_ignored(spark, rows):
    replay_df = rows.union(create_df(spark, DDL, [("too late", "A", day(3), 0)]))
    assert HISTORY.changes(load_batches(HISTORY, rows), replay_df).rows.count() == 0


def test_batch_at_watermark_is_reprocessed(spark, rows):
    history_df = load_batches(
        HISTORY, rows, create_df(spark, DDL, [("straggler", "A", day(4), 1)])
    )
    assert to_multiset(
        get_current_versions(history_df), "k", "dss_version"
    ) == to_multiset([("k", 3), ("straggler", 1)])
    assert to_multiset(get_pending_batches(rows, day(4))) == to_multiset(
        [(1, day(4), 1), (2, day(5), 1)]
    )


def test_null_and_empty_string_are_equal_by_default(spark):
    df = create_df(spark, DDL, [("k", None, day(1), 0), ("k", "", day(2), 0)])
    assert replace(HISTORY, tracked=None).view(df).count() == 1


def test_reverting_to_earlier_value_counts_as_change(spark, rows):
    incoming_df = create_df(
        spark,
        "k string, v string",
        [("k", "A"), ("k", "B"), ("k", None), ("other", "A")],
    )
    new_rows_df = filter_new_history_rows(
        incoming_df, load_batches(HISTORY, rows), ["k"], ["v"]
    )
    assert to_multiset(new_rows_df) == to_multiset(
        [("k", "B"), ("k", None), ("other", "A")]
    )


def test_detects_violations_in_corrupt_history(rows):
    history_df = load_batches(replace(HISTORY, tracked=None), rows)
    corrupt_df = history_df.where("dss_version != 2").withColumn(
        "dss_current_flag", F.lit("Y")
    )
    assert to_multiset(
        count_history_violations(history_df, ["k"]), "fault_count"
    ) == to_multiset([(0,)] * 4)
    assert to_multiset(
        count_history_violations(corrupt_df, ["k"]), "version_count", "fault_count"
    ) == to_multiset([(2, 1)] * 4)
