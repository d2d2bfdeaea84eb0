"""Tests for loading a small delta into a large table: pruning the table must not change the result."""

import random

import pytest

from strongroom import (
    AccumulatingFact,
    Dimension,
    Fact,
    History,
    Hub,
    LatestState,
    Lookup,
    Presence,
    RecordTracking,
    Run,
    Satellite,
    Stage,
    Warehouse,
)
from strongroom.operators.sizing import SMALL_INPUT_SETTING
from strongroom.sources.scratch import materialize
from tests.support import (
    ARRIVAL_DDL,
    to_multiset,
    day,
    create_df,
    load_batches,
    get_physical_plan,
    count_shuffled_rows,
)

DDL = f"hk string, k int, v string, is_full int, event timestamp_ntz, {ARRIVAL_DDL}"

PATTERNS = {
    "hub": Hub(hash_key="hk", business_key=["k"]),
    "satellite": Satellite(key=["k"], payload=["v"], versioned=True),
    "event satellite": Satellite(key=["k"], payload=["v"], event_time="event"),
    "latest state": LatestState(key=["k"], payload=["v"], order=["event"]),
    "history": History(key=["k"], payload=["v"]),
    "dimension": Dimension(surrogate_key="sk", business_key=["k"], attributes=["v"]),
    "fact": Fact(key=["k"], payload=["v"], tracked=["v"]),
    "accumulating fact": AccumulatingFact(
        key=["k"], status="v", milestones={"x_at": "x"}
    ),
    "record tracking": RecordTracking(key=["k"]),
    "presence": Presence(key=["k"]),
}


def generate_rows(count, keys, days):
    rng = random.Random(count)
    return [
        (
            f"h{key}",
            key,
            rng.choice("xy"),
            0,
            day(rng.randrange(1, 20)),
            day(rng.choice(days)),
            count + seq,
        )
        for seq, key in enumerate(rng.choices(keys, k=count))
    ]


BACKLOG = generate_rows(3000, range(1000), range(1, 10))
DELTA = generate_rows(60, range(980, 1010), range(8, 13))


@pytest.fixture
def pruned(spark):
    """Return a session whose small-input threshold is low enough that the backlog counts as large."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "20000")
    return session


@pytest.mark.parametrize("name", PATTERNS)
def test_pruned_load_matches_unpruned_load(spark, pruned, name):
    def compute_changes(session):
        stored_df = load_batches(PATTERNS[name], create_df(session, DDL, BACKLOG))
        return (
            PATTERNS[name]
            .changes(stored_df, create_df(session, DDL, DELTA), day(102))
            .rows
        )

    expected = to_multiset(compute_changes(spark))
    actual_df = compute_changes(pruned)
    assert "LeftSemi" in get_physical_plan(actual_df)
    assert expected and to_multiset(actual_df) == expected


@pytest.mark.parametrize(
    "options", [{}, {"versioned": True}, {"event_time": "event"}], ids=str
)
def test_satellite_shuffle_size_is_independent_of_history_length(pruned, options):
    satellite = Satellite(key=["k"], payload=["v"], **options)
    pruned.conf.set(SMALL_INPUT_SETTING, "0")

    def create_events_df(start_day, end_day):
        time_expr = "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(id DIV 20)"
        columns = [
            "id % 20 AS k",
            "id AS v",
            f"{time_expr} AS event",
            f"{time_expr} AS dss_load_datetime",
        ]
        return pruned.range(20 * start_day, 20 * end_day, numPartitions=1).selectExpr(
            *columns
        )

    def measure_shuffle(num_versions):
        stored_df = materialize(
            satellite.view(create_events_df(1000 - num_versions, 1000)).coalesce(1)
        )
        return count_shuffled_rows(
            satellite.changes(stored_df, create_events_df(1000, 1002)).rows
        )

    assert measure_shuffle(1000) == measure_shuffle(10)


@pytest.mark.parametrize("name", ["hub", "satellite", "history", "dimension", "fact"])
def test_bucketed_table_has_same_rows_and_is_not_shuffled(pruned, tmp_path, name):
    pruned.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pattern = PATTERNS[name]
    warehouse = Warehouse(pruned, str(tmp_path / "it's here"), buckets=8)
    batches = [create_df(pruned, DDL, rows) for rows in (BACKLOG, DELTA[:30])]
    for batch_no, staged_df in enumerate(batches, start=1):
        warehouse.load("t", pattern, staged_df, Run(batch_no, day(100 + batch_no)))
    stored_df = Warehouse(pruned, warehouse.folder.path).read("t")
    assert to_multiset(stored_df) == to_multiset(load_batches(pattern, *batches))
    assert (
        count_shuffled_rows(
            pattern.changes(
                stored_df, create_df(pruned, DDL, DELTA[30:]), day(103)
            ).rows
        )
        < 250
    )


def test_pruned_lookup_resolves_surrogate_keys(pruned):
    members_df = pruned.range(10_000).selectExpr(
        "CAST(id AS int) AS id", "id + 1 AS sk"
    )
    facts_df = create_df(pruned, "buyer bigint", [(5,), (9999,), (2**40,), (None,)])
    keyed_df = Stage(lookups=[Lookup("members", {"buyer": "id"}, "sk")]).rows(
        facts_df, tables={"members": members_df}
    )
    assert to_multiset(keyed_df) == to_multiset(
        [(5, 6), (9999, 10_000), (2**40, -1), (None, -1)]
    )
