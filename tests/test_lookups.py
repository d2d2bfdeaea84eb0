"""Tests for dimension lookups and point-in-time lookups."""

import random

import pytest
from pyspark.sql import functions as F

from strongroom import Lookup, Stage
from strongroom.operators.lookups import (
    Timeline,
    as_of_lookup,
    dimension_lookup,
    lookup,
    range_lookup,
)
from strongroom.operators.pruning import prune_by_keys
from tests.support import to_multiset, day, create_df, get_operator_tree


def test_unmatched_rows_get_zero_key_and_multiple_matches_fan_out(spark):
    facts_df = create_df(spark, "buyer int", [(1,), (2,), (3,), (None,)])
    dimension_df = create_df(
        spark, "id bigint, key bigint", [(1, 0), (2, 20), (2, 21), (None, 99)]
    )
    result_df = dimension_lookup(
        facts_df, dimension_df, {"buyer": "id"}, "key", "buyer_key", zero_key=-7
    )
    assert to_multiset(result_df, "buyer", "buyer_key") == to_multiset(
        [(1, 0), (2, 20), (2, 21), (3, -7), (None, -7)]
    )


def test_skew_join_splits_hot_key_when_lookup_table_is_aggregated(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = session.range(50_000).selectExpr(
        "if(id < 45000, 0, id) AS k", "id AS fact"
    )
    lookup_df = session.range(50_000).groupBy(F.col("id").alias("k")).count()
    joined_df = lookup(facts_df, lookup_df, ["k"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_operator_tree(joined_df)


def test_as_of_lookup_matches_brute_force_search(either):
    rng = random.Random(3)
    keys = ["hot", "hot", "hot", "cold", "other", None]
    entries = [(rng.choice(keys), rng.randrange(5, 30), number) for number in range(80)]
    rows = [
        (rng.choice([*keys, "new"]), rng.choice([*range(35), None])) for _ in range(100)
    ]
    rows += [("hot", 12)] * 60
    timeline_df = create_df(either, "k string, since int, number int", entries)
    result_df = as_of_lookup(
        create_df(either, "key string, at int", rows),
        {"key": "k"},
        "at",
        newest=Timeline(timeline_df, "since", ["since", "number"], []),
        highest=Timeline(timeline_df, "since", ["number"], []),
    )

    def get_expected_row(key, as_of):
        candidates = [
            entry[1:]
            for entry in entries
            if key and as_of is not None and entry[0] == key and entry[1] <= as_of
        ]
        return (
            key,
            as_of,
            max(candidates, default=(None, None))[1],
            max((number for _, number in candidates), default=None),
        )

    assert to_multiset(
        result_df, "key", "at", "newest.number", "highest.number"
    ) == to_multiset([get_expected_row(*row) for row in rows])


def test_range_lookup_has_inclusive_bounds_and_respects_gaps(spark):
    ddl = "k int, version int, dss_start_datetime timestamp_ntz, dss_end_datetime timestamp_ntz"
    versions_df = create_df(
        spark,
        ddl,
        [(1, 1, day(2), day(4)), (1, 2, day(6), day(20)), (1, 3, day(7), day(8))],
    )
    expected = {
        day(1): -1,
        day(2): 1,
        day(4): 1,
        day(5): -1,
        day(9): 2,
        day(21): -1,
        None: -1,
    }
    df = create_df(spark, "k int, at timestamp_ntz", [(1, ts) for ts in expected])
    assert to_multiset(
        range_lookup(df, versions_df, ["k"], "at", "version"), "at", "version"
    ) == to_multiset(list(expected.items()))


def test_pruning_keeps_only_matching_rows_without_shuffling_table(slicing):
    keys_df = slicing.range(0, 200_000, 10).select(F.col("id").cast("int"))
    pruned_df = prune_by_keys(slicing.range(200_000), keys_df, ["id"])
    assert {row.id for row in pruned_df.collect()} == set(range(0, 200_000, 10))
    assert "SortMergeJoin" not in get_operator_tree(pruned_df)


@pytest.mark.parametrize(
    "lookups",
    [
        [Lookup("members", ["id"], "next"), Lookup("members", {"next": "id"}, "sk")],
        [Lookup("members", ["id"], "next", "id"), Lookup("members", ["id"], "sk")],
        [Lookup("members", {"seven": "code"}, "sk")],
    ],
    ids=["on an added column", "on a replaced column", "number against text"],
)
def test_lookup_results_are_independent_of_dimension_size(either, lookups):
    dimension_df = either.range(1000).selectExpr(
        "id", "id + 1 AS next", "lpad(id, 8, '0') AS code", "id + 1000 AS sk"
    )
    facts_df = create_df(either, "id bigint, seven bigint", [(6, 7)])
    assert to_multiset(
        Stage(lookups=lookups).rows(facts_df, tables={"members": dimension_df}), "sk"
    ) == to_multiset([(1007,)])


def test_lookup_can_filter_to_current_members_and_return_attributes(spark):
    versions = [
        (1, 10, "N", "old"),
        (1, 11, "Y", "new"),
        (2, 20, "N", "gone"),
        (3, 30, "Y", None),
    ]
    tables = {
        "history": create_df(
            spark, "id int, sk int, flag string, name string", versions
        )
    }
    stage = Stage(
        lookups=[
            Lookup(
                "history", ["id"], "sk", where="flag = 'Y'", attributes={"name": "?"}
            )
        ]
    )
    assert to_multiset(stage.rows(spark.range(1, 4), tables=tables)) == to_multiset(
        [(1, 11, "new"), (2, -1, "?"), (3, 30, None)]
    )


def test_null_join_keys_do_not_cause_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(8000).selectExpr(
        "id AS fact", "if(id % 8 = 0, id, NULL) AS id"
    )
    result_df = dimension_lookup(facts_df, session.range(8000), ["id"], "id", "sk")
    assert (
        max(to_multiset(result_df, "spark_partition_id()", "sk = -1").values()) < 1200
    )
