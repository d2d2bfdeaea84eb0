"""Tests for joining additional sources: outer joins, conditions on both sides, range joins and load times."""

import random

import pytest

from strongroom import Between, Join, ModelRun
from strongroom.operators.joins import join_source
from strongroom.plans.model_file import ModelFile
from tests.support import to_multiset, day, create_df, get_operator_tree

DDL = "k string, v int, dss_load_datetime timestamp_ntz"


@pytest.fixture
def sides(spark):
    left_df = create_df(spark, DDL, [("A", 1, day(1)), ("Z", 2, day(2))])
    return left_df, create_df(
        spark, DDL, [("A", 5, day(5)), ("B", 6, day(6)), ("C", 7, day(7))]
    )


@pytest.mark.parametrize(
    ("how", "unmatched"), [("right", []), ("full", [("Z", 2, day(2), None)])]
)
def test_right_only_rows_keep_join_key_and_load_time(sides, how, unmatched):
    joined_df = join_source(*sides, Join("other", ["k"], ["v AS w"], how))
    assert to_multiset(joined_df) == to_multiset(
        [
            ("A", 1, day(1), 5),
            ("B", None, day(6), 6),
            ("C", None, day(7), 7),
            *unmatched,
        ]
    )


def test_join_can_use_latest_load_time_of_both_sides(sides):
    joined_df = join_source(*sides, Join("other", ["k"], ["v"], newest_load_time=True))
    assert to_multiset(joined_df) == to_multiset(
        [("A", 5, day(5)), ("Z", None, day(2))]
    )


def test_self_join_condition_can_reference_both_sides(spark):
    df = create_df(spark, DDL, [("A", 1, day(1)), ("A", 2, day(2))])
    joined_df = join_source(
        df, df, Join("later", ["k"], {"next": "v"}, condition="this.v < later.v")
    )
    assert to_multiset(joined_df, "v", "next") == to_multiset([(1, 2), (2, None)])


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_range_join_finds_all_matches_without_nested_loop(spark, how):
    rng = random.Random(1)
    values = [*range(-5, 110, 2), 51, None]
    intervals = [
        (start, start + rng.randrange(-2, 12))
        for start in rng.choices(range(100), k=20)
    ]
    intervals += [(90, None), (None, 50)]
    join = Join(
        "band",
        columns=["low", "high"],
        how=how,
        between=Between("v", "low", "high", buckets=8),
    )
    joined_df = join_source(
        create_df(spark, "v int", list(zip(values))),
        create_df(spark, "low int, high int", intervals),
        join,
    )

    def is_in_range(v, low, high):
        return None not in (v, low) and low <= v and (high is None or v <= high)

    matches = [
        (v, *interval)
        for v in values
        for interval in intervals
        if is_in_range(v, *interval)
    ]
    unmatched = [
        v
        for v in values
        if not any(is_in_range(v, *interval) for interval in intervals)
    ]
    expected = {
        "inner": matches,
        "left": matches + [(v, None, None) for v in unmatched],
        "left_anti": list(zip(unmatched)),
    }
    assert "NestedLoop" not in get_operator_tree(
        joined_df
    ) and "Cartesian" not in get_operator_tree(joined_df)
    assert to_multiset(joined_df) == to_multiset(expected[how])


def test_range_join_keeps_left_rows_when_right_side_is_empty(sides):
    joined_df = join_source(
        sides[0], sides[1].limit(0), Join("band", between=Between("v", "v", "v"))
    )
    assert to_multiset(joined_df) == to_multiset(sides[0])


@pytest.mark.parametrize(
    "options",
    [{"condition": "v < w"}, {"between": Between("v", "v", "v"), "how": "full"}],
)
def test_join_requiring_cartesian_product_is_rejected(options):
    with pytest.raises(ValueError, match="all pairs"):
        Join("other", **options)


def test_model_file_tables_support_joins(sides, warehouse):
    model_file = ModelFile.parse("""
        [sources]
        own.location = "own"
        other.location = "other"

        [tables.fact]
        kind = "fact"
        sources = ["own"]
        joins = [{ source = "other", columns = ["k AS band"], between = { value = "v + 5", start = "v", end = "v" } }]
        key = ["k"]
        payload = ["band"]
    """)
    ModelRun(model_file.model, warehouse, dict(zip(["own", "other"], sides)).get).load()
    assert to_multiset(warehouse.read("fact"), "k", "band") == to_multiset(
        [("A", "B"), ("Z", "C")]
    )
