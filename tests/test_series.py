"""Tests for window scans and deduplication: parity with plain Python, and distribution of hot keys across tasks."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from strongroom.operators.picking import keep_first_per_key, keep_latest
from strongroom.operators.series import (
    Series,
    lead_scan,
    row_number_scan,
    lag_scan,
    running_max,
    running_sum,
)
from strongroom.operators.sizing import SLICE_ROWS_SETTING
from tests.support import to_multiset, create_df, get_operator_tree, get_physical_plan

DDL = "k string, t int, v int"


@pytest.fixture(scope="module")
def events():
    """Generate skewed events with two hot keys, one of them null. Times are unique; values repeat and can be null."""
    rng = random.Random(7)
    keys = ["hot"] * 8 + [None] * 5 + [f"cold{i}" for i in range(11)]
    return [
        (rng.choice(keys), time, rng.choice([1, 1, 2, -5, None]))
        for time in rng.sample(range(900), 400)
    ]


def sort_and_group_by_key(events):
    sorted_events = sorted(events, key=lambda event: (event[0] or "", event[1]))
    return [
        list(group) for _, group in groupby(sorted_events, key=lambda event: event[0])
    ]


def test_scans_match_python_reference(either, events):
    series = Series.of(create_df(either, DDL, events), ["k"], ["t"]).annotate(
        before=lag_scan("t"),
        after=lead_scan("t"),
        number=row_number_scan(),
        total=running_sum(F.col("v")),
        top=running_max(F.col("v")),
        earlier_top=running_max(F.col("v"), include_current=False),
    )
    expected = []
    for rows in sort_and_group_by_key(events):
        times = [None, *(time for _, time, _ in rows), None]
        for index, row in enumerate(rows):
            preceding_values, running_values = (
                [v for _, _, v in rows[:end] if v is not None]
                for end in (index, index + 1)
            )
            max_values = max(running_values, default=None), max(
                preceding_values, default=None
            )
            expected.append(
                (
                    *row,
                    times[index],
                    times[index + 2],
                    index + 1,
                    sum(running_values),
                    *max_values,
                )
            )
    columns = [
        "k",
        "t",
        "v",
        "before.t",
        "after.t",
        "number",
        "total",
        "top",
        "earlier_top",
    ]
    assert to_multiset(series.rows, *columns) == to_multiset(expected)


def test_chained_operations_handle_slices_emptied_by_filter(either, events):
    series = (
        Series.of(create_df(either, DDL, events), ["k"], ["t"])
        .where(~F.col("t").between(200, 600))
        .changes("v")
    )
    expected = []
    for rows in sort_and_group_by_key(
        [event for event in events if not 200 <= event[1] <= 600]
    ):
        changed_rows = [
            next(group) for _, group in groupby(rows, key=lambda event: event[2])
        ]
        expected += [
            (*row, row_number) for row_number, row in enumerate(changed_rows, start=1)
        ]
    numbered_df = series.annotate(number=row_number_scan()).rows
    assert numbered_df.columns == ["k", "t", "v", "number"]
    assert to_multiset(numbered_df) == to_multiset(expected)


def test_series_can_be_reordered(either, events):
    df = create_df(either, DDL, events).withColumn("backwards", -F.col("t"))
    series = (
        Series.of(df, ["k"], ["t"])
        .annotate(up=row_number_scan())
        .along(["backwards"])
        .annotate(down=row_number_scan())
    )
    key_counts = Counter(key for key, _, _ in events)
    assert to_multiset(series.rows, "k", "up + down - 1") == to_multiset(
        [(key, key_counts[key]) for key, _, _ in events]
    )


def test_series_without_key_is_ordered_globally(either, events):
    numbered_df = (
        Series.of(create_df(either, DDL, events), [], ["t"])
        .annotate(number=row_number_scan())
        .rows
    )
    assert to_multiset(numbered_df, "number", "t") == to_multiset(
        list(enumerate(sorted(time for _, time, _ in events), start=1))
    )


def test_ties_are_broken_by_specified_columns(either):
    df = create_df(either, DDL, [("a", 1, 5), ("a", 1, 3), ("a", 1, 3), ("a", 2, None)])
    assert to_multiset(Series.of(df, ["k"], ["t"], first_by=["v"]).rows) == to_multiset(
        [("a", 1, 3), ("a", 2, None)]
    )
    assert to_multiset(Series.of(df, ["k"], ["t"], last_by=["v"]).rows) == to_multiset(
        [("a", 1, 5), ("a", 2, None)]
    )


def test_deduplication_is_independent_of_partitioning(spark):
    df = create_df(
        spark,
        DDL,
        [("a", 1, 2), ("a", 1, 1), ("a", 3, None), ("a", 3, 9), (None, 0, 0)],
    ).repartition(4)
    assert to_multiset(keep_first_per_key(df, ["k"], ["t"])) == to_multiset(
        [("a", 1, 1), (None, 0, 0)]
    )
    assert to_multiset(keep_latest(df, ["k"], ["t"])) == to_multiset(
        [("a", 3, 9), (None, 0, 0)]
    )


def test_chained_operations_use_one_shuffle_and_sort_without_hot_keys(spark, events):
    series = (
        Series.of(create_df(spark, DDL, events), ["k"], ["t"], first_by=())
        .changes("v")
        .annotate(number=row_number_scan())
    )
    plan = get_operator_tree(series.rows)
    assert (plan.count("Exchange"), plan.count("Sort (")) == (1, 1)


@pytest.fixture
def large(slicing):
    slicing.conf.set(SLICE_ROWS_SETTING, "500")
    slicing.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return slicing


def test_hot_key_is_distributed_across_partitions(large):
    df = large.range(60_000).selectExpr("if(id < 30000, 0, id) AS k", "id AS t")
    numbered_df = Series.of(df, ["k"], ["t"]).annotate(number=row_number_scan()).rows
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("number"))
        .collect()
    )
    assert max(count for _, count, _ in partition_stats) < 60_000 / 4
    assert (
        sum(total for _, _, total in partition_stats) == 30_000 + 30_000 * 30_001 // 2
    )


def test_plan_size_is_bounded_with_thousands_of_slices(slicing):
    slicing.conf.set("spark.sql.shuffle.partitions", "1000")
    numbered_df = (
        Series.of(slicing.range(20_000, numPartitions=2), [], ["id"])
        .annotate(number=row_number_scan())
        .rows
    )
    assert len(get_physical_plan(numbered_df)) < 20_000
    assert (
        numbered_df.agg(F.count_if(F.col("number") == F.col("id") + 1)).first()[0]
        == 20_000
    )


def test_identical_rows_are_deduplicated_before_shuffle(large):
    df = large.range(60_000).selectExpr(
        "if(id < 20000, 0, id) AS k", "0 AS t", "'same' AS v"
    )
    deduplicated_df = Series.of(df, ["k"], ["t"], first_by=()).rows
    plan = get_operator_tree(deduplicated_df)
    assert plan.rindex("Aggregate") > plan.rindex("Exchange")
    assert deduplicated_df.count() == 40_001
