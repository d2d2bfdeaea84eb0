"""Tests that data quality checks detect injected errors and estimates stay within error bounds on large inputs."""

import pytest
from pyspark.sql import functions as F

from strongroom.functions.hashing import change_hash
from strongroom.operators import checks, profiling
from tests.support import ARRIVAL_DDL, to_multiset, day, create_df


@pytest.mark.parametrize("as_hex", [False, True])
def test_detects_change_hash_mismatches_and_reports_omitted_column(spark, as_hex):
    cases = ("right", "partial", "stale", "absent")
    df = create_df(
        spark, "k string, a string, b string", [(case, "x", "y") for case in cases]
    )
    hashed_columns = {"right": ["a", "b"], "partial": ["a"], "stale": ["k"]}
    stored_hash = F.coalesce(
        *(
            F.when(F.col("k") == case, change_hash(df, columns, as_hex))
            for case, columns in hashed_columns.items()
        )
    )
    mismatches_df = checks.find_change_hash_mismatches(
        df.withColumn("dss_change_hash", stored_hash), ["k"], ["a", "b"]
    )
    assert to_multiset(mismatches_df, "k", "left_out") == to_multiset(
        [("partial", "b"), ("stale", None), ("absent", None)]
    )


def test_detects_duplicate_null_keys_without_false_positives(spark):
    keys = [(None, None), (None, None), (None, "x"), ("x", None)]
    df = create_df(
        spark,
        f"a string, b string, v int, {ARRIVAL_DDL}",
        [(*key, None, day(1), 1) for key in keys],
    )
    assert to_multiset(
        checks.find_duplicate_keys(df, ["a", "b"], ["v"])
    ) == to_multiset([(None, None, 2, 1, 1, 1, True)])


def test_classifies_hash_key_collisions_by_cause(spark):
    keys = [
        ("A|", "B"),
        ("A", "|B"),
        ("x", "y"),
        ("X ", "y"),
        ("z", None),
        ("z", ""),
        ("alone", "y"),
        ("alone", "y"),
    ]
    collisions_df = checks.find_hash_key_collisions(
        [create_df(spark, "a string, b string", keys)], ["a", "b"], "hk"
    )
    assert to_multiset(collisions_df, "finding", "key_count") == to_multiset(
        [("collision", 2), ("spelling", 1), ("missing_key", 1)]
    )


def test_satellite_coverage_counts_missing_rows(spark):
    ddl = "k string, dss_load_datetime timestamp_ntz, dss_change_hash string"
    staged_df = create_df(
        spark, ddl, [("a", day(2), "x"), ("a", day(2), "y"), ("b", day(2), "x")]
    )
    satellite_df = create_df(spark, ddl, [("a", day(1), "x"), ("b", day(3), "x")])
    assert to_multiset(
        checks.satellite_coverage(staged_df, satellite_df, ["k"])
    ) == to_multiset([(day(2), 1, 1, 1)])


def test_hot_key_estimates_stay_within_bounds_when_keys_outnumber_counters(spark):
    key_expr = "CASE WHEN n < 100 THEN -1 WHEN n < 103 THEN -2 WHEN n = 103 THEN -3 ELSE id END AS k"
    df = (
        spark.range(300_000, numPartitions=12)
        .selectExpr("id", "id % 300 AS n")
        .selectExpr(key_expr)
    )
    estimates = {
        row.business_key: row.estimated_rows
        for row in profiling.find_hot_keys(df, ["k"], share=0.01).collect()
    }
    assert estimates == pytest.approx({"-1": 100_000, "-2": 3_000}, abs=750)
    assert profiling.find_hot_keys(df.where("k < -9"), ["k"]).collect() == []


def test_key_count_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    load_time_expr = "timestampadd(DAY, id DIV 50000, timestamp_ntz'2024-01-01') AS dss_load_datetime"
    df = spark.range(150_000).selectExpr("id % 120000 AS k", load_time_expr)
    counts = [
        profiling.estimate_key_counts(input_df, {"hub": ["k"]})
        .orderBy("load_date")
        .select("day_keys", "total_keys")
        .collect()
        for input_df in (df.coalesce(1), df.union(df).repartition(5))
    ]
    assert counts[0] == counts[1]
    assert [row.day_keys for row in counts[0]] == pytest.approx([50_000] * 3, rel=0.05)
    assert [row.total_keys for row in counts[0]] == pytest.approx(
        [50_000, 100_000, 120_000], rel=0.05
    )
