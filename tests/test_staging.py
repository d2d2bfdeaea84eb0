"""Tests for stages, source joins and declared schemas."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from strongroom import MIN_TIME, Join, Stage, SystemColumns
from strongroom.operators.declared import (
    DeclaredColumn,
    conform_to_schema,
    parse_and_validate,
)
from strongroom.operators.picking import keep_latest
from strongroom.operators.staging import (
    check_hash_coverage,
    get_high_water_mark,
    build_projection_view,
)
from tests.support import LINEAGE_DDL, to_multiset, day, create_df, get_physical_plan

DDL = f"k string, v int, {LINEAGE_DDL}"
ROWS = [
    (" a", 1, day(1), 5, "x"),
    ("A", 2, day(2), 1, "x"),
    ("a ", 3, day(2), 2, "y"),
    (None, 4, day(3), 0, "x"),
]


@pytest.fixture
def source(spark):
    return create_df(spark, DDL, ROWS)


def test_stage_keeps_latest_row_per_normalized_key(source):
    staged_df = Stage(columns={"key": "k", "twice": "v * 2"}, key=["key"]).rows(source)
    assert to_multiset(staged_df) == to_multiset(
        [("A", 6, day(2), 2, "y"), ("-1", 8, day(3), 0, "x")]
    )


def test_filter_applies_to_source_before_deduplication(source):
    staged_df = Stage(where="v < 3", columns=["k"], key=["k"]).rows(source)
    assert to_multiset(staged_df) == to_multiset([("A", day(2), 1, "x")])


def test_delta_starts_strictly_after_high_water_mark(source):
    assert to_multiset(
        Stage().rows(source, target=source.where("v = 2")), "v"
    ) == to_multiset([(4,)])
    assert get_high_water_mark(source.limit(0)) == get_high_water_mark(None) == MIN_TIME


def test_sequenced_delta_can_start_mid_batch(source):
    stage = Stage(sequenced=True)
    staged_df = stage.rows(source, target=stage.rows(source).where("v = 2"))
    assert to_multiset(staged_df, "v", "dss_load_datetime") == to_multiset(
        [(3, day(2) + timedelta(microseconds=2)), (4, day(3))]
    )


@pytest.mark.parametrize("sequenced", [False, True])
def test_delta_filter_and_projection_are_pushed_down(
    spark, source, tmp_path, sequenced
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    source.write.parquet(str(tmp_path / "landed"))
    landing_df = session.read.parquet(str(tmp_path / "landed"))
    plan = get_physical_plan(
        Stage(columns=["k"], sequenced=sequenced).rows(landing_df, target=source)
    )
    assert "GreaterThan(dss_load_datetime," in plan
    assert "v:int" not in plan


def test_audit_timestamps_come_from_source_when_mapped(source):
    staged_df = Stage(
        columns=["dss_load_datetime AS dss_create_datetime"], where="v = 1"
    ).rows(source, now=day(9))
    assert to_multiset(
        staged_df, "dss_create_datetime", "dss_update_datetime"
    ) == to_multiset([(day(1), day(9))])


def test_view_audit_timestamp_defaults_to_query_time(source):
    assert build_projection_view(source, ["v"]).first().dss_create_datetime > day(366)


@pytest.mark.parametrize(
    ("how", "kept"), [("inner", [1]), ("left_semi", [1]), ("left_anti", [2, 3, 4])]
)
def test_join_filters_source(spark, source, how, kept):
    stage = Stage(joins=[Join("listed", {"v": "number"}, how=how)])
    staged_df = stage.rows(
        source, tables={"listed": create_df(spark, "number bigint", [(1,), (None,)])}
    )
    assert to_multiset(staged_df) == to_multiset(
        [row for row in ROWS if row[1] in kept]
    )


def test_handles_column_names_that_require_quoting(source):
    latest_df = keep_latest(
        source.withColumnsRenamed({"v": "unit price", "dss_record_source": "a.b"}),
        ["a.b"],
    )
    assert to_multiset(latest_df, "`unit price`") == to_multiset([(3,), (4,)])


def test_merged_sources_are_deduplicated_independently(source):
    reordered_df = source.where("v = 1").select(*reversed(source.columns))
    staged_df = Stage(key=["k"]).merged_rows(
        {"one": source, "two": reordered_df}, "origin"
    )
    assert to_multiset(staged_df, "origin", "v") == to_multiset(
        [("one", 3), ("one", 4), ("two", 1)]
    )


def test_system_column_names_are_configurable(source):
    renamed_df = source.toDF("k", "v", "loaded", "seq", "src")
    system_columns = SystemColumns(
        load_time="loaded", sequence_no="seq", record_source="src"
    )
    staged_df = Stage(columns=["k"], key=["k"], names=system_columns).rows(
        renamed_df, target=renamed_df.where("v = 1")
    )
    assert to_multiset(staged_df) == to_multiset(
        [("A", day(2), 2, "y"), ("-1", day(3), 0, "x")]
    )


def test_change_hashes_must_cover_payload_and_exclude_system_columns():
    with pytest.raises(ValueError, match="in no change hash"):
        check_hash_coverage(["a", "b"], {"first": ["a"]})
    with pytest.raises(ValueError, match="system columns"):
        Stage(change_hashes={"first": ["a", "dss_load_datetime"]})


DECLARED_COLUMNS = [
    DeclaredColumn("amount", "decimal(3,1)", required=True),
    DeclaredColumn("count", "unsigned tinyint"),
]


def test_conform_to_schema_reorders_casts_and_enforces_not_null(spark):
    df = create_df(
        spark, "count bigint, other int, amount int", [(None, 0, 5), (1, 0, None)]
    )
    assert conform_to_schema(df, DECLARED_COLUMNS).dtypes == [
        ("amount", "decimal(3,1)"),
        ("count", "smallint"),
    ]
    assert to_multiset(
        conform_to_schema(df.where("amount = 5"), DECLARED_COLUMNS)
    ) == to_multiset([(5, None)])
    with pytest.raises(PySparkException, match="amount must not be null"):
        conform_to_schema(df, DECLARED_COLUMNS).collect()


def test_validation_reports_first_invalid_column_and_preserves_raw_text(spark):
    # The invalid values are synthetic.
    raw_df = create_df(
        spark, "amount string, count string", [(" 2 ", " "), ("", "x"), ("3", "300")]
    )
    actual = to_multiset(
        parse_and_validate(raw_df, DECLARED_COLUMNS),
        "amount",
        "count",
        "rejected_for",
        "raw_text.count",
    )
    assert actual == to_multiset(
        [(2, None, None, None), (None, None, "amount", "x"), (3, None, "count", "300")]
    )
