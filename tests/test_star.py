"""Tests for dimensions and facts."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strongroom import (
    MIN_TIME,
    AccumulatingFact,
    Dimension,
    Fact,
    KeylessFact,
    Lookup,
    Stage,
)
from strongroom.operators.dimensions import build_dimension_view, rekey_stage
from strongroom.operators.surrogates import assign_surrogate_keys
from tests.support import (
    ARRIVAL_DDL,
    to_multiset,
    day,
    create_df,
    load_batches,
    get_physical_plan,
)

DIMENSION = Dimension(surrogate_key="sk", business_key=["k"], attributes=["v"])
FACT = Fact(key=["k"], payload=["v"])
AUDIT_COLUMNS = ("dss_create_datetime", "dss_update_datetime")


@pytest.fixture
def staged(spark):
    def stage_batch(load_day, **values):
        df = create_df(
            spark,
            f"k string, v string, {ARRIVAL_DDL}",
            [(*item, day(load_day), 0) for item in values.items()],
        )
        return Stage(change_hashes={"dss_change_hash": ["v"]}).rows(df)

    return stage_batch


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark):
    df = spark.range(3000).withColumn("sk", F.when(F.col("id") < 10, F.col("id") + 1))
    keyed_dfs = [
        assign_surrogate_keys(df.repartition(num_partitions), "sk", ["id"], after=10)
        for num_partitions in (1, 7)
    ]
    keys = dict(keyed_dfs[0].collect())
    assert sorted(keys.values()) == list(range(1, 3001))
    assert [keys[row_id] for row_id in range(10)] == list(range(1, 11))
    assert dict(keyed_dfs[1].collect()) == keys
    assert "SinglePartition" not in get_physical_plan(keyed_dfs[1])


def test_unknown_member_is_inserted_once(staged):
    dimension = replace(DIMENSION, zero_key=0, zero_values={"v": "n/a"})
    unknown_df = load_batches(dimension, staged(1, a="x"), staged(2, b="x")).where(
        "sk < 1"
    )
    expected = [(0, "unknown", "n/a", MIN_TIME, bytes(16))]
    assert to_multiset(
        unknown_df, "sk", "k", "v", "dss_load_datetime", "dss_change_hash"
    ) == to_multiset(expected)


def test_source_row_cannot_overwrite_unknown_member(staged):
    result_df = load_batches(DIMENSION, staged(1), staged(2, unknown="real"))
    assert to_multiset(result_df, "sk", "v") == to_multiset([(-1, None), (1, "real")])


def test_change_overwrites_member_despite_older_load_time(staged):
    result_df = DIMENSION.members(
        load_batches(
            DIMENSION, staged(5, a="new"), staged(1, a="old"), staged(9, a="old")
        )
    )
    assert to_multiset(
        result_df, "sk", "v", "dss_load_datetime", *AUDIT_COLUMNS
    ) == to_multiset([(1, "old", day(1), day(101), day(102))])


@pytest.mark.parametrize("tracked", [None, ["v"]])
def test_late_arriving_member_reuses_inferred_member_key(spark, staged, tracked):
    dimension = replace(DIMENSION, tracked=tracked, inferred_flag="inferred")
    lookup = Lookup("dim", ["k"], "sk")
    stored_df = load_batches(dimension, staged(1, a="x"))
    facts_df = create_df(spark, "k string", [("a",), ("b",), ("b",), (None,)])
    keyed_df = Stage(lookups=[lookup]).rows(
        facts_df, day(101), tables={"dim": stored_df}
    )
    assert to_multiset(keyed_df, "sk") == to_multiset([(1,), (-1,), (-1,), (-1,)])

    with_inferred_df = dimension.infer_members(
        stored_df, facts_df, now=day(102)
    ).applied_to(stored_df)
    rekeyed_df = rekey_stage(keyed_df, with_inferred_df, lookup, day(102)).rows
    expected = [
        (1, "keep", day(101)),
        (2, "update", day(102)),
        (2, "update", day(102)),
        (-1, "keep", day(101)),
    ]
    assert to_multiset(
        rekeyed_df, "sk", "dss_action", "dss_update_datetime"
    ) == to_multiset(expected)
    assert dimension.infer_members(with_inferred_df, facts_df).rows.count() == 0

    changes_df = dimension.changes(with_inferred_df, staged(3, b=None), day(103)).rows
    expected = [(2, True, day(3), day(102), day(103))]
    assert to_multiset(
        changes_df, "sk", "inferred", "dss_load_datetime", *AUDIT_COLUMNS
    ) == to_multiset(expected)


def test_inferred_members_derive_supplied_key_from_business_key(spark):
    dimension = Dimension(surrogate_key="sk", business_key=["id"], supplied_key="id")
    stored_df = load_batches(
        dimension, create_df(spark, f"id int, {ARRIVAL_DDL}", [(7, day(1), 0)])
    )
    changes = dimension.infer_members(
        stored_df, create_df(spark, "buyer int", [(7,), (40,)]), {"buyer": "id"}
    )
    assert to_multiset(changes.applied_to(stored_df), "sk", "id") == to_multiset(
        [(-1, None), (7, 7), (40, 40)]
    )


@pytest.mark.parametrize(
    ("supplied", "complaint"),
    [(None, "must not be null"), (-1, "must not be the zero key")],
)
def test_invalid_supplied_key_fails_load(spark, supplied, complaint):
    dimension = Dimension(surrogate_key="sk", business_key=["k"], supplied_key="id")
    with pytest.raises(PySparkException, match=complaint):
        dimension.view(
            create_df(spark, "k string, id int", [("a", supplied)])
        ).collect()


def test_dimension_view_requires_supplied_key(staged):
    with pytest.raises(ValueError, match="supplied key"):
        DIMENSION.view(staged(1, a="x"))


def test_transform_uses_stored_value_and_overrides_default(spark):
    df = create_df(spark, "name string, size int", [(None, None)])
    view_df = build_dimension_view(
        df, {"name": "?", "size": 0}, {"size": "string"}, {"name": "upper(name)"}
    )
    assert to_multiset(view_df) == to_multiset([(None, "0")])


@pytest.mark.parametrize(
    ("fact", "expected"),
    [
        (FACT, [("a", "A", 101), ("b", "B", 101), ("c", "A", 102)]),
        (
            replace(FACT, replace_changed=True),
            [("a", "A", 101), ("b", "B", 102), ("c", "A", 102)],
        ),
        (KeylessFact(payload=["k", "v"]), [("b", "B", 102), ("c", "A", 102)]),
    ],
    ids=["upsert", "replace", "reload"],
)
def test_fact_load_strategies(staged, fact, expected):
    result_df = load_batches(fact, staged(1, a="A", b="A"), staged(2, b="B", c="A"))
    assert to_multiset(result_df, "k", "v", "dss_create_datetime") == to_multiset(
        [(k, v, day(created_day)) for k, v, created_day in expected]
    )


def test_merged_fact_requires_business_key():
    with pytest.raises(ValueError, match="needs a business key"):
        Fact(key=[], payload=["v"])


def test_milestones_are_independent_of_load_order(staged):
    fact = AccumulatingFact(
        key=["k"], status="v", milestones={"placed_at": "placed", "paid_at": "paid"}
    )
    batches = [staged(1, a="placed"), staged(2, a="paid"), staged(3, a="placed")]
    for ordered_batches in (batches, batches[::-1]):
        result_df = load_batches(fact, *ordered_batches)
        assert to_multiset(result_df, "placed_at", "paid_at", "v") == to_multiset(
            [(day(1), day(2), "placed")]
        )
    assert fact.changes(result_df, batches[1]).rows.count() == 0
