"""Tests for Data Vault hubs and links."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from strongroom import Hub, Link, Stage
from tests.support import LINEAGE_DDL, to_multiset, day, create_df, load_batches

HUB = Hub(hash_key="hk", business_key=["a", "b"])
FIRST_SEEN_COLUMNS = ("a", "dss_load_datetime", "dss_record_source")


@pytest.fixture
def staged(spark):
    stage = Stage(hash_keys={"hk": ["a", "b"]})
    return lambda *rows: stage.rows(
        create_df(spark, f"a string, b string, {LINEAGE_DDL}", rows)
    )


def test_earlier_record_backdates_key_and_preserves_create_time(staged):
    first_df = staged(("k1", "x", day(3), 1, "crm"), ("k3", "x", day(3), 2, "crm"))
    second_df = staged(
        ("k1", "x", day(1), 1, "shop"),
        ("k2", "x", day(4), 1, "shop"),
        ("k2", "x", day(2), 1, "crm"),
        ("k3", "x", day(3), 1, "shop"),
    )
    assert to_multiset(
        load_batches(HUB, first_df, second_df),
        *FIRST_SEEN_COLUMNS,
        "dss_create_datetime",
        "dss_update_datetime",
    ) == to_multiset(
        [
            ("K1", day(1), "shop", day(101), day(102)),
            ("K2", day(2), "crm", day(102), day(102)),
            ("K3", day(3), "crm", day(101), day(101)),
        ]
    )


def test_hub_is_append_only_without_backdating(staged):
    hub = replace(HUB, backdate=False)
    changes = hub.changes(
        load_batches(hub, staged(("k", "x", day(3), 1, "crm"))),
        staged(("k", "x", day(1), 1, "shop")),
    )
    assert (changes.mode, changes.rows.count()) == ("append", 0)


def test_stored_tiebreaker_makes_result_independent_of_load_order(staged):
    hub = replace(HUB, store_tie_order=True)
    early_df = staged(("k", "x", day(1), 1, "early"))
    late_df = staged(("k", "x", day(1), 2, "late"))
    expected = to_multiset([("K", day(1), "early")])
    assert (
        to_multiset(load_batches(hub, early_df, late_df), *FIRST_SEEN_COLUMNS)
        == to_multiset(load_batches(hub, late_df, early_df), *FIRST_SEEN_COLUMNS)
        == expected
    )


def test_colliding_keys_stay_distinct_unless_matched_on_hash(staged):
    batches = staged(("a|", "b", day(1), 1, "x")), staged(("a", "|b", day(2), 1, "x"))
    assert to_multiset(load_batches(HUB, *batches), "a") == to_multiset(
        [("A|",), ("A",)]
    )
    assert to_multiset(
        load_batches(replace(HUB, match_on_hash=True), *batches), "a"
    ) == to_multiset([("A|",)])


def test_multi_source_load_matches_sequential_loads(staged):
    staged_dfs = [
        staged(("tie", "x", day(2), 9, "first"), ("late", "x", day(5), 1, "first")),
        staged(("tie", "x", day(2), 1, "second"), ("late", "x", day(4), 1, "second")),
    ]
    multi_source_rows = to_multiset(
        HUB.changes_from_sources(None, staged_dfs).applied_to(None), *FIRST_SEEN_COLUMNS
    )
    assert (
        multi_source_rows
        == to_multiset(load_batches(HUB, *staged_dfs), *FIRST_SEEN_COLUMNS)
        == to_multiset([("TIE", day(2), "first"), ("LATE", day(4), "second")])
    )


def test_load_fails_on_null_key(spark):
    raw_df = create_df(
        spark,
        f"hk string, a string, b string, {LINEAGE_DDL}",
        [("h", None, "x", day(1), 1, "x")],
    )
    with pytest.raises(PySparkException, match="column a must not be null"):
        HUB.view(raw_df).collect()


@pytest.mark.parametrize(
    "keys", [{}, {"hub_keys": ["h1", "h2"], "business_key": ["a"]}]
)
def test_link_requires_exactly_one_of_hub_keys_or_business_key(keys):
    with pytest.raises(ValueError, match="either hub keys or a business key"):
        Link(hash_key="lk", **keys)
