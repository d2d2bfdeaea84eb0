"""Timelines and snapshots over satellites."""

from datetime import timedelta

import pytest

from strongroom import MAX_TIME, MIN_TIME, Satellite
from strongroom.functions.times import TICK
from strongroom.operators.snapshots import (
    SnapshotCalendar,
    build_as_of_snapshot,
    build_point_in_time,
    read_point_in_time,
)
from strongroom.operators.timelines import (
    get_current_satellite_rows,
    build_satellite_timeline,
)
from tests.support import to_multiset, day, create_df, get_operator_tree


@pytest.fixture
def supplies(spark):
    """Supplier history for one product: X becomes active, Y replaces X, then Y becomes inactive."""
    ddl = "link string, product string, is_active int, event timestamp_ntz, dss_load_datetime timestamp_ntz"
    rows = [
        ("X", "p", 1, day(1), day(11)),
        ("Y", "p", 1, day(2), day(12)),
        ("Y", "p", 0, day(4), day(14)),
    ]
    return create_df(spark, ddl, rows)


def test_business_time_is_partitioned_by_driving_key_and_system_time_by_link(supplies):
    timeline_df = build_satellite_timeline(
        supplies, ["link"], "event", driving_key=["product"], active="is_active"
    )
    columns = (
        "dss_start_datetime",
        "dss_end_datetime",
        "dss_effectivity_datetime",
        "dss_expiry_datetime",
    )
    assert to_multiset(timeline_df, *columns) == to_multiset(
        [
            (MIN_TIME, MAX_TIME, MIN_TIME, day(2) - TICK),
            (MIN_TIME, day(14) - TICK, day(2), day(4) - TICK),
            (day(14), MAX_TIME, day(4), day(4)),
        ]
    )


def test_tie_breaking_is_independent_of_input_order(spark):
    ddl = "supplier string, product string, event timestamp_ntz, dss_load_datetime timestamp_ntz"
    rows = [("X", "p", day(1), day(2)), ("Y", "p", day(1), day(2))]
    for input_rows in (rows, rows[::-1]):
        timeline_df = build_satellite_timeline(
            create_df(spark, ddl, input_rows).coalesce(1),
            ["product"],
            "event",
            ["product"],
        )
        end_times = to_multiset(
            timeline_df, "supplier", "dss_end_datetime", "dss_expiry_datetime"
        )
        assert end_times == to_multiset(
            [("X", day(2) - TICK, day(1) - TICK), ("Y", MAX_TIME, MAX_TIME)]
        )


def test_initial_start_times_can_be_overridden_and_both_time_axes_share_one_shuffle(
    supplies,
):
    timeline_df = build_satellite_timeline(
        supplies,
        ["link"],
        "event",
        first_start="dss_load_datetime",
        first_effectivity=day(0),
    )
    assert get_operator_tree(timeline_df).count("Exchange") == 1
    expected = [(day(11), day(0)), (day(12), day(0)), (day(14), day(4))]
    assert to_multiset(
        timeline_df, "dss_start_datetime", "dss_effectivity_datetime"
    ) == to_multiset(expected)


def test_views_over_virtual_satellite_reuse_its_shuffle(supplies):
    satellite_df = Satellite(key=["link"], payload=["is_active"]).view(supplies)
    for view_df in (
        build_satellite_timeline(satellite_df, ["link"]),
        get_current_satellite_rows(satellite_df, ["link"]),
    ):
        assert get_operator_tree(view_df).count("Exchange") == 1


def test_current_rows_exclude_keys_whose_latest_row_is_inactive(supplies):
    assert to_multiset(
        get_current_satellite_rows(supplies, ["link"], active="is_active"), "link"
    ) == to_multiset([("X",)])


@pytest.fixture
def vault(spark):
    hub_df = create_df(
        spark,
        "k string, dss_load_datetime timestamp_ntz",
        [("a", day(2)), ("bare", day(3))],
    )
    rows = [
        ("a", day(2), "x"),
        ("a", day(2) + TICK, "y"),
        ("a", day(4), "z"),
        ("orphan", day(1), "x"),
    ]
    return hub_df, create_df(
        spark, "k string, dss_load_datetime timestamp_ntz, v string", rows
    )


def test_point_in_time_table_has_every_hub_key_at_every_snapshot(vault):
    hub_df, satellite_df = vault
    pit_df = build_point_in_time(
        hub_df,
        {"loaded": satellite_df},
        ["k"],
        SnapshotCalendar(day(1), day(3), timedelta(days=1)),
    )
    assert "Join" not in get_operator_tree(pit_df)
    expected = [
        ("a", day(1), None, None),
        ("a", day(2), day(2), "x"),
        ("a", day(3), day(2) + TICK, "y"),
    ]
    expected += [("bare", day(snapshot_day), None, None) for snapshot_day in (1, 2, 3)]
    assert to_multiset(
        read_point_in_time(pit_df, {"loaded": satellite_df}, ["k"])
    ) == to_multiset(expected)


def test_as_of_snapshot_excludes_rows_loaded_later(vault):
    hub_df, satellite_df = vault
    assert to_multiset(
        build_as_of_snapshot(hub_df, [satellite_df], ["k"], day(2))
    ) == to_multiset([("a", day(2), "x")])


def test_snapshot_calendar_rejects_end_before_start():
    with pytest.raises(ValueError, match="forwards"):
        SnapshotCalendar(day(2), day(1), timedelta(days=1))
