"""Streaming loads process rows exactly once across batch boundaries, restarts and failures."""

from collections import namedtuple

import pytest
from pyspark.errors import StreamingQueryException

from strongroom import Stage, Warehouse
from strongroom.plans.warehouse import Run
from strongroom.shop import plain_sql, streams
from strongroom.shop.definitions import STOCK_EVENT_SATELLITE, SUPPLY_SATELLITE
from strongroom.shop.landing import SCHEMAS
from strongroom.streaming.loads import (
    DeliveryLog,
    split_into_bounded_runs,
    read_landing_stream,
    make_staged_batch_load,
    start_streaming_load,
)
from strongroom.streaming.replay import replay_as_stream
from tests.hostile_landing import write_landing
from tests.satellite_model import Row, simulate_load
from tests.support import (
    ARRIVAL_DDL,
    to_multiset,
    create_landing_database,
    day,
    get_executed_nodes,
    create_df,
    get_physical_plan,
    count_shuffled_rows,
)

DDL = f"v string, {ARRIVAL_DDL}"

Feed = namedtuple("Feed", "deliver run")


@pytest.fixture
def feed(spark, tmp_path):
    inbox_path = str(tmp_path / "inbox")

    def run_stream(load, checkpoint="checkpoint"):
        start_streaming_load(
            read_landing_stream(spark, inbox_path, DDL),
            load,
            str(tmp_path / checkpoint),
        ).awaitTermination()

    return Feed(
        lambda *rows: create_df(spark, DDL, rows)
        .write.mode("append")
        .parquet(inbox_path),
        run_stream,
    )


def test_partially_failed_micro_batch_is_retried_without_duplicates(feed, warehouse):
    # Inject a one-time failure.
    errors = [RuntimeError("power cut")]

    def load(batch_df, run):
        warehouse.append("first", batch_df, run)
        if run.number == 2 and errors:
            raise errors.pop()
        warehouse.append("second", batch_df, run)

    feed.deliver(("a", day(1), 1))
    feed.run(load)
    feed.deliver(("b", day(2), 1))
    with pytest.raises(StreamingQueryException, match="power cut"):
        feed.run(load)
    feed.deliver(("c", day(3), 1))
    feed.run(load)
    assert (
        to_multiset(warehouse.read("first"), "v")
        == to_multiset(warehouse.read("second"), "v")
        == to_multiset([("a",), ("b",), ("c",)])
    )


def test_delivery_log_deduplicates_across_batches_and_checkpoints(feed, warehouse):
    load = make_staged_batch_load(
        warehouse, Stage(), {"log": DeliveryLog(payload=["v"])}
    )
    first = ("a", day(5), 1)
    late = ("b", day(1), 1)
    resent = ("a", day(9), 1)
    feed.deliver(first, first)
    feed.run(load)
    feed.deliver(first, late)
    feed.run(load)
    feed.deliver(resent)
    feed.run(load, checkpoint="another")
    assert to_multiset(warehouse.read("log")) == to_multiset([first, late, resent])


@pytest.mark.parametrize("max_rows", [100, 3], ids=["whole", "in parts"])
def test_large_batch_is_scanned_only_for_count_and_write(slicing, tmp_path, max_rows):
    slicing.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = []

    class SpyWarehouse(Warehouse):
        def write(self, name, changes, run):
            plans.append(
                (
                    len(get_executed_nodes(changes.rows, "LocalTableScan")),
                    get_physical_plan(changes.rows),
                )
            )
            return super().write(name, changes, run)

    warehouse = SpyWarehouse(slicing, str(tmp_path))
    log = DeliveryLog(payload=["v"], times_as_landed=True)
    load = split_into_bounded_runs(
        make_staged_batch_load(warehouse, Stage(), {"log": log}), max_rows
    )
    rows = [("v", day(load_day), 1) for load_day in range(1, 6)]
    load(create_df(slicing, DDL, rows[::2]), Run())
    load(create_df(slicing, DDL, rows), Run())
    assert all(scan_count == 1 and "Subquery" not in plan for scan_count, plan in plans)
    assert "GreaterThanOrEqual(dss_load_datetime" in plans[-1][1]
    assert to_multiset(warehouse.read("log")) == to_multiset(rows)


def test_small_batch_does_not_shuffle_delivery_log(slicing):
    columns = [
        "'v' AS v",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS dss_load_datetime",
        "id AS dss_sequence_no",
    ]
    batch_df = create_df(slicing, DDL, [("v", day(1), 7), ("v", day(1), -7)])
    inserts_df = (
        DeliveryLog(payload=["v"])
        .changes(slicing.range(10_000).selectExpr(*columns), batch_df)
        .rows
    )
    assert count_shuffled_rows(inserts_df) < 10
    assert to_multiset(inserts_df, "dss_sequence_no") == to_multiset([(-7,)])


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_streaming_stage_handles_empty_duplicate_and_incomplete_deliveries(
    slicing, tmp_path, broadcast_bytes
):
    slicing.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    # Synthetic web requests: (shop, session, load time, sequence number).
    first = ("de", 1, day(2), 1)
    last = ("de", 2, day(9), 1)
    null_key = (None, None, day(5), 1)
    null_seq = ("de", 3, day(5), None)
    null_time = ("de", 4, None, 1)
    reused_seq = ("fr", 5, day(9), 1)
    for batch in [
        [],
        [first, first, last, null_seq, null_time],
        [first, null_key, null_seq, reused_seq],
        [null_time],
    ]:
        rows = [
            (shop, session_id, 1, None, None, "", None, time, seq, "web")
            for shop, session_id, time, seq in batch
        ]
        landing_df = create_df(slicing, SCHEMAS["load_web_request"], rows)
        landing_df.write.mode("append").parquet(
            str(tmp_path / "inbox" / "load_web_request")
        )
        stage_df = streams.stream_stage_load(
            slicing, str(tmp_path), str(tmp_path / "live"), str(tmp_path / "inbox")
        )
    # Rows with a null load time or sequence number never match a stored row, so they are inserted again.
    expected = [
        ("DE", *row[1:])
        for row in (first, last, null_seq, null_seq, null_time, null_time)
    ]
    columns = ["shop_code", "session_id", "dss_load_datetime", "dss_sequence_no"]
    assert to_multiset(stage_df, *columns) == to_multiset(
        [*expected, ("-1", -1, day(5), 1)]
    )


def test_delivery_log_deduplicates_when_stage_shifts_load_times(spark, warehouse):
    load = split_into_bounded_runs(
        make_staged_batch_load(
            warehouse, Stage(sequenced=True), {"log": DeliveryLog(payload=["v"])}
        ),
        100,
    )
    for _ in range(2):
        load(create_df(spark, DDL, [("a", day(1), 5)]), Run())
    assert warehouse.read("log").count() == 1


def test_backlog_is_split_on_load_time_boundaries_and_loaded_exactly_once(
    feed, warehouse
):
    # Inject a one-time failure.
    errors = [RuntimeError("power cut")]
    days_per_run = []

    def load(batch_df, run):
        days_per_run.append(
            sorted({row.dss_load_datetime.day for row in batch_df.collect()})
        )
        if len(days_per_run) == 2:
            raise errors.pop()
        warehouse.append("t", batch_df, run)

    backlog = [
        ("v", day(load_day), seq) for load_day in range(1, 6) for seq in range(3)
    ]
    feed.deliver(*backlog)
    with pytest.raises(StreamingQueryException, match="power cut"):
        feed.run(split_into_bounded_runs(load, 7))
    feed.run(split_into_bounded_runs(load, 7))
    assert days_per_run[2:] == [[1, 2], [3, 4], [5]] and to_multiset(
        warehouse.read("t")
    ) == to_multiset(backlog)


def test_chunks_of_unlabelled_runs_are_not_skipped_as_duplicates(spark, warehouse):
    load = split_into_bounded_runs(
        lambda batch_df, run: warehouse.append("t", batch_df, run), 1
    )
    backlog = [("v", day(load_day), 1) for load_day in range(1, 5)]
    load(create_df(spark, DDL, backlog[:2]), Run())
    load(create_df(spark, DDL, backlog[2:]), Run())
    assert to_multiset(warehouse.read("t")) == to_multiset(backlog)


def test_batch_is_staged_once_for_all_target_tables(feed, warehouse):
    stage = Stage(columns=["reflect('java.util.UUID', 'randomUUID') AS v"])
    feed.deliver(("a", day(1), 1))
    feed.run(
        make_staged_batch_load(
            warehouse,
            stage,
            dict.fromkeys(["first", "second"], DeliveryLog(payload=["v"])),
        )
    )
    assert to_multiset(warehouse.read("first")) == to_multiset(warehouse.read("second"))


def test_ordered_replay_keeps_each_load_time_in_one_batch(spark, warehouse):
    rows = [("v", day(load_day), seq) for load_day in range(1, 8) for seq in range(3)]
    batches = []
    replay_as_stream(
        create_df(spark, DDL, rows),
        lambda batch_df, run: batches.append(batch_df.collect()),
        warehouse.stream_folder("s"),
    )
    assert to_multiset([row for batch in batches for row in batch]) == to_multiset(rows)
    days_per_batch = [
        sorted({row.dss_load_datetime.day for row in batch}) for batch in batches
    ]
    assert days_per_batch == [[1, 2, 3], [4, 5], [6, 7]]


def test_streamed_event_time_satellites_match_reference_model(spark, tmp_path):
    write_landing(tmp_path, seed=3, rows_per_table=200)
    result_df = streams.stream_event_time_satellite_load(spark, str(tmp_path))
    sources = {
        "live_sat_stock": (
            STOCK_EVENT_SATELLITE,
            "NULL",
            "displayable_quantity",
            "stock",
        ),
        "live_sat_supply": (
            SUPPLY_SATELLITE,
            "supplier_code",
            "concat(is_active, '/', supplier_code)",
            "supply",
        ),
    }
    expected = []
    for target, (satellite, secondary_key, payload, table) in sources.items():
        query = f"""
            SELECT concat_ws('||', shop_code, sku, {secondary_key}), concat_ws('||', shop_code, sku), {payload},
                dss_event_datetime, dss_load_datetime, dss_sequence_no
            FROM {table}"""
        rows = [
            Row(*row)
            for row in create_landing_database(tmp_path)
            .sql(plain_sql.expand_query(query))
            .fetchall()
        ]
        min_time, max_time = min(row.load for row in rows), max(
            row.load for row in rows
        )
        boundaries, stored_rows = [
            min_time + (max_time - min_time) * i / 3 for i in (1, 2)
        ], []
        for batch_index in range(3):
            batch = [
                row
                for row in rows
                if sum(row.load > boundary for boundary in boundaries) == batch_index
            ]
            stored_rows += simulate_load(satellite, stored_rows, batch)
        expected += [(target, row.load, row.seq) for row in stored_rows]
    assert to_multiset(
        result_df, "target", "dss_load_datetime", "dss_sequence_no"
    ) == to_multiset(expected)


def test_streaming_job_resumes_from_checkpoint_as_files_arrive(
    spark, warehouse, tmp_path
):
    def land_and_load(quantity, event_day, load_day):
        row = ("DE", "tea", quantity, day(event_day), day(load_day), 1, "wms")
        landing_df = create_df(spark, SCHEMAS["load_product_stock"], [row])
        landing_df.write.mode("append").parquet(
            str(tmp_path / "inbox" / "load_product_stock")
        )
        current_df = streams.stream_satellite_current(
            spark, str(tmp_path), warehouse.folder.path, str(tmp_path / "inbox")
        )
        return current_df.first().displayable_quantity

    assert [land_and_load(5, 3, 3), land_and_load(9, 2, 4), land_and_load(7, 3, 5)] == [
        5,
        5,
        7,
    ]
    assert to_multiset(
        warehouse.audit.read(), "run_no", "inserted", "updated"
    ) == to_multiset([(1, 1, 0), (2, 0, 0), (3, 0, 1)])


def test_micro_batches_use_adaptive_query_execution(feed):
    plans = []
    feed.deliver(("a", day(1), 1))
    feed.run(lambda batch_df, run: plans.append(get_physical_plan(batch_df.distinct())))
    assert "AdaptiveSparkPlan" in plans[0]
