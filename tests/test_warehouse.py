"""Tests for tables, sources, the audit table, failure recovery and load idempotency."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from strongroom import (
    Changes,
    Dimension,
    Fact,
    History,
    LoadFailed,
    Run,
    Satellite,
    Warehouse,
    as_view,
    read_source,
)
from strongroom.operators.sizing import BUCKET_BYTES_SETTING
from strongroom.operators.staging import get_high_water_mark
from strongroom.plans.backfill import backfill_weekly
from strongroom.sources.catalog import append_to_table
from strongroom.sources.scratch import materialize
from tests.support import (
    ARRIVAL_DDL,
    to_multiset,
    day,
    create_df,
    get_operator_tree,
    count_shuffled_rows,
)

FACT = Fact(key=["k"], payload=["v"], tracked=["v"])


@pytest.fixture
def rows(spark):
    return lambda **values: create_df(spark, "k string, v int", list(values.items()))


def create_failing_df(spark):
    """Return a DataFrame that raises an injected error in its last task, after most rows are written."""
    value = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error(F.lit("disk on fire"))
    )
    return spark.range(100, numPartitions=4).select(
        F.col("id").cast("string").alias("k"), value.cast("int").alias("v")
    )


def test_table_applies_loads_in_order_for_all_readers(spark, slicing, warehouse, rows):
    table = warehouse.table("t")
    ddl = "k string, v int, dss_action string"
    table.replace(rows(gone=0))
    table.replace(rows(a=1, b=1, c=1))
    snapshot_df = table.read()
    table.merge(
        create_df(
            spark, ddl, [("a", 2, "update"), ("b", None, "delete"), ("d", 2, "insert")]
        ),
        ["k"],
    )
    table.merge(
        create_df(
            spark, ddl, [("a", 3, "update"), ("d", 3, "delete"), ("d", 3, "insert")]
        ),
        ["k"],
    )
    table.append(rows(b=4).select("v", "k"))

    expected = to_multiset([("a", 3), ("b", 4), ("c", 1), ("d", 3)])
    assert (
        to_multiset(table.read())
        == to_multiset(Warehouse(slicing, warehouse.folder.path).read("t"))
        == expected
    )
    assert to_multiset(snapshot_df) == to_multiset([("a", 1), ("b", 1), ("c", 1)])
    table.compact()
    assert (
        to_multiset(table.read()),
        table.pending_merges(),
        len(table.removable_paths()),
    ) == (expected, 0, 5)


def test_reading_large_table_after_small_merge_does_not_shuffle(slicing, tmp_path):
    warehouse = Warehouse(slicing, str(tmp_path))
    warehouse.load("t", FACT, slicing.range(50_000).selectExpr("id AS k", "0 AS v"))
    report = warehouse.load(
        "t", FACT, slicing.range(49_990, 50_005).selectExpr("id AS k", "1 AS v")
    )
    assert (report.inserted, report.updated) == (5, 10)
    assert to_multiset(warehouse.read("t").groupBy("v").count()) == to_multiset(
        [(0, 49_990), (1, 15)]
    )
    assert count_shuffled_rows(warehouse.read("t")) == 0


def test_history_load_prunes_closed_version_partitions(spark, warehouse):
    def load(*values):
        staged_df = create_df(
            spark,
            f"k int, v int, {ARRIVAL_DDL}",
            [(1, value, day(value), 0) for value in values],
        )
        return warehouse.load("t", History(key=["k"], payload=["v"]), staged_df)

    load()
    load(1, 2)
    load(3, 4)
    assert to_multiset(warehouse.read("t"), "v", "dss_current_flag") == to_multiset(
        [(1, "N"), (2, "N"), (3, "N"), (4, "Y")]
    )
    closed_version_files = list(
        Path(warehouse.folder.path).glob("t/*/dss_part=N/*.parquet")
    )
    for file in closed_version_files:
        # Corrupt the file so that the load fails if it tries to read it.
        file.write_bytes(b"no parquet")
    report = load(2, 5)
    assert closed_version_files and (
        report.inserted,
        report.closed,
        report.tallies,
    ) == (1, 1, {"skipped": 1})


def test_high_water_mark_is_found_across_appends_and_merges(spark, warehouse):
    table = warehouse.table("t")
    ddl = "k int, dss_load_datetime timestamp_ntz"
    table.append(create_df(spark, ddl, [(1, day(9)), (2, day(7))]))
    table.merge(
        create_df(spark, f"{ddl}, dss_action string", [(1, day(3), "update")]), ["k"]
    )
    assert get_high_water_mark(table.newest_rows("dss_load_datetime")) == day(7)
    table.append(create_df(spark, ddl, [(3, day(8))]))
    assert to_multiset(table.newest_rows("dss_load_datetime")) == to_multiset(
        [(3, day(8))]
    )


@pytest.mark.parametrize("loads", [1, 3])
def test_high_water_mark_scans_latest_load_once(spark, warehouse, loads):
    table = warehouse.table("t")
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    for load_day in range(1, loads + 1):
        table.append(create_df(spark, ARRIVAL_DDL, [(day(load_day), 1)]))
    initial_job_count = get_job_count()
    latest_df = table.newest_rows("dss_load_datetime", time_only=True)
    scans_eagerly = get_job_count() > initial_job_count
    scans_lazily = any(f"{loads:08d}.append" in file for file in latest_df.inputFiles())
    assert scans_eagerly != scans_lazily
    assert get_high_water_mark(latest_df) == day(loads)


def test_time_only_high_water_mark_matches_full_scan(spark, warehouse):
    table = warehouse.table("t")
    ddl = "k int, dss_load_datetime timestamp_ntz"

    def read_high_water_mark():
        return get_high_water_mark(
            table.newest_rows("dss_load_datetime", time_only=True)
        )

    for batch in [
        [],
        [(1, None)],
        [(2, day(7)), (2, day(7))],
        [(3, day(9)), (None, None)],
        [],
        [(4, day(2))],
    ]:
        table.append(create_df(spark, ddl, batch))
        assert read_high_water_mark() == get_high_water_mark(table.read())
    table.merge(
        create_df(spark, f"{ddl}, dss_action string", [(3, day(3), "update")]), ["k"]
    )
    assert read_high_water_mark() == day(7)


def test_append_rejects_lossy_decimal_cast(spark, warehouse):
    table = warehouse.table("t")
    table.create("price decimal(5,1)")
    table.append(spark.sql("SELECT 1.50 AS price"))
    with pytest.raises(Exception, match="cannot hold"):
        table.append(spark.sql("SELECT 1.55 AS price"))
    assert table.read().count() == 1


def test_table_with_empty_commit_markers_is_readable(warehouse, rows):
    action = F.lit("update").alias("dss_action", metadata={"key": ["k"]})
    rows(a=1, b=1).write.parquet(f"{warehouse.folder.path}/t/dss_load=00000001.append")
    rows(a=2).select("*", action).write.parquet(
        f"{warehouse.folder.path}/t/dss_load=00000002.merge"
    )
    assert to_multiset(warehouse.read("t")) == to_multiset([("a", 2), ("b", 1)])


def test_bucketed_catalog_table_aggregates_without_shuffle(spark, rows):
    append_to_table(rows(a=1), "bucketed", bucket_by=["k"], buckets=4)
    append_to_table(
        rows(a=2, b=3).select("v", "k"), "bucketed", bucket_by=["k"], buckets=4
    )
    totals_df = spark.table("bucketed").groupBy("k").sum("v")
    assert to_multiset(totals_df) == to_multiset([("a", 3), ("b", 3)])
    assert "Exchange" not in get_operator_tree(totals_df)


def test_created_table_starts_empty_and_enforces_schema(warehouse, rows):
    table = warehouse.table("t")
    assert table.read_if_exists() is None
    table.create("v bigint, k string")
    table.append(rows(a=1))
    table.create("other int")
    assert (table.read().dtypes, to_multiset(table.read())) == (
        [("v", "bigint"), ("k", "string")],
        to_multiset([(1, "a")]),
    )
    with pytest.raises(ValueError, match="has the columns"):
        table.append(rows(a=1).drop("v"))


def test_failed_load_leaves_table_unchanged(spark, warehouse, rows):
    warehouse.replace("t", rows(a=1), Run(1))
    with pytest.raises(LoadFailed, match="disk on fire"):
        warehouse.replace("t", create_failing_df(spark), Run(2))
    assert to_multiset(warehouse.read("t")) == to_multiset([("a", 1)])
    warehouse.append("t", rows(b=2, c=3), Run(3))

    assert warehouse.read("t").count() == 3
    audit_rows = to_multiset(
        warehouse.audit.read(),
        "run_no",
        "status",
        "inserted",
        "step",
        "message LIKE '%disk on fire%'",
    )
    assert audit_rows == to_multiset(
        [(1, 1, 1, None, None), (2, -2, 0, "write", True), (3, 1, 2, None, None)]
    )


def test_task_retries_do_not_change_surrogate_keys_or_row_counts(spark, warehouse):
    @F.udf("bigint")
    def fail_on_first_attempt(row_id):
        # Inject a failure to force a task retry.
        if row_id % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return row_id

    dimension = Dimension(surrogate_key="sk", business_key=["id"], unknown_member=False)
    changes = dimension.changes(None, spark.range(2000, numPartitions=2), day(1))
    report = warehouse.apply(
        "dim",
        replace(
            changes, rows=changes.rows.withColumn("id", fail_on_first_attempt("id"))
        ),
    )
    assert report.inserted == 2000
    assert to_multiset(warehouse.read("dim")) == to_multiset(changes.applied_to(None))


def test_loads_report_row_counts(warehouse, rows):
    warehouse.load("t", FACT, rows(a=1, b=1))
    report = warehouse.load("t", FACT, rows(a=1, b=2, c=3, d=4), Run(7, day(7)))
    assert (report.inserted, report.updated, report.closed, report.deleted) == (
        2,
        1,
        0,
        0,
    )
    assert to_multiset(
        warehouse.audit.read().where("run_no = 7"), "run_time", "target"
    ) == to_multiset([(day(7), "t")])
    metrics_report = warehouse.apply(
        "u", Changes.replacing(rows(a=1, b=5), tallies={"large": F.col("v") > 2})
    )
    assert metrics_report.tallies == {"large": 1}


def test_labelled_run_is_idempotent_across_compaction(warehouse, rows):
    run = Run(label="night-1")
    warehouse.append("t", rows(a=1), run)
    warehouse.table("t").compact()
    for path in warehouse.table("t").removable_paths():
        Path(path).unlink()
    assert warehouse.append("t", rows(a=1), run).inserted == 0
    assert warehouse.read("t").count() == 1


@pytest.mark.parametrize(
    ("compact_after", "loads"), [(2, 4), (100, 6)], ids=["by count", "by weight"]
)
def test_merges_trigger_auto_compaction(spark, tmp_path, rows, compact_after, loads):
    warehouse = Warehouse(spark, str(tmp_path / "with space"), compact_after)
    for value in range(loads):
        warehouse.load("t", FACT, rows(a=value, b=0))
    assert warehouse.table("t").pending_merges() == 1
    assert to_multiset(warehouse.read("t"), "k", "v") == to_multiset(
        [("a", loads - 1), ("b", 0)]
    )


def test_appends_trigger_auto_compaction(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path), compact_after=3)
    for value in range(8):
        warehouse.append("t", rows(a=value))
    assert warehouse.read("t").count() == 8
    assert len({Path(file).parent for file in warehouse.read("t").inputFiles()}) <= 4


def test_compaction_buckets_table_above_size_threshold(slicing, tmp_path):
    slicing.conf.set(BUCKET_BYTES_SETTING, "20000")
    warehouse = Warehouse(slicing, str(tmp_path))
    for row_count in (10, 30_000):
        warehouse.load(
            "t",
            FACT,
            slicing.range(row_count).selectExpr("id AS k", f"{row_count} AS v"),
        )
    assert count_shuffled_rows(warehouse.read("t").groupBy("k").count()) > 0
    warehouse.table("t").compact()
    assert count_shuffled_rows(warehouse.read("t").groupBy("k").count()) == 0
    assert to_multiset(warehouse.read("t"), "v") == {(30_000,): 30_000}


def test_backfill_completes_partially_loaded_week(spark, warehouse):
    satellite = Satellite(key=["k"], payload=["v"])
    backlog_df = create_df(
        spark,
        f"k int, v int, {ARRIVAL_DDL}",
        [(1, load_day, day(load_day), 0) for load_day in range(1, 10)],
    )
    backfill_weekly(warehouse, "t", satellite, backlog_df.where("v <= 3"))
    assert [
        report.inserted
        for report in backfill_weekly(warehouse, "t", satellite, backlog_df)
    ] == [4, 2]
    assert backfill_weekly(warehouse, "t", satellite, backlog_df) == []
    assert to_multiset(warehouse.read("t"), "v") == to_multiset(backlog_df, "v")


def test_backfill_resumes_after_last_loaded_week(spark, warehouse):
    satellite = Satellite(key=["k"], payload=["v"])
    backlog_df = create_df(
        spark,
        f"k int, v int, {ARRIVAL_DDL}",
        [(1, load_day, day(load_day), 0) for load_day in (1, 7, 8, 30)],
    )
    assert [
        report.inserted
        for report in backfill_weekly(
            warehouse, "t", satellite, backlog_df.where("v < 8")
        )
    ] == [2]
    resumed_reports = backfill_weekly(warehouse, "t", satellite, backlog_df)
    assert [(report.run_no, report.inserted) for report in resumed_reports] == [
        (2, 1),
        (3, 1),
    ]
    assert backfill_weekly(warehouse, "t", satellite, backlog_df) == []


def test_scratch_data_is_written_to_checkpoint_dir(spark, rows):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = (
        materialize(rows(a=1)).inputFiles()
        + Warehouse(spark).replace("t", rows(a=1)).inputFiles()
    )
    assert len(files) >= 2
    assert all(file.startswith(checkpoint_uri) for file in files)


def test_load_cleans_up_only_its_own_scratch_data(warehouse, rows):
    external_df = materialize(rows(a=1))
    load_scratch_dfs = []

    def build_changes(target_df):
        load_scratch_dfs.append(materialize(external_df))
        return Changes.appending(load_scratch_dfs[0])

    warehouse.apply("t", build_changes)
    assert (
        to_multiset(warehouse.read("t"))
        == to_multiset(external_df)
        == to_multiset([("a", 1)])
    )
    assert not Path(urlparse(load_scratch_dfs[0].inputFiles()[0]).path).exists()


def test_read_source_supports_tables_views_and_files(spark, rows, tmp_path):
    spark.sql("CREATE DATABASE landed")
    rows(a=1).write.saveAsTable("landed.numbers")
    as_view(rows(a=1), "numbers_view")
    rows(a=1).write.csv(str(tmp_path / "csv"), header=True)
    schema = "k string, v bigint"
    source_dfs = [
        read_source(spark, name, schema) for name in ("landed.numbers", "numbers_view")
    ]
    source_dfs.append(
        read_source(spark, str(tmp_path / "csv"), schema, "csv", header="true")
    )
    for source_df in source_dfs:
        assert (source_df.dtypes, to_multiset(source_df)) == (
            [("k", "string"), ("v", "bigint")],
            to_multiset([("a", 1)]),
        )
