"""Tests for table definition models and the CLI that runs them."""

from functools import partial
from graphlib import CycleError

import pytest

from strongroom import (
    Definition,
    Dimension,
    Fact,
    History,
    Hub,
    KeylessFact,
    Lookup,
    Model,
    ModelRun,
    Presence,
    RecordTracking,
    Run,
    Satellite,
    Stage,
    Warehouse,
)
from strongroom.cli import main
from strongroom.functions.times import timestamp
from strongroom.plans.model_file import ModelFile
from strongroom.shop import plain_sql
from strongroom.shop.reports import report
from strongroom.shop.warehouses import definition_driven_load
from strongroom.sources.scratch import materialize
from tests.hostile_landing import write_landing
from tests.support import (
    to_multiset,
    create_landing_database,
    day,
    create_df,
    load_batches,
)

MODEL_TOML = """
[system_columns]
load_time = "loaded"

[sources.sales]
location = "{landing}/sales"
schema = "id int, buyer string, amount int, loaded timestamp_ntz"

[tables.stage_buyer]
kind = "stage"
sources = ["sales"]
virtual = true
columns = ["buyer", "amount"]
hash_keys.buyer_hash = ["buyer"]
change_hashes.dss_change_hash = ["amount"]

[tables.hub_buyer]
kind = "hub"
sources = ["stage_buyer"]
hash_key = "buyer_hash"
business_key = ["buyer"]

[tables.sat_buyer]
kind = "satellite"
sources = ["stage_buyer"]
virtual = true
key = ["buyer_hash"]
payload = ["amount"]

[tables.pit_buyer]
kind = "point_in_time"
sources = ["hub_buyer", "sat_buyer"]
key = ["buyer_hash"]
load_time_columns = ["amount_loaded"]
first = 2024-01-01T00:00:00
last = 2024-01-02T00:00:00
step_days = 1

[tables.dim_buyer]
kind = "dimension"
sources = ["hub_buyer"]
where = "buyer = 'ANN'"
surrogate_key = "buyer_key"
business_key = ["buyer"]

[tables.stage_sale]
kind = "stage"
sources = ["sales"]
delta_target = "fact_sale"
clean = ["buyer"]
lookups = [{ dimension = "dim_buyer", on = ["buyer"], key = "buyer_key", infer_members = true }]

[tables.fact_sale]
kind = "fact"
sources = ["stage_sale"]
columns = ["id", "buyer_key", "amount * 100 AS cents"]
key = ["id"]
payload = ["buyer_key", "cents"]
"""


@pytest.fixture
def land(spark, tmp_path):
    ddl = "id int, buyer string, amount int, loaded timestamp_ntz"
    return (
        lambda *rows: create_df(spark, ddl, rows)
        .write.mode("append")
        .parquet(str(tmp_path / "sales"))
    )


def test_model_loads_tables_and_views_incrementally(spark, warehouse, tmp_path, land):
    model_file = ModelFile.parse(MODEL_TOML)
    read_source = partial(model_file.read_landed, spark, str(tmp_path))
    land((1, "ann", 5, day(1)), (2, None, 6, day(1)))
    ModelRun(model_file.model, warehouse, read_source, Run(1, label="first")).load()
    land((1, "Ann ", 7, day(2)), (3, "bob", 8, day(2)))
    reports = ModelRun(
        model_file.model, warehouse, read_source, Run(2, label="second")
    ).load()

    counts = {load.target: (load.inserted, load.updated) for load in reports}
    assert (counts["stage_sale"], counts["fact_sale"], counts["hub_buyer"]) == (
        (2, 0),
        (1, 1),
        (1, 0),
    )
    assert to_multiset(
        warehouse.read("fact_sale"), "id", "buyer_key", "cents"
    ) == to_multiset([(1, 1, 700), (2, -1, 600), (3, 2, 800)])
    assert to_multiset(spark.table("sat_buyer"), "amount") == to_multiset(
        [(5,), (6,), (7,), (8,)]
    )
    assert warehouse.table("sat_buyer").read_if_exists() is None
    assert warehouse.read("pit_buyer").count() == 3 * 2


@pytest.mark.parametrize("shared_hub", [False, True])
def test_targets_sharing_a_delta_load_independently_in_any_order(
    spark, warehouse, tmp_path, land, shared_hub
):
    def read_source(name):
        df = spark.read.parquet(str(tmp_path / "sales")).withColumnRenamed(
            "loaded", "dss_load_datetime"
        )
        return (
            df
            if name == "sales"
            else df.where("id = 1").withColumn("dss_load_datetime", timestamp(day(99)))
        )

    hash_stage = Stage(hash_keys={"hk": ["id"]})
    tables = {
        "sat": Definition(Satellite(key=["id"], payload=["amount"]), ["stage"]),
        "dim": Definition(
            Dimension(surrogate_key="sk", business_key=["id"], unknown_member=False),
            ["view"],
        ),
        "log": Definition(KeylessFact(payload=["id"], reload=False), ["stage"]),
        "hub": Definition(
            Hub(hash_key="hk", business_key=["id"]),
            ["stage", "ahead"] if shared_hub else ["stage"],
        ),
    }
    stages = {
        "stage": Definition(hash_stage, ["sales"], delta_target="sat"),
        "view": Definition(Stage(), ["stage"], virtual=True),
        "ahead": Definition(
            hash_stage, ["elsewhere"], virtual=True, columns=["-id AS id"]
        ),
    }
    for batch_no, targets in enumerate(
        [["sat", "dim", "hub"], ["log", "sat"], ["sat", "log", "dim", "hub"]], start=1
    ):
        land((batch_no, "ann", 5, day(batch_no)))
        for target in targets:
            ModelRun(Model(tables | stages), warehouse, read_source).load([target])
    for name in tables:
        assert to_multiset(warehouse.read(name).where("id > 0"), "id") == to_multiset(
            [(1,), (2,), (3,)]
        ), name


VIEWS = {
    "event satellite": Satellite(
        key=["k"], payload=["v"], event_time="dss_start_datetime", versioned=True
    ),
    "history": History(key=["k"], payload=["v"]),
    "record tracking": RecordTracking(key=["v"]),
    "presence": Presence(key=["v"]),
    "stage with a lookup in time": Stage(
        lookups=[Lookup("source", ["k"], "v", "version", at="dss_load_datetime")]
    ),
}


@pytest.mark.parametrize("kind", VIEWS)
def test_view_over_large_source_is_not_materialized_and_reflects_new_rows(
    slicing, tmp_path, kind
):
    ddl = "k int, v int, is_full int, " + ", ".join(
        f"dss_{t}_datetime timestamp_ntz" for t in ("load", "start", "end")
    )
    source_table = f"source_of_{kind.replace(' ', '_')}"
    checkpoint_dir = tmp_path / "scratch"

    def append_rows(*days):
        df = create_df(
            slicing,
            ddl,
            [(1, day_no, 0, day(day_no), day(day_no), day(99)) for day_no in days],
        )
        df.write.saveAsTable(source_table, mode="append")

    append_rows(*range(1, 9))
    slicing.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    slicing.conf.set("spark.checkpoint.dir", str(checkpoint_dir))
    model = Model({"view": Definition(VIEWS[kind], ["source"], virtual=True)})
    ModelRun(
        model, Warehouse(slicing, str(tmp_path)), lambda _: slicing.table(source_table)
    ).load()
    append_rows(9, 10)
    assert slicing.table("view").count() == 10 and not checkpoint_dir.exists()


def test_registered_view_reflects_later_targeted_load(spark, warehouse, tmp_path, land):
    tables = {
        "table": Definition(Stage(), ["sales"]),
        "shown": Definition(Stage(), ["table"], virtual=True),
    }
    for batch_no, targets in enumerate([None, ["table"]], start=1):
        land((batch_no, "ann", 5, day(batch_no)))
        ModelRun(
            Model(tables),
            warehouse,
            lambda name: spark.read.parquet(str(tmp_path / name)),
        ).load(targets)
    assert spark.table("shown").count() == 2


AUDITED_PATTERNS = {
    "hub": Hub(hash_key="v", business_key=["k"], match_on_hash=True),
    "satellite": Satellite(key=["k"], payload=["v"]),
    "history": History(key=["k"], payload=["v"]),
    "dimension": Dimension(
        surrogate_key="sk", business_key=["k"], attributes=["v"], unknown_member=False
    ),
    "fact": Fact(key=["k"], payload=["v"]),
    "keyless fact": KeylessFact(payload=["v"], reload=False),
}


@pytest.mark.parametrize("kind", AUDITED_PATTERNS)
def test_inserts_preserve_audit_timestamps_mapped_from_source(spark, kind):
    ddl = "k int, v int, " + ", ".join(
        f"dss_{t}_datetime timestamp_ntz" for t in ("load", "create", "update")
    )
    batches = [
        create_df(
            spark,
            ddl,
            [(1, batch_no, day(batch_no), day(10 + batch_no), day(20 + batch_no))],
        )
        for batch_no in (1, 2)
    ]
    first = (day(11), day(21))
    second = (day(12), day(22))
    updated = (day(11), day(102))
    expected = {
        "history": [updated, second],
        "dimension": [updated],
        "fact": [updated],
    }.get(kind, [first, second])
    assert to_multiset(
        load_batches(AUDITED_PATTERNS[kind], *batches),
        "dss_create_datetime",
        "dss_update_datetime",
    ) == to_multiset(expected)

    staged_df = materialize(Stage(columns=["k", "v"]).rows(batches[0], now=day(50)))
    assert to_multiset(
        load_batches(AUDITED_PATTERNS[kind], staged_df), "dss_create_datetime"
    ) == to_multiset([(day(101),)])


def test_layers_include_only_target_and_its_dependencies():
    model = ModelFile.parse(MODEL_TOML).model
    assert model.layers(["pit_buyer"]) == [
        ["stage_buyer"],
        ["hub_buyer", "sat_buyer"],
        ["pit_buyer"],
    ]
    assert model.layers(["pit_buyer"], upstream=False) == [["pit_buyer"]]


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ('kind = "hub"', 'kind = "hob"', "the kind of hub_buyer"),
        (
            'hash_key = "buyer_hash"',
            'hash_kye = "buyer_hash"',
            "hub_buyer is not a valid hub",
        ),
        (
            'payload = ["amount"]',
            'payload = ["amount", "buyer"]',
            "its change hash covers",
        ),
        ("step_days = 1", "", "pit_buyer is not a valid point_in_time"),
        ('key = ["id"]', 'key = "id"', "key takes a list of columns"),
        ('key = ["id"]', "key = []", "needs a business key"),
        ('sources = ["stage_sale"]', 'sources = ["stage_sail"]', "does not define"),
        (
            'delta_target = "fact_sale"',
            'delta_target = "sat_buyer"',
            "not a stored table",
        ),
        (
            'dimension = "dim_buyer"',
            'dimension = "hub_buyer"',
            "not a stored dimension",
        ),
    ],
)
def test_invalid_model_is_rejected_at_parse_time(old, new, complaint):
    with pytest.raises(ValueError, match=complaint):
        ModelFile.parse(MODEL_TOML.replace(old, new))


def test_model_rejects_circular_dependencies():
    with pytest.raises(CycleError):
        Model({"a": Definition(Stage(), ["b"]), "b": Definition(Stage(), ["a"])})


def test_shop_model_matches_standalone_jobs(spark, tmp_path):
    write_landing(tmp_path, seed=2, rows_per_table=150)
    warehouse = Warehouse(spark.newSession(), str(tmp_path / "warehouse"))
    summary = definition_driven_load(
        warehouse.spark, str(tmp_path), warehouse.folder.path
    ).collect()
    assert all(row.row_count > 0 for row in summary)
    assert all(
        row.inserted == (row.row_count if row.stored_as == "table" else 0)
        for row in summary
    )

    equivalent_jobs = {
        "hist_request_order": (
            "history_load",
            "shop_code, sid, request_id, dss_version, total_price",
        ),
        "sat_stock": (
            "satellite_bitemporal_load",
            "hub_product_key, dss_version, dss_event_datetime",
        ),
        "sat_supply": (
            "satellite_driving_key_load",
            "link_supply_key, dss_load_datetime, dss_sequence_no",
        ),
        "fact_sales": (
            "stage_joined_sources_load",
            "shop_code, order_id, line_no, quantity",
        ),
        "hub_session": (
            "stream_hub_load",
            "hub_session_key, dss_load_datetime, dss_record_source",
        ),
    }
    statements = plain_sql.load_statements()
    for table, (job, columns) in equivalent_jobs.items():
        expected = (
            create_landing_database(tmp_path)
            .sql(f"SELECT {columns} FROM ({statements[job]})")
            .fetchall()
        )
        assert to_multiset(
            report(warehouse.read(table), *columns.split(", "))
        ) == to_multiset(expected), table


def test_cli_loads_shows_and_reports_failure(
    spark, tmp_path, land, capsys, monkeypatch
):
    monkeypatch.setattr("strongroom.cli.build_session", lambda: spark)
    (tmp_path / "model.toml").write_text(MODEL_TOML)
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    load_args = [
        "load",
        str(tmp_path / "model.toml"),
        "hub_buyer",
        "--landing",
        str(tmp_path),
        *warehouse_args,
    ]
    assert main(load_args) == 1
    land((1, "ann", 5, day(1)))
    assert (
        main(load_args)
        == main(["show", "hub_buyer", *warehouse_args])
        == main(["audit", *warehouse_args])
        == main(["jobs"])
        == 0
    )
    output = capsys.readouterr().out
    assert all(
        text in output
        for text in ("ANN", "PATH_NOT_FOUND", "hub_load: Load the product hub")
    )
