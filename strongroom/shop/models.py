"""Jobs defined as small models, whose tables declare their sources and joins and load through one entry point."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strongroom.conventions import DSS
from strongroom.operators.dimensions import Dimension
from strongroom.operators.facts import Fact
from strongroom.operators.history import History
from strongroom.operators.hubs import Hub, Link
from strongroom.operators.joins import Join
from strongroom.operators.picking import keep_latest
from strongroom.operators.satellites import Satellite
from strongroom.operators.staging import Stage
from strongroom.operators.timelines import get_current_satellite_rows
from strongroom.plans.model import Definition, Model, ModelRun
from strongroom.plans.warehouse import Run, Warehouse
from strongroom.shop.landing import (
    CUSTOMER,
    LINE,
    ORDER,
    PRODUCT,
    REQUEST,
    SESSION,
    LandingZone,
)
from strongroom.shop.reports import (
    AUDIT_COLUMNS,
    union_with_label,
    report,
    union_vault_tables,
)
from strongroom.shop.runs import RUNS, filter_landed_by_run, filter_new_in_run


def vault_mart_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a sales fact table by joining the current rows of two satellites, also exposed as the `sales_now` view.

    A joined row keeps its order line's load time, so a new list price does not restate previously sold lines.
    """
    line_satellite = Satellite(
        key=["hub_line_key"], payload=["hub_product_key", "quantity", "unit_price"]
    )
    price_satellite = Satellite(key=["hub_product_key"], payload=["list_price"])
    fact = Fact(
        key=line_satellite.key,
        payload=[*line_satellite.payload, *price_satellite.payload],
        tracked=[DSS.load_time],
    )
    define_priced_lines = partial(
        Definition,
        sources=["sat_sale_line_current"],
        joins=[
            Join("sat_list_price_current", price_satellite.key, price_satellite.payload)
        ],
        columns=[*fact.key, *fact.payload],
    )
    line_stage = Stage(hash_keys={"hub_line_key": LINE, "hub_product_key": PRODUCT})
    tables = {
        "stage_sale_line": Definition(line_stage, ["load_order_line"], virtual=True),
        "stage_list_price": Definition(
            Stage(hash_keys={"hub_product_key": PRODUCT}),
            ["load_product"],
            virtual=True,
        ),
        "sat_sale_line": Definition(line_satellite, ["stage_sale_line"]),
        "sat_list_price": Definition(
            price_satellite,
            ["stage_list_price"],
            where="shop_code != '-1' AND sku != '-1'",
        ),
        "sat_sale_line_current": Definition(
            partial(get_current_satellite_rows, key=line_satellite.key),
            ["sat_sale_line"],
            True,
        ),
        "sat_list_price_current": Definition(
            partial(get_current_satellite_rows, key=price_satellite.key),
            ["sat_list_price"],
            True,
        ),
        "sales_now": define_priced_lines(Stage(), virtual=True),
        "fact_priced_line": define_priced_lines(fact),
    }
    warehouse = _load_in_runs(
        Model(tables),
        LandingZone(spark, landing_dir),
        warehouse_dir,
        filter_landed_by_run,
    )
    return report(
        warehouse.read("fact_priced_line"),
        *fact.key,
        *fact.payload,
        DSS.load_time,
        DSS.update_time,
    )


def business_vault_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive an order-session-customer link and a sale satellite from orders joined with their lines.

    The full outer join ensures that an order present in only one of the two sources still counts as a sale.
    """
    order_key = ["hub_order_key"]
    hub_hash_keys = {"hub_session_key": SESSION, "hub_customer_key": CUSTOMER}
    vault_tables = {
        "link_sale": Link(
            hash_key="link_sale_key",
            hub_keys=[*order_key, *hub_hash_keys],
            backdate=False,
            match_on_hash=True,
        ),
        "sat_sale": Satellite(key=order_key, payload=["total_price", "ordered_at"]),
    }
    line_columns = [
        *CUSTOMER,
        "order_datetime",
        *(f"{name} AS line_{name}" for name in ORDER),
    ]
    define_sales = partial(
        Definition,
        sources=["last_order"],
        joins=[
            Join(
                "last_order_line",
                order_key,
                line_columns,
                how="full",
                newest_load_time=True,
            )
        ],
        columns=[
            *(
                *order_key,
                "sid",
                *CUSTOMER,
                "total_price",
                "coalesce(times, order_datetime) AS ordered_at",
            ),
            *(f"coalesce({name}, line_{name}) AS {name}" for name in ORDER),
        ],
    )
    define_latest_per_order = partial(
        Definition,
        partial(keep_latest, key=order_key),
        hash_keys={"hub_order_key": ORDER},
    )
    tables = {
        "last_order": define_latest_per_order(
            ["load_request_order"], columns=[*ORDER, "sid", "times", "total_price"]
        ),
        "last_order_line": define_latest_per_order(
            ["load_order_line"], columns=[*ORDER, *CUSTOMER, "order_datetime"]
        ),
        "link_sale": define_sales(
            vault_tables["link_sale"],
            hash_keys={"link_sale_key": (*ORDER, "sid", *CUSTOMER), **hub_hash_keys},
        ),
        "sat_sale": define_sales(vault_tables["sat_sale"]),
    }
    warehouse = _load_in_runs(
        Model(tables),
        LandingZone(spark, landing_dir),
        warehouse_dir,
        filter_landed_by_run,
    )
    return report(
        union_vault_tables(warehouse, vault_tables),
        "target",
        "hash_key",
        DSS.load_time,
        "total_price",
        "ordered_at",
    )


def warehouse_migration_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Migrate orders from another system into five table types, preserving their create and update timestamps."""
    payload = ["total_price"]
    audit_exprs = [
        f"coalesce(times, {DSS.load_time}) AS {DSS.create_time}",
        f"{DSS.load_time} AS {DSS.update_time}",
    ]
    hub = Hub(hash_key="hub_request_key", business_key=REQUEST, backdate=False)
    stage = Stage(
        columns=[*REQUEST, *payload, *audit_exprs],
        key=[*REQUEST, DSS.load_time],
        hash_keys={hub.hash_key: REQUEST},
    )
    dimension = Dimension(
        surrogate_key="dim_order_key",
        business_key=REQUEST,
        attributes=payload,
        tracked=payload,
    )
    targets = {
        "hub": hub,
        "satellite": Satellite(key=hub.key, payload=payload),
        "history": History(key=REQUEST, payload=payload, tracked=payload),
        "dimension": dimension,
        "fact": Fact(key=REQUEST, payload=payload, tracked=payload),
    }
    tables = {
        f"migrated_{table_type}": Definition(pattern, ["stage_migration"])
        for table_type, pattern in targets.items()
    }
    model = Model(
        {"stage_migration": Definition(stage, ["load_request_order"]), **tables}
    )
    warehouse = _load_in_runs(
        model, LandingZone(spark, landing_dir), warehouse_dir, filter_new_in_run
    )

    migrated_dfs = {
        table_type: warehouse.read(name) for table_type, name in zip(targets, tables)
    }
    combined_df = union_with_label(
        "target",
        migrated_dfs | {"dimension": dimension.members(migrated_dfs["dimension"])},
    )
    return report(
        combined_df, "target", *REQUEST, DSS.load_time, *payload, *AUDIT_COLUMNS
    )


def _load_in_runs(
    model: Model,
    landing: LandingZone,
    warehouse_dir: str | None,
    filter_for_run: Callable[[Run, DataFrame], DataFrame],
) -> Warehouse:
    """Load the whole model once per run, applying `filter_for_run` to each landing table."""
    warehouse = Warehouse(landing.spark, warehouse_dir)

    def read_batch(run: Run, table_name: str) -> DataFrame:
        return filter_for_run(run, landing.read(table_name))

    for run in RUNS:
        ModelRun(model, warehouse, partial(read_batch, run), run).load()
    return warehouse
