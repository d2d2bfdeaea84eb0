"""Data Vault hub and link loads."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strongroom.conventions import DSS
from strongroom.operators.hubs import Link
from strongroom.operators.staging import Stage
from strongroom.plans.warehouse import Run, Warehouse
from strongroom.shop.definitions import (
    CUSTOMER_HUB,
    CUSTOMER_STAGE,
    LINE_HUB_KEYS,
    PRODUCT_HUB,
    PRODUCT_STAGE,
)
from strongroom.shop.landing import (
    CUSTOMER_SOURCES,
    ORDER,
    PRODUCT_SOURCES,
    SUPPLY,
    LandingZone,
)
from strongroom.shop.reports import LINEAGE_COLUMNS, AUDIT_COLUMNS, report
from strongroom.shop.runs import QUARTER_END, iter_cumulative_batches, get_daily_run
from strongroom.sources.audit import LoadReport


def hub_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the product hub, inserting only new products in each run."""
    warehouse = Warehouse(spark, warehouse_dir)
    products_df = PRODUCT_STAGE.rows(
        LandingZone(spark, landing_dir).read("load_product")
    )
    warehouse.table("hub_product").create(
        PRODUCT_HUB.view(products_df).schema, PRODUCT_HUB.layout
    )
    for run, staged_df in iter_cumulative_batches(products_df):
        warehouse.load("hub_product", PRODUCT_HUB, staged_df, run)
    return report(
        warehouse.read("hub_product"),
        *PRODUCT_HUB.key,
        *LINEAGE_COLUMNS,
        DSS.create_time
    )


def load_customer_hub(
    warehouse: Warehouse, landing: LandingZone, source_table: str, run: Run
) -> LoadReport:
    """Load the customer hub from any landing table that has a `customer_id` column."""
    return warehouse.load(
        "hub_customer",
        CUSTOMER_HUB,
        CUSTOMER_STAGE.rows(landing.read(source_table)),
        run,
    )


def hub_multi_source_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the customer hub from three sources, one per daily run. The first to load a key is its record source."""
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for run_number, source_table in enumerate(
        [*CUSTOMER_SOURCES, "load_order_line"], start=1
    ):
        load_customer_hub(warehouse, landing, source_table, get_daily_run(run_number))
    return report(
        warehouse.read("hub_customer"),
        *CUSTOMER_HUB.key,
        *LINEAGE_COLUMNS,
        *AUDIT_COLUMNS
    )


def hub_all_sources_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a product hub from all product sources at once. On a tie, the catalogue is the record source."""
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    hub = replace(PRODUCT_HUB, backdate=True)
    staged_dfs = [
        PRODUCT_STAGE.rows(landing.read(source_table))
        for source_table in PRODUCT_SOURCES
    ]
    compute_changes = partial(
        hub.changes_from_sources, stages=staged_dfs, now=QUARTER_END.time
    )
    warehouse.apply("hub_any_product", compute_changes, QUARTER_END)
    return report(warehouse.read("hub_any_product"), *hub.key, *LINEAGE_COLUMNS)


def link_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the purchase link between customers, products and orders."""
    link = Link(
        hash_key="link_purchase_key", hub_keys=list(LINE_HUB_KEYS), backdate=False
    )
    stage = Stage(
        hash_keys={link.hash_key: (*ORDER, "customer_id", "sku"), **LINE_HUB_KEYS}
    )
    warehouse = Warehouse(spark, warehouse_dir)
    for run, lines_df in iter_cumulative_batches(
        LandingZone(spark, landing_dir).read("load_order_line")
    ):
        warehouse.load("link_purchase", link, stage.rows(lines_df), run)
    return report(
        warehouse.read("link_purchase"), *link.key, *LINEAGE_COLUMNS, DSS.create_time
    )


def link_business_key_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the product-supplier link by business key, first from price lists and then from purchasing data."""
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    link = Link(hash_key="link_supply_key", business_key=SUPPLY)
    stage = Stage(hash_keys={link.hash_key: SUPPLY})
    for run_number, source_table in enumerate(
        ["load_price_feed", "load_product_supplier"], start=1
    ):
        warehouse.load(
            "link_supply",
            link,
            stage.rows(landing.read(source_table)),
            get_daily_run(run_number),
        )
    return report(
        warehouse.read("link_supply"), *link.key, *LINEAGE_COLUMNS, *AUDIT_COLUMNS
    )
