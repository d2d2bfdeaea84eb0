"""The vault's satellites, and record tracking."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.conventions import DSS
from strongroom.functions.times import week_start
from strongroom.operators.satellites import Satellite, flag_consecutive_duplicates
from strongroom.operators.sizing import materialize_if_large, allow_materialization
from strongroom.operators.staging import Stage, check_hash_coverage
from strongroom.operators.tracking import RecordTracking
from strongroom.plans.backfill import backfill_weekly
from strongroom.plans.warehouse import Warehouse
from strongroom.shop.definitions import (
    CUSTOMER_PAYLOAD,
    CUSTOMER_STAGE,
    LINE_STATE,
    PRODUCT_STAGE,
    STOCK_EVENT_SATELLITE,
    STOCK_SATELLITE,
    SUPPLY_SATELLITE,
    SUPPLY_STAGE,
)
from strongroom.shop.landing import (
    CUSTOMER_SOURCES,
    LINE,
    ORDER,
    PRODUCT,
    SESSION,
    LandingZone,
)
from strongroom.shop.reports import LINEAGE_COLUMNS, union_with_label, report
from strongroom.shop.runs import (
    iter_cumulative_batches,
    get_daily_run,
    iter_incremental_batches,
)


def satellite_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each session's page changes. Crawler traffic gives this satellite the most key skew."""
    satellite = Satellite(key=["hub_session_key"], payload=["search_engine", "url"])
    stage = Stage(sequenced=True, hash_keys={"hub_session_key": SESSION})
    warehouse = Warehouse(spark, warehouse_dir)
    for run, staged_df in iter_cumulative_batches(
        stage.rows(LandingZone(spark, landing_dir).read("load_web_request"))
    ):
        warehouse.load("sat_session_page", satellite, staged_df, run)
    columns = [
        *satellite.key,
        *satellite.payload,
        *LINEAGE_COLUMNS,
        DSS.change_hash,
        DSS.start_time,
        DSS.create_time,
    ]
    return report(warehouse.read("sat_session_page"), *columns)


def satellite_versioned_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load product attribute changes, continuing from the existing version numbers."""
    payload = ["product_name", "brand", "category_code", "list_price", "description"]
    satellite = Satellite(key=["hub_product_key"], payload=payload, versioned=True)
    warehouse = Warehouse(spark, warehouse_dir)
    for run, products_df in iter_cumulative_batches(
        LandingZone(spark, landing_dir).read("load_product")
    ):
        warehouse.load("sat_product", satellite, PRODUCT_STAGE.rows(products_df), run)
    columns = [
        *satellite.key,
        *payload,
        *LINEAGE_COLUMNS,
        DSS.change_hash,
        DSS.start_time,
        DSS.version,
        DSS.create_time,
    ]
    return report(warehouse.read("sat_product"), *columns)


def satellite_bitemporal_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load stock reports that change a quantity in either arrival order or event-time order."""
    satellite = replace(STOCK_EVENT_SATELLITE, versioned=True)
    warehouse = Warehouse(spark, warehouse_dir)
    stock_df = PRODUCT_STAGE.rows(
        LandingZone(spark, landing_dir).read("load_product_stock")
    )
    warehouse.load("sat_stock_event", satellite, stock_df)
    columns = [
        *satellite.key,
        *satellite.payload,
        DSS.event_time,
        *LINEAGE_COLUMNS,
        DSS.change_hash,
        DSS.start_time,
    ]
    return report(warehouse.read("sat_stock_event"), *columns, DSS.version)


def satellite_bitemporal_incremental_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the event-time stock satellite in two runs, comparing late-arriving reports with existing rows."""
    satellite = replace(STOCK_EVENT_SATELLITE, versioned=True)
    warehouse = Warehouse(spark, warehouse_dir)
    for run, stock_df in iter_incremental_batches(
        LandingZone(spark, landing_dir).read("load_product_stock")
    ):
        warehouse.load("sat_stock_by_run", satellite, PRODUCT_STAGE.rows(stock_df), run)
    columns = [
        *satellite.key,
        *satellite.payload,
        DSS.event_time,
        *DSS.arrival,
        DSS.version,
    ]
    return report(warehouse.read("sat_stock_by_run"), *columns)


def satellite_late_source_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load CRM data into a satellite already populated from the shops, inserting older rows between existing ones."""
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    satellite = Satellite(key=["hub_customer_key"], payload=["city", "segment"])
    for run_number, source in enumerate(CUSTOMER_SOURCES, start=1):
        warehouse.load(
            "sat_customer",
            satellite,
            CUSTOMER_STAGE.rows(landing.read(source)),
            get_daily_run(run_number),
        )
    return report(
        warehouse.read("sat_customer"),
        *satellite.key,
        *satellite.payload,
        *LINEAGE_COLUMNS,
        DSS.create_time,
    )


def satellite_driving_key_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load product suppliers. Business time is tracked per product, so a return to a previous supplier is kept."""
    warehouse = Warehouse(spark, warehouse_dir)
    supply_df = SUPPLY_STAGE.rows(
        LandingZone(spark, landing_dir).read("load_product_supplier")
    )
    warehouse.load("sat_supply", SUPPLY_SATELLITE, supply_df)
    columns = [
        *SUPPLY_STAGE.hash_keys,
        *SUPPLY_SATELLITE.payload,
        DSS.event_time,
        *DSS.arrival,
        DSS.change_hash,
    ]
    return report(warehouse.read("sat_supply"), *columns)


def satellite_multi_active_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load order lines into a multi-active satellite on the order hash key, versioning each line separately."""
    satellite = Satellite(
        key=["hub_order_key", "line_no"], payload=LINE_STATE, versioned=True
    )
    stage = Stage(clean=LINE, hash_keys={"hub_order_key": ORDER})
    warehouse = Warehouse(spark, warehouse_dir)
    for run, lines_df in iter_cumulative_batches(
        LandingZone(spark, landing_dir).read("load_order_line")
    ):
        warehouse.load("sat_order_lines", satellite, stage.rows(lines_df), run)
    columns = [*satellite.key, *LINE_STATE, DSS.load_time, DSS.change_hash, DSS.version]
    return report(warehouse.read("sat_order_lines"), *columns)


def satellite_split_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split one customer stage into contact and profile satellites, so each stores only changes to its own payload."""
    payload_groups = {
        "contact": ["city", "email", "full_name"],
        "profile": ["birth_date", "newsletter", "segment"],
    }
    stage = replace(
        CUSTOMER_STAGE,
        change_hashes={
            f"{group}_hash": payload for group, payload in payload_groups.items()
        },
    )
    check_hash_coverage(CUSTOMER_PAYLOAD, stage.change_hashes)
    satellites = {
        f"sat_customer_{group}": Satellite(
            key=["hub_customer_key"], payload=payload, change_hash=f"{group}_hash"
        )
        for group, payload in payload_groups.items()
    }
    warehouse = Warehouse(spark, warehouse_dir)
    for run, customers_df in iter_incremental_batches(
        LandingZone(spark, landing_dir).read("load_shop_customer")
    ):
        warehouse.load_all(
            satellites,
            warehouse.replace("stage_shop_customer", stage.rows(customers_df), run),
            run,
        )
    combined_df = union_with_label(
        "satellite",
        {
            group: warehouse.read(name)
            for group, name in zip(payload_groups, satellites)
        },
    )
    return report(
        combined_df, "satellite", "hub_customer_key", DSS.load_time, DSS.change_hash
    )


def satellite_schema_change_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add `delivery_date` to the order line satellite's schema between two runs, without creating spurious versions.

    Each of the three steps has a label, so a restart or rerun skips completed steps.
    """
    old_satellite = Satellite(key=["hub_line_key"], payload=LINE_STATE, versioned=True)
    new_satellite = replace(old_satellite, payload=[*LINE_STATE, "delivery_date"])
    staged_df = Stage(hash_keys={"hub_line_key": LINE}).rows(
        LandingZone(spark, landing_dir).read("load_order_line")
    )
    (first_run, first_batch_df), (second_run, second_batch_df) = (
        iter_incremental_batches(staged_df)
    )

    warehouse = Warehouse(spark, warehouse_dir)
    table_name = "sat_line_state"
    warehouse.load(
        table_name, old_satellite, first_batch_df, replace(first_run, label="first-run")
    )
    migrate_schema = partial(new_satellite.carry_over, added={"delivery_date": "date"})
    warehouse.apply(
        table_name, migrate_schema, replace(second_run, label="add-delivery-date")
    )
    warehouse.load(
        table_name,
        new_satellite,
        second_batch_df,
        replace(second_run, label="second-run"),
    )
    columns = [
        *new_satellite.key,
        *new_satellite.payload,
        DSS.load_time,
        DSS.change_hash,
        DSS.version,
        DSS.create_time,
    ]
    return report(warehouse.read(table_name), *columns)


@allow_materialization()
def satellite_compaction(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag and remove consecutive duplicates in a stock satellite whose daily loads ignored existing rows."""
    stock_df = PRODUCT_STAGE.rows(
        LandingZone(spark, landing_dir).read("load_product_stock")
    )
    # Adding the load date to the key simulates loads that deduplicate only within their own day.
    daily_satellite = replace(STOCK_SATELLITE, key=[*STOCK_SATELLITE.key, "load_date"])
    satellite_df = daily_satellite.view(
        stock_df.withColumn("load_date", F.col(DSS.load_time).cast("date"))
    )
    warehouse = Warehouse(spark, warehouse_dir)
    stored_df = warehouse.replace("sat_stock_daily", satellite_df.drop("load_date"))
    flagged_df = materialize_if_large(
        flag_consecutive_duplicates(stored_df, STOCK_SATELLITE.key)
    )
    warehouse.replace(
        "sat_stock_daily", flagged_df.where("NOT is_repeat").drop("is_repeat")
    )
    return report(
        flagged_df,
        *STOCK_SATELLITE.key,
        DSS.load_time,
        *STOCK_SATELLITE.payload,
        "is_repeat",
        DSS.version,
    )


def satellite_bitemporal_backfill(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the event-time stock satellite in weekly batches. A restart resumes at the next unprocessed week."""
    warehouse = Warehouse(spark, warehouse_dir)
    satellite = replace(STOCK_EVENT_SATELLITE, key=PRODUCT)
    stock_df = LandingZone(spark, landing_dir).cleaned("load_product_stock", PRODUCT)
    backfill_weekly(warehouse, "sat_stock_weekly", satellite, stock_df)
    run_week = week_start(F.col(DSS.load_time)).alias("run_week")
    columns = [*PRODUCT, *satellite.payload, DSS.event_time, *DSS.arrival, run_week]
    return report(warehouse.read("sat_stock_weekly"), *columns)


def record_tracking_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track when each product appears, disappears and reappears across full assortment extracts."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run, extracts_df in iter_incremental_batches(
        LandingZone(spark, landing_dir).cleaned("load_assortment", PRODUCT)
    ):
        warehouse.load(
            "sat_product_tracking", RecordTracking(key=PRODUCT), extracts_df, run
        )
    return report(
        warehouse.read("sat_product_tracking"),
        *PRODUCT,
        DSS.load_time,
        DSS.is_active,
        DSS.is_full,
    )
