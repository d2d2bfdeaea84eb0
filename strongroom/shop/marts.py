"""Data Vault marts: historical snapshots, as-of lookups, and the point-in-time and bridge tables that speed them up."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.conventions import DSS, MAX_TIME, MIN_TIME
from strongroom.functions.columns import sum_or_zero, union_all
from strongroom.functions.hashing import hash_key, zero_hash
from strongroom.functions.times import timestamp
from strongroom.operators.declared import REJECTED_FOR, parse_and_validate
from strongroom.operators.hubs import Hub
from strongroom.operators.lookups import Timeline, as_of_lookup
from strongroom.operators.picking import keep_first_per_key
from strongroom.operators.satellites import Satellite
from strongroom.operators.sizing import allow_materialization
from strongroom.operators.snapshots import (
    SnapshotCalendar,
    build_as_of_snapshot,
    build_point_in_time,
    read_point_in_time,
)
from strongroom.operators.staging import Stage, normalize_keys, filter_complete_keys
from strongroom.operators.survivorship import build_golden_record
from strongroom.operators.timelines import (
    find_contiguous_periods,
    find_restatements,
    get_current_satellite_rows,
)
from strongroom.operators.tracking import Presence
from strongroom.plans.warehouse import Warehouse
from strongroom.shop.definitions import (
    EVENT_ORDER,
    PRICE_LIST,
    PRICE_SATELLITE,
    PRODUCT_STAGE,
    STOCK_SATELLITE,
)
from strongroom.shop.landing import (
    CUSTOMER,
    CUSTOMER_SOURCES,
    LINE,
    ORDER,
    PRODUCT,
    SUPPLY,
    LandingZone,
)
from strongroom.shop.reports import report
from strongroom.shop.runs import QUARTER_END, QUARTER_START

WEEKLY_SNAPSHOT_CALENDAR = SnapshotCalendar(
    QUARTER_START, QUARTER_END.time, timedelta(weeks=1)
)


def current_state_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build a user hub and a state satellite, then count users and versions per current state."""
    stage = Stage(
        where="ts IS NOT NULL",
        columns=[
            "user_id",
            "coalesce(event_type, '') AS event_type",
            "event_id",
            f"ts AS {DSS.load_time}",
        ],
        hash_keys={"hub_user_key": ["user_id"]},
    )
    hub = Hub(hash_key="hub_user_key", business_key=["user_id"])
    state_satellite = Satellite(
        key=[hub.hash_key],
        payload=["event_type"],
        versioned=True,
        tie_order=["event_id", "event_type"],
    )
    staged_df = stage.rows(LandingZone(spark, landing_dir).read("events"))
    users_df = (
        hub.view(staged_df)
        .select(*hub.key)
        .join(
            get_current_satellite_rows(
                state_satellite.view(staged_df), state_satellite.key
            ),
            hub.hash_key,
        )
    )
    return users_df.groupBy("event_type").agg(
        F.count("*").alias("user_count"), F.sum(DSS.version).alias("version_count")
    )


def point_in_time_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a point-in-time table of the price and stock satellite rows in effect for each product each Monday."""
    landing = LandingZone(spark, landing_dir)
    key = PRICE_SATELLITE.key
    products_df, stock_df = (
        PRODUCT_STAGE.rows(landing.read(name))
        for name in ("load_product", "load_product_stock")
    )
    satellite_dfs = {
        "price_load_datetime": PRICE_SATELLITE.view(products_df),
        "stock_load_datetime": STOCK_SATELLITE.view(stock_df),
    }
    pit_df = build_point_in_time(
        products_df.select(*key).union(stock_df.select(*key)),
        satellite_dfs,
        key,
        WEEKLY_SNAPSHOT_CALENDAR,
    )
    return report(Warehouse(spark, warehouse_dir).replace("pit_product", pit_df), "*")


def point_in_time_report(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each Monday's stock value at list prices, joining both satellites through a point-in-time table."""
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    key = PRICE_SATELLITE.key

    def load_satellite(
        table_name: str, satellite: Satellite, source_table: str
    ) -> DataFrame:
        warehouse.load(
            table_name, satellite, PRODUCT_STAGE.rows(landing.read(source_table))
        )
        return warehouse.read(table_name).select(
            *key, DSS.load_time, *satellite.payload
        )

    satellite_dfs = {
        "price_load_datetime": load_satellite(
            "sat_product_price", PRICE_SATELLITE, "load_product"
        ),
        "stock_load_datetime": load_satellite(
            "sat_product_stock", STOCK_SATELLITE, "load_product_stock"
        ),
    }
    pit_df = build_point_in_time(
        union_all(df.select(*key) for df in satellite_dfs.values()),
        satellite_dfs,
        key,
        WEEKLY_SNAPSHOT_CALENDAR,
    )
    quantity = F.col("displayable_quantity")
    return (
        read_point_in_time(pit_df, satellite_dfs, key)
        .groupBy(DSS.snapshot_time)
        .agg(
            F.count("list_price").alias("priced_products"),
            F.count_if(quantity > 0).alias("stocked_products"),
            sum_or_zero(quantity * F.col("list_price")).alias("stock_value"),
        )
    )


@allow_materialization()
def vault_as_of_snapshot(
    spark: SparkSession, landing_dir: str, moment: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return each product's price, stock and assortment status as known at `moment`."""
    landing = LandingZone(spark, landing_dir)
    products_df, stock_df, assortment_df = (
        landing.cleaned(name, PRODUCT)
        for name in ("load_product", "load_product_stock", "load_assortment")
    )
    product_keys_df = union_all(
        df.select(*PRODUCT, DSS.load_time)
        for df in (products_df, stock_df, assortment_df)
    )
    presence_df = Presence(key=PRODUCT).view(
        assortment_df.where(F.col(DSS.load_time) <= timestamp(moment))
    )
    satellite_dfs = [
        products_df.select(*PRODUCT, *DSS.arrival, "list_price"),
        stock_df.select(*PRODUCT, *DSS.arrival, "displayable_quantity"),
        presence_df.select(
            *PRODUCT, F.col("status_since").alias(DSS.load_time), DSS.is_active
        ),
    ]
    return build_as_of_snapshot(product_keys_df, satellite_dfs, PRODUCT, moment)


@allow_materialization()
def bitemporal_stock_lookup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Look up each order line's stock at order time, both as known to the warehouse and as of event time."""
    landing = LandingZone(spark, landing_dir)
    stock_df = filter_complete_keys(
        landing.cleaned("load_product_stock", PRODUCT), PRODUCT
    )
    value_columns = ["displayable_quantity"]
    enriched_df = as_of_lookup(
        landing.order_lines("order_datetime").select(*LINE, "sku", "order_datetime"),
        PRODUCT,
        "order_datetime",
        known=Timeline(
            stock_df,
            F.greatest(DSS.event_time, DSS.load_time),
            EVENT_ORDER,
            value_columns,
        ),
        actual=Timeline(stock_df, DSS.event_time, EVENT_ORDER, value_columns),
    )
    quantity_exprs = (
        f"{timeline}.displayable_quantity AS {timeline}_quantity"
        for timeline in ("known", "actual")
    )
    return enriched_df.selectExpr(*LINE, "sku", "order_datetime", *quantity_exprs)


@allow_materialization()
def order_line_cost_lookup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Look up the cost price valid on each line's order date. Where price lists overlap, use the latest `valid_to`."""
    landing = LandingZone(spark, landing_dir)
    valid_df = parse_and_validate(landing.read("load_price_feed"), PRICE_LIST).where(
        F.col(REJECTED_FOR).isNull()
    )
    prices_df = filter_complete_keys(normalize_keys(valid_df, SUPPLY), PRODUCT)
    prices_df = prices_df.withColumn(
        "valid_to", F.coalesce("valid_to", F.lit(MAX_TIME.date()))
    )
    price_timeline = Timeline(
        prices_df,
        "valid_from",
        ["valid_to", *DSS.arrival],
        ["supplier_code", "cost_price"],
    )
    lines_df = landing.order_lines("order_datetime").withColumn(
        "order_date", F.col("order_datetime").cast("date")
    )
    enriched_df = as_of_lookup(
        lines_df.select(*LINE, "sku", "order_date"),
        PRODUCT,
        "order_date",
        price=price_timeline,
    )
    effective_price = F.when(
        F.col("price.valid_to") >= F.col("order_date"), F.col("price")
    )
    return enriched_df.select(
        *LINE,
        "sku",
        "order_date",
        *(effective_price[name].alias(name) for name in price_timeline.values),
    )


@allow_materialization()
def order_supplier_bridge(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a bridge table linking each order line to its product and that product's supplier at order time."""
    landing = LandingZone(spark, landing_dir)
    supply_df = filter_complete_keys(
        landing.cleaned("load_product_supplier", SUPPLY), PRODUCT
    )
    supply_df = supply_df.withColumn(
        "hub_supplier_key", hash_key(supply_df, ["supplier_code"])
    )
    # Backdate each product's first supply row so that earlier orders also match it.
    backdated_df = keep_first_per_key(supply_df, PRODUCT, EVENT_ORDER).withColumn(
        "since", timestamp(MIN_TIME)
    )
    supply_history_df = supply_df.withColumn(
        "since", F.col(DSS.event_time)
    ).unionByName(backdated_df)
    supply_timeline = Timeline(
        supply_history_df, "since", EVENT_ORDER, ["hub_supplier_key", DSS.is_active]
    )

    lines_df = landing.order_lines("order_datetime").select(
        *LINE, "sku", "order_datetime"
    )
    enriched_df = as_of_lookup(
        lines_df, PRODUCT, "order_datetime", supply=supply_timeline
    )
    active_supplier_key = F.when(
        ~F.col("supply")[DSS.is_active].eqNullSafe(0), F.col("supply.hub_supplier_key")
    )
    bridge_df = enriched_df.select(
        *LINE,
        hash_key(enriched_df, ORDER).alias("hub_order_key"),
        hash_key(enriched_df, PRODUCT).alias("hub_product_key"),
        F.coalesce(active_supplier_key, zero_hash()).alias("hub_supplier_key"),
    )
    return report(
        Warehouse(spark, warehouse_dir).replace("bridge_order_supplier", bridge_df), "*"
    )


def stock_out_periods(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each product's contiguous out-of-stock periods and the restock that ended each one."""
    stock_df = (
        LandingZone(spark, landing_dir)
        .cleaned("load_product_stock", PRODUCT)
        .drop(DSS.record_source)
    )
    quantity = F.col("displayable_quantity")
    periods_df = find_contiguous_periods(
        stock_df.where(quantity.isNotNull()),
        PRODUCT,
        DSS.event_time,
        quantity <= 0,
        ["displayable_quantity"],
    )
    return periods_df.select(
        *PRODUCT,
        F.col("period_start").alias("out_from"),
        F.col("ended_by")[DSS.event_time].alias("back_at"),
        F.col("ended_by.displayable_quantity").alias("restocked_quantity"),
        F.col("row_count").alias("report_count"),
    )


@allow_materialization()
def late_event_restatements(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List each product's batches with late-arriving stock reports, and the time from which downstream tables are stale."""
    restatements_df = find_restatements(
        LandingZone(spark, landing_dir).cleaned("load_product_stock", PRODUCT),
        PRODUCT,
        DSS.event_time,
    )
    return report(
        restatements_df,
        *PRODUCT,
        DSS.load_time,
        "known_until",
        "restate_from",
        "late_count",
        "row_count",
    )


def customer_best_record(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build a golden record per customer from shop and CRM data, taking the latest usable value of each attribute."""
    landing = LandingZone(spark, landing_dir)
    attributes = ["full_name", "email", "city", "segment", "birth_date"]
    golden_records_df = build_golden_record(
        [landing.customers(name) for name in CUSTOMER_SOURCES], CUSTOMER, attributes
    )
    return report(
        golden_records_df,
        *CUSTOMER,
        *attributes,
        "email_source",
        DSS.load_time,
        "source_count",
    )
