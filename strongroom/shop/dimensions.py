"""Dimension jobs for the star schema."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.conventions import DSS
from strongroom.functions.text import empty_as_null
from strongroom.operators.dimensions import Dimension
from strongroom.operators.facts import KeylessFact
from strongroom.operators.history import History
from strongroom.operators.lookups import dimension_lookup, range_lookup
from strongroom.operators.sizing import materialize_if_large, allow_materialization
from strongroom.operators.staging import Stage, filter_complete_keys
from strongroom.operators.timelines import merge_timelines
from strongroom.plans.warehouse import Warehouse
from strongroom.shop.definitions import LINE_STATE, PRODUCT_DIMENSION
from strongroom.shop.landing import (
    CUSTOMER,
    CUSTOMER_SOURCES,
    LINE,
    PRODUCT,
    SESSION,
    LandingZone,
)
from strongroom.shop.reports import (
    SYSTEM_INTERVAL_COLUMNS,
    AUDIT_COLUMNS,
    union_with_label,
    report,
)
from strongroom.shop.runs import (
    RUNS,
    iter_cumulative_batches,
    get_daily_run,
    iter_incremental_batches,
    filter_new_in_run,
)


def stage_products(landing: LandingZone) -> DataFrame:
    """Stage catalogue rows that have a complete business key, adding the product dimension's change hash."""
    stage = Stage(
        clean=PRODUCT, change_hashes={DSS.change_hash: PRODUCT_DIMENSION.attributes}
    )
    return filter_complete_keys(stage.rows(landing.read("load_product")), PRODUCT)


def dimension_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the product dimension (SCD Type 1): assign surrogate keys to new products and overwrite changed ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run, staged_df in iter_incremental_batches(
        stage_products(LandingZone(spark, landing_dir))
    ):
        warehouse.load("dim_product", PRODUCT_DIMENSION, staged_df, run)
    columns = [
        PRODUCT_DIMENSION.surrogate_key,
        *PRODUCT,
        *PRODUCT_DIMENSION.attributes,
        DSS.load_time,
        *AUDIT_COLUMNS,
    ]
    return report(warehouse.read("dim_product"), *columns, as_text=[DSS.load_time])


def dimension_supplied_key_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load shop then CRM accounts with `customer_id` as surrogate key, overwriting members whose load time differs."""
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    dimension = Dimension(
        surrogate_key="dim_customer_key",
        business_key=CUSTOMER,
        attributes=["full_name", "city", "segment"],
        supplied_key="customer_id",
        unknown_member=False,
    )
    for run_number, source in enumerate(CUSTOMER_SOURCES, start=1):
        warehouse.load(
            "dim_account",
            dimension,
            landing.customers(source),
            get_daily_run(run_number),
        )
    columns = [
        dimension.surrogate_key,
        *CUSTOMER,
        *dimension.attributes,
        DSS.load_time,
        *AUDIT_COLUMNS,
    ]
    return report(warehouse.read("dim_account"), *columns)


def surrogate_key_assignment(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign sessions stable, consecutive surrogate keys from 1 and return a dimension snapshot for each run."""
    dimension = Dimension(
        surrogate_key="dim_session_key", business_key=SESSION, unknown_member=False
    )
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = {}
    for run, requests_df in iter_cumulative_batches(
        LandingZone(spark, landing_dir).cleaned("load_web_request", SESSION)
    ):
        warehouse.load("dim_session", dimension, requests_df.select(*SESSION), run)
        snapshots[run.number] = warehouse.read("dim_session")
    return report(
        union_with_label("run_no", snapshots),
        "run_no",
        *SESSION,
        dimension.surrogate_key,
    )


def late_arriving_dimension(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track customers who order before their account arrives, using inferred members to reserve surrogate keys."""
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    surrogate_key = "dim_customer_key"
    dimension = Dimension(
        surrogate_key=surrogate_key,
        business_key=CUSTOMER,
        attributes=["segment"],
        inferred_flag="was_inferred",
    )
    accounts_df = Stage(change_hashes={DSS.change_hash: dimension.attributes}).rows(
        landing.customers()
    )
    fact = KeylessFact(payload=[surrogate_key, *LINE, *LINE_STATE], reload=False)
    for run in RUNS:
        warehouse.load("dim_buyer", dimension, filter_new_in_run(run, accounts_df), run)
        lines_df = filter_new_in_run(run, landing.customers("load_order_line"))
        warehouse.infer_members("dim_buyer", dimension, lines_df, run)
        keyed_lines_df = dimension_lookup(
            lines_df, warehouse.read("dim_buyer"), CUSTOMER, surrogate_key
        )
        # This fact table has no key to deduplicate on, so the run label makes the load idempotent.
        warehouse.load(
            "fact_line_delivery",
            fact,
            keyed_lines_df,
            replace(run, label=f"run-{run.number}"),
        )

    fact_counts_df = (
        warehouse.read("fact_line_delivery")
        .groupBy(surrogate_key)
        .agg(F.count("*").alias("fact_rows"))
    )
    member_state = F.when(dimension.is_placeholder(), "placeholder").when(
        F.col("was_inferred"), "completed"
    )
    return (
        dimension.members(warehouse.read("dim_buyer"))
        .withColumns(
            {
                "member_state": member_state.otherwise("delivered"),
                "segment": empty_as_null(F.col("segment")),
            }
        )
        .join(fact_counts_df, surrogate_key, "left")
        .fillna({"fact_rows": 0})
        .select(
            surrogate_key,
            *CUSTOMER,
            "member_state",
            "segment",
            DSS.create_time,
            "fact_rows",
        )
    )


@allow_materialization()
def dimension_range_lookup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Join each order line to the product list price in effect at order time."""
    landing = LandingZone(spark, landing_dir)
    products_df = filter_complete_keys(
        landing.cleaned("load_product", PRODUCT), PRODUCT
    )
    prices_df = History(
        key=PRODUCT, payload=["list_price"], tracked=["list_price"]
    ).view(products_df)
    lines_df = landing.order_lines("order_datetime").select(
        *LINE, "sku", "order_datetime"
    )
    return range_lookup(
        lines_df,
        prices_df,
        PRODUCT,
        "order_datetime",
        DSS.version,
        "price_version",
        ["list_price"],
    )


@allow_materialization()
def dimension_from_satellites(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 product dimension with a version for each change in price or in-stock status."""
    landing = LandingZone(spark, landing_dir)
    prices_df = landing.cleaned("load_product", PRODUCT).select(
        *PRODUCT, *DSS.arrival, "list_price"
    )
    in_stock = (F.col("displayable_quantity") > 0).alias("in_stock")
    stock_df = landing.cleaned("load_product_stock", PRODUCT).select(
        *PRODUCT, *DSS.arrival, in_stock
    )
    tracked_columns = ["list_price", "in_stock"]
    timeline_df = materialize_if_large(merge_timelines([prices_df, stock_df], PRODUCT))
    versions_df = History(
        key=PRODUCT, payload=tracked_columns, tracked=tracked_columns
    ).view(timeline_df)
    dimension_df = Warehouse(spark, warehouse_dir).replace(
        "dim_product_offer", versions_df
    )
    return report(
        dimension_df,
        *PRODUCT,
        DSS.version,
        *tracked_columns,
        *SYSTEM_INTERVAL_COLUMNS,
        as_text=SYSTEM_INTERVAL_COLUMNS,
    )
