"""Multi-table load jobs: a raw vault, a star schema, and an end-to-end pipeline across all layers."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.conventions import DSS
from strongroom.functions.columns import sum_or_zero
from strongroom.functions.text import empty_as_null
from strongroom.functions.times import timestamp
from strongroom.operators.dimensions import UNKNOWN_TEXT, Dimension
from strongroom.operators.facts import Fact, KeylessFact
from strongroom.operators.history import History
from strongroom.operators.hubs import Hub, Link
from strongroom.operators.lookups import lookup
from strongroom.operators.satellites import Satellite
from strongroom.operators.sizing import allow_materialization
from strongroom.operators.staging import Lookup, Stage, filter_complete_keys
from strongroom.operators.timelines import get_current_satellite_rows
from strongroom.plans.model import ModelRun
from strongroom.plans.model_file import ModelFile
from strongroom.plans.warehouse import Run, Warehouse
from strongroom.shop.definitions import (
    CUSTOMER_HUB,
    LINE_HISTORY,
    LINE_HUB_KEYS,
    LINE_STATE,
    LINE_STATE_STAGE,
    ORDER_HISTORY,
    ORDER_HUB,
    PRODUCT_HUB,
    PRODUCT_STAGE,
    STOCK_SATELLITE,
    compute_line_amount,
)
from strongroom.shop.landing import (
    CUSTOMER,
    LINE,
    ORDER,
    PRODUCT,
    REQUEST,
    SHOP,
    LandingZone,
)
from strongroom.shop.reports import (
    SYSTEM_INTERVAL_COLUMNS,
    LINEAGE_COLUMNS,
    union_with_label,
    report,
    union_vault_tables,
)
from strongroom.shop.runs import (
    QUARTER_END,
    RUNS,
    iter_cumulative_batches,
    iter_incremental_batches,
    filter_new_in_run,
)
from strongroom.sources.catalog import as_view


def _build_sales_dimension(
    name: str, key: tuple[str, ...], *attributes: str
) -> Dimension:
    return Dimension(
        surrogate_key=f"dim_{name}_key",
        business_key=key,
        attributes=attributes,
        tracked=attributes,
    )


# Maps each dimension table in the sales star schema to its landing table and definition.
SALES_DIMENSIONS = {
    "sales_dim_shop": (
        "load_shop",
        _build_sales_dimension("shop", SHOP, "shop_name", "sales_region"),
    ),
    "sales_dim_product": (
        "load_product",
        _build_sales_dimension("product", PRODUCT, "product_name", "brand"),
    ),
    "sales_dim_customer": (
        "load_shop_customer",
        _build_sales_dimension("customer", CUSTOMER, "full_name", "segment"),
    ),
}


def raw_vault_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage order lines once per run, then load three hubs, their link and its satellite from the staging table."""
    link = Link(hash_key="link_line_key", hub_keys=list(LINE_HUB_KEYS), backdate=False)
    vault = {
        "hub_order": ORDER_HUB,
        "hub_customer": CUSTOMER_HUB,
        "hub_product": PRODUCT_HUB,
        "link_line": link,
        "sat_line": Satellite(key=[link.hash_key], payload=LINE_STATE),
    }
    stage = Stage(
        columns=[*LINE, "customer_id", "sku", *LINE_STATE],
        hash_keys={link.hash_key: (*LINE, "customer_id", "sku"), **LINE_HUB_KEYS},
        change_hashes={DSS.change_hash: LINE_STATE},
    )
    warehouse = Warehouse(spark, warehouse_dir)
    for run, lines_df in iter_cumulative_batches(
        LandingZone(spark, landing_dir).read("load_order_line")
    ):
        warehouse.load_all(
            vault, warehouse.replace("stage_vault_line", stage.rows(lines_df), run), run
        )
    return report(
        union_vault_tables(warehouse, vault),
        "target",
        "hash_key",
        *LINEAGE_COLUMNS,
        DSS.change_hash,
    )


def load_sales_star(warehouse: Warehouse, landing: LandingZone, run: Run) -> None:
    """Load the sales star schema for one run: dimensions, inferred members for missing keys, then the fact table."""
    measures = ["order_datetime", "quantity", "unit_price"]
    stage = Stage(
        columns=[*LINE, "sku", "customer_id", *measures],
        clean=[*PRODUCT, *CUSTOMER],
        key=LINE,
    )
    lines_df = warehouse.replace(
        "stage_sales_line",
        stage.rows(filter_new_in_run(run, landing.read("load_order_line"))),
        run,
    )

    def load_dimension(name: str) -> Lookup:
        source, dimension = SALES_DIMENSIONS[name]
        key = dimension.business_key
        warehouse.load(
            name,
            dimension,
            filter_complete_keys(
                filter_new_in_run(run, landing.cleaned(source, key)), key
            ),
            run,
        )
        warehouse.infer_members(
            name, dimension, filter_complete_keys(lines_df, key), run
        )
        return Lookup(name, key, dimension.surrogate_key)

    lookups = warehouse.in_parallel(
        partial(load_dimension, name) for name in SALES_DIMENSIONS
    )
    keyed_df = Stage(lookups=lookups).rows(
        lines_df, tables={name: warehouse.read(name) for name in SALES_DIMENSIONS}
    )
    payload = [*(dim_lookup.key for dim_lookup in lookups), *measures]
    warehouse.load(
        "sales_fact_line",
        Fact(key=LINE, payload=payload, tracked=payload),
        keyed_df,
        run,
    )


def star_schema_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sales star schema in two runs and report revenue by region, brand, segment and month."""
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for run in RUNS:
        load_sales_star(warehouse, landing, run)

    sales_df = warehouse.read("sales_fact_line")
    for name, (_, dimension) in SALES_DIMENSIONS.items():
        dimension_df = warehouse.read(name).select(
            dimension.surrogate_key, *dimension.attributes
        )
        sales_df = lookup(sales_df, dimension_df, [dimension.surrogate_key])
    monthly_df = sales_df.withColumn(
        "order_month",
        F.left(F.col("order_datetime").cast("string"), F.lit(len("yyyy-MM"))),
    )
    group_columns = (
        F.coalesce(empty_as_null(F.col(name)), F.lit(UNKNOWN_TEXT)).alias(name)
        for name in ("sales_region", "brand", "segment", "order_month")
    )
    return monthly_df.groupBy(*group_columns).agg(
        F.count("*").alias("line_count"),
        sum_or_zero("quantity").alias("units"),
        sum_or_zero(compute_line_amount()).alias("revenue"),
    )


@allow_materialization()
def star_type2_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report revenue by customer segment as of the order time, using an SCD Type 2 dimension.

    Each version in the customer history becomes a dimension row with its own surrogate key.
    """
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    key = "dim_segment_key"
    history = History(key=CUSTOMER, payload=["segment"], tracked=["segment"])
    dimension = Dimension(
        surrogate_key=key,
        business_key=[*CUSTOMER, DSS.version],
        attributes=["segment", *SYSTEM_INTERVAL_COLUMNS],
        tracked=SYSTEM_INTERVAL_COLUMNS,
    )
    for run, customers_df in iter_incremental_batches(landing.customers()):
        warehouse.load("hist_segment", history, customers_df, run)
        changed_df = warehouse.read("hist_segment").where(
            F.col(DSS.update_time) == timestamp(run.time)
        )
        warehouse.load("dim_segment", dimension, changed_df, run)

    dimension_df = warehouse.read("dim_segment")
    as_of_lookup = Lookup("dim_segment", CUSTOMER, key, at="order_datetime")
    lines_df = landing.latest(
        "load_order_line", LINE, *CUSTOMER, "order_datetime", "quantity", "unit_price"
    )
    keyed_df = Stage(lookups=[as_of_lookup]).rows(
        lines_df, tables={"dim_segment": dimension_df}
    )
    fact = KeylessFact(payload=[*LINE, key, "quantity", "unit_price"])
    warehouse.load("fact_segment_sales", fact, keyed_df, QUARTER_END)
    sales_df = lookup(
        warehouse.read("fact_segment_sales"), dimension_df.select(key, "segment"), [key]
    )
    return sales_df.groupBy("segment").agg(
        F.count("*").alias("line_count"),
        sum_or_zero(compute_line_amount()).alias("revenue"),
    )


def warehouse_end_to_end_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load orders through every layer, each feeding the next: staging, history, vault, current view, fact.

    Rerunning with the same `warehouse_dir` stages only the rows that have landed since the previous run.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run = Run()
    landed_df = LandingZone(spark, landing_dir).read("load_request_order")

    def get_high_water_mark_rows(name: str) -> DataFrame | None:
        return warehouse.table(name).newest_rows(DSS.load_time)

    delta_df = Stage(clean=[*REQUEST, "order_id"]).rows(
        landed_df, target=get_high_water_mark_rows("hist_order")
    )
    warehouse.load(
        "hist_order",
        ORDER_HISTORY,
        warehouse.replace("stage_order", delta_df, run),
        run,
    )

    satellite = Satellite(key=ORDER_HUB.key, payload=["total_price"], versioned=True)
    vault_stage = Stage(
        columns=[*ORDER, "total_price"],
        sequenced=True,
        hash_keys={ORDER_HUB.hash_key: ORDER},
    )
    delta_df = vault_stage.rows(
        warehouse.read("hist_order"), target=get_high_water_mark_rows("sat_order_total")
    )
    staged_df = warehouse.replace("stage_order_total", delta_df, run)
    # Load the satellite last because it sets the high-water mark, so a retry passes the same rows to the hub.
    warehouse.load("hub_placed_order", ORDER_HUB, staged_df, run)
    warehouse.load("sat_order_total", satellite, staged_df, run)

    current_df = as_view(
        get_current_satellite_rows(warehouse.read("sat_order_total"), satellite.key),
        "sat_order_total_current",
    )
    first_seen_df = warehouse.read("hub_placed_order").select(
        *ORDER_HUB.key, F.col(DSS.load_time).alias("first_seen")
    )
    orders_df = current_df.join(first_seen_df, ORDER_HUB.key).withColumns(
        {
            "changed_at": F.col(DSS.load_time),
            "versions": F.col(DSS.version).cast("bigint"),
        }
    )
    fact = Fact(
        key=ORDER,
        payload=["total_price", "changed_at", "first_seen", "versions"],
        tracked=["versions"],
    )
    warehouse.load("fact_order_total", fact, orders_df, run)
    return report(warehouse.read("fact_order_total"), *ORDER, *fact.payload)


def load_stock_vault(
    warehouse: Warehouse, stock_reports_df: DataFrame, run: Run
) -> None:
    """Load landed stock reports into `hub_stock_product` and then `sat_stock`.

    After a failure, retry with the same rows. Only changes missing from the target tables are applied.
    """
    staged_df = PRODUCT_STAGE.rows(stock_reports_df)
    warehouse.load(
        "hub_stock_product", replace(PRODUCT_HUB, hash_last=True), staged_df, run
    )
    warehouse.load(
        "sat_stock",
        replace(STOCK_SATELLITE, key=PRODUCT, hash_key=PRODUCT_HUB.hash_key),
        staged_df,
        run,
    )


def load_audit_counts(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load order lines using four load patterns and return the audit row counts per run and target."""
    lines_df = LandingZone(spark, landing_dir).read("load_order_line")
    return _load_line_states(
        Warehouse(spark, warehouse_dir), iter_incremental_batches(lines_df)
    )


def nightly_delta_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill all but the quarter's last day, load that day as a nightly increment, and return the change counts.

    The tables are bucketed by key, so the nightly load shuffles only the incoming rows.
    """
    lines_df = LandingZone(spark, landing_dir).read("load_order_line")
    backfill_run = Run(1, QUARTER_END.time - timedelta(days=1))
    is_backfill = F.col(DSS.load_time) < timestamp(backfill_run.time)
    batches = [
        (backfill_run, lines_df.where(is_backfill)),
        (QUARTER_END, lines_df.where(~is_backfill)),
    ]
    warehouse = Warehouse(
        spark, warehouse_dir, buckets=spark.sparkContext.defaultParallelism
    )
    return _load_line_states(warehouse, batches, prefix="nightly_")


def _load_line_states(
    warehouse: Warehouse, batches: Iterable[tuple[Run, DataFrame]], prefix: str = ""
) -> DataFrame:
    """Load each batch of order lines into a hub, a history table and two fact tables, and return the audit rows."""
    targets = {
        "hub": Hub(hash_key="hub_line_key", business_key=LINE, backdate=False),
        "history": LINE_HISTORY,
        "fact_upsert": Fact(key=LINE, payload=LINE_STATE),
        "fact_replace": Fact(key=LINE, payload=LINE_STATE, replace_changed=True),
    }
    stage = replace(
        LINE_STATE_STAGE, columns=[*LINE, *LINE_STATE], hash_keys={"hub_line_key": LINE}
    )
    targets, reports = {prefix + name: pattern for name, pattern in targets.items()}, []
    for run, lines_df in batches:
        reports += warehouse.load_all(
            targets,
            warehouse.replace(f"{prefix}stage_line", stage.rows(lines_df), run),
            run,
        )
    audit_df = warehouse.audit.read().where(
        F.col("load_id").isin([load_report.load_id for load_report in reports])
    )
    target = F.substr("target", F.lit(len(prefix) + 1)).alias("target")
    return audit_df.select(
        "run_no",
        target,
        "inserted",
        "updated",
        F.col("closed").alias("changed"),
        "deleted",
    )


def definition_driven_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    targets: Sequence[str] | None = None,
) -> DataFrame:
    """Load `targets` from `model.toml` (all by default) and return the row counts for each table and view."""
    model_file = ModelFile.parse(files(__package__).joinpath("model.toml").read_text())
    warehouse = Warehouse(spark, warehouse_dir)
    model = model_file.model
    run = ModelRun(
        model,
        warehouse,
        partial(model_file.read_landed, spark, landing_dir),
        QUARTER_END,
    )
    reports = run.load(targets)

    def summarize_target(name: str, layer: int) -> DataFrame:
        target_reports = [
            load_report for load_report in reports if load_report.target == name
        ]
        return run.read(name).agg(
            F.lit(layer).alias("layer"),
            F.lit("view" if model.definitions[name].virtual else "table").alias(
                "stored_as"
            ),
            F.lit(sum(load_report.inserted for load_report in target_reports))
            .cast("bigint")
            .alias("inserted"),
            F.lit(sum(load_report.updated for load_report in target_reports))
            .cast("bigint")
            .alias("updated"),
            F.count("*").alias("row_count"),
        )

    layers = enumerate(model.layers(targets), start=1)
    return union_with_label(
        "target",
        {
            name: summarize_target(name, layer)
            for layer, names in layers
            for name in names
        },
    )
