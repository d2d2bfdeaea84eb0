"""SCD Type 2 history loads and change reports for orders, customers and products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.conventions import DSS
from strongroom.functions.text import empty_as_null
from strongroom.operators.history import (
    History,
    get_attribute_changes,
    build_batch_log,
    add_change_flags,
    compare_histories,
    get_current_versions,
    filter_new_history_rows,
    get_pending_batches,
)
from strongroom.operators.picking import keep_latest
from strongroom.operators.satellites import attach_stored_version
from strongroom.operators.sizing import materialize_if_large, allow_materialization
from strongroom.operators.staging import Stage, get_high_water_mark
from strongroom.plans.warehouse import Warehouse
from strongroom.shop.definitions import LINE_STATE_STAGE, ORDER_HISTORY
from strongroom.shop.landing import (
    CUSTOMER,
    CUSTOMER_SOURCES,
    LINE,
    PRODUCT,
    REQUEST,
    LandingZone,
)
from strongroom.shop.reports import (
    SYSTEM_INTERVAL_COLUMNS,
    AUDIT_COLUMNS,
    VERSION_COLUMNS,
    union_with_label,
    report,
)
from strongroom.shop.runs import (
    MID_QUARTER,
    QUARTER_END,
    get_daily_run,
    iter_incremental_batches,
    filter_new_in_run,
)
from strongroom.sources.catalog import as_view


def history_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the order history, keyed by request. Each run closes changed versions and inserts new ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run, orders_df in iter_incremental_batches(
        LandingZone(spark, landing_dir).cleaned("load_request_order", REQUEST)
    ):
        warehouse.load("hist_request_order", ORDER_HISTORY, orders_df, run)
    columns = [
        *REQUEST,
        *ORDER_HISTORY.payload,
        *DSS.lineage,
        *VERSION_COLUMNS,
        *AUDIT_COLUMNS,
    ]
    return report(
        warehouse.read("hist_request_order"), *columns, as_text=SYSTEM_INTERVAL_COLUMNS
    )


def history_tracked_columns_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a customer history that tracks only city and segment changes, starting at each customer's first load time."""
    history = History(
        key=CUSTOMER,
        payload=["city", "segment", "email"],
        tracked=["city", "segment"],
        first_start=DSS.load_time,
    )
    warehouse = Warehouse(spark, warehouse_dir)
    for run, customers_df in iter_incremental_batches(
        LandingZone(spark, landing_dir).cleaned("load_shop_customer", CUSTOMER)
    ):
        warehouse.load("hist_customer", history, customers_df, run)
    return report(
        warehouse.read("hist_customer"),
        *CUSTOMER,
        *history.payload,
        *VERSION_COLUMNS,
        as_text=SYSTEM_INTERVAL_COLUMNS
    )


def history_current_view(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Create the `open_order_value` view: the current order version per request, where its total is positive."""
    history_df = ORDER_HISTORY.view(
        LandingZone(spark, landing_dir).cleaned("load_request_order", REQUEST)
    )
    view_df = as_view(
        get_current_versions(history_df, "total_price > 0"), "open_order_value"
    )
    return report(view_df, *REQUEST, *ORDER_HISTORY.payload, DSS.load_time, DSS.version)


@allow_materialization()
def history_pending_batches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the batches pending for the order history's second run, ordered by load time."""
    orders_df = LandingZone(spark, landing_dir).cleaned("load_request_order", REQUEST)
    high_water_mark = get_high_water_mark(
        ORDER_HISTORY.view(filter_new_in_run(MID_QUARTER, orders_df))
    )
    return get_pending_batches(orders_df, high_water_mark).withColumn(
        "high_water_mark", F.lit(high_water_mark.isoformat(" ", "microseconds"))
    )


def history_pending_changes(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the order history's first run, then preview second-run orders whose latest record is new or changed."""
    stage = Stage(clean=REQUEST, change_hashes={DSS.change_hash: ORDER_HISTORY.payload})
    orders_df = stage.rows(LandingZone(spark, landing_dir).read("load_request_order"))
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.load(
        "hist_order_preview",
        ORDER_HISTORY,
        filter_new_in_run(MID_QUARTER, orders_df),
        MID_QUARTER,
    )
    history_df = warehouse.read("hist_order_preview")
    changes_df = filter_new_history_rows(
        keep_latest(filter_new_in_run(QUARTER_END, orders_df), REQUEST),
        history_df,
        REQUEST,
        [DSS.change_hash],
    )
    versioned_df = attach_stored_version(changes_df, history_df, REQUEST)
    return report(
        versioned_df,
        *REQUEST,
        *ORDER_HISTORY.payload,
        DSS.load_time,
        "stored_version",
        "stored_load_time"
    )


@allow_materialization()
def history_batch_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report per-batch counts for the order line history: incoming keys, and closed and inserted versions."""
    lines_df = LINE_STATE_STAGE.rows(
        LandingZone(spark, landing_dir).read("load_order_line")
    )
    batch_log_df = build_batch_log(lines_df, LINE, [DSS.change_hash])
    return report(
        batch_log_df,
        "batch_no",
        DSS.load_time,
        "offered",
        "changed",
        "inserted",
        "stored_rows",
        "current_rows",
    )


def history_change_flags(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Flag whether each source customer row differs from the previous row in content and in load time."""
    stage = Stage(
        clean=CUSTOMER,
        change_hashes={DSS.change_hash: ["city", "email", "full_name", "segment"]},
    )
    staged_df = stage.rows(LandingZone(spark, landing_dir).read("load_shop_customer"))
    return report(
        add_change_flags(
            staged_df.select(*CUSTOMER, *DSS.arrival, DSS.change_hash), CUSTOMER
        ),
        "*",
    )


@allow_materialization()
def history_attribute_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return an audit trail of product attribute changes, each with its load time and old and new values."""
    attributes = ["product_name", "brand", "category_code", "list_price", "description"]
    products_df = LandingZone(spark, landing_dir).cleaned("load_product", PRODUCT)
    stringified_df = products_df.withColumns(
        {name: empty_as_null(F.col(name).cast("string")) for name in attributes}
    )
    history_df = materialize_if_large(
        History(key=PRODUCT, payload=attributes, tracked=attributes).view(
            stringified_df
        )
    )
    columns = [
        *PRODUCT,
        DSS.version,
        DSS.load_time,
        "attribute",
        "old_value",
        "new_value",
        DSS.record_source,
    ]
    return report(get_attribute_changes(history_df, PRODUCT, attributes), *columns)


def history_rebuild_with_late_source(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the segment history to backfill CRM rows older than the high-water mark, and report the differences."""
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    history = History(
        key=CUSTOMER, payload=["segment"], tie_order=["trust", DSS.sequence_no]
    )
    sources_by_priority = {
        -rank: landing.cleaned(name, CUSTOMER)
        for rank, name in enumerate(CUSTOMER_SOURCES)
    }
    combined_df = union_with_label("trust", sources_by_priority)
    history_dfs = [
        warehouse.replace(
            "hist_customer_segment", history.view(source_df, run.time), run
        )
        for run, source_df in (
            (get_daily_run(1), combined_df.where("trust = 0")),
            (get_daily_run(2), combined_df),
        )
    ]
    diff_columns = [
        "old_version",
        "new_version",
        "old_segment",
        "new_segment",
        "old_end",
        "new_end",
    ]
    diff_df = compare_histories(*history_dfs, CUSTOMER, history.payload)
    return report(
        diff_df, *CUSTOMER, DSS.load_time, *diff_columns, as_text=["old_end", "new_end"]
    )
