"""Fact table loads for the star schema."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.conventions import DSS, INSERT, UPDATE
from strongroom.functions.columns import sum_or_zero
from strongroom.functions.times import seconds_between
from strongroom.operators.changes import filter_changed_rows, filter_new_rows
from strongroom.operators.facts import AccumulatingFact, Fact, KeylessFact
from strongroom.operators.picking import aggregate_by_key, join_latest_records
from strongroom.operators.snapshots import build_daily_snapshot
from strongroom.operators.staging import Stage, filter_complete_keys
from strongroom.plans.warehouse import Warehouse
from strongroom.shop.landing import LINE, ORDER, PRODUCT, REQUEST, SESSION, LandingZone
from strongroom.shop.reports import AUDIT_COLUMNS, union_with_label, report
from strongroom.shop.runs import (
    QUARTER_END,
    QUARTER_START,
    iter_cumulative_batches,
    iter_incremental_batches,
)

LINE_STATUSES = ("placed", "paid", "shipped", "returned", "cancelled")


def fact_upsert_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert order lines into the fact table, inserting new lines and updating changed ones."""
    fact = Fact(
        key=LINE, payload=["customer_id", "line_status", "quantity", "unit_price"]
    )
    stage = Stage(clean=LINE, change_hashes={DSS.change_hash: fact.payload})
    warehouse = Warehouse(spark, warehouse_dir)
    for run, lines_df in iter_incremental_batches(
        LandingZone(spark, landing_dir).read("load_order_line")
    ):
        warehouse.load("fact_order_line", fact, stage.rows(lines_df), run)
    return report(
        warehouse.read("fact_order_line"),
        *LINE,
        *fact.payload,
        DSS.load_time,
        *AUDIT_COLUMNS,
    )


def fact_replace_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the order fact table by deleting changed orders, then inserting all missing orders."""
    payload = ["times", "total_price"]
    fact = Fact(key=ORDER, payload=payload, tracked=payload, replace_changed=True)
    warehouse = Warehouse(spark, warehouse_dir)
    for run, orders_df in iter_incremental_batches(
        LandingZone(spark, landing_dir).cleaned("load_request_order", ORDER)
    ):
        warehouse.load("fact_order", fact, orders_df, run)
    return report(
        warehouse.read("fact_order"), *ORDER, *payload, DSS.load_time, DSS.create_time
    )


def fact_change_preview(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Preview the inserts and total price updates that the second run would apply to the order fact table."""
    orders_df = LandingZone(spark, landing_dir).read("load_request_order")
    stage = Stage(columns=[*ORDER, "total_price"], key=ORDER)
    existing_df, incoming_df = (
        stage.rows(batch_df) for _, batch_df in iter_incremental_batches(orders_df)
    )
    changes_by_action = {
        INSERT: filter_new_rows(incoming_df, existing_df, ORDER),
        UPDATE: filter_changed_rows(incoming_df, existing_df, ORDER, ["total_price"]),
    }
    return report(
        union_with_label("action", changes_by_action),
        *ORDER,
        "total_price",
        DSS.load_time,
        "action",
    )


def fact_reload(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully reload the stock report fact table. It has no business key, so duplicate reports are kept."""
    fact = KeylessFact(payload=[*PRODUCT, "event_date", "displayable_quantity"])
    stock_df = LandingZone(spark, landing_dir).cleaned("load_product_stock", PRODUCT)
    warehouse = Warehouse(spark, warehouse_dir)
    for run, staged_df in iter_cumulative_batches(
        stock_df.withColumn("event_date", F.col(DSS.event_time).cast("date"))
    ):
        warehouse.load("fact_stock_report", fact, staged_df, run)
    return report(
        warehouse.read("fact_stock_report"),
        *fact.payload,
        DSS.load_time,
        DSS.create_time,
    )


def order_line_milestone_fact(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load an accumulating snapshot of when each order line first reached each status, and report time to ship."""
    milestones = {f"{status}_at": status for status in LINE_STATUSES}
    fact = AccumulatingFact(key=LINE, status="current_status", milestones=milestones)
    warehouse = Warehouse(spark, warehouse_dir)
    for run, lines_df in iter_incremental_batches(
        LandingZone(spark, landing_dir).cleaned("load_order_line", LINE)
    ):
        warehouse.load(
            "fact_line_milestone",
            fact,
            lines_df.withColumnRenamed("line_status", fact.status),
            run,
        )
    time_to_ship = seconds_between(F.col("placed_at"), F.col("shipped_at")).alias(
        "seconds_to_ship"
    )
    return report(
        warehouse.read("fact_line_milestone"),
        *LINE,
        *milestones,
        fact.status,
        time_to_ship,
    )


def daily_stock_snapshot_fact(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of every product's closing stock for each day of the quarter."""
    stock_df = LandingZone(spark, landing_dir).cleaned("load_product_stock", PRODUCT)
    quantities_df = stock_df.withColumnRenamed(
        "displayable_quantity", "closing_quantity"
    )
    first_day = QUARTER_START.date()
    last_day = QUARTER_END.time.date() - timedelta(days=1)
    snapshot_df = build_daily_snapshot(
        quantities_df,
        PRODUCT,
        DSS.event_time,
        ["closing_quantity"],
        first_day,
        last_day,
    )
    return Warehouse(spark, warehouse_dir).replace("fact_daily_stock", snapshot_df)


def session_order_fact(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per session with its entry details, start and end times, and request and order totals."""
    landing = LandingZone(spark, landing_dir)

    def read_with_complete_keys(table_name: str, *columns: str) -> DataFrame:
        return filter_complete_keys(
            landing.cleaned(table_name, REQUEST), REQUEST
        ).select(*REQUEST, *DSS.arrival, *columns)

    requests_df = read_with_complete_keys(
        "load_web_request", "times", "url", "search_engine"
    )
    joined_df = join_latest_records(
        REQUEST,
        "left",
        request=requests_df,
        placed=read_with_complete_keys("load_request_order", "total_price"),
    )
    request_sort_key = F.struct(
        F.col("times").isNull(), "times", "request_id", "url", "search_engine"
    )
    sessions_df = aggregate_by_key(
        joined_df.select(*REQUEST, "request.*", "placed"),
        SESSION,
        F.min(request_sort_key).alias("entry"),
        F.max("times").alias("ended_at"),
        F.count("*").alias("request_count"),
        F.count("placed").alias("order_count"),
        sum_or_zero("placed.total_price").cast("decimal(38,2)").alias("order_value"),
    )
    session_exprs = [
        "entry.times AS started_at",
        "ended_at",
        "entry.url AS entry_url",
        "entry.search_engine",
    ]
    fact_df = sessions_df.selectExpr(
        *SESSION, *session_exprs, "request_count", "order_count", "order_value"
    )
    return Warehouse(spark, warehouse_dir).replace("fact_session", fact_df)
