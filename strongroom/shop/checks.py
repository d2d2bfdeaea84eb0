"""Data quality checks and profiling for the landing tables and the tables loaded from them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.conventions import DSS, MAX_TIME
from strongroom.operators import checks, profiling
from strongroom.operators.changes import classify_changes
from strongroom.operators.picking import keep_latest
from strongroom.operators.sizing import allow_materialization
from strongroom.operators.staging import Stage, filter_complete_keys
from strongroom.plans.warehouse import Warehouse
from strongroom.shop.definitions import (
    LINE_HISTORY,
    LINE_STATE_STAGE,
    PRICE_LIST,
    PRICE_SATELLITE,
    PRODUCT_STAGE,
    REQUEST_PAYLOAD,
    compute_line_amount,
)
from strongroom.shop.landing import (
    CUSTOMER,
    CUSTOMER_SOURCES,
    LINE,
    ORDER,
    PRODUCT,
    REQUEST,
    SCHEMAS,
    SESSION,
    LandingZone,
)
from strongroom.shop.reports import LINEAGE_COLUMNS, union_with_label, report
from strongroom.shop.runs import (
    MID_QUARTER,
    QUARTER_END,
    iter_incremental_batches,
    filter_new_in_run,
)

_PRICE_FIELDS = {column.name: column for column in PRICE_LIST}


def check_not_null(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the nulls and blanks in the key and system columns of the three busiest sources."""
    landing = LandingZone(spark, landing_dir)
    required_columns = {
        "load_web_request": REQUEST,
        "load_order_line": (*LINE, "customer_id", "sku"),
        "load_product_stock": (*PRODUCT, DSS.event_time),
    }
    counts = {
        name: checks.count_missing_values(
            landing.read(name), [*columns, *LINEAGE_COLUMNS]
        )
        for name, columns in required_columns.items()
    }
    return union_with_label("table_name", counts)


def check_unique_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find duplicate request keys in the web log and report whether their payloads conflict."""
    requests_df = LandingZone(spark, landing_dir).cleaned("load_web_request", REQUEST)
    return checks.find_duplicate_keys(requests_df, REQUEST, REQUEST_PAYLOAD)


def check_type_mapping(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count price feed values that do not match their declared type, per record source."""
    columns = [
        _PRICE_FIELDS[name]
        for name in (
            "shop_code",
            "cost_price",
            "min_quantity",
            "valid_from",
            "valid_to",
        )
    ]
    return checks.count_type_mismatches(
        LandingZone(spark, landing_dir).read("load_price_feed"),
        columns,
        by=[DSS.record_source],
    )


def check_hash_key_collisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find product hash keys shared by multiple raw keys and report whether each collision is harmless."""
    landing = LandingZone(spark, landing_dir)
    sources = [
        landing.read(name)
        for name in ("load_product", "load_order_line", "load_price_feed")
    ]
    return report(
        checks.find_hash_key_collisions(sources, PRODUCT, "hub_product_key"), "*"
    )


def check_link_orphans(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find product, customer and request keys that orders reference but that are missing from their sources."""
    read = LandingZone(spark, landing_dir).read
    orphans_by_relation = {
        "product": checks.find_orphan_keys(
            read("load_order_line"), [read("load_product")], PRODUCT
        ),
        "customer": checks.find_orphan_keys(
            read("load_order_line"), [read(name) for name in CUSTOMER_SOURCES], CUSTOMER
        ),
        "request": checks.find_orphan_keys(
            read("load_request_order"), [read("load_web_request")], REQUEST
        ),
    }
    return union_with_label("relation", orphans_by_relation)


def check_validity_intervals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find overlaps, gaps and inverted ranges in price validity intervals, ignoring rows with unparseable dates."""
    start = _PRICE_FIELDS["valid_from"]
    end = _PRICE_FIELDS["valid_to"]
    end_or_max = F.when(end.text.isNull(), F.lit(MAX_TIME.date())).otherwise(end.parsed)
    feed_df = LandingZone(spark, landing_dir).cleaned("load_price_feed", PRODUCT)
    intervals_df = feed_df.select(
        *PRODUCT,
        *DSS.arrival,
        start.parsed.alias(start.name),
        end_or_max.alias(end.name)
    )
    parsed_df = intervals_df.dropna(subset=[start.name, end.name])
    return checks.find_interval_violations(
        parsed_df, PRODUCT, start.name, end.name
    ).drop(end.name)


def check_rows_below_mark(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report the CRM rows skipped and customers lost to the high-water mark if the CRM were added mid-quarter."""
    accounts_df, contacts_df = (
        LandingZone(spark, landing_dir).cleaned(name, CUSTOMER)
        for name in CUSTOMER_SOURCES
    )
    return checks.find_rows_below_watermark(
        contacts_df, filter_new_in_run(MID_QUARTER, accounts_df), CUSTOMER
    )


def check_order_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find orders whose header total differs from the sum of their lines, or where either side is missing."""
    landing = LandingZone(spark, landing_dir)
    headers_df = filter_complete_keys(
        landing.latest("load_request_order", ORDER, "total_price"), ORDER
    )
    lines_df = filter_complete_keys(
        landing.latest("load_order_line", LINE, "quantity", "unit_price"), ORDER
    )
    return checks.find_total_mismatches(
        headers_df, lines_df, ORDER, "total_price", compute_line_amount()
    )


def check_source_agreement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find attribute mismatches between the latest shop and CRM records for each customer."""
    landing = LandingZone(spark, landing_dir)
    attributes = ["full_name", "email", "city", "segment"]
    latest_by_source = {
        source: keep_latest(
            landing.customers(name).select(*CUSTOMER, *DSS.arrival, *attributes),
            CUSTOMER,
        )
        for source, name in zip(("shop", "crm"), CUSTOMER_SOURCES)
    }
    return checks.find_attribute_mismatches(latest_by_source, CUSTOMER, attributes)


def check_history_integrity(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the order line history in two runs and count integrity violations across its versions."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run, lines_df in iter_incremental_batches(
        LandingZone(spark, landing_dir).read("load_order_line")
    ):
        warehouse.load(
            "hist_order_line", LINE_HISTORY, LINE_STATE_STAGE.rows(lines_df), run
        )
    return checks.count_history_violations(warehouse.read("hist_order_line"), LINE)


@allow_materialization()
def check_satellite_coverage(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the price satellite and count, per batch, the catalogue rows that can be reconstructed from it."""
    stage = replace(
        PRODUCT_STAGE, change_hashes={DSS.change_hash: PRICE_SATELLITE.payload}
    )
    products_df = stage.rows(LandingZone(spark, landing_dir).read("load_product"))
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.load("sat_product_price", PRICE_SATELLITE, products_df)
    return checks.satellite_coverage(
        products_df, warehouse.read("sat_product_price"), PRICE_SATELLITE.key
    )


def source_freshness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report data freshness per landing table and record source, to detect stale sources."""
    landing = LandingZone(spark, landing_dir)
    tables = [name for name, schema in SCHEMAS.items() if DSS.load_time in schema]
    return union_with_label(
        "table_name",
        {
            name: profiling.compute_source_freshness(landing.read(name))
            for name in tables
        },
    )


def change_detection(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dry-run the second web log merge, classifying each request as new, changed, unchanged or absent."""
    stage = Stage(clean=REQUEST, change_hashes={DSS.change_hash: REQUEST_PAYLOAD})
    requests_df = stage.rows(LandingZone(spark, landing_dir).read("load_web_request"))
    return report(
        classify_changes(
            filter_new_in_run(MID_QUARTER, requests_df),
            filter_new_in_run(QUARTER_END, requests_df),
            REQUEST,
        ),
        "*",
    )


def approx_key_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate the daily distinct session and request counts, and the cumulative size of their hubs."""
    requests_df = LandingZone(spark, landing_dir).cleaned("load_web_request", REQUEST)
    return profiling.estimate_key_counts(
        requests_df, {"session": SESSION, "request": REQUEST}
    )


def approx_hot_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find session, product and customer keys that account for at least 1% of their source's rows."""
    landing = LandingZone(spark, landing_dir)
    keys = {
        "load_web_request": SESSION,
        "load_product_stock": PRODUCT,
        "load_order_line": CUSTOMER,
    }
    hot_keys = {
        name: profiling.find_hot_keys(landing.cleaned(name, key), key, share=0.01)
        for name, key in keys.items()
    }
    return union_with_label("table_name", hot_keys)


def approx_load_delay_percentiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate event-to-load delay percentiles in seconds for requests and stock reports, per record source."""
    landing = LandingZone(spark, landing_dir)
    event_time_columns = {
        "load_web_request": "times",
        "load_product_stock": DSS.event_time,
    }
    delays = {
        name: profiling.compute_load_delay_percentiles(landing.read(name), column)
        for name, column in event_time_columns.items()
    }
    return union_with_label("table_name", delays)
