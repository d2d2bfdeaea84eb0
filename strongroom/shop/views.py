"""Non-materialized warehouse layers. Each job registers its views in the Spark session."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.conventions import DSS, MIN_TIME
from strongroom.functions.columns import sum_or_zero
from strongroom.functions.times import TimestampLike
from strongroom.operators import staging
from strongroom.operators.dimensions import (
    UNKNOWN_TEXT,
    Dimension,
    build_dimension_view,
)
from strongroom.operators.facts import KeylessFact
from strongroom.operators.lookups import lookup
from strongroom.operators.satellites import Satellite
from strongroom.operators.staging import Lookup, Stage, filter_complete_keys
from strongroom.operators.timelines import (
    build_effectivity_timeline,
    get_current_satellite_rows,
    build_satellite_timeline,
)
from strongroom.shop.definitions import (
    CUSTOMER_HUB,
    CUSTOMER_STAGE,
    PRICE_SATELLITE,
    PRODUCT_DIMENSION,
    PRODUCT_STAGE,
    STOCK_EVENT_SATELLITE,
    SUPPLY_SATELLITE,
    SUPPLY_STAGE,
    compute_line_amount,
)
from strongroom.shop.landing import (
    CUSTOMER,
    CUSTOMER_SOURCES,
    LINE,
    ORDER,
    PRODUCT,
    SCHEMAS,
    LandingZone,
)
from strongroom.shop.reports import (
    BUSINESS_INTERVAL_COLUMNS,
    SYSTEM_INTERVAL_COLUMNS,
    report,
)
from strongroom.shop.runs import QUARTER_END
from strongroom.sources.catalog import as_view
from strongroom.sources.readers import read_source


def projection_view(
    spark: SparkSession, landing_dir: str, source: str | None = None
) -> DataFrame:
    """Register the `search_entries` view of session referrals from search engines.

    `source` is a table, view or directory to read instead of the web log landing table.
    """
    landing_table = "load_web_request"
    requests_df = (
        read_source(spark, source, SCHEMAS[landing_table])
        if source
        else LandingZone(spark, landing_dir).read(landing_table)
    )
    columns = {
        "shop_code": "shop_code",
        "session_id": "sid",
        "engine": "lower(trim(search_engine))",
        "entry_date": "CAST(times AS date)",
        "entry_url": "url",
    }
    entries_df = staging.build_projection_view(
        requests_df, columns, "trim(search_engine) != ''", True, QUARTER_END.time
    )
    return as_view(entries_df, "search_entries")


def virtual_vault_views(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Register a virtual vault over both customer sources and return satellite versions with first-seen hub lineage."""
    landing = LandingZone(spark, landing_dir)
    payload = ["city", "segment"]
    tie_breakers = ["source_rank", DSS.sequence_no]
    stage = replace(
        CUSTOMER_STAGE,
        columns=[*CUSTOMER, *payload],
        change_hashes={DSS.change_hash: payload},
    )
    sources_by_rank = {
        rank: landing.read(name) for rank, name in enumerate(CUSTOMER_SOURCES)
    }
    staged_df = as_view(
        stage.merged_rows(sources_by_rank, "source_rank"), "virtual_stage_customer"
    )

    hub_df = as_view(
        replace(CUSTOMER_HUB, tie_order=tie_breakers).view(staged_df),
        "virtual_hub_customer",
    )
    satellite = Satellite(
        key=[CUSTOMER_HUB.hash_key],
        payload=payload,
        versioned=True,
        tie_order=tie_breakers,
    )
    versions_df = as_view(satellite.view(staged_df), "virtual_sat_customer")
    hub_aliases = {DSS.load_time: "first_seen", DSS.record_source: "first_source"}
    joined_df = lookup(
        versions_df,
        hub_df.withColumnsRenamed(hub_aliases).select(
            *CUSTOMER_HUB.key, *hub_aliases.values()
        ),
        satellite.key,
    )
    return report(
        joined_df,
        *CUSTOMER_HUB.key,
        *hub_aliases.values(),
        *payload,
        DSS.load_time,
        DSS.change_hash,
        DSS.version
    )


def virtual_star_views(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Register a virtual star schema and return line count, order count and revenue per customer."""
    landing = LandingZone(spark, landing_dir)
    surrogate_key = "dim_customer_key"
    dimension = Dimension(
        surrogate_key=surrogate_key,
        business_key=CUSTOMER,
        attributes=["full_name", "segment"],
        supplied_key="customer_id",
        unknown_member=False,
    )
    accounts_df = as_view(
        filter_complete_keys(landing.customers(), CUSTOMER), "virtual_stage_account"
    )
    customers_df = as_view(dimension.view(accounts_df), "virtual_dim_customer")

    measures = ["quantity", "unit_price"]
    stage = Stage(
        columns=[*LINE, *CUSTOMER, *measures],
        key=LINE,
        lookups=[Lookup("customers", CUSTOMER, surrogate_key)],
    )
    lines_df = as_view(
        stage.rows(landing.read("load_order_line"), tables={"customers": customers_df}),
        "virtual_stage_line",
    )
    fact_df = as_view(
        KeylessFact(payload=[*LINE, surrogate_key, *measures]).view(lines_df),
        "virtual_fact_line",
    )

    totals_df = fact_df.groupBy(surrogate_key).agg(
        F.count("*").alias("line_count"),
        F.count_distinct(*ORDER).alias("order_count"),
        sum_or_zero(compute_line_amount()).alias("revenue"),
    )
    enriched_df = totals_df.join(
        customers_df.select(surrogate_key, *dimension.attributes), surrogate_key, "left"
    )
    return report(
        enriched_df,
        surrogate_key,
        *dimension.attributes,
        "line_count",
        "order_count",
        "revenue"
    )


def satellite_current_view(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Register the `sat_supply_current` view of supply relationships whose latest record is active."""
    satellite = replace(
        SUPPLY_SATELLITE, event_time=None, driving_key=(), versioned=True
    )
    stage = replace(SUPPLY_STAGE, change_hashes={DSS.change_hash: [DSS.is_active]})
    supply_df = satellite.view(
        stage.rows(LandingZone(spark, landing_dir).read("load_product_supplier"))
    )
    current_df = as_view(
        get_current_satellite_rows(supply_df, satellite.key, active=DSS.is_active),
        "sat_supply_current",
    )
    return report(
        current_df,
        *satellite.key,
        "supplier_code",
        DSS.start_time,
        DSS.record_source,
        DSS.version
    )


def satellite_timeline_view(
    spark: SparkSession, landing_dir: str, first_start: TimestampLike = MIN_TIME
) -> DataFrame:
    """Register the `sat_price_timeline` view with the system-time interval of each list price."""
    prices_df = PRICE_SATELLITE.view(
        PRODUCT_STAGE.rows(LandingZone(spark, landing_dir).read("load_product"))
    )
    timeline_df = as_view(
        build_satellite_timeline(
            prices_df, PRICE_SATELLITE.key, first_start=first_start
        ),
        "sat_price_timeline",
    )
    return report(
        timeline_df,
        *PRICE_SATELLITE.key,
        *PRICE_SATELLITE.payload,
        DSS.load_time,
        *SYSTEM_INTERVAL_COLUMNS,
        as_text=SYSTEM_INTERVAL_COLUMNS
    )


def satellite_bitemporal_timeline_view(
    spark: SparkSession,
    landing_dir: str,
    first_start: TimestampLike = MIN_TIME,
    first_effectivity: TimestampLike = MIN_TIME,
) -> DataFrame:
    """Register the `sat_stock_timeline` view with the system-time and business-time intervals of each stock report."""
    satellite = replace(STOCK_EVENT_SATELLITE, condense=False)
    stock_df = satellite.view(
        PRODUCT_STAGE.rows(LandingZone(spark, landing_dir).read("load_product_stock"))
    )
    timeline_df = build_satellite_timeline(
        stock_df,
        satellite.key,
        DSS.event_time,
        first_start=first_start,
        first_effectivity=first_effectivity,
    )
    interval_columns = [*SYSTEM_INTERVAL_COLUMNS, *BUSINESS_INTERVAL_COLUMNS]
    columns = [
        *satellite.key,
        *satellite.payload,
        DSS.event_time,
        *DSS.arrival,
        *interval_columns,
    ]
    return report(
        as_view(timeline_df, "sat_stock_timeline"), *columns, as_text=interval_columns
    )


def satellite_driving_key_timeline_view(
    spark: SparkSession, landing_dir: str
) -> DataFrame:
    """Register the `sat_supply_timeline` view of supplier effectivity per product, ended by deactivation or replacement."""
    satellite = replace(SUPPLY_SATELLITE, condense=False)
    supply_df = satellite.view(
        SUPPLY_STAGE.rows(LandingZone(spark, landing_dir).read("load_product_supplier"))
    )
    timeline_df = build_effectivity_timeline(
        supply_df, satellite.driving_key, DSS.event_time, active=DSS.is_active
    )
    columns = [
        *satellite.driving_key,
        *satellite.payload,
        *DSS.arrival,
        *BUSINESS_INTERVAL_COLUMNS,
    ]
    return report(
        as_view(timeline_df, "sat_supply_timeline"),
        *columns,
        as_text=BUSINESS_INTERVAL_COLUMNS
    )


def dimension_presentation_view(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Register the `report_product` dimension view with defaults for nulls, whole-number prices and a display label."""
    products_df = filter_complete_keys(
        LandingZone(spark, landing_dir).cleaned("load_product", PRODUCT), PRODUCT
    )
    dimension = replace(PRODUCT_DIMENSION, supplied_key="product_no")
    presentation_df = build_dimension_view(
        dimension.view(products_df.withColumn("product_no", F.xxhash64(*PRODUCT))),
        zero_values={
            "product_name": UNKNOWN_TEXT,
            "brand": UNKNOWN_TEXT,
            "list_price": 0,
        },
        types={"list_price": "decimal(18,0)"},
        transforms={"label": "concat(brand, ' ', product_name)"},
    )
    return report(
        as_view(presentation_df, "report_product"),
        *PRODUCT,
        *PRODUCT_DIMENSION.attributes,
        "label"
    )
