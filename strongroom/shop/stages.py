"""Staging loads that prepare landing data for the Data Vault or the star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.conventions import CURRENT, DSS
from strongroom.functions.text import parse_as, trim_to_null
from strongroom.operators.changes import Changes
from strongroom.operators.declared import (
    RAW_TEXT,
    REJECTED_FOR,
    DeclaredColumn,
    conform_to_schema,
    to_schema_ddl,
    parse_and_validate,
)
from strongroom.operators.dimensions import rekey_stage
from strongroom.operators.history import History
from strongroom.operators.joins import Between, Join
from strongroom.operators.lookups import lookup
from strongroom.operators.series import Series, lead_scan
from strongroom.operators.staging import Lookup, Stage, filter_complete_keys
from strongroom.plans.warehouse import Run, Warehouse
from strongroom.shop.definitions import (
    CUSTOMER_PAYLOAD,
    PRICE_LIST,
    PRODUCT_DIMENSION,
    REQUEST_COLUMNS,
    REQUEST_PAYLOAD,
    STAGED_REQUEST,
)
from strongroom.shop.dimensions import stage_products
from strongroom.shop.landing import (
    CUSTOMER,
    CUSTOMER_SOURCES,
    LINE,
    ORDER,
    PRODUCT,
    SESSION,
    SHOP,
    SUPPLY,
    LandingZone,
)
from strongroom.shop.reports import LINEAGE_COLUMNS, report
from strongroom.shop.runs import iter_cumulative_batches
from strongroom.sources.scratch import materialize


def stage_request_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the web log incrementally, hashing the latest row per request past the target's high-water mark."""
    stage = Stage(
        columns=REQUEST_COLUMNS,
        sequenced=True,
        key=STAGED_REQUEST,
        hash_keys={"hub_request": STAGED_REQUEST},
        change_hashes={DSS.change_hash: REQUEST_PAYLOAD},
    )
    warehouse = Warehouse(spark, warehouse_dir)
    for run, requests_df in iter_cumulative_batches(
        LandingZone(spark, landing_dir).read("load_web_request")
    ):
        high_water_mark_df = warehouse.table("request_log").newest_rows(
            DSS.load_time, time_only=True
        )
        incremental_df = stage.rows(requests_df, run.time, target=high_water_mark_df)
        staged_df = warehouse.replace("stage_request", incremental_df, run)
        warehouse.append(
            "request_log", staged_df.withColumn("run_no", F.lit(run.number)), run
        )
    columns = [
        "run_no",
        "hub_request",
        *STAGED_REQUEST,
        *REQUEST_PAYLOAD,
        *LINEAGE_COLUMNS,
        DSS.change_hash,
        DSS.create_time,
    ]
    return report(warehouse.read("request_log"), *columns)


def stage_link_hashes_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage deliveries (order, customer, product, date), deduplicated per batch, with hex hub and link hash keys."""
    delivery_key = (*ORDER, "customer_id", "sku", "delivery_date")
    hash_keys = {
        "link_delivery_key": delivery_key,
        "hub_order_key": ORDER,
        "hub_customer_key": CUSTOMER,
        "hub_product_key": PRODUCT,
    }
    stage = Stage(
        columns=delivery_key, distinct=True, hash_keys=hash_keys, hex_hashes=True
    )
    deliveries_df = stage.rows(LandingZone(spark, landing_dir).read("load_order_line"))
    staged_df = Warehouse(spark, warehouse_dir).replace("stage_delivery", deliveries_df)
    formatted_df = staged_df.withColumn(
        "delivery_date", F.col("delivery_date").cast("string")
    )
    return report(formatted_df, *hash_keys, *delivery_key, *LINEAGE_COLUMNS)


def stage_joined_sources_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage order lines joined to order totals and product brands, using the latest load time of the three rows."""
    landing = LandingZone(spark, landing_dir)
    join_tables = {
        "orders": filter_complete_keys(
            landing.latest("load_request_order", ORDER, "total_price"), ORDER
        ),
        "products": landing.products("brand"),
    }
    columns = [*LINE, "sku", "quantity", "total_price", "brand"]
    make_join = partial(Join, newest_load_time=True)
    stage = Stage(
        joins=[
            make_join("orders", ORDER, ["total_price"]),
            make_join("products", PRODUCT, ["brand"]),
        ],
        columns=columns,
    )
    joined_df = stage.rows(landing.order_lines("quantity"), tables=join_tables)
    return report(
        Warehouse(spark, warehouse_dir).replace("stage_order_line", joined_df),
        *columns,
        DSS.load_time,
    )


def stage_theta_join_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage order lines range-joined to all supplier offers and the assortment extract in effect when ordered."""
    landing = LandingZone(spark, landing_dir)
    valid_from, valid_to = (
        parse_as(trim_to_null(F.col(name)), "date")
        for name in ("valid_from", "valid_to")
    )
    price_feed_df = filter_complete_keys(
        landing.cleaned("load_price_feed", SUPPLY), PRODUCT
    )
    has_period = valid_from.isNotNull() & (
        valid_to.isNotNull() | trim_to_null(F.col("valid_to")).isNull()
    )
    extract_times_df = materialize(
        landing.read("load_assortment").select(DSS.load_time).distinct()
    )
    join_tables = {
        "offer": price_feed_df.where(has_period)
        .distinct()
        .withColumns({"valid_from": valid_from, "valid_to": valid_to}),
        "assortment": Series.of(extract_times_df, [], [DSS.load_time])
        .annotate(next=lead_scan(DSS.load_time))
        .rows,
    }
    offer_columns = [
        "supplier_code",
        "cost_price",
        f"{DSS.load_time} AS offer_load_datetime",
    ]
    offer_columns.append(f"{DSS.sequence_no} AS offer_sequence_no")
    joins = [
        # Keep the bucket count low: many offers are open-ended, and each is replicated to all later buckets.
        Join(
            "offer",
            PRODUCT,
            offer_columns,
            between=Between(
                "date(order_datetime)", "valid_from", "valid_to", buckets=4
            ),
        ),
        Join(
            "assortment",
            columns={"extract_datetime": DSS.load_time},
            between=Between("order_datetime", DSS.load_time, f"next.{DSS.load_time}"),
            condition=f"this.order_datetime IS DISTINCT FROM assortment.next.{DSS.load_time}",
        ),
    ]
    joined_df = Stage(joins=joins).rows(
        landing.order_lines("order_datetime"), tables=join_tables
    )
    staged_df = Warehouse(spark, warehouse_dir).replace("stage_line_offer", joined_df)
    return report(staged_df, *staged_df.drop(*DSS.lineage).columns, DSS.load_time)


def stage_aggregate_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the web log aggregated by session and day, excluding rows with a null timestamp."""
    stage = Stage(
        where="times IS NOT NULL",
        columns=[
            *SESSION,
            "CAST(times AS date) AS request_date",
            "request_id",
            "url",
            "times",
        ],
        clean=SESSION,
        group_by=[*SESSION, "request_date"],
        measures={
            "landed_rows": "count(*)",
            "requests": "count(DISTINCT request_id)",
            "urls": "count(DISTINCT url)",
            "first_times": "min(times)",
            "last_times": "max(times)",
        },
    )
    aggregated_df = stage.rows(LandingZone(spark, landing_dir).read("load_web_request"))
    return Warehouse(spark, warehouse_dir).replace("stage_session_day", aggregated_df)


def stage_dimension_lookup_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage order lines with shop, buyer and recipient dimension keys. Each dimension has its own zero key."""
    landing = LandingZone(spark, landing_dir)
    dimensions = {
        "shops": landing.cleaned("load_shop", SHOP),
        "customers": landing.customers().select(*CUSTOMER).distinct(),
    }
    lookups = [
        Lookup("shops", SHOP, "shop_id", "dim_shop_key"),
        Lookup("customers", CUSTOMER, "customer_id", "dim_customer_key", zero_key=-2),
        Lookup(
            "customers",
            {"recipient_id": "customer_id"},
            "customer_id",
            "dim_recipient_key",
            zero_key=-2,
        ),
    ]
    stage = Stage(
        columns=[*LINE, "customer_id", "recipient_id", "quantity", "unit_price"],
        key=LINE,
        lookups=lookups,
    )
    lines_df = stage.rows(landing.read("load_order_line"), tables=dimensions)
    staged_df = Warehouse(spark, warehouse_dir).replace("stage_keyed_line", lines_df)
    return report(
        staged_df,
        *LINE,
        *(dim_lookup.column for dim_lookup in lookups),
        "quantity",
        "unit_price",
    )


def stage_chained_lookup_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage order lines for a snowflake schema with the current product, category and parent category versions."""
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    category_key = ["category_code"]

    def load_history(
        table_name: str, source: str, key: list[str], foreign_key: str
    ) -> tuple[str, DataFrame]:
        source_df = filter_complete_keys(
            landing.cleaned(source, [*key, foreign_key]), key
        )
        warehouse.load(
            table_name,
            History(key=key, payload=[foreign_key], tracked=[foreign_key]),
            source_df,
        )
        return table_name, warehouse.read(table_name)

    history_tables = warehouse.in_parallel(
        [
            partial(
                load_history,
                "hist_product_category",
                "load_product",
                PRODUCT,
                "category_code",
            ),
            partial(
                load_history,
                "hist_category",
                "load_category",
                category_key,
                "parent_code",
            ),
        ]
    )
    make_current_lookup = partial(
        Lookup, key=DSS.version, where=F.col(DSS.current_flag) == CURRENT
    )
    lookups = [
        make_current_lookup(
            "hist_product_category",
            PRODUCT,
            column="product_version",
            attributes={"category_code": "-1"},
        ),
        make_current_lookup(
            "hist_category",
            category_key,
            column="category_version",
            attributes={"parent_code": "-1"},
        ),
        make_current_lookup(
            "hist_category", {"parent_code": "category_code"}, column="parent_version"
        ),
    ]
    stage = Stage(columns=[*LINE, "sku"], clean=PRODUCT, key=LINE, lookups=lookups)
    lines_df = stage.rows(landing.read("load_order_line"), tables=dict(history_tables))
    return warehouse.replace("stage_line_category", lines_df).drop(*DSS.lineage)


def stage_inferred_members_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage order lines, add inferred members for products missing from the catalogue, and re-key their lines."""
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run = Run()
    product_lookup = Lookup("dim_product", PRODUCT, PRODUCT_DIMENSION.surrogate_key)
    warehouse.load("dim_product", PRODUCT_DIMENSION, stage_products(landing), run)

    stage = Stage(
        columns=[*LINE, "sku"], clean=PRODUCT, key=LINE, lookups=[product_lookup]
    )
    lines_df = stage.rows(
        landing.read("load_order_line"),
        run.time,
        tables={"dim_product": warehouse.read("dim_product")},
    )
    staged_df = warehouse.replace("stage_product_line", lines_df, run)
    unmatched_df = filter_complete_keys(
        staged_df.where(F.col(product_lookup.key) == product_lookup.zero_key), PRODUCT
    )
    warehouse.infer_members("dim_product", PRODUCT_DIMENSION, unmatched_df, run)
    dimension_df = warehouse.read("dim_product")
    warehouse.apply(
        "stage_product_line",
        rekey_stage(staged_df, dimension_df, product_lookup, run.time),
        run,
    )

    member_columns = {
        "member_kind": PRODUCT_DIMENSION.member_kind(),
        "member_sku": F.col("sku"),
        "member_load_datetime": F.col(DSS.load_time),
    }
    members_df = dimension_df.withColumns(member_columns).select(
        product_lookup.key, *member_columns
    )
    enriched_df = lookup(
        warehouse.read("stage_product_line"), members_df, [product_lookup.key]
    )
    return report(
        enriched_df,
        *LINE,
        "sku",
        product_lookup.key,
        *member_columns,
        as_text=["member_load_datetime"],
    )


def stage_merge_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage both customer sources into one table, keeping the latest row per customer and source."""
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    stage = Stage(
        columns=[*CUSTOMER, *CUSTOMER_PAYLOAD],
        key=CUSTOMER,
        hash_keys={"hub_customer_key": CUSTOMER},
        change_hashes={DSS.change_hash: CUSTOMER_PAYLOAD},
    )
    customers_df = stage.merged_rows(
        {name: landing.read(name) for name in CUSTOMER_SOURCES}, "source_table"
    )
    source_conditions = {
        name: F.col("source_table") == name for name in CUSTOMER_SOURCES
    }
    warehouse.apply(
        "stage_customer", Changes.replacing(customers_df, tallies=source_conditions)
    )
    columns = [
        "source_table",
        "hub_customer_key",
        *CUSTOMER,
        *CUSTOMER_PAYLOAD,
        *LINEAGE_COLUMNS,
        DSS.change_hash,
    ]
    return report(warehouse.read("stage_customer"), *columns)


def declared_table_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the supplier text feed into a typed price list, quarantining rows that fail validation."""
    warehouse = Warehouse(spark, warehouse_dir)
    arrival_columns = DeclaredColumn(
        DSS.load_time, "timestamp_ntz", True
    ), DeclaredColumn(DSS.sequence_no, "bigint", True)
    schema = [*PRICE_LIST, *arrival_columns]
    warehouse.table("price_list").create(to_schema_ddl(schema))

    parsed_df = parse_and_validate(
        LandingZone(spark, landing_dir).read("load_price_feed"), PRICE_LIST
    )
    is_valid = F.col(REJECTED_FOR).isNull()
    valid_df, rejected_df = warehouse.in_parallel(
        [
            partial(
                warehouse.replace,
                "price_list",
                conform_to_schema(parsed_df.where(is_valid), schema),
            ),
            partial(
                warehouse.replace, "price_list_quarantine", parsed_df.where(~is_valid)
            ),
        ]
    )
    return valid_df.unionByName(
        rejected_df.drop(RAW_TEXT, DSS.record_source), allowMissingColumns=True
    )
