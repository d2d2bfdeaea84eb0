"""Jobs for self-referencing links: the category hierarchy and duplicate (same-as) accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.operators.graphs import (
    build_hierarchy_bridge,
    roll_up,
    build_same_as_groups,
)
from strongroom.operators.staging import normalize_keys, filter_complete_keys
from strongroom.plans.warehouse import Warehouse
from strongroom.shop.definitions import compute_line_amount
from strongroom.shop.landing import PRODUCT, LandingZone


def category_hierarchy_rollup(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the category-to-ancestor bridge table and use it to roll up product counts and revenue."""
    landing = LandingZone(spark, landing_dir)
    category_column = "category_code"
    categories_df = filter_complete_keys(
        landing.latest("load_category", [category_column], "parent_code"),
        [category_column],
    )
    paths_df = build_hierarchy_bridge(
        normalize_keys(categories_df, ["parent_code"]), category_column, "parent_code"
    )
    bridge_df = Warehouse(spark, warehouse_dir).replace("bridge_category", paths_df)

    sales_df = (
        landing.order_lines("quantity", "unit_price")
        .groupBy(*PRODUCT)
        .agg(F.sum(compute_line_amount()).alias("revenue"))
    )
    totals_df = (
        normalize_keys(landing.products(category_column), [category_column])
        .join(sales_df, list(PRODUCT), "left")
        .groupBy(category_column)
        .agg(F.count("*").alias("product_count"), F.sum("revenue").alias("revenue"))
    )
    rollup_df = roll_up(
        bridge_df, totals_df, category_column, ["product_count", "revenue"]
    )
    return rollup_df.withColumnRenamed("node_count", "category_count")


def customer_same_as_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Group accounts connected by CRM same-as links, directly or transitively, under a master customer ID."""
    landing = LandingZone(spark, landing_dir)
    accounts_df = landing.read("load_shop_customer")
    links_df = landing.read("load_crm_customer")
    groups_df = build_same_as_groups(accounts_df, links_df, "customer_id", "same_as_id")
    return groups_df.withColumnRenamed("master", "master_customer_id")
