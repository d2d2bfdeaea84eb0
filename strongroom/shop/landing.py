"""The shops' landing tables, with their declared schemas and business keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators.staging import Stage, normalize_keys, filter_complete_keys
from strongroom.sources.readers import read_source

_LINEAGE_DDL = (
    "dss_load_datetime timestamp_ntz, dss_sequence_no bigint, dss_record_source string"
)
_CUSTOMER_DDL = (
    "customer_id bigint, full_name string, email string, city string, segment string, birth_date date, "
    "newsletter boolean"
)

SCHEMAS = {
    "load_web_request": f"""
        shop_code string, sid bigint, request_id bigint, times timestamp_ntz,
        referrer string, url string, search_engine string, {_LINEAGE_DDL}""",
    "load_request_order": f"""
        shop_code string, sid bigint, request_id bigint, times timestamp_ntz,
        order_id string, total_price decimal(18,2), {_LINEAGE_DDL}""",
    "load_order_line": f"""
        shop_code string, order_id string, line_no int, customer_id bigint, recipient_id bigint, sku string,
        quantity int, unit_price decimal(18,2), line_status string, order_datetime timestamp_ntz,
        delivery_date date, {_LINEAGE_DDL}""",
    "load_product": f"""
        shop_code string, sku string, product_name string, brand string, category_code string,
        list_price decimal(18,2), description string, {_LINEAGE_DDL}""",
    "load_product_stock": f"""
        shop_code string, sku string, displayable_quantity int, dss_event_datetime timestamp_ntz, {_LINEAGE_DDL}""",
    "load_product_supplier": f"""
        shop_code string, sku string, supplier_code string, is_active int,
        dss_event_datetime timestamp_ntz, {_LINEAGE_DDL}""",
    "load_assortment": f"shop_code string, sku string, is_full int, {_LINEAGE_DDL}",
    "load_price_feed": f"""
        shop_code string, sku string, supplier_code string, cost_price string, min_quantity string,
        valid_from string, valid_to string, {_LINEAGE_DDL}""",
    "load_shop_customer": f"{_CUSTOMER_DDL}, {_LINEAGE_DDL}",
    "load_crm_customer": f"{_CUSTOMER_DDL}, same_as_id bigint, {_LINEAGE_DDL}",
    "load_category": f"category_code string, parent_code string, category_name string, {_LINEAGE_DDL}",
    "load_shop": f"shop_id bigint, shop_code string, shop_name string, sales_region string, {_LINEAGE_DDL}",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}

SHOP = ("shop_code",)
SESSION = ("shop_code", "sid")
REQUEST = ("shop_code", "sid", "request_id")
ORDER = ("shop_code", "order_id")
LINE = ("shop_code", "order_id", "line_no")
PRODUCT = ("shop_code", "sku")
SUPPLY = ("shop_code", "sku", "supplier_code")
CUSTOMER = ("customer_id",)

# Customer and product sources in priority order. If records with the same timestamp conflict, the first source wins.
CUSTOMER_SOURCES = ("load_shop_customer", "load_crm_customer")
PRODUCT_SOURCES = (
    "load_product",
    "load_assortment",
    "load_product_stock",
    "load_product_supplier",
    "load_price_feed",
    "load_order_line",
)


class LandingZone:
    """Reader for a directory that stores each landing table as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, landing_dir: str):
        self.spark, self.folder = spark, landing_dir

    def read(self, table_name: str) -> DataFrame:
        """Read a raw landing table using its declared schema."""
        return read_source(
            self.spark, f"{self.folder}/{table_name}.parquet", SCHEMAS[table_name]
        )

    def cleaned(self, table_name: str, key: Sequence[str]) -> DataFrame:
        """Return all rows of a table with the given key columns normalized."""
        return normalize_keys(self.read(table_name), key)

    def latest(self, table_name: str, key: Sequence[str], *columns: str) -> DataFrame:
        """Return the most recently landed record per normalized key, with the given columns."""
        return Stage(columns=[*key, *columns], key=key).rows(self.read(table_name))

    def order_lines(self, *columns: str) -> DataFrame:
        """Return the latest record per order line, with its normalized `sku` and the given columns."""
        return normalize_keys(
            self.latest("load_order_line", LINE, "sku", *columns), ["sku"]
        )

    def products(self, *columns: str) -> DataFrame:
        """Return the latest record per product with the given columns, excluding incomplete keys."""
        return filter_complete_keys(
            self.latest("load_product", PRODUCT, *columns), PRODUCT
        )

    def customers(self, table_name: str = "load_shop_customer") -> DataFrame:
        """Return the rows of a table that have a non-null `customer_id`."""
        return self.read(table_name).where("customer_id IS NOT NULL")
