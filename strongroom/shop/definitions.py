"""Stage and table definitions shared across jobs. Job-specific definitions live with their job."""

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.conventions import DSS
from strongroom.operators.declared import DeclaredColumn
from strongroom.operators.dimensions import Dimension
from strongroom.operators.history import History
from strongroom.operators.hubs import Hub
from strongroom.operators.satellites import Satellite
from strongroom.operators.staging import Stage
from strongroom.shop.landing import CUSTOMER, LINE, ORDER, PRODUCT, REQUEST, SUPPLY

# Web requests. Stages rename the `sid` column to `session_id`.
STAGED_SESSION = ("shop_code", "session_id")
STAGED_REQUEST = (*STAGED_SESSION, "request_id")
REQUEST_PAYLOAD = ("times", "referrer", "url", "search_engine")
REQUEST_COLUMNS = ("shop_code", "sid AS session_id", "request_id", *REQUEST_PAYLOAD)

# Customers.
CUSTOMER_PAYLOAD = ("full_name", "email", "city", "segment", "birth_date", "newsletter")
CUSTOMER_HUB = Hub(hash_key="hub_customer_key", business_key=CUSTOMER)
CUSTOMER_STAGE = Stage(hash_keys={CUSTOMER_HUB.hash_key: CUSTOMER})

# Products, prices and stock.
PRODUCT_HUB = Hub(hash_key="hub_product_key", business_key=PRODUCT, backdate=False)
PRODUCT_STAGE = Stage(hash_keys={PRODUCT_HUB.hash_key: PRODUCT})
PRODUCT_DIMENSION = Dimension(
    surrogate_key="dim_product_key",
    business_key=PRODUCT,
    attributes=("product_name", "brand", "list_price"),
)
PRICE_SATELLITE = Satellite(key=(PRODUCT_HUB.hash_key,), payload=("list_price",))
STOCK_SATELLITE = Satellite(
    key=(PRODUCT_HUB.hash_key,), payload=("displayable_quantity",)
)
STOCK_EVENT_SATELLITE = replace(STOCK_SATELLITE, event_time=DSS.event_time)
EVENT_ORDER = (DSS.event_time, *DSS.arrival)

# Suppliers. The payload includes the supplier so the change hash detects when a product switches supplier.
SUPPLY_STAGE = Stage(
    hash_keys={"link_supply_key": SUPPLY, PRODUCT_HUB.hash_key: PRODUCT}
)
SUPPLY_SATELLITE = Satellite(
    key=("link_supply_key",),
    driving_key=(PRODUCT_HUB.hash_key,),
    payload=("supplier_code", DSS.is_active),
    event_time=DSS.event_time,
)
PRICE_LIST = (
    DeclaredColumn("shop_code", "varchar(3)", required=True),
    DeclaredColumn("sku", "varchar(20)", required=True),
    DeclaredColumn("supplier_code", "varchar(20)", required=True),
    DeclaredColumn("cost_price", "decimal(9,2)", required=True),
    DeclaredColumn("min_quantity", "unsigned tinyint"),
    DeclaredColumn("valid_from", "date", required=True),
    DeclaredColumn("valid_to", "date"),
)

# Orders and order lines.
ORDER_HUB = Hub(hash_key="hub_order_key", business_key=ORDER, backdate=False)
ORDER_HISTORY = History(key=REQUEST, payload=("times", "order_id", "total_price"))
LINE_STATE = ("line_status", "quantity", "unit_price")
LINE_STATE_STAGE = Stage(clean=LINE, change_hashes={DSS.change_hash: LINE_STATE})
LINE_HISTORY = History(key=LINE, payload=LINE_STATE)
LINE_HUB_KEYS = {
    hub.hash_key: hub.business_key for hub in (ORDER_HUB, CUSTOMER_HUB, PRODUCT_HUB)
}


def compute_line_amount() -> Column:
    """Return the order line amount: quantity times unit price."""
    return F.col("quantity") * F.col("unit_price")
