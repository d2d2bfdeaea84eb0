"""Generate small landing tables full of edge cases for the loaders. All values are synthetic.

The data meets only the loader's input contract: the three system columns are non-null, and rows with the same
load time and sequence number are duplicates. Values come from small pools, so ties and repeats are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strongroom.shop.landing import SCHEMAS

TICK = timedelta(microseconds=1)
BOUNDARIES = [
    datetime(2024, 1, 1),
    datetime(2024, 1, 15),
    datetime(2024, 2, 15),
    datetime(2024, 3, 1),
]
TIMES = [
    *(boundary + ticks * TICK for boundary in BOUNDARIES for ticks in (-2, 0, 1)),
    datetime(2024, 2, 13, 8, 30, 0, 500_000),
    # One timestamp in the European daylight saving gap, and one after the last run.
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 4, 2),
]
IDS = [1, 1, 1, 2, 3, 4, 5, 0, -1, -2, 2**40, None]
TEXTS = ["a", "a", "A", "a ", "b||", "||b", "", " ", "é🍵\n", "unknown", None]
PRICES = [
    Decimal("0.50"),
    Decimal("0.50"),
    Decimal("-2.50"),
    Decimal("0.00"),
    Decimal("99999999999.99"),
    None,
]
DAYS = [date(2024, 1, 5), date(1, 1, 1), date(1500, 2, 28), date(9999, 12, 31), None]
DATE_STRINGS = [
    *(f"2024-01-{day:02d}" for day in (1, 2, 3, 5, 9, 10, 20, 21)),
    *(
        " 2024-02-29 ",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "2024-1-5",
        "2024-01-05\n",
        "",
        None,
    ),
]
CATEGORIES = ["c1", "C1 ", *(f"C{i}" for i in range(2, 14)), "-1", "", None]

POOLS = {
    "shop_code": [
        "DE",
        "DE",
        " de ",
        "at",
        "A|",
        "A",
        "DE\t",
        "LONG",
        "-1",
        "",
        " ",
        None,
    ],
    "sku": ["B", "b ", "|B", "müs", "X ", "S" * 21, "", None],
    "order_id": ["B", "b", "|B", "o2", "o3", "", None],
    "supplier_code": ["s1", "S1 ", "S2", "S3", "", None],
    "category_code": CATEGORIES,
    "parent_code": [*CATEGORIES, "unlisted"],
    "line_no": [1, 1, 2, -1, None],
    "same_as_id": [*range(5, 40), *[None] * 40],
    "customer_id": [*IDS, *range(6, 60)],
    "quantity": [1, 1, 0, -3, 2**31 - 1, None],
    "displayable_quantity": [0, 0, 5, 7, -1, None],
    "is_active": [1, 1, 0, 2, None],
    "is_full": [1, 2, None, *[0] * 25],
    "line_status": [
        "placed",
        "paid",
        "shipped",
        "returned",
        "cancelled",
        "Placed",
        "",
        None,
    ],
    "newsletter": [True, False, None],
    "cost_price": [
        "1",
        " -0.5 ",
        "1234567.89",
        "12345678",
        "1.234",
        "1,5",
        ".5",
        "5.",
        "+1",
        "1e3",
        "１",
        "1\n",
        None,
    ],
    "min_quantity": ["0", "007", "255", "256", "1000", "-1", "1.0", " ", None],
    "valid_from": DATE_STRINGS,
    "valid_to": DATE_STRINGS,
    "dss_event_datetime": [datetime(2023, 6, 1), *TIMES],
    "dss_load_datetime": TIMES,
    "dss_sequence_no": [*range(-3, 40), 2 * 86_400 * 10**6],
    "dss_record_source": ["north", "south"],
    "event_id": range(40),
}
POOLS_BY_TYPE = {
    "bigint": IDS,
    "string": TEXTS,
    "decimal(18,2)": PRICES,
    "date": DAYS,
    "timestamp_ntz": [*TIMES, datetime.min, datetime.max, None],
    "double": [1.5, None],
}
HOT_KEY = {"shop_code": "DE", "sku": "B", "order_id": "B", "supplier_code": "S1"}
HOT_KEY |= dict.fromkeys(["sid", "request_id", "line_no", "customer_id", "user_id"], 1)


def write_landing(folder: Path, seed: int, rows_per_table: int) -> None:
    """Write all landing tables. About a third of the rows share a hot key, and about a tenth are duplicates."""
    rng = random.Random(seed)
    for table_name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        num_rows = min(
            rows_per_table,
            {"load_shop": 9, "load_category": 25}.get(table_name, rows_per_table),
        )
        rows = [_row(rng, schema) for _ in range(num_rows)]
        if table_name != "events":
            rows = list(
                {
                    (row["dss_load_datetime"], row["dss_sequence_no"]): row
                    for row in rows
                }.values()
            )
        if table_name == "load_shop":
            rows = [
                {**row, "shop_id": shop_id, "shop_code": row["shop_code"] or ""}
                for shop_id, row in enumerate(rows)
            ]
        else:
            rows += rng.sample(rows, len(rows) // 10)
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            folder / f"{table_name}.parquet",
        )


def _row(rng: random.Random, schema: StructType) -> dict:
    row = {
        field.name: rng.choice(
            POOLS.get(field.name) or POOLS_BY_TYPE[field.dataType.simpleString()]
        )
        for field in schema
    }
    if rng.random() < 1 / 3:
        row |= {name: value for name, value in HOT_KEY.items() if name in row}
    return row
